"""Distance joins and clustering using equi-joins on the cubes of an Earth-centred 3D grid."""

import math
from collections.abc import Callable
from functools import reduce
from itertools import count, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.geo import EARTH_RADIUS_KM, cartesian_km, distance_km
from isotherm.operators.components import connected_components
from isotherm.operators.joins import prepare_for_skew_join
from isotherm.operators.picks import first_by
from isotherm.schemas import POINT_COLUMNS
from isotherm.workspace import materialize, stored

# Maximum number of site pairs to compare directly between two cubes before subdividing them.
DIRECT_PAIRS = 1024

# Cubes that cross a neighbourhood boundary are subdivided until they have at most this many sites.
_DIRECT_SITES = 6

# Within this tolerance of the boundary, only the site-to-site distance determines membership.
_BOUNDARY_TOLERANCE_KM = 1e-9

_CUBES_PER_RADIUS = 3
_AXES = ("x", "y", "z")


def join_within_distance(
    places: DataFrame, others: DataFrame, radius_km: float
) -> DataFrame:
    """Join `places` to the `others` within `radius_km` and add `distance_km`.

    Both inputs need `latitude` and `longitude`; columns of `others` are prefixed with `other_`. The
    cube size equals the search diameter, so a place probes the eight cubes at its nearest corner.
    """
    cube_size = 2 * radius_km
    offsets = F.array(
        *[_xyz_struct(*map(F.lit, offset)) for offset in product((-1, 0), repeat=3)]
    )
    position = cartesian_km(*POINT_COLUMNS)
    cube = _map_axes(
        lambda axis: F.floor(position[axis] / cube_size + 0.5) + F.col("_step")[axis]
    )
    probes = places.withColumn("_step", F.explode(offsets)).withColumn("_cube", cube)
    targets = others.select(
        _map_axes(lambda axis: F.floor(position[axis] / cube_size)).alias("_cube"),
        *[F.col(name).alias(f"other_{name}") for name in others.columns],
    )
    return (
        probes.join(targets, "_cube")
        .withColumn(
            "distance_km",
            distance_km(*POINT_COLUMNS, "other_latitude", "other_longitude"),
        )
        .filter(F.col("distance_km") <= radius_km)
        .drop("_cube", "_step")
    )


def build_neighbourhoods(
    places: DataFrame, id_col: str, radius_km: float
) -> tuple[DataFrame, DataFrame]:
    """Build each place's `radius_km` neighbourhood, including itself, without listing all pairs.

    A neighbourhood is a set of disjoint parts: fully contained cubes, which get smaller towards the
    boundary, and individual sites at the boundary. The part count grows with the square root of the
    number of places inside. Places with identical parts share a neighbourhood.

    Returns the places with their `neighbourhood` and the array of `parts` that contain them,
    and a table mapping each `neighbourhood` to each `part` in it.
    """
    cube_size = radius_km / _CUBES_PER_RADIUS
    sites = _assign_cubes(
        places.groupBy(*POINT_COLUMNS).agg(F.min(id_col).alias("id")), cube_size
    )
    sites = stored(sites.drop("cube"), "sites")
    cover, memberships = _build_cover(sites, radius_km, cube_size)
    parts = memberships.join(cover.select("part").distinct(), "part", "left_semi")
    site_neighbourhoods = (
        sites.join(_assign_neighbourhood_ids(cover), "id")
        .join(parts.groupBy("id").agg(F.collect_list("part").alias("parts")), "id")
        .select(*POINT_COLUMNS, "neighbourhood", "parts")
    )
    members = materialize(places.join(site_neighbourhoods, list(POINT_COLUMNS)))
    neighbourhood_ids = members.select("neighbourhood").distinct()
    return members, cover.withColumnRenamed("id", "neighbourhood").join(
        neighbourhood_ids, "neighbourhood"
    )


def nested_cubes(size_km: float) -> Column:
    """Return a place's cubes at 8, 4, 2 and 1 times `size_km` as a locality-preserving sort key."""
    position = cartesian_km(*POINT_COLUMNS)
    cube_sizes = [8 * size_km, 4 * size_km, 2 * size_km, size_km]
    return F.array(
        *[
            _xyz_struct(*[F.floor(position[a] / size) for a in _AXES])
            for size in cube_sizes
        ]
    )


def with_cluster(
    places: DataFrame, id_col: str, radius_km: float, name: str
) -> DataFrame:
    """Label each place with the minimum `id_col` of its single-linkage cluster at `radius_km`.

    Avoids enumerating all edges. Cubes are small enough that all places in one are connected, so
    the graph has one node per occupied cube, and a single edge is enough to merge two cubes.
    """
    max_chord = _chord_length(radius_km)
    cube_size = max_chord / math.sqrt(3)
    indexed_places = _assign_cubes(places, cube_size)
    sites = indexed_places.groupBy("cube", "site", *POINT_COLUMNS).agg(
        F.min(id_col).alias("node")
    )
    sites = materialize(sites)
    cubes = materialize(first_by(sites.drop("site"), ["cube"], ["node"]))
    # Three radii suffice: each edge endpoint is within `radius_km` of its cube's representative.
    candidates = join_within_distance(cubes, cubes, 3 * radius_km).filter(
        F.col("node") < F.col("other_node")
    )
    edges = _filter_linked_cubes(candidates, sites.select("site"), cube_size, max_chord)
    roots = cubes.join(
        connected_components(edges, "node", "other_node"), "node", "left"
    )
    labels = roots.select("cube", F.coalesce("root", "node").alias(name))
    return indexed_places.join(labels, "cube").drop("cube", "site")


def _build_cover(
    sites: DataFrame, radius_km: float, cube_size: float
) -> tuple[DataFrame, DataFrame]:
    """Return (`id`, `part`) tables of parts within `radius_km` of a site and parts containing it."""
    max_chord = _chord_length(radius_km)
    site = F.col("site")
    low = F.col("low")
    high = F.col("high")
    min_dist = _euclidean_norm(
        lambda a: F.greatest(low[a] - site[a], site[a] - high[a], F.lit(0.0))
    )
    max_dist = _euclidean_norm(
        lambda a: F.greatest(site[a] - low[a], high[a] - site[a])
    )
    classification = (
        F.when(
            (max_dist <= max_chord - _BOUNDARY_TOLERANCE_KM) & (F.col("sites") > 1),
            "inside",
        )
        .when(
            (F.col("sites") <= _DIRECT_SITES)
            | (max_dist - min_dist <= _BOUNDARY_TOLERANCE_KM),
            "compare",
        )
        .otherwise("split")
    )
    cubes = first_by(
        sites.select("id", *POINT_COLUMNS, _cube(cube_size).alias("cube")),
        ["cube"],
        ["id"],
    )
    pairs = join_within_distance(
        sites, cubes, radius_km + 2 * cube_size
    ).withColumnRenamed("other_cube", "outer")
    cover, memberships = [], [sites.select("id", _part("id"))]
    for level in count():
        parent_cube, cube = (
            _cube(cube_size / 2**depth) for depth in (max(level - 1, 0), level)
        )
        members = sites.withColumns({"outer": parent_cube, "cube": cube})
        bboxes = members.groupBy("outer", "cube").agg(
            F.count("*").alias("sites"), *_bbox_aggregates()
        )
        classified = stored(
            pairs.select(*sites.columns, "outer")
            .join(bboxes, "outer")
            .filter(min_dist <= max_chord + _BOUNDARY_TOLERANCE_KM)
            .select(*sites.columns, "cube", classification.alias("verdict")),
            "neighbour-cubes",
        )
        inside, to_compare, to_split = (
            classified.filter(F.col("verdict") == name)
            for name in ("inside", "compare", "split")
        )
        to_compare = to_compare.join(
            _add_other_prefix(members), F.col("cube") == F.col("other_cube")
        )
        matched = to_compare.filter(
            distance_km(*POINT_COLUMNS, "other_latitude", "other_longitude")
            <= radius_km
        )
        cover += [
            inside.select("id", _part("cube", level)),
            matched.select("id", _part("other_id")),
        ]
        memberships.append(members.select("id", _part("cube", level)))
        if to_split.isEmpty():
            cover, memberships = (
                reduce(DataFrame.union, dfs) for dfs in (cover, memberships)
            )
            return stored(cover, "cover"), memberships
        pairs = to_split.withColumnRenamed("cube", "outer")


def _assign_neighbourhood_ids(cover: DataFrame) -> DataFrame:
    """Map each `id` to a `neighbourhood`: the minimum `id` whose parts have the same hash."""
    digest = F.sha2("part", 256)
    words = [
        F.conv(digest.substr(start, 15), 16, 10).cast("bigint") for start in (1, 16, 31)
    ]
    signatures = cover.groupBy("id").agg(
        F.struct(*map(F.bit_xor, words)).alias("signature")
    )
    canonical_ids = signatures.groupBy("signature").agg(
        F.min("id").alias("neighbourhood")
    )
    return signatures.join(prepare_for_skew_join(canonical_ids), "signature").drop(
        "signature"
    )


def _part(column: str, level: int | None = None) -> Column:
    """Build a `part` key from a site id, or from a cube if `level` is given."""
    key_fields = (
        [F.col(column)]
        if level is None
        else [F.lit(level), *(f"{column}.{a}" for a in _AXES)]
    )
    return F.concat_ws(" ", *key_fields).alias("part")


def _chord_length(arc_km: float) -> float:
    """Convert a great-circle distance to its chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(arc_km / (2 * EARTH_RADIUS_KM))


def _bbox_aggregates() -> list[Column]:
    """Return aggregates for the `low` and `high` bounding box corners of a group of sites."""
    return [
        _map_axes(lambda axis: F.min(F.col("site")[axis])).alias("low"),
        _map_axes(lambda axis: F.max(F.col("site")[axis])).alias("high"),
    ]


def _filter_linked_cubes(
    pairs: DataFrame, sites: DataFrame, cube_size: float, max_chord: float
) -> DataFrame:
    """Return the node pairs whose cubes have sites within Euclidean distance `max_chord`.

    A pair is pruned if its bounding boxes are too far apart and accepted if two sample sites are
    in range. Otherwise, sparse pairs are compared site by site and dense pairs are subdivided.
    """
    node_cols = ["node", "other_node"]
    edge_dfs = []
    for level in count():
        members = sites.withColumn("cube", _cube(cube_size / 2**level))
        bboxes = members.groupBy("cube").agg(
            F.count("*").cast("double").alias("sites"),
            F.min("site").alias("site"),
            *_bbox_aggregates(),
        )
        in_range = (
            _euclidean_norm(
                lambda axis: F.col("site")[axis] - F.col("other_site")[axis]
            )
            <= max_chord
        )
        is_sparse = F.col("sites") * F.col("other_sites") <= DIRECT_PAIRS
        classification = (
            F.when(in_range, "linked").when(is_sparse, "compare").otherwise("split")
        )
        classified = materialize(
            _join_both_cubes(pairs, bboxes)
            .filter(_euclidean_norm(_box_gap) <= max_chord)
            .select(*node_cols, "cube", "other_cube", classification.alias("verdict"))
        )
        to_compare = _join_both_cubes(
            classified.filter(F.col("verdict") == "compare"), members
        )
        edge_dfs += [
            classified.filter(F.col("verdict") == "linked"),
            to_compare.filter(in_range),
        ]
        edges = reduce(DataFrame.union, [df.select(*node_cols) for df in edge_dfs])
        to_split = classified.filter(F.col("verdict") == "split")
        if to_split.isEmpty():
            return edges
        child_cubes = members.select(
            "cube", _cube(cube_size / 2 ** (level + 1)).alias("half")
        ).distinct()
        pairs = _join_both_cubes(
            to_split.join(edges, node_cols, "left_anti"), child_cubes
        ).withColumns({"cube": F.col("half"), "other_cube": F.col("other_half")})


def _join_both_cubes(pairs: DataFrame, cube_data: DataFrame) -> DataFrame:
    pairs = pairs.select("node", "other_node", "cube", "other_cube")
    return pairs.join(cube_data, "cube").join(
        _add_other_prefix(cube_data), "other_cube"
    )


def _add_other_prefix(rows: DataFrame) -> DataFrame:
    return rows.toDF(*[f"other_{name}" for name in rows.columns])


def _box_gap(axis: str) -> Column:
    return F.greatest(
        F.col("low")[axis] - F.col("other_high")[axis],
        F.col("other_low")[axis] - F.col("high")[axis],
        F.lit(0.0),
    )


def _assign_cubes(places: DataFrame, cube_size: float) -> DataFrame:
    site = _map_axes(cartesian_km(*POINT_COLUMNS).get)
    return places.withColumn("site", site).withColumn("cube", _cube(cube_size))


def _cube(cube_size: float) -> Column:
    return _map_axes(lambda axis: F.floor(F.col("site")[axis] / cube_size))


def _euclidean_norm(component: Callable[[str], Column]) -> Column:
    return F.sqrt(sum(F.pow(component(axis), 2) for axis in _AXES))


def _map_axes(component: Callable[[str], Column]) -> Column:
    return _xyz_struct(*map(component, _AXES))


def _xyz_struct(*components: Column) -> Column:
    return F.struct(
        *[component.alias(axis) for axis, component in zip(_AXES, components)]
    )
