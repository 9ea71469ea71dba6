"""SimHash near-duplicate detection, using the anchors of a covering code as blocking keys.

Every word lies within the covering radius of some codeword, its home anchor. Replicating each
fingerprint to all anchors within that radius plus the threshold guarantees that it reaches the home
anchor of every near-duplicate (Afrati et al., "Fuzzy joins using MapReduce", 2012).

A code over all 64 bits would need about 10,000 replicas per fingerprint for a threshold of 3. If
two fingerprints are within Hamming distance d, one of their halves differs by at most d // 2 bits,
so each half is covered separately by the perfect Hamming code of length 31. This needs at most 32
replicas and has no false negatives.
"""

import json
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.llm.columns import with_small_arrow_batches, text_bytes
from isotherm.operators.components import connected_components, build_star_forest
from isotherm.operators.joins import salted_join
from isotherm.workspace import materialize, stored

SEED = 42

# Anchors with more distinct fingerprints than this are split into tiles of about this many a side.
TILE_SIDE = 256

_HALF_BITS = 32
_CHECK_BITS = 5
_CODE_BITS = 2**_CHECK_BITS - 1
_COVERING_RADIUS = 1
_LINK_BATCH_SIZE = 2**20


def with_fingerprint(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add `fingerprint`, a bigint SimHash: the bitwise majority of the shingles' XXH64 hashes.

    Text is tokenized on ASCII whitespace and only A-Z is lowercased. Text with fewer than
    `shingle_words` words forms a single shingle. Null or blank text has fingerprint 0.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return with_small_arrow_batches(docs).withColumn(
        "fingerprint", simhash(text_bytes())
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for every row; see `link_fingerprints`."""
    fingerprints = with_fingerprint(docs, shingle_words).select("doc_id", "fingerprint")
    return link_fingerprints(stored(fingerprints, "fingerprints"), max_bits)


def link_fingerprints(
    df: DataFrame, max_bits: int = 3, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Cluster fingerprints within Hamming distance `max_bits` into connected components.

    Returns `doc_id`, `fingerprint` and `component_id`, the lowest id in the component. Identical
    fingerprints, including 0, are deduplicated before the search. `component_id` is null only if
    every id in the component is null.
    """
    min_ids = df.groupBy("fingerprint").agg(F.min("doc_id").alias("component_id"))
    members = _with_component_root(
        stored(min_ids, "distinct-fingerprints"), max_bits, tile_side
    )
    components = members.groupBy("root").agg(
        F.min("component_id").alias("component_id")
    )
    labelled = salted_join(
        members.drop("component_id"), components, ["root"], ["fingerprint"]
    )
    df = df.select("doc_id", "fingerprint")
    joined = salted_join(df, labelled.drop("root"), ["fingerprint"], ["doc_id"])
    return joined.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """Keep only the row with the lowest id in each near-duplicate group, with all its columns.

    Null ids sort last. Ties are broken by a hash of the text.
    """
    ranked = docs.select(F.struct("*").alias("row"), "text").withColumn(
        "rank", _row_sort_key(F.col("row"))
    )
    fingerprints = with_fingerprint(ranked, shingle_words)
    min_ranks = fingerprints.groupBy("fingerprint").agg(F.min("rank").alias("rank"))
    members = _with_component_root(
        stored(min_ranks, "distinct-fingerprints"), max_bits, TILE_SIDE
    )
    ranks_to_keep = stored(
        members.groupBy("root").agg(F.min("rank").alias("rank")), "staying-rows"
    )
    deduplicated = ranked.groupBy("rank").agg(F.any_value("row").alias("row"))
    return deduplicated.join(ranks_to_keep, "rank", "left_semi").select("row.*")


def _row_sort_key(row: Column) -> Column:
    """Build a sort key that orders rows by id, nulls last, and then by text hash."""
    return F.struct(
        row["doc_id"].isNull().alias("is_unnamed"),
        row["doc_id"].alias("id"),
        F.xxhash64(row["text"]).alias("content"),
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (words[start:] for start in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def _with_component_root(
    distinct_df: DataFrame, max_bits: int, tile_side: int
) -> DataFrame:
    """Add `root`, the connected component label. Input fingerprints must be distinct."""
    replicas = _replicate_to_anchors(distinct_df.select("fingerprint"), max_bits // 2)
    home_fingerprints = F.collect_list(F.when(F.col("is_home"), F.col("fingerprint")))
    tiles = (
        _tile_skewed_anchors(replicas, tile_side)
        .repartition("anchor", "tile")
        .groupBy("anchor", "tile")
        .agg(
            home_fingerprints.alias("residents"),
            F.collect_list("fingerprint").alias("all"),
        )
        .filter((F.size("residents") > 0) & (F.size("all") > 1))
    )

    def find_edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Yield star forests that connect near-duplicates, rather than every matching pair."""
        edge_buffer, buffer_size = [], 0
        for batch in batches:
            for home_values, candidates in zip(batch["residents"], batch["all"]):
                distances = np.bitwise_count(
                    (home_values[:, None] ^ candidates).view(np.uint64)
                )
                left, right = np.nonzero(distances <= max_bits)
                edge_buffer.append(
                    np.column_stack([home_values[left], candidates[right]])
                )
                buffer_size += len(left) + 16
                if buffer_size >= _LINK_BATCH_SIZE:
                    yield build_star_forest(np.concatenate(edge_buffer))
                    edge_buffer, buffer_size = [], 0
        if edge_buffer:
            yield build_star_forest(np.concatenate(edge_buffer))

    edges = materialize(tiles.mapInPandas(find_edges, "node bigint, root bigint"))
    roots = connected_components(edges, "node", "root").withColumnRenamed(
        "node", "fingerprint"
    )
    joined = distinct_df.join(roots.hint("merge"), "fingerprint", "left")
    return stored(
        joined.withColumn("root", F.coalesce("root", "fingerprint")), "components"
    )


def _replicate_to_anchors(fingerprints: DataFrame, threshold: int) -> DataFrame:
    """Replicate each fingerprint to every anchor within range of either of its halves.

    The 32nd bit of each half is ignored, which is safe because it can only reduce distances.
    """
    halves = [F.shiftrightunsigned("fingerprint", shift) for shift in (0, _HALF_BITS)]
    words = F.array(*(half.bitwiseAND(2**_CODE_BITS - 1) for half in halves))
    flips = F.from_json(
        F.lit(json.dumps(_flips_by_syndrome(threshold))), "array<array<bigint>>"
    )
    anchor = F.shiftleft(F.col("half").cast("bigint"), _CODE_BITS) + F.expr(
        "word ^ flip"
    )
    return (
        fingerprints.select("*", F.posexplode(words).alias("half", "word"))
        .select(
            "*",
            F.posexplode(F.get(flips, _syndrome(F.col("word")))).alias(
                "nearness", "flip"
            ),
        )
        .select(
            "fingerprint",
            anchor.alias("anchor"),
            (F.col("nearness") == 0).alias("is_home"),
        )
    )


def _syndrome(word: Column) -> Column:
    """Return the XOR of the 1-based positions of the set bits. Codewords have syndrome 0."""
    syndrome = F.lit(0)
    for check_bit in range(_CHECK_BITS):
        mask = sum(1 << bit for bit in range(_CODE_BITS) if (bit + 1) >> check_bit & 1)
        syndrome += F.bit_count(word.bitwiseAND(mask)) % 2 * 2**check_bit
    return syndrome


def _flips_by_syndrome(threshold: int) -> list[list[int]]:
    """Return, per syndrome, the XOR masks that give the codewords within range, nearest first."""
    flips = [[] for _ in range(2**_CHECK_BITS)]
    for weight in range(_COVERING_RADIUS + threshold + 1):
        for bits in combinations(range(_CODE_BITS), weight):
            flips[reduce(xor, (bit + 1 for bit in bits), 0)].append(
                sum(1 << bit for bit in bits)
            )
    return flips


def _tile_skewed_anchors(replicas: DataFrame, tile_side: int) -> DataFrame:
    """Add `tile`, a block of a skewed anchor's comparison matrix of home vs. all fingerprints.

    Each fingerprint is replicated to one column of tiles, and home fingerprints also to one row.
    Home fingerprints are a minority, so the matrix has few rows and the rest need few replicas.
    """
    grid_sizes = replicas.groupBy("anchor").agg(
        F.ceil(F.count_if("is_home") / tile_side).alias("height"),
        F.ceil(F.count("*") / tile_side).alias("width"),
    )
    skewed_anchors = stored(grid_sizes.filter("width > 1"), "crowded-anchors")
    height, width = (F.greatest(dim, F.lit(1)) for dim in ("height", "width"))
    row_start = F.pmod(F.hash("fingerprint"), height) * width
    row_end = row_start + width - 1
    column = F.sequence(
        F.pmod(F.xxhash64("fingerprint"), width), height * width - 1, width
    )
    is_home = F.col("is_home")
    tiles = F.when(
        is_home, F.array_union(column, F.sequence(row_start, row_end))
    ).otherwise(column)
    return (
        replicas.join(skewed_anchors, "anchor", "left")
        .withColumn("tile", F.explode(tiles))
        .withColumn("is_home", is_home & F.col("tile").between(row_start, row_end))
        .select(*replicas.columns, "tile")
    )
