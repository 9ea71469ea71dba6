"""Tests for column expressions, using cases that can be verified by hand."""

import json
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from isotherm.functions import clock, geo, units, wind
from isotherm.functions.json_text import with_json_object, with_json_types
from isotherm.functions.names import normalize_name
from isotherm.functions.solar import solar_radiation
from isotherm.sources.tables import literal_table


@pytest.fixture(scope="module")
def check(spark):
    """Return a helper that checks expressions against `(*inputs, *expected)` tuples."""

    def assert_cases(
        schema: str, expressions: list, cases: list[tuple], tolerance: float = 1e-6
    ) -> None:
        inputs = [case[: -len(expressions)] for case in cases]
        results = literal_table(spark, inputs, schema).select(*expressions).collect()
        for case, result in zip(cases, results, strict=True):
            assert tuple(result) == pytest.approx(
                case[-len(expressions) :], abs=tolerance
            ), case

    return assert_cases


def test_solar_radiation(check):
    cases = [
        (0, 37.5, 173, 12, 4773588.58),
        (40, 37.5, 173, 12, 4544456.33),
        (100, 37.5, 173, 12, 1193397.15),
        (0, 0, 81, 12, 4920840.00),
        (0, 37.5, 173, 0, 0),
        (0, 80, 355, 12, 0),
        (None, 37.5, 173, 0, None),
    ]
    check(
        "c double, lat double, n int, h double",
        [solar_radiation("c", "lat", "n", "h")],
        cases,
        0.01,
    )


def test_wind_speed_and_both_direction_conventions(check):
    expressions = [
        wind.wind_speed(),
        wind.wind_direction(),
        wind.wind_direction(convention="compass"),
    ]
    cases = [
        (3, 4, 5, 233.130102, 216.869898),
        (1, 0, 1, 180, 270),
        (0, 1, 1, 270, 180),
        (-1, 0, 1, 0, 90),
        (0, -1, 1, 90, 0),
        (0, 0, 0, 180, 180),
        (-0.0, -0.0, 0, 180, 180),
        (0, None, None, None, None),
    ]
    check("u10 double, v10 double", expressions, cases)


def test_wind_components_round_trip_through_speed_and_bearing(check):
    components = wind.wind_components(
        wind.wind_speed(), wind.wind_direction(convention="compass")
    )
    check(
        "u10 double, v10 double",
        list(components.values()),
        [(3, 4, 3, 4), (-2, 0.5, -2, 0.5)],
    )


def test_time_features_use_365_day_year(check):
    cases = [
        (1704067200, 0, 0, 1, 1123200, 0.221922, 0.975065),
        (1718964000, 36000, 0.5, -0.866025, 16020000, -0.050187, -0.998740),
        (-21600, 64800, -1, 0, 31514400, -0.004304, 0.999991),
    ]
    check("date_unix bigint", list(clock.time_features().values()), cases)


def test_local_day_and_hour(check):
    expressions = [
        clock.local_day_of_year("t", "shift"),
        clock.local_decimal_hour("t", "shift"),
    ]
    cases = [
        (1718964000, 7200, 173, 12),
        (1735689600, -1800, 366, 23.5),
        (1735686000, 3600, 1, 0),
        (2**63 - 1, 1, None, None),
    ]
    check("t bigint, shift bigint", expressions, cases)


def test_time_formatting_uses_utc_even_in_session_dst_gap(check):
    cases = [
        (1710037800, "2024-03-10T02:30:00", "02:30:00", 2),
        (-1, "1969-12-31T23:59:59", "23:59:59", 23),
        (2**31, "2038-01-19T03:14:08", "03:14:08", 3),
        (864 * 10**15, None, None, 0),
        (None, None, None, None),
    ]
    check(
        "t bigint",
        [clock.iso_text("t"), clock.clock_text("t"), clock.utc_hour("t")],
        cases,
    )


def test_parse_iso_accepts_only_complete_valid_timestamps(check):
    valid_cases = [("1970-01-01T01:00:00", 3600), ("1970-01-01T01:00:00Z", 3600)]
    valid_cases += [
        ("1970-01-01T01:00:00+01:00", 0),
        ("1970-01-01T00:00:00-03:30", 12600),
    ]
    invalid_inputs = [
        "",
        "1970-01-01",
        "1970-01-01 01:00:00",
        "1970-02-29T00:00:00",
        None,
    ]
    invalid_inputs += [
        "1970-01-01T24:00:00",
        "1970-01-01T00:00:00+99:00",
        " 1970-01-01T00:00:00",
    ]
    cases = valid_cases + [(text, None) for text in invalid_inputs]
    check("text string", [F.unix_seconds(clock.parse_iso("text"))], cases)


def test_unit_conversions(check):
    converters = (
        units.kelvin_to_celsius,
        units.hpa_to_pa,
        units.percent_to_fraction,
        units.per_ten_thousand,
    )
    check(
        "x double",
        [convert("x") for convert in converters],
        [(300, 26.85, 30000, 3, 0.03)],
    )
    cases = [(0.5, 1, 1.5), (None, 1, 1), (None, None, 0)]
    check(
        "rain double, snow double", [units.total_precipitation("rain", "snow")], cases
    )


def test_distance_across_antimeridian_and_pole(check):
    km_per_degree = math.radians(geo.EARTH_RADIUS_KM)
    cases = [
        (0, 179.5, 0, -179.5, km_per_degree),
        (89.5, 0, 89.5, 180, km_per_degree),
        (0, 0, 0, 180, 180 * km_per_degree),
        (5, 5, 5, 5, 0),
        (5, None, 5, 5, None),
    ]
    check("a double, b double, c double, d double", [geo.distance_km(*"abcd")], cases)


def test_geo_point_requires_two_numeric_coordinates(check):
    point = geo.geo_point("lat", "lon")
    cases = [
        ("37.5", "15", 37.5, 15),
        ("37.5", "east", None, None),
        (None, "15", None, None),
    ]
    check("lat string, lon string", [point.lat, point.lon], cases)


def test_normalize_name_preserves_accents(check):
    cases = [
        (" CAFE\N{COMBINING ACUTE ACCENT} ", "café"),
        ("Cafe", "cafe"),
        (None, None),
    ]
    check("name string", [normalize_name("name")], cases)


JSON_VALUES = st.recursive(
    st.sampled_from([None, True, 0, -3, 2.5, 1e30, "", "1", "NaN", '"}']),
    lambda inner: st.lists(inner, max_size=2)
    | st.dictionaries(st.sampled_from("abc"), inner),
    max_leaves=6,
)


@st.composite
def damaged_json(draw) -> str:
    """Generate JSON text with up to two characters replaced at a random offset."""
    text = json.dumps(
        draw(st.dictionaries(st.sampled_from("abc"), JSON_VALUES) | JSON_VALUES)
    )
    offset = draw(st.integers(0, len(text)))
    return (
        text[:offset]
        + draw(st.text('{}[],:" x', max_size=2))
        + text[offset + draw(st.integers(0, 2)) :]
    )


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=["too_slow", "data_too_large", "large_base_example"],
)
@given(st.lists(damaged_json(), min_size=80, max_size=80))
def test_json_parsing_is_as_strict_as_stdlib(spark, json_strings):
    def get_number(value, *path):
        for key in path:
            value = value.get(key) if isinstance(value, dict) else None
        return value if type(value) in (int, float) else None

    df = literal_table(spark, [(text,) for text in json_strings], "text string")
    df = with_json_types(
        with_json_object(df, "text", "a double, b struct<c: double>", "o"), "text", "t"
    )
    type_names = {int: "number", float: "number", str: "string", type(None): "null"}
    for text, is_object, a, c, types in df.select(
        "text", F.isnotnull("o"), "o.a", "o.b.c", "t"
    ).collect():
        try:
            parsed = json.loads(text)
        except ValueError:
            parsed = None
        assert is_object == isinstance(parsed, dict), text
        assert (a, c) == (get_number(parsed, "a"), get_number(parsed, "b", "c")), text
        assert types == (
            {key: type_names.get(type(v), "other") for key, v in parsed.items()}
            if is_object
            else None
        )


def test_json_parsing_rejects_envelope_injection_and_allows_duplicate_keys(spark):
    # These suffixes deliberately make the JSON malformed.
    suffixes = [
        '],"x":[1',
        '],"closed":true} junk',
        '],"content":[{"a":1}',
        ",{}",
        "]}",
        ",{}]}",
    ]
    cases = {'{"a":1}' + suffix: (None, None) for suffix in suffixes}
    cases['{"a":1,"u":1,"u":"2","b":{"c":"x"}}'] = (
        1,
        {"a": "number", "u": "string", "b": "other"},
    )
    cases['{"a":2,"a":1,"x":{"k":1,"k":2}}'] = (1, {"a": "number", "x": "other"})
    cases[json.dumps({"a": 1, "s": '"\\' * 50_000})] = (
        1,
        {"a": "number", "s": "string"},
    )
    df = literal_table(spark, [(text,) for text in cases], "text string")
    df = with_json_object(df, "text", "a double, b struct<c: double>", "o")
    results = with_json_types(df, "text", "t").select("text", "o.a", "t").collect()
    assert {text: (a, types) for text, a, types in results} == cases
