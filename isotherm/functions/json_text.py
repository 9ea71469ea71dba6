"""Strict parsing of JSON objects received from external systems.

Spark's parsers stop after the first value, so they accept trailing garbage. To detect it, the input
is wrapped in an array and followed by a sentinel element, which is reached only if the input ends
cleanly. The sentinel and the array use a random key, so the input cannot spoof them. If an object
has duplicate keys, the last value is used.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions import ColumnOrName

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "doubtful",
}

_SENTINEL_KEY = f"seal_{uuid.uuid4().hex}"
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'


def with_json_object(
    df: DataFrame, json_col: str, schema: str, output_col: str
) -> DataFrame:
    """Parse `json_col` with `schema` and add the result as the struct column `output_col`.

    The struct is null unless the input is exactly one JSON object. A field that is missing or has
    the wrong type is set to null without affecting the other fields.
    """

    def extract_object(parsed: Column) -> Column:
        # Type mismatches and syntax errors both mark a record corrupt; reparse only those records.
        is_well_formed = (
            parsed.doubtful.isNull() | _parse(parsed.doubtful).doubtful.isNull()
        )
        return F.when(
            _has_valid_sentinel(parsed) & is_well_formed,
            F.get(parsed[_SENTINEL_KEY], 0).dropFields(_SENTINEL_KEY),
        )

    return _with_column_evaluated_once(
        df, output_col, _parse(_wrap_with_sentinel(json_col), schema), extract_object
    )


def with_json_types(df: DataFrame, json_col: str, output_col: str) -> DataFrame:
    """Add a map from each top-level field of `json_col` to 'number', 'string', 'null' or 'other'.

    The map is null unless the input is exactly one JSON object.
    """
    # 1 and "1" are identical when parsed as strings, so prefix every JSON string with "s" first.
    prefixed_json = F.regexp_replace(json_col, _JSON_STRING, '"s$1"')

    def infer_field_types(parsed: Column) -> Column:
        is_object = _has_valid_sentinel(parsed) & parsed.doubtful.isNull()
        fields = F.from_json(F.when(is_object, prefixed_json), "map<string, string>")
        return F.transform(
            F.array(F.reverse(F.map_entries(fields))), _build_field_type_map
        )[0]

    return _with_column_evaluated_once(
        df, output_col, _parse(_wrap_with_sentinel(json_col)), infer_field_types
    )


def _build_field_type_map(entries: Column) -> Column:
    def to_type_entry(entry: Column) -> Column:
        first_char = F.left(entry.value, F.lit(1))
        json_type = F.when(first_char.isNull(), "null").when(
            first_char == "s", "string"
        )
        json_type = json_type.when(
            first_char.isin("{", "[", "t", "f"), "other"
        ).otherwise("number")
        return F.struct(F.substr(entry.key, F.lit(2)), json_type)

    keys = entries["key"]
    first_per_key = F.filter(
        entries, lambda entry, index: F.array_position(keys, entry.key) == index + 1
    )
    deduplicated = F.when(
        F.size(F.array_distinct(keys)) < F.size(keys), first_per_key
    ).otherwise(entries)
    return F.map_from_entries(F.transform(deduplicated, to_type_entry))


def _wrap_with_sentinel(json_col: ColumnOrName) -> Column:
    return F.concat(
        F.lit(f'{{"{_SENTINEL_KEY}":['),
        json_col,
        F.lit(f',{{"{_SENTINEL_KEY}":true}}]}}'),
    )


def _parse(wrapped_json: Column, *fields: str) -> Column:
    element_schema = ", ".join([*fields, f"{_SENTINEL_KEY} boolean"])
    return F.from_json(
        wrapped_json,
        f"{_SENTINEL_KEY} array<struct<{element_schema}>>, doubtful string",
        _STRICT_JSON_OPTIONS,
    )


def _has_valid_sentinel(parsed: Column) -> Column:
    return (F.array_size(parsed[_SENTINEL_KEY]) == 2) & F.get(parsed[_SENTINEL_KEY], 1)[
        _SENTINEL_KEY
    ]


def _with_column_evaluated_once(
    df: DataFrame,
    output_col: str,
    parsed: Column,
    transform_fn: Callable[[Column], Column],
) -> DataFrame:
    """Add `transform_fn(parsed)` via a generator so downstream filters don't reparse the JSON."""
    return df.withColumn(
        output_col, F.explode_outer(F.transform(F.array(parsed), transform_fn))
    )
