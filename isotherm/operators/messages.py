"""JSON serialization of the streaming jobs' observation, feature and forecast messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions import all_not_null
from isotherm.functions.clock import iso_text
from isotherm.functions.json_text import with_json_object, with_json_types
from isotherm.operators.features import MEASURED_INPUTS, WEATHER_INPUTS
from isotherm.schemas import LABEL_COLUMN, LAG_COLUMNS, POINT_COLUMNS, wire_name
from isotherm.workspace import materialize

_COMMON_FIELDS = (*POINT_COLUMNS, "date_unix", "city", "timestamp")
OBSERVATION_FIELDS = (
    *_COMMON_FIELDS,
    *WEATHER_INPUTS,
    "wind_deg",
    "humidity",
    "tp",
    "t2m",
)
FEATURE_FIELDS = (
    *_COMMON_FIELDS,
    *WEATHER_INPUTS,
    "humidity",
    "tp",
    "t2m",
    *LAG_COLUMNS,
)
FORECAST_FIELDS = (*_COMMON_FIELDS, LABEL_COLUMN)
FORECAST_KEY = (*POINT_COLUMNS, "date_unix")

# The scorer does not use precipitation, so its schema omits it.
SCORER_FIELDS = tuple(name for name in FEATURE_FIELDS if name != "tp")

_TEXT_FIELDS = ("city", "timestamp")
_JSON_TYPES = ("number", "string", "null", "other")


def encode_message(
    df: DataFrame, fields: Sequence[str], key: Column | None = None
) -> DataFrame:
    """Serialize `fields` into topic records with a JSON object value, omitting null fields."""
    return df.withColumn(
        "timestamp", F.concat(iso_text("date_unix"), F.lit("Z"))
    ).select(
        "record_id",
        "received_at",
        (F.lit(None) if key is None else key).cast("string").alias("record_key"),
        _to_json(fields).alias("record_value"),
    )


def decode_message(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse JSON `fields` into columns and add `is_object`. Missing or mistyped fields are null."""
    schema = ", ".join(
        f"`{wire_name(name)}` {'string' if name in _TEXT_FIELDS else 'double'}"
        for name in fields
    )
    message = F.col("message")
    return (
        with_json_object(records, "record_value", schema, "message")
        .withColumns({name: message[wire_name(name)] for name in fields})
        .withColumns(
            {
                "date_unix": F.col("date_unix").try_cast("bigint"),
                "is_object": all_not_null(message),
            }
        )
        .drop("message")
    )


def encode_observations(observations: DataFrame) -> DataFrame:
    return encode_message(observations, OBSERVATION_FIELDS)


def decode_observations(records: DataFrame) -> DataFrame:
    decoded = decode_message(records, OBSERVATION_FIELDS)
    return decoded.withColumnRenamed("timestamp", "acquisition_timestamp")


def encode_features(features: DataFrame) -> DataFrame:
    return encode_message(features, FEATURE_FIELDS, key=F.col("city"))


def decode_features(records: DataFrame) -> DataFrame:
    """Parse the scorer's fields and add a rejection `reason`, null iff the record can be scored."""
    missing_fields = [
        F.when(F.col(name).isNull(), wire_name(name)) for name in MEASURED_INPUTS
    ]
    reason = F.when(~F.col("is_object"), "malformed").when(
        ~all_not_null(*MEASURED_INPUTS),
        F.concat(F.lit("missing "), F.concat_ws(",", *missing_fields)),
    )
    return decode_message(records, SCORER_FIELDS).withColumn("reason", reason)


def encode_forecasts(forecasts: DataFrame) -> DataFrame:
    return encode_message(forecasts, FORECAST_FIELDS, key=_to_json(FORECAST_KEY))


def decode_forecasts(records: DataFrame) -> DataFrame:
    return decode_message(records, FORECAST_FIELDS).withColumnRenamed(
        "timestamp", "timestamp_text"
    )


def audit_schema(
    records: DataFrame, declared_fields: Sequence[str] = SCORER_FIELDS
) -> DataFrame:
    """Count how often each declared or observed field has each JSON type or is absent."""
    declared_fields = [wire_name(name) for name in declared_fields]
    objects = with_json_types(records, "record_value", "types").filter(
        all_not_null("types")
    )
    counts = materialize(
        objects.select(
            F.posexplode_outer("types").alias("position", "field_name", "type")
        )
        .groupBy("field_name")
        .agg(
            # Count each object once, under its first field (a null field if the object is empty).
            F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("objects"),
            *[
                F.count_if(F.col("type") == json_type).alias(f"as_{json_type}")
                for json_type in _JSON_TYPES
            ],
        )
    )
    expected = records.sparkSession.tvf.explode(F.lit(declared_fields)).toDF(
        "field_name"
    )
    type_counts = [F.col(f"as_{json_type}") for json_type in _JSON_TYPES]
    total_objects = counts.agg(F.sum("objects")).first()[0] or 0
    return (
        counts.filter(all_not_null("field_name"))
        .join(expected, "field_name", "full")
        .fillna(0)
        .select(
            "field_name",
            F.col("field_name").isin(declared_fields).alias("is_declared"),
            *type_counts,
            (total_objects - sum(type_counts)).alias("absent"),
        )
    )


def _to_json(fields: Sequence[str]) -> Column:
    payload = F.struct(*[F.col(name).alias(wire_name(name)) for name in fields])
    return F.to_json(payload, {"ignoreNullFields": "true"})
