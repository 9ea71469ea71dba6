"""Parse and validate raw weather API responses into observations in the history table's units."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions import all_not_null
from isotherm.functions.clock import iso_text, local_day_of_year, local_decimal_hour
from isotherm.functions.json_text import with_json_object
from isotherm.functions.solar import solar_radiation
from isotherm.functions.units import hpa_to_pa, percent_to_fraction, total_precipitation
from isotherm.operators.joins import Lookup
from isotherm.operators.picks import first_by
from isotherm.schemas import POINT_COLUMNS, TABLE_SCHEMAS, conform_to_schema

PAYLOAD_SCHEMA = """
    coord struct<lon: double, lat: double>,
    wind struct<speed: double, deg: double>,
    main struct<temp: double, sea_level: double, grnd_level: double, humidity: double>,
    clouds struct<`all`: double>,
    rain struct<`1h`: double>,
    snow struct<`1h`: double>,
    dt double,
    timezone double"""

# Payload fields that must contain a number for a response to be valid.
REQUIRED_PATHS = (
    "coord.lon",
    "coord.lat",
    "wind.speed",
    "wind.deg",
    "main.temp",
    "main.sea_level",
    "main.grnd_level",
    "main.humidity",
    "clouds.all",
    "dt",
    "timezone",
)

STATUS_VALID = "valid"
REJECTED_RESPONSE_SCHEMA = """
    response_id bigint, received_at timestamp, request_lat double, request_lon double,
    body string, status string, missing_fields string"""

_REQUEST_POSITION_COLUMNS = ("request_lat", "request_lon")


def parse_payload(responses: DataFrame) -> DataFrame:
    """Add the struct `payload`, which is null unless the body is one complete JSON object."""
    return with_json_object(responses, "body", PAYLOAD_SCHEMA, "payload")


def tag_station(responses: DataFrame, stations: DataFrame) -> DataFrame:
    """Add `is_registered` and `city` from the first registry entry at the request position."""
    entries = stations.filter(all_not_null(*POINT_COLUMNS)).select(
        *_alias_as_request_position(),
        "seq",
        F.lit(True).alias("is_registered"),
        F.nullif("name", F.lit("")).alias("city"),
    )
    station_lookup = Lookup.of(
        first_by(entries, _REQUEST_POSITION_COLUMNS, ["seq"]).drop("seq")
    )
    return station_lookup.attach_to(
        responses, _REQUEST_POSITION_COLUMNS, ["response_id"], "left"
    )


def tag_station_by_time(responses: DataFrame, periods: DataFrame) -> DataFrame:
    """Like `tag_station`, but look up `registry.entry_validity_periods` as of `received_at`.

    Also adds the `command_id` that created the entry. The number of periods per position is at
    most the number of name removals at that position plus one.
    """
    period_list = F.collect_list(
        F.struct("command_id", "seq", "since", "until", "name")
    )
    periods_by_position = periods.groupBy(*_alias_as_request_position()).agg(
        F.sort_array(period_list).alias("all")
    )

    def is_active(period: Column) -> Column:
        has_started = period.since.isNull() | (period.since <= F.col("received_at"))
        return has_started & (
            period.until.isNull() | (period.until > F.col("received_at"))
        )

    tagged = Lookup.of(periods_by_position).attach_to(
        responses, _REQUEST_POSITION_COLUMNS, ["response_id"], "left"
    )
    return tagged.withColumn("entry", F.get(F.filter("all", is_active), 0)).select(
        *responses.columns,
        F.when(all_not_null("entry"), True).alias("is_registered"),
        F.nullif("entry.name", F.lit("")).alias("city"),
        "entry.command_id",
    )


def classify_responses(responses: DataFrame, stations: DataFrame) -> DataFrame:
    """Tag each response with its station, then validate it with `classify_tagged`."""
    return classify_tagged(tag_station(responses, stations))


def classify_tagged(tagged: DataFrame) -> DataFrame:
    """Add the validation `status`, `missing_fields` and observation columns to each response.

    Only rejected responses keep their `body`.
    """
    missing_fields = F.concat_ws(
        ",", *[F.when(_payload_field(path).isNull(), path) for path in REQUIRED_PATHS]
    )
    status = (
        F.when(F.col("body").isNull(), "refused")
        .when(F.col("payload").isNull(), "malformed")
        .when(all_not_null("missing_fields"), "incomplete")
        .when(F.col("is_registered").isNull(), "unknown_station")
        .otherwise(STATUS_VALID)
    )
    classified = (
        parse_payload(tagged)
        .withColumn(
            "missing_fields",
            F.when(all_not_null("payload"), F.nullif(missing_fields, F.lit(""))),
        )
        .withColumn("status", status)
        .withColumn("body", F.when(F.col("status") != STATUS_VALID, F.col("body")))
    )
    return normalize_observations(classified).drop("is_registered")


def split_invalid(
    classified: DataFrame, *extra_columns: str
) -> tuple[DataFrame, DataFrame]:
    """Split classified responses into valid observations and rejected raw responses."""
    is_valid = F.col("status") == STATUS_VALID
    valid = classified.filter(is_valid).withColumns(
        {
            "record_id": F.col("response_id"),
            "acquisition_timestamp": iso_text("date_unix"),
        }
    )
    extra_fields = [
        f"{name} {dtype}" for name, dtype in classified.dtypes if name in extra_columns
    ]
    return (
        conform_to_schema(
            valid, ", ".join([TABLE_SCHEMAS["observations"], *extra_fields])
        ),
        conform_to_schema(classified.filter(~is_valid), REJECTED_RESPONSE_SCHEMA),
    )


def normalize_observations(parsed: DataFrame) -> DataFrame:
    """Flatten `payload` into measurement columns with the history table's names and units."""
    columns = {
        "longitude": _payload_field("coord.lon"),
        "latitude": _payload_field("coord.lat"),
        "wind_speed": _payload_field("wind.speed"),
        "wind_deg": _payload_field("wind.deg"),
        "t2m": _payload_field("main.temp"),
        "msl": hpa_to_pa(_payload_field("main.sea_level")),
        "sp": hpa_to_pa(_payload_field("main.grnd_level")),
        "humidity": _payload_field("main.humidity"),
        "tcc": percent_to_fraction(_payload_field("clouds.all")),
        "tp": total_precipitation(_payload_field("rain.1h"), _payload_field("snow.1h")),
        "ssrd": _solar_columns()["ssrd"],
        "date_unix": _payload_seconds("dt"),
    }
    return parsed.withColumns(columns).drop("payload")


def solar_estimates(responses: DataFrame) -> DataFrame:
    """Compute local day of year, hour and solar radiation for responses with the needed fields."""
    solar_columns = _solar_columns()
    return (
        parse_payload(responses)
        .filter(
            all_not_null(
                *map(_payload_field, ("coord.lat", "clouds.all", "dt", "timezone"))
            )
        )
        .withColumns(solar_columns)
        .select("response_id", *solar_columns)
    )


def _alias_as_request_position() -> list[Column]:
    return [
        F.col(axis).alias(alias)
        for axis, alias in zip(POINT_COLUMNS, _REQUEST_POSITION_COLUMNS)
    ]


def _solar_columns() -> dict[str, Column]:
    day = local_day_of_year(_payload_seconds("dt"), _payload_seconds("timezone"))
    hour = local_decimal_hour(_payload_seconds("dt"), _payload_seconds("timezone"))
    radiation = solar_radiation(
        _payload_field("clouds.all"), _payload_field("coord.lat"), day, hour
    )
    return {"day_of_year": day, "local_hour": hour, "ssrd": radiation}


def _payload_seconds(path: str) -> Column:
    return _payload_field(path).try_cast("bigint")


def _payload_field(path: str) -> Column:
    return F.col(f"payload.{path}")
