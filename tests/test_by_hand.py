"""Test queries against hand-computed results on small synthetic city and grid datasets."""

from datetime import date
from math import cos, radians, sqrt

import pyarrow.parquet as pq
import pytest

from isotherm.jobs.scoring import backfill
from isotherm.models.polynomial import Polynomial, Term
from isotherm.plans import catalog
from isotherm.schemas import TABLE_SCHEMAS
from tests.support import (
    make_arrow_table,
    make_dataframe,
    message,
    collect_sorted_tuples,
)

HOUR, DAY = 3600, date(1970, 1, 1)
STATION_COORDINATES = {
    "A": {"latitude": 0.1, "longitude": 0.1},
    "B": {"latitude": -0.5, "longitude": 0.1},
}


def record(
    city: str, hour: float, celsius: float, column: str = "t2m", **extra_fields
) -> dict:
    date_unix = round(hour * HOUR)
    return {
        "city": city,
        **STATION_COORDINATES[city],
        "date_unix": date_unix,
        column: celsius + 273.15,
        **extra_fields,
    }


def make_temperature_row(latitude: float, hour: int, celsius: float) -> dict:
    coordinates = {"latitude": latitude, "longitude": -0.25}
    return {**coordinates, "date_unix": hour * HOUR, "t2m": celsius + 273.15}


INPUT_TABLES = {
    "stations": [
        {"seq": n, "name": name, **STATION_COORDINATES.get(name, {})}
        for n, name in enumerate("ABC")
    ],
    "observations": [
        record("A", 0, 10, wind_speed=0.2, wind_deg=90, tp=1, humidity=40, msl=1000),
        record("A", 1, 18, wind_speed=3, wind_deg=355, tp=2, humidity=60),
        record("A", 1.5, 99),
        record("A", 2, 12, wind_speed=4, wind_deg=5),
        record("A", 3, 12, wind_speed=10, wind_deg=180, msl=990),
        record("B", 0, -100),
    ],
    "forecasts": [
        record("A", hour, celsius, "t2m_future_1h")
        for hour, celsius in ((0, 0), (0, 15), (1, 16))
    ],
    "grid_history": [
        *(
            make_temperature_row(60, hour, celsius)
            for hour, celsius in ((0, -2), (0, -2), (1, -1), (24, -4))
        ),
        make_temperature_row(60.5, 0, 20),
    ],
}

KELVIN_OFFSET = 273.15
LATITUDE_WEIGHT = cos(radians(60.5))

EXPECTED = {
    "city_daily_summary": [
        ("A", DAY, 4, 10, 18, 13, 1, 3, 10, 50),
        ("B", DAY, 1, -100, -100, -100, 0, None, None, None),
    ],
    "country_temperature_rollup": [
        (*grain, 2, 5, KELVIN_OFFSET - 48 / 5, KELVIN_OFFSET - 100, KELVIN_OFFSET + 18)
        for grain in (("country", "unknown", None), ("country_day", "unknown", DAY))
    ]
    + [
        (
            "total",
            None,
            None,
            2,
            5,
            KELVIN_OFFSET - 48 / 5,
            KELVIN_OFFSET - 100,
            KELVIN_OFFSET + 18,
        )
    ],
    "map_tile_temperatures": [
        (tile_size, tile_row, 0, hour * HOUR, 1, celsius, celsius, celsius)
        for tile_size, south_row in ((0.25, -2), (1, -1), (4, -1))
        for tile_row, hour, celsius in (
            (south_row, 0, -100),
            (0, 0, 10),
            (0, 1, 18),
            (0, 2, 12),
            (0, 3, 12),
        )
    ],
    "daily_extreme_cities": [
        (DAY, "coldest", 1, "B", -100),
        (DAY, "coldest", 2, "A", 10),
        (DAY, "warmest", 1, "A", 18),
        (DAY, "warmest", 2, "B", -100),
    ],
    "wind_rose": [("A", -1, 0, 1, 0.25), ("A", 0, 2, 2, 0.5), ("A", 8, 4, 1, 0.25)],
    "rolling_weather_trends": [
        (
            "A",
            0,
            1,
            KELVIN_OFFSET + 10,
            KELVIN_OFFSET + 10,
            KELVIN_OFFSET + 10,
            None,
            None,
        ),
        (
            "A",
            HOUR,
            2,
            KELVIN_OFFSET + 14,
            KELVIN_OFFSET + 10,
            KELVIN_OFFSET + 18,
            None,
            None,
        ),
        (
            "A",
            2 * HOUR,
            3,
            KELVIN_OFFSET + 40 / 3,
            KELVIN_OFFSET + 10,
            KELVIN_OFFSET + 18,
            None,
            None,
        ),
        (
            "A",
            3 * HOUR,
            4,
            KELVIN_OFFSET + 13,
            KELVIN_OFFSET + 10,
            KELVIN_OFFSET + 18,
            None,
            -10,
        ),
        (
            "B",
            0,
            1,
            KELVIN_OFFSET - 100,
            KELVIN_OFFSET - 100,
            KELVIN_OFFSET - 100,
            None,
            None,
        ),
    ],
    "search_nearby_observations": [
        (record_id, 5 - record_id, "A", hour * HOUR, 0, celsius)
        for record_id, (hour, celsius) in enumerate(
            [(0, 10), (1, 18), (1.5, 99), (2, 12), (3, 12)]
        )
    ],
    "coarsen_history": [
        (
            60,
            -1,
            DAY,
            2,
            3,
            KELVIN_OFFSET + (20 * LATITUDE_WEIGHT - 1.5) / (1 + LATITUDE_WEIGHT),
            KELVIN_OFFSET - 2,
            KELVIN_OFFSET + 20,
        ),
        (
            60,
            -1,
            date(1970, 1, 2),
            1,
            1,
            KELVIN_OFFSET - 4,
            KELVIN_OFFSET - 4,
            KELVIN_OFFSET - 4,
        ),
    ],
    "temperature_anomalies": [
        (0, 60, -0.25, 2, KELVIN_OFFSET - 3, 1, 1 / sqrt(2)),
        (0, 60.5, -0.25, 1, KELVIN_OFFSET + 20, 0, None),
        (HOUR, 60, -0.25, 1, KELVIN_OFFSET - 1, 0, None),
        (24 * HOUR, 60, -0.25, 2, KELVIN_OFFSET - 3, -1, -1 / sqrt(2)),
    ],
    "heating_cooling_degree_hours": [
        (60, -0.25, "1970-01", 3, 20 + 19 + 22, 0, 3, 2),
        (60.5, -0.25, "1970-01", 1, 0, 2, 0, 0),
    ],
    "history_gaps": [(60, -0.25, 2 * HOUR, 22, 0)],
    "flag_suspect_readings": [
        ("A", HOUR, 1, KELVIN_OFFSET + 18, False, True, False),
        ("B", 0, 5, KELVIN_OFFSET - 100, True, False, False),
    ],
    "station_outages": [("B", HOUR, 3, True)],
    "warmup_status": [
        ("A", 3 * HOUR, 4, "ready"),
        ("B", 0, 1, "silent"),
        ("C", None, 0, "never_seen"),
    ],
    "forecast_skill_by_city": [("A", 2, 0.5, 3.5, sqrt(12.5), sqrt(50), 0.5)],
    "forecast_error_by_conditions": [
        (hour, sky, *metrics)
        for hour, metrics in (
            ("01", (1, -3, 3, 3)),
            ("02", (1, 4, 4, 4)),
            ("all", (2, 0.5, 3.5, sqrt(12.5))),
        )
        for sky in ("all", "unknown")
    ],
    "forecast_bias_correction": [
        ("A", 0, 0, 0, KELVIN_OFFSET + 15),
        ("A", HOUR, 1, -3, KELVIN_OFFSET + 19),
    ],
    "forecast_coverage": [("A", DAY, 1, 2, 1, 2, 1)],
}


def registry(*entries: tuple) -> list[dict]:
    fields = ("name", "latitude", "longitude", "altitude")
    return [
        {"seq": seq, **dict(zip(fields, entry))} for seq, entry in enumerate(entries)
    ]


def forecast(city: str, hour: float, celsius: float) -> dict:
    return record(city, hour, celsius, "t2m_future_1h")


def make_grid_row(latitude: float, longitude: float, hour: int = 0, **measures) -> dict:
    return {
        "latitude": latitude,
        "longitude": longitude,
        "date_unix": hour * HOUR,
        **measures,
    }


KM_PER_DEGREE = radians(1) * 6371

# Queries that need custom inputs: query name -> (input tables, expected rows).
CUSTOM_INPUT_CASES = {
    "fill_history_gaps": (
        {
            "grid_history": [
                make_temperature_row(60, 0, 0),
                make_temperature_row(60, 3, 6),
                make_temperature_row(60, 8, 1),
            ]
        },
        [
            (0, 60, -0.25, KELVIN_OFFSET, "stored"),
            (HOUR, 60, -0.25, KELVIN_OFFSET + 2, "interpolated"),
            (2 * HOUR, 60, -0.25, KELVIN_OFFSET + 4, "interpolated"),
            (3 * HOUR, 60, -0.25, KELVIN_OFFSET + 6, "stored"),
            *((hour * HOUR, 60, -0.25, None, "missing") for hour in range(4, 8)),
            (8 * HOUR, 60, -0.25, KELVIN_OFFSET + 1, "stored"),
        ],
    ),
    "wind_speed_direction": (
        {
            "grid_history": [
                make_grid_row(0, 0, hour, u10=eastward, v10=northward)
                for hour, (eastward, northward) in enumerate(
                    [(2, 0), (0, -3), (0, 0), (1, float("nan"))]
                )
            ]
        },
        [
            (0, 0, 0, 2, 180, 270),
            (HOUR, 0, 0, 3, 90, 0),
            (2 * HOUR, 0, 0, 0, 180, 180),
            (3 * HOUR, 0, 0, None, None, None),
        ],
    ),
    "nearest_grid_point": (
        {
            "stations": registry(
                ("Across", 0, 179.9), ("Tied", 0, 0.25), ("Far", 9, 9), ("No",)
            ),
            "grid_history": [
                make_grid_row(0, longitude) for longitude in (-180, 179.75, 0, 0.5)
            ],
        },
        [
            (0, 0, -180, 0.1 * KM_PER_DEGREE),
            (1, 0, 0, 0.25 * KM_PER_DEGREE),
            (2, None, None, None),
            (3, None, None, None),
        ],
    ),
    "interpolate_grid_to_cities": (
        {
            "stations": registry(("A", 0.125, 0.0625)),
            "grid_history": [
                make_grid_row(0, 0, t2m=270),
                make_grid_row(0, 0.25, t2m=278),
                make_grid_row(0.25, 0, t2m=280),
                make_grid_row(0.25, 0.25, t2m=296),
                make_grid_row(0, 0, hour=1, t2m=270),
            ],
        },
        [("A", 0, (272 + 284) / 2)],
    ),
    "training_regions": (
        {
            "stations": registry(
                ("A", 0, 0.1), ("B", 0, 0.2), ("C", 0, 0.3), ("D", -0.1, 0.5)
            )
        },
        [
            *((city, 0, 3, 0, 0, 0, 0.5) for city in "ABC"),
            ("D", 3, 1, 0, 0.5, -0.25, 0.5),
        ],
    ),
    "station_reanalysis_bias": (
        {
            "observations": [
                record("A", 0.5, 11),
                record("A", 1.5, 19),
                record("B", 0, 0),
            ],
            "grid_history": [
                make_grid_row(0, 0, 0, t2m=KELVIN_OFFSET + 10),
                make_grid_row(0, 0, 1, t2m=KELVIN_OFFSET + 12),
            ],
        },
        [("A", "t2m", 2, 4, 5, 1)],
    ),
    "registry_duplicates": (
        {
            "stations": registry(
                ("Öd", 1, 2), (" o\u0308d", 1, 2), ("Öd", 1), ("Od", 1, 2)
            )
        },
        [
            (0, "öd", 3, 0, True, True),
            (1, "öd", 3, 0, False, True),
            (2, "öd", 3, 0, True, False),
        ],
    ),
    "attach_elevation": (
        {
            "stations": registry(
                ("A", 1.004, -2.004), ("B", 1, -2, 7), ("C", 1.006, -2)
            ),
            "elevations": [
                {
                    "sample_id": sample_id,
                    "latitude": 1,
                    "longitude": -2,
                    "elevation": metres,
                }
                for sample_id, metres in ((5, 50), (4, 40))
            ],
        },
        [(0, 4, 40, 40), (1, 4, 40, 7), (2, None, None, None)],
    ),
    "grid_overwrite_audit": (
        {
            "grid_messages": [
                message(280),
                message(283, message_no=2),
                message(283, path="b.grib"),
            ]
        },
        [("a.grib", "2t", 2, 0, 1, 1, 3), ("b.grib", "2t", 1, 1, 0, 0, None)],
    ),
    "extract_grid_requests": (
        {
            "grid_messages": [
                message(280),
                message(283, path="b.grib"),
                message(290, message_no=2, data_time=600),
            ],
            "extract_requests": [
                {"request_id": request_id, "filename": filename, "area": area}
                | {"variables": ["2m_temperature"], "times": ["00:00", "00:00"]}
                | {"years": ["2024"], "months": ["01"], "days": ["01"]}
                for request_id, (filename, area) in enumerate(
                    [
                        ("corner", [1, 2, 0, 3]),
                        ("beside", [1, 3, 0, 4]),
                        ("swapped", [0, 2, 1, 3]),
                    ]
                )
            ],
        },
        [(0, "corner", 1_704_067_200, 1, 2, "2t", 283)],
    ),
    "stream_heating_switches": (
        {
            "forecasts": [
                forecast("A", hour, celsius)
                for hour, celsius in ((0, 6), (1, 4), (2, 9), (2, 6), (5, 8), (6, 6))
            ]
        },
        [
            ("A", HOUR, "on", KELVIN_OFFSET + 4),
            ("A", 5 * HOUR, "off", KELVIN_OFFSET + 8),
        ],
    ),
    "stream_precipitation_spells": (
        {
            "observations": [
                record("A", hour, 0, tp=precipitation)
                for hour, precipitation in ((0, 1), (0.5, 3), (2, 2), (3, 0), (5, 4))
            ]
        },
        [("A", 0, 2 * HOUR, 2, 5, 3), ("A", 5 * HOUR, 5 * HOUR, 1, 4, 4)],
    ),
    "stream_latest_conditions": (
        {
            "observations": [
                record("A", 2, 12, wind_speed=4),
                record("A", 1, 9, humidity=50),
            ],
            "forecasts": [forecast("B", 1, 5), forecast("B", 1, 6)],
        },
        [
            ("A", 2 * HOUR, 12, None, 4, None, None),
            ("B", None, None, None, None, 2 * HOUR, 6),
        ],
    ),
    "stream_verify_forecasts": (
        {
            "observations": [
                record("A", 1.5, 20),
                record("A", 1.25, 10),
                record("B", 1, 0),
            ],
            "forecasts": [
                forecast("A", 0.5, 0),
                forecast("A", 0.5, 12),
                forecast("A", 1, 9),
            ],
        },
        [("A", 0, KELVIN_OFFSET + 12, KELVIN_OFFSET + 10, 2)],
    ),
    "stream_hourly_samples": (
        {
            "observations": [
                record("A", 0.5, 2),
                record("A", 0.25, 1),
                {"date_unix": HOUR},
                {},
            ]
        },
        [("A", 0, 1, 900, KELVIN_OFFSET + 1, 2), ("unknown", HOUR, 2, HOUR, None, 1)],
    ),
}

EMPTY_INPUT_TOTALS = {
    "country_temperature_rollup": ("total", None, None, 0, 0, None, None, None),
    "evaluate_saved_model": ("all", 0, None, None, None, None),
    "forecast_error_by_conditions": ("all", "all", 0, None, None, None),
}


def result(spark, data_dir, query_name: str, input_tables: dict) -> list[tuple]:
    input_tables = input_tables | {
        "model_terms": [{"term_no": 0, "std_dev": 1, "coefficient": 1}]
    }
    for table_name in TABLE_SCHEMAS:
        rows = [
            {"record_id": record_id, **row}
            for record_id, row in enumerate(input_tables.get(table_name, []))
        ]
        pq.write_table(
            make_arrow_table(table_name, rows), data_dir / f"{table_name}.parquet"
        )
    return collect_sorted_tuples(catalog()[query_name](spark, str(data_dir)))


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows_for_shared_inputs(spark, tmp_path, name):
    expected = [pytest.approx(row, abs=1e-9) for row in EXPECTED[name]]
    assert result(spark, tmp_path, name, INPUT_TABLES) == expected


@pytest.mark.parametrize("name", CUSTOM_INPUT_CASES)
def test_query_returns_expected_rows_for_custom_inputs(spark, tmp_path, name):
    input_tables, expected = CUSTOM_INPUT_CASES[name]
    assert result(spark, tmp_path, name, input_tables) == [
        pytest.approx(row, abs=1e-9) for row in expected
    ]


@pytest.mark.parametrize("name", EMPTY_INPUT_TOTALS)
def test_empty_input_returns_grand_total_row(spark, tmp_path, name):
    assert result(spark, tmp_path, name, {}) == [EMPTY_INPUT_TOTALS[name]]


def test_backfill_of_one_city_preserves_other_cities(spark, tmp_path):
    def run_backfill(cities: str, celsius: float) -> list[tuple]:
        measures = dict.fromkeys(["wind_speed", "msl", "sp", "ssrd", "tcc"], 1.0)
        rows = [
            record(city, hour, 0, **measures) for city in cities for hour in range(4)
        ]
        model = Polynomial((Term((), 1.0, KELVIN_OFFSET + celsius),))
        forecasts_df = backfill(
            model, make_dataframe(spark, "observations", rows), str(tmp_path / "table")
        )
        return collect_sorted_tuples(forecasts_df.select("city", "forecast_celsius"))

    assert run_backfill("AB", 1) == [("A", 1), ("B", 1)]
    assert run_backfill("A", 2) == [("A", 2), ("B", 1)]
