"""Small synthetic tables covering edge cases that are rare in real data.

Locations lie at the pole, on both sides of the antimeridian and around (0, 0). Timestamps straddle
the Unix epoch, which is also a block, mask, day and month boundary. The data is skewed so that one
city holds a third of the records, and many strings are deliberately malformed.
"""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from isotherm.models.polynomial import polynomial_terms
from isotherm.operators.extracts import SHORT_NAMES
from isotherm.operators.features import INPUTS
from isotherm.schemas import MEASURES
from tests.support import make_arrow_table

HOUR = 3600
HOURS = [*range(-40, 40), 719, 721, *range(2155, 2166)]
CELL_ORIGINS = [(-0.25, -0.25), (-17.25, 179.5), (-17.25, -180.0), (89.75, 10.0)]
POINTS = [
    (lat + dlat, lon + dlon)
    for lat, lon in CELL_ORIGINS
    for dlat in (0, 0.25)
    for dlon in (0, 0.25)
]
CITIES = {
    "Hub": (-17.1, 179.99),
    "Across": (-17.11, -179.97),
    "Twin": (-17.1, 179.99),
    "Triplet": (-17.1, 179.99),
    "Inland": (-17.2, 179.85),
    "Polar": (89.97, 10.1),
    "Other side": (89.95, -170.0),
    "Zero": (0.0, 0.0),
    "Midway": (-0.125, -0.125),
    "Café": (-0.2, -0.01),
    "Café": (-0.1, -0.02),
    "unknown": (-0.05, -0.1),
    "\U0001f327": (45.0, 45.0),
    "Ａ": (45.1, 45.0),
    "": (50.0, 50.0),
}


def write_edge_case_tables(output_dir: Path) -> None:
    generators = [
        grid_messages,
        grid_history,
        extract_requests,
        stations,
        station_commands,
        gazetteer,
        elevations,
        responses,
        observations,
        feature_messages,
        forecasts,
        model_terms,
    ]
    for generator in generators:
        rows = generator(random.Random(generator.__name__))
        pq.write_table(
            make_arrow_table(generator.__name__, rows),
            output_dir / f"{generator.__name__}.parquet",
        )


def moment(epoch_seconds: float) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(seconds=epoch_seconds)


def inject_nulls(dice: random.Random, row: dict, null_rate: float = 0.03) -> dict:
    return {
        name: None if dice.random() < null_rate else value
        for name, value in row.items()
    }


def grid_messages(dice: random.Random):
    corruptions = [
        {"data_date": 19690229},
        {"data_date": 19701301},
        {"data_time": 1260},
        {"data_time": 2400},
        {"data_time": -100},
        {"step_range": "1-"},
        {"step_range": "2\n"},
        {"step_range": ""},
        {"short_name": None},
        {"latitudes": None},
        {"grid_values": [1.0]},
    ]
    paths = ["\U0001f327.grib", "Ａ.grib", "a b/50%.grib", "loud.GRIB", "x.grib.part"]
    paths += [f"damaged/{i}.grib" for i in range(len(corruptions))]
    for path, corruption in zip(paths, [{}] * 5 + corruptions):
        corrupt_index = dice.choice([0, 5, 29])
        for i in range(30):
            points = dice.choices(POINTS, k=dice.choice([0, 4, 12]))
            yield {
                "path": path,
                "message_no": 3 * i + 1,
                "short_name": dice.choice([*SHORT_NAMES.values(), "2t", "q", "t2m"]),
                "level": dice.choice([0, 0, 0, None, 850]),
                "data_date": dice.choice([19691231, 19691231, 19720229]),
                "data_time": dice.choice([2200, 2300]),
                "step_range": dice.choice(["0", "01", "0-2"]),
                "latitudes": [
                    None if dice.random() < 0.03 else lat for lat, _ in points
                ],
                "longitudes": [lon for _, lon in points],
                "grid_values": [
                    dice.choice([None, 271.0, 272.5, 274.0]) for _ in points
                ],
                **(corruption if i == corrupt_index else {}),
            }


def grid_history(dice: random.Random):
    for point_index, (latitude, longitude) in enumerate(POINTS):
        sample_rate = 0.3 if point_index == 5 else 0.95
        for hour in (hour for hour in HOURS if dice.random() < sample_rate):
            row = {name: dice.randint(-8, 8) / 4 for name in MEASURES}
            row["t2m"] = (
                280.0
                if point_index == 6
                else 272 + 3 * math.sin(hour / 5) + dice.random()
            )
            if dice.random() < 0.1:
                row.update(u10=-0.0, v10=0.0)
            if dice.random() < 0.1 or (point_index == 7 and -25 < hour < 2158):
                row["t2m" if point_index == 7 else dice.choice(MEASURES)] = math.nan
            key = {
                "date_unix": hour * HOUR,
                "latitude": latitude,
                "longitude": longitude,
            }
            yield from [key | inject_nulls(dice, row, 0.01)] * (
                600 if (point_index, hour) == (0, 1) else 1
            )
    yield {"date_unix": 0, "latitude": 45.0, "longitude": 45.25}


def extract_requests(dice: random.Random):
    base_request = {
        "variables": [*SHORT_NAMES, "2m_temperature", "2t", None],
        "years": ["1969", "1970", "1970", "1972"],
        "months": ["12", "01", "02", "1", None],
        "days": ["31", "01", "29"],
        "times": ["22:00", "23:00", "00:00", "0:00"],
        "area": [90.0, -180.0, -90.0, 180.0],
    }
    overrides = [
        {},
        {"area": [0.0, -0.25, 0.0, -0.25]},
        {"area": [-17.0, 179.0, -18.0, 1e300]},
        {"area": [-1.0, -1.0, 1.0, 1.0]},
        {"area": [1.0, 179.0, -20.0, -179.0]},
        {"area": [1.0, None, -1.0, 1.0]},
        {"area": [1.0, -1.0, -1.0, 1.0, 5.0]},
        {"area": None},
        {"area": [1.0, -1.0, -1.0, 1.0], "days": []},
        {"area": [1.0, -1.0, -1.0, 1.0], "times": None},
        {
            "area": [1.0, -1.0, -1.0, 1.0],
            "years": ["1972"],
            "variables": ["2m_temperature"],
        },
    ]
    for i, override in enumerate(overrides):
        yield {
            "request_id": i - 1,
            "filename": dice.choice(["same", None]),
            **base_request,
            **override,
        }


def stations(dice: random.Random):
    entries = [
        ("Hub", (None, 3.0)),
        (None, (None, None)),
        *CITIES.items(),
        (" HUB ", CITIES["Hub"]),
    ]
    entries += [
        (None, (1.0, 1.0)),
        ("  ", (2.0, 2.0)),
        ("  ", (2.0, 2.0)),
        ("Idle", (-60.0, 0.0)),
    ]
    entries += [("Hub", (-17 - dice.random(), 179.5)) for _ in range(10)]
    for i, (name, (latitude, longitude)) in enumerate(entries):
        details = inject_nulls(
            dice, {"country": dice.choice(["XA", "XB", ""]), "altitude": 5.0}, 0.3
        )
        yield {
            "seq": 7 * i - 20,
            "name": name,
            "latitude": latitude,
            "longitude": longitude,
            **details,
        }


def station_commands(dice: random.Random):
    for command_id in dice.sample(range(-30, 300), 60):
        yield {
            "command_id": command_id,
            "issued_at": moment(0),
            "command": dice.choices(["add", "remove", "ADD"], [8, 2, 1])[0],
            "name": dice.choice([*CITIES, "Nowhere", None]),
            "country": dice.choice(["XA", "XB", None]),
        }


def gazetteer(dice: random.Random):
    for i in range(45):
        name = dice.choice(list(CITIES))
        place = {
            "lat": dice.choice([-0.005, 0.005, -0.014]),
            "lon": 0.01,
            "country": dice.choice(["XA", "XB"]),
        }
        yield {
            "place_id": -i,
            "name": name,
            "match_rank": dice.randint(1, 2),
            **inject_nulls(dice, place, 0.2),
        }


def elevations(dice: random.Random):
    cells = [(0.0, 0.01), (0.01, 0.01), (0.0, 0.0), (-17.1, 179.99), (-0.12, -0.12)]
    for i, (latitude, longitude) in enumerate(cells * 2):
        elevation = None if i == 8 else float(dice.randint(0, 900))
        yield {
            "sample_id": -i,
            "latitude": latitude,
            "longitude": longitude,
            "elevation": elevation,
        }


def corrupted(dice: random.Random, payload: dict) -> str | None:
    text = json.dumps(
        payload, indent=dice.choice([None, None, 1]), ensure_ascii=dice.random() < 0.5
    )
    if dice.random() > 0.12:
        return text
    single_quoted = text.replace('"', "'")
    malformed = [
        text[:-1],
        text + "}",
        text + " x",
        text * 2,
        f"[{text}]",
        text[:-1] + ",}",
        single_quoted,
    ]
    return dice.choice(
        [
            *malformed,
            f"{text},{text}",
            f" \n{text}\t",
            None,
            "",
            "null",
            "7",
            "{}",
            "<html>",
        ]
    )


def responses(dice: random.Random):
    polls = [
        (hour, coords)
        for hour in range(-8, 8)
        for coords in [*CITIES.values(), (1.0, 1.0), (9.0, None)]
    ]
    polls += [(dice.randrange(-8, 8), CITIES["Hub"]) for _ in range(130)]
    polls.insert(20, (700_000, CITIES["Hub"]))
    for i, (hour, (latitude, longitude)) in enumerate(polls):
        body = {
            "coord": {"lon": longitude or 0, "lat": latitude},
            "wind": {"speed": dice.random(), "deg": dice.randint(0, 360)},
            "main": {
                "temp": 270 + dice.random(),
                "sea_level": 1013,
                "grnd_level": 1e3,
                "humidity": 5,
            },
            "clouds": {"all": dice.randint(0, 100)},
            "dt": hour * HOUR + dice.choice([0, 1800]),
            "timezone": dice.choice([-43200, 0, 20700]),
            "rain": dice.choice(
                [None, {"1h": 0.25}, {"3h": 1}, {"1h": "0.5"}, "none", [1]]
            ),
            "snow": dice.choice([{}, {"1h": 1}]),
        }
        if dice.random() < 0.06:
            body["main"]["temp"] = dice.choice(
                ["280", "NaN", True, None, [280], {"k": 280}]
            )
        if dice.random() < 0.03:
            body["Wind"] = body.pop("wind")
        request_coords = {"request_lat": latitude, "request_lon": longitude}
        yield {
            "response_id": i,
            "received_at": moment(i),
            "body": corrupted(dice, body),
            **request_coords,
        }


def arrivals(dice: random.Random):
    """Yield (envelope, fields) pairs in arrival order, including ties, duplicates and late events."""
    cities = [*CITIES, None, "Unlisted"]
    slots = [(hour, city) for hour in HOURS for city in cities if dice.random() < 0.93]
    slots = [(hour, city) for hour, city in slots if city != "Polar" or hour < 30]
    slots += [(dice.choice(HOURS), "Hub") for _ in range(len(slots) // 2)]
    events = [
        (hour * HOUR + dice.choice([0, 2399, 2400, 3599]), city) for hour, city in slots
    ]
    delayed_events = [
        (
            event_time + dice.choice([-4.5, 30.25, 90.5, 90.5, 9000, 90000]),
            event_time,
            city,
        )
        for event_time, city in events
    ]
    for i, (arrival_time, event_time, city) in enumerate(
        sorted(delayed_events, key=lambda event: event[0])
    ):
        latitude, longitude = CITIES.get(city, (-0.2, -0.2))
        fields = {
            "date_unix": event_time,
            "city": city,
            "latitude": latitude,
            "longitude": longitude,
        }
        yield {"record_id": 5 * i - 1000, "received_at": moment(arrival_time)}, fields


def observations(dice: random.Random):
    for envelope, fields in arrivals(dice):
        event_time = fields["date_unix"]
        is_sensor_stuck = (
            fields["city"] in ("Twin", "Zero", "Across")
            and -5 * HOUR <= event_time < 4 * HOUR
        )
        iso_timestamp = moment(event_time).strftime("%Y-%m-%dT%H:%M:%S")
        timestamp_variants = [
            iso_timestamp,
            iso_timestamp + "Z",
            iso_timestamp + "-03:30",
            iso_timestamp + "\n",
            iso_timestamp + ".5",
            iso_timestamp[:16],
            "1970-02-30T00:00:00",
        ]
        fields |= {
            "t2m": (
                275.0
                if is_sensor_stuck
                else dice.choices([272 + dice.randint(0, 12) / 4, 281, 3], [30, 1, 1])[
                    0
                ]
            ),
            "wind_speed": dice.choice([0.0, 0.5, 2.0, 4.9, 10.0]),
            "wind_deg": dice.choice([0.0, 11.25, 180.0, 348.75, 360.0]),
            "msl": dice.randint(-9, 9) / 4,
            "sp": 1.0,
            "ssrd": dice.random(),
            "tcc": dice.choice([0.1, 0.25, 0.75, 0.9]),
            "humidity": float(dice.randint(0, 100)),
            "tp": dice.choice([0.0, 0.0, 0.25, 1.5]),
            "acquisition_timestamp": dice.choice(timestamp_variants),
        }
        yield envelope | inject_nulls(dice, fields, 0.015)


def forecasts(dice: random.Random):
    for envelope, fields in arrivals(dice):
        fields["t2m_future_1h"] = dice.choice(
            [276.0, 277.5, 278.15, 279.0, 280.15, 281.0]
        )
        yield envelope | inject_nulls(dice, fields)


def feature_messages(dice: random.Random):
    feature_names = [
        "latitude",
        "longitude",
        "wind_speed",
        "msl",
        "sp",
        "ssrd",
        "tcc",
        "2t",
    ]
    feature_names += [f"2t_lag_{lag}h" for lag in (1, 2, 3)]
    for i in range(300):
        payload = {name: dice.randint(-20, 20) / 4 for name in feature_names}
        payload["date_unix"] = dice.choice([-HOUR - 1, 1800, 2**31 + 5])
        payload[dice.choice(["city", "city", "City", "", "a.b"])] = dice.choice(
            [*CITIES, None]
        )
        if dice.random() < 0.15:
            payload[dice.choice([*feature_names, "humidity"])] = dice.choice(
                ["1", None, False, [], {}]
            )
        record = {"record_key": "unknown", "record_value": corrupted(dice, payload)}
        yield {"record_id": i, "received_at": moment(i), **record}


def model_terms(dice: random.Random):
    feature_scales = {"date_unix": 1e9, "time_of_year": 1e7, "time_of_day": 1e5}
    terms = [
        (None, None, 1.0, 20.0),
        (None, None, 2.0, 1.0),
        (None, "t2m", 10.0, 9.0),
        ("msl", None, 0.0, 5.0),
    ]
    for factors in polynomial_terms(INPUTS, 2):
        scale = math.prod(feature_scales.get(name, 300.0) for name in factors)
        terms.append((*(*factors[::-1], None)[:2], scale, dice.uniform(-0.1, 0.1)))
    for i, term in enumerate(terms):
        yield dict(
            zip(("factor_a", "factor_b", "std_dev", "coefficient"), term), term_no=i
        )
