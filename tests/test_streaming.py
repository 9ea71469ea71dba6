"""Tests for streaming jobs: micro-batch output, corrections, quarantine and checkpoint recovery."""

import json
import math
from datetime import UTC, datetime
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from isotherm.functions.clock import HOUR
from isotherm.models.polynomial import Polynomial, Term
from isotherm.models.store import load_model, model_versions, save_model
from isotherm.operators import windows
from isotherm.sources.history_table import HistoryTable
from isotherm.sources.tables import stream_table
from isotherm.sources.topics import FolderTopic
from isotherm.streaming.alerts import HeatingSwitches, PrecipitationSpells
from isotherm.streaming.forecasting import Ingest, Scorer, WarmUp
from isotherm.streaming.job import STATE_STORE_DEFAULTS
from isotherm.streaming.monitoring import HourlySamples, LateRecords
from isotherm.streaming.retraining import Retraining
from isotherm.streaming.serving import EditedLiveSystem, LiveSystem, ServeForecasts
from tests.support import (
    make_arrow_table,
    make_dataframe,
    write_landing_file,
    message,
    collect_sorted_tuples,
)

MIDNIGHT = 1_700_006_400
PERSISTENCE_MODEL = Polynomial((Term(("t2m",), 1.0, 1.0),))
STATION = {"seq": 0, "name": "Alba", "latitude": 37.5, "longitude": 15.0}


class LandingFolder:
    """A landing folder that assigns sequential record IDs in arrival order."""

    def __init__(self, spark, base_dir, kind):
        self._spark = spark
        self._folder = base_dir / kind
        self._kind = kind
        self._ids = count()

    def send(self, *rows: dict):
        """Write the rows to a single landing file and return the streaming DataFrame."""
        rows_with_ids = [
            {"record_id": record_id, "response_id": record_id, **row}
            for row, record_id in zip(rows, self._ids)
        ]
        write_landing_file(self._folder, make_arrow_table(self._kind, rows_with_ids))
        return stream_table(self._spark, self._kind, str(self._folder))


@pytest.fixture(scope="session")
def spark(spark):
    """Use two shuffle partitions, since each opens a state store and the test data is small."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


def at(hour: float, **fields) -> dict:
    """Build a record for the test city with event and arrival times `hour` hours after MIDNIGHT."""
    event_time = MIDNIGHT + round(hour * HOUR)
    received_at = datetime.fromtimestamp(event_time, UTC)
    return {
        "city": "Alba",
        "date_unix": event_time,
        "received_at": received_at,
        "t2m": hour,
        **fields,
    }


def hours_since_midnight(unix_seconds: int) -> int:
    return (unix_seconds - MIDNIGHT) // HOUR


def response(hour: float, **changes) -> dict:
    """Build a mock weather provider response."""
    body = {
        "coord": {"lon": 15.0, "lat": 37.5},
        "wind": {"speed": 5.0, "deg": 270},
        "main": {"temp": 300.15, "sea_level": 1013, "grnd_level": 1008, "humidity": 55},
        "clouds": {"all": 40},
        "dt": at(hour)["date_unix"],
        "timezone": 7200,
    }
    return {
        "request_lat": 37.5,
        "request_lon": 15.0,
        "body": json.dumps(body | changes),
    }


def delete_last_commit(job_dir) -> None:
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    last_commit = max(job_dir.glob("checkpoint/commits/[0-9]*"))
    last_commit.unlink()
    for checksum in last_commit.parent.glob(f".{last_commit.name}.crc"):
        checksum.unlink()


# Each case lists the input hours in arrival order, then the latest hour of each row expected
# from arrival_order_warmup and from warmup_features.
WARMUP_CASES = {
    "too few": ([10.5, 11.5, 12.5], [], []),
    "cold start": ([10.5, 11.5, 12.5, 13.5, 14.5], [13, 13, 14], [13, 14]),
    "late in the hour": ([10.75, 11.75, 12.75, 13.75], [13], [13]),
    "repeated hour": ([10.5, 11.5, 12.5, 13.5, 13.6], [13, 13, 13, 13], [13]),
    "gap": ([10.5, 11.5, 13.5, 14.5], [14], []),
    "out of order": ([10.5, 12.5, 11.5, 13.5], [], [13]),
    "midnight": (
        [hour + 0.5 for hour in range(20, 28)],
        [23, 23, 23, 27],
        [23, 24, 25, 26, 27],
    ),
}


def test_warmup_variants_emit_expected_hours_for_edge_cases(spark):
    records = [
        at(hour, city=case_name, record_id=record_id)
        for case_name, (hours, _, _) in WARMUP_CASES.items()
        for record_id, hour in enumerate(hours)
    ]
    observations_df = make_dataframe(spark, "observations", records)
    for expected_index, warmup_fn in enumerate(
        (windows.arrival_order_warmup, windows.warmup_features), start=1
    ):
        emitted = [
            (city, hours_since_midnight(event_time))
            for city, event_time in collect_sorted_tuples(
                warmup_fn(observations_df).select("city", "date_unix")
            )
        ]
        assert emitted == sorted(
            (case_name, hour)
            for case_name, case in WARMUP_CASES.items()
            for hour in case[expected_index]
        )


def test_warmup_emits_immediately_deduplicates_and_publishes_corrections(
    spark, tmp_path
):
    source = LandingFolder(spark, tmp_path, "observations")
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    for batch in (
        [at(22.5), at(23.5), at(24.5)],
        [at(25.5, tcc=0.5)],
        [at(25.5), at(24.9)],
        [at(23.25)],
    ):
        WarmUp(spark, str(tmp_path / "job")).run(source.send(*batch), topic)
    initial, correction = collect_sorted_tuples(
        topic.read().select("batch_id", "record_key", "record_value")
    )
    assert (initial[:2], correction[:2]) == ((1, "Alba"), (3, "Alba"))
    lags = {"2t": 25.5, "2t_lag_1h": 24.5, "2t_lag_2h": 23.5, "2t_lag_3h": 22.5}
    time_fields = {
        "date_unix": at(25.5)["date_unix"],
        "timestamp": "2023-11-16T01:30:00Z",
    }
    assert json.loads(initial[2]) == {"city": "Alba", "tcc": 0.5, **time_fields, **lags}
    assert json.loads(correction[2]) == json.loads(initial[2]) | {"2t_lag_2h": 23.25}
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_DEFAULTS)


def test_lateness_threshold_rejects_late_records_and_ignores_future_timestamps(
    spark, tmp_path
):
    source = LandingFolder(spark, tmp_path, "observations")
    job = HourlySamples(spark, str(tmp_path / "job"), late_after="3 hours")
    job.run(source.send(at(1), at(20), at(9000, received_at=at(20)["received_at"])))
    job.run(source.send(at(1), at(2), at(19)))
    assert [
        (hours_since_midnight(row[1]), row[-1])
        for row in collect_sorted_tuples(job.samples.read())
    ] == [
        (1, 1),
        (19, 1),
        (20, 1),
    ]
    rejected = collect_sorted_tuples(job.untimely.read().select("record_id", "reason"))
    assert rejected == [(2, "dated ahead"), (3, "too late"), (4, "too late")]


def test_replayed_batch_does_not_double_count_records(spark, tmp_path):
    source = LandingFolder(spark, tmp_path, "observations")
    job = HourlySamples(spark, str(tmp_path / "job"))
    job.run(source.send(at(1.5), at(1.6)))
    delete_last_commit(tmp_path / "job")
    job.run(source.send(at(1.25)))
    assert collect_sorted_tuples(job.samples.read().select("t2m", "records")) == [
        (1.25, 3)
    ]


def test_two_jobs_can_publish_to_one_topic(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    for city in ("Alba", "Brenta"):
        stream_df = LandingFolder(spark, tmp_path / city, "observations").send(
            *[at(hour, city=city) for hour in range(4)]
        )
        WarmUp(spark, str(tmp_path / city / "job")).run(stream_df, topic)
    assert collect_sorted_tuples(topic.read().select("batch_id", "record_key")) == [
        (0, "Alba"),
        (0, "Brenta"),
    ]


def test_job_fails_if_tables_exist_without_checkpoint(spark, tmp_path):
    (tmp_path / "job/samples/utc_day=2024-01-01").mkdir(parents=True)
    stream_df = LandingFolder(spark, tmp_path, "observations").send(at(1))
    with pytest.raises(FileExistsError, match="no checkpoint"):
        HourlySamples(spark, str(tmp_path / "job")).run(stream_df)


def test_window_size_hop_and_grace_period_are_configurable(spark):
    rows = [
        at(hour, record_id=record_id)
        for record_id, hour in enumerate([0.9, 1.1, 2.0, 0.6])
    ]
    observations_df = make_dataframe(spark, "observations", rows)
    short_windows = windows.HoppingWindows(60, 30)
    summaries_df = windows.window_summaries(observations_df, short_windows).select(
        "window_start_unix", "records", "hours"
    )
    assert [row[1:] for row in collect_sorted_tuples(summaries_df)] == [
        (2, 1),
        (3, 2),
        (1, 1),
        (1, 1),
        (1, 1),
    ]
    stream_time_df = windows.with_stream_time(observations_df)
    for grace_minutes, expected_dropped in ((0, [(3, 2)]), (45, [(3, 1)]), (61, [])):
        assert (
            collect_sorted_tuples(
                windows.find_late_records(
                    stream_time_df, short_windows, grace_minutes
                ).select("record_id", "windows_dropped")
            )
            == expected_dropped
        )


def test_stream_time_persists_across_restart_and_out_of_order_ids_are_logged(
    spark, tmp_path, caplog
):
    source = LandingFolder(spark, tmp_path, "observations")
    job = LateRecords(spark, str(tmp_path / "job"))
    job.run(source.send(at(20, record_id=9)))
    job.run(source.send(at(1.5, record_id=3)))
    assert collect_sorted_tuples(
        job.dropped.read().select("record_id", "windows_dropped")
    ) == [(3, 5)]
    assert "ids below 9" in caplog.text


def test_ingest_normalizes_quarantines_and_recovers_from_failure(spark, tmp_path):
    class FailAfterPublishTopic(FolderTopic):
        def publish(self, records, batch_id):
            super().publish(records, batch_id)
            raise OSError("lost the connection")

    valid_response = response(0, dt=1718964000, rain={"1h": 0.5})
    invalid_responses = [
        {"body": None},
        {"body": "{"},
        response(0, clouds=None),
        response(0) | {"request_lat": 1.0},
    ]
    inputs = (
        LandingFolder(spark, tmp_path, "responses").send(
            valid_response, *invalid_responses
        ),
        lambda: make_dataframe(spark, "stations", [STATION]),
    )
    job = Ingest(spark, str(tmp_path / "job"))
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    with pytest.raises(StreamingQueryException):
        job.run(*inputs, FailAfterPublishTopic(spark, topic.location))
    job.run(*inputs, topic)

    [record] = topic.read().collect()
    expected = {
        "city": "Alba",
        "msl": 101300,
        "sp": 100800,
        "tcc": 0.4,
        "tp": 0.5,
        "ssrd": 4544456.33,
    }
    assert record.record_key is None
    assert {
        name: json.loads(record.record_value)[name] for name in expected
    } == pytest.approx(expected)
    rejected = collect_sorted_tuples(
        job.quarantine.read().select("response_id", "status", "body")
    )
    reasons = ["refused", "malformed", "incomplete", "unknown_station"]
    assert [row[1:] for row in rejected] == [
        (reason, row["body"]) for reason, row in zip(reasons, invalid_responses)
    ]


def test_live_system_serves_both_tables_and_resumes_warmup_after_restart(
    spark, tmp_path
):
    source = LandingFolder(spark, tmp_path, "responses")
    stations_df = make_dataframe(spark, "stations", [STATION])
    job = LiveSystem(spark, str(tmp_path / "job"))
    job.run(
        source.send(
            response(1), response(900_000), response(2), response(3), {"body": ""}
        ),
        lambda: stations_df,
        PERSISTENCE_MODEL,
    )
    assert job.forecasts.read().isEmpty()
    delete_last_commit(tmp_path / "job")
    job.run(source.send(response(4)), lambda: stations_df, PERSISTENCE_MODEL)
    assert collect_sorted_tuples(
        job.forecasts.read().select("valid_unix", "location", "forecast_celsius")
    ) == [(at(5)["date_unix"], (37.5, 15.0), 27.0)]
    assert collect_sorted_tuples(job.current.read().select("record_id")) == [
        (0,),
        (1,),
        (2,),
        (3,),
        (5,),
    ]
    assert collect_sorted_tuples(
        job.quarantine.read().select("response_id", "status")
    ) == [(4, "malformed")]


def test_live_system_reads_each_response_once(spark, tmp_path):
    stream_df = LandingFolder(spark, tmp_path, "responses").send(
        *map(response, range(5))
    )
    job = LiveSystem(spark, str(tmp_path / "job"))
    query = job.start(
        stream_df,
        lambda: make_dataframe(spark, "stations", [STATION]),
        PERSISTENCE_MODEL,
    )
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 5
    assert (job.current.read().count(), job.forecasts.read().count()) == (5, 2)


def test_live_system_picks_up_new_station_without_restart(spark, tmp_path):
    source = LandingFolder(spark, tmp_path, "responses")
    registered_stations = []
    job = LiveSystem(spark, str(tmp_path / "job"), every="100 milliseconds")
    stream_df = source.send(response(0))
    query = job.start(
        stream_df,
        lambda: make_dataframe(spark, "stations", registered_stations),
        PERSISTENCE_MODEL,
    )
    try:
        query.processAllAvailable()
        registered_stations.append(STATION)
        source.send(*map(response, range(1, 5)))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(
        job.quarantine.read().select("response_id", "status")
    ) == [(0, "unknown_station")]
    assert collect_sorted_tuples(job.forecasts.read().select("hour_unix")) == [
        (at(4)["date_unix"],)
    ]
    assert not any(progress.stateOperators for progress in query.recentProgress)


def test_batch_reads_only_affected_day_partitions_even_with_late_data(spark, tmp_path):
    source = LandingFolder(spark, tmp_path, "observations")
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    job = WarmUp(spark, str(tmp_path / "job"))
    job.run(source.send(*[at(hour + 0.5) for hour in range(30 * 24)]), topic)
    partitions = sorted(tmp_path.glob("job/partials/utc_day=*"))
    for file in (
        file for partition in partitions[2:-1] for file in partition.rglob("*.parquet")
    ):
        file.write_text("corrupted on purpose, so that reading it fails")
    job.run(source.send(at(0.25), at(30 * 24)), topic)
    published_df = topic.read().filter("batch_id = 1").select("record_value")
    assert sorted(
        json.loads(value)["2t_lag_3h"]
        for (value,) in collect_sorted_tuples(published_df)
    ) == [0.25, 717.5]


def test_registry_commands_apply_from_issue_time_and_persist_across_restart(
    spark, tmp_path
):
    def make_command(command_id: int, kind: str, hour: float) -> dict:
        issued_at = at(hour)["received_at"]
        return {
            "command_id": command_id,
            "command": kind,
            "name": "Alba",
            "issued_at": issued_at,
        }

    def run_job(hours: range, *commands: dict) -> None:
        responses = [
            response(hour) | {"received_at": at(hour)["received_at"]} for hour in hours
        ]
        job.run(
            response_source.send(*responses),
            command_source.send(*commands),
            stations_df,
            gazetteer_df,
            PERSISTENCE_MODEL,
        )

    response_source = LandingFolder(spark, tmp_path, "responses")
    command_source = LandingFolder(spark, tmp_path, "station_commands")
    stations_df = make_dataframe(spark, "stations", [STATION])
    place = {"place_id": 1, "name": "Alba", "match_rank": 1, "lat": 37.5, "lon": 15.0}
    gazetteer_df = make_dataframe(spark, "gazetteer", [place])
    job = EditedLiveSystem(spark, f"{tmp_path}/job")
    run_job(
        range(4),
        make_command(1, "remove", 1),
        make_command(2, "add", 3),
        make_command(3, "add", 3.5),
    )
    run_job(range(4, 9), make_command(10**6, "remove", 7))
    hourly_rows = [
        (hours_since_midnight(row[1]), *row[4:])
        for row in collect_sorted_tuples(job.hours())
    ]
    assert hourly_rows == [
        (0, None, None),
        (3, 2, None),
        (4, 2, None),
        (5, 2, None),
        (6, 2, 27.0),
    ]
    assert collect_sorted_tuples(job.quarantine.read().select("response_id")) == [
        (1,),
        (2,),
        (7,),
        (8,),
    ]


def test_running_scorer_switches_models_between_batches(spark, tmp_path, capsys):
    fields = [
        "latitude",
        "longitude",
        "date_unix",
        "wind_speed",
        "msl",
        "sp",
        "ssrd",
        "tcc",
        "2t",
    ]
    features = dict.fromkeys([*fields, "2t_lag_1h", "2t_lag_2h", "2t_lag_3h"], 7)
    record = {"record_value": json.dumps(features)}
    models_path = str(tmp_path / "models")
    source = LandingFolder(spark, tmp_path, "feature_messages")
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    save_model(spark, PERSISTENCE_MODEL, models_path)
    job = Scorer(
        spark,
        str(tmp_path / "job"),
        every="100 milliseconds",
        follow_model=True,
        console=True,
    )
    query = job.start(
        source.send(record, {"record_value": json.dumps(features | {"msl": "7"})}, {}),
        models_path,
        topic,
    )
    try:
        query.processAllAvailable()
        save_model(spark, Polynomial((Term((), 1.0, 280.0),)), models_path)
        source.send(record)
        query.processAllAvailable()
    finally:
        query.stop()

    key = {"latitude": 7, "longitude": 7, "date_unix": 7}
    published = collect_sorted_tuples(
        topic.read().select("record_id", "record_key", "record_value")
    )
    assert [
        (record_id, *map(json.loads, json_fields))
        for record_id, *json_fields in published
    ] == [
        (
            record_id,
            key,
            key | {"timestamp": "1970-01-01T00:00:07Z", "2t_future_1h": kelvin},
        )
        for record_id, kelvin in ((0, 7), (3, 280))
    ]
    first_output, second_output = capsys.readouterr().out.split("Batch 1")
    assert (
        '"2t_future_1h":7.0' in first_output and '"2t_future_1h":280.0' in second_output
    )
    assert collect_sorted_tuples(job.models_used.read()) == [(0, 1), (1, 2)]
    assert collect_sorted_tuples(
        job.quarantine.read().select("record_id", "reason")
    ) == [
        (1, "missing msl"),
        (2, "malformed"),
    ]


@pytest.mark.parametrize("only_if_better", [False, True])
def test_retraining_merges_new_grids_into_history_and_replaces_poor_model(
    tiny, tmp_path, only_if_better
):
    history = HistoryTable(tiny.spark, str(tmp_path / "history"))
    models_path = str(tmp_path / "models")
    history.merge(tiny["grid_history"])
    initial_count = history.read().count()
    save_model(tiny.spark, Polynomial((Term((), 1.0, 0.0),)), models_path)
    job = Retraining(tiny.spark, str(tmp_path / "job"), only_if_better=only_if_better)
    for _ in range(2):
        job.run(tiny.stream("grid_messages"), history, models_path)
    assert history.read().count() > initial_count
    assert model_versions(tiny.spark, models_path).complete() == [1, 2]
    assert len(load_model(tiny.spark, models_path).terms) == 190


def test_retraining_does_not_fail_on_insufficient_history(spark, tmp_path):
    history = HistoryTable(spark, str(tmp_path / "history"))
    models_path = str(tmp_path / "models")
    stream_df = LandingFolder(spark, tmp_path, "grid_messages").send(message())
    Retraining(spark, str(tmp_path / "job")).run(stream_df, history, models_path)
    assert (
        history.read().count() == 1
        and model_versions(spark, models_path).latest() is None
    )


def test_invalid_forecasts_are_quarantined(spark, tmp_path):
    rows = [at(1, t2m_future_1h=273.15), at(1), {"t2m_future_1h": 1.0}]
    job = ServeForecasts(spark, str(tmp_path / "job")).run(
        LandingFolder(spark, tmp_path, "forecasts").send(*rows)
    )
    assert collect_sorted_tuples(
        job.forecasts.read().select("record_id", "location", "forecast_celsius")
    ) == [(0, None, 0)]
    assert collect_sorted_tuples(
        job.quarantine.read().select("record_id", "reason")
    ) == [
        (1, "no forecast"),
        (2, "no time"),
    ]


def test_late_forecast_retracts_heating_switch_and_state_persists_across_idle_days(
    spark, tmp_path
):
    source = LandingFolder(spark, tmp_path, "forecasts")
    job = HeatingSwitches(spark, str(tmp_path / "job"))

    def run_and_collect_switches(forecasts_by_hour: dict) -> list[tuple]:
        job.run(
            source.send(
                *[
                    at(hour, t2m_future_1h=kelvin)
                    for hour, kelvin in forecasts_by_hour.items()
                ]
            )
        )
        return [
            (hours_since_midnight(row[1]), row[2])
            for row in collect_sorted_tuples(job.switches.read())
        ]

    assert run_and_collect_switches({1: 277, 2: 279, 3: 281, 4: 277}) == [
        (1, "on"),
        (3, "off"),
        (4, "on"),
    ]
    assert run_and_collect_switches({3: 279}) == [(1, "on")]
    delete_last_commit(tmp_path / "job")
    assert run_and_collect_switches({5: None}) == [(1, "on")]
    assert run_and_collect_switches({500: 277, 501: 281}) == [(1, "on"), (501, "off")]


def test_late_precipitation_record_merges_two_spells(spark, tmp_path):
    source = LandingFolder(spark, tmp_path, "observations")
    job = PrecipitationSpells(spark, str(tmp_path / "job"))

    def run_and_collect_spells(precipitation_by_hour: dict) -> list[tuple]:
        job.run(
            source.send(
                *[at(hour, tp=amount) for hour, amount in precipitation_by_hour.items()]
            )
        )
        return [
            (hours_since_midnight(row[1]), hours_since_midnight(row[2]), *row[3:])
            for row in collect_sorted_tuples(job.spells.read())
        ]

    assert run_and_collect_spells({22: 1, 24: 2, 28: 4, 26: 0}) == [
        (22, 24, 2, 3, 2),
        (28, 28, 1, 4, 4),
    ]
    assert run_and_collect_spells({26: 8, 28: 3}) == [(22, 28, 4, 15, 8)]
