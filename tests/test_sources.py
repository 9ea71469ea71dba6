"""Test readers and writers: round trips, corrupt input, reruns and interrupted writes."""

import io
import json
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from isotherm import workspace
from isotherm.jobs import archive
from isotherm.operators.extracts import (
    index_requests_by_tile,
    filter_requested_messages,
)
from isotherm.operators.registry import registry_summary
from isotherm.sources import grib, topics
from isotherm.sources.batch_tables import AppendTable, UpsertTable, since
from isotherm.sources.history_csv import read_history_csv
from isotherm.sources.history_table import HistoryTable
from isotherm.sources.registry_json import read_stations, write_stations
from isotherm.sources.requests import find_extract, read_extracts, read_requests
from isotherm.sources.tables import literal_table
from tests.support import (
    assert_same_rows,
    make_dataframe,
    message,
    collect_sorted_tuples,
)

DAY = 86400
KAFKA_MESSAGE_SCHEMA = """key binary, value binary, partition int, offset bigint, timestamp timestamp,
    headers array<struct<key: string, value: binary>>"""


def make_grib_message(payload: bytes, edition: int = 1) -> bytes:
    """Wrap a dummy payload in a GRIB header and end marker."""
    length = 16 + len(payload) + 4
    header = (
        length.to_bytes(3) + b"\x01" + bytes(8)
        if edition == 1
        else b"\0\0\0\x02" + length.to_bytes(8)
    )
    return b"GRIB" + header + payload + b"7777"


@pytest.mark.parametrize("width", [1, 7, 50, 10_000])
def test_grib_ranges_yield_each_message_once(width):
    messages = [
        make_grib_message(b"a"),
        make_grib_message(b"with GRIB inside it", 2),
        make_grib_message(b"7777"),
    ]
    data = messages[0] + bytes(9) + messages[1] + messages[2]
    splits = [
        grib.iter_raw_messages(io.BytesIO(data), start, start + width)
        for start in range(0, len(data), width)
    ]
    assert [raw_message for split in splits for raw_message in split] == messages


@pytest.mark.parametrize("width", [1, 21, 30, 10_000])
def test_grib_corruption_is_reported_for_any_range_size(width):
    data = (
        make_grib_message(b"a")
        + make_grib_message(b"cut short")[:-6]
        + make_grib_message(b"c")
    )
    messages = []
    with pytest.raises(ValueError, match="byte 21"):
        for start in range(0, len(data), width):
            messages.extend(
                grib.iter_raw_messages(io.BytesIO(data), start, start + width)
            )
    assert messages == [make_grib_message(b"a")]


def test_grib_keys_map_to_message_columns(monkeypatch):
    released_handles = []
    eccodes_stub = SimpleNamespace(
        codes_new_from_message=lambda content: json.loads(content[16:-4]),
        codes_is_defined=lambda handle, key: key in handle,
        codes_get=dict.get,
        codes_get_array=dict.get,
        codes_release=released_handles.append,
    )
    monkeypatch.setitem(sys.modules, "eccodes", eccodes_stub)
    grib_keys = {
        "shortName": "2t",
        "dataDate": 20240101,
        "latitudes": [1],
        "longitudes": [2],
        "values": [3],
    }
    [decoded] = grib.decode_grib(
        io.BytesIO(make_grib_message(json.dumps(grib_keys).encode())), 0, 1
    )
    assert decoded == dict(
        zip(["short_name", "data_date", *grib.ARRAY_KEYS], grib_keys.values())
    )
    assert len(released_handles) == 1


def test_history_export_is_sorted_includes_all_variables_and_round_trips(
    awkward, tmp_path
):
    archive.export_history(
        make_dataframe(awkward.spark, "grid_messages", [message()]), str(tmp_path)
    )
    history = archive.export_history(awkward["grid_messages"], str(tmp_path))
    parts = [
        part.read_text().splitlines() for part in sorted(tmp_path.glob("history/*.csv"))
    ]
    timestamps = [int(line.split(",")[0]) for part in parts for line in part[1:]]
    assert len(parts) > 1 and timestamps == sorted(timestamps)
    assert {"2t", "t2m", "q", "q_level_850"} <= set(parts[0][0].split(","))
    assert awkward.spark.read.json(str(tmp_path / "damaged_files")).count() == 11
    assert_same_rows(
        read_history_csv(awkward.spark, str(tmp_path / "history")), history, tolerance=0
    )


def test_csv_columns_are_resolved_by_header_per_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "date_unix,latitude,longitude,msl,sp\n0,1,2,101,99\n\n0,1,2,101,99\n"
    )
    (tmp_path / "b.csv").write_text(
        'sp,"x,y","msl",longitude,latitude,date_unix\r\n98,"1,5",,4,3,3600\r\n'
    )
    history = read_history_csv(spark, str(tmp_path)).select(
        "date_unix", "latitude", "msl", "sp", "t2m"
    )
    assert collect_sorted_tuples(history) == [
        (0, 1, 101, 99, None),
        (0, 1, 101, 99, None),
        (3600, 3, None, 98, None),
    ]
    (tmp_path / "c.csv").write_text("0,1,2\n")
    with pytest.raises(ValueError, match="No header"):
        read_history_csv(spark, str(tmp_path)).collect()


def test_rerun_overwrites_only_requested_extracts(spark, tmp_path):
    def submit_requests(folder: str, **requests: dict):
        (tmp_path / folder).mkdir()
        for name, request in requests.items():
            (tmp_path / folder / f"{name}.json").write_text(
                json.dumps(request, indent=2)
            )
        archive.fulfil_requests(
            read_requests(spark, str(tmp_path / folder)), messages, output_path
        )
        return collect_sorted_tuples(
            read_extracts(spark, output_path).select("filename", "grid_value")
        )

    messages = make_dataframe(spark, "grid_messages", [message(value=5)])
    output_path = str(tmp_path / "out")
    field_values = [
        ["2m_temperature"],
        ["2024"],
        ["01"],
        ["01"],
        ["00:00"],
        [2, 1, 0, 3],
    ]
    flat_request = dict(
        zip(["variables", "years", "months", "days", "times", "area"], field_values)
    )
    nested_request = {
        "options": dict(
            zip(["variable", "year", "month", "day", "time", "area"], field_values)
        )
    }
    first_result = submit_requests(
        "first",
        a={"request_id": 1, "filename": "a", **flat_request},
        b={"filename": "b", **nested_request},
    )
    assert first_result == [("a", 5), ("b", 5)]
    assert collect_sorted_tuples(read_extracts(spark, output_path, 1)) == [
        (1, "a", 1704067200, 1, 2, "2t", 5)
    ]
    assert submit_requests(
        "second", a={"request_id": 1, **flat_request, "years": ["1999"]}
    ) == [("b", 5)]
    assert find_extract(spark, output_path, "b").first().grid_value == 5
    with pytest.raises(FileNotFoundError):
        find_extract(spark, output_path, "a")
    submit_requests("third", c={"filename": "b", **flat_request, "years": ["1999"]})
    assert find_extract(spark, output_path, "b").isEmpty()


def test_global_eighty_year_request_has_small_index_and_filters_unrequested_messages(
    spark,
):
    request = {
        "variables": ["2m_temperature"],
        "years": [str(year) for year in range(1945, 2025)],
        "months": [f"{month:02d}" for month in range(1, 13)],
        "days": ["01"],
        "times": ["00:00"],
        "area": [90, -180, -90, 180],
    }
    requests = make_dataframe(spark, "extract_requests", [request])
    assert index_requests_by_tile(requests).count() <= 25
    mismatches = [{"short_name": "sp"}, {"data_time": 600}]
    mismatches += [{"data_date": 20240102}, {"data_date": 20250101}]
    messages = make_dataframe(
        spark,
        "grid_messages",
        [message(5), *(message(**overrides) for overrides in mismatches)],
    )
    assert collect_sorted_tuples(
        filter_requested_messages(messages, requests).select("grid_values")
    ) == [([5],)]


def test_planned_downloads_can_be_fulfilled_by_archive(spark, tmp_path):
    point = {"latitude": 1.0, "longitude": 2.0}
    measures = dict.fromkeys(["u10", "v10", "msl", "sp", "ssrd", "tcc"], 1.0)
    history = make_dataframe(
        spark, "grid_history", [{"date_unix": 1704067200, **point, **measures}] * 2
    )
    plan = archive.plan_downloads(
        history, make_dataframe(spark, "stations", [point]), str(tmp_path)
    )
    assert collect_sorted_tuples(plan) == [
        (1, 2, "2024-01", 1, 1, 2, 1, 2, "01", "2m_temperature")
    ]
    requests = read_requests(spark, str(tmp_path / "extract_requests.parquet"))
    messages = make_dataframe(
        spark, "grid_messages", [message(5), message(short_name="sp", path="b.grib")]
    )
    extracts = archive.fulfil_requests(requests, messages, str(tmp_path / "out"))
    assert collect_sorted_tuples(extracts.select("variable", "grid_value")) == [
        ("2t", 5)
    ]
    assert archive.plan_downloads(
        history, make_dataframe(spark, "stations", [{}]), str(tmp_path)
    ).isEmpty()


def test_history_merge_rewrites_only_affected_months_and_recovers_from_interruption(
    spark, tmp_path
):
    def make_history(*entries):
        records = [
            {"date_unix": day * DAY, "latitude": 1, "longitude": 2, **measures}
            for day, measures in entries
        ]
        return make_dataframe(spark, "grid_history", records)

    def read_stored_rows():
        return collect_sorted_tuples(
            table.read_with_changes().select("t2m", "msl", "change_type")
        )

    table = HistoryTable(spark, str(tmp_path))
    table.merge(make_history((0, {"t2m": 1}), (40, {"t2m": 2, "msl": 7})))
    updates_df = make_history((40, {"t2m": 3}), (41, {"t2m": 4}))
    table.merge(updates_df)
    (tmp_path / "version=2/_SUCCESS").unlink()
    assert read_stored_rows() == [(1, None, "inserted"), (2, 7, "inserted")]
    table.merge(updates_df)
    assert read_stored_rows() == [
        (1, None, "unchanged"),
        (3, 7, "updated"),
        (4, None, "inserted"),
    ]
    assert [month.name for month in tmp_path.glob("version=3/month=*")] == [
        "month=197002"
    ]
    table.merge(updates_df)
    assert read_stored_rows() == [
        (1, None, "unchanged"),
        (3, 7, "unchanged"),
        (4, None, "unchanged"),
    ]


def test_registry_array_preserves_order_and_reads_missing_keys_as_null(spark, tmp_path):
    file = tmp_path / "cities.json"
    file.write_text(
        json.dumps(
            [{"name": "B", "latitude": 1}, {}, {"name": "A", "altitude": "n/a"}],
            indent=4,
        )
    )
    stations = read_stations(spark, str(file)).select(
        "seq", "name", "latitude", "altitude"
    )
    assert collect_sorted_tuples(stations) == [
        (0, "B", 1, None),
        (1, None, None, None),
        (2, "A", None, None),
    ]


@pytest.mark.parametrize("text", [None, "", '[{"name": "A"}', '[{"name": "A"}] x'])
def test_missing_or_invalid_registry_is_read_as_empty(spark, tmp_path, text):
    file = tmp_path / "cities.json"
    if text is not None:
        file.write_text(text)
    assert collect_sorted_tuples(registry_summary(read_stations(spark, str(file)))) == [
        (0, 0, 0, 0, 0)
    ]


def test_failed_write_preserves_previous_registry(awkward, tmp_path):
    stations = awkward["stations"]
    write_stations(stations, str(tmp_path))
    failing_df = stations.withColumn(
        "name", F.when(F.col("seq") > 0, F.raise_error("disk full")).otherwise("x")
    )
    with pytest.raises(Exception, match="disk full"):
        write_stations(failing_df, str(tmp_path))
    assert_same_rows(read_stations(awkward.spark, str(tmp_path)), stations, tolerance=0)


@pytest.mark.parametrize("day_of", [None, "time"])
def test_batch_replay_is_idempotent(spark, tmp_path, day_of):
    table = AppendTable(
        spark=spark, location=str(tmp_path / "t"), schema="time bigint", day_of=day_of
    )
    assert table.read().isEmpty()
    batch_df = literal_table(spark, [(-1,), (DAY,)], table.schema)
    for _ in range(2):
        table.write(batch_df, 0)
    (tmp_path / "t/batch_id=0/_SUCCESS").unlink(missing_ok=True)
    table.write(batch_df, 0)
    assert collect_sorted_tuples(table.read()) == [(-1,), (DAY,)]


def test_reading_recent_rows_prunes_older_day_partitions(spark, tmp_path):
    table = AppendTable(
        spark=spark, location=str(tmp_path), schema="time bigint", day_of="time"
    )
    table.write(
        literal_table(spark, [(-1,), (0,), (10**12,), (10**18,)], table.schema), 0
    )
    recent_df = table.read(scope=since(5))
    assert collect_sorted_tuples(recent_df) == [(0,), (10**12,), (10**18,)]
    assert len(recent_df.inputFiles()) == 3


def test_upsert_table_applies_updates_and_deletes_and_compacts_old_batches(
    spark, tmp_path, monkeypatch
):
    def make_batch(**values):
        return literal_table(spark, list(values.items()), table.schema)

    monkeypatch.setattr("isotherm.sources.batch_tables.FULL_COPY_EVERY", 3)
    table = UpsertTable(
        spark=spark, location=str(tmp_path), schema="city string, n int", key=("city",)
    )
    table.write(make_batch(a=1, b=2, c=3), 0)
    table.write(make_batch(a=0), 1)
    table.revise(make_batch(b=2, c=3), make_batch(c=3, d=4), 2)
    assert collect_sorted_tuples(table.read_batch(2)) == [("b", None), ("d", 4)]
    table.write(make_batch(d=5), 3)
    assert collect_sorted_tuples(table.read()) == [("a", 0), ("c", 3), ("d", 5)]
    assert all("batch_id=3" in file for file in table.read().inputFiles())
    assert collect_sorted_tuples(table.read(before_batch=2)) == [
        ("a", 0),
        ("b", 2),
        ("c", 3),
    ]


def test_compaction_limits_file_count_per_day_partition(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("isotherm.sources.batch_tables.RUNS_PER_LEVEL", 3)
    schema = "time bigint, n int"
    table_options = {"spark": spark, "schema": schema, "day_of": "time"}
    append_table = AppendTable(location=str(tmp_path / "log"), **table_options)
    upsert_table = UpsertTable(
        location=str(tmp_path / "newest"), key=("time",), **table_options
    )
    for batch_id in (*range(9), 8, 9):
        for table in (append_table, upsert_table):
            table.write(
                literal_table(spark, [(batch_id % 4, batch_id)], schema), batch_id
            )
    assert collect_sorted_tuples(append_table.read()) == sorted(
        (batch_id % 4, batch_id) for batch_id in range(10)
    )
    assert collect_sorted_tuples(upsert_table.read()) == [
        (0, 8),
        (1, 9),
        (2, 6),
        (3, 7),
    ]
    assert collect_sorted_tuples(upsert_table.read(before_batch=8)) == [
        (0, 4),
        (1, 5),
        (2, 6),
        (3, 7),
    ]
    assert (
        len(append_table.read().inputFiles())
        == len(upsert_table.read().inputFiles())
        == 2
    )


def test_day_partition_with_hundred_batches_is_compacted(spark, tmp_path):
    table = AppendTable(
        spark=spark, location=str(tmp_path), schema="time bigint", day_of="time"
    )
    for batch_id in range(100):
        table.write(literal_table(spark, [(batch_id,)], table.schema), batch_id)
    assert collect_sorted_tuples(table.read()) == [
        (batch_id,) for batch_id in range(100)
    ]
    assert len(table.read().inputFiles()) <= 12


def test_old_partitions_are_read_only_for_bucket_with_late_data(spark, tmp_path):
    schema = "city string, time bigint"
    table = AppendTable(
        spark=spark,
        location=str(tmp_path),
        schema=schema,
        day_of="time",
        city_buckets=4,
    )
    rows = [(str(city), day * DAY) for city in range(40) for day in range(3)]
    table.write(literal_table(spark, rows, schema), 0)
    files = table.read(scope=since({0: 0, 1: 2 * DAY, 2: 2 * DAY})).inputFiles()
    assert (len(files), len(table.read().inputFiles())) == (5, 12)


def test_partially_written_batch_is_delivered_exactly_once_after_retry(
    spark, tmp_path, monkeypatch
):
    def fail_rename(*_):
        raise OSError("lost the machine")

    def consume_available() -> None:
        writer = topic.subscribe().writeStream.option(
            "checkpointLocation", f"{tmp_path}/reader"
        )
        writer = writer.foreachBatch(
            lambda batch_df, _: received.extend(collect_sorted_tuples(batch_df))
        )
        writer.trigger(availableNow=True).start().awaitTermination()

    topic = topics.FolderTopic(spark, str(tmp_path / "topic"))
    received = []
    records = make_dataframe(spark, "feature_messages", [{"record_id": 7}])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr("isotherm.sources.filesystem.rename", fail_rename)
        topic.publish(records, 0)
    consume_available()
    assert received == []
    for _ in range(2):
        topic.publish(records, 0)
        consume_available()
    assert received == [(7, None, None, None)]


def test_revision_order_is_preserved_across_kafka_partitions_despite_lower_offset(
    spark,
):
    rows = [
        {"record_id": 1, "record_value": "old"},
        {"record_id": 2, "record_value": "revised"},
    ]
    is_old = F.col("value") == "old"
    kafka_df = topics.to_kafka(
        make_dataframe(spark, "feature_messages", rows)
    ).withColumns(
        {
            "partition": is_old.cast("int"),
            "offset": F.when(is_old, 900).otherwise(3).cast("bigint"),
            "timestamp": F.current_timestamp(),
        }
    )
    received_df = topics.from_kafka(kafka_df).select("record_id", "record_value")
    assert collect_sorted_tuples(received_df) == [(1, "old"), (2, "revised")]


def test_kafka_uri_parsing_and_record_round_trip(spark):
    assert topics.open_topic(spark, "kafka://a:1,b:2/obs") == topics.KafkaTopic(
        spark, "a:1,b:2", "obs"
    )
    messages = [
        (b"k", b"first", 3, 0, None),
        (None, b"second", 0, 1, None),
        (b"k", b"third", 3, 1, None),
    ]
    records = topics.from_kafka(
        literal_table(spark, messages, KAFKA_MESSAGE_SCHEMA)
    ).orderBy("record_id")
    assert [row[:2] for row in topics.to_kafka(records).collect()] == [
        ("k", "first"),
        (None, "second"),
        ("k", "third"),
    ]


def test_intermediate_data_is_written_to_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert Path(workspace.make_temp_path(spark, "trial")).parent == checkpoint_dir
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = workspace.materialize(spark.range(3))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
        and materialized_df.count() == 3
    )


@pytest.mark.parametrize("master", ["yarn", "local[2]"])
def test_shared_folder_requires_checkpoint_dir(master, monkeypatch):
    monkeypatch.delenv(workspace.LOCAL_CHECKPOINT_ENV_VAR, raising=False)
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
