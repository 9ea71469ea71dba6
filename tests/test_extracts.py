"""Tests for extract request processing: shuffle volume, output files and edge cases."""

import pytest
from pyspark.sql import DataFrame, SparkSession

from isotherm.jobs import archive
from isotherm.sources.requests import describe_extracts, read_extracts
from tests.support import (
    make_dataframe,
    message,
    measure_shuffled_rows,
    collect_sorted_tuples,
)

NEW_YEAR = 1704067200
GRID_SIDE = 100
CELL_COUNT = GRID_SIDE * GRID_SIDE


def make_request(request_id: int | None, **fields) -> dict:
    """Build a 2024-01-01 00:00 temperature request that covers the `make_grid_message` grid."""
    time_filters = {
        "years": ["2024"],
        "months": ["01"],
        "days": ["01"],
        "times": ["00:00"],
    }
    selection = {
        "variables": ["2m_temperature"],
        **time_filters,
        "area": [25, 0, 0, 25],
    }
    return {
        "request_id": request_id,
        "filename": f"extract {request_id}",
        **selection,
        **fields,
    }


def make_grid_message(value: float, side: int = GRID_SIDE, **fields) -> dict:
    """Build a message with a constant value on a `side` by `side` grid."""
    points = range(side * side)
    return message(
        latitudes=[point // side / 4 for point in points],
        longitudes=[point % side / 4 for point in points],
        grid_values=[value] * len(points),
        **fields,
    )


def make_hourly_extract_inputs(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """Build one request and hourly 16-point messages from which it selects `CELL_COUNT` cells."""
    days, hours = range(1, 32), range(24)
    times = [(day, hour) for day in days for hour in hours][: CELL_COUNT // 16]
    messages = [
        make_grid_message(
            1.0, 4, message_no=index, data_date=20240100 + day, data_time=100 * hour
        )
        for index, (day, hour) in enumerate(times)
    ]
    time_filters = {
        "days": [f"{day:02d}" for day in days],
        "times": [f"{h:02d}:00" for h in hours],
    }
    request = make_request(1, area=[0.9, 0, 0, 0.9], **time_filters)
    return make_dataframe(spark, "extract_requests", [request]), make_dataframe(
        spark, "grid_messages", messages
    )


@pytest.mark.parametrize("large_index", [False, True])
def test_extract_selects_and_writes_cells_with_one_shuffle(
    spark, as_if_large, tmp_path, large_index
):
    session = as_if_large if large_index else spark
    requests_df, messages_df = make_hourly_extract_inputs(session)
    shuffled_rows = measure_shuffled_rows(
        session,
        lambda: archive.fulfil_requests(requests_df, messages_df, str(tmp_path)),
    )
    assert read_extracts(session, str(tmp_path)).count() == CELL_COUNT
    # An index too large to broadcast requires one extra shuffle for the join.
    assert shuffled_rows // CELL_COUNT == 1 + large_index
    assert len(list(tmp_path.glob("request_id=1/*.parquet"))) == 1


@pytest.mark.parametrize("large_index", [False, True])
def test_extract_handles_nulls_and_duplicate_ids_and_points(
    spark, as_if_large, tmp_path, large_index
):
    session = as_if_large if large_index else spark
    # Synthetic data: a duplicate point (latitude 0.0 and -0.0), plus null and NaN entries.
    grid_arrays = {
        "latitudes": [0.0, -0.0, 0.0, None, 1.0],
        "longitudes": [2.0] * 5,
        "grid_values": [1.0, 2.0, None, 3.0, float("nan")],
    }
    messages = [
        message(**grid_arrays),
        message(message_no=2, data_date=None),
        message(message_no=3),
    ]
    requests = [
        *(
            make_request(1),
            make_request(1),
            make_request(1, filename="other"),
            make_request(2, filename=None),
        ),
        *(
            make_request(3, days=None),
            make_request(4, times=[]),
            make_request(5, area=None),
            make_request(None),
        ),
    ]
    cells_df = archive.fulfil_requests(
        make_dataframe(session, "extract_requests", requests),
        make_dataframe(session, "grid_messages", messages),
        str(tmp_path),
    )
    expected_keys = [(1, "extract 1"), (1, "extract 1"), (1, "other"), (2, None)]
    assert collect_sorted_tuples(cells_df) == [
        (*key, NEW_YEAR, 0, 2, "2t", 2) for key in expected_keys
    ]
    assert all(
        read_extracts(session, str(tmp_path), request_id).isEmpty()
        for request_id in (3, 4, 5)
    )


@pytest.mark.parametrize(
    "requests, messages", [([], [message()]), ([make_request(1)], [])]
)
def test_extract_is_empty_without_requests_or_messages(
    spark, tmp_path, requests, messages
):
    tables = make_dataframe(spark, "extract_requests", requests), make_dataframe(
        spark, "grid_messages", messages
    )
    assert archive.fulfil_requests(*tables, str(tmp_path)).isEmpty()


def test_report_joins_large_catalogue_without_shuffling_cells(
    spark, as_if_large, tmp_path
):
    archive.fulfil_requests(*make_hourly_extract_inputs(spark), str(tmp_path))
    report_df = describe_extracts(as_if_large, str(tmp_path))
    assert measure_shuffled_rows(as_if_large, report_df.collect) < CELL_COUNT / 10
    last_timestamp = NEW_YEAR + (CELL_COUNT // 16 - 1) * 3600
    assert collect_sorted_tuples(report_df) == [
        ("extract 1", 1, 1, CELL_COUNT, 1, 16, NEW_YEAR, last_timestamp)
    ]


def test_report_handles_shared_or_missing_filenames_and_duplicate_ids(
    spark, as_if_large, tmp_path
):
    messages = [make_grid_message(1.0, 2), message(short_name="sp", message_no=2)]
    variables = ["2m_temperature", "surface_pressure"]
    requests = [
        *(make_request(1, filename=None), make_request(2, filename="")),
        *(
            make_request(3, filename="emptied"),
            make_request(4, filename="emptied", days=[]),
        ),
        *(make_request(5, filename="twice"), make_request(5, filename="twice")),
        *(make_request(6, filename="one id"), make_request(6, filename="two names")),
        make_request(7, filename="both", variables=variables),
    ]
    tables = make_dataframe(spark, "extract_requests", requests), make_dataframe(
        spark, "grid_messages", messages
    )
    archive.fulfil_requests(*tables, str(tmp_path))
    for session in (spark, as_if_large):
        assert collect_sorted_tuples(describe_extracts(session, str(tmp_path))) == [
            ("both", 7, 1, 5, 2, 5, NEW_YEAR, NEW_YEAR),
            ("emptied", 4, 2, 0, 0, 0, None, None),
            ("one id", 6, 1, 16, 1, 4, NEW_YEAR, NEW_YEAR),
            ("twice", 5, 2, 8, 1, 4, NEW_YEAR, NEW_YEAR),
            ("two names", 6, 1, 16, 1, 4, NEW_YEAR, NEW_YEAR),
        ]
