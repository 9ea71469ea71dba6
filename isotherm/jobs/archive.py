"""Grid archive jobs: decode downloads, export the history and process extract requests."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.operators import grids
from isotherm.operators.downloads import to_extract_requests, find_missing_history
from isotherm.operators.extracts import subset_grid
from isotherm.schemas import EXTRA_COLUMN
from isotherm.sources.grid_files import Decoder, read_grid_messages
from isotherm.sources.history_csv import read_history_export, write_history_csv
from isotherm.sources.history_table import HistoryTable
from isotherm.sources.requests import read_extracts, write_extracts
from isotherm.workspace import materialize

log = logging.getLogger(__name__)


def decode_files(spark: SparkSession, root: str, decoder: Decoder, output: str) -> None:
    """Decode the grid files under `root` and write the valid messages to `output/messages`.

    A report of how much of each file was readable is written to `output/files`.
    """
    messages = read_grid_messages(spark, root, decoder)
    flagged_df = grids.mark_intact(messages)
    valid_df = flagged_df.filter("intact").select(*messages.columns)
    valid_df.write.parquet(f"{output}/messages", "overwrite")
    grids.file_report(flagged_df).write.json(f"{output}/files", "overwrite")


def export_history(
    messages: DataFrame, output: str, offset_hours: int = 0
) -> DataFrame:
    """Merge all grid files and overwrite the CSV export in `output/history`.

    The export has a column for every variable found. Corrupt files are listed in
    `output/damaged_files`. Returns the history without the extra variables.
    """
    file_status_df = materialize(grids.inspect_files(messages))
    corrupt_files_df = file_status_df.select("path", "failed_message_no").dropna()
    corrupt_files_df.write.json(f"{output}/damaged_files", "overwrite")
    if count := corrupt_files_df.count():
        log.warning(
            "%d files were read only up to their damage; see %s/damaged_files",
            count,
            output,
        )

    valid_df = grids.intact_messages(messages, file_status_df)
    history = materialize(
        grids.pivot_variables(grids.explode_grid(valid_df, offset_hours))
    )
    write_history_csv(history, f"{output}/history", grids.extra_variables(valid_df))
    return history.drop(EXTRA_COLUMN)


def load_export(
    spark: SparkSession, export_path: str, history: HistoryTable
) -> DataFrame:
    """Merge every column of a CSV export into the history table.

    Returns all cells in the merged history, each tagged with its `origin`.
    """
    export_df = materialize(read_history_export(spark, export_path))
    history.merge(export_df)
    downloaded_keys_df = grids.history_cells(export_df).select(
        *grids.CELL, F.lit("download").alias("origin")
    )
    cells = grids.history_cells(history.read_all_variables())
    return cells.join(
        downloaded_keys_df.hint("merge"), list(grids.CELL), "left"
    ).fillna("stored", "origin")


def fulfil_requests(requests: DataFrame, messages: DataFrame, output: str) -> DataFrame:
    """Write each request's cells to its own directory under `output`, and return all of them."""
    cells = subset_grid(grids.intact_messages(messages), requests, blank_rows=True)
    write_extracts(cells, requests, output, is_arranged=True)
    extracts_df = read_extracts(requests.sparkSession, output)
    return extracts_df.join(requests.select("request_id"), "request_id", "left_semi")


def plan_downloads(history: DataFrame, stations: DataFrame, output: str) -> DataFrame:
    """Replace `output/extract_requests.parquet` by the requests that would complete the history."""
    missing_df = materialize(find_missing_history(history, stations))
    to_extract_requests(missing_df).write.parquet(
        f"{output}/extract_requests.parquet", "overwrite"
    )
    return missing_df
