"""End-to-end tests for the CLI workflows documented in the README."""

import json
import shlex
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from isotherm import cli
from isotherm.models.store import load_report, model_versions
from isotherm.plans import catalog, sql
from isotherm.schemas import TABLE_SCHEMAS
from isotherm.sources.registry_json import read_stations
from isotherm.sources.requests import read_extracts
from isotherm.sources.tables import Tables
from isotherm.sources.versions import load_snapshot
from isotherm.streaming.serving import LiveSystem, ServeCurrent, ServeForecasts
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    to_pandas,
    message,
    collect_sorted_tuples,
)


def run(command: str) -> None:
    cli.main(shlex.split(command), SparkSession.builder.getOrCreate())


def expand_table_placeholders(command: str, tables: Tables) -> str:
    """Expand placeholders such as `{registry}` into `--registry <table path>`."""
    table_by_option = {name: name for name in TABLE_SCHEMAS} | {
        "model": "model_terms",
        "messages": "grid_messages",
        "history": "grid_history",
        "registry": "stations",
        "commands": "station_commands",
    }
    return command.format(
        **{
            option: f"--{option} {tables.location(table_name)}"
            for option, table_name in table_by_option.items()
        }
    )


def make_json_array_decoder():
    """Define the decoder locally so it is pickled by value rather than imported on executors."""
    return lambda file, start, end: json.load(file)


DECODER = make_json_array_decoder()


def test_decodes_grid_files_and_writes_extracts(tiny, tmp_path):
    (tmp_path / "a.grib").write_text(
        json.dumps([message(5.0), message(6.0, message_no=2, data_time=99)])
    )
    request_filters = {
        "variables": ["2m_temperature"],
        "years": ["2024"],
        "months": ["01"],
        "days": ["01"],
        "times": ["00:00"],
        "area": [1, 2, 1, 2],
    }
    (tmp_path / "a.json").write_text(
        json.dumps({"filename": "../A b.grib", **request_filters})
    )
    run(
        f"decode-grids --files {tmp_path} --output {tmp_path}/decoded --decoder {__name__}:DECODER"
    )
    messages_path = f"{tmp_path}/decoded/messages"
    run(
        f"extract --requests {tmp_path} --messages {messages_path} --output {tmp_path}/out"
    )
    assert collect_sorted_tuples(
        read_extracts(tiny.spark, f"{tmp_path}/out").select("grid_value")
    ) == [(5.0,)]
    run(
        f"show-extract --output {tmp_path}/out --filename '../A b.grib' --result {tmp_path}/copy"
    )
    assert tiny.spark.read.parquet(f"{tmp_path}/copy").first().grid_value == 5


def test_trains_and_scores_from_csv_export(tiny, tmp_path):
    run(
        f"convert-grids --messages {tiny.location('grid_messages')} --output {tmp_path}"
    )
    run(f"train --history {tmp_path}/history --model {tmp_path}/model")
    assert load_report(tiny.spark, f"{tmp_path}/model", "metrics").first().examples
    run(
        f"merge-history --messages {tiny.location('grid_messages')} --history {tmp_path}/table"
    )
    run(f"load-export --export {tmp_path}/history --history {tmp_path}/table")
    run(f"export --model {tmp_path}/model --output {tmp_path}/portable")
    export_path = f"{tmp_path}/portable/version=1/mllib"
    run(
        f"score --history {tmp_path}/table --model {export_path} --result {tmp_path}/scores"
    )
    assert tiny.spark.read.parquet(f"{tmp_path}/scores").count()


def test_adds_and_removes_registry_cities(tiny, tmp_path):
    (tmp_path / "cities.json").write_text(
        '[{"name": "Old"}, {"name": "Kept"}, {"name": "Old"}]'
    )
    known_city = tiny["gazetteer"].dropna().first().name
    lookup_args = f"--gazetteer {tiny.location('gazetteer')} --elevations {tiny.location('elevations')}"
    city_args = f"--names Nowhere {shlex.quote(known_city)} --country XA"
    path_args = f"--registry {tmp_path}/cities.json --output {tmp_path}/registry"
    run(f"add-cities {path_args} {lookup_args} {city_args}")
    run(f"remove-cities --registry {tmp_path}/registry --names Old")
    run(f"show-cities --registry {tmp_path}/registry")
    stations_df = read_stations(tiny.spark, f"{tmp_path}/registry").select(
        "seq", "name", "country"
    )
    assert collect_sorted_tuples(stations_df) == [
        (1, "Kept", None),
        (2, known_city, "XA"),
    ]


def test_reports_add_commands_that_fail_geocoding(awkward, tmp_path):
    command = expand_table_placeholders(
        "apply-commands {registry} {commands} {gazetteer} {elevations}", awkward
    )
    run(f"{command} --output {tmp_path}")
    geocoded_pdf = run_duckdb_query(
        awkward, sql.load_statement("geocode_names")
    ).to_pandas()
    rejected_pdf = to_pandas(load_snapshot(awkward.spark, f"{tmp_path}/rejected_adds"))
    assert (
        sorted(rejected_pdf.command_id)
        == sorted(geocoded_pdf.command_id[geocoded_pdf.candidates == 0])
        != []
    )


def test_retrain_does_not_promote_candidate_without_improvement(tiny, tmp_path):
    # The first model was trained on most of the recent hours used to evaluate the candidate.
    for command in ("train", "retrain"):
        run(
            f"{command} {expand_table_placeholders('{history}', tiny)} --model {tmp_path}"
        )
    assert (
        not load_report(tiny.spark, f"{tmp_path}/candidates", "metrics")
        .first()
        .promoted
    )
    assert model_versions(tiny.spark, str(tmp_path)).complete() == [1]


def test_follow_grids_bootstraps_without_history_or_model(tiny, tmp_path):
    output_args = (
        f"--history {tmp_path}/history --model {tmp_path}/model --output {tmp_path}/job"
    )
    run(
        f"follow-grids {expand_table_placeholders('{messages}', tiny)} {output_args} --only-if-better"
    )
    assert model_versions(tiny.spark, f"{tmp_path}/model").complete() == [1]


def test_live_job_matches_separate_streaming_jobs(tiny, tmp_path):
    tiny["responses"].repartition(2).write.json(f"{tmp_path}/landed")
    source_args = f"--responses {tmp_path}/landed --file-format json --registry {tiny.location('stations')}"
    model_arg = f"--model {tiny.location('model_terms')}"
    observations_arg, features_arg, forecasts_arg = (
        f"--{name} {tmp_path}/{name}"
        for name in ("observations", "features", "forecasts")
    )
    run(f"live {source_args} {model_arg} --files-per-batch 1 --output {tmp_path}/live")
    run(f"ingest {source_args} {observations_arg} --output {tmp_path}/1")
    run(f"warm-up {observations_arg} {features_arg} --output {tmp_path}/2")
    run(
        f"score-stream {features_arg} {model_arg} {forecasts_arg} --output {tmp_path}/3"
    )
    run(f"serve-forecasts {forecasts_arg} --output {tmp_path}/4")
    run(f"serve-current {observations_arg} --output {tmp_path}/5")
    live = LiveSystem(tiny.spark, f"{tmp_path}/live")
    assert not live.forecasts.read().isEmpty()
    assert_same_rows(
        ServeForecasts(tiny.spark, f"{tmp_path}/4").forecasts.read(),
        live.forecasts.read().drop("t2m_celsius"),
    )
    assert_same_rows(
        ServeCurrent(tiny.spark, f"{tmp_path}/5").current.read(), live.current.read()
    )


@pytest.mark.parametrize(
    ("line", "written"),
    [
        ("backfill {observations} {model}", "."),
        ("train-from-grids {messages} {registry}", "version=1/terms"),
        ("thin-hourly {observations} --from-table --late-after '2 days'", "samples"),
        (
            "summarize-windows {observations} --from-table --size-minutes 299",
            "summaries",
        ),
        ("list-late {observations} --from-table --grace-minutes 5", "dropped"),
        ("keep-board {observations} {forecasts} --from-table", "board"),
        (
            "verify {observations} {forecasts} --from-table --late-after '2 days'",
            "pairs",
        ),
        ("switch-heating {forecasts} --from-table", "switches"),
        ("track-spells {observations} --from-table", "spells"),
        ("live {responses} {registry} {model} --late-after '2 days'", "forecasts"),
    ],
)
def test_command_populates_output_table(tiny, tmp_path, line, written):
    run(f"{expand_table_placeholders(line, tiny)} --output {tmp_path}")
    assert tiny.spark.read.parquet(str(tmp_path / written)).count()


def test_split_queries_write_both_outputs(tiny, tmp_path):
    for name in ("validate_responses", "split_examples_by_time"):
        run(f"query --name {name} --data {tiny.folder} --output {tmp_path}")
    valid_pdf, rejected_pdf, train_pdf, test_pdf = (
        to_pandas(load_snapshot(tiny.spark, f"{tmp_path}/{split}"))
        for split in ("valid", "rejected", "train", "test")
    )
    response_bodies = to_pandas(tiny["responses"]).set_index("response_id").body
    assert sorted([*valid_pdf.record_id, *rejected_pdf.response_id]) == sorted(
        response_bodies.index
    )
    assert list(rejected_pdf.body) == list(response_bodies[rejected_pdf.response_id])
    assert train_pdf.date_unix.max() < test_pdf.date_unix.min() and len(
        train_pdf
    ) >= 4 * len(test_pdf)


@pytest.mark.parametrize(
    ("name", "written"),
    [
        ("validate_responses", "responses-*/rejected"),
        ("split_examples_by_time", "examples-*/test"),
    ],
)
def test_split_output_defaults_to_checkpoint_dir(tiny, name, written):
    catalog()[name](tiny.spark, tiny.folder)
    assert list(
        Path(tiny.spark.conf.get("spark.checkpoint.dir")).glob(f"{written}/*/*.parquet")
    )


def test_queries_can_be_listed_and_run(tiny, capsys):
    run("list-queries")
    assert "wind_rose" in capsys.readouterr().out
    run(f"query --name find_stations --data {tiny.folder} --rows 1")
    assert "entries" in capsys.readouterr().out


@pytest.mark.parametrize(
    "line",
    [
        "query --name nothing --data nowhere",
        "query --name wind_rose --data nowhere --output unused",
        "remove-cities --registry cities.parquet --names Alba",
    ],
)
def test_rejects_invalid_arguments(spark, line):
    with pytest.raises(SystemExit):
        run(line)
