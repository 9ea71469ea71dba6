"""Weather monitoring and forecasting jobs. Locations are paths or URIs that Spark can access."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from isotherm import plans
from isotherm.jobs import archive, scoring, training
from isotherm.jobs.registry import build_registry_commands, update_registry
from isotherm.models.evaluation import preview
from isotherm.models.store import export_model, load_model
from isotherm.operators.features import training_examples
from isotherm.operators.grids import merge_grids
from isotherm.operators.messages import decode_forecasts, decode_observations
from isotherm.operators.registry import registry_summary
from isotherm.operators.windows import HoppingWindows
from isotherm.schemas import TABLE_SCHEMAS
from isotherm.session import build_session
from isotherm.sources.filesystem import is_file
from isotherm.sources.history_table import HistoryTable
from isotherm.sources.locations import open_history, open_registry
from isotherm.sources.requests import find_extract, read_requests
from isotherm.sources.tables import literal_table, read_table, stream_table
from isotherm.sources.topics import open_topic
from isotherm.streaming import alerts, monitoring
from isotherm.streaming.forecasting import Ingest, Scorer, WarmUp
from isotherm.streaming.retraining import Retraining
from isotherm.streaming.serving import (
    EditedLiveSystem,
    LiveSystem,
    ServeCurrent,
    ServeForecasts,
)

COMMANDS: dict[str, Callable[..., None]] = {}

OPTION_HELP = {
    "commands": "Parquet table of registry edits",
    "console": "also print the forecasts of each batch",
    "country": "the country to record for the cities",
    "data": "folder that holds the input tables as <name>.parquet",
    "decoder": "the function that decodes a grid file, as module:name",
    "elevations": "Parquet table of terrain samples",
    "every": "keep running at this interval, like '1 minute'; by default catch up and end",
    "export": "folder of CSV exports",
    "features": "topic of feature records: a folder or kafka://host:port/name",
    "file_format": "format of the landed responses, parquet or json",
    "filename": "the name that a request gave to its output",
    "files": "folder tree with grid files",
    "files_per_batch": "the most files to take in one batch; by default all that have landed",
    "follow_model": "switch to each newly saved model while running",
    "forecasts": "topic of forecasts: a folder or kafka://host:port/name",
    "from_table": "the input is a Parquet table of typed rows, not a topic",
    "gazetteer": "Parquet table of geocoding candidates",
    "grace_minutes": "how long a window stays open after its end",
    "history": "the grid history: a merged history table, CSV exports or Parquet",
    "hop_minutes": "the time between the starts of two windows",
    "late_after": "quarantine records later than this, like '3 days'; by default all count",
    "messages": "Parquet table of decoded grid messages",
    "model": "folder of saved models, table of model terms, or MLlib model",
    "name": "one of the names that list-queries prints",
    "names": "city names, spelt exactly",
    "observations": "topic or Parquet table of observations",
    "offset_hours": "hours to add to every grid time",
    "only_if_better": "replace the model only by one that does better on the latest hours",
    "output": "folder for what the job writes",
    "registry": "the city registry: its folder, a JSON array file or a .parquet table",
    "requests": "folder of JSON request files, or a .parquet table of requests",
    "responses": "folder in which the provider's responses land",
    "result": "new folder to write the result to as Parquet, instead of printing it",
    "rows": "how many rows to print",
    "size_minutes": "the length of a window",
    "tune": "choose degree and penalty by cross-validation",
}


def command(run: Callable[..., None]) -> Callable[..., None]:
    """Register a function as a subcommand; its parameters after `spark` become CLI options."""
    COMMANDS[run.__name__.replace("_", "-")] = run
    return run


@command
def decode_grids(spark, files, output, decoder="isotherm.sources.grib:decode_grib"):
    """Decode a directory tree of grid files into a table of messages."""
    archive.decode_files(spark, files, pkgutil.resolve_name(decoder), output)


@command
def convert_grids(spark, messages, output, offset_hours=0):
    """Merge grid messages into the hourly history and export it as CSV."""
    archive.export_history(
        read_table(spark, "grid_messages", messages), output, offset_hours
    )


@command
def merge_history(spark, messages, history):
    """Merge new grid messages into a history table, creating it if it does not exist."""
    HistoryTable(spark, history).merge(
        merge_grids(read_table(spark, "grid_messages", messages))
    )


@command
def load_export(spark, export, history):
    """Merge a CSV export, with all its variables, into a history table."""
    archive.load_export(spark, export, HistoryTable(spark, history))


@command
def plan_downloads(spark, history, registry, output):
    """Write extract requests to backfill missing history around the registered cities."""
    archive.plan_downloads(
        open_history(spark, history), open_registry(spark, registry), output
    )


@command
def extract(spark, requests, messages, output):
    """Process a directory of extract requests, writing each result to its own directory."""
    archive.fulfil_requests(
        read_requests(spark, requests),
        read_table(spark, "grid_messages", messages),
        output,
    )


@command
def show_extract(spark, output, filename, result=None, rows=20):
    """Show or copy the extracted grid cells for a filename."""
    _write_or_show(find_extract(spark, output, filename), result, rows)


@command
def train(spark, history, model, tune=False):
    """Train the one-hour temperature model and save it."""
    examples = training_examples(open_history(spark, history), is_clean=True)
    (training.tune if tune else training.train)(examples, model)


@command
def train_from_grids(spark, messages, registry, output):
    """Train a model for the monitored cities' bounding box directly from grid messages."""
    messages_df = read_table(spark, "grid_messages", messages)
    training.train_for_stations(messages_df, open_registry(spark, registry), output)


@command
def retrain(spark, history, model):
    """Retrain, and promote the new model only if it outperforms the current one."""
    examples = training_examples(open_history(spark, history), is_clean=True)
    training.retrain_and_promote(examples, model)


@command
def export(spark, model, output):
    """Export a saved model as MLlib stages for other applications and print the export path."""
    print(export_model(spark, load_model(spark, model), output))


@command
def score(spark, history, model, result=None):
    """Score the history with a saved model, then preview ten rows or write the full result."""
    scored_df = scoring.score_history(
        load_model(spark, model), open_history(spark, history)
    )
    _write_or_show(scored_df if result else preview(scored_df), result)


@command
def backfill(spark, observations, model, output):
    """Backfill city forecasts from a table of observations."""
    observations_df = read_table(spark, "observations", observations)
    scoring.backfill(load_model(spark, model), observations_df, output)


@command
def show_cities(spark, registry, rows=100):
    """Show the registry in order, with its size and bounds."""
    stations = open_registry(spark, registry)
    stations.orderBy("seq").show(rows, truncate=False)
    registry_summary(stations).show()


@command
def add_cities(
    spark, registry, gazetteer, elevations, names: list, country=None, output=None
):
    """Geocode cities and append them to the registry."""
    edits = build_registry_commands(spark, "add", names, country)
    _apply_registry_edits(spark, registry, edits, gazetteer, elevations, output)


@command
def remove_cities(spark, registry, names: list, output=None):
    """Remove all registry entries that match any of the given names."""
    _apply_registry_edits(
        spark,
        registry,
        build_registry_commands(spark, "remove", names),
        None,
        None,
        output,
    )


@command
def apply_commands(spark, registry, commands, gazetteer, elevations, output=None):
    """Apply a table of add and remove commands to the registry."""
    edits = read_table(spark, "station_commands", commands)
    _apply_registry_edits(spark, registry, edits, gazetteer, elevations, output)


@command
def live(
    spark,
    responses,
    registry,
    model,
    output,
    file_format="parquet",
    files_per_batch=0,
    every=None,
    late_after=None,
):
    """Run the full streaming pipeline from responses to the current-weather and forecast tables."""
    response_stream = stream_table(
        spark, "responses", responses, file_format, files_per_batch
    )
    job = LiveSystem(spark, output, every=every, late_after=late_after)
    job.run(
        response_stream,
        lambda: open_registry(spark, registry),
        load_model(spark, model),
    )


@command
def live_with_edits(
    spark, responses, commands, registry, gazetteer, model, output, every=None
):
    """Run the full pipeline with a stream of registry edits, each effective from its issue time."""
    EditedLiveSystem(spark, output, every=every).run(
        stream_table(spark, "responses", responses),
        stream_table(spark, "station_commands", commands),
        open_registry(spark, registry),
        read_table(spark, "gazetteer", gazetteer),
        load_model(spark, model),
    )


@command
def ingest(
    spark,
    responses,
    registry,
    observations,
    output,
    file_format="parquet",
    files_per_batch=0,
    every=None,
):
    """Publish valid responses as observations and quarantine invalid ones."""
    response_stream = stream_table(
        spark, "responses", responses, file_format, files_per_batch
    )
    job = Ingest(spark, output, every=every)
    job.run(
        response_stream,
        lambda: open_registry(spark, registry),
        open_topic(spark, observations),
    )


@command
def warm_up(
    spark, observations, features, output, from_table=False, every=None, late_after=None
):
    """Publish a feature record once a city has four consecutive hours of observations."""
    job = WarmUp(spark, output, every=every, late_after=late_after)
    job.run(
        _read_stream(spark, "observations", observations, from_table),
        open_topic(spark, features),
    )


@command
def score_stream(
    spark,
    features,
    model,
    forecasts,
    output,
    follow_model=False,
    console=False,
    every=None,
):
    """Publish a forecast for each feature record."""
    job = Scorer(spark, output, every=every, follow_model=follow_model, console=console)
    job.run(
        open_topic(spark, features).subscribe(), model, open_topic(spark, forecasts)
    )


@command
def serve_current(spark, observations, output, from_table=False, every=None):
    """Append the observations to the current-weather table."""
    stream = _read_stream(spark, "observations", observations, from_table)
    ServeCurrent(spark, output, every=every).run(stream)


@command
def serve_forecasts(spark, forecasts, output, from_table=False, every=None):
    """Upsert the forecasts into the forecast table."""
    stream = _read_stream(spark, "forecasts", forecasts, from_table)
    ServeForecasts(spark, output, every=every).run(stream)


@command
def thin_hourly(
    spark, observations, output, from_table=False, every=None, late_after=None
):
    """Downsample to one observation per city and hour."""
    job = monitoring.HourlySamples(spark, output, every=every, late_after=late_after)
    job.run(_read_stream(spark, "observations", observations, from_table))


@command
def summarize_windows(
    spark,
    observations,
    output,
    size_minutes=280,
    hop_minutes=60,
    from_table=False,
    every=None,
    late_after=None,
):
    """Aggregate each city's observations over hopping windows."""
    windows = HoppingWindows(size_minutes, hop_minutes)
    job = monitoring.WindowSummaries(
        spark, output, every=every, windows=windows, late_after=late_after
    )
    job.run(_read_stream(spark, "observations", observations, from_table))


@command
def list_late(
    spark, observations, output, grace_minutes=0, from_table=False, every=None
):
    """List the observations that arrive after one of their windows has closed."""
    job = monitoring.LateRecords(
        spark, output, every=every, grace_minutes=grace_minutes
    )
    job.run(_read_stream(spark, "observations", observations, from_table))


@command
def keep_board(spark, observations, forecasts, output, from_table=False, every=None):
    """Maintain a table of the latest temperature and forecast for each city."""
    monitoring.LatestConditions(spark, output, every=every).run(
        _read_stream(spark, "observations", observations, from_table),
        _read_stream(spark, "forecasts", forecasts, from_table),
    )


@command
def verify(
    spark,
    forecasts,
    observations,
    output,
    from_table=False,
    every=None,
    late_after=None,
):
    """Join each forecast to the temperature observed in the next hour."""
    monitoring.VerifyForecasts(spark, output, every=every, late_after=late_after).run(
        _read_stream(spark, "forecasts", forecasts, from_table),
        _read_stream(spark, "observations", observations, from_table),
    )


@command
def switch_heating(spark, forecasts, output, from_table=False, every=None):
    """Emit on/off events for frost-protection heating based on the forecasts."""
    job = alerts.HeatingSwitches(spark, output, every=every)
    job.run(_read_stream(spark, "forecasts", forecasts, from_table))


@command
def track_spells(spark, observations, output, from_table=False, every=None):
    """Sessionize each city's hours with precipitation into spells of rain or snow."""
    job = alerts.PrecipitationSpells(spark, output, every=every)
    job.run(_read_stream(spark, "observations", observations, from_table))


@command
def follow_grids(
    spark, messages, history, model, output, only_if_better=False, every=None
):
    """Update the history table and retrain whenever new grid messages arrive."""
    job = Retraining(spark, output, every=every, only_if_better=only_if_better)
    job.run(
        stream_table(spark, "grid_messages", messages),
        HistoryTable(spark, history),
        model,
    )


@command
def query(spark, name, data, output=None, result=None, rows=20):
    """Run a predefined query on a directory of tables."""
    plan = plans.catalog()[name]
    if output and "output_dir" not in inspect.signature(plan).parameters:
        raise SystemExit(f"{name} writes nothing but its result; use --result for that")
    _write_or_show(
        plan(spark, data, output) if output else plan(spark, data), result, rows
    )


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Parse the arguments and run a command, creating a SparkSession if none is provided."""
    options = vars(build_parser().parse_args(arguments))
    name = options.pop("command")
    spark_conf = dict(options.pop("conf"))
    if name == "list-queries":
        for query_name, plan in plans.catalog().items():
            print(f"{query_name:30} {inspect.getdoc(plan).splitlines()[0]}")
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("isotherm").setLevel(logging.INFO)
    COMMANDS[name](spark or build_session(f"isotherm {name}", spark_conf), **options)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="isotherm", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, run in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__
        )
        for parameter in list(inspect.signature(run).parameters.values())[1:]:
            flag = "--" + parameter.name.replace("_", "-")
            subparser.add_argument(
                flag,
                help=OPTION_HELP[parameter.name],
                **_get_argparse_options(parameter),
            )
    subparsers.add_parser("list-queries", help="List the ready-made queries.")
    return parser


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _get_argparse_options(parameter: inspect.Parameter) -> dict:
    if parameter.name == "name":
        return {"required": True, "choices": plans.catalog(), "metavar": "NAME"}
    if parameter.default is parameter.empty:
        return {
            "required": True,
            "nargs": "+" if parameter.annotation is list else None,
        }
    if parameter.default is False:
        return {"action": "store_true"}
    return {
        "default": parameter.default,
        "type": int if isinstance(parameter.default, int) else str,
    }


def _read_stream(
    spark: SparkSession, table_name: str, location: str, from_table: bool
) -> DataFrame:
    if from_table:
        return stream_table(spark, table_name, location)
    decode = {"observations": decode_observations, "forecasts": decode_forecasts}[
        table_name
    ]
    return decode(open_topic(spark, location).subscribe())


def _apply_registry_edits(
    spark, registry, commands, gazetteer, elevations, output
) -> None:
    if output is None and (registry.endswith(".parquet") or is_file(spark, registry)):
        raise SystemExit(
            f"{registry} is only read; name a folder for the new registry in --output"
        )
    lookups = [
        (
            read_table(spark, table_name, location)
            if location
            else literal_table(spark, [], TABLE_SCHEMAS[table_name])
        )
        for table_name, location in (
            ("gazetteer", gazetteer),
            ("elevations", elevations),
        )
    ]
    update_registry(
        open_registry(spark, registry), commands, *lookups, output or registry
    )


def _write_or_show(df: DataFrame, result: str | None, rows: int = 20) -> None:
    if result:
        df.write.parquet(result)
    else:
        df.show(rows, truncate=False)
