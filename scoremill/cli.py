"""Build and apply credit scorecards on Spark. Without a command, 'model-input' runs."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from scoremill.errors import InputError
from scoremill.plans.delivery import build_features_from_csv
from scoremill.plans.encode import encode
from scoremill.plans.ingest import (
    FAILED,
    convert_csv_folder,
    profile_csv_folder,
    ingest_csv_file,
)
from scoremill.plans.jobs import DEFAULT_JOB, JOBS, RunFolder
from scoremill.plans.model import build_model
from scoremill.plans.outputs import Outputs
from scoremill.plans.scoring import encode_applications, score_applications
from scoremill.queries import (
    binning,
    encoding,
    evaluation,
    fitting,
    history,
    jobs,
    monitoring,
    scoring,
    streams,
    tables,
)
from scoremill.session import build_session
from scoremill.settings import KEY, Settings
from scoremill.sources.files import is_folder
from scoremill.sources.models import get_binnings, load_bins, load_feature_list
from scoremill.sources.portfolio import INCOMING_APPLICATIONS, Portfolio
from scoremill.sources.schemas import CSV_FEED_SCHEMAS
from scoremill.sources.sharded import open_table
from scoremill.sources.tables import read_table, require_empty_path, write_table
from scoremill.streaming.features import load_csv_files

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], int | None]


def _discover_queries(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = _discover_queries(
    tables, history, binning, encoding, fitting, scoring, evaluation, monitoring, jobs
)
STREAMS = _discover_queries(streams)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if a file failed to ingest, 2 for invalid input."""
    argv = list(sys.argv[1:] if argv is None else argv)
    if not argv or (argv[0].startswith("--") and argv[0] != "--help"):
        argv.insert(0, DEFAULT_JOB)
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("scoremill").setLevel(logging.INFO)
    try:
        return (
            options.run(
                SparkSession.getActiveSession() or build_session(options.master),
                options,
            )
            or 0
        )
    except (InputError, NotADirectoryError) as error:
        log.error("%s", error)
        return 2


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    portfolio = _build_portfolio(spark, options) if options.data else None
    RunFolder(spark, options.output).run(
        options.command, portfolio, _build_settings(options), options.resume
    )


def _encode(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.features:
        encode(
            read_table(spark, options.features),
            Outputs(spark, options.output),
            _build_settings(options),
        )
    else:
        _run_job(spark, options)


def _model(spark: SparkSession, options: argparse.Namespace) -> None:
    input_paths = options.features, options.bins, options.feature_list
    if all(input_paths):
        features = read_table(spark, options.features)
        labels = read_table(spark, options.labels) if options.labels else None
        candidates = get_binnings(
            load_bins(spark, options.bins),
            load_feature_list(spark, options.feature_list),
        )
        build_model(
            features,
            candidates,
            Outputs(spark, options.output),
            _build_settings(options),
            labels,
        )
    elif any(input_paths):
        raise InputError("--features, --bins and --feature-list go together")
    else:
        _run_job(spark, options)


def _ingest(spark: SparkSession, options: argparse.Namespace) -> int:
    report = convert_csv_folder(spark, options.folder, options.output).toPandas()
    log.info("\n%s", report.drop(columns="error").to_string(index=False))
    return int((report.status == FAILED).any())


def _describe(spark: SparkSession, options: argparse.Namespace) -> None:
    print(profile_csv_folder(spark, options.folder).toPandas().to_string(index=False))


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    feed_schema = CSV_FEED_SCHEMAS[options.feed]
    if is_folder(spark, options.path):
        load_csv_files(spark, options.path, feed_schema, options.output).catch_up()
    else:
        ingest_csv_file(spark, options.path, feed_schema, KEY, options.output)


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    portfolio = _build_portfolio(spark, options)
    applications = portfolio.table(options.table)
    settings = _build_settings(options)
    score_applications(
        applications,
        portfolio.history,
        options.model,
        options.output,
        options.model_name,
        settings,
    )


def _transform(spark: SparkSession, options: argparse.Namespace) -> None:
    portfolio = _build_portfolio(spark, options)
    applications = portfolio.table(options.table)
    encode_applications(
        applications,
        portfolio.history,
        options.encoding,
        options.output,
        _build_settings(options),
    )


def _features(spark: SparkSession, options: argparse.Namespace) -> None:
    build_features_from_csv(spark, options.folder, options.output)


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    require_empty_path(spark, options.output)
    write_table(open_table(spark, options.table).read(), options.output)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    query = QUERIES[options.name]
    query_kwargs = {"output": options.save_to} if options.save_to else {}
    if query_kwargs and "output" not in inspect.signature(query).parameters:
        raise InputError(
            f"{options.name} saves nothing besides its result; use --output"
        )
    if options.output:
        require_empty_path(spark, options.output)
        write_table(query(spark, options.data, **query_kwargs), options.output)
    else:
        query(spark, options.data, **query_kwargs).show(options.rows, truncate=False)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    STREAMS[options.name](spark, options.data, options.output)


def _build_portfolio(spark: SparkSession, options: argparse.Namespace) -> Portfolio:
    return Portfolio(spark, options.data, options.pattern)


def _build_settings(options: argparse.Namespace) -> Settings:
    return Settings(
        **{setting.name: getattr(options, setting.name) for setting in fields(Settings)}
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="scoremill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Command, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--master", help="Spark master, if spark-submit does not give one"
        )
        subparser.set_defaults(run=handler)
        return subparser

    for name, stages in JOBS.items():
        job = add_command(
            name,
            {"encode": _encode, "model": _model}.get(name, _run_job),
            f"run {' + '.join(stages)}",
        )
        job.add_argument(
            "--output",
            required=True,
            help="run folder, which gets a subfolder per stage",
        )
        job.add_argument(
            "--resume",
            action="store_true",
            help="reuse the stages that are already finished",
        )
        _add_data_options(job, required=False)
        _add_settings(job)
        if name in ("encode", "model"):
            job.add_argument(
                "--features",
                help="use this feature table, and save directly in --output",
            )
        if name == "model":
            job.add_argument("--bins", help="with --features: saved binning rules")
            job.add_argument(
                "--feature-list",
                help="with --features: saved list of candidate features",
            )
            job.add_argument(
                "--labels",
                help="with --features: labels by key, if the feature table has none",
            )

    ingest = add_command(
        "ingest", _ingest, "convert the CSV files of a folder to Parquet"
    )
    ingest.add_argument("folder")
    ingest.add_argument(
        "--output", help="folder for the Parquet tables (default: beside the CSV files)"
    )

    add_command(
        "describe", _describe, "show the inferred columns of the CSV files of a folder"
    ).add_argument("folder")

    load = add_command(
        "load",
        _load,
        "load CSV against a declared schema, and quarantine the lines that do not fit",
    )
    load.add_argument("feed", choices=CSV_FEED_SCHEMAS)
    load.add_argument(
        "path",
        help="one file, or a landing folder whose new files are appended as a stream",
    )
    load.add_argument(
        "--output",
        required=True,
        help="a new table; for a stream, the folder of table and checkpoint",
    )

    score = add_command("score", _score, "score applications with a saved model")
    score.add_argument(
        "--model",
        required=True,
        help="model folder, or a registry to use its model in service",
    )
    score.add_argument("--model-name", help="which model, if the folder holds several")
    score.add_argument(
        "--table",
        default=INCOMING_APPLICATIONS,
        help="table to score (default: %(default)s)",
    )
    score.add_argument(
        "--output", required=True, help="new Parquet table for the scores"
    )
    _add_data_options(score, required=True)
    _add_settings(score)

    transform = add_command(
        "transform",
        _transform,
        "encode applications with the bins and weights of a saved run",
    )
    transform.add_argument(
        "--encoding", required=True, help="the encode folder of a run"
    )
    transform.add_argument(
        "--table",
        default=INCOMING_APPLICATIONS,
        help="table to encode (default: %(default)s)",
    )
    transform.add_argument(
        "--output",
        required=True,
        help="new folder for the tables bucketed and model_input",
    )
    _add_data_options(transform, required=True)
    _add_settings(transform)

    features = add_command(
        "features",
        _features,
        "build the feature table from a folder of the six raw CSV exports",
    )
    features.add_argument("folder")
    features.add_argument(
        "--output",
        required=True,
        help="folder for the six Parquet tables and the feature table",
    )

    export = add_command(
        "export",
        _export,
        "write the current rows of a stream's table or a feature store as Parquet",
    )
    export.add_argument(
        "table", help="a feature store, or the subfolder 'table' of a streaming job"
    )
    export.add_argument("--output", required=True, help="new Parquet table")

    query = add_command("query", _query, "run a ready-made query")
    query.add_argument("name", choices=QUERIES, metavar="name", help=", ".join(QUERIES))
    query.add_argument("--data", required=True, help="folder of raw tables")
    query.add_argument(
        "--output",
        help="write the result to this new Parquet table instead of showing it",
    )
    query.add_argument(
        "--save-to",
        help="new folder for the models, bins or tables that the query saves",
    )
    query.add_argument(
        "--rows", type=int, default=50, help="rows to show (default: %(default)s)"
    )

    stream = add_command(
        "stream",
        _stream,
        "let a streaming job catch up with the files that have arrived",
    )
    stream.add_argument(
        "name", choices=STREAMS, metavar="name", help=", ".join(STREAMS)
    )
    stream.add_argument("--data", required=True, help="folder of raw tables")
    stream.add_argument(
        "--output", required=True, help="folder for the job's table and checkpoint"
    )
    return parser


def _add_data_options(parser: argparse.ArgumentParser, required: bool) -> None:
    parser.add_argument("--data", required=required, help="folder of raw tables")
    parser.add_argument(
        "--pattern",
        default=Portfolio.pattern,
        help="file name of a table (default: %(default)s)",
    )


def _add_settings(parser: argparse.ArgumentParser) -> None:
    def parse_optional_float(text: str) -> float | None:
        return None if text.lower() == "none" else float(text)

    converters = {"sample_share": parse_optional_float, "test_from": date.fromisoformat}
    group = parser.add_argument_group("settings")
    for setting in fields(Settings):
        group.add_argument(
            f"--{setting.name.replace('_', '-')}",
            type=converters.get(setting.name, setting.type),
            default=setting.default,
            help=f"{setting.metadata['meaning']} (default: %(default)s)",
        )
