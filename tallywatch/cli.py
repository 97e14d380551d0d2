"""Command-line interface. See ``python -m tallywatch --help``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallywatch import plans
from tallywatch.models.classifiers import (
    BoostedTrees,
    Classifier,
    LogisticRegression,
    RandomForest,
)
from tallywatch.operators.publishing import publish_files
from tallywatch.plans import end_to_end
from tallywatch.session import build_session
from tallywatch.sources.source_table import Connection, scan_table
from tallywatch.sources.text_files import read_lines
from tallywatch.sources.warehouse import (
    CLEAN_TABLE,
    DEFAULT_NAMESPACE,
    SCORE_TABLE,
    Warehouse,
)


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``plans`` that take ``(spark, data_dir)``, keyed by name."""
    modules = [
        importlib.import_module(f"{plans.__name__}.{module.name}")
        for module in pkgutil.iter_modules(plans.__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job in sorted(find_jobs().items()):
            print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallywatch").setLevel(logging.INFO)
    options.action(build_session(), options).show(truncate=False)


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, options.warehouse, options.namespace)
    lines = read_lines(spark, options.input)
    return end_to_end.run_all(
        lines, warehouse, options.exports, _build_classifiers(options)
    )


def _export(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    transactions = scan_table(spark, options.table, Connection.from_environment())
    exports = end_to_end.export_dashboard(
        transactions, options.exports, _build_classifiers(options)
    )
    return end_to_end.manifest(export=exports)


def _publish(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    connection = Connection.from_environment()
    sources = [
        scan_table(spark, table, connection)
        for table in (options.table, options.scores)
    ]
    return publish_files(*sources, options.exports)


def _build_classifiers(options: argparse.Namespace) -> list[Classifier]:
    return [
        LogisticRegression(),
        RandomForest(trees=options.forest_trees),
        BoostedTrees(trees=options.boosted_trees),
    ]


def _job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = find_jobs()[options.name]
    output_dir = f"{options.output}/{options.name}"
    optional_args = {
        "output_dir": output_dir,
        "namespace": options.namespace,
        "table": options.table,
    }
    job_params = inspect.signature(job).parameters
    result = job(
        spark,
        options.data,
        **{k: v for k, v in optional_args.items() if k in job_params},
    )
    result.write.parquet(f"{output_dir}/result", mode="overwrite")
    return spark.read.parquet(f"{output_dir}/result")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tallywatch", description="Payment fraud analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    run = commands.add_parser(
        "run", help="go from CSV files to tables, views and exports"
    )
    run.add_argument(
        "--input", required=True, help="a CSV file, a folder of them or a pattern"
    )
    run.add_argument("--warehouse", required=True, help="folder for the tables")
    run.add_argument("--namespace", default=DEFAULT_NAMESPACE)
    run.set_defaults(action=_run)

    export = commands.add_parser(
        "export",
        help="write the exports from a catalog table, or from PostgreSQL if PG_DB is set",
    )
    export.set_defaults(action=_export)

    publish = commands.add_parser(
        "publish",
        help="like export, but only the three small files and without training",
    )
    publish.add_argument("--scores", default=f"{DEFAULT_NAMESPACE}.{SCORE_TABLE}")
    publish.set_defaults(action=_publish)

    for command in (export, publish):
        command.add_argument("--table", default=f"{DEFAULT_NAMESPACE}.{CLEAN_TABLE}")
    for command in (run, export, publish):
        command.add_argument(
            "--exports", required=True, help="folder for the dashboard's exports"
        )
    for command in (run, export):
        command.add_argument("--forest-trees", type=int, default=RandomForest.trees)
        command.add_argument("--boosted-trees", type=int, default=BoostedTrees.trees)

    job = commands.add_parser("job", help="run one job on a folder of Parquet tables")
    job.add_argument("name", choices=sorted(find_jobs()), metavar="name")
    job.add_argument("--data", required=True, help="folder with the input tables")
    job.add_argument(
        "--output", required=True, help="the job stores everything in <output>/<name>"
    )
    job.add_argument("--namespace", default=DEFAULT_NAMESPACE)
    job.add_argument(
        "--table", help="for table_scan: a table in PG_DB, or else in the catalog"
    )
    job.set_defaults(action=_job)

    commands.add_parser("list", help="list the jobs")
    return parser
