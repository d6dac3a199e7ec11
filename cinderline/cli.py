"""Refresh the wildfire-risk warehouse, ask it questions, and run single queries."""

import argparse
import inspect
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cinderline.catalog import find_queries
from cinderline.plans.refresh.export import export_tables
from cinderline.plans.refresh.run import Refresh, Sources
from cinderline.session import build_session
from cinderline.sources.database import Database
from cinderline.sources.deliveries import read_lines, read_multiline
from cinderline.sources.warehouse import Warehouse
from cinderline.sources.weather_service import PUBLIC_SERVICE, default_locations

# Read credentials from environment variables to keep them out of source code and command-line arguments.
CREDENTIAL_ENV_VARS = {
    "user": "CINDERLINE_DB_USER",
    "password": "CINDERLINE_DB_PASSWORD",
}


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=False)


def _create_database(spark: SparkSession, options: argparse.Namespace) -> Database:
    credentials = {
        key: os.environ[env_var]
        for key, env_var in CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    return Database(spark, options.url, credentials, options.connections)


def _handle_refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    database = _create_database(spark, options) if options.url else None
    refresh = Refresh(
        spark,
        options.target,
        options.name,
        None,
        options.strict,
        options.staging,
        database,
    )
    print(f"Refresh {refresh.name}; give this as --name to resume it.")
    sources = None
    if refresh.needs_sources:
        locations_df = (
            spark.read.parquet(options.locations)
            if options.locations
            else default_locations(spark)
        )
        responses_df = (
            spark.read.parquet(options.responses) if options.responses else None
        )
        reader = read_multiline if options.multiline else read_lines
        api_options = {"tasks": options.tasks}
        sources = Sources(
            reader(spark, options.observations),
            locations_df,
            responses_df,
            options.service,
            api_options,
        )
    for name, report_df in refresh.run(sources).reports().items():
        print(name)
        report_df.orderBy("row_no").show(options.rows, truncate=False)
    refresh.progress().show()


def _handle_sql(spark: SparkSession, options: argparse.Namespace) -> None:
    _write_or_show(
        Warehouse(spark, options.target).query_tables(options.statement), options
    )


def _handle_export(spark: SparkSession, options: argparse.Namespace) -> None:
    export_tables(
        Warehouse(spark, options.target), _create_database(spark, options)
    ).show(truncate=False)


def _handle_run(spark: SparkSession, options: argparse.Namespace) -> None:
    query = find_queries()[options.query]
    query_kwargs = {"target": options.target} if options.target else {}
    _write_or_show(query(spark, options.data_dir, **query_kwargs), options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cinderline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe the queries")

    refresh = subparsers.add_parser(
        "refresh",
        help="load both tables from CSV files and weather lookups, and report",
    )
    refresh.add_argument("observations", help="a CSV file, or a folder of them")
    refresh.add_argument(
        "target", help="the folder for tables, stages, quarantines and reports"
    )
    refresh.add_argument(
        "--multiline", action="store_true", help="quoted fields may hold line breaks"
    )
    refresh.add_argument(
        "--locations",
        help="a Parquet table of places; by default five Brazilian cities",
    )
    refresh.add_argument(
        "--responses",
        help="a Parquet log of lookups to use in place of calling the service",
    )
    refresh.add_argument(
        "--service", default=PUBLIC_SERVICE, help="the weather service's address"
    )
    refresh.add_argument(
        "--tasks",
        type=int,
        help="how many tasks may call the service, eight calls each at a time",
    )
    refresh.add_argument(
        "--staging",
        help="the folder for the four stages; by default stages under the target",
    )
    refresh.add_argument(
        "--database",
        dest="url",
        help="a JDBC URL; also load the tables there, and report from them",
    )
    refresh.add_argument(
        "--name", help="the name of this refresh; one that was stopped is resumed"
    )
    refresh.add_argument(
        "--strict",
        action="store_true",
        help="load nothing if any row would be set aside",
    )
    refresh.set_defaults(action=_handle_refresh)

    sql = subparsers.add_parser("sql", help="run Spark SQL over the tables of a target")
    sql.add_argument("target")
    sql.add_argument("statement")
    sql.set_defaults(action=_handle_sql)

    export = subparsers.add_parser(
        "export", help="copy both tables of a target into a database"
    )
    export.add_argument("target")
    export.add_argument(
        "url",
        help=f"a JDBC URL; credentials are read from {', '.join(CREDENTIAL_ENV_VARS.values())}",
    )
    export.set_defaults(action=_handle_export)

    run = subparsers.add_parser("run", help="run one query on a folder of input tables")
    run.add_argument("query", choices=find_queries(), metavar="query")
    run.add_argument("data_dir")
    run.add_argument(
        "--target", help="where a query that keeps tables or stages puts them"
    )
    run.set_defaults(action=_handle_run)

    for command in (refresh, export):
        command.add_argument(
            "--connections",
            type=int,
            default=8,
            help="how many tasks may use the database at a time",
        )
    for command in (refresh, sql, run):
        command.add_argument(
            "--rows", type=int, default=20, help="how many rows of a result to print"
        )
    for command in (sql, run):
        command.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query in find_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    if options.command == "run" and options.target:
        if "target" not in inspect.signature(find_queries()[options.query]).parameters:
            parser.error(f"{options.query} keeps nothing, so it takes no --target")
    options.action(build_session(), options)
