"""Run the warehouse's jobs from a shell or a scheduler."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from forecourt.audits.source import get_load_status
from forecourt.audits.star import check_referential_integrity
from forecourt.plans.bronze import repair_retries, resync
from forecourt.plans.by_date import compact
from forecourt.plans.deliveries import load_whole_files
from forecourt.plans.ingest import backfill, read_watermark
from forecourt.plans.load import (
    STAGES,
    run_load,
    run_slice_load,
    run_stage,
    stage_tables,
)
from forecourt.plans.rekey import assign_unknown_members, collapse_repeated_members
from forecourt.plans.restate import restate
from forecourt.plans.silver import build_silver, clean_silver
from forecourt.plans.star import (
    adopt_catalog_star,
    build_history_star,
    build_wide,
    refresh_star,
)
from forecourt.plans.summaries import refresh_monthly_sales
from forecourt.queries.index import all_queries
from forecourt.reports.index import REPORTS, run_report
from forecourt.session import build_session
from forecourt.sources.deliveries import read_lines
from forecourt.sources.relational import Database, SqlTable
from forecourt.sources.sales import DataFrameSource, SaleSource
from forecourt.sources.scratch import scratch_scope
from forecourt.sources.tables import Table
from forecourt.streaming.deliveries import ingest_file_stream
from forecourt.streaming.runs import StreamRun
from forecourt.warehouse import Warehouse

Command = Callable[[SparkSession, Namespace], int | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("forecourt").setLevel(logging.INFO)
    with scratch_scope():
        return options.command(build_session(options.master), options) or 0


def _load_files(spark: SparkSession, options: Namespace) -> int:
    """Append delivered files to the source table. Exits with 1 if any file was rejected."""
    warehouse = _get_warehouse(spark, options)
    lines = read_lines(spark, options.folder, options.file_name)
    load_whole_files(
        lines, _get_source_table(warehouse, options), warehouse.failed_files
    )
    failures = warehouse.failed_files.read()
    if failures.isEmpty():
        return 0
    failures.show(truncate=False)
    return 1


def _watch_files(spark: SparkSession, options: Namespace) -> None:
    """Append each incoming file to the source table once, and quarantine its invalid lines."""
    warehouse = _get_warehouse(spark, options)
    source = warehouse.source_table(options.table_name)
    run = StreamRun(warehouse.stream_checkpoint(options.table_name), options.interval)
    ingest_file_stream(
        options.folder, source, warehouse.rejected_lines, run
    ).awaitTermination()


def _load(spark: SparkSession, options: Namespace) -> None:
    """Run or resume a load from the source to the star schema."""
    warehouse = _get_warehouse(spark, options)
    run_load(
        warehouse,
        _get_source(warehouse, options),
        options.until,
        one_per_id=options.one_per_id,
    )


def _load_slice(spark: SparkSession, options: Namespace) -> None:
    """Run or resume an incremental load that processes only new dates."""
    warehouse = _get_warehouse(spark, options)
    run_slice_load(warehouse, _get_source(warehouse, options), options.wide_and_history)


def _stage(spark: SparkSession, options: Namespace) -> None:
    """Run one stage from persisted state without modifying other tables."""
    run_stage(
        _get_warehouse(spark, options),
        options.stage,
        not options.initial,
        options.one_per_id,
    )


def _report(spark: SparkSession, options: Namespace) -> None:
    """Run a report on the live tables."""
    _write_or_show(run_report(_get_warehouse(spark, options), options.name), options)


def _adopt(spark: SparkSession, options: Namespace) -> None:
    """Adopt the gold tables that another application has registered in the catalog."""
    adopt_catalog_star(_get_warehouse(spark, options))


def _restate(spark: SparkSession, options: Namespace) -> None:
    """Propagate late-arriving, corrected and deleted sales to bronze, silver and the star schema."""
    warehouse = _get_warehouse(spark, options)
    restate(warehouse, _get_source(warehouse, options))


def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill bronze in bounded batches."""
    warehouse = _get_warehouse(spark, options)
    source = _get_source(warehouse, options)
    for batch in backfill(
        source, warehouse.bronze, warehouse.watermark, options.dates_per_run
    ):
        print(f"copied through {batch.through}")


def _status(spark: SparkSession, options: Namespace) -> None:
    """Show the watermark and the backlog."""
    warehouse = _get_warehouse(spark, options)
    source = _get_source_table(warehouse, options).read()
    watermark = read_watermark(warehouse.watermark)
    get_load_status(source, warehouse.bronze.read(), watermark).show(vertical=True)


def _resync(spark: SparkSession, options: Namespace) -> None:
    """Reload the dates on which bronze has drifted from the source."""
    warehouse = _get_warehouse(spark, options)
    resync(_get_source(warehouse, options), warehouse.bronze, warehouse.watermark)


def _repair_retries(spark: SparkSession, options: Namespace) -> None:
    """Remove the duplicates that retried runs left in bronze."""
    repair_retries(_get_warehouse(spark, options).bronze)


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact bronze or silver into monthly partitions."""
    compact(_get_table(spark, options))


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Rebuild silver, the star schema and the wide table from bronze."""
    warehouse = _get_warehouse(spark, options)
    build_silver(warehouse.bronze.read(), warehouse.silver)
    refresh_star(warehouse.silver.read(), warehouse)
    build_wide(warehouse.read_star(), warehouse.wide)


def _clean(spark: SparkSession, options: Namespace) -> None:
    """Rebuild clean silver from bronze, and quarantine invalid sales."""
    warehouse = _get_warehouse(spark, options)
    clean_silver(
        warehouse.bronze.read(), warehouse.clean_silver, warehouse.rejected_sales
    )


def _track_names(spark: SparkSession, options: Namespace) -> None:
    """Build the name history dimensions from silver, and rebuild the facts that reference them."""
    warehouse = _get_warehouse(spark, options)
    build_history_star(warehouse.silver.read(), warehouse)


def _summarize(spark: SparkSession, options: Namespace) -> None:
    """Refresh the monthly sales aggregates from silver."""
    warehouse = _get_warehouse(spark, options)
    refresh_monthly_sales(warehouse.silver, warehouse.monthly_sales)


def _check(spark: SparkSession, options: Namespace) -> int:
    """Check referential integrity per dimension. Exits with 1 on any null or orphaned fact key."""
    results = check_referential_integrity(
        _get_warehouse(spark, options).read_star()
    ).collect()
    for row in sorted(results):
        print(json.dumps(row.asDict()))
    return int(any(row.null_key_facts or row.orphan_facts for row in results))


def _rekey(spark: SparkSession, options: Namespace) -> None:
    """Deduplicate branch and dealer members, and assign unmatched facts to unknown members."""
    warehouse = _get_warehouse(spark, options)
    collapse_repeated_members(warehouse)
    assign_unknown_members(warehouse)


def _history(spark: SparkSession, options: Namespace) -> None:
    """List the versions of a table."""
    for version in _get_table(spark, options).history():
        print(version.number, version.operation, version.published_at, sep="\t")


def _restore(spark: SparkSession, options: Namespace) -> None:
    """Restore a table to an earlier version. Run resync after restoring bronze."""
    _get_table(spark, options).restore(options.version)


def _obsolete(spark: SparkSession, options: Namespace) -> None:
    """List the folders that a table's latest versions no longer reference. Nothing is deleted."""
    for folder in _get_table(spark, options).obsolete_folders(options.keep):
        print(folder)


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query on a dataset folder."""
    _write_or_show(all_queries()[options.name](spark, options.folder), options)


def _write_or_show(result: DataFrame, options: Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows)


def _get_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.root, options.prefix, options.gold)


def _get_table(spark: SparkSession, options: Namespace) -> Table:
    return stage_tables(_get_warehouse(spark, options))[options.table]


def _get_source_table(warehouse: Warehouse, options: Namespace) -> Table | SqlTable:
    if not options.database:
        return warehouse.source_table(options.table_name)
    database = Database(**json.loads(options.database.read_text()))
    return SqlTable(warehouse.spark, database, options.table_name)


def _get_source(warehouse: Warehouse, options: Namespace) -> SaleSource:
    table = _get_source_table(warehouse, options)
    return table if isinstance(table, SqlTable) else DataFrameSource(table.read())


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="forecourt", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        help_text = command.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )
        subparser.set_defaults(command=command)
        return subparser

    root, landing, source, database, table, output = (
        ArgumentParser(add_help=False) for _ in range(6)
    )
    root.add_argument("root", help="the warehouse's folder")
    root.add_argument(
        "--prefix", default="", help="put before the namespaces silver and gold"
    )
    root.add_argument("--gold", help="the gold namespace, if it has another name")
    landing.add_argument("folder", help="where the files are delivered")
    source.add_argument("--table-name", default="car_sales", help="the source table")
    database.add_argument(
        "--database", type=Path, help="a JSON file with its url and options"
    )
    table.add_argument("table", choices=STAGES)
    output.add_argument("--rows", type=int, default=20, help="how many rows to show")
    output.add_argument(
        "--output", help="write all rows to this new Parquet folder instead"
    )

    load_files_parser = add_command(
        "load-files", _load_files, root, landing, source, database
    )
    load_files_parser.add_argument(
        "--file-name", default="*", help="a name or glob pattern"
    )
    watch_files_parser = add_command("watch-files", _watch_files, root, landing, source)
    watch_files_parser.add_argument(
        "--interval", help='keep watching, for example every "1 minute"'
    )
    load_parser = add_command("load", _load, root, source, database)
    load_parser.add_argument(
        "--until", choices=STAGES, default=STAGES[-1], help="the last stage to run"
    )
    stage_parser = add_command("stage", _stage, root)
    stage_parser.add_argument("stage", choices=STAGES[1:])
    stage_parser.add_argument(
        "--initial", action="store_true", help="refuse an existing dimension"
    )
    for command_parser in (load_parser, stage_parser):
        command_parser.add_argument(
            "--one-per-id", action="store_true", help="keep one member per id"
        )
    add_command("load-slice", _load_slice, root, source, database).add_argument(
        "--wide-and-history", action="store_true", help="keep those tables current too"
    )
    add_command("report", _report, root, output).add_argument("name", choices=REPORTS)
    add_command("adopt", _adopt, root)
    add_command("restate", _restate, root, source, database)
    backfill_parser = add_command("backfill", _backfill, root, source, database)
    backfill_parser.add_argument("--dates-per-run", type=int, default=365)
    add_command("status", _status, root, source, database)
    add_command("resync", _resync, root, source, database)
    add_command("repair-retries", _repair_retries, root)
    add_command("compact", _compact, root).add_argument(
        "table", choices=("bronze", "silver")
    )
    add_command("refresh", _refresh, root)
    add_command("clean", _clean, root)
    add_command("track-names", _track_names, root)
    add_command("summarize", _summarize, root)
    add_command("check", _check, root)
    add_command("rekey", _rekey, root)
    add_command("history", _history, root, table)
    add_command("restore", _restore, root, table).add_argument("version", type=int)
    obsolete_parser = add_command("obsolete", _obsolete, root, table)
    obsolete_parser.add_argument(
        "--keep", type=int, default=1, help="how many versions stay readable"
    )
    query_parser = add_command("query", _query, output)
    query_parser.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="%(choices)s"
    )
    query_parser.add_argument("folder", help="the dataset")
    return parser
