"""Load, report on and audit a double-entry ledger. The exit status is 1 if a check fails or a file is rejected."""

import inspect
import logging
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import functions as F

from saldera import schemas
from saldera.functions.parsing import DateOrder
from saldera.history.merged_ledger import (
    merge_export,
    get_merged_ledger,
    initialize_ledger,
)
from saldera.jobs import JOBS
from saldera.plans.backfill import backfill
from saldera.plans.build import REPORTS, build, report_table, stage
from saldera.plans.flow import StagingValidationError, run_pipeline
from saldera.quality.queries import run_checks
from saldera.session import build_session
from saldera.sources.cells import POLISH, ExportFormat
from saldera.sources.load_log import log_load, log_rejections
from saldera.sources.loader import (
    RAW_LEDGER,
    load_exports,
    read_exports,
    seed_table,
    store_originals,
)
from saldera.sources.records import REJECTED
from saldera.sources.writer import export_folder, write_ledger_export
from saldera.staging.inputs import STAGING_VIEW, define_staging_view
from saldera.storage.catalog import outlives_session
from saldera.storage.compaction import TARGET_FILE_BYTES, compact_files
from saldera.storage.warehouse import Warehouse
from saldera.streaming import exports, receipts, sessions, totals
from saldera.streaming.runtime import read_parquet_stream

# Maps each streaming table to its input schema and the job that maintains it.
STREAMS = {
    "pl_by_period": (schemas.RAW_LEDGER, totals.stream_pl_by_period),
    "vat_bounds": (schemas.RAW_LEDGER, totals.stream_vat_bounds),
    "account_balances": (schemas.RAW_LEDGER, totals.stream_account_balances),
    "entry_sessions": (schemas.RAW_LEDGER, sessions.stream_entry_sessions),
    "match_receipts": (schemas.RAW_LEDGER, receipts.stream_match_receipts),
    "drop_resent_lines": (schemas.LEDGER_EXPORT, exports.stream_drop_resent_lines),
    "latest_documents": (schemas.LEDGER_EXPORT, exports.stream_latest_documents),
}

Command = Callable[[Namespace], bool | None]
"""Subcommand handler. Returns False if validation fails."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("saldera").setLevel(logging.INFO)
    return 1 if args.command(args) is False else 0


def _run(args: Namespace) -> bool:
    """Load the exports and chart of accounts, rebuild the three main reports and run all checks."""
    try:
        options = _build_export_format(args), args.run_id, args.gated, args.originals
        run = run_pipeline(_open_warehouse(args), args.exports, args.chart, *options)
    except StagingValidationError as error:
        print(error)
        return False
    print(*run.steps, sep="\n")
    return not args.gated or all(check.passed for check in run.checks)


def _load(args: Namespace) -> None:
    """Overwrite the raw table with the valid export files in a directory."""
    load_exports(
        _open_warehouse(args),
        args.exports,
        _build_export_format(args),
        keep_originals=args.originals,
    )


def _seed(args: Namespace) -> None:
    """Overwrite the chart of accounts and, if provided, its dated edits and the budget."""
    for name, path in {
        "chart_of_accounts": args.chart,
        "chart_edits": args.edits,
        "budget": args.budget,
    }.items():
        if path:
            seed_table(_open_warehouse(args), name, path)


def _build(args: Namespace) -> bool:
    """Validate the loaded ledger and, if it passes, rebuild and validate the three main reports."""
    result = build(_open_warehouse(args))
    print(*result.models, sep="\n")
    return result.passed


def _check(args: Namespace) -> bool:
    """Run all data quality checks on the loaded ledger and record the results, without rebuilding reports."""
    warehouse = _open_warehouse(args)
    failed = run_checks(warehouse.spark, warehouse).filter(~F.col("passed"))
    failed.show(n=100, truncate=False)
    return failed.isEmpty()


def _validate(args: Namespace) -> bool:
    """Validate the header of every export file and log rejected files."""
    warehouse = _open_warehouse(args)
    rejections = log_rejections(
        warehouse,
        read_exports(
            warehouse.spark, args.exports, _build_export_format(args)
        ).verdicts,
    )
    rejections.select("file_id", "message").show(truncate=False)
    return rejections.isEmpty()


def _merge(args: Namespace) -> bool:
    """Merge a subsequent export into the ledger history, unless any of its files is rejected."""
    warehouse = _open_warehouse(args)
    export = read_exports(warehouse.spark, args.exports, _build_export_format(args))
    if not export.verdicts.filter(F.col("status").isin(*REJECTED)).isEmpty():
        log_rejections(warehouse, export.verdicts).select("file_id", "message").show(
            truncate=False
        )
        return False
    initialize_ledger(warehouse, warehouse.read(RAW_LEDGER))
    if (
        args.originals
        and args.export_no > 0
        and not get_merged_ledger(warehouse).holds(args.export_no)
    ):
        store_originals(warehouse, export, args.export_no, _build_export_format(args))
    if merge_export(warehouse, export.rows, args.export_no):
        log_load(warehouse, export.verdicts, export.rows)
    return True


def _backfill(args: Namespace) -> None:
    """Backfill missing months of the staged ledger, or reprocess a range of months."""
    warehouse = _open_warehouse(args)
    print(
        *backfill(warehouse, stage(warehouse).staged, args.first, args.last, args.redo),
        sep="\n",
    )


def _export(args: Namespace) -> None:
    """Write the raw table to files in the export format and print the output directory."""
    warehouse = _open_warehouse(args)
    write_ledger_export(warehouse, warehouse.read(RAW_LEDGER))
    print(export_folder(warehouse))


def _publish(args: Namespace) -> bool:
    """Publish stored tables as catalog views for SQL clients. Subsequent writes keep the views up to date."""
    warehouse = _open_warehouse(args)
    if not outlives_session(warehouse.spark):
        print(
            "Nothing was published: this session's catalog is in memory and would end with the command."
        )
        print(
            "Submit it with a metastore, for example with --conf spark.sql.catalogImplementation=hive."
        )
        return False
    define_staging_view(warehouse)
    for table in args.table or [STAGING_VIEW, *map(report_table, REPORTS)]:
        warehouse.publish(table, args.database)
    return True


def _compact(args: Namespace) -> None:
    """Compact the raw table's small files without changing its rows or affecting concurrent readers."""
    print(
        compact_files(
            _open_warehouse(args),
            RAW_LEDGER,
            args.file_bytes,
            control_column="amount_pln_raw",
        )
    )


def _watch(args: Namespace) -> None:
    """Watch a directory and append each new export file to the raw table exactly once."""
    exports.stream_load_exports(
        args.exports, _open_warehouse(args), args.interval, _build_export_format(args)
    ).awaitTermination()


def _stream(args: Namespace) -> None:
    """Update a streaming table from the Parquet files that arrive in a directory."""
    warehouse, (schema, job) = _open_warehouse(args), STREAMS[args.name]
    job(
        read_parquet_stream(warehouse.spark, args.inbox, schema),
        warehouse,
        args.interval,
    ).awaitTermination()


def _job(args: Namespace) -> None:
    """Run a named report, check, audit procedure or model."""
    spark = build_session()
    result = JOBS[args.name](spark, args.tables or Warehouse(spark, args.warehouse))
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _jobs(args: Namespace) -> None:
    """List the named jobs, or print the full description of one."""
    if args.name:
        print(inspect.getdoc(JOBS[args.name]))
    else:
        print(
            *(f"{name:34}{job.__doc__.splitlines()[0]}" for name, job in JOBS.items()),
            sep="\n",
        )


def _open_warehouse(args: Namespace) -> Warehouse:
    return Warehouse(build_session(), args.warehouse)


def _build_export_format(args: Namespace) -> ExportFormat:
    return ExportFormat(
        args.delimiter, args.decimal_mark, args.group_mark, args.date_order
    )


def _build_parser() -> ArgumentParser:
    warehouse_opts, export_opts, originals_opts, chart_opts, stream_opts = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    warehouse_opts.add_argument(
        "--warehouse", required=True, help="root folder of the stored tables"
    )
    export_opts.add_argument("--exports", required=True, help="folder of export files")
    export_opts.add_argument(
        "--date-order",
        type=DateOrder,
        choices=list(DateOrder),
        default=POLISH.date_order,
    )
    export_opts.add_argument("--delimiter", default=POLISH.delimiter)
    export_opts.add_argument("--decimal-mark", default=POLISH.decimal_mark)
    export_opts.add_argument("--group-mark", default=POLISH.group_mark)
    originals_opts.add_argument(
        "--originals",
        action=BooleanOptionalAction,
        default=True,
        help="also store the records and untyped cells",
    )
    chart_opts.add_argument(
        "--chart", required=True, help="comma-delimited chart of accounts"
    )
    stream_opts.add_argument(
        "--interval",
        help="keep running with this time between batches, such as '1 minute'",
    )

    parser = ArgumentParser(prog="saldera", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser

    run_parser = add_command(
        "run", _run, warehouse_opts, export_opts, originals_opts, chart_opts
    )
    run_parser.add_argument(
        "--run-id", help="name of the run; repeat it to resume a stopped run"
    )
    run_parser.add_argument(
        "--gated",
        action="store_true",
        help="let failing checks fail the run instead of only warning",
    )
    add_command("load", _load, warehouse_opts, export_opts, originals_opts)
    seed_parser = add_command("seed", _seed, warehouse_opts, chart_opts)
    seed_parser.add_argument(
        "--edits", help="comma-delimited dated changes to the chart"
    )
    seed_parser.add_argument("--budget", help="comma-delimited budget lines")
    add_command("build", _build, warehouse_opts)
    add_command("check", _check, warehouse_opts)
    add_command("validate", _validate, warehouse_opts, export_opts)
    merge_parser = add_command(
        "merge", _merge, warehouse_opts, export_opts, originals_opts
    )
    merge_parser.add_argument(
        "--export-no",
        type=int,
        required=True,
        help="number of the export, from 1; higher is later",
    )
    backfill_parser = add_command("backfill", _backfill, warehouse_opts)
    backfill_parser.add_argument("--first", metavar="YYYY-MM")
    backfill_parser.add_argument("--last", metavar="YYYY-MM")
    backfill_parser.add_argument(
        "--redo", action="store_true", help="also replace months that are stored"
    )
    add_command("export", _export, warehouse_opts)
    publish_parser = add_command("publish", _publish, warehouse_opts)
    publish_parser.add_argument("--database", required=True)
    publish_parser.add_argument(
        "--table",
        action="append",
        help="by default the raw table, chart, staging and main reports",
    )
    add_command("compact", _compact, warehouse_opts).add_argument(
        "--file-bytes", type=int, default=TARGET_FILE_BYTES
    )
    add_command("watch", _watch, warehouse_opts, export_opts, stream_opts)
    stream_parser = add_command("stream", _stream, warehouse_opts, stream_opts)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--inbox", required=True, help="folder in which the files arrive"
    )
    job_parser = add_command("job", _job)
    job_parser.add_argument("name", choices=JOBS, metavar="NAME")
    source_group = job_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--warehouse", help="read the tables stored under this root folder"
    )
    source_group.add_argument("--tables", help="read a folder of Parquet tables")
    job_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )
    add_command("jobs", _jobs).add_argument(
        "name", nargs="?", choices=JOBS, metavar="NAME"
    )
    return parser
