"""Build, refresh, check and report on a lending protocol's history."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame

from lendmill.audits.published import table_checks
from lendmill.catalog import BATCH_JOBS, STREAM_JOBS
from lendmill.operators.relational import union_all
from lendmill.plans.backfill import (
    BACKFILL_CUTOFF,
    backfill,
    publish_incremental,
    refresh,
)
from lendmill.plans.ledger_updates import ledger_state, update_ledger
from lendmill.plans.log_store import log_table, upsert_logs
from lendmill.plans.market_totals import MarketTotals
from lendmill.plans.monthly_backfill import backfill_ledger_by_month, ledger_progress
from lendmill.plans.position_updates import PositionState, update_positions
from lendmill.plans.repair import repair
from lendmill.plans.tables import LEDGER, TABLES, NamedWarehouse, Warehouse
from lendmill.session import STREAMING_OPTIONS, build_session
from lendmill.settings import Settings
from lendmill.sinks.compaction import compact, compact_into
from lendmill.sinks.restore_points import restore, restore_times, stored_files
from lendmill.sources.relations import read_lending_events
from lendmill.sources.schemas import SOURCE_SCHEMAS
from lendmill.sources.stacked import StackedSources
from lendmill.sources.tables import SourceCatalog, SourceFolder, Sources, read_source
from lendmill.streaming.delivery import read_landing_stream


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("lendmill").setLevel(logging.INFO)
    arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    settings_parser = argparse.ArgumentParser(add_help=False)
    settings_parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        help="last day of all calendars (default: today, UTC)",
    )
    settings_parser.add_argument(
        "--settings",
        type=_read_json_file,
        default={},
        help="JSON file that overrides fields of Settings",
    )

    warehouse_parser = argparse.ArgumentParser(add_help=False)
    target_group = warehouse_parser.add_mutually_exclusive_group(required=True)
    target_group.add_argument(
        "--target", dest="published", help="folder of the published tables"
    )
    target_group.add_argument(
        "--namespace", help="catalog namespace in which they are published by name"
    )

    build_parser = argparse.ArgumentParser(
        add_help=False, parents=[settings_parser, warehouse_parser]
    )
    source_group = build_parser.add_mutually_exclusive_group()
    source_group.add_argument("--source", help="folder of the source tables")
    source_group.add_argument(
        "--database", help="catalog database of the source tables"
    )
    build_parser.add_argument(
        "--parts",
        type=_read_json_file,
        help="JSON file of the catalog tables that sources are stacked from",
    )
    for option, date_source in (
        ("--partitioned", "its events"),
        ("--by-arrival", "ingested_at"),
    ):
        build_parser.add_argument(
            option,
            nargs=2,
            action="append",
            default=[],
            metavar=("TABLE", "COLUMN"),
            help=f"a source table and the column that partitions it by the date of {date_source}; may be repeated",
        )

    rebuild_parser = argparse.ArgumentParser(add_help=False, parents=[build_parser])
    rebuild_parser.add_argument(
        "--tables",
        nargs="+",
        choices=TABLES,
        default=list(TABLES),
        help="default: all four",
    )
    rebuild_parser.add_argument(
        "--keep-replaced",
        action="store_true",
        help="copy replaced days aside, for 'restore'",
    )
    rebuild_parser.add_argument(
        "--keep-older-positions",
        action="store_true",
        help="do not rebuild the position table before the cutoff",
    )

    parser = argparse.ArgumentParser(prog="lendmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("backfill", _backfill, rebuild_parser).add_argument(
        "--cutoff",
        type=date.fromisoformat,
        default=BACKFILL_CUTOFF,
        help="first day to replace (default: %(default)s)",
    )
    add_command("refresh", _refresh, rebuild_parser)
    add_command("repair", _repair, build_parser)
    add_command("backfill-ledger", _backfill_ledger, build_parser)
    add_command("restore", _restore, warehouse_parser).add_argument(
        "table", choices=TABLES
    )
    add_command("check", _check, warehouse_parser)
    add_command("files", _files, warehouse_parser)
    add_command("list", _list)

    update_parser = add_command("update", _update, build_parser)
    update_parser.add_argument(
        "--state", required=True, help="folder for what each run leaves to the next"
    )
    update_parser.add_argument(
        "--markets-only",
        action="store_true",
        help="leave the ledger and the positions as they are",
    )
    update_parser.add_argument(
        "--quotes-since",
        type=date.fromisoformat,
        help="first day whose minute quotes may have changed (default: any)",
    )
    update_parser.add_argument(
        "--until",
        required=True,
        type=_parse_timestamp,
        help="time before which all deliveries have landed (default zone: UTC)",
    )

    compact_parser = add_command("compact", _compact, warehouse_parser)
    compact_parser.add_argument("table", choices=TABLES)
    compact_parser.add_argument(
        "--into",
        help="folder for a compacted copy (default: rewrite fragmented days in place)",
    )

    import_parser = add_command("import-events", _import_events)
    import_parser.add_argument(
        "--exports",
        required=True,
        help="folder of source_table=*/evt_name=* folders of JSON lines",
    )
    import_parser.add_argument(
        "--output",
        required=True,
        help="new Parquet folder for the lending_events table",
    )

    merge_parser = add_command("merge-logs", _merge_logs)
    merge_parser.add_argument(
        "--source", required=True, help="folder whose lending_events are the delivery"
    )
    merge_parser.add_argument(
        "--batch",
        required=True,
        type=int,
        help="number of the delivery; must rise from one to the next",
    )
    merge_parser.add_argument(
        "--target", required=True, help="folder of the table that holds each log once"
    )

    run_parser = add_command("run", _run, settings_parser)
    run_parser.add_argument(
        "job", choices=BATCH_JOBS, metavar="JOB", help="a batch job from 'list'"
    )
    run_parser.add_argument(
        "--source", required=True, help="folder of the source tables"
    )
    run_parser.add_argument(
        "--target",
        help="folder for the tables or the model that the job stores, if any",
    )
    published_group = run_parser.add_mutually_exclusive_group()
    published_group.add_argument(
        "--published",
        help="folder of published tables to read (default: derive them from the source)",
    )
    published_group.add_argument(
        "--namespace", help="catalog namespace of the published tables"
    )
    run_parser.add_argument(
        "--output",
        help="new Parquet folder for the result (default: show the first rows)",
    )

    stream_parser = add_command("stream", _stream, settings_parser)
    stream_parser.add_argument(
        "job", choices=STREAM_JOBS, metavar="JOB", help="a streaming job from 'list'"
    )
    stream_parser.add_argument(
        "--source", required=True, help="folder that holds the market registry"
    )
    stream_parser.add_argument(
        "--landing",
        required=True,
        help="folder in which deliveries land, one subfolder per table",
    )
    stream_parser.add_argument(
        "--target", required=True, help="folder for the job's table and progress"
    )
    stream_parser.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute' (default: catch up and stop)",
    )
    return parser


def _read_json_file(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _load_settings(arguments: argparse.Namespace) -> Settings:
    settings = Settings(run_date=datetime.now(timezone.utc).date()).updated(
        arguments.settings
    )
    return replace(settings, run_date=arguments.run_date or settings.run_date)


def _build_inputs(arguments: argparse.Namespace) -> tuple[Sources, Warehouse, Settings]:
    if not (arguments.source or arguments.database or arguments.parts):
        raise SystemExit("Name the sources with --source, --database or --parts")
    spark, sources = build_session(), None
    partition_columns = dict(arguments.partitioned), dict(arguments.by_arrival)
    if arguments.source:
        sources = SourceFolder(spark, arguments.source, *partition_columns)
    elif arguments.database:
        sources = SourceCatalog(spark, arguments.database, *partition_columns)
    if arguments.parts:
        sources = StackedSources.from_document(spark, arguments.parts, rest=sources)
    return sources, _build_warehouse(arguments), _load_settings(arguments)


def _build_warehouse(arguments: argparse.Namespace) -> Warehouse | None:
    if arguments.namespace:
        return NamedWarehouse(build_session(), arguments.namespace)
    return (
        Warehouse(build_session(), arguments.published) if arguments.published else None
    )


def _get_rebuild_options(arguments: argparse.Namespace) -> dict[str, object]:
    return {
        name: getattr(arguments, name)
        for name in ("tables", "keep_replaced", "keep_older_positions")
    }


def _filter_job_kwargs(job: Callable, **kwargs: object) -> dict[str, object]:
    return {
        name: value
        for name, value in kwargs.items()
        if name in inspect.signature(job).parameters
    }


def _print_report(report: DataFrame) -> None:
    print(report.toPandas().to_string(index=False))


def _backfill(arguments: argparse.Namespace) -> None:
    """Build the published tables, or overwrite their daily partitions from the cutoff onward."""
    backfill(
        *_build_inputs(arguments), arguments.cutoff, **_get_rebuild_options(arguments)
    )


def _refresh(arguments: argparse.Namespace) -> None:
    """Overwrite the partitions for the run date and the two preceding days."""
    refresh(*_build_inputs(arguments), **_get_rebuild_options(arguments))


def _update(arguments: argparse.Namespace) -> None:
    """Incrementally update the four tables with data ingested since the last run, including late arrivals."""
    sources, warehouse, settings = _build_inputs(arguments)
    totals = MarketTotals(sources.spark, f"{arguments.state}/market_totals")
    publish_incremental(sources, warehouse, settings, totals, arguments.until)
    if not arguments.markets_only:
        state = ledger_state(sources.spark, f"{arguments.state}/ledger_days")
        rebuilt_days = update_ledger(
            sources, warehouse, settings, state, arguments.until, arguments.quotes_since
        )
        print(f"Rebuilt {len(rebuilt_days)} ledger days")
        position_state = PositionState(sources.spark, f"{arguments.state}/positions")
        print(
            f"Rebuilt {len(update_positions(sources, warehouse, settings, position_state, arguments.until))} position days"
        )


def _repair(arguments: argparse.Namespace) -> None:
    """Rewrite only the partitions made stale by late-arriving rows, and show what was restated."""
    _print_report(
        repair(*_build_inputs(arguments))
        .where("rewritten")
        .orderBy("table_name", "day")
    )


def _backfill_ledger(arguments: argparse.Namespace) -> None:
    """Backfill the ledger one month at a time, resuming where the previous attempt stopped."""
    sources, warehouse, settings = _build_inputs(arguments)
    backfill_ledger_by_month(sources, warehouse, settings)
    _print_report(ledger_progress(warehouse.tables[LEDGER]).orderBy("evt_block_date"))


def _compact(arguments: argparse.Namespace) -> None:
    """Compact the small files of a published table."""
    table = _build_warehouse(arguments).tables[arguments.table]
    if arguments.into:
        compact_into(table, arguments.into)
    else:
        print(f"Rewrote {len(compact(table))} days")


def _import_events(arguments: argparse.Namespace) -> None:
    """Union a decoder's JSON exports into the lending_events table."""
    read_lending_events(build_session(), arguments.exports).write.parquet(
        arguments.output
    )


def _merge_logs(arguments: argparse.Namespace) -> None:
    """Upsert a batch of lending events. Replaying a batch is a no-op."""
    spark = build_session()
    events = read_source(spark, arguments.source, "lending_events")
    upsert_logs(log_table(spark, arguments.target), arguments.batch, events)


def _restore(arguments: argparse.Namespace) -> None:
    """Restore the partitions overwritten by the last run that used --keep-replaced."""
    table = _build_warehouse(arguments).tables[arguments.table]
    timestamps = restore_times(table)
    if not timestamps:
        raise SystemExit(f"{arguments.table} has no restore point")
    restore(table, timestamps[-1])


def _check(arguments: argparse.Namespace) -> None:
    """Count duplicate, unpriced and implausible rows in the published tables."""
    _print_report(
        table_checks(_build_warehouse(arguments).read).orderBy(
            "table_name", "check_name"
        )
    )


def _files(arguments: argparse.Namespace) -> None:
    """Show live and replaced files, and which replaced files are due for removal."""
    report = union_all(
        stored_files(table)
        for table in _build_warehouse(arguments).tables.values()
        if table.is_built()
    )
    _print_report(report.orderBy("table_name", "replaced_at"))


def _list(arguments: argparse.Namespace) -> None:
    """List the jobs available to 'run' and 'stream'."""
    for title, jobs in (("Batch jobs", BATCH_JOBS), ("Streaming jobs", STREAM_JOBS)):
        print(f"{title}:")
        for name, job in jobs.items():
            print(f"  {name:32}{job.__doc__.splitlines()[0]}")


def _run(arguments: argparse.Namespace) -> None:
    """Run one batch job."""
    job = BATCH_JOBS[arguments.job]
    job_kwargs = _filter_job_kwargs(
        job,
        settings=_load_settings(arguments),
        target_dir=arguments.target,
        namespace=arguments.namespace,
    )
    if "warehouse" in inspect.signature(job).parameters:
        job_kwargs["warehouse"] = _build_warehouse(arguments)
    result = job(build_session(), arguments.source, **job_kwargs)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=False)


def _stream(arguments: argparse.Namespace) -> None:
    """Run one streaming job, resuming from its checkpoint."""
    spark = build_session(STREAMING_OPTIONS)
    job_factory = STREAM_JOBS[arguments.job]
    inputs = {
        name: (
            read_source(spark, arguments.source, name)
            if name == "markets"
            else read_landing_stream(spark, arguments.landing, name)
        )
        for name in _filter_job_kwargs(job_factory, **SOURCE_SCHEMAS)
    }
    job = job_factory(
        **inputs,
        folder=arguments.target,
        **_filter_job_kwargs(job_factory, settings=_load_settings(arguments)),
    )
    if arguments.every:
        job.start(arguments.every).awaitTermination()
    else:
        job.catch_up()
