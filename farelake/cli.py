"""Build, maintain and query a lake of cab trip records."""

import logging
import tomllib
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from farelake.catalog import discover_queries
from farelake.operators.cleaning import DEFAULT_RULES, CleaningRules
from farelake.operators.metric_tables import GOLD_TABLES
from farelake.plans import audit, gate, gold, reprocess
from farelake.plans.compaction import TARGET_FILE_BYTES, compact
from farelake.plans.corrections import apply_corrections
from farelake.plans.deliveries import load_deliveries
from farelake.plans.lake import LAYERS, Lake, run
from farelake.plans.repair import repair_quarantine
from farelake.plans.silver import build_quarantine, load_stored_rules
from farelake.plans.star import publish_star
from farelake.plans.update import update_lake
from farelake.reports import dashboard, findings
from farelake.schema import TRIP_SCHEMA
from farelake.session import build_session
from farelake.sources.monthly import MonthlyTable
from farelake.sources.named import NamedTables
from farelake.sources.raw import read_trips
from farelake.streaming import layers as streams
from farelake.streaming.batches import read_landing_stream

_MEGABYTE = 1024 * 1024

_CHECKS: dict[str, Callable[[SparkSession, Lake], DataFrame]] = {
    "months": audit.month_inventory,
    "totals": audit.dataset_totals,
    "tables": lambda spark, lake: audit.inspect_tables(
        gold.load_gold(spark, lake.gold)
    ),
    "dates": audit.compare_dates,
    "sync": audit.reconcile,
    "deliveries": lambda spark, lake: gate.reconcile_deliveries(spark, lake.silver),
}
_REPORTS = dashboard.PANELS | findings.GOLD_FINDINGS
_FULL_REPORTS = {"all": dashboard.all_panels, "findings": findings.all_findings}


def _load_rules_file(path: str) -> CleaningRules:
    try:
        return CleaningRules(**tomllib.loads(Path(path).read_text()))
    except (OSError, TypeError, ValueError) as error:
        raise ArgumentTypeError(str(error)) from error


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    lake, rules, source, output = (ArgumentParser(add_help=False) for _ in range(4))
    lake.add_argument(
        "--lake", required=True, help="folder that holds the three layers"
    )
    for layer in LAYERS:
        lake.add_argument(
            f"--{layer}", help=f"where the {layer} layer is, if not in the lake"
        )
    rules.add_argument(
        "--rules", type=_load_rules_file, help="TOML file of cleaning bounds"
    )
    source.add_argument(
        "--source", required=True, help="Parquet file or folder of raw trips"
    )
    output.add_argument(
        "--output", help="new folder to write the whole result to, as Parquet"
    )
    output.add_argument("--show", type=int, default=100, help="rows to print otherwise")

    parser = ArgumentParser(prog="farelake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, summary: str, *parents: ArgumentParser
    ) -> ArgumentParser:
        return subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )

    cmd = add_command("run", "build bronze, silver and gold", lake, rules)
    cmd.add_argument(
        "--raw", nargs="+", default=[], help="raw locations, one per schema"
    )
    cmd.add_argument(
        "--only", nargs="+", choices=LAYERS, default=LAYERS, help="layers to build"
    )
    cmd.add_argument(
        "--resume", action="store_true", help="skip layers that are up to date"
    )

    cmd = add_command(
        "rebuild-months", "rebuild months of silver from bronze", lake, rules
    )
    cmd.add_argument("months", nargs="+", metavar="YYYY-MM")
    cmd = add_command("refresh-gold", "recompute months of gold from silver", lake)
    cmd.add_argument("months", nargs="+", metavar="YYYY-MM")
    cmd.add_argument(
        "--drop-merged", action="store_true", help="silver now has the merged trips"
    )
    cmd = add_command(
        "replace-dates", "replace dates of bronze and silver", lake, rules, source
    )
    cmd.add_argument("dates", nargs="+", type=date.fromisoformat, metavar="YYYY-MM-DD")
    cmd = add_command(
        "add-month", "add a month to all three layers", lake, rules, source
    )
    cmd.add_argument("month", metavar="YYYY-MM")
    cmd.add_argument(
        "--overwrite", action="store_true", help="replace earlier files of that name"
    )
    cmd = add_command(
        "update", "carry new deliveries and reissues through all layers", lake
    )
    cmd.add_argument("--deliveries", help="Parquet file or folder of delivered trips")
    cmd.add_argument("--reissued", help="Parquet file or folder of corrected trips")
    cmd = add_command(
        "gate", "publish the sound deliveries to silver", lake, rules, source
    )
    cmd.add_argument("--max-rejected-pct", type=float, default=gate.MAX_REJECTED_PCT)
    add_command("load-deliveries", "append new feed deliveries to bronze", lake, source)
    add_command(
        "apply-corrections", "merge corrected records into silver", lake, rules, source
    )
    cmd = add_command(
        "merge-batch", "count a batch of raw trips into gold, once", lake, rules, source
    )
    cmd.add_argument("batch_id")
    cmd = add_command("compact", "rewrite a layer's small files", lake)
    cmd.add_argument("layer", choices=("bronze", "silver"))
    cmd.add_argument("--target-mb", type=int, default=TARGET_FILE_BYTES // _MEGABYTE)
    cmd = add_command("quarantine", "store the rows that cleaning drops", rules, source)
    cmd.add_argument("table", help="location of the quarantine table")
    cmd = add_command(
        "repair", "move quarantined trips with fillable gaps into silver", lake
    )
    cmd.add_argument("table", help="location of the quarantine table")
    cmd = add_command(
        "publish-star", "write silver as a fact table with dimensions", lake
    )
    cmd.add_argument("--zones", required=True, help="Parquet file of the zone lookup")
    cmd.add_argument("folder", help="location of the four tables")

    cmd = add_command(
        "stream", "feed a layer from files as they land", lake, rules, source
    )
    cmd.add_argument("layer", choices=LAYERS)
    cmd.add_argument(
        "--checkpoint", required=True, help="shared folder for the stream's progress"
    )
    cmd.add_argument(
        "--schema-of", help="Parquet file to take the schema from, if not the usual"
    )
    cmd.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )

    cmd = add_command("check", "account for what the layers hold", lake, output)
    cmd.add_argument("check", choices=_CHECKS)
    cmd = add_command(
        "report", "a panel or finding, from the stored gold tables", lake, output
    )
    cmd.add_argument("panel", choices=[*_REPORTS, *_FULL_REPORTS])
    cmd.add_argument("--month", default=dashboard.ALL, help="YYYY-MM or All")
    cmd = add_command("query", "a ready-made query on a folder of input tables", output)
    cmd.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="%(choices)s"
    )
    cmd.add_argument("data_dir")
    return parser


def _resolve_lake(args: Namespace) -> Lake:
    path_overrides = {
        layer: getattr(args, layer) for layer in LAYERS if getattr(args, layer)
    }
    return replace(Lake.under(args.lake), **path_overrides)


def _resolve_rules(spark: SparkSession, args: Namespace) -> CleaningRules:
    """Return the rules from `--rules`, falling back to silver's stored rules, then the defaults."""
    if args.rules or "lake" not in args:
        return args.rules or DEFAULT_RULES
    return load_stored_rules(
        spark, _resolve_lake(args).silver, as_writer=_writes_silver(args)
    )


def _writes_silver(args: Namespace) -> bool:
    match args.command:
        case "run":
            return "silver" in args.only
        case "stream":
            return args.layer == "silver"
        case (
            "rebuild-months"
            | "replace-dates"
            | "add-month"
            | "apply-corrections"
            | "gate"
        ):
            return True
    return False


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    schema = read_trips(spark, args.schema_of).schema if args.schema_of else TRIP_SCHEMA
    raw = read_landing_stream(spark, args.source, schema)
    lake = _resolve_lake(args)
    options = {"checkpoint": args.checkpoint, "every": args.every}
    if args.layer == "bronze":
        query = streams.stream_to_bronze(raw, lake.bronze, **options)
    elif args.layer == "silver":
        quarantine_path = f"{args.lake}/quarantine"
        query = streams.stream_to_silver(
            raw, lake.silver, quarantine_path, rules=args.rules, **options
        )
    else:
        query = streams.stream_to_gold(raw, lake.gold, rules=args.rules, **options)
    query.awaitTermination()


def _build_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build a report from a consistent gold snapshot, even during concurrent streaming writes."""
    store = NamedTables(spark, _resolve_lake(args).gold)
    if args.panel in _FULL_REPORTS:
        return _FULL_REPORTS[args.panel](store.snapshot(GOLD_TABLES))
    table, report_fn = _REPORTS[args.panel]
    return report_fn(
        dashboard.select_month(store.snapshot([table.name])[table.name], args.month)
    )


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


def execute(spark: SparkSession, args: Namespace) -> None:
    """Execute a parsed command."""
    if "rules" in args:
        args.rules = _resolve_rules(spark, args)
    match args.command:
        case "run":
            run(
                spark, args.raw, _resolve_lake(args), args.rules, args.only, args.resume
            )
        case "rebuild-months":
            reprocess.rebuild_months(
                spark, _resolve_lake(args), args.months, args.rules
            )
        case "refresh-gold":
            lake = _resolve_lake(args)
            gold.refresh_months(
                spark, lake.silver, lake.gold, args.months, args.drop_merged
            )
        case "replace-dates":
            reissued = read_trips(spark, args.source)
            reprocess.replace_dates(
                reissued, _resolve_lake(args), args.dates, args.rules
            )
        case "add-month":
            source = read_trips(spark, args.source)
            reprocess.ingest_month(
                source, _resolve_lake(args), args.month, args.rules, args.overwrite
            )
        case "update":
            incoming = (
                path and read_trips(spark, path)
                for path in (args.deliveries, args.reissued)
            )
            update_lake(spark, _resolve_lake(args), *incoming)
        case "gate":
            incoming = read_trips(spark, args.source)
            gate.gate_deliveries(
                incoming, _resolve_lake(args).silver, args.max_rejected_pct, args.rules
            )
        case "load-deliveries":
            load_deliveries(read_trips(spark, args.source), _resolve_lake(args).bronze)
        case "apply-corrections":
            apply_corrections(
                read_trips(spark, args.source), _resolve_lake(args).silver, args.rules
            )
        case "merge-batch":
            batch = read_trips(spark, args.source)
            gold.merge_batch(batch, args.batch_id, _resolve_lake(args).gold, args.rules)
        case "compact":
            compact(
                spark,
                getattr(_resolve_lake(args), args.layer),
                args.target_mb * _MEGABYTE,
            )
        case "quarantine":
            build_quarantine(spark, args.source, args.table, args.rules)
        case "repair":
            repair_quarantine(spark, _resolve_lake(args).silver, args.table)
        case "publish-star":
            silver = MonthlyTable(spark, _resolve_lake(args).silver).read()
            publish_star(silver, spark.read.parquet(args.zones), args.folder)
        case "stream":
            _run_stream(spark, args)
        case "check":
            _write_or_show(_CHECKS[args.check](spark, _resolve_lake(args)), args)
        case "report":
            _write_or_show(_build_report(spark, args), args)
        case "query":
            _write_or_show(discover_queries()[args.name](spark, args.data_dir), args)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate, so failures exit with a non-zero status."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "run" and "bronze" in args.only and not args.raw:
        parser.error("building bronze needs --raw")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("farelake").setLevel(logging.INFO)
    execute(build_session(f"farelake {args.command}"), args)
