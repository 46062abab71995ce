"""CLI for ``python -m starloom <job> SOURCE TARGET``, run locally or under spark-submit."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from starloom.errors import StarloomError
from starloom.plans.fleet.load import audit_feed, load_fleet, load_new_records
from starloom.plans.sales.mart import Mart
from starloom.plans.sales.member_lookups import MemberLookups
from starloom.plans.sales.order_report import order_facts_since
from starloom.plans.sales.summary import refresh_monthly_sales
from starloom.plans.staff.jobs import load_validated, run_staff_job
from starloom.queries.catalog import all_queries, get_description
from starloom.session import build_session
from starloom.sources.tables import SourceTables
from starloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ORDER_REPORT = "report_orders"


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="starloom")
    subparsers = parser.add_subparsers(dest="job", required=True)

    def add_job(name: str, description: str) -> argparse.ArgumentParser:
        job_parser = subparsers.add_parser(
            name, help=description, description=description
        )
        job_parser.add_argument("source", help="folder of the source tables")
        job_parser.add_argument("target", help="folder of the warehouse")
        return job_parser

    date_options = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    first_load = add_job(
        "first-load", "fill an empty sales mart, or finish a load that was stopped"
    )
    refresh = add_job(
        "refresh", "update the mart's dimensions from one day's snapshots"
    )
    parser.set_defaults(ignore_case=False, enforce_widths=False)
    for subparser in (first_load, refresh):
        subparser.add_argument(
            "--ignore-case", action="store_true", help="also trailing spaces"
        )
        subparser.add_argument(
            "--enforce-widths", action="store_true", help="quarantine long text"
        )
    refresh.add_argument(
        "--run-date", **date_options, help="default: each table's latest snapshot"
    )
    load_days = add_job("load-days", "replace the facts of a range of days")
    load_days.add_argument("--first", **date_options)
    load_days.add_argument("--last", **date_options)
    catch_up = add_job(
        "catch-up", "reload the days touched by newly entered orders and lines"
    )
    catch_up.add_argument(
        "--until", type=datetime.fromisoformat, help="default: everything"
    )
    add_job(
        "retry-rejects", "try the rejected order lines again on the latest dimensions"
    )
    add_job(
        "derive",
        "bring the monthly summary and the sorted copies of the facts up to date",
    )
    report = add_job("order-report", f"store the mart's main report as {ORDER_REPORT}")
    report.add_argument("--since", **date_options, required=True)
    add_job(
        "staff-load",
        "store or merge an employee file, setting aside what breaks a rule",
    )
    add_job("staff-run", "apply the staff requests and write the three staff reports")
    add_job("fleet-audit", "count the fleet feed's violations of each rule")
    fleet_load = add_job("fleet-load", "load the fleet feed into its sixteen tables")
    fleet_load.add_argument(
        "--draw-ids", action="store_true", help="for records that omit theirs"
    )
    add_job("fleet-update", "add the fleet records that arrived after the last load")
    query = add_job("query", "store the result of a ready-to-run query under its name")
    queries = all_queries()
    query.add_argument(
        "name", choices=queries, metavar="name", help="one of those below"
    )
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name:32}{get_description(func)}" for name, func in queries.items()
    )
    return parser


def run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the job selected by the parsed arguments."""
    source = SourceTables.from_folder(spark, args.source)
    warehouse = Warehouse(spark, args.target)
    mart = Mart(source, warehouse, args.ignore_case, args.enforce_widths)
    match args.job:
        case "first-load":
            mart.first_load()
        case "refresh":
            mart.refresh_dimensions(args.run_date)
        case "load-days":
            mart.load_days(args.first, args.last)
        case "catch-up":
            log.info("reloaded %d days", len(mart.catch_up(args.until)))
        case "retry-rejects":
            mart.retry_rejects()
        case "derive":
            log.info("summarised %d months", len(refresh_monthly_sales(warehouse)))
            MemberLookups(warehouse).refresh()
        case "order-report":
            warehouse.store(ORDER_REPORT, order_facts_since(mart, args.since))
        case "staff-load":
            load_validated(source, warehouse)
        case "staff-run":
            run_staff_job(source, warehouse)
        case "fleet-audit":
            audit_feed(source.read("fleet_records"), warehouse)
        case "fleet-load":
            load_fleet(source.read("fleet_records"), warehouse, args.draw_ids)
        case "fleet-update":
            load_new_records(source.read("fleet_records"), warehouse)
        case "query":
            result_df = all_queries()[args.name](spark, args.source)
            warehouse.store(args.name, result_df).show()


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code: 0 on success, 1 on a :class:`StarloomError`."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    try:
        run_job(build_session(f"starloom {args.job}"), args)
    except StarloomError as error:
        log.error("%s", error)
        return 1
    return 0
