"""Run the jobs that land, stage and publish epidemic reports."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql.functions import lit

from epimart import jobs
from epimart.datasets import CASES, DATASETS
from epimart.deployment import Deployment, DeploymentError
from epimart.operators.joins import union_by_name
from epimart.plans.case_updates import CaseTable
from epimart.plans.corrections import CorrectedMart
from epimart.plans.history import ReportHistory
from epimart.plans.incremental import IncrementalMart
from epimart.plans.refresh import audit_refresh
from epimart.queries.index import discover_queries
from epimart.runtime import checkpoint, session_builder
from epimart.sources.csv_files import read_lines
from epimart.sources.tables import stream_table
from epimart.streaming.cases import maintain_current_versions, maintain_weekly_totals
from epimart.streaming.mart import maintain_mart
from epimart.streaming.staging import stage_lines

Arguments = argparse.Namespace


def land(args: Arguments) -> None:
    """Copy the manifest's datasets into the landing area."""
    deployment = _load_deployment(args)
    report = deployment.landing_area().land(deployment.manifest())
    for dataset, status in report.status.items():
        print(dataset, status, report.n_rows.get(dataset, ""))
    if not report.succeeded:
        raise SystemExit("landing stopped at a missing source")


def refresh(args: Arguments) -> None:
    """Reload staging from the landed CSV files, and replace the mart."""
    report = jobs.refresh_landed(_load_deployment(args), args.legacy)
    for dataset, outcome in report.items():
        (n_rows, n_columns), n_missing = outcome.staged, sum(
            outcome.missing_before.values()
        )
        print(
            f"{dataset}: {n_rows} rows, {n_columns} columns, {n_missing} missing cells filled"
        )


def run(args: Arguments) -> None:
    """Land the datasets, refresh if all have landed, and account for the data at every stage."""
    deployment = _load_deployment(args)
    jobs.land_and_refresh(deployment)
    jobs.reconcile_stages(deployment).show()


def compare(args: Arguments) -> None:
    """Refresh with the legacy staging types and with today's, and store the differing figures."""
    deployment = _load_deployment(args)
    differences = deployment.database("reporting").table("migration_differences")
    differences.replace(jobs.check_migration(deployment))
    differences.read().show()


def audit(args: Arguments) -> None:
    """Count what lies in the landing area, the staging tables and the mart."""
    deployment = _load_deployment(args)
    deployment.landing_area().inventory(deployment.manifest()).show()
    audit_refresh(deployment.staging_area(), deployment.mart()).show()


def start(args: Arguments) -> None:
    """Begin incremental loading from the landed CSV files, and publish a first mart."""
    deployment = _load_deployment(args)
    _create_incremental_mart(deployment).start(jobs.read_landed_reports(deployment))


def append(args: Arguments) -> None:
    """Stage any new delivered CSV files, and bring the mart up to date with all that is staged."""
    deployment = _load_deployment(args)
    mart = _create_incremental_mart(deployment)
    delivered = [
        read_lines(deployment.spark, path).withColumn("dataset", lit(dataset.name))
        for dataset in DATASETS
        if (path := getattr(args, dataset.name))
    ]
    if delivered:
        # Every staging table reads the lines, so they are numbered only once.
        mart.append(checkpoint(union_by_name(delivered)))
    else:
        mart.catch_up()


def merge(args: Arguments) -> None:
    """Merge a feed of case updates into the stored case table."""
    deployment = _load_deployment(args)
    cases = CaseTable(deployment.catalog_database("reporting").table(CASES.name))
    if args.start_from:
        cases.store(deployment.spark.read.parquet(args.start_from))
    cases.merge(deployment.spark.read.parquet(args.feed))


def correct(args: Arguments) -> None:
    """Carry a feed of case updates through staging to the mart."""
    deployment = _load_deployment(args)
    table = deployment.catalog_database("reporting").table(deployment.mart_name())
    mart = CorrectedMart(deployment.catalog_database("corrections"), table)
    if args.start:
        mart.start(jobs.read_landed_reports(deployment))
    mart.apply(deployment.spark.read.parquet(args.feed))


def history(args: Arguments) -> None:
    """Add a feed of case updates to the table of all versions of each report."""
    deployment = _load_deployment(args)
    versions = ReportHistory(
        deployment.catalog_database("reporting").table("case_history")
    )
    if args.start_from:
        versions.start(deployment.spark.read.parquet(args.start_from))
    versions.add(deployment.spark.read.parquet(args.feed))


def stream(args: Arguments) -> None:
    """Keep a table current from the Parquet files that arrive in a data folder."""
    deployment = _load_deployment(args)
    spark = deployment.spark
    progress = (args.checkpoint, args.interval)
    if args.target == "staging":
        lines = stream_table(spark, args.data, "csv_lines")
        running = stage_lines(lines, deployment.delivery_area(), *progress)
    elif args.target == "mart":
        reports = {d.name: stream_table(spark, args.data, d.name) for d in DATASETS}
        mart = deployment.catalog_database("reporting").table(deployment.mart_name())
        running = maintain_mart(reports, mart, *progress)
    else:
        source, maintain = {
            "weekly_cases": (CASES.name, maintain_weekly_totals),
            "case_versions": ("case_updates", maintain_current_versions),
        }[args.target]
        table = deployment.catalog_database("reporting").table(args.target)
        running = maintain(stream_table(spark, args.data, source), table, *progress)
    running.awaitTermination()


def query(args: Arguments) -> None:
    """Run a ready-made query over a folder of Parquet tables."""
    result = discover_queries()[args.name](
        session_builder(args.name).getOrCreate(), args.data
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def queries(_: Arguments) -> None:
    """List the ready-made queries."""
    print(
        "".join(
            f"{name:32}{job.__doc__}\n" for name, job in discover_queries().items()
        ),
        end="",
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A failure ends the process with a non-zero status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("epimart").setLevel(logging.INFO)
    try:
        args.command(args)
    except (DeploymentError, jobs.MissingSourceError) as error:
        raise SystemExit(f"{args.deployment}: {error}") from error


def _load_deployment(args: Arguments) -> Deployment:
    # One run builds on the tables of the last, so they are kept in the metastore.
    spark = (
        session_builder(f"epimart {args.command.__name__}")
        .enableHiveSupport()
        .getOrCreate()
    )
    return Deployment.load(spark, args.deployment)


def _create_incremental_mart(deployment: Deployment) -> IncrementalMart:
    table = deployment.catalog_database("reporting").table(deployment.mart_name())
    return IncrementalMart(deployment.delivery_area(), table)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="epimart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable[[Arguments], None], deployed: bool = True) -> Callable:
        own = commands.add_parser(command.__name__, help=command.__doc__)
        own.set_defaults(command=command)
        if deployed:
            own.add_argument(
                "deployment", help="TOML file that names the folders and databases"
            )
        return own.add_argument

    for command in (land, run, compare, audit, start):
        add(command)

    argument = add(refresh)
    argument(
        "--legacy",
        action="store_true",
        help="use the narrow staging types, in own tables",
    )

    argument = add(append)
    for dataset in DATASETS:
        argument(
            f"--{dataset.name}",
            metavar="PATH",
            help="delivered file, folder or pattern",
        )

    for command in (merge, history):
        argument = add(command)
        argument(
            "--feed", required=True, metavar="PATH", help="Parquet files of updates"
        )
        argument(
            "--start-from", metavar="PATH", help="Parquet case reports to store first"
        )

    argument = add(correct)
    argument("--feed", required=True, metavar="PATH", help="Parquet files of updates")
    argument(
        "--start", action="store_true", help="first stage the landed CSV files afresh"
    )

    argument = add(stream)
    argument("target", choices=["staging", "mart", "weekly_cases", "case_versions"])
    argument("--data", required=True, metavar="FOLDER")
    argument(
        "--checkpoint", required=True, metavar="FOLDER", help="where progress is kept"
    )
    argument("--interval", help="such as '5 minutes'; without it, stop once caught up")

    argument = add(query, deployed=False)
    argument("name", choices=discover_queries(), metavar="name")
    argument("--data", required=True, metavar="FOLDER")
    argument(
        "--output",
        metavar="FOLDER",
        help="new folder for the result; default: a preview",
    )

    add(queries, deployed=False)
    return parser
