"""Full refresh: clean the reports, load the staging tables and publish the mart.

Every step overwrites its output, and the mart is published last. A refresh that fails at any
point is therefore safe to rerun, and readers see the previous mart until it completes.
"""

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from epimart.datasets import CASES, DATASETS, INDICATORS, VACCINATIONS, Reports
from epimart.functions.aggregates import sum_or_zero
from epimart.operators.cleaning import fill_missing
from epimart.operators.joins import union_by_name
from epimart.operators.profile import MissingCellCounter
from epimart.plans.mart import publish_mart
from epimart.plans.staging import StagingArea
from epimart.runtime import run_concurrently, tuned_for_wide_rows
from epimart.sources.csv_files import read_csv
from epimart.sources.database import Table, inventory, compute_table_size
from epimart.sources.deliveries import Delivery
from epimart.sources.documents import DocumentStore, Shape, read_collection

log = logging.getLogger(__name__)

# The daily count summed for each dataset's control total, to detect lost or duplicated reports.
CONTROL_COLUMNS = {
    VACCINATIONS.name: "daily_vaccinations",
    CASES.name: "dailyconfirmed",
    INDICATORS.name: "new_deaths",
}


class IncompleteStagingError(RuntimeError):
    """Raised when a staging table's row count differs from its input row count."""


@dataclass(frozen=True)
class DatasetReport:
    """A dataset's missing values per column before and after zero fill, and its staged shape."""

    missing_before: dict[str, int]
    missing_after: dict[str, int]
    staged: Shape


RefreshReport = dict[str, DatasetReport]


def refresh(reports: Reports, staging: StagingArea, mart: Table) -> RefreshReport:
    """Clean and stage typed reports, validate the staged row counts, and publish the mart."""
    # The counts are collected during the write, so each input is read only once.
    raw_counters = {d.name: MissingCellCounter(reports[d.name]) for d in DATASETS}
    filled_counters = {
        name: MissingCellCounter(fill_missing(counter.rows))
        for name, counter in raw_counters.items()
    }
    staging.reset()
    staging.load({name: counter.rows for name, counter in filled_counters.items()})

    shapes = {
        name: Shape(*size) for name, *size in inventory(staging.database).collect()
    }
    report = {}
    for name, counter in raw_counters.items():
        if (n_staged := shapes[name].n_rows) != (n_expected := counter.n_rows()):
            raise IncompleteStagingError(
                f"{name} holds {n_staged} rows, but {n_expected} were sent"
            )
        report[name] = DatasetReport(
            counter.result(), filled_counters[name].result(), shapes[name]
        )
        log.info("%s: %s", name, report[name])

    with tuned_for_wide_rows(staging.database.spark):
        publish_mart(staging.mart(), mart)
    return report


def audit_refresh(staging: StagingArea, mart: Table) -> DataFrame:
    """Return the size and ``control_total`` of each refreshed table, for comparing runs."""
    controls = [
        (name, df, CONTROL_COLUMNS[name]) for name, df in staging.read().items()
    ]
    controls.append((mart.name, mart.read(), CONTROL_COLUMNS[INDICATORS.name]))
    return union_by_name(
        compute_table_size(name, df, sum_or_zero(column).alias("control_total"))
        for name, df, column in controls
    )


def read_csv_reports(
    spark: SparkSession, paths: Mapping[str, str], multiline: Collection[str] = ()
) -> Reports:
    """Read CSV files as typed reports. Only datasets in ``multiline`` allow multiline fields."""
    return {
        d.name: read_csv(spark, paths[d.name], d.schema, multiline=d.name in multiline)
        for d in DATASETS
    }


def store_documents(reports: Reports, store: DocumentStore) -> dict[str, Shape]:
    """Overwrite each dataset's collection, and return the row and column counts of each."""
    write_tasks = [partial(store.replace, name, df) for name, df in reports.items()]
    with tuned_for_wide_rows(store.spark):
        shapes = dict(
            zip(reports, run_concurrently(store.spark, write_tasks), strict=True)
        )
    log.info("stored documents: %s", shapes)
    return shapes


def refresh_from_csv(
    paths: Mapping[str, str],
    staging: StagingArea,
    mart: Table,
    store: DocumentStore | None = None,
    multiline: Collection[str] = (),
) -> RefreshReport:
    """Refresh from each dataset's CSV files, via the document store if one is given.

    Columns are matched by position. A wrong column count or a malformed number fails the refresh.
    """
    reports = read_csv_reports(staging.database.spark, paths, multiline)
    return refresh_through_store(reports, staging, mart, store)


def refresh_through_store(
    reports: Reports, staging: StagingArea, mart: Table, store: DocumentStore | None
) -> RefreshReport:
    """Refresh from typed reports, via the document store if one is given."""
    if store is not None:
        store_documents(reports, store)
        reports = {d.name: store.read(d.name, d.schema) for d in DATASETS}
    return refresh(reports, staging, mart)


def refresh_from_dump(
    dump: DataFrame, staging: StagingArea, mart: Table
) -> RefreshReport:
    """Resume a refresh from a dump of the document store."""
    reports = {d.name: read_collection(dump, d.name, d.schema) for d in DATASETS}
    return refresh(reports, staging, mart)


def refresh_from_lines(
    lines: DataFrame, staging: StagingArea, mart: Table, quarantine: Table
) -> RefreshReport:
    """Refresh from raw delivered files, quarantining invalid records instead of failing."""
    delivery = Delivery(lines)
    quarantine.replace(delivery.unsound_records())
    return refresh(delivery.reports(), staging, mart)
