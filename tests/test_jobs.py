"""Tests for jobs driven by a deployment configuration."""

import pytest

from epimart import jobs
from epimart.datasets import DATASETS
from epimart.deployment import Deployment
from epimart.operators import conform
from epimart.plans.refresh import CONTROL_COLUMNS
from epimart.plans.staging import StagingArea
from epimart.runtime import generate_unique_name
from tests.builders import make_csv_line
from tests.comparison import assert_same_rows


@pytest.fixture
def deployment(spark, tmp_path):
    manifest = []
    for dataset in DATASETS:
        na_fields = dict.fromkeys(dataset.schema.names, "NA")
        control_col = CONTROL_COLUMNS[dataset.name]
        lines = [
            ",".join(dataset.schema.names),
            make_csv_line(
                dataset, **na_fields | {dataset.name_column: "Peru", control_col: "2.5"}
            ),
            make_csv_line(dataset, **{control_col: 4, dataset.schema.names[-1]: 1}),
        ]
        path = tmp_path / f"{dataset.name}.csv"
        path.write_text("\n".join(lines))
        manifest.append({"dataset": dataset.name, "path": str(path), "format": "csv"})
    sections = "staging", "legacy_staging", "reporting"
    databases = {name: {"database": generate_unique_name(name)} for name in sections}
    landing = {"folder": str(tmp_path / "landing"), "manifest": manifest}
    return Deployment(spark, {"landing": landing, **databases})


def test_migration_check_reuses_parsed_input_for_both_staging_loads(
    deployment, monkeypatch
):
    input_files, original_load = [], StagingArea.load

    def spy_load(area, reports):
        input_files.append(
            {file for df in reports.values() for file in df.inputFiles()}
        )
        return original_load(area, reports)

    monkeypatch.setattr(StagingArea, "load", spy_load)
    deployment.landing_area().land(deployment.manifest())
    diff_df = jobs.check_migration(deployment).where("measure = 'new_deaths'")
    assert diff_df.collect() == [("PERU", "new_deaths", None, 3.0)]
    legacy_files, current_files = input_files
    assert legacy_files == current_files
    assert {file.rpartition(".")[2] for file in current_files} == {"parquet"}


def test_reconciliation_counts_null_markers_and_casts_only_control_columns(
    deployment, monkeypatch
):
    jobs.land_and_refresh(deployment)

    cast_columns = []
    original_read_numbers = conform.read_numbers

    def spy_read_numbers(fields, names, number_type):
        cast_columns.extend(names)
        return original_read_numbers(fields, names, number_type)

    monkeypatch.setattr(conform, "read_numbers", spy_read_numbers)
    landing_df = jobs.reconcile_stages(deployment).where("stage = 'landing'")
    expected = [
        ("landing", d.name, 2, len(d.schema), 2 * len(d.schema) - 4, 7)
        for d in DATASETS
    ]
    assert_same_rows(landing_df.collect(), expected)
    assert cast_columns == list(CONTROL_COLUMNS.values())
