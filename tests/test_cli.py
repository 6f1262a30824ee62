"""End-to-end CLI tests, from deployment config to published tables."""

from pathlib import Path

import pandas as pd
import pytest

from epimart.cli import main
from epimart.datasets import DATASETS
from epimart.deployment import Deployment, DeploymentError
from epimart.queries.statements import load_sql
from epimart.runtime import generate_unique_name
from epimart.sources.csv_files import write_csv
from epimart.sources.tables import read_reports
from epimart.streaming.cases import current_versions_table
from tests.comparison import assert_matches_sql


@pytest.fixture
def settings(spark, small_dir, tmp_path):
    config_text = f'[landing]\nfolder = "{tmp_path}/landing"\n'
    for name, df in read_reports(spark, small_dir).items():
        write_csv(df, f"{tmp_path}/{name}")
        config_text += f'[[landing.manifest]]\ndataset = "{name}"\n'
        config_text += f'path = "{tmp_path}/{name}"\nformat = "csv"\n'
    config_text += f'[documents]\nfolder = "{tmp_path}/documents"\n'
    for section in (
        "staging",
        "legacy_staging",
        "deliveries",
        "corrections",
        "reporting",
    ):
        config_text += f'[{section}]\ndatabase = "{generate_unique_name(section)}"\n'
    config_path = tmp_path / "deployment.toml"
    config_path.write_text(config_text)
    return str(config_path)


def reporting_table(spark, config_path, table_name):
    return Deployment.load(spark, config_path).database("reporting").table(table_name)


def test_document_store_supports_custom_source_and_env_secrets(spark, monkeypatch):
    documents_config = {"source": "connector", "option_variables": {"uri": "STORE_URI"}}
    # Dummy credentials for this test.
    monkeypatch.setenv("STORE_URI", "store://app:made-up@example")
    with pytest.raises(DeploymentError, match="options for 'vaccinations'"):
        Deployment(spark, {"documents": documents_config}).document_store()
    documents_config["collections"] = {
        dataset.name: {"collection": dataset.name.upper()} for dataset in DATASETS
    }
    store = Deployment(spark, {"documents": documents_config}).document_store()
    assert store.options("cases") == {
        "uri": "store://app:made-up@example",
        "collection": "CASES",
    }
    assert store.source == "connector"
    assert "made-up" not in repr(store)


def test_merge_and_stream_commands_match_sql(spark, settings, small_dir, tmp_path):
    feed_path = f"{small_dir}/case_updates.parquet"
    cases_path = f"{small_dir}/cases.parquet"
    main(["merge", settings, "--feed", feed_path, "--start-from", cases_path])
    merged_df = reporting_table(spark, settings, "cases").read()
    assert_matches_sql(merged_df, load_sql("upsert_case_updates"), small_dir)

    main(
        [
            "stream",
            settings,
            "case_versions",
            "--data",
            small_dir,
            f"--checkpoint={tmp_path}/c",
        ]
    )
    versions_df = current_versions_table(
        reporting_table(spark, settings, "case_versions")
    ).read()
    assert_matches_sql(versions_df, load_sql("stream_case_updates"), small_dir)


def test_query_is_listed_and_writes_output(spark, small_dir, tmp_path, capsys):
    main(["queries"])
    assert "vaccine_usage" in capsys.readouterr().out
    main(["query", "vaccine_usage", "--data", small_dir, "--output", f"{tmp_path}/out"])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"), load_sql("vaccine_usage"), small_dir
    )


def test_land_command_fails_on_missing_source(settings):
    config_path = Path(settings)
    config_path.write_text(config_path.read_text().replace('/cases"', '/absent"'))
    with pytest.raises(SystemExit, match="missing source"):
        main(["land", settings])


def test_unreadable_deployment_file_exits_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="absent.toml: can't be read"):
        main(["refresh", f"{tmp_path}/absent.toml"])


def test_staging_cannot_share_reporting_database(spark):
    with pytest.raises(DeploymentError, match="database of its own"):
        Deployment(
            spark,
            {"staging": {"database": "shared"}, "reporting": {"database": "SHARED"}},
        )


def test_jdbc_database_reads_url_from_env(spark, monkeypatch):
    deployment = Deployment(
        spark, {"reporting": {"database": "APP", "url_variable": "MART_URL"}}
    )
    with pytest.raises(DeploymentError, match="MART_URL is not set"):
        deployment.database("reporting")
    monkeypatch.setenv(
        "MART_URL", f"jdbc:derby:memory:{generate_unique_name('test')};create=true"
    )
    assert deployment.database("reporting").table_names() == []


def test_example_deployment_is_valid(spark):
    deployment = Deployment.load(
        spark, str(Path(__file__).parents[1] / "examples/deployment.toml")
    )
    assert [entry.format for entry in deployment.manifest()] == [
        "csv",
        "csv",
        "csv",
        "json",
    ]
