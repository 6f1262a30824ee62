"""Tests for Spark catalog tables and for JDBC tables in an embedded Derby database."""

from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriterV2
from pyspark.sql.functions import lit, nullif, spark_partition_id
from pyspark.sql.types import StructType
from epimart.plans.staging import StagingArea
from epimart.runtime import create_small_df, generate_unique_name
from epimart.sources.catalog import CatalogDatabase, CatalogTable
from epimart.sources.database import inventory
from epimart.sources.jdbc import JdbcDatabase
from epimart.sources.keyed_table import KeyedTable
from tests.builders import values
from tests.comparison import assert_same_rows

# Dummy credentials; the in-memory database accepts any password.
CREDENTIALS = {"user": "APP", "password": "made-up-password"}


def derby(spark, **options):
    url = f"jdbc:derby:memory:{generate_unique_name('test')};create=true"
    return JdbcDatabase(spark, url, "APP", CREDENTIALS, **options)


@pytest.fixture(params=["catalog", "jdbc"])
def any_database(request, spark):
    return (
        derby(spark)
        if request.param == "jdbc"
        else CatalogDatabase.scratch(spark, "test")
    )


def test_append_resolves_columns_by_name_and_returns_row_count(spark, any_database):
    table = any_database.table("t")
    table.create(StructType.fromDDL("a bigint, b bigint, name string"))
    df = create_small_df(
        spark, [("Val d'É", 2, 1)] * 3, "name string, b bigint, a bigint"
    )
    assert [table.append(df.limit(n_rows)) for n_rows in (3, 1, 0)] == [3, 1, 0]
    assert table.read().collect() == [(1, 2, "Val d'É")] * 4


def test_replace_overwrites_data_and_schema(spark, any_database):
    table = any_database.table("t")
    table.replace(spark.range(5))
    table.replace(
        create_small_df(spark, [("a", Decimal("1.50"))], "name string, x decimal(20,2)")
    )
    assert table.read().collect() == [("a", Decimal("1.50"))]
    assert inventory(any_database).collect() == [("t", 1, 2)]


def test_failed_replace_preserves_existing_table(spark, any_database):
    table = any_database.table("t")
    table.replace(spark.range(5))
    failing_df = spark.range(9).selectExpr("if(id > 7, raise_error('broken'), id) AS n")
    with pytest.raises(Exception, match="broken"):
        table.replace(failing_df)
    assert inventory(any_database).collect() == [("t", 5, 1)]


def test_staging_reset_clears_only_its_own_database(spark, any_database, database):
    database.table("cases").replace(spark.range(2))
    assert inventory(any_database).collect() == []
    any_database.table("cases_old").replace(spark.range(2))
    for _ in range(2):
        StagingArea(any_database).reset()
        expected = [("vaccinations", 0, 15), ("cases", 0, 9), ("indicators", 0, 59)]
        assert_same_rows(inventory(any_database).collect(), expected)
    assert inventory(database).collect() == [("cases", 2, 1)]


def test_write_batch_recovers_interrupted_compaction(spark, database, monkeypatch):
    def drop_and_interrupt(self, successor):
        spark.sql(f"DROP TABLE {self.identifier}")
        raise InterruptedError

    table = KeyedTable(database.table("t"), ["k"], compact_every=2)
    table.write_batch(
        create_small_df(spark, [("a", 1), ("b", 1)], "k string, n int"), 0
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CatalogTable, "_hand_over_to", drop_and_interrupt)
        table.write_batch(create_small_df(spark, [("b", 2)], "k string, n int"), 2)
    table.write_batch(create_small_df(spark, [("c", 3)], "k string, n int"), 3)
    assert_same_rows(table.read().collect(), [("a", 1), ("b", 2), ("c", 3)])
    assert database.table_names() == ["t"]


def test_table_and_view_can_replace_each_other(spark, database):
    table = database.table("t")
    table.replace(spark.range(1))
    KeyedTable.behind(table, ["id"]).write_batch(spark.range(1, 2), 0)
    assert values(table.read()) == [1]
    table.replace(spark.range(2, 3))
    assert values(table.read()) == [2]


@pytest.fixture
def half_replaced(spark, database, monkeypatch):
    """Return a table whose replacement was interrupted just before the table swap."""
    table = database.table("t")
    with monkeypatch.context() as patch:
        patch.setattr(CatalogTable, "_hand_over_to", lambda self, successor: None)
        table.replace(spark.range(1, 2))
    return table


def test_recovering_interrupted_replace_does_not_revert_later_replace(
    spark, half_replaced
):
    half_replaced.replace(spark.range(2, 3))
    half_replaced.recover()
    assert values(half_replaced.read()) == [2]


def test_recovering_interrupted_replace_does_not_restore_dropped_table(half_replaced):
    half_replaced.drop()
    half_replaced.recover()
    assert half_replaced.database.table_names() == []


def test_jdbc_read_is_partitioned_across_connections(spark):
    table = derby(
        spark, connections=4, split_by={"t": "id"}, text_type="varchar(9)"
    ).table("t")
    df = spark.range(100).select(
        nullif("id", lit(7)).alias("id"), lit("a").alias("name")
    )
    table.replace(df)
    assert table.read().select(spark_partition_id()).distinct().count() == 4
    assert_same_rows(table.read().where("name = 'a'").collect(), df.collect())


def test_jdbc_replace_preserves_existing_table_when_row_is_rejected(spark):
    database = derby(spark, text_type="varchar(4)")
    database.table("t").replace(create_small_df(spark, [("Peru",)], "name string"))
    with pytest.raises(Exception, match="truncation|length"):
        database.table("t").replace(
            create_small_df(spark, [("Cuba",), ("Chile",)], "name string")
        )
    assert values(database.table("t").read()) == ["Peru"]
    assert database.table_names() == ["t"]


def test_jdbc_write_fails_when_rows_are_inserted_twice(spark, monkeypatch):
    original_append = DataFrameWriterV2.append
    monkeypatch.setattr(
        DataFrameWriterV2,
        "append",
        lambda self: original_append(self) or original_append(self),
    )
    with pytest.raises(RuntimeError, match="grew by 6 rows instead of 3"):
        derby(spark).table("t").replace(spark.range(3))


def test_password_does_not_leak_into_query_plan_repr_or_spark_conf(spark, capsys):
    table = derby(spark).table("t")
    table.replace(spark.range(1))
    table.read().explain("extended")
    outputs = [capsys.readouterr().out, repr(table), str(spark.conf.getAll)]
    assert not any(CREDENTIALS["password"] in text for text in outputs)


# These hosts and passwords are dummy test values.
@pytest.mark.parametrize(
    "url",
    [
        "jdbc:mysql://db.example/reports?user=app&Password=made-up",
        "jdbc:mysql://app:made-up@db.example/reports",
        "jdbc:some:thin:app/made-up@db.example",
    ],
)
def test_password_in_url_is_rejected_without_leaking_it(spark, url):
    with pytest.raises(ValueError, match="as an option") as exc_info:
        JdbcDatabase(spark, url, "APP")
    assert "made-up" not in str(exc_info.value)


def test_failed_connection_does_not_leak_password(spark):
    with pytest.raises(Exception, match="absent") as exc_info:
        JdbcDatabase(
            spark, "jdbc:derby:memory:absent", "APP", CREDENTIALS
        ).table_names()
    assert CREDENTIALS["password"] not in f"{exc_info.value} {spark.conf.getAll}"
