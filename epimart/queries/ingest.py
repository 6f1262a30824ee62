"""Queries that read delivered CSV lines and stored documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from epimart.datasets import CASES, INDICATORS, VACCINATIONS
from epimart.plans.refresh import store_documents
from epimart.runtime import scratch_folder
from epimart.sources import documents
from epimart.sources.deliveries import Delivery
from epimart.sources.tables import read_dataset, read_reports, read_table


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered vaccination records into string columns."""
    return Delivery(read_table(spark, data_dir, "csv_lines")).text_records(VACCINATIONS)


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred type of each delivered CSV column, with the supporting counts."""
    return Delivery(read_table(spark, data_dir, "csv_lines")).field_types()


def validate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivered file's valid record count and why the other records were rejected."""
    return Delivery(read_table(spark, data_dir, "csv_lines")).validation_report()


def quarantined_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid delivered records with their file, line and rejection reason."""
    return Delivery(read_table(spark, data_dir, "csv_lines")).unsound_records()


def sink_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each dataset as a collection of documents, and read the vaccinations back."""
    store = documents.DocumentStore.compressed(
        spark, scratch_folder(spark, "documents")
    )
    store_documents(read_reports(spark, data_dir), store)
    return store.read(VACCINATIONS.name, VACCINATIONS.schema)


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored indicator documents as a typed DataFrame."""
    dump = read_table(spark, data_dir, "stored_docs")
    return documents.read_collection(dump, INDICATORS.name, INDICATORS.schema)


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored case documents with the store's document ID, then drop that column."""
    schema_with_id = StructType(
        [StructField(documents.DOCUMENT_ID, StringType()), *CASES.schema]
    )
    dump = read_table(spark, data_dir, "stored_docs")
    return documents.drop_document_id(
        documents.read_collection(dump, CASES.name, schema_with_id)
    )


def infer_document_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and value types of each stored collection."""
    return documents.profile_document_fields(read_table(spark, data_dir, "stored_docs"))


def rows_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the vaccination reports to JSON and parse them back."""
    json_df = documents.encode_documents(read_dataset(spark, data_dir, VACCINATIONS))
    return documents.decode_documents(json_df, VACCINATIONS.schema)
