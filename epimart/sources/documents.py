"""Collections of flat JSON documents, one document per report."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    map_keys,
    map_zip_with,
    posexplode_outer,
    rint,
    when,
)
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from epimart.functions.json_text import (
    field_kinds,
    is_json_object,
    parse_json,
    to_json_document,
)
from epimart.functions.names import quoted
from epimart.operators.cleaning import nan_to_null
from epimart.operators.profile import RowCounter
from epimart.runtime import checkpoint
from epimart.sources.compression import FAST_CODEC, compression_options

DOCUMENT_ID = "_id"
JSON_OPTIONS = {"ignoreNullFields": "false"}
# Every document repeats every field name, so uncompressed files are many times the data size.
COMPRESSED_JSON_OPTIONS = JSON_OPTIONS | compression_options(FAST_CODEC)


class Shape(NamedTuple):
    """The number of rows and columns written."""

    n_rows: int
    n_columns: int


@dataclass(frozen=True)
class DocumentStore:
    """Named document collections backed by any Spark data source.

    ``options`` maps a collection name to data source options, such as a connector's
    ``{"database": "reports", "collection": name}``.
    """

    spark: SparkSession
    source: str
    options: Callable[[str], Mapping[str, str]]

    @classmethod
    def in_folder(
        cls, spark: SparkSession, folder: str, **json_options: str
    ) -> "DocumentStore":
        """Create a store that keeps each collection as JSON Lines files in a subdirectory."""
        base_options = JSON_OPTIONS | json_options
        return cls(
            spark, "json", lambda name: {"path": f"{folder}/{name}", **base_options}
        )

    @classmethod
    def compressed(cls, spark: SparkSession, folder: str) -> "DocumentStore":
        """Create an ``in_folder`` store with compression, suitable for collections of any size."""
        return cls.in_folder(spark, folder, **COMPRESSED_JSON_OPTIONS)

    def replace(self, collection: str, df: DataFrame) -> Shape:
        """Overwrite the collection with one document per row. Null and NaN become JSON nulls."""
        counter = RowCounter(nan_to_null(df))
        counter.rows.write.save(
            format=self.source, mode="overwrite", **self.options(collection)
        )
        return Shape(counter.result(), len(df.columns))

    def read(self, collection: str, schema: StructType | None = None) -> DataFrame:
        """Read the collection as a DataFrame, dropping the document ID.

        Without a schema, an extra pass infers one, with the columns in alphabetical order.
        """
        options = self.options(collection)
        return drop_document_id(
            self.spark.read.load(format=self.source, schema=schema, **options)
        )


def drop_document_id(df: DataFrame) -> DataFrame:
    """Drop the ID column added by the document store, if present."""
    return df.drop(DOCUMENT_ID)


def encode_documents(df: DataFrame) -> DataFrame:
    """Serialize each row to a JSON document in a ``body`` column."""
    return df.select(to_json_document(df.schema).alias("body"))


def decode_documents(documents: DataFrame, schema: StructType) -> DataFrame:
    """Parse the JSON object in each ``body`` into a typed row, matching fields by exact name.

    Missing fields and non-numeric values in numeric columns become null. Fractional values in
    bigint columns are rounded half away from zero.
    """
    # Integers are often written like 12.0, which Spark will only parse as a double.
    lenient_schema = StructType(
        [
            StructField(f.name, DoubleType()) if f.dataType == LongType() else f
            for f in schema
        ]
    )
    body, parsed = col("body"), col("parsed")

    def cast_field(field: StructField) -> Column:
        value = parsed[field.name]
        if field.dataType == LongType():
            # If the double may have lost precision, reparse the field as a decimal.
            is_exact = (rint(value) == value) & (F.abs(value) < 2.0**52)
            decimal_value = parse_json(body, f"{quoted(field.name)} decimal(19,0)")[
                field.name
            ]
            value = when(is_exact, floor(value)).when(
                F.abs(value) < 1e19, decimal_value.try_cast("bigint")
            )
        return value.alias(field.name)

    return documents.withColumn("parsed", parse_json(body, lenient_schema)).select(
        *map(cast_field, schema)
    )


def read_collection(dump: DataFrame, collection: str, schema: StructType) -> DataFrame:
    """Read one collection from a document store dump with ``dataset`` and ``body`` columns.

    Bodies that are not JSON objects are skipped.
    """
    predicate = (col("dataset") == collection) & is_json_object(col("body"))
    return decode_documents(dump.where(predicate), schema)


def profile_document_fields(dump: DataFrame) -> DataFrame:
    """Count documents by value type for each top-level field in each collection."""
    body, kind = col("body"), col("kind")
    fields_df = dump.where(is_json_object(body)).select(
        "dataset", field_kinds(body).alias("fields")
    )
    names = map_keys("fields")
    deduplicated_fields = when(array_distinct(names) == names, col("fields")).otherwise(
        map_zip_with("fields", "fields", lambda key, left, right: left)
    )
    entries = fields_df.select(
        "dataset",
        posexplode_outer(deduplicated_fields).alias("position", "field_name", "kind"),
    )
    # n_first counts each document once: on its first field, or on a null field if it is empty.
    counts = checkpoint(
        entries.groupBy("dataset", "field_name").agg(
            *(
                count_if(kind == k).alias(f"n_{k}")
                for k in ("null", "number", "text", "other")
            ),
            count("*").alias("n_present"),
            count_if(coalesce("position", lit(0)) == 0).alias("n_first"),
        )
    )
    document_counts = counts.groupBy("dataset").agg(
        F.sum("n_first").alias("n_documents")
    )
    return (
        counts.where(col("field_name").isNotNull())
        .join(document_counts, "dataset")
        .withColumn("n_absent", col("n_documents") - col("n_present"))
        .drop("n_present", "n_first", "n_documents")
    )
