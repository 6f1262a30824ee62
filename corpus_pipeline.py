"""Build a training mix from raw documents using the ``epimart.llm`` operators.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels``
and ``benchmark`` tables, and processes the full output of the previous stage. Columns that a stage
doesn't reference pass through unchanged, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from epimart.llm.credentials import redact_secrets
from epimart.llm.decontamination import drop_contaminated
from epimart.llm.frames import materialize
from epimart.llm.mixing import mix_sources
from epimart.llm.near_duplicates import drop_near_duplicates
from epimart.llm.quality import drop_low_quality
from epimart.llm.queries import MIX_CONFIG, train_quality_model, read_corpus_table
from epimart.runtime import session_builder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the documents and drop the rows it rejects.

    Rows are scored on text only, with null treated as empty. Without trusted labels, all are kept.
    """
    return drop_low_quality(
        docs, train_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose five-word shingle similarity is at least 0.8.

    Each cluster keeps one row with the smallest ID. Rows with no words or no ID are not clustered.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item. Rows with empty or null text are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in every row and recompute ``n_chars``. Null text stays null."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("bigint"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their weights, emitting each row zero to two times with a ``copy_no``.

    A null source is treated as a separate source, and rows with no words are dropped.
    """
    return mix_sources(docs, MIX_CONFIG)


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("source_mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline under ``spark-submit``."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data", help="folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the mix")
    args = parser.parse_args()
    run(session_builder("corpus pipeline").getOrCreate(), args.data).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
