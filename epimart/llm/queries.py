"""Queries that take ``(spark, data_dir)`` and run the corpus operators with production settings."""

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from epimart.llm import chat_template, warc
from epimart.llm.credentials import STRONG_DETECTORS, find_secrets
from epimart.llm.decontamination import find_leaks
from epimart.llm.mixing import MixConfig, plan_mix
from epimart.llm.near_duplicates import SimilarityConfig, find_duplicate_groups
from epimart.llm.quality import MIN_SCORE, QualityModel, score_quality, train_quality
from epimart.llm.repetition import check_repetition
from epimart.llm.reply_trees import as_reply_chains, select_best_paths
from epimart.llm.token_counts import count_tokens
from epimart.llm.toxicity import score_toxicity, train_toxicity
from epimart.runtime import scratch_folder

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

STRICT_SIMILARITY = SimilarityConfig(threshold=0.85)
TOXIC_SCORE = 0.7
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
MIX_CONFIG = MixConfig(weights=(3, 1, 2), volume=1.5, max_epochs=2)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS`` from Parquet."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at a similarity threshold of 0.85."""
    return find_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), STRICT_SIMILARITY
    )


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics, and whether it passes the rules."""
    return check_repetition(read_corpus_table(spark, data_dir, "documents")).drop(
        "repeated_spans"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the documents from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    toxic_labels = read_corpus_table(spark, data_dir, "labels").where("toxic = 1")
    is_held_out = _assign_fold(3) == 1
    model = train_toxicity(documents.where(~is_held_out), toxic_labels)
    return _build_predictions(
        score_toxicity(documents, model), is_held_out, TOXIC_SCORE
    )


def train_quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Train with documents labelled high quality as the trusted set, holding out one fold of five."""
    return train_quality(
        documents.where(_assign_fold(5) != 0), labels.where("quality = 1")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it was held out from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = train_quality_model(documents, read_corpus_table(spark, data_dir, "labels"))
    return _build_predictions(
        score_quality(documents, model), _assign_fold(5) == 0, MIN_SCORE
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's strong-detector match counts and digest, and all spans as kind:start:end."""
    kinds = [detector.kind for detector in STRONG_DETECTORS]

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*selected_kinds))

    def format_spans(spans: Column | str) -> Column:
        return _format_array(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end), ","
        )

    documents = read_corpus_table(spark, data_dir, "documents")
    return find_secrets(documents, whole_matches=kinds).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counts = count_tokens(read_corpus_table(spark, data_dir, "documents"), path)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format and re-parse conversations, returning sizes and digests of their turns and loss spans."""
    formatted = chat_template.format_conversations(
        select_best_paths(as_reply_chains(turns))
    )
    loss_texts = chat_template.extract_loss_texts(col("formatted"), col("loss_spans"))
    parsed = formatted.select(
        "conv_id",
        chat_template.parse_turns(col("formatted")).alias("turns"),
        array_join(loss_texts, "").alias("trained"),
        length("formatted").cast("bigint").alias("formatted_chars"),
    )
    transcript = _format_array(
        "turns", lambda t: concat(t.role, lit("\n"), t.text, lit("\n")), ""
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(transcript, 256).alias("turns_sha256"),
        length("trained").cast("bigint").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives in a scratch folder and read back each record's metadata."""
    archive_dir = scratch_folder(spark, "archives")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    records = warc.read_archives(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a data mix 1.5 times the size of the corpus."""
    return plan_mix(read_corpus_table(spark, data_dir, "documents"), MIX_CONFIG)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and return its best-matching item."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return find_leaks(documents, read_corpus_table(spark, data_dir, "benchmark"))


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _build_predictions(
    scores: DataFrame, is_held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def _format_array(
    values: Column | str, formatter: Callable[[Column], Column], separator: str
) -> Column:
    return array_join(transform(values, formatter), separator)
