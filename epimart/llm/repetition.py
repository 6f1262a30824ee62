"""Rule-based quality filters for short or repetitive documents."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, greatest, lit, size, split

from epimart.llm.frames import sanitize_text
from epimart.llm.suffix_array import repeat_coverage_mask, longest_repeats
from epimart.llm.words import (
    WORD_CHARACTER,
    WORD_PATTERN,
    Runs,
    Words,
    byte_class,
    map_text_chunks,
    to_struct_array,
)

_SYMBOL = byte_class(lambda byte: byte in b"#*$%&|<>")
_METRICS_SCHEMA = """n_words bigint, word_chars bigint, n_symbols bigint, n_repeat_words bigint,
    n_covered bigint, longest_repeat bigint,
    repeated_spans array<struct<start: bigint, end: bigint>>"""


@dataclass(frozen=True)
class RepetitionRules:
    """Length and repetition thresholds for a document. All lengths are in words.

    The base rules require at least ``min_words``, with at most ``max_window_percent`` of them in
    duplicate n-grams of length ``window_words``. In addition, repeats of ``min_repeat`` words or
    more may cover at most ``max_covered_fraction`` of the text, and none may exceed ``max_repeat``.
    """

    min_words: int = 50
    window_words: int = 3
    max_window_percent: int = 50
    min_repeat: int = 8
    max_covered_fraction: float = 0.4
    max_repeat: int = 150


def check_repetition(
    documents: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return each row's metrics, ``base_failed`` (fails a base rule) and ``kept`` (passes all rules).

    Words are matched exactly, and every occurrence of a repeat counts, including the first.
    ``repeated_spans`` is the union of the long repeats, as zero-based, end-exclusive word ranges.
    Empty or null text gets all-zero metrics and fails the base rules. Rows are evaluated
    independently, without a shuffle.
    """
    metrics = map_text_chunks(
        partial(_compute_metrics, rules=rules), _METRICS_SCHEMA, sanitize_text()
    )
    doc_metrics = documents.select(
        "doc_id",
        metrics.alias("measures"),
        _count_duplicate_lines(sanitize_text()).alias("n_dup_lines"),
    ).select("doc_id", "measures.*", "n_dup_lines")

    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_window_percent * n_words
    )
    covered_fraction = col("n_covered") / greatest(n_words, lit(1))
    is_repetitive = (covered_fraction > rules.max_covered_fraction) | (
        col("longest_repeat") > rules.max_repeat
    )
    return doc_metrics.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (~base_failed & ~is_repetitive).alias("kept"),
        covered_fraction.alias("covered_fraction"),
        *("longest_repeat", "repeated_spans"),
    )


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return (size(lines) - size(array_distinct(lines))).cast("bigint")


def _compute_metrics(texts: pa.Array, rules: RepetitionRules) -> pa.Array:
    words = Words(texts)
    repeat_lengths = longest_repeats(words.ids())
    in_long_repeat = repeat_coverage_mask(repeat_lengths, rules.min_repeat)
    max_lengths = np.zeros(len(texts), np.int64)
    np.maximum.at(max_lengths, repeat_lengths.owners(), repeat_lengths.values)
    return to_struct_array(
        n_words=repeat_lengths.sizes(),
        word_chars=words.count_bytes(WORD_CHARACTER),
        n_symbols=words.count_bytes(_SYMBOL),
        n_repeat_words=repeat_coverage_mask(repeat_lengths, rules.window_words).sums(),
        n_covered=in_long_repeat.sums(),
        longest_repeat=max_lengths,
        repeated_spans=_mask_to_spans(in_long_repeat),
    )


def _mask_to_spans(mask: Runs) -> pa.ListArray:
    """Convert each row's boolean mask to end-exclusive spans of consecutive true values."""
    positions = Runs(mask.places(), mask.bounds)
    is_continuation = mask.values & np.roll(mask.values, 1) & (positions.values > 0)
    starts = positions.where(mask.values & ~is_continuation)
    inclusive_ends = positions.where(mask.values & ~np.roll(is_continuation, -1))
    spans = to_struct_array(start=starts.values, end=inclusive_ends.values + 1)
    return pa.ListArray.from_arrays(starts.bounds.astype(np.int32), spans)
