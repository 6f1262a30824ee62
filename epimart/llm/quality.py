"""A quality classifier trained on trusted documents and unlabelled web text.

Each text is summarised by surface statistics that apply to any space-delimited language. Features
measure how far each statistic falls below or above the reference range of the trusted documents,
and training learns which deviations indicate low quality in the unlabelled text.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from epimart.llm import pu_learning
from epimart.llm.frames import sanitize_text
from epimart.llm.words import WORD_CHARACTER, Runs, Words, byte_class, map_text_chunks

MIN_SCORE = 0.3

_CHARACTER_CLASSES = (
    byte_class(bytes.isupper),
    byte_class(bytes.isdigit),
    byte_class(lambda byte: byte in b".,;:"),
    byte_class(lambda byte: byte in b"!?"),
    byte_class(lambda byte: byte in b"#*$%&|<>{}[]\\^~=_"),
    byte_class(lambda byte: byte == b"\n"),
)
_N_STATISTICS = len(_CHARACTER_CLASSES) + 6
_SHORT_WORD_BYTES = 3
_REFERENCE_QUANTILES = 0.05, 0.95
# Minimum scale for normalising statistics that barely vary across the trusted documents.
_MIN_SPREAD = 0.02
_RIDGE = 1e-3


class ReferenceRange(NamedTuple):
    """Lower and upper bounds of each statistic, covering most trusted documents."""

    low: np.ndarray
    high: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Return features that are zero inside the range and increasingly negative outside it."""
        spread = np.maximum(self.high - self.low, _MIN_SPREAD)
        below = (self.low - statistics) / spread
        above = (statistics - self.high) / spread
        return -np.log1p(np.maximum(np.hstack([below, above]), 0))


class QualityModel(NamedTuple):
    """The trusted documents' reference range and a linear classifier over deviations from it."""

    usual: ReferenceRange
    classifier: pu_learning.LinearModel

    def score(self, text: Column) -> Column:
        """Score text from 0 to 1, where higher is better. Empty text is scored as having no words."""

        def score_batch(texts: pa.Array) -> pa.Array:
            features = self.usual.features(_compute_text_statistics(texts))
            return pa.array(
                self.classifier.score((features * self.classifier.weights).sum(axis=1))
            )

        return map_text_chunks(score_batch, "double", text)


def train_quality(
    documents: DataFrame,
    trusted_ids: DataFrame,
    max_examples: int = pu_learning.MAX_EXAMPLES,
) -> QualityModel:
    """Train on up to ``max_examples`` documents each from ``trusted_ids`` and the whole corpus.

    The estimated fraction of high-quality documents is stored in ``classifier.prior``. If there are
    no trusted examples, every text scores 0.5.
    """

    def compute_statistics(texts: pa.Array) -> pa.Array:
        return pa.array(list(_compute_text_statistics(texts)))

    examples = pu_learning.sample_training_examples(
        documents, trusted_ids, max_examples
    )
    statistics = map_text_chunks(compute_statistics, "array<double>", col("text"))
    table = (
        examples.withColumn("statistics", statistics)
        .drop("text")
        .toArrow()
        .sort_by("doc_id")
    )
    values = (
        table["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _N_STATISTICS)
    )
    trusted, unlabelled = (
        values[table[flag].to_numpy()] for flag in ("is_positive", "is_unlabelled")
    )

    reference_stats = trusted if len(trusted) else np.zeros((1, _N_STATISTICS))
    reference = ReferenceRange(
        *np.quantile(reference_stats, _REFERENCE_QUANTILES, axis=0)
    )
    classifier = pu_learning.fit(
        reference.features(trusted), reference.features(unlabelled), _RIDGE
    )
    return QualityModel(reference, classifier)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for each row. The score depends only on the row's text."""
    return documents.select("doc_id", model.score(sanitize_text()).alias("score"))


def drop_low_quality(
    documents: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows that score at least ``min_score``. Each row is scored independently."""
    return documents.where(model.score(sanitize_text()) >= min_score)


def _compute_text_statistics(texts: pa.Array) -> np.ndarray:
    words = Words(texts)
    hashes = words.hashes()
    n_words = np.maximum(hashes.sizes(), 1)
    n_characters = np.maximum(words.count_bytes(WORD_CHARACTER), 1)
    repeats_previous = (hashes.values == np.roll(hashes.values, 1)) & (
        hashes.places() > 0
    )
    trigrams = hashes.ngrams(3)
    return np.column_stack(
        [
            *(
                words.count_bytes(char_class) / n_characters
                for char_class in _CHARACTER_CLASSES
            ),
            np.log1p(hashes.sizes()),
            np.log(n_characters / n_words),
            Runs(words.lengths <= _SHORT_WORD_BYTES, words.bounds).sums() / n_words,
            Runs(repeats_previous, words.bounds).sums() / n_words,
            hashes.distinct().sizes() / n_words,
            (trigrams.sizes() - trigrams.distinct().sizes()) / n_words,
        ]
    )
