"""A toxicity classifier trained with positive-unlabelled (PU) learning.

A few words can make a long text toxic, so the features are *cues*: words and word prefixes that are
far more frequent in confirmed toxic documents than elsewhere. There is no built-in word list. A
cue's strength increases with term frequency and decreases with text length, but the length penalty
is bounded.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, explode, log, when

from epimart.llm import pu_learning
from epimart.llm.frames import sanitize_text
from epimart.llm.words import Runs, Words, map_text_chunks, to_struct_array

MAX_CUES = 500

_STEM_BYTES = (4, 5, 6, 7, 8)
# A cue must occur in several positive examples and be significantly overrepresented in them.
_MIN_EXAMPLES = 3
_MIN_LIFT = 4.0
_MIN_LOG_LIKELIHOOD_RATIO = 5.0
_TYPICAL_WORD_COUNT = 400
_RIDGE = 3e-4
_PREFILTER_SIZE = 1 << 18


class ToxicityModel(NamedTuple):
    """Sorted cue hashes and a linear classifier with one weight per cue."""

    cues: np.ndarray
    classifier: pu_learning.LinearModel

    def score(self, text: Column) -> Column:
        """Score text from 0 to 1 (most likely toxic). Text without cues gets the lowest score."""

        def score_chunk(texts: pa.Array) -> pa.Array:
            cue_indices, strengths = _find_cues(texts, self.cues)
            contributions = self.classifier.weights[cue_indices.values] * strengths
            raw_scores = np.bincount(cue_indices.owners(), contributions, len(texts))
            return pa.array(self.classifier.score(raw_scores))

        return map_text_chunks(score_chunk, "double", text)


def train_toxicity(
    documents: DataFrame,
    toxic_ids: DataFrame,
    prior: float | None = None,
    max_examples: int = pu_learning.MAX_EXAMPLES,
    max_cues: int = MAX_CUES,
) -> ToxicityModel:
    """Train on up to ``max_examples`` positives from ``toxic_ids`` and as many unlabelled examples.

    ``prior`` is the fraction of toxic documents in the corpus, and is estimated if not given.
    ``max_cues`` limits the model size. With no positive examples, every text scores 0.5.
    """
    examples = pu_learning.sample_training_examples(documents, toxic_ids, max_examples)
    cues = _select_cues(examples, max_cues)

    def featurize(texts: pa.Array) -> pa.Array:
        cue_indices, strengths = _find_cues(texts, cues)
        entries = to_struct_array(cue=cue_indices.values, strength=strengths)
        return pa.ListArray.from_arrays(cue_indices.bounds.astype(np.int32), entries)

    features = map_text_chunks(
        featurize, "array<struct<cue: bigint, strength: double>>", col("text")
    )
    table = (
        examples.withColumn("cues", features).drop("text").toArrow().sort_by("doc_id")
    )
    cue_lists = table["cues"].combine_chunks()
    column_indices, strengths = (
        field.to_numpy() for field in cue_lists.flatten().flatten()
    )
    matrix = np.zeros((len(table), len(cues)), np.float32)
    matrix[cue_lists.value_parent_indices().to_numpy(), column_indices] = strengths
    positive, unlabelled = (
        matrix[table[c].to_numpy()] for c in ("is_positive", "is_unlabelled")
    )
    return ToxicityModel(cues, pu_learning.fit(positive, unlabelled, _RIDGE, prior))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for each row. The score depends only on the row's text."""
    return documents.select("doc_id", model.score(sanitize_text()).alias("score"))


def _extract_features(texts: pa.Array) -> Runs:
    words = Words.normalized(texts)
    hash_arrays = [
        words.hashes().values,
        *(words.stems(n_bytes).values for n_bytes in _STEM_BYTES),
    ]
    return Runs(
        np.stack(hash_arrays, axis=1).ravel().view(np.int64),
        words.bounds * len(hash_arrays),
    )


def _find_cues(texts: pa.Array, cues: np.ndarray) -> tuple[Runs, np.ndarray]:
    """Return each text's cue indices and strengths. A hash prefilter avoids most lookups."""
    prefilter = np.zeros(_PREFILTER_SIZE, np.bool_)
    prefilter[cues & (_PREFILTER_SIZE - 1)] = True
    features = _extract_features(texts)
    n_words = features.sizes() / (1 + len(_STEM_BYTES))
    length_penalty = n_words / (n_words + _TYPICAL_WORD_COUNT)
    features = features.where(prefilter[features.values & (_PREFILTER_SIZE - 1)])
    features = features.where(np.isin(features.values, cues))
    cue_indices, counts = Runs(
        np.searchsorted(cues, features.values), features.bounds
    ).counted()
    return cue_indices, 3 * counts / (counts + 1 + length_penalty[cue_indices.owners()])


def _select_cues(examples: DataFrame, max_cues: int) -> np.ndarray:
    """Select the features most overrepresented in positive examples, by log-likelihood ratio."""
    n_toxic, n_examples = examples.agg(count_if("is_positive"), count("*")).first()
    if n_toxic in (0, n_examples):
        return np.zeros(0, np.int64)
    features = map_text_chunks(
        lambda texts: _extract_features(texts).distinct().to_arrow(),
        "array<bigint>",
        col("text"),
    )
    counts = (
        examples.select("is_positive", features.alias("features"))
        .select("is_positive", explode("features").alias("feature"))
        .groupBy("feature")
        .agg(count_if("is_positive").alias("toxic"), count("*").alias("total"))
    )
    toxic = col("toxic")
    total = col("total")
    base_rate = n_toxic / n_examples
    log_ratio = sum(
        when(observed > 0, observed * log(observed / (total * rate))).otherwise(0)
        for observed, rate in ((toxic, base_rate), (total - toxic, 1 - base_rate))
    )
    has_min_lift = toxic / base_rate >= _MIN_LIFT * (total - toxic) / (1 - base_rate)
    is_cue = (
        (toxic >= _MIN_EXAMPLES)
        & has_min_lift
        & (log_ratio >= _MIN_LOG_LIKELIHOOD_RATIO)
    )
    ranked_cues = counts.where(is_cue).orderBy(log_ratio.desc(), "feature")
    return np.sort(ranked_cues.limit(max_cues).toArrow()["feature"].to_numpy())
