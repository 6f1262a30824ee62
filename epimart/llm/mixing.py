"""Mix sources to target weights using systematic sampling.

Each source's documents are sorted, and a cumulative sum of their expected copy counts is computed
from a single random offset. A document is sampled once for each integer the sum crosses at its row.
Documents are sorted by ascending size, so a source deviates from its target by less than the size
of its longest document. Independent sampling would deviate far more.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from epimart.llm.frames import (
    Lookup,
    document_key,
    pack_rows,
    materialize_compacted,
    sanitize_text,
)
from epimart.llm.words import WORD_PATTERN

# Sum expected copies in fixed point (units of 1 / _UNIT), so partitioning can't change the sum.
_UNIT = 10**12
_EXACT_INTEGER_TYPE = "decimal(38, 0)"


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a data mix. Sizes are in words.

    ``weights`` maps sources to weights; unlisted sources get 0. A sequence is assigned round-robin
    to the sources in code point order, nulls last. The total word budget is ``volume`` times the
    corpus size. Each source is capped at ``max_epochs`` times its own size, and the shortfall is
    redistributed to the others by weight. If all sources are capped, the mix is under budget.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(*values, self.volume, self.max_epochs) < 0:
            raise ValueError(
                "a recipe needs weights, and none of its numbers may be negative"
            )


def plan_mix(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the sampling plan for each row of ``doc_id``, ``text`` and ``source``.

    The result has ``doc_id``, its ``size`` in words, its source's ``source_size`` and ``target``,
    the sampled word count (``taken``), the ``source`` and the number of ``copies``. Null is treated
    as its own source. Texts without words are never sampled. Rows with the same id, text and source
    each get the same number of copies. The result doesn't depend on row order or partitioning.
    """
    plan = _sample_documents(documents, config).withColumn(
        "row", explode(sequence(lit(1), "n_rows"))
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "origin.source",
        "copies",
    )


def mix_sources(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Replicate rows per ``plan_mix``, numbering copies from 1 in a new or replaced ``copy_no``."""
    keys = ["document", "origin"]
    copy_counts = Lookup(
        _sample_documents(documents, config)
        .where("copies > 0")
        .select(*keys, "copies"),
        keys,
    )
    sampled = copy_counts.join(pack_rows(documents, *_join_keys()))
    replicated = sampled.select(
        "row", explode(sequence(lit(1), "copies")).alias("copy_no")
    )
    numbered_row = col("row").withField("copy_no", col("copy_no"))
    return replicated.select(numbered_row.alias("row")).select("row.*")


def _join_keys() -> list[Column]:
    """Return the document and source join keys, wrapped in structs for null-safe joins."""
    return [document_key().alias("document"), struct("source").alias("origin")]


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    source = col("origin.source")
    if isinstance(weights, Mapping):
        position = array_position(
            array(
                *(struct(lit(name).cast("string").alias("source")) for name in weights)
            ),
            col("origin"),
        )
        return lit([0.0, *map(float, weights.values())])[position.cast("int")]
    source_index = row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
    return lit([float(weight) for weight in weights])[source_index % len(weights)]


def _compute_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``target`` word count by water-filling.

    Sources saturate in order of their cap-to-weight ratio. Each source's candidate level is the
    remaining words per unit of remaining weight, assuming exactly the preceding sources are
    saturated. The true level is the maximum of these candidates. The unpartitioned windows process
    only one narrow row per source.
    """
    weight = col("weight")
    cap = col("source_size") * float(config.max_epochs)
    saturation_window = Window.orderBy(
        try_divide(cap, weight).asc_nulls_last(), "origin"
    )
    preceding_window = saturation_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    word_budget = F.sum("source_size").over(full_window) * float(config.volume)
    remaining_words = word_budget - coalesce(
        F.sum(cap).over(preceding_window), lit(0.0)
    )
    remaining_weight = F.sum(weight).over(full_window) - coalesce(
        F.sum(weight).over(preceding_window), lit(0.0)
    )
    levels = sources.withColumn("weight", _source_weight(config.weights)).withColumn(
        "level",
        when(
            weight > 0, remaining_words / greatest(remaining_weight, weight)
        ).otherwise(0.0),
    )
    target = least(cap, weight * F.max("level").over(full_window))
    return levels.select("origin", "source_size", target.alias("target"))


def _sample_documents(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per distinct document and source, with its number of ``copies``.

    The prefix sum is computed in two stages so that no source has to fit in a single task: within
    each range partition, and across each source's partition totals.
    """
    word_count = regexp_count(sanitize_text(), lit(WORD_PATTERN)).cast("bigint")
    document_sizes = documents.groupBy(*_join_keys(), word_count.alias("size")).agg(
        count("*").alias("n_rows")
    )
    sort_keys = [col("size"), xxhash64("document", lit(config.seed)), col("document")]
    # Range boundaries are sampled, so materialize to give both consumers the same partition ids.
    repartitioned = document_sizes.repartitionByRange("origin", *sort_keys)
    with_range_no = materialize_compacted(
        repartitioned.withColumn("range_no", spark_partition_id()), "line"
    )
    range_stats = with_range_no.groupBy("origin", "range_no").agg(
        F.sum(col("size") * col("n_rows")).alias("range_size"),
        count_if(col("size") > 0).alias("n_documents"),
    )
    sources = range_stats.groupBy("origin").agg(
        F.sum("range_size").alias("source_size")
    )

    epochs = coalesce(try_divide("target", "source_size"), lit(0.0))
    offset = pmod(xxhash64("origin", lit(config.seed)), lit(_UNIT))
    range_total = col("rate") * col("n_documents")
    running_total = F.sum(range_total).over(
        Window.partitionBy("origin").orderBy("range_no")
    )
    range_offsets = (
        range_stats.join(_compute_source_targets(sources, config), "origin")
        .withColumn("rate", F.round(epochs * _UNIT).cast(_EXACT_INTEGER_TYPE))
        .withColumn("start", offset + running_total - range_total)
    )

    expected_copies = when(col("size") > 0, col("rate")).otherwise(0)
    range_window = Window.partitionBy("origin", "range_no").orderBy(*sort_keys)
    prefix_sum = col("start") + F.sum(expected_copies).over(range_window)

    def to_whole_copies(fixed_point: Column) -> Column:
        return call_function("div", fixed_point, lit(_UNIT))

    with_offsets = Lookup(range_offsets, ["origin", "range_no"]).join(with_range_no)
    return with_offsets.withColumn(
        "copies",
        to_whole_copies(prefix_sum) - to_whole_copies(prefix_sum - expected_copies),
    )
