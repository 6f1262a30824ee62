"""Detect benchmark contamination in training text, including edited or partly reworded items.

Rare word n-grams serve as *seeds*: join keys between documents and benchmark items. The passage
around each seed is then aligned with the item. Matching ignores case and punctuation. Neither table
has to be small, as a fixed-size bit filter discards most n-grams before the join.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    greatest,
    inline,
    least,
    lit,
    percent_rank,
    pmod,
    posexplode,
    product,
    shiftright,
    size,
    sort_array,
    struct,
    xxhash64,
)

from epimart.llm.alignment import MATCH, align
from epimart.llm.frames import (
    Lookup,
    document_key,
    pack_rows,
    materialize_compacted,
    sanitize_text,
)
from epimart.llm.words import (
    Runs,
    Words,
    map_text_chunks,
    iter_text_chunks,
    to_struct_array,
)

_FILTER_BITS = 1 << 26


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for leak detection. Lengths are in words.

    An n-gram of length ``seed_words`` is a seed if its probability under the corpus's unigram
    frequencies is at most ``max_seed_chance`` and it occurs in at most ``max_seed_items`` distinct
    items. The rarer half of an item's n-grams are always seeds, so items with common wording can
    still be detected.

    An alignment must score at least as high as a verbatim copy of ``min_share`` of the item. That
    word count has a floor of ``min_words``, so shorter items are never reported, and is capped at
    ``enough_words``, so a long excerpt of a longer item is still reported.
    """

    seed_words: int = 3
    max_seed_chance: float = 1e-9
    max_seed_items: int = 10
    min_share: float = 0.5
    min_words: int = 6
    enough_words: int = 13


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag and matched item count (``n_items``).

    ``benchmark`` has an integer ``item_id`` and a ``text``. Items with the same word sequence are
    deduplicated, keeping the smallest id. The result includes the best match's ``item_id``, its
    ``similarity`` from 0 to 1, and its ``start_word`` and ``end_word`` in the document. Clean
    documents, including empty and null ones, get a similarity of 0 and nulls in the other match
    columns. If the benchmark is empty, every document is clean.
    """
    best_match = F.min(struct(-col("similarity"), "item_id", "start_word", "end_word"))
    leaks = _find_leaked_pairs(documents, benchmark, rules).groupBy("document")
    leak_summary = leaks.agg(
        count("*").alias("n_items"),
        F.max("similarity").alias("similarity"),
        best_match.alias("best"),
    )
    document_keys = documents.select(document_key().alias("document"))
    return document_keys.join(leak_summary, "document", "left").select(
        "document.doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "best.item_id",
        coalesce("similarity", lit(0.0)).alias("similarity"),
        "best.start_word",
        "best.end_word",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the rows that ``find_leaks`` flags as contaminated."""
    contaminated_keys = (
        _find_leaked_pairs(documents, benchmark, rules).select("document").distinct()
    )
    packed_rows = pack_rows(documents, document_key().alias("document"))
    return (
        Lookup(contaminated_keys, ["document"])
        .join(packed_rows, "left_anti")
        .select("row.*")
    )


def _find_leaked_pairs(
    documents: DataFrame, benchmark: DataFrame, rules: LeakRules
) -> DataFrame:
    """Return one row per distinct pair of document and leaked benchmark item."""
    texts = documents.select(
        document_key().alias("document"), sanitize_text().alias("text")
    )
    items = Lookup(
        _hash_benchmark_items(benchmark, rules), ["item"], weight=size("words")
    )
    seed_groups = _select_seeds(
        items.rows, _count_corpus_words(texts, items.rows), rules
    ).groupBy("seed")
    postings = seed_groups.agg(
        collect_list(struct("item", "item_position")).alias("places")
    )
    seed_index = Lookup(postings, ["seed"], weight=size("places"))
    ngrams = _find_seed_hits(
        texts, _build_bit_filter(seed_index.rows, "seed"), rules.seed_words
    )
    hits = seed_index.join(ngrams).select("document", "position", inline("places"))

    # The item's start offset in the document implied by each seed, assuming a verbatim copy.
    start_offsets = sort_array(collect_set(col("position") - col("item_position")))
    pairs = hits.groupBy("document", "item").agg(start_offsets.alias("origins"))
    pairs = materialize_compacted(pairs, "seeded")
    candidates = collect_list(struct("item_id", "words", "origins")).alias("suspects")
    candidates_by_document = items.join(pairs).groupBy("document").agg(candidates)
    candidate_texts = Lookup(pairs.select("document").distinct(), ["document"]).join(
        texts, "left_semi"
    )
    matches = _align_candidates(col("text"), col("suspects"))
    alignments = candidate_texts.join(candidates_by_document, "document").select(
        "document", inline(matches)
    )

    required_words = least(col("n_words") * rules.min_share, lit(rules.enough_words))
    leaks = alignments.where(
        col("score") >= MATCH * greatest(required_words, lit(rules.min_words))
    )
    return leaks.withColumn(
        "similarity", col("score") / (MATCH * col("n_words"))
    ).distinct()


def _hash_benchmark_items(benchmark: DataFrame, rules: LeakRules) -> DataFrame:
    """Return the deduplicated benchmark items with their word and n-gram hashes."""

    def hash_texts(texts: pa.Array) -> pa.Array:
        words = Words.normalized(texts).hashes()
        return to_struct_array(
            words=words.to_arrow(), runs=words.ngrams(rules.seed_words).to_arrow()
        )

    hashes = map_text_chunks(
        hash_texts, "words array<bigint>, runs array<bigint>", sanitize_text()
    )
    return (
        benchmark.select(col("item_id").cast("bigint"), hashes.alias("hashes"))
        .where(size("hashes.words") >= rules.min_words)
        .groupBy("hashes.words", "hashes.runs")
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("item", xxhash64("words"))
    )


def _build_bit_filter(df: DataFrame, hash_column: str) -> Broadcast:
    """Build and broadcast a single-hash Bloom filter of ``_FILTER_BITS`` bits.

    False positives are possible, but false negatives are not.
    """
    bit_index = pmod(col(hash_column), lit(_FILTER_BITS))
    mask = call_function(
        "shiftleft", lit(1).cast("bigint"), (bit_index % 64).cast("int")
    )
    cells = df.groupBy(shiftright(bit_index, 6).alias("cell")).agg(
        bit_or(mask).alias("bits")
    )
    table = cells.toArrow()
    bits = np.zeros(_FILTER_BITS // 64, np.int64)
    bits[table["cell"].to_numpy()] = table["bits"].to_numpy()
    return df.sparkSession.sparkContext.broadcast(bits)


def _might_contain(hashes: Runs, bit_filter: Broadcast) -> np.ndarray:
    bit_index = hashes.values.view(np.int64) & (_FILTER_BITS - 1)
    return (bit_filter.value[bit_index >> 6] >> (bit_index & 63)) & 1 == 1


def _count_corpus_words(texts: DataFrame, items: DataFrame) -> Lookup:
    """Count each benchmark word in the corpus, and record the total word count as ``n_words``."""
    bit_filter = _build_bit_filter(items.select(explode("words").alias("word")), "word")

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk for batch in batches for chunk in iter_text_chunks(batch["text"])
        ):
            words = Words.normalized(chunk).hashes()
            # Count filtered-out words under key 0 so that the total stays correct.
            word_keys = np.where(
                _might_contain(words, bit_filter), words.values.view(np.int64), 0
            )
            yield pa.record_batch(
                list(np.unique(word_keys, return_counts=True)), ["word", "n"]
            )

    partial_counts = texts.select("text").mapInArrow(
        count_words, "word bigint, n bigint"
    )
    word_counts = partial_counts.groupBy("word").agg(F.sum("n").alias("n"))
    return Lookup(word_counts, ["word"], n_words=F.sum("n"))


def _select_seeds(items: DataFrame, word_counts: Lookup, rules: LeakRules) -> DataFrame:
    """Select each item's rare n-grams, with their positions in the item.

    Rarity is estimated from word frequencies rather than the n-gram's own frequency, because an
    n-gram that is frequent only due to repeated leaks is an ideal seed.
    """
    position_keys = ["item", "item_position"]
    words = items.select("item", posexplode("words").alias("item_position", "word"))
    ngrams = items.select("item", posexplode("runs").alias("item_position", "seed"))
    ngram_window = (
        Window.partitionBy("item")
        .orderBy("item_position")
        .rowsBetween(0, rules.seed_words - 1)
    )
    word_prob = (coalesce("n", lit(0)) + 1) / ((word_counts.totals["n_words"] or 0) + 1)
    ngram_prob = product(word_prob).over(ngram_window).alias("chance")
    probabilities = word_counts.join(words, "left").select(*position_keys, ngram_prob)
    is_boilerplate = count_distinct("item") > rules.max_seed_items
    flagged = ngrams.join(
        ngrams.groupBy("seed").agg(is_boilerplate.alias("is_stock")), "seed"
    )
    rank = percent_rank().over(Window.partitionBy("item").orderBy("is_stock", "chance"))
    is_rare = ~col("is_stock") & (col("chance") <= rules.max_seed_chance)
    ranked = flagged.join(probabilities, position_keys).withColumn("rank", rank)
    return ranked.where(is_rare | (col("rank") <= 0.5)).select("seed", *position_keys)


def _find_seed_hits(
    texts: DataFrame, bit_filter: Broadcast, seed_words: int
) -> DataFrame:
    """Return the document n-grams that pass the bit filter, with their positions."""

    def find_hits(batch: pa.Array) -> pa.Array:
        ngrams = Words.normalized(batch).hashes().ngrams(seed_words)
        mask = _might_contain(ngrams, bit_filter)
        hits = ngrams.where(mask)
        hit_structs = to_struct_array(
            seed=hits.values.view(np.int64), position=ngrams.places()[mask]
        )
        return pa.ListArray.from_arrays(hits.bounds.astype(np.int32), hit_structs)

    seed_hits = map_text_chunks(
        find_hits, "array<struct<seed: bigint, position: bigint>>", col("text")
    )
    return texts.select("document", seed_hits.alias("hits")).select(
        "document", inline("hits")
    )


def _align_candidates(text: Column, candidates: Column) -> Column:
    """Return the best local alignment of each candidate item against the text."""
    fields = ("item_id", "n_words", "score", "start_word", "end_word")
    result_type = pa.list_(pa.struct(dict.fromkeys(fields, pa.int64())))

    def align_batch(texts: pa.Array, candidate_lists: pa.Array) -> pa.Array:
        documents = (
            w
            for chunk in iter_text_chunks(texts)
            for w in Words.normalized(chunk).hashes().split()
        )
        alignments = [
            [
                _find_best_alignment(words.view(np.int64), candidate)
                for candidate in doc_candidates.as_py()
            ]
            for words, doc_candidates in zip(documents, candidate_lists, strict=True)
        ]
        return pa.array(alignments, result_type)

    fields_ddl = ", ".join(f"{name}: bigint" for name in fields)
    return arrow_udf(align_batch, f"array<struct<{fields_ddl}>>")(text, candidates)


def _find_best_alignment(document: np.ndarray, candidate: dict) -> tuple:
    """Find an item's best alignment in the passages around its seeds, padded for insertions."""
    item = np.array(candidate["words"])
    start_offsets = np.array(candidate["origins"])
    alignments = []
    for cluster in np.split(
        start_offsets, np.flatnonzero(np.diff(start_offsets) > 3 * len(item)) + 1
    ):
        passage_start = max(int(cluster[0]) - len(item), 0)
        score, start, end = align(
            item, document[passage_start : cluster[-1] + 2 * len(item)]
        )
        alignments.append((score, passage_start + start, passage_start + end))
    return (
        candidate["item_id"],
        len(item),
        *max(alignments, key=lambda alignment: alignment[0]),
    )
