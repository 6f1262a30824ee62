"""Near-duplicate detection using SetSketch LSH, with exact verification on full shingle sets.

Documents with identical shingle sets are deduplicated first. The rest are hashed into one LSH bucket
per band. Candidate pairs are never materialized, since one bucket may hold a third of the corpus:

1. Each bucket is assigned an *anchor*, the group with the most documents in it. Buckets with the
   same anchor are processed together, so a pair isn't compared once per band.
2. Their documents are partitioned into *tiles* of a few hundred. Each task estimates and verifies
   the similarity of the pairs in a tile that share a band, and emits only the group merges.
3. Documents in the anchor's own group don't need to be compared with each other. If there are few
   other documents, each block of them is paired with every other block, which resolves the buckets.
4. Otherwise the anchor is skewed and its documents are partitioned randomly, which is enough to
   merge a large cluster of near-duplicates in linear time. Documents with too many unique shingles
   to match any other, such as pages that only share boilerplate, are then pruned. The rest return
   to step 1, with the limit for "few" multiplied by four.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from epimart.llm import setsketch
from epimart.llm.frames import (
    Lookup,
    pack_rows,
    materialize,
    materialize_compacted,
    sanitize_text,
)
from epimart.llm.link_groups import LINK_SCHEMA, find_link_components
from epimart.llm.words import (
    Runs,
    Words,
    sizes_to_offsets,
    mix64,
    map_text_chunks,
    to_struct_array,
)
from epimart.runtime import create_small_df

BLOCK_SIZE = 200
# Longer documents occupy multiple slots in a block, which bounds memory use per tile.
_SHINGLES_PER_SLOT = 1_500


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose Jaccard similarity is at least ``threshold``.

    Shingles are the distinct n-grams of ``shingle_words`` words, after ASCII lowercasing. A shorter
    text is a single shingle. The false negative rate is about ``miss_rate`` for pairs exactly at
    the threshold, and far lower for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 5e-6

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and a shingle needs a word"
            )

    def sets(self, texts: pa.Array) -> Runs:
        word_hashes = Words(pc.ascii_lower(texts)).hashes()
        return word_hashes.ngrams(self.shingle_words, short_whole=True).distinct()

    def bands(self, registers: np.ndarray) -> np.ndarray:
        return setsketch.band_keys(
            registers, setsketch.choose_band_width(self.threshold, self.miss_rate)
        )


def find_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    ``component_id`` is the smallest id in the connected component, and that document is kept.
    Texts without words are never linked. Neither are rows with a null id, which are kept with a
    null component. Rows that share an id count as one document, linked through any of their texts.
    ``block_size`` bounds the number of documents in a task's memory and doesn't affect the result.
    """
    texts = documents.select(
        col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    sketches = materialize(_compute_sketches(texts, similarity), "sketches")
    valid_sketches = sketches.where(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    duplicates = _find_duplicate_fingerprints(valid_sketches)
    representatives = duplicates.join(valid_sketches, "left").where(
        "first_id IS NULL OR doc_id = first_id"
    )
    links = _find_verified_links(representatives, texts, similarity, block_size)
    exact_links = duplicates.join(
        valid_sketches.select("doc_id", "fingerprint")
    ).select("doc_id", "first_id")
    components = find_link_components(links.union(exact_links))
    return components.join(sketches.select("doc_id", "n_shingles"), "left").select(
        "doc_id",
        "n_shingles",
        coalesce("root", "doc_id").alias("component_id"),
        col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per group from ``find_duplicate_groups``, plus all rows with a null id.

    If the kept id has multiple rows, the one whose text sorts first is retained.
    """
    decisions = (
        find_duplicate_groups(documents, similarity).groupBy("doc_id", "kept").count()
    )
    duplicate_ids = Lookup(
        decisions.dropna().where("NOT kept OR count > 1"), ["doc_id"]
    )
    rows = pack_rows(documents, col("doc_id").cast("bigint"))
    rows_to_rank = duplicate_ids.join(rows, "left_semi", where="kept")
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy("row.text", to_json("row"))
    )
    first_rows = (
        rows_to_rank.withColumn("place", row_number).where("place = 1").select("row")
    )
    unique_rows = duplicate_ids.join(rows, "left_anti").select("row")
    return unique_rows.union(first_rows).select("row.*")


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each document's shingle count, 128-bit shingle set fingerprint and LSH bucket keys."""

    def sketch_batch(batch: pa.Array) -> pa.Array:
        sets = similarity.sets(batch)
        bands = similarity.bands(setsketch.compute_sketches(sets))
        hash_pairs = zip(
            sets.split(), Runs(mix64(sets.values), sets.bounds).split(), strict=True
        )
        return to_struct_array(
            n_shingles=sets.sizes(),
            fingerprint=pa.array(
                [a.sum().tobytes() + b.sum().tobytes() for a, b in hash_pairs]
            ),
            buckets=Runs(
                bands.ravel(), np.arange(0, bands.size + 1, bands.shape[1])
            ).to_arrow(),
        )

    schema = "n_shingles bigint, fingerprint binary, buckets array<bigint>"
    sketches = texts.select(
        "doc_id", map_text_chunks(sketch_batch, schema, col("text")).alias("sketch")
    )
    return sketches.select("doc_id", "sketch.*")


def _find_duplicate_fingerprints(sketches: DataFrame) -> Lookup:
    """Return the fingerprints shared by multiple rows, each with its smallest ``doc_id``."""
    fingerprint_counts = sketches.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("n_copies")
    )
    return Lookup(fingerprint_counts.where("n_copies > 1"), ["fingerprint"])


def _find_verified_links(
    sketches: DataFrame, texts: DataFrame, similarity: SimilarityConfig, block_size: int
) -> DataFrame:
    """Return links that yield the same connected components as the full set of verified pairs."""

    def merge_tile(tile: pa.Table) -> pa.Table:
        return _merge_groups(tile, similarity)

    entries = sketches.select(
        "doc_id",
        col("doc_id").alias("group"),
        "n_shingles",
        explode("buckets").alias("bucket"),
    )
    # Every document starts in its own group.
    buckets = _find_unresolved_buckets(entries, anchor=F.min("group"))
    links = create_small_df(texts.sparkSession, [], LINK_SCHEMA)
    for iteration in count():
        candidates = _members(buckets.join(entries), texts)
        anchor_members = candidates.withColumn(
            "anchor", explode(array_distinct("buckets.anchor"))
        )
        block_counts = _count_anchor_blocks(
            anchor_members, block_size, few_blocks=4**iteration
        )
        tile = explode(
            _assign_tiles(iteration, block_counts.totals["blocks"] or 0)
        ).alias("tile")
        tile_rows = block_counts.join(anchor_members.drop("buckets")).select(
            tile, "group", "text"
        )
        new_links = tile_rows.groupBy("tile").applyInArrow(merge_tile, LINK_SCHEMA)
        links = links.union(materialize_compacted(new_links, "links"))
        if not block_counts.totals["is_crowded"]:
            return links

        components = find_link_components(links)
        links = components.rows
        entries = candidates.select("doc_id", "n_shingles", inline("buckets"))
        entries = block_counts.join(entries, "left_semi", where="is_crowded")
        texts = candidates.select("doc_id", "text")
        unresolved_texts = Lookup(entries.select("doc_id").distinct(), ["doc_id"]).join(
            texts, "left_semi"
        )
        entries = _find_unmatchable_documents(unresolved_texts, similarity).join(
            entries, "left_anti"
        )
        entries = components.join(entries, "left").select(
            "doc_id", coalesce("root", "doc_id").alias("group"), "n_shingles", "bucket"
        )
        largest_group = min_by("group", struct(-col("count"), "group"))
        buckets = _find_unresolved_buckets(
            entries.groupBy("bucket", "group").count(), largest_group
        )


def _find_unresolved_buckets(bucket_groups: DataFrame, anchor: Column) -> Lookup:
    """Return buckets with multiple groups, and their anchors. Expects one row per bucket and group."""
    buckets = bucket_groups.groupBy("bucket").agg(
        anchor.alias("anchor"), F.count("*").alias("n_groups")
    )
    return Lookup(buckets.where("n_groups > 1").drop("n_groups"), ["bucket"])


def _members(entries: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each document in ``entries`` with its text, its ``buckets`` and their anchors."""
    doc_buckets = entries.groupBy("doc_id").agg(
        F.min("group").alias("group"),
        F.max("n_shingles").alias("n_shingles"),
        collect_set(struct("bucket", "anchor")).alias("buckets"),
    )
    weight = ceil(F.size("buckets") / 4)
    return materialize(
        Lookup(doc_buckets, ["doc_id"], weight).join(texts), "candidates"
    )


def _count_anchor_blocks(
    anchor_members: DataFrame, block_size: int, few_blocks: int
) -> Lookup:
    """Count the blocks needed for each anchor's documents, inside and outside the anchor's group."""
    slots = least(ceil(col("n_shingles") / _SHINGLES_PER_SLOT), lit(block_size))
    inner_blocks = (
        F.sum(when(col("group") == col("anchor"), slots).otherwise(0)) / block_size
    )
    outer_blocks = (
        F.sum(when(col("group") != col("anchor"), slots).otherwise(0)) / block_size
    )
    block_counts = anchor_members.groupBy("anchor").agg(
        (inner_blocks + outer_blocks).alias("blocks"),
        ceil(inner_blocks).alias("n_inner"),
        ceil(outer_blocks).alias("n_outer"),
        (outer_blocks > few_blocks).alias("is_crowded"),
    )
    totals = {"blocks": F.sum("blocks"), "is_crowded": bool_or("is_crowded")}
    return Lookup(block_counts.where("n_outer > 0"), ["anchor"], **totals)


def _assign_tiles(iteration: int, n_blocks: float) -> Column:
    """Return the array of tile ids for each (document, anchor) row."""
    n_inner = col("n_inner")
    n_outer = col("n_outer")
    is_inner = col("group") == col("anchor")
    row_hash = xxhash64("doc_id", "anchor", lit(iteration))

    # Outer blocks are numbered first and pair with every block. Inner blocks pair only with outer ones.
    block = when(is_inner, n_outer + pmod(row_hash, n_inner)).otherwise(
        pmod(row_hash, n_outer)
    )
    n_paired_blocks = when(is_inner, n_outer).otherwise(n_outer + n_inner)
    pair_tiles = transform(
        array_remove(sequence(lit(0), n_paired_blocks - 1), block),
        lambda other: xxhash64("anchor", least(block, other), greatest(block, other)),
    )
    random_tile = xxhash64("anchor", pmod(row_hash, ceil("blocks")))
    # Most anchors have two or three documents, so pack them into shared tiles of about half a block.
    shared_tile = pmod(xxhash64("anchor"), lit(int(2 * n_blocks) + 1))
    return (
        when(col("is_crowded"), array(random_tile))
        .when(col("blocks") <= 0.25, array(shared_tile))
        .otherwise(pair_tiles)
    )


def _merge_groups(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Merge linked groups within a tile, mapping each to the smallest connected group id."""
    tile = tile.group_by(["group", "text"], use_threads=False).aggregate([])
    sets = similarity.sets(tile["text"].combine_chunks())
    sizes = sets.sizes()
    registers = setsketch.compute_sketches(sets)
    bands = similarity.bands(registers)
    encoded = pa.array(sets.values).dictionary_encode()
    shingles = Runs(encoded.indices.to_numpy(), sets.bounds).split()
    last_seen_row = np.full(len(encoded.dictionary), -1, np.int32)
    numerator, denominator = (
        Fraction(similarity.threshold).limit_denominator(10**6).as_integer_ratio()
    )

    initial_groups = tile["group"].to_numpy()
    groups = initial_groups.copy()
    for i in range(1, len(groups)):
        candidates = np.flatnonzero(groups[:i] != groups[i])
        candidates = candidates[(bands[candidates] == bands[i]).any(axis=1)]
        if len(candidates):
            size_ratios = sizes[i] / sizes[candidates]
            likelihood = setsketch.JointLikelihood(
                registers[i], registers[candidates], size_ratios
            )
            candidates = candidates[
                likelihood.may_reach(similarity.threshold, similarity.miss_rate)
            ]
        if len(candidates):
            last_seen_row[shingles[i]] = i
            is_shared = (
                last_seen_row[np.concatenate([shingles[j] for j in candidates])] == i
            )
            overlap = Runs(is_shared, sizes_to_offsets(sizes[candidates])).sums()
            matches = candidates[
                denominator * overlap
                >= numerator * (sizes[i] + sizes[candidates] - overlap)
            ]
            merged_groups = groups[np.append(matches, i)]
            groups[np.isin(groups, merged_groups)] = merged_groups.min()
    links = np.unique(
        np.stack([initial_groups, groups])[:, initial_groups != groups], axis=1
    )
    return pa.table({"doc_id": links[0], "root": links[1]})


def _find_unmatchable_documents(
    texts: DataFrame, similarity: SimilarityConfig
) -> Lookup:
    """Find documents with too many unique shingles to reach the similarity threshold with any other."""
    sets = map_text_chunks(
        lambda batch: similarity.sets(batch).to_arrow(), "array<bigint>", col("text")
    )
    shingles = texts.select("doc_id", sets.alias("set")).select(
        "doc_id", F.size("set").alias("size"), explode("set").alias("shingle")
    )
    shingle_counts = shingles.groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"),
        F.min("size").alias("size"),
        F.count("*").alias("n"),
    )
    unique_shingles = shingle_counts.where("n = 1").select("doc_id", "size")
    # Add one null-size row per text, because an id with multiple texts may match through any of them.
    by_doc = unique_shingles.unionByName(
        texts.select("doc_id"), allowMissingColumns=True
    ).groupBy("doc_id")
    n_unique, size = F.count("size"), F.max("size")
    is_unmatchable = (F.count("*") == n_unique + 1) & (
        (size - n_unique) / size < similarity.threshold
    )
    return Lookup(
        by_doc.agg(is_unmatchable.alias("is_unable")).where("is_unable"), ["doc_id"]
    )
