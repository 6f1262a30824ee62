"""Exact token counts for a byte-level BPE tokenizer, without encoding full documents.

The tokenizer first splits text into pre-tokens (roughly words) and never merges across them. Each
distinct pre-token is therefore encoded once, and a document's token count is the sum of each
pre-token's frequency times its subword count.

A few pre-tokens dominate any corpus and would be hot keys in that join. They are joined map-side
against a size-limited broadcast, so only rare pre-tokens are shuffled.
"""

import json
from collections.abc import Iterator
from itertools import repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
)
from tokenizers import Tokenizer

from epimart.llm.frames import materialize, sanitize_text
from epimart.llm.pre_tokens import PreTokenizer
from epimart.llm.words import Runs, map_text_chunks, iter_text_chunks, to_struct_array

MAX_COMMON_PRE_TOKENS = 250_000
SAMPLE_DOCUMENTS = 30_000

_FREQUENCIES_TYPE = "array<struct<pre_token: string, frequency: bigint>>"


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    max_common: int = MAX_COMMON_PRE_TOKENS,
    probed_documents: int = SAMPLE_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, UTF-8 size ``n_bytes`` and untruncated ``n_tokens`` for each row.

    ``tokenizer_path`` is a ``tokenizers`` JSON file, read only on the driver. No special tokens
    are added, but one that appears literally in the text counts as one token. Null text yields
    zero counts.

    Up to ``max_common`` pre-tokens are broadcast, selected from a random sample of about
    ``probed_documents`` documents. Both parameters affect only the join strategy, not the counts.
    """
    sc = documents.sparkSession.sparkContext
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    pre_tokenizer = PreTokenizer(json.loads(tokenizer_json))
    n_pieces = _count_subword_tokens(sc.broadcast(tokenizer_json)).alias("n_pieces")
    texts = documents.select("doc_id", sanitize_text().alias("text"))

    common = _find_common_pre_tokens(texts, pre_tokenizer, max_common, probed_documents)
    table = common.select("pre_token", n_pieces).toArrow().to_pydict()
    broadcast_lookup = sc.broadcast(
        dict(zip(table["pre_token"], table["n_pieces"], strict=True))
    )
    counts = texts.select(
        "doc_id",
        octet_length("text").cast("bigint").alias("n_bytes"),
        _count_known_tokens(pre_tokenizer, broadcast_lookup).alias("tally"),
        monotonically_increasing_id().alias("row_no"),
    )
    # Materialize to make row_no a stable surrogate key, since doc_id may be null or duplicated.
    counts = materialize(
        counts.select("row_no", "doc_id", "n_bytes", "tally.*"), "pre_tokens"
    )

    rare = counts.select("row_no", inline("rare"))
    vocabulary = rare.select("pre_token").distinct().select("pre_token", n_pieces)
    rare_totals = (
        rare.join(vocabulary, "pre_token")
        .groupBy("row_no")
        .agg(F.sum(col("frequency") * col("n_pieces")).alias("n_rare"))
    )
    n_tokens = col("n_common") + coalesce("n_rare", lit(0))
    return counts.join(rare_totals, "row_no", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )


def _count_pre_tokens(
    texts: pa.Array, pre_tokenizer: PreTokenizer
) -> tuple[pa.DictionaryArray, Runs]:
    """Return the distinct pre-tokens of each text and their frequencies in that text."""
    token_lists = pre_tokenizer.cut(texts)
    encoded = token_lists.values.dictionary_encode()
    distinct, counts = Runs(
        encoded.indices.to_numpy(), token_lists.offsets.to_numpy()
    ).counted()
    pre_tokens = pa.DictionaryArray.from_arrays(distinct.values, encoded.dictionary)
    return pre_tokens, Runs(counts, distinct.bounds)


def _count_known_tokens(
    pre_tokenizer: PreTokenizer, broadcast_lookup: Broadcast | None
) -> Column:
    """Return each text's token count for broadcast pre-tokens, and the frequencies of the rest."""

    def count_chunk(texts: pa.Array) -> pa.Array:
        pre_tokens, counts = _count_pre_tokens(texts, pre_tokenizer)
        lookup = broadcast_lookup.value if broadcast_lookup else {}
        piece_counts = map(
            lookup.get, pre_tokens.dictionary.to_numpy(zero_copy_only=False), repeat(0)
        )
        n_pieces = np.fromiter(piece_counts, np.int64)[pre_tokens.indices.to_numpy()]
        rare = counts.where(n_pieces == 0)
        entries = to_struct_array(
            pre_token=pre_tokens.filter(n_pieces == 0).dictionary_decode(),
            frequency=rare.values,
        )
        return to_struct_array(
            n_common=Runs(counts.values * n_pieces, counts.bounds).sums(),
            rare=pa.ListArray.from_arrays(rare.bounds.astype(np.int32), entries),
        )

    return map_text_chunks(
        count_chunk, f"n_common bigint, rare {_FREQUENCIES_TYPE}", col("text")
    )


def _find_common_pre_tokens(
    texts: DataFrame, pre_tokenizer: PreTokenizer, limit: int, sample_size: int
) -> DataFrame:
    """Return the top ``limit`` pre-tokens by sampled document frequency, which must exceed 1."""
    sample = texts.sample(
        fraction=min(1.0, sample_size / max(texts.count(), 1)), seed=0
    )
    pre_tokens = sample.select(
        _count_known_tokens(pre_tokenizer, None).alias("tally")
    ).select(inline("tally.rare"))
    doc_frequencies = pre_tokens.groupBy("pre_token").count().where("count > 1")
    return doc_frequencies.orderBy(desc("count"), "pre_token").limit(limit)


def _count_subword_tokens(tokenizer_json: Broadcast) -> Column:
    """Count the subword tokens that each ``pre_token`` encodes to."""

    def count_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = Tokenizer.from_str(tokenizer_json.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def count(words: list[str]) -> np.ndarray:
            encoded = tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            return np.bincount(encoded.word_ids, minlength=len(words))

        for batch in batches:
            yield pa.array(
                np.concatenate(
                    [count(chunk.to_pylist()) for chunk in iter_text_chunks(batch)]
                )
            )

    return arrow_udf(count_batches, "bigint")("pre_token")
