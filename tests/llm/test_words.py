"""Tests for word tokenization and hashing against a regex reference implementation."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from epimart.llm.words import WORD_CHARACTER, Words, iter_text_chunks
from tests.llm.corpus import words_of

TEXTS = st.lists(
    st.none() | st.text("abé😀\x00 \n\x0b\x1c\u00a0", max_size=40), min_size=1
)


def first_occurrence_indices(values) -> list[int]:
    values = list(values)
    return [values.index(value) for value in values]


@settings(deadline=None)
@given(TEXTS)
def test_ids_and_hashes_match_iff_words_are_equal(texts):
    words = Words(pa.array(["before", *texts], pa.string()).slice(1))
    expected = [words_of(text) for text in texts]
    assert words.count_bytes(WORD_CHARACTER).tolist() == [
        len("".join(tokens)) for tokens in expected
    ]
    for encoded in (words.ids(), words.hashes()):
        assert encoded.sizes().tolist() == list(map(len, expected))
        assert first_occurrence_indices(encoded.values) == first_occurrence_indices(
            sum(expected, [])
        )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_ngrams_do_not_cross_text_boundaries(texts, n):
    ngrams = Words(pa.array(texts, pa.string())).hashes().ngrams(n, short_whole=True)
    expected = [
        tokens[start : start + n]
        for tokens in map(words_of, texts)
        for start in range(max(len(tokens) - n + 1, bool(tokens)))
    ]
    assert first_occurrence_indices(ngrams.values) == first_occurrence_indices(expected)


def test_normalized_words_ignore_case_and_punctuation():
    texts = pa.array(["“Éclair”—NO.1,\u00a0漢字", "éclair no 1 漢 字"])
    first, second = Words.normalized(texts).hashes().split()
    assert len(first) == 5
    assert first.tolist() == second.tolist()


def test_chunking_does_not_split_individual_texts():
    texts = pa.array(["x" * 2_000_000, None, *["y" * 300] * 5000])
    chunks = list(iter_text_chunks(texts))
    assert len(chunks) > 3
    assert pa.concat_arrays(chunks) == texts
