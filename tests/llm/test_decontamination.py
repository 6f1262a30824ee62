"""Tests for decontamination using a Smith-Waterman reference and injected benchmark items."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from epimart.llm import queries
from epimart.llm.alignment import align
from epimart.llm.decontamination import drop_contaminated, find_leaks
from epimart.runtime import create_small_df
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_rows_kept,
    counted,
    make_documents_df,
    replace_random_words,
    generate_text,
    read_table_rows,
)

ITEM = generate_text("item", 40)
LONG_ITEM = generate_text("long item", 300)
ITEMS = [(2, ITEM.upper()), (1, ITEM), (3, LONG_ITEM), (4, None), (5, ""), (6, "a a a")]
ITEMS.append((None, generate_text("item without id", 20)))
SEQUENCES = st.lists(st.integers(0, 3), max_size=14)


def make_benchmark_df(spark, rows=ITEMS):
    return create_small_df(spark, rows, queries.SCHEMAS["benchmark"])


def embed_in_text(passage: str, seed: object = 0) -> str:
    return f"{generate_text((seed, 'before'), 50)} {passage} {generate_text((seed, 'after'), 50)}"


def reference_alignment_score(first: list, second: list) -> int:
    scores = np.zeros((len(first) + 1, len(second) + 1), int)
    for i, a in enumerate(first):
        for j, b in enumerate(second):
            diagonal = scores[i, j] + (2 if a == b else -1)
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] - 1, scores[i + 1, j] - 1
            )
    return scores.max()


@settings(deadline=None)
@given(SEQUENCES, SEQUENCES)
def test_alignment_matches_reference_score(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


def test_query_flags_exactly_the_documents_containing_benchmark_items(
    spark, medium_dir
):
    def normalize_text(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize_text(text)
        for (text,) in read_table_rows(medium_dir, "benchmark", "text")
    ]
    rows = read_table_rows(medium_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, any(map(normalize_text(text).__contains__, items)))
        for doc_id, text in rows
    ]
    result = queries.benchmark_leaks(spark, medium_dir).collect()
    assert counted(row[:2] for row in result) == counted(expected)
    assert any(row.contaminated for row in result)


def test_detects_edited_copies_and_ignores_incidental_overlap(spark):
    words = ITEM.split()
    contaminated_texts = [
        embed_in_text(ITEM),
        embed_in_text(replace_random_words(ITEM, 10, 1)),
        embed_in_text(" ".join(word for n, word in enumerate(words) if n % 6)),
        embed_in_text(
            " ".join(
                f"{word} well" if n % 5 == 0 else word for n, word in enumerate(words)
            )
        ),
        embed_in_text("—".join(words).title()),
        embed_in_text(" ".join(LONG_ITEM.split()[100:115])),
        f"{LONG_TEXT} {ITEM}",
        f"{replace_random_words(ITEM, 6, 2)} {generate_text('between', 900)} {ITEM} {ITEMS[-1][1]}",
    ]
    clean_texts = [
        embed_in_text(" ".join(words[:6])),
        embed_in_text(" ".join(reversed(words))),
        embed_in_text("a a a"),
    ]
    documents_df = make_documents_df(spark, enumerate(contaminated_texts + clean_texts))
    result = sorted(find_leaks(documents_df, make_benchmark_df(spark)).collect())
    assert [row.contaminated for row in result] == [True] * len(contaminated_texts) + [
        False
    ] * len(clean_texts)
    assert result[0] == (0, True, 1, 1, 1.0, 50, 90)
    assert 0.5 < result[1].similarity < 0.8
    assert result[6][-2:] == (150_000, 150_040)
    assert result[7].n_items == 2
    assert result[-1][1:] == (False, 0, None, 0.0, None, None)


@pytest.mark.usefixtures("either_join")
def test_drops_documents_with_frequent_item_and_preserves_edge_case_rows(spark):
    contaminated_rows = [(n, embed_in_text(ITEM, n)) for n in range(200)] + [
        (None, ITEM),
        *[(2001, ITEM)] * 2,
    ]
    clean_df = drop_contaminated(
        make_documents_df(spark, [*EDGE_CASE_ROWS, *contaminated_rows]),
        make_benchmark_df(spark),
    )
    assert_rows_kept(clean_df, EDGE_CASE_ROWS)


def test_handles_empty_tables(spark):
    assert (
        find_leaks(make_documents_df(spark, []), make_benchmark_df(spark)).collect()
        == []
    )
    result = find_leaks(
        make_documents_df(spark, EDGE_CASE_ROWS), make_benchmark_df(spark, [])
    ).collect()
    assert counted(row[:2] for row in result) == counted(
        (row[0], False) for row in EDGE_CASE_ROWS
    )
