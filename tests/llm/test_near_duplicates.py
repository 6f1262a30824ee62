"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

from itertools import combinations

import pytest

from epimart.llm import queries
from epimart.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_groups,
)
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


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_duplicate_groups(rows, threshold_percent: int) -> list[tuple]:
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    group_ids = {doc_id: doc_id for doc_id, _ in rows}
    candidates = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in shingle_sets
        if shingle_set and doc_id is not None
    ]
    for (first_id, first_set), (second_id, second_set) in combinations(candidates, 2):
        intersection_size = len(first_set & second_set)
        if 100 * intersection_size >= threshold_percent * (
            len(first_set) + len(second_set) - intersection_size
        ):
            min_root, max_root = sorted([group_ids[first_id], group_ids[second_id]])
            group_ids = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in group_ids.items()
            }
    return [
        (doc_id, len(shingle_set), group_ids[doc_id], group_ids[doc_id] == doc_id)
        for doc_id, shingle_set in shingle_sets
    ]


def test_query_matches_brute_force(spark, medium_dir):
    expected = brute_force_duplicate_groups(
        read_table_rows(medium_dir, "documents", "doc_id", "text"), 85
    )
    assert counted(queries.near_duplicates(spark, medium_dir).collect()) == counted(
        expected
    )


def test_handles_threshold_boundary_transitive_matches_and_edge_cases(spark):
    boundary_words = generate_text("edge", 104).split()
    chain_words = generate_text("chain", 300).split()
    rows = [
        (1, " ".join(boundary_words)),
        (2, " ".join(boundary_words[:89])),
        (3, " ".join(boundary_words[16:])),
        *(
            (20 - step, " ".join(chain_words[5 * step : 5 * step + 100]))
            for step in range(10)
        ),
        (30, LONG_TEXT.upper() + " and a new end"),
        (31, replace_random_words(generate_text("second text"), 1, 0)),
        *EDGE_CASE_ROWS,
    ]
    result = find_duplicate_groups(
        make_documents_df(spark, rows), SimilarityConfig(0.85)
    ).collect()
    assert counted(result) == counted(brute_force_duplicate_groups(rows, 85))
    group_ids = {row.doc_id: row.component_id for row in result}
    assert [group_ids[doc_id] for doc_id in (2, 3, 20, 1008, 2001)] == [
        1,
        3,
        11,
        30,
        31,
    ]


@pytest.mark.usefixtures("either_join")
def test_finds_all_duplicates_in_skewed_buckets(spark):
    """Use small blocks on copies of varying similarity and pages that share only boilerplate."""
    page = generate_text("page", 150)
    boilerplate = generate_text("boilerplate", 120)
    low_similarity_texts = [replace_random_words(page, 3 + n % 3, n) for n in range(20)]
    texts = [
        *low_similarity_texts,
        *(replace_random_words(page, 1 + n % 2, ("near", n)) for n in range(60)),
        *(replace_random_words(text, 1, text) for text in low_similarity_texts[:10]),
        *(f"{boilerplate} {generate_text(n, 30)}" for n in range(40)),
        f"{boilerplate} {generate_text(7, 30)} more",
        *[page] * 30,
    ]
    rows = list(enumerate(texts))
    result_df = find_duplicate_groups(
        make_documents_df(spark, rows), SimilarityConfig(0.85), block_size=12
    )
    assert counted(result_df.collect()) == counted(
        brute_force_duplicate_groups(rows, 85)
    )


def test_deduplication_keeps_one_row_per_group(spark):
    duplicate_rows = [
        (5, generate_text("twice")),
        (5, generate_text("twice")),
        (3000, replace_random_words(generate_text("twice"), 2, 0)),
    ]
    expected_dropped = [
        (1004, "ONE"),
        (2000, generate_text("twice")),
        (2001, max(text for _, text in EDGE_CASE_ROWS[-2:])),
    ]
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, [*EDGE_CASE_ROWS, *duplicate_rows])
    )
    assert_rows_kept(
        deduplicated_df,
        [
            duplicate_rows[0],
            *(row for row in EDGE_CASE_ROWS if row not in expected_dropped),
        ],
    )


def test_empty_input_returns_no_groups(spark):
    assert find_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(0)
