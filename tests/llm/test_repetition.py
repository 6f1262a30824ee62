"""Tests for repetition rules against brute-force reference implementations."""

from collections import Counter
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from epimart.llm import queries
from epimart.llm.repetition import check_repetition
from epimart.llm.suffix_array import longest_repeats
from epimart.llm.words import Runs, sizes_to_offsets
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    counted,
    make_documents_df,
    generate_text,
    read_table_rows,
    words_of,
)


def expected_base_metrics(doc_id: int | None, text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        *(
            doc_id,
            len(words),
            sum(map(len, words)),
            sum(map((text or "").count, "#*$%&|<>")),
        ),
        *(len(lines) - len(set(lines)), len(repeated_positions)),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=30), min_size=1, max_size=5))
def test_longest_repeats_match_pairwise_suffix_comparison(sequences):
    runs = Runs(
        np.array(sum(sequences, []), np.int64),
        sizes_to_offsets(list(map(len, sequences))),
    )
    expected = [
        max(
            (len(commonprefix([seq[i:], seq[j:]])) for j in range(len(seq)) if j != i),
            default=0,
        )
        for seq in sequences
        for i in range(len(seq))
    ]
    assert longest_repeats(runs).values.tolist() == expected


def test_query_matches_brute_force_and_keeps_high_quality_documents(spark, medium_dir):
    result = queries.repetition_rules(spark, medium_dir).collect()
    rows = read_table_rows(medium_dir, "documents", "doc_id", "text")
    assert counted(row[:7] for row in result) == counted(
        expected_base_metrics(*row) for row in rows
    )
    quality_by_id = dict(read_table_rows(medium_dir, "labels", "doc_id", "quality"))
    kept_flags = [
        row.kept
        for row in result
        if quality_by_id.get(row.doc_id) and not row.base_failed
    ]
    assert np.mean(kept_flags) > 0.97
    assert not any(row.kept and row.base_failed for row in result)


def test_handles_edge_cases_and_empty_input(spark):
    rows = [*EDGE_CASE_ROWS, (1, "a b\n \n \na b\na b\r\n#*$%&|<>!\na b")]
    result = check_repetition(make_documents_df(spark, rows)).collect()
    assert counted(row[:7] for row in result) == counted(
        expected_base_metrics(*row) for row in rows
    )
    assert check_repetition(make_documents_df(spark, [])).collect() == []


def test_rejects_long_or_high_coverage_repeats(spark):
    def make_repeated_text(n_repeated: int, n_between: int) -> str:
        return " ".join(
            [
                generate_text(1, n_repeated),
                generate_text(2, n_between),
                generate_text(1, n_repeated),
            ]
        )

    rows = enumerate(
        [
            make_repeated_text(10, 80),
            make_repeated_text(22, 56),
            make_repeated_text(151, 2000),
            make_repeated_text(7, 86),
        ]
    )
    within_limits, high_coverage, long_repeat, short_repeat = sorted(
        check_repetition(make_documents_df(spark, rows)).collect()
    )
    assert (within_limits.kept, within_limits.repeated_spans) == (
        True,
        [(0, 10), (90, 100)],
    )
    assert (high_coverage.kept, high_coverage.covered_fraction) == (False, 0.44)
    assert (long_repeat.kept, long_repeat.longest_repeat) == (False, 151)
    assert (
        short_repeat.kept,
        short_repeat.repeated_spans,
        short_repeat.n_repeat_words,
    ) == (True, [], 14)
    assert not high_coverage.base_failed and not long_repeat.base_failed
