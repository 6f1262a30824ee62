"""Tests for source mixing against iterative target reallocation and systematic sampling bounds."""

import math
from collections import defaultdict

import pytest

from epimart.llm import queries
from epimart.llm.mixing import MixConfig, mix_sources, plan_mix
from epimart.runtime import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    counted,
    read_table_rows,
    with_clashing_columns,
    words_of,
)

SOURCES = ["a", "B", "é", "\uffff", "😀", "", None]
ROWS = [
    (n, "w " * (1 + n * 37 % 90), "hot" if n % 2 else SOURCES[n % 7])
    for n in range(600)
]


def make_corpus_df(spark, rows):
    documents_df = create_small_df(
        spark, rows, "doc_id long, text string, source string"
    )
    return with_clashing_columns(documents_df)


def expected_source_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }
    capped_targets = {}
    while True:
        uncapped_sources = [
            source for source in sorted_sources if source not in capped_targets
        ]
        scale = (1.5 * sum(sizes.values()) - sum(capped_targets.values())) / sum(
            map(weights.get, uncapped_sources)
        )
        newly_capped = {
            s: 2 * sizes[s]
            for s in uncapped_sources
            if scale * weights[s] > 2 * sizes[s]
        }
        if not newly_capped:
            return capped_targets | {
                source: scale * weights[source] for source in uncapped_sources
            }
        capped_targets |= newly_capped


def assert_mix_matches_targets(plan, rows) -> None:
    expected = [(doc_id, len(words_of(text)), source) for doc_id, text, source in rows]
    assert counted((row.doc_id, row.size, row.source) for row in plan) == counted(
        expected
    )
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in expected_source_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )
        epochs = target / max(sizes[source], 1)
        for row in source_rows:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(target),
            )
            assert row.taken in (
                row.size * math.floor(epochs),
                row.size * math.ceil(epochs),
            )


def test_query_meets_source_targets_within_tolerance(spark, large_dir):
    rows = read_table_rows(large_dir, "documents", "doc_id", "text", "source")
    assert_mix_matches_targets(queries.source_mix(spark, large_dir).collect(), rows)


def test_plan_is_independent_of_partitioning_and_row_order(spark, configure, request):
    plan = plan_mix(make_corpus_df(spark, ROWS), queries.MIX_CONFIG).collect()
    assert_mix_matches_targets(plan, ROWS)
    request.getfixturevalue("no_broadcasts")
    configure("spark.sql.shuffle.partitions", "23")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert counted(
        plan_mix(make_corpus_df(spark, ROWS[::-1]), queries.MIX_CONFIG).collect()
    ) == counted(plan)


def test_output_matches_plan_for_edge_case_rows(spark):
    rows = (
        [(*row, SOURCES[(row[0] or 0) % 7]) for row in EDGE_CASE_ROWS]
        + [(1, None, "wordless")]
        + ROWS
    )
    documents_df = make_corpus_df(spark, rows)
    plan = plan_mix(documents_df, queries.MIX_CONFIG).collect()
    assert_mix_matches_targets(plan, rows)
    mixed_df = mix_sources(documents_df, queries.MIX_CONFIG)
    assert mixed_df.columns == [*documents_df.columns, "copy_no"]
    actual = [
        (row.doc_id, len(words_of(row.text)), row.copy_no) for row in mixed_df.collect()
    ]
    expected = [
        (row.doc_id, row.size, n + 1) for row in plan for n in range(row.copies)
    ]
    assert counted(actual) == counted(expected)


def test_mix_respects_named_weights_and_seed(spark):
    rows = [(n, "ten words " * 5, ["a", None, "unnamed"][n % 3]) for n in range(300)]
    samples = []
    for seed in (1, 2):
        config = MixConfig({"a": 3, None: 1, "absent": 9}, volume=0.2, seed=seed)
        samples.append(mix_sources(make_corpus_df(spark, rows), config).collect())
        assert counted([row.source] for row in samples[-1]) == {("a",): 45, (None,): 15}
    assert counted(samples[0]) != counted(samples[1])


def test_mix_caps_every_source_at_max_epochs(spark):
    plan = plan_mix(
        make_corpus_df(spark, ROWS), MixConfig([1, 5], volume=10, max_epochs=3)
    ).collect()
    assert {(row.copies, row.target / row.source_size) for row in plan} == {(3, 3)}


def test_empty_input_returns_empty_plan(spark):
    assert plan_mix(make_corpus_df(spark, []), queries.MIX_CONFIG).collect() == []


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="negative"):
        MixConfig({"a": -1})
