"""Integration tests for the corpus pipeline stages."""

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from epimart.llm.frames import materialize
from epimart.llm.queries import SCHEMAS, read_corpus_table
from epimart.runtime import create_small_df
from tests.llm.corpus import (
    CLASHING_NAMES,
    EDGE_CASE_ROWS,
    replace_random_words,
    generate_text,
    with_clashing_columns,
)

# Fake credential for testing.
SECRET = "password=opensesame"


@pytest.fixture
def folder(spark, tmp_path) -> str:
    """Write 300 clean documents plus cases for each filtering stage, and return the directory."""
    benchmark_item = generate_text("item", 30)
    texts = {n: generate_text(n, 80 + n) for n in range(300)}
    texts |= {400 + n: generate_text(n).upper().replace(" ", "!! ") for n in range(40)}
    texts |= {500: texts[7], 501: replace_random_words(texts[200], 2, 0)}
    texts |= {
        600: f"{generate_text('leak')} {benchmark_item}",
        700: f"{generate_text('secret', 200)} {SECRET}",
    }
    tables = {
        "documents": [
            (n, text, "xx", f"source{n % 3}", len(text)) for n, text in texts.items()
        ],
        "labels": [(n, 1, 0) for n in range(0, 300, 2)],
        "benchmark": [(0, benchmark_item)],
    }
    for name, rows in tables.items():
        create_small_df(spark, rows, SCHEMAS[name]).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    return str(tmp_path)


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, folder):
    documents_df = read_corpus_table(spark, folder, "documents")
    input_dtypes = documents_df.dtypes
    remaining_ids = {row.doc_id for row in documents_df.collect()}
    removed_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        documents_df = materialize(stage(spark, documents_df, folder), name)
        assert documents_df.dtypes == input_dtypes
        rows_by_id = {row.doc_id: row for row in documents_df.collect()}
        removed_by_stage.append(remaining_ids - rows_by_id.keys())
        remaining_ids = set(rows_by_id)
    assert removed_by_stage == [set(range(400, 440)), {500, 501}, {600}, set()]
    assert rows_by_id[700].text.endswith(" password=[REDACTED]")
    assert all(row.n_chars == len(row.text) for row in rows_by_id.values())

    mixed_rows = corpus_pipeline.run(spark, folder).collect()
    assert all(row[:-1] == rows_by_id[row.doc_id] for row in mixed_rows)
    assert len(mixed_rows) == pytest.approx(1.5 * len(rows_by_id), rel=0.03)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, ()], ids=["odd", "empty"])
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_cases_and_empty_input(spark, small_dir, name, rows):
    documents_df = create_small_df(
        spark, [(*row, None, None, None) for row in rows], SCHEMAS["documents"]
    )
    documents_df = with_clashing_columns(documents_df)
    result_df = dict(corpus_pipeline.STAGES)[name](spark, documents_df, small_dir).drop(
        col("copy_no")
    )
    assert result_df.dtypes == documents_df.dtypes
    output_rows = result_df.collect()
    assert bool(output_rows) == bool(rows)
    assert all(row[:2] in rows and row[5:] == CLASHING_NAMES for row in output_rows)
