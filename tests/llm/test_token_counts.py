"""Tests that token counts match encoding each text directly with the tokenizer."""

import json
import os
import random
import sys
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from epimart.llm import queries
from epimart.llm.pre_tokens import PreTokenizer
from epimart.llm.token_counts import count_tokens
from tests.llm.corpus import EDGE_CASE_ROWS, counted, make_documents_df, read_table_rows


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


def expected_token_counts(rows, tokenizer_path: str) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return [
        (
            doc_id,
            len(text.encode()),
            len(tokenizer.encode(text, add_special_tokens=False)),
        )
        for doc_id, text in ((doc_id, text or "") for doc_id, text in rows)
    ]


def test_query_matches_reference_tokenizer(spark, medium_dir, path):
    expected = expected_token_counts(
        read_table_rows(medium_dir, "documents", "doc_id", "text"), path
    )
    result = queries.token_counts(spark, medium_dir).collect()
    assert counted(result) == counted((*row, row[2] > 512) for row in expected)


@pytest.mark.parametrize("max_common", [0, 20, 100_000])
def test_edge_case_counts_are_independent_of_pre_token_join_strategy(
    spark, path, max_common
):
    fragments = [
        *(
            "<|endoftext|>",
            "<|",
            "|>",
            "'s",
            "'LL",
            "'",
            "word",
            "É",
            "12",
            "²",
            "!",
            "漢",
            "😀",
        ),
        *" " * 4,
        *"\n\t\r\x1c\x85\u00a0\u2003\u200b\u0301\U00016ea0\U000323b0",
    ]
    rng = random.Random(5)
    rows = [
        *EDGE_CASE_ROWS,
        *((n, "".join(rng.choices(fragments, k=n % 20))) for n in range(900)),
    ]
    result_df = count_tokens(
        make_documents_df(spark, rows), path, max_common, probed_documents=300
    )
    assert counted(result_df.collect()) == counted(expected_token_counts(rows, path))


def cut(texts: list[str], tokenizer_path: str) -> list[list[str]]:
    pre_tokenizer = PreTokenizer(
        json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
    )
    return pre_tokenizer.cut(pa.array(texts, pa.string())).to_pylist()


def reference_pre_tokenize(texts: list[str], tokenizer_path: str) -> list[list[str]]:
    pre_tokenizer = Tokenizer.from_file(tokenizer_path).pre_tokenizer
    return [
        [text[slice(*span)] for _, span in pre_tokenizer.pre_tokenize_str(text)]
        for text in texts
    ]


def test_pre_tokenization_matches_reference_across_unicode(path):
    code_points = [*range(0x3100), *range(0xE000, sys.maxunicode, 53)]
    texts = [chr(code_point).join("a 1!'\n") for code_point in code_points]
    assert cut(texts, path) == reference_pre_tokenize(texts, path)


def test_pre_tokenization_matches_reference_for_batched_short_texts(path):
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("'slre1! \né", repeat=length)
    ]
    texts += ["I'm sure they'd've said 'twas we'LL, isn't it"]
    assert cut(texts, path) == reference_pre_tokenize(texts, path)


def test_special_tokens_match_only_within_text_boundaries(path):
    special_token = "<|endoftext|>"
    assert cut(
        [
            f"a  {special_token}'s{special_token}{special_token} ",
            "",
            "<|endof",
            "text|>",
        ],
        path,
    ) == [
        ["a", "  ", special_token, "'s", special_token, special_token, " "],
        [],
        ["<|", "endof"],
        ["text", "|>"],
    ]
    assert cut([], path) == []


def test_empty_input_returns_no_counts(spark, path):
    assert count_tokens(make_documents_df(spark, []), path).collect() == []


def test_rejects_tokenizer_that_modifies_text(spark, path):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            make_documents_df(spark, []), str(Path(path).with_name("word_bpe_49k.json"))
        )
