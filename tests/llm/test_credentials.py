"""Tests for secret scanning against a Python regex reference. All credentials are fake."""

import hashlib
import random
import re

import pytest

from epimart.llm import queries
from epimart.llm.credentials import DETECTORS, SECRET, find_secrets, redact_secrets
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_rows_kept,
    counted,
    make_documents_df,
    read_table_rows,
)

# Fake credentials for testing; none of them grants access to anything.
ACCESS_ID = "AKIA" + "EXAMPLE0" * 2
RANDOM_KEY = "Made0up/Key1" * 3
HEX_KEY = "0123456789abcdef" * 2

STRONG_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        *(2, 6),
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def expected_strong_spans(text: str | None, whole: bool = False) -> list[tuple]:
    spans = [
        (*match.span(0 if whole else value_group), kind)
        for kind, (pattern, value_group, min_length) in STRONG_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[value_group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[0])


def brute_force_spans(text: str, max_distance: int) -> list[tuple]:
    """Find secret spans by comparing all pairs of matches, treating empty lines as scope delimiters."""
    candidates = [
        (start, end, detector, text[:start].count("\n\n"))
        for detector in DETECTORS
        for match in re.finditer(detector.pattern, text, re.ASCII)
        for start, end in [match.span(detector.value_group)]
        if end - start >= detector.min_length
    ]
    spans = []
    for start, end, detector, scope in candidates:
        is_linked = any(
            (other_detector.role == SECRET) != (detector.role == SECRET)
            and other_scope == scope
            and max(other_start - end, start - other_end) <= max_distance
            for other_start, other_end, other_detector, other_scope in candidates
        )
        if is_linked or detector.is_strong:
            spans.append((start, end, detector.kind, is_linked))
    return sorted(spans, key=lambda span: span[0])


def test_query_matches_regex_reference(spark, large_dir):
    result = {
        row.doc_id: row for row in queries.secret_spans(spark, large_dir).collect()
    }
    rows = read_table_rows(large_dir, "documents", "doc_id", "text")
    assert len(result) == len(rows)
    for doc_id, text in rows:
        spans = expected_strong_spans(text, whole=True)
        formatted_spans = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        counts = [sum(span[2] == kind for span in spans) for kind in STRONG_RULES]
        digest = hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        assert result[doc_id][1:5] == (*counts, digest)
        assert set(formatted_spans) <= set(result[doc_id].spans.split(","))


def test_query_assignment_spans_start_at_keyword(spark, tmp_path):
    cases = {
        f'😀 Token = "{HEX_KEY}"': "assign:2:43,hex:11:43",
        f"{'0' * 23}api_key:{ACCESS_ID}": "hex:0:24,assign:23:51,access:31:51",
        "passwd=short": "",
    }
    make_documents_df(spark, enumerate(cases)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = sorted(queries.secret_spans(spark, str(tmp_path)).collect())
    expected = [
        (hashlib.sha256(spans.encode()).hexdigest(), spans) for spans in cases.values()
    ]
    assert [(row.base_sha256, row.spans) for row in result] == expected


def test_spans_match_brute_force_on_random_text(spark):
    fragments = [
        *(
            ACCESS_ID,
            RANDOM_KEY,
            HEX_KEY,
            "AKIA",
            "token=",
            "TOKEN",
            ": ",
            "'",
            "Api_Key = ",
        ),
        "abc",
        *(
            "user=bob",
            "pwd:",
            "db://ann:pw@host.example",
            "host=",
            "😀",
            "é" * 9,
            "\n\n",
            *" " * 8,
        ),
    ]
    rng = random.Random(3)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(600)]
    result = sorted(
        find_secrets(
            make_documents_df(spark, enumerate(texts)), max_distance=12
        ).collect()
    )
    for (_, spans), text in zip(result, texts, strict=True):
        assert spans == brute_force_spans(text, 12)
        assert [
            span[:3] for span in spans if span.kind in STRONG_RULES
        ] == expected_strong_spans(text)


def test_weak_matches_require_complementary_match_in_same_scope(spark):
    cases = {
        RANDOM_KEY: [],
        "user=bob at https://db.example": [],
        f"{ACCESS_ID}\n{RANDOM_KEY}": ["access", "random_key"],
        f"{ACCESS_ID}\n \n{RANDOM_KEY}": ["access"],
        f"{ACCESS_ID}\n[other]\n{RANDOM_KEY}": ["access"],
        f"{ACCESS_ID}{' ' * 200}{RANDOM_KEY}": ["access", "random_key"],
        f"{ACCESS_ID}{' ' * 201}{RANDOM_KEY}": ["access"],
        "username: bob\npassword: 1234": ["account", "passcode"],
        "postgres://ann:opensesame@db.example:5432/x": ["url_login", "endpoint"],
        f"see https://video.example/{RANDOM_KEY}": [],
        f"see https://video.example/watch?list={RANDOM_KEY}": [],
        "token=token: abcdef": [],
    }
    result = sorted(find_secrets(make_documents_df(spark, enumerate(cases))).collect())
    assert [[span.kind for span in spans] for _, spans in result] == list(
        cases.values()
    )


def test_handles_edge_cases_and_empty_input(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (None, HEX_KEY),
        (1, ACCESS_ID),
        (1, ACCESS_ID),
        (1, f"x {HEX_KEY}"),
    ]
    rows += [
        (2, f"{LONG_TEXT} {ACCESS_ID}"),
        (3, f"{HEX_KEY} " * 3000),
        (4, "a" * 100_000),
    ]
    result = find_secrets(make_documents_df(spark, rows)).collect()
    actual = [(doc_id, *(span[:3] for span in spans)) for doc_id, spans in result]
    assert counted(actual) == counted(
        (doc_id, *expected_strong_spans(text)) for doc_id, text in rows
    )
    assert find_secrets(make_documents_df(spark, [])).collect() == []


@pytest.mark.usefixtures("either_join")
def test_redaction_replaces_each_merged_span_once(spark):
    cases = [
        (
            1,
            f'😀 token = "{HEX_KEY}" é {ACCESS_ID}',
            '😀 token = "[REDACTED]" é [REDACTED]',
        ),
        (1, "user=bob pwd=x.", "user=[REDACTED] pwd=[REDACTED]"),
        *[(None, f"{HEX_KEY}{ACCESS_ID} end", "[REDACTED] end")] * 2,
    ]
    redacted_df = redact_secrets(
        make_documents_df(spark, [*EDGE_CASE_ROWS, *(case[:2] for case in cases)])
    )
    assert_rows_kept(redacted_df, [*EDGE_CASE_ROWS, *(case[::2] for case in cases)])
