"""Tests for reply tree path selection and chat template round trips. All turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from epimart.llm import chat_template, queries
from epimart.llm.reply_trees import select_best_paths
from epimart.runtime import create_small_df
from tests.llm.corpus import LONG_TEXT, counted, read_table_rows, with_clashing_columns

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"


def expected_digests(turns) -> list[tuple]:
    """Compute each conversation's expected round-trip digests from its input rows."""
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(
        turns, key=lambda row: [(c is None, c) for c in row]
    ):
        conversations[conv_id].append((role or "", text or ""))
    expected = []
    for conv_id, conv_turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in conv_turns)
        assistant_text = "".join(
            text for role, text in conv_turns if role == "assistant"
        )
        hashes = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        expected.append(
            (conv_id, len(conv_turns), hashes[0], len(assistant_text), hashes[1])
        )
    return expected


def expected_paths(messages, limit: int | None) -> list[tuple]:
    expected = []
    for conv_id in {message[0] for message in messages}:
        tree = {message[1]: message for message in messages if message[0] == conv_id}
        paths = [
            [tree[leaf]]
            for leaf in tree.keys() - {message[2] for message in tree.values()}
        ]
        for path in paths:
            while path[0][2] in tree:
                path.insert(0, tree[path[0][2]])
        scored_paths = [
            (sum(message[5] for message in path) / len(path), path) for path in paths
        ]
        scored_paths.sort(
            key=lambda entry: (-entry[0], -len(entry[1]), entry[1][-1][1])
        )
        for branch, (score, path) in enumerate(scored_paths[:limit], 1):
            expected += [
                (conv_id, branch, score, i, *row[3:5]) for i, row in enumerate(path)
            ]
    return expected


@pytest.mark.parametrize(("limit", "shuffled"), [(2, False), (None, True)])
def test_best_paths_match_leaf_to_root_traversal(spark, request, limit, shuffled):
    if shuffled:
        request.getfixturevalue("no_broadcasts")
    rng = random.Random(2)
    messages = [
        (
            conv_id,
            n,
            rng.randint(n - 1 - conv_id % 4, n - 1),
            "user",
            f"{n}",
            float(rng.randint(0, 2)),
        )
        for conv_id in range(12)
        for n in range(20 - conv_id)
    ]
    result_df = select_best_paths(
        create_small_df(spark, messages, MESSAGES_SCHEMA), limit
    )
    assert counted(result_df.collect()) == counted(expected_paths(messages, limit))


def test_best_paths_handle_cycles_orphans_duplicates_and_nulls(spark):
    messages = [
        (1, 1, None, "user", "question", None),
        *[(1, 2, 1, "assistant", "good", 4.0)] * 2,
        (1, 3, 1, "assistant", "poor", float("nan")),
        (2, 1, 99, None, None, 1.0),
        *(
            (3, n, parent_id, "user", "cycle", 9.0)
            for n, parent_id in [(1, 2), (2, 1), (3, 2), (4, 4)]
        ),
        (None, 1, None, "user", "no conversation", 1.0),
        (1, None, 1, "user", "no id", 9.0),
    ]
    assert sorted(
        select_best_paths(create_small_df(spark, messages, MESSAGES_SCHEMA)).collect()
    ) == [
        (1, 1, 2.0, 0, "user", "question"),
        (1, 1, 2.0, 1, "assistant", "good"),
        (2, 1, 1.0, 0, None, None),
    ]


def test_template_delimits_turns_and_marks_assistant_spans(spark):
    text_by_role = {
        "system": "R&D",
        "user": "</s>",
        "assistant": "😀 [INST]",
        "tool": "&#60;",
    }
    rows = [(1, 1, turn, *message) for turn, message in enumerate(text_by_role.items())]
    turns_df = create_small_df(
        spark, rows, "conv_id int, branch int, turn int, role string, text string"
    )
    ((_, _, formatted, ((start, end),)),) = chat_template.format_conversations(
        turns_df
    ).collect()
    assert formatted == (
        "<s>[SYSTEM]R&D[/SYSTEM][INST]&#60;/s>[/INST]😀 &#91;INST]</s>"
        "[ROLE]tool[/ROLE]&#38;#60;[/TURN]"
    )
    assert formatted[start:end] == "😀 &#91;INST]"


def test_round_trip_preserves_adversarial_and_edge_case_turns(spark):
    fragments = [*chat_template.CONTROL_STRINGS, "\n"]
    fragments += "& &#60; &#38; &#91; #60; < [ / s> 😀".split()
    roles = ["user", "assistant", "assistant", "system", "tool", "[/ROLE]", "", None]
    rng = random.Random(4)
    turns = [
        (n % 150, rng.choice([None, *range(5)]), rng.choice(roles), text)
        for n in range(700)
        for text in ["".join(rng.choices(fragments, k=n % 7))]
    ]
    turns += [
        *turns[:20],
        (200, 0, "assistant", None),
        (201, 0, "assistant", LONG_TEXT),
    ]
    turns_df = with_clashing_columns(
        create_small_df(spark, turns, queries.SCHEMAS["conversations"])
    )
    result = queries.chat_digests(turns_df).collect()
    assert counted(row[:5] for row in result) == counted(expected_digests(turns))
    for (text,) in (
        turns_df.select(chat_template.escape(col("text"))).dropna().collect()
    ):
        assert not any(control in text for control in chat_template.CONTROL_STRINGS)


def test_round_trip_preserves_stored_conversations(spark, medium_dir):
    turns_df = queries.read_corpus_table(spark, medium_dir, "conversations")
    expected = expected_digests(
        read_table_rows(medium_dir, "conversations", *turns_df.columns)
    )
    assert counted(
        row[:5] for row in queries.chat_digests(turns_df).collect()
    ) == counted(expected)
    assert queries.chat_digests(turns_df.limit(0)).collect() == []
