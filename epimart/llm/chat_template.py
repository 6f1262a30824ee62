"""Format conversations as training text with a loss mask, and parse them back into turns.

    <s>[SYSTEM]rules[/SYSTEM][INST]question[/INST]answer</s>[ROLE]tool[/ROLE]output[/TURN]

Control strings in message text are escaped to prevent turn injection: the first character is
replaced with a numeric character reference, so ``</s>`` becomes ``&#60;/s>``. An ampersand is
escaped only where it would be parsed as such a reference, so nearly all ordinary text is unchanged.
"""

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    col,
    collect_list,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    when,
)

from epimart.llm.frames import sanitize_text

BOS_TOKEN = "<s>"
# Opening and closing delimiters for each role.
ROLE_DELIMITERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("", "</s>"),
}
# For any other role, the first two delimiters wrap the role name and the third ends the turn.
FALLBACK_DELIMITERS = "[ROLE]", "[/ROLE]", "[/TURN]"
TRAINED_ROLE = "assistant"

CONTROL_STRINGS = (
    BOS_TOKEN,
    *(
        delimiter
        for pair in ROLE_DELIMITERS.values()
        for delimiter in pair
        if delimiter
    ),
    *FALLBACK_DELIMITERS,
)
_CHARACTER_REFERENCES = {character: f"&#{ord(character)};" for character in "<[&"}


def escape(text: Column) -> Column:
    """Escape all control strings in the text. ``unescape`` restores the original exactly."""
    # Handle the ampersand's reference first to avoid double-escaping.
    for reserved in (*reversed(_CHARACTER_REFERENCES.values()), *CONTROL_STRINGS):
        text = replace(
            text, lit(reserved), lit(_CHARACTER_REFERENCES[reserved[0]] + reserved[1:])
        )
    return text


def unescape(text: Column) -> Column:
    """Reverse ``escape`` to restore the original text."""
    for character, reference in _CHARACTER_REFERENCES.items():
        text = replace(text, lit(reference), lit(character))
    return text


def format_conversations(turns: DataFrame) -> DataFrame:
    """Return one row per ``conv_id`` and ``branch``, with ``formatted`` text and ``loss_spans``.

    ``turns`` must also have ``turn``, ``role`` and ``text``, as returned by ``select_best_paths``.
    Each span covers one assistant message, as zero-based, end-exclusive code point offsets. A null
    role or text is treated as empty. Rows with duplicate turn numbers are all kept, ordered by
    their formatted text.
    """
    role = sanitize_text("role")
    body = escape(sanitize_text())
    opening = concat(
        lit(FALLBACK_DELIMITERS[0]), escape(role), lit(FALLBACK_DELIMITERS[1])
    )
    closing = lit(FALLBACK_DELIMITERS[2])
    for name, (prefix, suffix) in ROLE_DELIMITERS.items():
        opening = when(role == name, prefix).otherwise(opening)
        closing = when(role == name, suffix).otherwise(closing)
    formatted_turns = turns.select(
        *("conv_id", "branch", "turn"),
        (role == TRAINED_ROLE).alias("is_trained"),
        concat(opening, body, closing).alias("piece"),
        length(opening).alias("n_opening"),
        length(closing).alias("n_closing"),
    )

    turn_window = Window.partitionBy("conv_id", "branch").orderBy("turn", "piece")
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    end = len(BOS_TOKEN) + F.sum(length("piece")).over(cumulative_window)
    span = struct(
        (col("end") - length("piece") + col("n_opening")).cast("int").alias("start"),
        (col("end") - col("n_closing")).cast("int").alias("end"),
    )
    turn_texts = sort_array(collect_list(struct("end", "piece"))).piece
    return (
        formatted_turns.withColumn("end", end)
        .groupBy("conv_id", "branch")
        .agg(
            concat(lit(BOS_TOKEN), array_join(turn_texts, "")).alias("formatted"),
            sort_array(collect_list(when(col("is_trained"), span))).alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of turns, each with ``role`` and ``text``."""
    opening_pattern = "|".join(
        re.escape(prefix) for prefix, _ in ROLE_DELIMITERS.values() if prefix
    )
    closing_pattern = "|".join(
        re.escape(delimiters[-1])
        for delimiters in (*ROLE_DELIMITERS.values(), FALLBACK_DELIMITERS)
    )
    fallback_pattern = (
        f"{re.escape(FALLBACK_DELIMITERS[0])}(.*?){re.escape(FALLBACK_DELIMITERS[1])}"
    )
    pattern = lit(
        f"(?s)(?:{fallback_pattern}|{opening_pattern})?(.*?)({closing_pattern})"
    )
    without_bos = substr(formatted, lit(len(BOS_TOKEN) + 1))
    groups = enumerate(("named", "body", "closing"), 1)
    fields = [
        regexp_extract_all(without_bos, pattern, index).alias(name)
        for index, name in groups
    ]

    def parse_turn(turn: Column) -> Column:
        role = reduce(
            lambda acc, name: when(
                turn.closing == ROLE_DELIMITERS[name][1], name
            ).otherwise(acc),
            ROLE_DELIMITERS,
            unescape(turn.named),
        )
        return struct(role.alias("role"), unescape(turn.body).alias("text"))

    return transform(arrays_zip(*fields), parse_turn)


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract the unescaped text of each loss mask span."""
    return transform(
        loss_spans,
        lambda span: unescape(
            substring(formatted, span.start + 1, span.end - span.start)
        ),
    )
