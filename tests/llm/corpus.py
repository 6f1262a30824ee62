"""Small test corpora. All text is synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from epimart.runtime import create_small_df

# Column names that the operators use internally, plus two that need quoting.
CLASHING_NAMES = (
    *(
        "score",
        "kept",
        "row",
        "document",
        "origin",
        "size",
        "spans",
        "gaps",
        "group",
        "copies",
    ),
    *(
        "count",
        "place",
        "item_id",
        "n_words",
        "digest",
        "payload",
        "_slice",
        "a.b",
        "c d",
    ),
)


def generate_text(seed: object, n_words: int = 120) -> str:
    """Generate sentences of random pseudowords, with negligible overlap between seeds."""
    rng = random.Random(str(seed))
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
    ]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def replace_random_words(text: str, n_edits: int, seed: object) -> str:
    """Replace ``n_edits`` randomly chosen words with new tokens."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.getrandbits(40)}"
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


LONG_TEXT = generate_text("long", 150_000)
EDGE_CASE_TEXTS = (
    *(
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "ONE",
        "Ünï ünï\u00a0x\u2028y \x00 😀😀 e\u0301",
    ),
    *("a a a a a a a a", "x" * 70_000, LONG_TEXT),
)
# Covers null ids, duplicate rows, and one id with two different texts.
EDGE_CASE_ROWS = (
    *enumerate(EDGE_CASE_TEXTS, 1000),
    *[(None, generate_text("no id"))] * 2,
    (None, None),
    *[(2000, generate_text("twice"))] * 2,
    (2001, generate_text("first text")),
    (2001, generate_text("second text")),
)


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra columns that clash with internal column names."""
    return with_clashing_columns(
        create_small_df(spark, rows, "doc_id bigint, text string")
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CLASHING_NAMES})


def assert_rows_kept(result: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that a filter returned exactly these ids and texts, with extra columns unchanged."""
    assert result.columns == ["doc_id", "text", *CLASHING_NAMES]
    assert counted(result.collect()) == counted(
        (*row, *CLASHING_NAMES) for row in expected
    )


def counted(rows: Iterable[Sequence]) -> Counter:
    return Counter(map(tuple, rows))


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    column_values = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pydict()
    return list(zip(*column_values.values(), strict=True))
