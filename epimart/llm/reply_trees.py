"""Extract conversations as root-to-leaf paths through reply trees.

Paths are traversed by pointer doubling. Each self-join doubles the distance to a message's known
ancestor, so a depth of d takes about log2(d) joins, and no intermediate row holds a full path or text.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    inline,
    lit,
    nanvl,
    nullif,
    struct,
)

from epimart.llm.frames import Lookup, materialize

_MESSAGE_KEYS = ["conv_id", "message_id"]


def as_reply_chains(turns: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into linear reply chains.

    Every row with a non-null ``conv_id`` becomes a message, including duplicates. Messages are
    ordered by turn, role and text, with nulls last.
    """
    sort_keys = [asc_nulls_last(name) for name in ("turn", "role", "text")]
    row_number = F.row_number().over(Window.partitionBy("conv_id").orderBy(*sort_keys))
    turns = turns.dropna(subset="conv_id")
    messages = turns.select("conv_id", row_number.alias("message_id"), "role", "text")
    parent_id = nullif(col("message_id") - 1, lit(0))
    return messages.withColumns({"parent_id": parent_id, "score": lit(0.0)})


def select_best_paths(messages: DataFrame, max_paths: int | None = 1) -> DataFrame:
    """Return the turns of each conversation's top ``max_paths`` root-to-leaf paths, or all if None.

    ``messages`` has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.
    The result has ``conv_id``, ``branch``, ``branch_score``, ``turn``, ``role`` and ``text``. Turns
    are numbered from 0. Branches are ranked from 1 by descending mean score, descending length and
    ascending leaf id.

    A message with a null or missing parent is a root, and null or NaN scores count as 0. Messages
    with a null key, and those in or descended from a reply cycle, are excluded. Rows with the same
    key are deduplicated by keeping the maximum by parent, score, role and text.
    """
    score = nanvl(coalesce(col("score").cast("double"), lit(0.0)), lit(0.0))
    content = F.max(struct("parent_id", score.alias("score"), "role", "text")).alias(
        "content"
    )
    deduplicated = (
        messages.dropna(subset=_MESSAGE_KEYS).groupBy(_MESSAGE_KEYS).agg(content)
    )
    nodes = materialize(deduplicated.select(*_MESSAGE_KEYS, "content.*"), "messages")

    path_scores, jump_tables = _compute_path_scores(nodes)
    parents = nodes.select("conv_id", col("parent_id").alias("message_id")).distinct()
    leaves = path_scores.join(parents, _MESSAGE_KEYS, "left_anti").withColumn(
        "branch_score", col("total") / col("length")
    )
    sort_keys = desc("branch_score"), desc("length"), "message_id"
    ranked = leaves.select(
        *_MESSAGE_KEYS,
        F.row_number()
        .over(Window.partitionBy("conv_id").orderBy(*sort_keys))
        .alias("branch"),
        "branch_score",
        (col("length") - 1).alias("turn"),
    )
    if max_paths is not None:
        ranked = ranked.where(col("branch") <= max_paths)
    turns = _expand_paths(ranked, jump_tables).join(nodes, _MESSAGE_KEYS)
    return turns.select("conv_id", "branch", "branch_score", "turn", "role", "text")


def _compute_path_scores(nodes: DataFrame) -> tuple[DataFrame, list[Lookup]]:
    """Compute the path ``length`` and ``total`` score for each message reachable from a root.

    Also returns the jump tables, where ``above`` is each message's ancestor 1, 2, 4, ... levels up.
    """
    paths = nodes.select(
        *_MESSAGE_KEYS,
        col("parent_id").cast(nodes.schema["message_id"].dataType).alias("above"),
        lit(1).cast("bigint").alias("length"),
        col("score").alias("total"),
    )
    jump_tables: list[Lookup] = []
    while True:
        ancestors = Lookup(paths, _MESSAGE_KEYS, n_left=count("above"))
        n_unresolved = ancestors.totals["n_left"]
        # Each iteration resolves at least one message to its root, until only cycles remain.
        if not n_unresolved or (
            jump_tables and n_unresolved == jump_tables[-1].totals["n_left"]
        ):
            return ancestors.rows.where("above IS NULL").drop("above"), jump_tables
        jump_tables.append(ancestors)
        unresolved = ancestors.rows.where("above IS NOT NULL")
        extended = ancestors.join(
            unresolved.toDF("conv_id", "own_id", "message_id", "n", "sum"), "left"
        )
        paths = ancestors.rows.where("above IS NULL").union(
            extended.selectExpr(
                "conv_id",
                "own_id",
                "above",
                "n + coalesce(length, 0)",
                "sum + coalesce(total, 0)",
            )
        )


def _expand_paths(leaves: DataFrame, jump_tables: Sequence[Lookup]) -> DataFrame:
    """Expand each leaf into one row per message on its path, longest jumps first to keep joins small."""
    paths = leaves
    for level, table in reversed(list(enumerate(jump_tables))):
        current = struct("message_id", "turn")
        ancestor_turn = col("turn") - 2**level
        ancestor = struct(col("above").alias("message_id"), ancestor_turn.alias("turn"))
        path_nodes = F.filter(array(current, ancestor), lambda node: node.turn >= 0)
        paths = paths.join(
            table.rows.select(*_MESSAGE_KEYS, "above").dropna(), _MESSAGE_KEYS, "left"
        ).select("conv_id", "branch", "branch_score", inline(path_nodes))
    return paths
