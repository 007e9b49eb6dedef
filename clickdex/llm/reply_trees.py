"""Select the best root-to-leaf paths in reply trees, using self-joins for pointer doubling.

A message has a ``conv_id``, a ``message_id`` within that conversation, the ``parent_id`` it replies to, a ``role``,
a ``text`` and a ``score``. A tree of depth d takes about log2(d) iterations, which shuffle only ids.
No step collects a large tree, or all replies to one message, in a single task, so trees can have any size and shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickdex.functions.clock import floor_div
from clickdex.operators.joins import join_null_safe, skew_aware_lookup
from clickdex.operators.ranking import top_per_group
from clickdex.sources.scratch import materialize, release

# Maximum number of conversation ids to broadcast. Affects only how rows are partitioned, not the results.
BROADCAST_IDS = 1 << 18

_MESSAGE_KEY = ["conv_id", "message_id"]
_ANCESTOR_KEY = ["conv_id", "above"]
_IDS_PER_TASK = 1_000_000


def turns_to_reply_trees(
    turns: DataFrame, slice_turns: int = 4096, broadcast_ids: int = BROADCAST_IDS
) -> DataFrame:
    """Convert linear conversations (``conv_id``, ``turn``, ``role``, ``text``) to single-branch reply trees.

    Every row becomes a message, including duplicates. Null turns sort first, and ties are broken by role and text.
    Ids are consecutive from a conversation's minimum turn, or from 0 if that is null or negative. Conversations
    without gaps or duplicates therefore reuse their turns as ids, which avoids shuffling their text. Irregular
    conversations are renumbered in slices of ``slice_turns``. If there are more than ``broadcast_ids`` of them,
    all conversations are renumbered.
    """
    turns = turns.select("conv_id", F.col("turn").cast("long"), "role", "text")
    irregular_ids = materialize(
        _find_irregular_conversations(turns).coalesce(_estimate_write_tasks(turns))
    )
    if irregular_ids.count() > broadcast_ids:
        messages = materialize(
            _assign_message_ids(turns, slice_turns), compression="zstd"
        )
    else:
        irregular_turns, regular_turns = _split_by_conversations(turns, irregular_ids)
        messages = materialize(
            _assign_message_ids(irregular_turns, slice_turns), compression="zstd"
        ).union(regular_turns)
    return messages.withColumns(
        {"parent_id": F.nullif(F.col("message_id") - 1, F.lit(-1)), "score": F.lit(0.0)}
    )


def select_best_branches(messages: DataFrame, n_branches: int = 1) -> DataFrame:
    """Return the turns of each conversation's top ``n_branches`` branches.

    The output has ``conv_id``, the 1-based ``branch`` rank, its ``branch_score`` and ``n_turns``, and each turn's
    1-based ``position``, ``message_id``, ``role`` and ``text``. Branches are ranked by descending mean message
    score, then by descending length, then by leaf id.

    Null and NaN scores are treated as 0, and a null ``conv_id`` is a valid conversation key. A message whose parent
    is null or missing is a root. Messages with a null id or a cycle in their ancestry are excluded. Rows that share
    an id are deduplicated, keeping the maximum by score, parent, role and text. ``messages`` is read more than once.
    """
    large_trees, small_trees = select_best_branches_by_size(messages, n_branches)
    return large_trees.union(small_trees)


def select_best_branches_by_size(
    messages: DataFrame, n_branches: int, small_messages: int = 4096
) -> tuple[DataFrame, DataFrame]:
    """Return the :func:`select_best_branches` result separately for large and small trees.

    Large trees are distributed across all tasks. Small trees (up to ``small_messages`` messages) are partitioned by
    ``conv_id``, so aggregating their turns does not shuffle the text again.
    """
    score = F.nanvl(
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0)
    ).alias("score")
    valid_messages = messages.dropna(subset="message_id").select(
        *_MESSAGE_KEY, score, "parent_id", "role", "text"
    )
    large_tree_sizes = (
        valid_messages.groupBy("conv_id")
        .count()
        .filter(F.col("count") > small_messages)
    )
    large_tree_ids = materialize(
        large_tree_sizes.orderBy(F.desc("count"), "conv_id")
        .limit(BROADCAST_IDS)
        .drop("count")
    )

    contents = valid_messages.select(
        *_MESSAGE_KEY, F.struct("score", "parent_id", "role", "text").alias("content")
    )
    steps = _select_best_paths(
        valid_messages, n_branches, has_large_trees=not large_tree_ids.isEmpty()
    )
    large_trees, small_trees = _split_by_conversations(
        contents.unionByName(steps, allowMissingColumns=True), large_tree_ids
    )
    return _attach_step_content(large_trees), _attach_step_content(
        small_trees.repartition("conv_id")
    )


def _split_by_conversations(
    df: DataFrame, conv_ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that do and do not match ``conv_ids``, which must be small enough to broadcast."""
    ids = F.broadcast(conv_ids)
    return join_null_safe(df, ids, ["conv_id"], "left_semi"), join_null_safe(
        df, ids, ["conv_id"], "left_anti"
    )


def _estimate_write_tasks(messages: DataFrame) -> int:
    """Estimate the task count for writing a table of message ids. Sizing it for the text would create tiny files."""
    return max(
        messages.sparkSession.sparkContext.defaultParallelism,
        messages.count() // _IDS_PER_TASK + 1,
    )


def _find_irregular_conversations(turns: DataFrame) -> DataFrame:
    """Return the ``conv_id`` of each conversation with a null, negative, duplicate or missing turn."""
    turn = F.col("turn")
    turn_counts = turns.groupBy("conv_id", "turn").count()
    all_valid = F.bool_and(turn.isNotNull() & (turn >= 0) & (F.col("count") == 1))
    is_contiguous = F.try_subtract(F.max(turn), F.min(turn)).eqNullSafe(
        F.count("*") - 1
    )
    return (
        turn_counts.groupBy("conv_id")
        .agg((all_valid & is_contiguous).alias("regular"))
        .filter("NOT regular")
        .drop("regular")
    )


def _assign_message_ids(turns: DataFrame, slice_turns: int) -> DataFrame:
    """Replace ``turn`` with a consecutive ``message_id``, splitting long conversations across tasks."""
    slice_key = F.struct(
        "conv_id", floor_div(F.col("turn"), slice_turns).alias("number")
    ).alias("slice")
    sliced = turns.select(slice_key, "turn", "role", "text")
    slice_stats = sliced.groupBy("slice").agg(
        F.count("*").alias("count"), F.min("turn").alias("lowest")
    )
    conv_window = Window.partitionBy("slice.conv_id")
    slice_offset = F.sum("count").over(conv_window.orderBy("slice.number")) - F.col(
        "count"
    )
    start_ids = slice_stats.select(
        "slice",
        (F.greatest(F.min("lowest").over(conv_window), F.lit(0)) + slice_offset).alias(
            "first"
        ),
    )
    row_offset = (
        F.row_number().over(Window.partitionBy("slice").orderBy("turn", "role", "text"))
        - 1
    )
    joined = sliced.join(start_ids.hint("merge"), "slice")
    return joined.select(
        "slice.conv_id",
        (F.col("first") + row_offset).alias("message_id"),
        "role",
        "text",
    )


def _select_best_paths(
    messages: DataFrame, n_branches: int, has_large_trees: bool
) -> DataFrame:
    """Return each message on a selected path, with a ``step`` struct of path rank, score, length and position."""
    edges = messages.groupBy(*_MESSAGE_KEY).agg(
        F.max(F.struct("score", "parent_id")).alias("link")
    )
    n_partitions = _estimate_write_tasks(messages)
    levels = _build_ancestor_levels(
        edges.select(*_MESSAGE_KEY, "link.*"), n_partitions, has_large_trees
    )
    parents = levels[0].select("conv_id", F.col("above").alias("message_id")).distinct()
    leaves = join_null_safe(
        levels[-1].filter(F.col("above").isNull()), parents, _MESSAGE_KEY, "left_anti"
    )
    leaves = leaves.withColumn("branch_score", F.col("total") / F.col("depth"))
    order = [F.desc("branch_score"), F.desc("depth"), "message_id"]
    top_leaves = top_per_group(leaves, ["conv_id"], order, n_branches)

    branch = F.struct(
        F.col("place").alias("branch"), "branch_score", F.col("depth").alias("n_turns")
    )
    path = top_leaves.select(
        *_MESSAGE_KEY, branch.alias("branch"), F.col("depth").alias("position")
    )
    for level in reversed(levels[:-1]):
        path = _expand_path_with_ancestors(path, level)
    steps = materialize(
        path.select(
            *_MESSAGE_KEY, F.struct("branch.*", "position").alias("step")
        ).coalesce(n_partitions)
    )
    release(*levels)
    return steps


def _attach_step_content(df: DataFrame) -> DataFrame:
    """Attach the message ``content`` to each ``step``. Unlike a join, grouping preserves ``conv_id`` partitioning."""
    messages = df.groupBy(*_MESSAGE_KEY).agg(
        F.max("content").alias("content"), F.collect_list("step").alias("steps")
    )
    return messages.select(
        "conv_id", F.inline("steps"), "message_id", "content.role", "content.text"
    )


def _build_ancestor_levels(
    messages: DataFrame, n_partitions: int, has_large_trees: bool
) -> list[DataFrame]:
    """Build the ancestor tables by pointer doubling.

    Level k holds the ancestor 2**k steps ``above`` each message, and the ``depth`` and ``total`` score of the path
    up to but excluding that ancestor.
    """
    base_level = messages.select(
        *_MESSAGE_KEY, "parent_id", F.lit(1).cast("long"), "score"
    )
    levels = [
        materialize(
            base_level.toDF(*_MESSAGE_KEY, "above", "depth", "total").coalesce(
                n_partitions
            )
        )
    ]
    prev_n_unresolved = None
    # If an iteration resolves no message to its root, the remaining messages have a cycle in their ancestry.
    while (n_unresolved := levels[-1].dropna(subset="above").count()) not in (
        0,
        prev_n_unresolved,
    ):
        level = levels[-1]
        prev_n_unresolved = n_unresolved
        joined = _join_ancestor_state(level, has_large_trees)
        sums = (
            F.col(name) + F.coalesce(f"more_{name}", F.lit(0))
            for name in ("depth", "total")
        )
        next_level = level.filter(F.col("above").isNull()).union(
            joined.select(*_MESSAGE_KEY, "higher", *sums)
        )
        levels.append(materialize(next_level.coalesce(n_partitions)))
    return levels


def _join_ancestor_state(level: DataFrame, has_large_trees: bool) -> DataFrame:
    """Join each message not yet resolved to a root with its ancestor's row in ``level``.

    The ancestor join key can only be skewed in large trees, where hot keys are distributed across all tasks.
    """
    unresolved = level.dropna(subset="above")
    ancestors = level.toDF(*_ANCESTOR_KEY, "higher", "more_depth", "more_total")
    if not has_large_trees:
        return join_null_safe(unresolved, ancestors, _ANCESTOR_KEY, "left")
    ancestor_lookup = join_null_safe(
        unresolved.groupBy(*_ANCESTOR_KEY).count(), ancestors, _ANCESTOR_KEY, "left"
    )
    return skew_aware_lookup(unresolved, ancestor_lookup, _ANCESTOR_KEY, weight="count")


def _expand_path_with_ancestors(path: DataFrame, level: DataFrame) -> DataFrame:
    """Extend ``path`` with each message's ancestor from ``level``."""
    joined = join_null_safe(path, level.dropna(subset="above"), _MESSAGE_KEY, "left")
    current = F.struct("message_id", "position")
    ancestor = F.struct(
        F.col("above").alias("message_id"),
        (F.col("position") - F.col("depth")).alias("position"),
    )
    expanded = joined.select("conv_id", "branch", F.inline(F.array(current, ancestor)))
    return expanded.filter(F.col("position") > 0)
