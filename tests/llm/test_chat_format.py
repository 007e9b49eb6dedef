"""Tests for reply trees (against a recursive traversal) and chat template round trips. All turns are synthetic."""

import hashlib
import io
import random
import re
from collections import defaultdict
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from clickdex.llm.chat_format import (
    ChatTemplate,
    conversation_digests,
    format_conversations,
)
from clickdex.llm.reply_trees import (
    _join_ancestor_state,
    turns_to_reply_trees,
    select_best_branches,
)
from clickdex.session import default_setting
from tests.llm.support import with_clashing_columns
from tests.support.compare import collect_sorted_rows
from tests.support.tables import make_df

MESSAGES_SCHEMA = "conv_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def make_messages_df(spark, rows):
    return with_clashing_columns(
        make_df(spark, rows, MESSAGES_SCHEMA), "depth", "above", "branch", "position"
    )


def reference_ranked_paths(rows):
    children = defaultdict(list)
    for conv_id, message_id, parent_id, *_, score in rows:
        children[conv_id, parent_id].append((message_id, score or 0))

    def walk(conv_id, path, total_score):
        replies = children.get((conv_id, path[-1] if path else None), [])
        for message_id, score in replies:
            yield from walk(conv_id, [*path, message_id], total_score + score)
        if not replies:
            yield -total_score / len(path), -len(path), path[-1], path

    return {
        conv_id: [path for *_, path in sorted(walk(conv_id, [], 0))]
        for conv_id in {row[0] for row in rows}
    }


def expected_digests(conv_id, turns):
    """Return the expected digest row, assuming each turn contains one control string to escape."""
    full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    full_digest, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
    )
    return (
        conv_id,
        len(turns),
        full_digest,
        len(loss_text),
        loss_digest,
        len(full_text) + 10 * len(turns),
    )


@pytest.mark.parametrize("branches", [2, 1000])
def test_best_branches_match_reference_on_random_trees(spark, many_tasks, branches):
    rng, scores = random.Random(7), [None, 1.0, 2.0]
    rows = [
        (
            conv_id,
            i,
            rng.randrange(max(i - max_lookback, 0), i) if i else None,
            "user",
            "hi",
            rng.choice(scores),
        )
        for conv_id, size, max_lookback in [
            (None, 9, 9),
            (1, 1, 1),
            (2, 17, 1),
            (3, 16, 1),
            (4, 30, 3),
            (5, 300, 300),
        ]
        for i in range(size)
    ]
    expected = {
        (conv_id, branch, position, message_id)
        for conv_id, paths in reference_ranked_paths(rows).items()
        for branch, path in enumerate(paths[:branches], 1)
        for position, message_id in enumerate(path, 1)
    }
    turns_df = select_best_branches(make_messages_df(spark, rows), branches)
    actual = collect_sorted_rows(
        turns_df.select("conv_id", "branch", "position", "message_id")
    )
    assert len(actual) == len(expected) and set(actual) == expected


def test_best_branches_match_reference_on_large_skewed_tree(spark, many_tasks):
    rng = random.Random(9)
    parents = [
        None,
        0,
        1,
        *(rng.choice([0, 2, 2, rng.randrange(min(i, 9))]) for i in range(3, 5000)),
    ]
    rows = [
        (None, i, parent, "user", "hi", float(rng.randrange(50)))
        for i, parent in enumerate(parents)
    ]
    paths = enumerate(reference_ranked_paths(rows)[None][:40], 1)
    actual_df = select_best_branches(make_messages_df(spark, rows), 40).select(
        "branch", "position", "message_id"
    )
    assert collect_sorted_rows(actual_df) == [
        (branch, *step) for branch, path in paths for step in enumerate(path, 1)
    ]


@pytest.mark.parametrize(
    "parent, higher", [(0, 77), (-1, None)], ids=["known", "missing"]
)
def test_ancestor_join_spreads_hot_key_across_partitions(
    spark, many_tasks, parent, higher
):
    id_exprs = (
        "id DIV 7000 AS conv_id",
        "id AS message_id",
        f"if(id = 0, 77L, {parent}) AS above",
    )
    state_df = spark.range(7000).selectExpr(*id_exprs, "1 AS depth", "0 AS total")
    joined_df = _join_ancestor_state(state_df, has_large_trees=True).withColumn(
        "task", F.spark_partition_id()
    )
    partition_counts = (
        joined_df.filter("message_id > 0").groupBy("task", "higher").count().collect()
    )
    assert {row["higher"] for row in partition_counts} == {higher}
    assert (
        sum(row["count"] for row in partition_counts) == 6999
        and max(row["count"] for row in partition_counts) < 1500
    )


def test_handles_orphans_cycles_and_duplicate_messages(spark):
    rows = [
        *[
            (1, 1, 99, "user", "Hi", 0.0),
            (1, 1, 99, "user", "Hi", 0.0),
            (1, None, 1, "assistant", "nameless", 9.0),
        ],
        *[
            (1, 2, 1, "assistant", "worse", 1.0),
            (1, 2, 1, "assistant", "é😀", 2.0),
            (1, 3, 1, None, None, float("nan")),
        ],
        *[
            (2, 1, 2, "user", "a", 0.0),
            (2, 2, 1, "user", "b", 0.0),
            (2, 3, 2, "user", "c", 0.0),
        ],
        (3, 1, 1, "user", "answers itself", 0.0),
    ]
    assert collect_sorted_rows(
        format_conversations(make_messages_df(spark, rows), branches=9)
    ) == [
        (
            1,
            1,
            0,
            1.0,
            2,
            "<s>user\nHi</s><s>assistant\né😀</s>",
            [{"start": 27, "end": 29}],
        ),
        (1, 2, 0, 0.0, 2, "<s>user\nHi</s><s>\n</s>", []),
    ]


def test_arbitrary_turns_round_trip_without_delimiter_injection(spark):
    rng, template = random.Random(8), ChatTemplate()
    fragments = [
        *template.controls,
        "<",
        "/s>",
        "s>",
        "&",
        "#",
        "&#60;",
        "&#38;",
        "&#10;",
        "60;",
        "\n",
        " ",
        "😀",
    ]

    def random_nullable_text():
        return rng.choice(
            [None, *["".join(rng.choices(fragments, k=rng.randrange(7)))] * 9]
        )

    rows = [
        (
            i // 4,
            i % 4,
            rng.choice(["assistant", random_nullable_text()]),
            random_nullable_text(),
        )
        for i in range(2000)
    ]
    rows += [
        (None, None, "user", "z"),
        (None, 0, "assistant", "a"),
        (None, 0, "user", "b" * 10**6),
    ]
    rows += [(None, 1, "user", "again")] * 2
    expected = defaultdict(list)
    for conv_id, _, role, text in rows:
        expected[conv_id].append((role or "", text or ""))

    turns_df = with_clashing_columns(
        make_df(spark, rows[::-1], TURNS_SCHEMA), "score", "message_id"
    )
    parsed_columns = template.turns_of("formatted"), template.loss_texts(
        "formatted", "loss_spans"
    )
    actual = (
        format_conversations(turns_to_reply_trees(turns_df))
        .select("conv_id", "formatted", *parsed_columns)
        .collect()
    )
    assert len(actual) == len(expected)
    for conv_id, formatted, parsed_turns, loss_texts in actual:
        assert [tuple(turn) for turn in parsed_turns] == expected[conv_id]
        assert loss_texts == [
            text for role, text in expected[conv_id] if role == "assistant"
        ]
        assert sum(map(formatted.count, template.controls)) == 2 * len(parsed_turns)


def test_long_conversation_is_segmented_and_reassembled(spark, many_tasks):
    turns = [(("user", "assistant")[turn % 2], f"é{turn}</s>") for turn in range(3000)]
    turns_df = make_df(
        spark,
        [
            (2, 0, *turns[0]),
            *((1, turn - 7, *message) for turn, message in enumerate(turns)),
        ],
        TURNS_SCHEMA,
    )
    formatted_df = format_conversations(
        turns_to_reply_trees(turns_df, slice_turns=70), segment_turns=100
    )
    assert formatted_df.count() == 31
    assert collect_sorted_rows(conversation_digests(formatted_df)) == [
        expected_digests(1, turns),
        expected_digests(2, turns[:1]),
    ]


def test_digests_handle_conversations_sharing_and_spanning_arrow_batches(spark):
    turns = [(("user", "assistant")[turn % 2], f"é{turn}</s>") for turn in range(8)]
    rows = [
        (conv_id, turn, *turns[turn])
        for conv_id in range(24)
        for turn in range(1 + conv_id % 8)
    ]
    formatted_df = format_conversations(
        turns_to_reply_trees(make_df(spark, rows, TURNS_SCHEMA)), segment_turns=2
    )
    with default_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 3):
        actual = collect_sorted_rows(conversation_digests(formatted_df))
    assert actual == [
        expected_digests(conv_id, turns[: 1 + conv_id % 8]) for conv_id in range(24)
    ]


@pytest.mark.parametrize("broadcast_ids", [0, 100])
def test_message_ids_are_independent_of_broadcast_threshold(spark, broadcast_ids):
    turns = {
        1: [0, 1, 2],
        2: [5, 6],
        3: [1, 4, 9],
        4: [0, 0, 2],
        5: [-2, -1],
        6: [None, 3],
        None: [None],
    }
    expected_ids = {
        1: [0, 1, 2],
        2: [5, 6],
        3: [1, 2, 3],
        4: [0, 1, 2],
        5: [0, 1],
        6: [3, 4],
        None: [0],
    }
    rows = [
        (conv_id, turn, "user", str(i))
        for conv_id in turns
        for i, turn in enumerate(turns[conv_id])
    ]
    messages_df = turns_to_reply_trees(
        make_df(spark, rows[::-1], TURNS_SCHEMA),
        slice_turns=2,
        broadcast_ids=broadcast_ids,
    )
    actual = collect_sorted_rows(messages_df.select("conv_id", "message_id", "text"))
    assert len(actual) == len(rows)
    assert set(actual) == {
        (conv_id, message_id, str(i))
        for conv_id in expected_ids
        for i, message_id in enumerate(expected_ids[conv_id])
    }


def test_regular_conversation_text_is_shuffled_once(spark, many_tasks):
    turns_df = make_df(
        spark, [(i // 4, i % 4, "user", "hi") for i in range(200)], TURNS_SCHEMA
    )
    formatted_df = format_conversations(turns_to_reply_trees(turns_df))
    assert len(formatted_df.collect()) == 50
    with redirect_stdout(io.StringIO()) as explain_output:
        formatted_df.explain()
    final_plan = explain_output.getvalue().split("== Initial Plan ==")[0]
    assert len(re.findall(r"\bExchange hashpartitioning", final_plan)) == 1, final_plan


def test_handles_empty_input(spark):
    assert conversation_digests(
        format_conversations(turns_to_reply_trees(make_df(spark, [], TURNS_SCHEMA)))
    ).isEmpty()


def test_rejects_markers_that_escaping_could_produce():
    with pytest.raises(ValueError):
        ChatTemplate(turn_start="### ")
