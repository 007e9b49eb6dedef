"""Format reply tree paths as training conversations with a loss mask, and parse them back."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from clickdex.functions.clock import floor_div
from clickdex.llm.reply_trees import select_best_branches_by_size

_SEGMENT_KEYS = ("conv_id", "branch", "segment")
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """A template that formats each turn as ``turn_start``, the role, a line feed, the text and ``turn_end``.

    Within roles and texts, both delimiters and the ``reserved`` strings are escaped by writing their first character as
    a numeric entity such as ``&#60;``. This prevents turn injection and lets every message round-trip.
    """

    turn_start: str = "<s>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<unk>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if not all(
            re.fullmatch(r"[^&#;\d\s][^&#;]*", token) for token in self.controls
        ):
            raise ValueError(
                "a control string has no '&', '#' or ';' and starts with neither a digit nor a space"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.turn_end, *self.reserved

    def escape(self, text: Column, *extra_tokens: str) -> Column:
        for raw, escaped in self._escapes(extra_tokens):
            text = F.replace(text, raw, escaped)
        return text

    def unescape(self, text: Column, *extra_tokens: str) -> Column:
        for raw, escaped in reversed(self._escapes(extra_tokens)):
            text = F.replace(text, escaped, raw)
        return text

    def turns_of(self, formatted: Column | str) -> Column:
        """Parse a formatted conversation into the ``role`` and ``text`` of each turn."""

        def parse_turn(turn: Column) -> Column:
            role, text = (
                F.split(F.substr(turn, F.lit(len(self.turn_start) + 1)), "\n", 2)[i]
                for i in (0, 1)
            )
            return F.struct(
                self.unescape(role, "\n").alias("role"),
                self.unescape(text).alias("text"),
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def loss_texts(self, formatted: Column | str, loss_spans: Column | str) -> Column:
        """Extract the unescaped text of each span in the loss mask."""

        @F.arrow_udf("array<string>")
        def extract_spans(texts: pa.Array, masks: pa.Array) -> pa.Array:
            rows = zip(texts.to_pylist(), masks.to_pylist())
            span_texts = [
                [text[span["start"] : span["end"]] for span in spans or ()]
                for text, spans in rows
            ]
            return pa.array(span_texts, pa.list_(pa.string()))

        return F.transform(
            extract_spans(formatted, loss_spans), lambda text: self.unescape(text)
        )

    def _escapes(self, extra_tokens: tuple[str, ...]) -> list[tuple[Column, Column]]:
        return [
            (F.lit(raw), F.lit(f"&#{ord(raw[0])};{raw[1:]}"))
            for raw in ("&#", *self.controls, *extra_tokens)
        ]


def format_conversations(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    branches: int = 1,
    segment_turns: int = 4096,
) -> DataFrame:
    """Format each path chosen by ``select_best_branches`` as a conversation with ``formatted`` text and ``loss_spans``.

    Each row is one zero-based ``segment`` of up to ``segment_turns`` of the path's ``n_turns``, so nearly every
    conversation fits in one row and no row is too long. A span is a zero-based character range ``[start, end)``
    within its row, and covers only the text of one turn of a trained role. Null roles and texts are treated as empty.
    Other columns of ``messages`` are ignored regardless of name, and empty input produces no rows.
    """
    large_df, small_df = select_best_branches_by_size(
        messages, branches, small_messages=segment_turns
    )
    return _format_turns(large_df, template, segment_turns).union(
        _format_turns(small_df, template, segment_turns)
    )


def _format_turns(
    turns: DataFrame, template: ChatTemplate, segment_turns: int
) -> DataFrame:
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    turns = turns.withColumn(
        "segment", floor_div(F.col("position") - 1, segment_turns)
    ).select(
        *_SEGMENT_KEYS,
        "branch_score",
        "n_turns",
        "position",
        role.isin(*template.trained_roles).alias("trained"),
        F.concat(
            F.lit(template.turn_start), template.escape(role, "\n"), F.lit("\n")
        ).alias("head"),
        template.escape(text).alias("body"),
    )
    cumulative_window = Window.partitionBy(*_SEGMENT_KEYS).orderBy("position")
    end = F.sum(F.length("head") + F.length("body") + len(template.turn_end)).over(
        cumulative_window
    ) - len(template.turn_end)
    turn = F.struct(
        "position",
        F.concat("head", "body", F.lit(template.turn_end)).alias("text"),
        F.when(
            F.col("trained"),
            F.struct((F.col("end") - F.length("body")).alias("start"), "end"),
        ).alias("span"),
    )
    grouped = turns.withColumn("end", end).groupBy(
        *_SEGMENT_KEYS, "branch_score", "n_turns"
    )
    return grouped.agg(F.sort_array(F.collect_list(turn)).alias("turns")).select(
        *_SEGMENT_KEYS,
        "branch_score",
        "n_turns",
        F.array_join("turns.text", "").alias("formatted"),
        F.array_compact("turns.span").alias("loss_spans"),
    )


def conversation_digests(
    conversations: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse each formatted conversation and compute sizes and digests of its turns and the text in its loss spans.

    Text is shuffled only for multi-segment conversations, whose segments must be hashed in order.
    """
    turns = template.turns_of("formatted").alias("turns")
    loss = F.array_join(template.loss_texts("formatted", "loss_spans"), "").alias(
        "loss"
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    texts = F.array(F.array_join(lines, ""), "loss")
    is_single_segment = F.size("turns") == F.col("n_turns")
    segments = conversations.select(
        *_SEGMENT_KEYS, "n_turns", "formatted", turns, loss
    ).select(
        *_SEGMENT_KEYS,
        F.array(F.size("turns"), F.length("loss"), F.length("formatted")).alias(
            "sizes"
        ),
        F.when(
            is_single_segment, F.transform(texts, lambda text: F.sha2(text, 256))
        ).alias("digests"),
        F.when(~is_single_segment, texts.cast("array<binary>")).alias("texts"),
    )
    sorted_segments = segments.repartition(*_SEGMENT_KEYS[:2]).sortWithinPartitions(
        *_SEGMENT_KEYS
    )
    return sorted_segments.mapInArrow(
        _accumulate_digests, from_arrow_schema(_DIGEST_SCHEMA)
    )


def _accumulate_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash multi-segment conversations row by row, and pass precomputed digests through in columnar form."""
    accumulator = None
    for batch in batches:
        precomputed = batch.filter(batch["digests"].is_valid())
        n_turns, loss_chars, formatted_chars = (
            pc.list_element(precomputed["sizes"], i) for i in range(3)
        )
        turns, loss = (pc.list_element(precomputed["digests"], i) for i in range(2))
        yield pa.record_batch(
            [precomputed["conv_id"], n_turns, turns, loss_chars, loss, formatted_chars],
            schema=_DIGEST_SCHEMA,
        )

        for segment in batch.filter(batch["digests"].is_null()).to_pylist():
            key = segment["conv_id"], segment["branch"]
            if accumulator and accumulator.key != key:
                yield accumulator.result()
                accumulator = None
            accumulator = accumulator or _RunningDigests(key)
            accumulator.add(segment["sizes"], *segment["texts"])
    if accumulator:
        yield accumulator.result()


class _RunningDigests:
    """Accumulates sizes and hashes over the segments of one conversation branch."""

    def __init__(self, key: tuple[int | None, int]):
        self.key = key
        self._sizes = [0, 0, 0]
        self._turns = hashlib.sha256()
        self._loss = hashlib.sha256()

    def add(self, sizes: list[int], turns: bytes, loss: bytes) -> None:
        self._sizes = list(map(sum, zip(self._sizes, sizes)))
        self._turns.update(turns)
        self._loss.update(loss)

    def result(self) -> pa.RecordBatch:
        n_turns, loss_chars, formatted_chars = self._sizes
        row = (
            self.key[0],
            n_turns,
            self._turns.hexdigest(),
            loss_chars,
            self._loss.hexdigest(),
            formatted_chars,
        )
        return pa.record_batch([[value] for value in row], schema=_DIGEST_SCHEMA)
