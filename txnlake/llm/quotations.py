"""Reconstruct conversations in reply order from messages that quote each other.

Email and forum replies quote earlier messages with one ``>`` prefix per nesting level. The quoted
passages are normalised, hashed and joined to the messages they originate from. This recovers the
reply structure, after which the quotes are stripped.
"""

import itertools
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count_if,
    floor,
    inline,
    lag,
    lit,
    md5,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    zeroifnull,
)

from txnlake.llm.ranking import rank_within_group
from txnlake.llm.tasks import Columns, map_slices
from txnlake.operators.skew import HotKeys, lookup
from txnlake.operators.unions import union_by_name
from txnlake.sources.scratch import Scratch, materialize

_QUOTE_PREFIX_PATTERN = re.compile(r"(?:[ \t]*>)*")

# Matches the end of an attribution line ("... wrote:") in English, German, French and Spanish.
_ATTRIBUTION_PATTERN = re.compile(
    r"\b(?:wrote|writes|schrieb\b[^:]{0,200}|a écrit|escribió)\s?:\s*$"
)

_PARSED_SCHEMA = (
    "text string, passages array<struct<level: int, hash: long, length: int>>"
)


def link_quotations(messages: DataFrame) -> DataFrame:
    """Thread ``messages`` (``conv_id``, ``turn``, ``role``, ``text``) by their quoted passages.

    A passage is a line or a paragraph, ignoring case, whitespace and line wrapping. Its source is
    the first message in the same conversation that contains it unquoted. A message's parent is the
    earlier message it quotes the most text from, at the lowest quote level that has a source; ties
    go to the later message. Deeper levels supply parents for messages that quote nothing.

    Returns one row per message: ``conv_id``, ``position`` (zero-based), ``turn``, ``role``,
    ``text`` without quotes or attribution lines, ``reply_to`` (the parent's position), ``depth``
    and ``quote_levels``. A message without a parent starts a thread. Threads are ordered by their
    first turn, and messages within a thread by depth, then turn.

    Duplicate rows are dropped. Null turns sort last, and ties are broken by role and a hash of the
    text. Rows with a null ``conv_id`` form one conversation. Null text stays null, and fully quoted
    text becomes empty. Quotes without a source are removed and create no link.
    """
    distinct_messages = messages.select("conv_id", "turn", "role", "text").distinct()
    with Scratch(messages.sparkSession) as scratch:
        parsed, message_count = scratch.store_counted(
            map_slices(
                distinct_messages.withColumn("key", unhex(md5(to_json(struct("*"))))),
                _parse_messages,
                _PARSED_SCHEMA,
                keep=["key", "conv_id", "turn", "role"],
            )
        )
        sort_keys = ["conv_id", asc_nulls_last("turn"), "role", "key"]
        numbered = scratch.store(
            rank_within_group(
                parsed.drop("text"), lit(0), sort_keys, "message", scratch
            )
        )
        with_parents = numbered.select("message").join(
            _infer_parents(numbered), "message", "left"
        )
        threaded = _assign_threads(with_parents, message_count, scratch)
        message_keys = numbered.select("message", "key", "conv_id")
        ranked = scratch.store(
            rank_within_group(
                scratch.store(threaded.join(message_keys, "message")),
                col("conv_id"),
                ["thread", "depth", "message"],
                "position",
                scratch,
            )
        )
        parent_positions = ranked.selectExpr(
            "message AS parent", "position AS reply_to"
        )
        replies = lookup(
            ranked,
            parent_positions,
            ["parent"],
            hot=HotKeys.find(ranked, ["parent"], message_count),
            spread_by=["message"],
        )
        return materialize(
            parsed.join(replies.drop("conv_id"), "key").select(
                "conv_id",
                "position",
                "turn",
                "role",
                "text",
                when(col("depth") > 0, col("reply_to")).alias("reply_to"),
                "depth",
                zeroifnull(array_max("passages.level")).alias("quote_levels"),
            )
        )


def format_as_chats(threaded_messages: DataFrame, max_messages: int = 256) -> DataFrame:
    """Collect each conversation's ``messages`` (role, content) in order for a chat template.

    Conversations longer than ``max_messages`` are split into multiple rows, numbered by ``part``.
    Messages with null or empty text are dropped.
    """
    entry = struct(
        "position", struct("role", col("text").alias("content")).alias("message")
    )
    return (
        threaded_messages.where(col("text") != "")
        .groupBy("conv_id", floor(col("position") / max_messages).alias("part"))
        .agg(sort_array(collect_list(entry))["message"].alias("messages"))
    )


def parse_quote_levels(text: str) -> list[tuple[int, str]]:
    """Return each line's quote level and content, skipping attributions before a deeper quote."""
    lines, next_line_level = [], 0
    for line in reversed(text.split("\n")):
        prefix = _QUOTE_PREFIX_PATTERN.match(line).group()
        level = prefix.count(">")
        content = line[len(prefix) :]
        if not (level < next_line_level and _ATTRIBUTION_PATTERN.search(content)):
            lines.append((level, content))
        if content.strip():
            next_line_level = level
    return lines[::-1]


def _extract_passages(lines: list[tuple[int, str]]) -> Iterator[tuple[int, str]]:
    """Yield the quote level and normalised text of each non-blank line and each paragraph."""
    normalised = (
        (level, " ".join(content.casefold().split())) for level, content in lines
    )
    groups = itertools.groupby(normalised, lambda line: (line[0], bool(line[1])))
    for (level, has_content), group in groups:
        if has_content:
            paragraph = [content for _, content in group]
            yield from (
                (level, content) for content in (*paragraph, " ".join(paragraph))
            )


def _parse_messages(batch: pa.RecordBatch) -> Columns:
    texts, passages = [], []
    for text in batch["text"].to_pylist():
        lines = parse_quote_levels(text or "")
        unquoted_text = "\n".join(content for level, content in lines if level == 0)
        texts.append(
            unquoted_text.strip("\r\n") if any(level for level, _ in lines) else text
        )
        passages.append(
            [
                (
                    level,
                    xxhash.xxh3_64_intdigest(passage.encode()) - 2**63,
                    len(passage),
                )
                for level, passage in dict.fromkeys(_extract_passages(lines))
            ]
        )
    return {"text": texts, "passages": passages}


def _infer_parents(messages: DataFrame) -> DataFrame:
    """Infer each ``message``'s ``parent`` from quoted passages, omitting messages without one."""
    passages = messages.select("message", "conv_id", inline("passages")).select(
        "message", "level", "length", struct("conv_id", "hash").alias("passage")
    )
    unquoted = passages.where("level = 0")
    sources = unquoted.groupBy("passage").agg(F.min("message").alias("original"))
    parents_by_level = (
        lookup(
            passages.where("level > 0"),
            sources,
            ["passage"],
            "inner",
            spread_by=["message"],
        )
        .where("original < message")
        .groupBy("message", "level", "original")
        .agg(F.sum("length").alias("length"))
        .groupBy("message", "level")
        .agg(F.max(struct("length", "original"))["original"].alias("parent"))
    )
    quoting_message = lag("parent").over(Window.partitionBy("message").orderBy("level"))
    # Prefer the parent from a message's own quotes, then from the earliest message that quotes it.
    return (
        parents_by_level.select(
            coalesce(quoting_message, "message").alias("child"),
            col("message").alias("witness"),
            "parent",
        )
        .where("parent < child")
        .groupBy(col("child").alias("message"))
        .agg(F.min(struct("witness", "parent"))["parent"].alias("parent"))
    )


def _assign_threads(
    messages: DataFrame, message_count: int, scratch: Scratch
) -> DataFrame:
    """Add each message's ``thread`` (root message) and ``depth`` using pointer doubling.

    A message is resolved once its depth is less than the current stride, as its pointer has then
    reached the root. A root is its own parent, to avoid null-key skew in later joins.
    """
    parent = coalesce("parent", "message")
    pending = messages.select(
        "message",
        parent.alias("parent"),
        parent.alias("thread"),
        col("parent").isNotNull().cast("long").alias("depth"),
    )
    resolved = []
    for stride in (2**iteration for iteration in itertools.count()):
        is_pending = col("depth") == stride
        current, metrics = scratch.store_measured(
            pending, count_if(is_pending).alias("climbing")
        )
        if not metrics["climbing"]:
            return union_by_name([*resolved, current])
        ancestors = union_by_name([*resolved, current]).selectExpr(
            "message AS thread", "thread AS further", "depth AS distance"
        )
        resolved.append(current.where(~is_pending))
        pending = lookup(
            current.where(is_pending),
            ancestors,
            ["thread"],
            "inner",
            table_rows=message_count,
            hot=HotKeys.find(
                current.where(is_pending), ["thread"], metrics["climbing"]
            ),
            spread_by=["message"],
        ).selectExpr(
            "message", "parent", "further AS thread", "depth + distance AS depth"
        )
