"""Tests for reconstructing reply threads from quoted text. All messages are synthetic."""

import random

from pyspark.sql.functions import lit

from tests.llm.corpus import collect_sorted, generate_text
from txnlake.llm.quotations import format_as_chats, link_quotations, parse_quote_levels


def link(spark, *rows):
    messages_df = spark.createDataFrame(
        [*rows], "conv_id long, turn long, role string, text string"
    )
    return link_quotations(
        messages_df.withColumns(dict.fromkeys(["depth", "key"], lit("clash")))
    )


def columns(linked_df, *names):
    return [
        tuple(row[name] for name in names)
        for row in collect_sorted(linked_df, "conv_id", "position")
    ]


def quote(text):
    return "\n".join(f"> {line}" for line in text.split("\n"))


def test_parses_quote_levels_and_drops_attributions():
    text = "Today, Ann wrote:\n\n> Bo schrieb:\n> > old\n>>> older\n>new\na > b, as Cy wrote:\nend"
    assert parse_quote_levels(text) == [
        (0, ""),
        (2, " old"),
        (3, " older"),
        (1, "new"),
        (0, "a > b, as Cy wrote:"),
        (0, "end"),
    ]


def test_links_replies_to_quoted_messages(spark):
    linked_df = link(
        spark,
        (1, 0, "user", "Hello all.\n\nWhich pump fits a deep well?"),
        (1, 1, "user", "Is the market open?"),
        (1, 2, "assistant", "> Is the market open?\nUntil noon."),
        (
            1,
            3,
            "assistant",
            "Ann wrote:\n> WHICH pump  fits\n> a deep well?\n\nA submersible one.",
        ),
        (1, 4, "user", "> > Hello all.\n> A submersible one.\nThanks."),
        (2, 0, "user", "> Until noon.\n> Not from here."),
    )
    assert columns(linked_df, "turn", "reply_to", "depth", "quote_levels", "text") == [
        (0, None, 0, 0, "Hello all.\n\nWhich pump fits a deep well?"),
        (3, 0, 1, 1, "A submersible one."),
        (4, 1, 2, 2, "Thanks."),
        (1, None, 0, 0, "Is the market open?"),
        (2, 3, 1, 1, "Until noon."),
        (0, None, 0, 1, ""),
    ]
    first_chat, second_chat = collect_sorted(
        format_as_chats(linked_df, max_messages=3), "conv_id", "part"
    )
    assert [message["role"] for message in first_chat["messages"]] == [
        "user",
        "assistant",
        "user",
    ]
    assert second_chat["messages"][1] == {"role": "assistant", "content": "Until noon."}


def test_infers_parent_from_nested_quote_for_message_without_quotes(spark):
    texts = [
        "Why?",
        "Aside.",
        "Because.",
        ">> Why?\n> Because.\nAgreed.",
        "> Later.",
        "Later.",
    ]
    linked_df = link(
        spark, *((1, turn, "user", text) for turn, text in enumerate(texts))
    )
    assert columns(linked_df, "turn", "reply_to") == [
        *((0, None), (2, 0), (3, 1)),
        *((1, None), (4, None), (5, None)),
    ]


def test_reconstructs_deep_and_high_fan_out_threads(spark, at_any_size):
    rng = random.Random(0)
    parents = [
        None,
        *range(40),
        *[0] * 60,
        *(rng.randrange(turn) for turn in range(101, 160)),
    ]
    bodies = [generate_text(turn, 8) for turn in range(160)]
    raw_texts = []
    depths = []
    for text, parent in zip(bodies, parents):
        raw_texts.append(
            text if parent is None else f"{quote(raw_texts[parent])}\n{text}"
        )
        depths.append(0 if parent is None else depths[parent] + 1)
    expected_order = sorted(range(160), key=lambda turn: (depths[turn], turn))
    linked_df = link(
        spark, *((7, turn, "user", text) for turn, text in enumerate(raw_texts))
    )
    assert columns(linked_df, "position", "turn", "depth", "reply_to", "text") == [
        (
            position,
            turn,
            depths[turn],
            expected_order.index(parents[turn]) if turn else None,
            bodies[turn],
        )
        for position, turn in enumerate(expected_order)
    ]


def test_handles_nulls_ties_and_duplicates(spark):
    long_text = generate_text(1, 50_000)
    linked_df = link(
        spark,
        *[(None, 0, None, long_text)] * 2,
        (None, None, "user", f"> {long_text}\nlast"),
        (1, 0, "user", None),
        (1, 0, "assistant", ""),
        (1, 1, "user", ">\n>>"),
    )
    assert columns(linked_df, "conv_id", "position", "role", "reply_to", "text") == [
        (None, 0, None, None, long_text),
        (None, 1, "user", 0, "last"),
        (1, 0, "assistant", None, ""),
        (1, 1, "user", None, None),
        (1, 2, "user", None, ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert link(spark).count() == 0
