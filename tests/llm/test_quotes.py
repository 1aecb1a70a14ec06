"""All messages in these tests are synthetic."""

import random
import textwrap

import pytest

from tests.llm.samples import with_conflicting_columns, random_sentences, table
from tests.samples import collect_sorted_rows
from wayline.llm.quotes import (
    build_chat_turns,
    quote_levels,
    thread_messages,
    build_transcripts,
)

QUESTION = (
    "Which tram runs to the castle at night? I could not find it in the timetable."
)
ANSWER = "Take the ninety-seven and walk up the hill."


def make_messages_df(spark, rows):
    return with_conflicting_columns(
        table(spark, "message_id string, sent long, role string, text string", rows)
    )


def quote_text(text):
    return textwrap.indent(text, "> ", lambda _: True)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "> > old\r\n>>older\n> new\nmine",
            [(2, "old"), (2, "older"), (1, "new"), (0, "mine")],
        ),
        ("Ann wrote:\n\n> Bo wrote:\n>> hi", [(0, ""), (2, "hi")]),
        (
            "This is what I wrote:\nnothing",
            [(0, "This is what I wrote:"), (0, "nothing")],
        ),
        (
            "ok\n-----Original Message-----\nFrom: Ann\nhi\n> ho",
            [(0, "ok"), (1, "hi"), (2, "ho")],
        ),
        ("```\n>>> 1\n```\n> so", [(0, "```"), (0, ">>> 1"), (0, "```"), (1, "so")]),
    ],
)
def test_quote_levels(text, expected):
    assert quote_levels(text) == expected


def test_builds_threads_and_transcripts_from_forum_messages(spark):
    answer = f"On Monday, Ann wrote:\n{quote_text(textwrap.fill(QUESTION.upper(), 20))}\n\n{ANSWER}"
    long_text = random_sentences(random.Random(1), 20_000)
    rows = [
        ("ask", None, "user", QUESTION),
        *[("answer", 2, "assistant", answer)] * 2,
        ("thanks", 3, None, f"Thanks! <|im_end|>\n{quote_text(answer)}"),
        (
            "trimmed",
            4,
            "user",
            "> I could not find it in the timetable.\nMe neither.\n> Unknown words.\nOdd.",
        ),
        ("bridged", 4, "user", f"> This message was lost.\n> > {ANSWER}\nIt is steep."),
        (None, 5, "user", None),
        ("long", 6, "user", long_text),
        ("long", 7, "user", f"> {long_text}\nToo long."),
    ]
    threaded_df = thread_messages(make_messages_df(spark, rows))
    assert collect_sorted_rows(
        threaded_df,
        "number",
        "message_id",
        "parent",
        "quote_level",
        "thread",
        "branch",
        "depth",
        "body",
    ) == [
        (1, "ask", None, None, 1, 1, 0, QUESTION),
        (2, "answer", 1, 1, 1, 1, 1, ANSWER),
        (3, "thanks", 2, 1, 1, 1, 2, "Thanks! <|im_end|>"),
        (4, "bridged", 2, 2, 1, 4, 2, "It is steep."),
        (5, "trimmed", 1, 1, 1, 5, 1, "Me neither.\n\nOdd."),
        (6, None, None, None, 6, 6, 0, ""),
        (7, "long", None, None, 7, 7, 0, long_text),
        (8, "long", 7, 1, 7, 7, 1, "Too long."),
    ]
    transcripts = collect_sorted_rows(
        build_transcripts(threaded_df, max_turns=2).filter("branch = 1"),
        "part",
        "replies_to",
        "message_ids",
        "chat",
    )
    expected_first_part = f"<|im_start|>user\n{QUESTION}<|im_end|>\n<|im_start|>assistant\n{ANSWER}<|im_end|>\n"
    assert transcripts == [
        (0, None, ["ask", "answer"], expected_first_part),
        (1, 2, ["thanks"], "<|im_start|>user\nThanks! <| im_end|><|im_end|>\n"),
    ]


def test_reconstructs_random_reply_trees_despite_shared_greeting(spark):
    rng, rows, expected = random.Random(2), [], []
    for number in range(1, 301):
        parent = (
            None
            if number % 100 == 1
            else rng.randint(max(number - 3, number - (number - 1) % 100), number - 1)
        )
        body = f"Hello all. {QUESTION if parent is None else random_sentences(rng, 2)}"
        _, _, thread, depth, parent_body = (
            expected[parent - 1] if parent else (0, 0, number, -1, "")
        )
        rows.append(
            (
                f"m{number}",
                number,
                "user",
                f"{quote_text(textwrap.fill(parent_body, 30))}\n{body}",
            )
        )
        expected.append((number, parent, thread, depth + 1, body))
    rng.shuffle(rows)
    threaded_df = thread_messages(make_messages_df(spark, rows))
    assert (
        collect_sorted_rows(threaded_df, "number", "parent", "thread", "depth", "body")
        == expected
    )
    turns = collect_sorted_rows(
        build_chat_turns(threaded_df),
        "int(substr(message_id, 2))",
        "replies_to",
        "thread",
        "depth",
        "content",
    )
    assert turns == expected


def test_partial_quote_links_match_brute_force_despite_shared_footer(spark):
    rng = random.Random(4)
    bodies = []
    excerpts = []
    rows = []
    footer = random_sentences(rng, 3, 15)
    for number in range(1, 121):
        parent_words = rng.choice(bodies).split() if bodies else []
        start = rng.randrange(8)
        excerpts.append(" ".join(parent_words[start : start + rng.randint(4, 22)]))
        bodies.append(random_sentences(rng, 1, 30))
        quote = quote_text(f"[...] {excerpts[-1]}\n\n{footer}") if parent_words else ""
        rows.append(
            (f"m{number}", number, "user", f"{quote}\n{bodies[-1]}\n\n{footer}")
        )
    expected_parents = [
        max(
            (n for n, body in enumerate(bodies, 1) if excerpt and excerpt in body),
            default=None,
        )
        for excerpt in excerpts
    ]
    assert collect_sorted_rows(
        thread_messages(make_messages_df(spark, rows)), "number", "parent"
    ) == list(enumerate(expected_parents, 1))


def test_nested_quotes_link_across_missing_messages(spark):
    rng, rows, text = random.Random(3), [], ""
    for sent in range(1, 13):
        text = f"{random_sentences(rng, 2)}\n{quote_text(text)}"
        rows += [] if sent in (4, 8, 9) else [(f"m{sent}", sent, "user", text)]
    expected_levels = [None, 1, 1, 2, 1, 1, 3, 1, 1]
    actual = collect_sorted_rows(
        thread_messages(make_messages_df(spark, rows)),
        "number",
        "parent",
        "quote_level",
    )
    assert actual == [
        (number, number - 1 or None, level)
        for number, level in enumerate(expected_levels, 1)
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            build_transcripts(thread_messages(make_messages_df(spark, [])), max_turns=2)
        )
        == []
    )
