"""Tests for chat deduplication and formatting. All conversations are synthetic."""

from collections import Counter, defaultdict
from hashlib import md5
from random import Random

from icelane.llm.chat import ChatTemplate, format_chats
from icelane.llm.queries import formatted_chats
from tests.llm.support import (
    PYTHON_NODE_PATTERN,
    make_df,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import rows_by_key

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
CHATML_TURN_TEMPLATE = "<|im_start|>{}\n{}<|im_end|>\n"


def make_turns(conv_id, *texts):
    return [
        (conv_id, i, ("user", "assistant")[i % 2], text) for i, text in enumerate(texts)
    ]


def expected_maximal_conversations(rows):
    """Return the turn count, copy count and text of each retained conversation.

    This reference implementation compares full turn lists to drop duplicates and prefixes.
    """
    turns_by_id = defaultdict(set)
    for conv_id, turn, role, text in rows:
        role = "unknown" if role is None else role
        text = text or ""
        turns_by_id[conv_id].add(
            (-1 if turn is None else turn, role, md5(text.encode()).digest(), text)
        )
    turns_by_id.pop(None, None)
    messages_by_id = {
        key: tuple(turn[1::2] for turn in sorted(turns))
        for key, turns in turns_by_id.items()
    }
    copy_counts = Counter(messages_by_id.values())
    prefixes = {messages[:n] for messages in copy_counts for n in range(len(messages))}
    min_ids = {
        messages: key for key, messages in sorted(messages_by_id.items(), reverse=True)
    }
    return {
        key: (
            len(messages),
            copy_counts[messages],
            "".join(CHATML_TURN_TEMPLATE.format(*turn) for turn in messages),
        )
        for messages, key in min_ids.items()
        if messages not in prefixes
    }


def reassemble_conversations(result):
    conversations = {}
    for row in result.orderBy("part").collect():
        previous_text = conversations.get(row.conv_id, ("",))[-1]
        conversations[row.conv_id] = (
            row.n_turns,
            row.n_copies,
            previous_text + row.text,
        )
    return conversations


def test_drops_prefixes_and_duplicates_but_keeps_branches(spark, all_plans):
    rows = [
        *make_turns(1, "hi"),
        *make_turns(2, "hi", "hello"),
        *make_turns(4, "hi", "hello", "and?", "well"),
        *make_turns(3, "hi", "hello", "and?", "well"),
        *make_turns(5, "hi", "héllo \U0001f9ca"),
        *make_turns(6, "hello", "hi"),
        (7, 0, "system", "hi"),
        (8, 10, "user", "hi"),
    ]
    result = format_chats(
        make_df(spark, TURN_SCHEMA, rows), ChatTemplate("[", "] ", ";")
    )
    rows_by_id = rows_by_key(result, "conv_id")
    assert {key: (row.n_copies, row.text) for key, row in rows_by_id.items()} == {
        3: (2, "[user] hi;[assistant] hello;[user] and?;[assistant] well;"),
        5: (1, "[user] hi;[assistant] héllo \U0001f9ca;"),
        6: (1, "[user] hello;[assistant] hi;"),
        7: (1, "[system] hi;"),
    }
    trained_texts = {
        key: [row.text[start:end] for start, end in row.trained_spans]
        for key, row in rows_by_id.items()
    }
    assert trained_texts == {
        3: ["hello;", "well;"],
        5: ["héllo \U0001f9ca;"],
        6: ["hi;"],
        7: [],
    }
    assert "LeftAnti" in all_plans(result) and not PYTHON_NODE_PATTERN.search(
        all_plans(result)
    )


def test_edge_case_conversations_split_into_parts_match_reference(spark):
    rng = Random(1)
    rows = [
        (
            conv_id,
            rng.choice([i] * 14 + [None, i + 1]),
            rng.choice(["user"] * 9 + [None]),
            rng.choice(["a", "a", "a", "b", "", None]),
        )
        for conv_id in [None, *range(300)]
        for i in range(rng.randint(1, 7))
    ]
    rows += rng.choices(rows, k=200)
    rows += make_turns(900, *map(str, range(400))) + make_turns(
        901, *map(str, range(399))
    )
    rows += make_turns(902, "long " * 200_000)
    turns_df = with_conflicting_columns(
        make_df(spark, TURN_SCHEMA, rows), "part", "digest", "prefix", "n_turns"
    )
    expected = expected_maximal_conversations(rows)
    assert 50 < len(expected) < 200
    assert (
        reassemble_conversations(format_chats(turns_df, turns_per_part=3)) == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert format_chats(make_df(spark, TURN_SCHEMA)).count() == 0


def test_sample_data_matches_reference(spark, sample):
    rows = read_stored_rows(sample, "conversations", "conv_id", "turn", "role", "text")
    assert reassemble_conversations(
        formatted_chats(spark, sample)
    ) == expected_maximal_conversations(rows)
