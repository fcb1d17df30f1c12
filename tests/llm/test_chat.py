"""Test conversation snapshot deduplication against an all-pairs reference. All turns are synthetic."""

import random
from collections import defaultdict

import pytest

from tests.comparing import to_sorted_rows
from tests.llm.corpus import collect_as_dicts, with_conflicting_columns
from tripflow.llm import queries
from tripflow.llm.chat import ChatTemplate, format_conversations
from tripflow.llm.tables import read_table
from tripflow.sources.local import create_local_dataframe


def create_turns_df(spark, rows):
    return with_conflicting_columns(
        create_local_dataframe(
            spark, rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
        )
    )


def reference_format_conversations(rows) -> dict:
    turns_by_id = defaultdict(set)
    for conv_id, turn, role, text in rows:
        turns_by_id[conv_id].add(
            (turn or 0, "unknown" if role is None else role, text or "")
        )
    ids_by_messages = defaultdict(list)
    for conv_id in sorted(turns_by_id, key=lambda conv_id: (conv_id is None, conv_id)):
        ids_by_messages[
            tuple(turn[1:] for turn in sorted(turns_by_id[conv_id]))
        ].append(conv_id)
    return {
        ids[0]: (
            len(messages),
            len(ids),
            "".join(
                f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages
            ),
        )
        for messages, ids in ids_by_messages.items()
        if not any(
            len(other) > len(messages) and other[: len(messages)] == messages
            for other in ids_by_messages
        )
    }


def merge_conversation_parts(parts_df) -> dict:
    merged = {}
    for row in sorted(collect_as_dicts(parts_df), key=lambda row: row["part"]):
        prefix = merged[row["conv_id"]][2] if row["part"] else ""
        merged[row["conv_id"]] = row["n_turns"], row["n_copies"], prefix + row["text"]
    return merged


@pytest.mark.parametrize("turns_per_part", [1024, 3])
def test_keeps_only_maximal_conversations_regardless_of_turn_numbering(
    spark, turns_per_part
):
    rng, rows = random.Random(5), []
    for conv_id in range(150):
        first_turn = rng.choice([0, 1, -4])
        stride = rng.choice([1, 2])
        for turn in range(rng.randint(1, 7)):
            rows.append(
                (
                    conv_id,
                    first_turn + stride * turn,
                    ("user", "assistant")[turn % 2],
                    rng.choice("aab"),
                )
            )
    expected = reference_format_conversations(rows)
    assert (
        merge_conversation_parts(
            format_conversations(
                create_turns_df(spark, rows), turns_per_part=turns_per_part
            )
        )
        == expected
    )
    assert 10 < len(expected) < 75


EDGE_CASE_TURNS = [
    *[(1, 0, "user", "hi")] * 2,
    (2, None, "user", "hi"),
    (2, 1, None, None),
    (None, 0, "user", "tie b"),
    (None, 0, "user", "tie a"),
    (3, 0, "user", "long " * 100_000),
    (4, 0, "us", "er:hi"),
    (5, 0, "", ""),
]


@pytest.mark.parametrize("rows", [EDGE_CASE_TURNS, []], ids=["odd", "empty"])
def test_edge_cases_match_reference(spark, rows):
    assert merge_conversation_parts(
        format_conversations(create_turns_df(spark, rows))
    ) == reference_format_conversations(rows)


def test_trained_spans_cover_trained_role_messages(spark):
    rows = [
        (1, 0, "user", "\U0001f695?"),
        (1, 1, "bot", "Sí"),
        (1, 2, "user", "[bot] forged."),
        (1, 3, "bot", ""),
    ]
    (row,) = collect_as_dicts(
        format_conversations(
            create_turns_df(spark, rows), ChatTemplate("[", "] ", ".", ("bot",))
        )
    )
    assert row["text"] == "[user] \U0001f695?.[bot] Sí.[user] [bot] forged..[bot] ."
    assert [
        row["text"][span["start"] : span["stop"]] for span in row["trained_spans"]
    ] == ["Sí.", "."]


def test_query_matches_reference(spark, corpus_dir):
    expected = reference_format_conversations(
        to_sorted_rows(read_table(spark, corpus_dir, "conversations"))
    )
    assert (
        merge_conversation_parts(queries.formatted_conversations(spark, corpus_dir))
        == expected
    )
