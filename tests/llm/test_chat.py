"""Tests for chat formatting and validation. All chat turns in this file are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from podium.errors import PodiumError
from podium.llm.chat import (
    START_STATE,
    ChatTemplate,
    format_conversations,
    parse_turns,
    validation_aggregates,
)
from podium.llm.queries import conversation_digests
from podium.queries import table
from tests.helpers import connect_duckdb, plan_nodes
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    assert_no_python,
    sorted_tuples,
    make_df_with_colliding_columns,
)

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": None}
TAGGED_TEMPLATE = ChatTemplate(
    "<|start|>", "<|text|>", "<|end|>\n", ("<|pad|>",), "§", learn_to_stop=True
)


def reference_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        full_digest, loss_digest = (
            hashlib.sha256(t.encode()).hexdigest() for t in (full_text, loss_text)
        )
        yield conv_id, len(turns), full_digest, len(loss_text), loss_digest


def test_segments_follow_template(spark):
    turns_df = spark.createDataFrame(
        [(1, 5, "assistant", "§<|pad|>"), (1, 2, "user", "Hi")], TURN_SCHEMA
    )
    formatted_df = format_conversations(turns_df, TAGGED_TEMPLATE)
    (row,) = formatted_df.collect()
    assert [tuple(segment) for segment in row.segments] == [
        ("<|start|>user<|text|>", False),
        ("Hi", False),
        ("<|end|>\n", False),
        ("<|start|>assistant<|text|>", False),
        ("§0;§4;", True),
        ("<|end|>\n", True),
    ]
    assert row.text == "".join(segment.text for segment in row.segments)
    assert_no_python(formatted_df)


@pytest.mark.parametrize("page_turns", [256, 2, 1])
def test_validation_finds_first_invalid_transition_across_pages(spark, page_turns):
    expected = {
        "suaua": (None, True, True),
        "uatta": (None, True, True),
        "uau": (None, True, False),
        "au": (0, False, False),
        "uaaua": (2, False, True),
        "uauas": (4, False, False),
        "u?a": (1, False, True),
    }
    rows = [
        (roles, i, ROLES[role], "x")
        for roles in expected
        for i, role in enumerate(roles)
    ]
    turns_df = spark.createDataFrame(rows, TURN_SCHEMA.replace("bigint", "string", 1))
    pages_df = format_conversations(turns_df, page_turns=page_turns)
    actual = pages_df.groupBy("conv_id").agg(*validation_aggregates()).collect()
    assert {row[0]: row[1:] for row in actual} == expected


def test_template_supports_custom_state_machine(spark):
    template = ChatTemplate(
        transitions={START_STATE: ["a"], "a": ["a", "b"], "b": []}, loss_roles=["b"]
    )
    turns_df = spark.createDataFrame(
        [(1, i, role, "x") for i, role in enumerate("aabb")], TURN_SCHEMA
    )
    (row,) = format_conversations(turns_df, template).collect()
    assert (row.faults, row.state, sum(segment.loss for segment in row.segments)) == (
        [3],
        "b",
        2,
    )


@pytest.mark.parametrize("template", [ChatTemplate(), TAGGED_TEMPLATE])
def test_turns_containing_control_strings_round_trip(spark, template):
    controls = [
        template.open_turn,
        template.open_text,
        template.close_turn,
        *template.reserved,
    ]
    fragments = [
        *controls,
        *"".join(controls),
        template.escape,
        *"0123;",
        controls[0][:3],
        "\n",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(1000)]
    rows = [(n, 0, texts[n - 1], text) for n, text in enumerate(texts)]
    pages_df = format_conversations(spark.createDataFrame(rows, TURN_SCHEMA), template)
    for conv_id, text, turns in pages_df.select(
        "conv_id", "text", parse_turns("text", template)
    ).collect():
        assert [tuple(turn) for turn in turns] == [rows[conv_id][2:]]
        assert all(
            text.count(control) == "".join(controls[:3]).count(control)
            for control in controls
        )


def test_digests_handle_edge_cases_duplicates_and_long_conversations(spark):
    rows = [(1, i, ROLES["ua"[i % 2]], text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        rows[3],
        (1, 3, None, "tie"),
        (1, None, "assistant", "last"),
        (None, 0, None, None),
    ]
    rows += [(2, 3 * i, ROLES["ua"[i % 2]], f"t{i}") for i in range(51_000)]
    turns_df = make_df_with_colliding_columns(
        spark, rows, TURN_SCHEMA, ["page", "place", "id"]
    )
    actual = conversation_digests(turns_df).collect()
    assert sorted_tuples(row[:5] for row in actual) == sorted_tuples(
        reference_digests(rows)
    )
    assert {row.conv_id: row.valid for row in actual} == {
        1: False,
        2: True,
        None: False,
    }
    assert conversation_digests(turns_df.limit(0)).collect() == []


def test_skewed_conversation_adds_no_shuffle_for_other_conversations(spark):
    turns_df = spark.range(60_000).selectExpr(
        "if(id < 51000, -1, id div 2) AS conv_id",
        "id AS turn",
        "'user' AS role",
        "'x' AS text",
    )
    pages_df = format_conversations(turns_df)
    assert plan_nodes(pages_df).count("ShuffleExchange") == 2
    assert pages_df.selectExpr("sum(n_turns)", "max(n_turns)").first() == (60_000, 256)


@pytest.mark.parametrize(
    "changes",
    [{"close_turn": "##"}, {"open_text": ""}, {"escape": "<"}, {"reserved": ["1"]}],
)
def test_rejects_ambiguous_templates(changes):
    with pytest.raises(PodiumError):
        ChatTemplate(**changes)


def test_digests_match_reference_on_small_dataset(spark, small_data):
    rows = connect_duckdb(small_data).sql("FROM conversations").fetchall()
    actual = conversation_digests(table(spark, small_data, "conversations")).collect()
    assert sorted_tuples(row[:5] for row in actual) == sorted_tuples(
        reference_digests(rows)
    )
