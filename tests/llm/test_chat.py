import random
from itertools import groupby, pairwise, product

import pytest

from tests.llm.corpus import records
from tests.support import make_df
from tillbook.llm.chat import RepairCosts, ChatTemplate, format_conversations

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ("system", "user", "assistant")
COMPACT_TEMPLATE = ChatTemplate("[{role}:", "]")


def brute_force_min_cost(
    input_roles: tuple[str | None, ...], costs: RepairCosts
) -> float:
    """Return the minimum repair cost over all role assignments with system turns only at the start."""
    candidate_costs = []
    for roles in product(ROLES, repeat=len(input_roles)):
        dialogue_roles = [role for role in roles if role != "system"]
        if "system" not in roles[len(roles) - len(dialogue_roles) :]:
            repeat_cost = sum(
                prev == curr for prev, curr in pairwise(dialogue_roles)
            ) * min(costs.merge, costs.insert)
            boundary_cost = (
                (dialogue_roles[:1] != ["user"])
                + (dialogue_roles[-1:] != ["assistant"])
            ) * costs.insert
            relabel_cost = (
                sum(old != new for old, new in zip(input_roles, roles)) * costs.relabel
            )
            candidate_costs.append(
                repeat_cost
                + boundary_cost
                + relabel_cost
                + max(roles.count("system") - 1, 0) * costs.merge
            )
    return min(candidate_costs)


@pytest.mark.parametrize(
    "costs", [RepairCosts(), RepairCosts(merge=5, insert=1, relabel=1.5)]
)
def test_repairs_all_short_conversations_at_minimum_cost(spark, costs):
    role_sequences = [
        roles
        for length in range(1, 5)
        for roles in product([*ROLES, None], repeat=length)
    ]
    rows = [
        (conv_id, turn, role, f"<{turn}>")
        for conv_id, roles in enumerate(role_sequences)
        for turn, role in enumerate(roles)
    ]
    repaired = records(format_conversations(make_df(spark, rows, TURNS_SCHEMA), costs))
    assert len(repaired) == len(role_sequences)
    for row in repaired:
        dialogue_roles = row["roles"][row["roles"][0] == "system" :]
        assert dialogue_roles and dialogue_roles == ["user", "assistant"] * (
            len(dialogue_roles) // 2
        )
        assert row["cost"] == brute_force_min_cost(
            role_sequences[row["conv_id"]], costs
        )
        offsets = [row["text"].index(f"<{turn}>") for turn in range(row["n_turns"])]
        assert offsets == sorted(offsets)


def test_renders_edge_case_turns(spark):
    # These chat turns are synthetic.
    long_text = "word " * 100_000
    rows = [
        (1, 0, " Human", "hé"),
        (1, 0, " Human", "hé"),
        (1, 0, "user", "again"),
        (1, None, "gpt", "😀 bye"),
    ]
    rows += [
        (1, 7, "assistant", None),
        (2, 0, "assistant", long_text),
        (None, 0, "tool", "lost"),
        (None, 1, None, ""),
    ]
    turns_df = make_df(spark, rows, TURNS_SCHEMA).selectExpr(
        "*", "1 AS part", "2 AS key"
    )
    actual = {
        row["conv_id"]: row
        for row in records(format_conversations(turns_df, template=COMPACT_TEMPLATE))
    }
    assert {conv_id: row["text"] for conv_id, row in actual.items()} == {
        1: "[user:again\n\nhé][assistant:\n\n😀 bye]",
        2: f"[user:][assistant:{long_text}]",
        None: "[user:lost][assistant:]",
    }
    assert [
        actual[1]["text"][span["start"] : span["end"]]
        for span in actual[1]["assistant_spans"]
    ] == ["😀 bye"]


def test_splitting_long_conversations_preserves_optimal_repair(spark, as_if_large):
    rng = random.Random(0)
    rows = [
        (conv_id, 10 * turn, rng.choice(ROLES), f"<{turn}>")
        for conv_id in (3, 8, 200)
        for turn in range(conv_id)
    ]
    turns_df = make_df(spark, rows, TURNS_SCHEMA)
    unsplit_costs = {
        row["conv_id"]: row["cost"] for row in records(format_conversations(turns_df))
    }
    parts = records(
        format_conversations(turns_df, template=COMPACT_TEMPLATE, part_turns=7).orderBy(
            "conv_id", "part"
        )
    )
    assert max(row["n_turns"] for row in parts) == 7 and {
        row["conv_id"] for row in parts
    } == set(unsplit_costs)
    for conv_id, conv_parts in groupby(parts, key=lambda row: row["conv_id"]):
        conv_parts = list(conv_parts)
        text, roles = "".join(row["text"] for row in conv_parts), [
            role for row in conv_parts for role in row["roles"]
        ]
        assert sum(row["cost"] for row in conv_parts) == unsplit_costs[conv_id]
        assert [message.split(":")[0] for message in text[1:-1].split("][")] == roles
        assert (
            roles[roles[0] == "system" :] == ["user", "assistant"] * (len(roles) // 2)
            and text.count("<") == conv_id
        )
