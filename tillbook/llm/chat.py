"""Repair conversation roles at minimum cost and render the conversations for training.

A valid conversation is an optional system message followed by alternating user and assistant messages, ending with an
assistant message. This is modelled as a state machine whose state is the last role to speak. Dynamic programming picks
a role and a transition for each turn: append it, merge it into the previous message, or insert empty messages first.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    lower,
    map_from_arrays,
    size,
    sort_array,
    struct,
    trim,
    try_element_at,
)

from tillbook.llm.frames import store
from tillbook.operators.ordered import OrderedGroups
from tillbook.operators.skew import join_lookup

START, SYSTEM, USER, ASSISTANT = STATES = "start", "system", "user", "assistant"
# State -> allowed next role -> roles of the messages that must be inserted between them.
_TRANSITION_INSERTS = {
    START: {SYSTEM: (), USER: (), ASSISTANT: (USER,)},
    SYSTEM: {USER: (), ASSISTANT: (USER,)},
    USER: {ASSISTANT: (), USER: (ASSISTANT,)},
    ASSISTANT: {USER: (), ASSISTANT: (USER,)},
}
# Final state -> roles of the messages that must be appended to complete the conversation.
_FINAL_INSERTS = {
    START: (),
    SYSTEM: (USER, ASSISTANT),
    USER: (ASSISTANT,),
    ASSISTANT: (),
}
# Common aliases for the canonical roles.
_ROLE_ALIASES = {
    "ai": ASSISTANT,
    "bot": ASSISTANT,
    "developer": SYSTEM,
    "gpt": ASSISTANT,
    "human": USER,
    "model": ASSISTANT,
}
_MERGE_SEPARATOR = "\n\n"
_RENDERED_SCHEMA = (
    "struct<text string, roles array<string>, assistant_spans array<struct<start long, end long>>, "
    "n_merged long, n_relabelled long, n_inserted long, cost double>"
)

TransitionCosts = dict[tuple[str, str], float]


@dataclass(frozen=True)
class RepairCosts:
    """The cost of each repair operation. By default, relabelling a role is the most expensive."""

    merge: float = 1.0
    insert: float = 2.0
    relabel: float = 3.0

    def merges(self, state: str, role: str) -> bool:
        return state == role and (role == SYSTEM or self.merge <= self.insert)

    def steps(self, original_role: str | None) -> TransitionCosts:
        """Return the cost of each state transition for a turn labelled `original_role`."""
        insert_costs = {
            (state, role): len(inserts) * self.insert
            for state in STATES
            for role, inserts in _TRANSITION_INSERTS[state].items()
        }
        merge_costs = {
            (role, role): self.merge for role in STATES[1:] if self.merges(role, role)
        }
        return {
            transition: cost + (transition[1] != original_role) * self.relabel
            for transition, cost in (insert_costs | merge_costs).items()
        }


@dataclass(frozen=True)
class ChatTemplate:
    """The prefix and suffix of each message. Defaults to ChatML."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"


def find_min_cost_paths(
    start: str, stages: Iterable[TransitionCosts]
) -> dict[str, tuple[float, list[str]]]:
    """Return the minimum cost and path (one state per stage) to each reachable final state, using Viterbi search."""
    best: dict[str, tuple[float, tuple]] = {start: (0.0, ())}
    for transitions in stages:
        previous, best = best, {}
        for (state, next_state), cost in transitions.items():
            if (
                state in previous
                and previous[state][0] + cost < best.get(next_state, (math.inf,))[0]
            ):
                best[next_state] = previous[state][0] + cost, (
                    next_state,
                    previous[state][1],
                )
    return {
        state: (cost, list(_backtrack(backpointer))[::-1])
        for state, (cost, backpointer) in best.items()
    }


def _backtrack(backpointer: tuple) -> Iterator[str]:
    while backpointer:
        state, backpointer = backpointer
        yield state


def _best_final_state(
    paths: dict[str, tuple[float, list[str]]], costs: RepairCosts
) -> str:
    return min(
        sorted(paths),
        key=lambda state: paths[state][0] + len(_FINAL_INSERTS[state]) * costs.insert,
    )


def format_conversations(
    turns: DataFrame,
    costs: RepairCosts = RepairCosts(),
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 4096,
) -> DataFrame:
    """Repair and render `turns` (`conv_id`, `turn`, `role`, `text`); other columns are ignored.

    Returns one row per conversation: `conv_id`, `part`, `n_turns`, the rendered `text`, the message `roles`,
    `assistant_spans` (code point ranges of the assistant's content in `text`, to train on), `n_merged`, `n_relabelled`,
    `n_inserted` and the repair `cost`. A conversation longer than `part_turns` turns is split into rows numbered by
    `part` from 0. It is still repaired as a whole, and concatenating its parts gives the full rendered text.

    No text is dropped, except that rows are deduplicated on all four columns. Turns are sorted by number (nulls last),
    then by role and text. Null text is treated as empty, and null or unknown roles are relabelled. Rows with a null
    `conv_id` form one conversation. Text is not escaped.
    """
    role = lower(trim("role"))
    role = coalesce(
        try_element_at(
            map_from_arrays(lit([*_ROLE_ALIASES]), lit([*_ROLE_ALIASES.values()])), role
        ),
        role,
    )
    turn = struct(
        col("turn").isNull().alias("unnumbered"), "turn", role.alias("role"), "text"
    )
    turns = turns.select(struct("conv_id").alias("key"), turn.alias("turn"))
    oversized_keys = store(
        turns.groupBy("key").count().where(col("count") > part_turns).select("key")
    )
    parts = (
        join_lookup(turns, oversized_keys, ["key"], "left_anti")
        .groupBy("key")
        .agg(_collect_sorted_turns())
    )
    parts = parts.withColumns(
        {"part": expr("0L"), "entry": lit(START), "exit": lit(None).cast("string")}
    )
    if not oversized_keys.isEmpty():
        parts = parts.unionByName(
            _split_conversations(
                join_lookup(turns, oversized_keys, ["key"], "left_semi"),
                costs,
                part_turns,
            )
        )

    @arrow_udf(_RENDERED_SCHEMA)
    def render_parts(*columns: pa.Array) -> pa.Array:
        result_type = pa.scalar(
            _repair_and_render(
                [{"role": ASSISTANT, "text": "sample"}],
                START,
                None,
                RepairCosts(),
                template,
            )
        ).type
        return pa.array(
            [
                _repair_and_render(*(value.as_py() for value in row), costs, template)
                for row in zip(*columns)
            ],
            result_type,
        )

    n_turns = size("turns").cast("long").alias("n_turns")
    parts = parts.select(
        "key.conv_id",
        "part",
        n_turns,
        render_parts("turns", "entry", "exit").alias("rendered"),
    )
    return parts.select("conv_id", "part", "n_turns", "rendered.*")


def _collect_sorted_turns() -> Column:
    return sort_array(collect_set("turn")).alias("turns")


def _split_conversations(
    turns: DataFrame, costs: RepairCosts, part_turns: int
) -> DataFrame:
    """Split long conversations into parts with their optimal entry and exit states. The last part's exit is null.

    Each part is reduced to a matrix of minimum state-to-state costs. The same dynamic program then runs over the parts.
    """

    @arrow_udf("array<double>")
    def compute_cost_matrices(batch: pa.Array) -> pa.Array:
        matrices = []
        for roles in batch:
            stages = [costs.steps(role) for role in roles.as_py()]
            paths_by_entry = [find_min_cost_paths(entry, stages) for entry in STATES]
            matrices.append(
                [
                    paths.get(state, (math.inf,))[0]
                    for paths in paths_by_entry
                    for state in STATES
                ]
            )
        return pa.array(matrices, pa.list_(pa.float64()))

    def assign_boundary_states(parts: pa.Table) -> pa.Table:
        parts, transitions = parts.sort_by("part"), [
            (entry, state) for entry in STATES for state in STATES
        ]
        paths = find_min_cost_paths(
            START,
            (dict(zip(transitions, matrix.as_py())) for matrix in parts["through"]),
        )
        boundary_states = paths[_best_final_state(paths, costs)][1][:-1]
        exit_states = pa.array([*boundary_states, None], pa.string())
        return (
            parts.drop_columns("through")
            .append_column("entry", [[START, *boundary_states]])
            .append_column("exit", exit_states)
        )

    numbered_turns = (
        OrderedGroups.of(turns.distinct(), ["key"], ["turn"])
        .row_number("number")
        .rows()
    )
    parts = store(
        numbered_turns.groupBy(
            "key", expr(f"(number - 1) DIV {part_turns}").alias("part")
        ).agg(_collect_sorted_turns())
    )
    cost_matrices = parts.select(
        "key", "part", compute_cost_matrices("turns.role").alias("through")
    )
    schema = f"{parts.select('key', 'part').schema.toDDL()}, entry string, exit string"
    return parts.join(
        cost_matrices.groupBy("key").applyInArrow(assign_boundary_states, schema),
        ["key", "part"],
    )


def _repair_and_render(
    turns: Sequence[dict],
    entry_state: str,
    exit_state: str | None,
    costs: RepairCosts,
    template: ChatTemplate,
) -> dict:
    """Repair and render one part. If `exit_state` is None, this is the last part and ends the conversation."""
    paths = find_min_cost_paths(
        entry_state, (costs.steps(turn["role"]) for turn in turns)
    )
    path = paths[exit_state or _best_final_state(paths, costs)][1]
    chunks, roles, spans, offset, n_merged, state = [], [], [], 0, 0, entry_state

    def write(text: str) -> None:
        nonlocal offset
        chunks.append(text)
        offset += len(text)

    def open_messages(*speakers: str) -> None:
        nonlocal state
        for speaker in speakers:
            write(
                template.closing * (state != START)
                + template.opening.replace("{role}", speaker)
            )
            roles.append(state := speaker)

    for turn, role in zip(turns, path):
        if costs.merges(state, role):
            write(_MERGE_SEPARATOR)
            n_merged += 1
        else:
            open_messages(*_TRANSITION_INSERTS[state][role], role)
        if turn["text"] and role == ASSISTANT:
            spans.append({"start": offset, "end": offset + len(turn["text"])})
        write(turn["text"] or "")
    if not exit_state:
        open_messages(*_FINAL_INSERTS[state])
        write(template.closing)
    n_relabelled = sum(turn["role"] != role for turn, role in zip(turns, path))
    n_inserted = len(roles) + n_merged - len(turns)
    return {
        "text": "".join(chunks),
        "roles": roles,
        "assistant_spans": spans,
        "n_merged": n_merged,
        "n_relabelled": n_relabelled,
        "n_inserted": n_inserted,
        "cost": float(
            n_merged * costs.merge
            + n_relabelled * costs.relabel
            + n_inserted * costs.insert
        ),
    }
