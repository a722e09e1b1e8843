"""Tests for conversation repair. All chat turns are synthetic."""

from __future__ import annotations

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from loadlens.llm import audit_trails, queries
from loadlens.llm.conversations import (
    repair_conversations,
    explode_repaired_turns,
    summarise_repairs,
)
from loadlens.llm.tables import SCHEMAS
from loadlens.llm.turn_grammar import EditCosts
from tests.comparing import assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, prose, table
from tests.llm.plain_repair import (
    SUMMARY_COLUMNS,
    find_min_cost_repair,
    sort_and_validate_turns,
    build_repair_summary,
)

ROLES = ["user", "assistant"] * 4 + ["system", "tool", "admin", "", "😀", None]


def generate_conversations(count: int, max_turns: int) -> dict[int | None, list[tuple]]:
    rng = random.Random(count)

    def generate_turn(size: int) -> tuple:
        sentence = f"{rng.randrange(3 * size)}{rng.choice(['.', '?', '! ', '.', ''])}"
        text = rng.choice(EDGE_CASE_TEXTS) if rng.random() < 0.15 else sentence
        return rng.choice([None, *range(-1, 2 * size)]), rng.choice(ROLES), text

    sizes = {conv_id: rng.randint(1, max_turns) for conv_id in [None, *range(count)]}
    return {
        conv_id: [generate_turn(size) for _ in range(size)]
        for conv_id, size in sizes.items()
    }


def create_turns_df(spark, conversations: dict):
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    conflicting_columns = dict.fromkeys(("key", "part", "audit", "place"), lit("mine"))
    return table(spark, SCHEMAS["conversations"], rows).withColumns(conflicting_columns)


@given(
    st.lists(st.tuples(st.integers(0), st.text("DK"))), st.sampled_from([1, 3, 2**61])
)
def test_audit_trails_sort_lexicographically_despite_hash_collisions(branches, modulus):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(audit_trails, "_HASH_MODULUS", modulus)
        trails = [audit_trails.PersistentString()]
        strings = [""]
        for parent, suffix in branches:
            trails.append(trails[parent % len(strings)] + suffix)
            strings.append(strings[parent % len(strings)] + suffix)
    assert list(map(str, sorted(trails))) == sorted(strings)


def test_repair_summary_matches_worked_example(spark):
    conversations = {
        1: [(0, "system", "Be brief."), (1, "user", "Hi?"), (4, "user", "Hello. \n")],
        2: [
            (0, "user", "A?"),
            (0, "user", "A?"),
            (1, "assistant", " "),
            (2, "assistant", "B"),
        ],
        3: [(0, "user", "A?"), (1, "user", "B?"), (2, "assistant", "C.")],
        4: [(-(2**63), "user", "A?"), (2**63 - 1, "assistant", "B.")],
    }
    assert_rows(
        summarise_repairs(repair_conversations(create_turns_df(spark, conversations))),
        "conv_id gaps blank duplicate truncated illegal cost audit",
        [
            (1, 2, 0, 0, 0, 1, 1, "KKR"),
            (2, 0, 1, 1, 1, 2, 8, "DDDD"),
            (3, 0, 0, 0, 0, 1, 2, "DKK"),
            (4, None, 0, 0, 0, 0, 0, "KK"),
        ],
    )


@pytest.mark.parametrize(
    ("costs", "part_turns"),
    [
        (EditCosts(), 1024),
        (EditCosts(), 7),
        (EditCosts(2, 2, 1, 1), 1),
        (EditCosts(3, 4, 1, 0), 3),
    ],
)
def test_repairs_have_minimum_cost_regardless_of_part_size(spark, costs, part_turns):
    conversations = generate_conversations(150, 9) | generate_conversations(3, 200)
    conversations[-1] = [
        (0, "user", prose(0, 60_000) + "?"),
        *[(1, "assistant", "Yes.")] * 300,
    ]
    parts_df = repair_conversations(
        create_turns_df(spark, conversations), costs, part_turns
    ).cache()
    summaries = [build_repair_summary(*item, costs) for item in conversations.items()]
    assert_rows(summarise_repairs(parts_df), SUMMARY_COLUMNS, summaries)
    assert (
        max(len(part.audit.replace("I", "")) for part in parts_df.collect())
        <= part_turns
    )
    expected = [
        (conv_id, turn_index, *message)
        for conv_id, turns in conversations.items()
        for turn_index, message in enumerate(
            find_min_cost_repair(sort_and_validate_turns(turns), costs)[2]
        )
    ]
    assert_rows(explode_repaired_turns(parts_df), "conv_id turn role text", expected)
    parts_df.unpersist()


def test_handles_empty_input_and_rejects_zero_insert_cost(spark):
    assert (
        summarise_repairs(repair_conversations(create_turns_df(spark, {}))).collect()
        == []
    )
    with pytest.raises(ValueError, match="inserting"):
        EditCosts(insert=0)


def test_repair_is_idempotent(spark, data_root):
    repaired_df = queries.repair_turns(spark, str(data_root / "sf0.001"))
    audits = [
        row.audit
        for row in summarise_repairs(repair_conversations(repaired_df)).collect()
    ]
    assert set("".join(audits)) == {"K"}
