"""Tests for minimum-cost conversation repair, including tie-breaking and segmentation."""

import random
from itertools import product

import pytest

from ledgerwood.llm import edit_search
from ledgerwood.llm.repair import repair_conversations, build_repair_report
from tests.llm.corpus import with_clashing_columns
from tests.llm.plain_repair import find_min_cost_repair, build_reference_report
from tests.support.tables import assert_same_rows

SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
FAULTS = {"-": None, "b": "blank", "t": "truncated"}


def generate_turns(conv_id: int | None, count: int) -> list[tuple]:
    """Generate synthetic chat turns, sampling from every fault type."""
    rng = random.Random(f"{conv_id} {count}")
    roles = ["user", "assistant"] * 4 + ["system", "tool", "agent", "", None]
    texts = [None, "", " \n", "Again.", "Again.", "cut off", "Sure!\t\n", "né? "]
    return [
        (
            conv_id,
            rng.choice([None, *[turn + rng.randrange(3)] * 12]),
            rng.choice(roles),
            rng.choice([*texts, *[f"Line {turn}."] * 12]),
        )
        for turn in range(0, 2 * count, 2)
    ]


def test_repair_matches_reference_for_all_short_conversations():
    turn_types = [*product("suax", "-t"), ("u", "b")]
    for rows in (
        rows for size in range(5) for rows in product(turn_types, repeat=size)
    ):
        role_codes, fault_codes = ("".join(row[i] for row in rows) for i in (0, 1))
        repair = edit_search.cheapest_repair(role_codes, fault_codes)
        expected = find_min_cost_repair(
            [(role, "") for role in role_codes], [FAULTS[code] for code in fault_codes]
        )
        assert (repair.cost, repair.audit) == expected[:2]


def test_repairs_example_conversation(spark):
    # Synthetic conversation.
    messages = [
        ("system", "Be brief."),
        ("assistant", "Hello!"),
        ("user", "Why?"),
        ("user", "Why?"),
        ("tool", "Because"),
    ]
    turns_df = spark.createDataFrame(
        [(1, 2 * n, *row) for n, row in enumerate(messages)], SCHEMA
    )
    (row,) = repair_conversations(turns_df).collect()
    assert (row.audit, row.cost, row.gaps, row.illegal) == ("KIKKDR", 8, 4, 3)
    assert row.turns == [
        messages[0],
        ("user", ""),
        *messages[1:3],
        ("assistant", "Because"),
    ]


@pytest.mark.parametrize("segment_rows", [3, 32])
def test_segmented_repair_matches_unsegmented_reference(spark, segment_rows):
    turns = [
        row
        for conv_id in range(150)
        for row in generate_turns(conv_id, conv_id % 11 + 1)
    ]
    turns += generate_turns(None, 40) + generate_turns(500, 300) + turns[:30]
    turns += [(501, n, "user", f"{n}.") for n in range(96)] + [
        (502, None, "user", "Same.")
    ] * 70
    turns += [(503, n, "user", "") for n in range(40)] + [(503, 40, "system", "Late.")]
    turns += [(503, 41, "user", "word " * 200_000), (504, 0, "user", "")]
    turns_df = with_clashing_columns(spark.createDataFrame(turns, SCHEMA))
    repaired_df = repair_conversations(turns_df, segment_rows)
    assert_same_rows(build_repair_report(repaired_df), build_reference_report(turns))
    assert repaired_df.filter(f"size(turns) > {2 * segment_rows + 2}").isEmpty()


def test_empty_table_and_extreme_turn_numbers(spark):
    assert (
        build_repair_report(
            repair_conversations(spark.createDataFrame([], SCHEMA))
        ).collect()
        == []
    )
    turns = [(1, -(2**63), "user", "A."), (1, 2**63 - 1, "assistant", "B.")]
    (row,) = build_repair_report(
        repair_conversations(spark.createDataFrame(turns, SCHEMA))
    ).collect()
    assert (row.gaps, row.audit) == (None, "KK")
