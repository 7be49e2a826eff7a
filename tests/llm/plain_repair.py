"""Reference implementation of conversation repair that extends each candidate with every edit."""

import re
from itertools import groupby, pairwise, product
from operator import add

from tests.llm.corpus import sha256
from tests.support.tables import Rows


def detect_faults(rows: list[tuple[str, str]]) -> list[str | None]:
    def classify_turn(index: int, text: str) -> str | None:
        if not text:
            return "blank"
        if rows[index] in rows[:index]:
            return "duplicate"
        return None if text[-1] in ".!?" else "truncated"

    return [
        classify_turn(index, text.rstrip(" \t\n\x0b\x0c\r"))
        for index, (_, text) in enumerate(rows)
    ]


def find_min_cost_repair(
    rows: list[tuple[str, str]], faults: list[str | None]
) -> tuple[int, str, tuple]:
    """Return the cost, audit string and turns of the minimum-cost repair."""

    def encode_roles(turns: tuple) -> str:
        return "".join(role[:1] or "?" for role, _ in turns)

    def prune(candidates: list) -> list:
        best_by_last_role = {}
        for candidate in sorted(candidates):
            if re.fullmatch("s?(ua)*u?", encode_roles(candidate[2])):
                best_by_last_role.setdefault(encode_roles(candidate[2][-1:]), candidate)
        return list(best_by_last_role.values())

    def with_inserts(candidates: list) -> list:
        insertions = [
            (),
            ("user",),
            ("assistant",),
            ("user", "assistant"),
            ("assistant", "user"),
        ]
        return [
            (
                cost + 2 * len(roles),
                audit + "I" * len(roles),
                (*turns, *((role, "") for role in roles)),
            )
            for cost, audit, turns in candidates
            for roles in insertions
        ]

    candidates = [(0, "", ())]
    for (role, text), fault in zip(rows, faults):
        penalty = fault == "truncated"
        edits = [(3, "D", ())]
        if fault not in ("blank", "duplicate"):
            edits += [(penalty, "K", ((role, text),))]
            edits += [
                (2 + penalty, "R", ((new_role, text),))
                for new_role in ("user", "assistant")
            ]
        extensions = product(with_inserts(candidates), edits)
        candidates = prune(
            [tuple(map(add, candidate, edit)) for candidate, edit in extensions]
        )
    return min(
        c
        for c in with_inserts(candidates)
        if re.fullmatch("(s?(ua)+)?", encode_roles(c[2]))
    )


def build_reference_report(turns: list[tuple]) -> Rows:
    """Build the expected repair report from ``(conv_id, turn, role, text)`` rows."""
    normalized = [
        (conv, turn, role or "", text or "") for conv, turn, role, text in turns
    ]
    normalized.sort(key=lambda row: [(value is not None, value) for value in row])
    report = []
    for conv_id, group in groupby(normalized, lambda row: row[0]):
        _, turn_numbers, *roles_and_texts = zip(*group)
        rows = list(zip(*roles_and_texts))
        turn_numbers = set(turn_numbers) - {None}
        faults = detect_faults(rows)
        cost, audit, repaired = find_min_cost_repair(rows, faults)
        transitions = [a[:1] + b[:1] for a, b in pairwise(roles_and_texts[0])]
        report.append(
            {
                "conv_id": conv_id,
                "gaps": (
                    max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                    if turn_numbers
                    else 0
                ),
                **{
                    name: faults.count(name)
                    for name in ("blank", "duplicate", "truncated")
                },
                "illegal": sum(
                    transition not in ("su", "ua", "au") for transition in transitions
                ),
                "cost": cost,
                "audit": audit,
                "repaired_sha256": sha256("\n".join(map(":".join, repaired))),
            }
        )
    return report
