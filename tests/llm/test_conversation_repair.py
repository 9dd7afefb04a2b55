"""Test conversation repair against a reference search. All chat turns are synthetic."""

import hashlib
import random
import re
from collections import defaultdict
from heapq import heappop, heappush
from itertools import compress, pairwise, product

import pytest

from tests.llm import corpora
from tests.support import assert_rows_equal, collect_sorted_rows
from valence.llm import queries, turn_alignment
from valence.llm.conversation_repair import (
    repair_conversations,
    repair_report,
    repaired_turns,
)
from valence.llm.turn_alignment import EditCosts

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
FAULTS = ("blank", "duplicate", "truncated")
VALID = re.compile("(s?(ua)+)?")
VIABLE = re.compile("s?(ua)*u?")


def find_min_cost_edits(rows, costs=EditCosts()):
    """Return ``(cost, audit, turns)`` for ``(role, text, fault)`` rows by uniform-cost search."""
    heap = [(0, "", 0, ())]
    visited = set()
    solutions = []
    while heap and (not solutions or heap[0][0] == solutions[0][0]):
        cost, audit, position, turns = heappop(heap)
        initials = "".join(role[:1] or "?" for role, _ in turns)
        if not VIABLE.fullmatch(initials) or (position, initials[-1:]) in visited:
            continue
        visited.add((position, initials[-1:]))
        if position == len(rows) and VALID.fullmatch(initials):
            solutions.append((cost, audit, turns))
        candidates = [
            (costs.insert, "I", 0, ((role, ""),)) for role in ("user", "assistant")
        ]
        for role, text, fault in rows[position : position + 1]:
            candidates.append((costs.delete, "D", 1, ()))
            if fault not in ("blank", "duplicate"):
                penalty = costs.truncated * (fault == "truncated")
                candidates.append((penalty, "K", 1, ((role, text),)))
                for new_role in ("user", "assistant"):
                    candidates.append(
                        (penalty + costs.rerole, "R", 1, ((new_role, text),))
                    )
        for edit_cost, edit, step, new_turns in candidates:
            heappush(
                heap,
                (cost + edit_cost, audit + edit, position + step, turns + new_turns),
            )
    return min(solutions)


def reference_repair(rows):
    """Repair ``(turn, role, text)`` rows; return the report row without ``conv_id``, and turns."""
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(key=lambda row: (row[0] is not None, *row))
    classified, seen = [], set()
    for _, role, text in rows:
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        faults = compress(
            FAULTS, [not last_char, (role, text) in seen, last_char not in ".!?"]
        )
        classified.append((role, text, next(faults, None)))
        seen.add((role, text))
    turn_numbers = {turn for turn, _, _ in rows} - {None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    faults = [sum(row[2] == fault for row in classified) for fault in FAULTS]
    invalid_transitions = sum(
        a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
    )
    cost, audit, turns = find_min_cost_edits(classified)
    digest = hashlib.sha256("\n".join(map(":".join, turns)).encode()).hexdigest()
    return (
        min(gaps, corpora.LARGEST_ID),
        *faults,
        invalid_transitions,
        cost,
        audit,
        digest,
    ), turns


def reference_results(rows):
    conversations = defaultdict(list)
    for conv_id, *row in rows:
        conversations[conv_id].append(row)
    repairs = {
        conv_id: reference_repair(conv) for conv_id, conv in conversations.items()
    }
    report = [(conv_id, *columns) for conv_id, (columns, _) in repairs.items()]
    turns = [
        (key, n, *turn)
        for key, (_, conv) in repairs.items()
        for n, turn in enumerate(conv)
    ]
    return report, turns


def random_turns(rng, conv_id, count):
    roles = ["user", "assistant"] * 5 + ["system", "system", "tool", "User", "", None]
    endings = [*".!?" * 3, "", ",", ". \n", ".\xa0"]
    return [
        (
            conv_id,
            rng.choice([2 * turn, turn, turn, turn, None]),
            rng.choice(roles),
            rng.choice(
                [
                    None,
                    " \t\v",
                    *[f"é{rng.randrange(2 * count)}{rng.choice(endings)}"] * 12,
                ]
            ),
        )
        for turn in range(count)
    ]


@pytest.mark.parametrize("costs", [EditCosts(), EditCosts(5, 2, 1, 0)])
def test_short_sequences_get_min_cost_repair_with_lexicographic_tie_break(costs):
    def decode_fault(code):
        return "blank" if code == "x" else "truncated" if code.isupper() else None

    for length in range(5):
        for codes in map("".join, product("suaoSUAx", repeat=length)):
            expected = find_min_cost_edits(
                [(code.lower(), "", decode_fault(code)) for code in codes], costs
            )
            assert (
                turn_alignment.repair(f"{codes}.", 0, 0, costs)[:2] == expected[:2]
            ), codes


def test_edge_case_conversations_match_reference_repair(spark):
    rng = random.Random(1)
    rows = [
        row for key in range(150) for row in random_turns(rng, key, rng.randint(1, 14))
    ]
    rows += rows[::9] + random_turns(rng, None, 6)
    rows += [(-1, 0, "user", "long " * 100_000 + "?"), (-1, 1, "assistant", "Yes.")]
    rows += [
        (-2, -corpora.LARGEST_ID, "user", "Far?"),
        (-2, corpora.LARGEST_ID, "agent", "Very."),
    ]
    repairs_df = repair_conversations(
        corpora.with_conflicting_columns(corpora.table(spark, rows, TURN_SCHEMA))
    )
    expected_report, expected_turns = reference_results(rows)
    assert_rows_equal(repair_report(repairs_df), expected_report)
    assert_rows_equal(repaired_turns(repairs_df), expected_turns)


def test_long_conversations_are_split_and_match_reference_repair(strained):
    rng = random.Random(2)
    lengths = {1: 260, 2: 3, None: 50, 4: 14}
    rows = [
        row for key, count in lengths.items() for row in random_turns(rng, key, count)
    ]
    rows += [(5, 0, "user", "Again?")] * 200 + [
        (6, turn, "user", " ") for turn in range(40)
    ]
    repairs_df = repair_conversations(corpora.table(strained, rows, TURN_SCHEMA))
    expected_report, expected_turns = reference_results(rows)
    assert_rows_equal(repair_report(repairs_df), expected_report)
    assert_rows_equal(repaired_turns(repairs_df), expected_turns)
    part_sizes = collect_sorted_rows(
        repairs_df.filter("conv_id = 1").selectExpr("size(turns)")
    )
    assert len(part_sizes) > 15 and max(part_sizes) < (40,)


def test_expected_conversation_without_turns_reports_zero_counts(spark):
    repairs_df = repair_conversations(corpora.table(spark, [], TURN_SCHEMA))
    expected_ids_df = corpora.table(spark, [(7,), (7,), (None,)], "conv_id long")
    defaults = (*[0] * 6, "", hashlib.sha256().hexdigest())
    assert_rows_equal(
        repair_report(repairs_df, expected_ids_df), [(7, *defaults), (None, *defaults)]
    )
    assert repaired_turns(repairs_df).count() == 0


def test_job_repairs_full_table_with_one_shuffle(spark, data_dirs, capsys):
    rows = collect_sorted_rows(
        corpora.run_query(data_dirs["sf0.01"], "FROM conversations")
    )
    repaired_df = queries.repaired_conversations(spark, data_dirs["sf0.01"])
    repaired_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert_rows_equal(repaired_df, reference_results(rows)[1])
