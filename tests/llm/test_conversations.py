"""Test conversation repair against exhaustive search. All chat messages are synthetic."""

import heapq
import random
import re
from collections import defaultdict
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.corpus import with_conflicting_columns
from trendspark.llm.conversations import (
    apply_repairs,
    plan_repairs,
    build_repair_report,
)
from trendspark.llm.survivors import SurvivorPaths
from trendspark.llm.tables import CONVERSATIONS
from trendspark.llm.turn_grammar import EMPTY, FAULTS, EditCosts

ROLES = ("user", "assistant")
WHOLE = re.compile("(s?(ua)+)?")
BEGUN = re.compile("s?(ua)*u?")
CUSTOM_COSTS = EditCosts(rerole=2, delete=4, insert=1, truncated=2)


def find_min_cost_repair(messages, costs):
    """Find the minimum-cost repair of (role, text, fault) messages by best-first search over full edit strings.

    Return the cost, the audit string and the repaired messages.
    """
    frontier, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, n_read, initials, repaired = heapq.heappop(frontier)
        if not BEGUN.fullmatch(initials) or (n_read, initials[-1:]) in visited:
            continue
        visited.add((n_read, initials[-1:]))
        if n_read == len(messages) and WHOLE.fullmatch(initials):
            return cost, audit, list(repaired)
        transitions = [("I", costs.insert, 0, [(role, "")]) for role in ROLES]
        for role, text, fault in messages[n_read : n_read + 1]:
            transitions.append(("D", costs.delete, 1, []))
            if fault in (None, "truncated"):
                penalty = costs.truncated if fault else 0
                transitions.append(("K", penalty, 1, [(role, text)]))
                transitions += [
                    ("R", costs.rerole + penalty, 1, [(new_role, text)])
                    for new_role in ROLES
                ]
        for edit, edit_cost, n_consumed, added in transitions:
            next_initials = initials + "".join(role[:1] or "?" for role, _ in added)
            heapq.heappush(
                frontier,
                (
                    cost + edit_cost,
                    audit + edit,
                    n_read + n_consumed,
                    next_initials,
                    (*repaired, *added),
                ),
            )


def reference_repairs(rows, costs=EditCosts()):
    by_conversation = defaultdict(list)
    for conv_id, turn, role, text in rows:
        by_conversation[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, conv_rows in by_conversation.items():
        messages, seen = [], set()
        for *_, role, text in sorted(conv_rows):
            stripped = text.strip(" \t\n\v\f\r")
            fault_flags = not stripped, (role, text) in seen, stripped[-1:] not in ".!?"
            messages.append(
                (
                    role,
                    text,
                    next(
                        (
                            fault
                            for fault, flagged in zip(FAULTS, fault_flags)
                            if flagged
                        ),
                        None,
                    ),
                )
            )
            seen.add((role, text))
        turns = {turn for has_turn, turn, *_ in conv_rows if has_turn}
        yield (
            {
                "conv_id": conv_id,
                "gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0,
            }
            | {
                fault: sum(message[2] == fault for message in messages)
                for fault in FAULTS
            }
            | {
                "illegal": sum(
                    a[0][:1] + b[0][:1] not in ("su", "ua", "au")
                    for a, b in pairwise(messages)
                )
            }
            | dict(
                zip(
                    ("cost", "audit", "repaired"), find_min_cost_repair(messages, costs)
                )
            )
        )


def run_decoder(message_types, costs=EditCosts()):
    """Decode (role initial, fault) pairs and return the audit string and the decoder's peak node count."""
    decoder, transitions, emitted, peak_nodes = (
        SurvivorPaths(EMPTY, costs.slack),
        costs.message_moves(),
        [],
        0,
    )
    for message_type in message_types:
        emitted += decoder.advance(transitions[message_type])
        peak_nodes = max(peak_nodes, decoder.n_nodes)
    emitted += decoder.advance(costs.closing_moves())
    assert decoder.n_nodes == 1
    return "".join(edit.kind for edits in emitted for edit in edits), peak_nodes


@pytest.mark.parametrize("costs", [EditCosts(), CUSTOM_COSTS, EditCosts(1, 1, 1, 0)])
def test_decoder_matches_exhaustive_search_on_short_conversations(costs):
    message_types = [*product("suax", (None, "truncated")), ("u", "blank")]
    rng = random.Random(0)
    cases = [
        case for length in range(4) for case in product(message_types, repeat=length)
    ]
    for case in cases + [
        rng.choices(message_types, [1, 1, 6, 1, 6, 1, 1, 1, 2], k=rng.randint(4, 40))
        for _ in range(300)
    ]:
        assert (
            run_decoder(case, costs)[0]
            == find_min_cost_repair([(role, "", fault) for role, fault in case], costs)[
                1
            ]
        )


def test_decoder_memory_is_bounded_by_unresolved_suffix():
    rng = random.Random(1)
    message_types = [
        ("ua"[turn % 2], rng.choice([None] * 9 + ["blank"])) for turn in range(50_000)
    ]
    assert run_decoder(message_types)[1] < 150


def test_ties_are_broken_by_first_edit_regardless_of_length():
    for n_pairs in (1, 2, 5000):
        assert run_decoder([("u", None)] * (2 * n_pairs))[0] == "KR" * n_pairs
        assert run_decoder([("u", None)] * (2 * n_pairs + 1))[0] == "D" + "KR" * n_pairs


def chat_rows():
    rng = random.Random(2)
    texts = [
        None,
        "",
        " \n",
        "Cut off",
        "Hi!",
        "Fine. \n",
        "Größe 😀?",
        "Why? ",
        "Long. " * 20_000,
    ]

    def generate_message(conv_id, turn):
        roles = [ROLES[turn % 2], "user", "system", "tool", "agent", "User", "", None]
        role = rng.choices(roles, [12, 3, *[1] * 6])[0]
        text = rng.choices([f"Message {rng.random()}.", *texts], [20, *[1] * 8, 0.1])[0]
        return conv_id, rng.choices([turn, turn + 1, None], [12, 1, 0.3])[0], role, text

    rows = [
        generate_message(conv_id, turn)
        for conv_id in [*range(80), None]
        for turn in range(rng.randint(1, 9))
    ]
    rows += [generate_message(-1, turn) for turn in range(400)] + [
        (100, turn, "user", f"No. {turn}?") for turn in range(61)
    ]
    return rows + rows[:20] + [(101, 0, "user", "Again.")] * 50


@pytest.mark.parametrize(
    ("costs", "block_size"), [(EditCosts(), 4096), (EditCosts(), 7), (CUSTOM_COSTS, 1)]
)
def test_repairs_match_reference_for_any_block_size(spark, costs, block_size):
    messages_df = with_conflicting_columns(
        spark.createDataFrame(chat_rows(), CONVERSATIONS.schema)
    )
    edits_df = plan_repairs(messages_df, costs, block_size)
    expected = list(reference_repairs(chat_rows(), costs))
    assert_same_rows(build_repair_report(edits_df, block_size), expected, "conv_id")
    assert edits_df.filter(F.col("edit") != "I").count() == len(chat_rows())

    repaired = defaultdict(list)
    for conv_id, _, role, text in (
        apply_repairs(messages_df, edits_df).orderBy("step").collect()
    ):
        repaired[conv_id].append((role, text))
    assert repaired == {
        row["conv_id"]: row["repaired"] for row in expected if row["repaired"]
    }


def test_empty_input_produces_no_edits(spark):
    messages_df = spark.createDataFrame([], CONVERSATIONS.schema)
    edits_df = plan_repairs(messages_df)
    assert (
        edits_df.collect()
        == build_repair_report(edits_df).collect()
        == apply_repairs(messages_df, edits_df).collect()
        == []
    )
