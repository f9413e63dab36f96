"""All conversation turns in these tests are synthetic."""

import hashlib
import heapq
import random
import re
from collections import defaultdict
from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sector_uptake.llm import audit_paths
from sector_uptake.llm.audit_paths import END, AuditPrefix, find_min_cost_paths
from sector_uptake.llm.conversations import repair_conversations, summarize_repairs
from sector_uptake.session import session_settings
from sector_uptake.sources.frames import create_local_df
from tests.llm.corpus import (
    sort_nulls_first,
    collect_sorted_rows,
    with_conflicting_columns,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
EMPTY_HASH = hashlib.sha256().hexdigest()


def find_turn_faults(messages):
    for i, (role, text) in enumerate(messages):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace:
            yield "b"
        else:
            yield (
                "d"
                if (role, text) in messages[:i]
                else "-" if non_whitespace[-1] in ".!?" else "t"
            )


def find_min_cost_repair(messages, faults):
    """Search edit sequences by cost, then lexicographically, until one produces a valid role sequence."""
    heap, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, position, repaired = heapq.heappop(heap)
        role_codes = "".join(role[:1] or "?" for role, _ in repaired)
        if (
            not re.fullmatch("s?(ua)*u?", role_codes)
            or (position, role_codes[-1:]) in visited
        ):
            continue
        visited.add((position, role_codes[-1:]))
        if position == len(messages) and re.fullmatch("(s?(ua)+)?", role_codes):
            return cost, audit, repaired
        transitions = [(2, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if position < len(messages):
            transitions.append((3, "D", 1, []))
            if faults[position] not in "bd":
                penalty = faults[position] == "t"
                transitions.append((penalty, "K", 1, [messages[position]]))
                transitions += [
                    (2 + penalty, "R", 1, [(role, messages[position][1])])
                    for role in ("user", "assistant")
                ]
        for edit_cost, edit, consumed, emitted in transitions:
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    audit + edit,
                    position + consumed,
                    (*repaired, *emitted),
                ),
            )


def reference_repair_summaries(rows):
    conversations, summaries = defaultdict(list), []
    for conv_id, *row in sort_nulls_first(
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows
    ):
        conversations[conv_id].append(row)
    for conv_id, conv_rows in conversations.items():
        turns, messages = {turn for turn, _, _ in conv_rows} - {None}, [
            (role, text) for _, role, text in conv_rows
        ]
        faults = list(find_turn_faults(messages))
        gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
        illegal = sum(
            role[:1] + next_role[:1] not in ("su", "ua", "au")
            for (role, _), (next_role, _) in pairwise(messages)
        )
        cost, audit, repaired = find_min_cost_repair(messages, faults)
        digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
        summaries.append(
            (conv_id, gaps, *map(faults.count, "bdt"), illegal, cost, audit, digest)
        )
    return summaries


def generate_random_conversation(conv_id, num_turns):
    rng = random.Random(num_turns if conv_id is None else conv_id)
    roles = ["user", "assistant"] * 4 + ["system", "agent", "User", "", None]
    texts = [
        "",
        " \t\x0b",
        None,
        "Yes.",
        "Yes.",
        "Really?\r\n",
        " ",
        "Wait! ",
        "Ça va。",
    ]
    turns = [None, *range(-2, num_turns)]
    return [
        (
            conv_id,
            rng.choice(turns),
            rng.choice(roles),
            rng.choice([*texts, *[f"Line {n}."] * 9, f"and so {n}"]),
        )
        for n in range(num_turns)
    ]


def repair_and_summarise(spark, rows, **options):
    turns_df = with_conflicting_columns(
        create_local_df(spark, rows, TURNS_SCHEMA)
    ).selectExpr("*", "1 as part", "2 as audit")
    return collect_sorted_rows(
        summarize_repairs(repair_conversations(turns_df.repartition(3), **options))
    )


def compute_chain_hash(edits, prefix):
    for edit in edits:
        prefix = AuditPrefix(prefix, edit)
    return prefix


@pytest.mark.parametrize("modulus", [audit_paths.HASH_MODULUS, 3, 1])
@given(
    shared=st.text("DIKR", max_size=70),
    one=st.text("KR", max_size=70),
    other=st.text("KR", max_size=70),
)
def test_audits_sort_lexicographically_despite_hash_collisions(
    modulus, shared, one, other
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(audit_paths, "HASH_MODULUS", modulus)
        prefix = compute_chain_hash(shared, AuditPrefix())
        assert (
            compute_chain_hash(one, prefix) < compute_chain_hash(other, prefix)
        ) == (one < other)
        assert str(compute_chain_hash(one, prefix)) == shared + one


@given(
    st.lists(
        st.tuples(st.sampled_from("suuaa?"), st.sampled_from("---tbd")), max_size=14
    )
)
def test_dynamic_programming_matches_reference_search(rows):
    cost, audit = find_min_cost_paths("".join(map("".join, rows)))[END]
    assert (cost, str(audit)) == find_min_cost_repair(
        rows, [fault for _, fault in rows]
    )[:2]


def test_repair_matches_hand_computed_example(spark):
    turns = [
        (0, "system", "Be brief."),
        *[(1, "user", "Hi.")] * 2,
        (2, "user", "Hello"),
        (5, "user", "Why?"),
    ]
    [part] = repair_conversations(
        create_local_df(spark, [(7, *row) for row in turns], TURNS_SCHEMA)
    ).collect()
    assert (part.gaps, part.blank, part.duplicate, part.truncated, part.illegal) == (
        2,
        0,
        1,
        1,
        3,
    )
    # KKDIKR and KKDRKI have the same cost but lose the lexicographic tie-break.
    assert (part.cost, part.audit) == (8, "KKDDR")
    assert list(map(tuple, part.messages)) == [
        ("system", "Be brief."),
        ("user", "Hi."),
        ("assistant", "Why?"),
    ]


@pytest.mark.parametrize("part_rows", [1024, 7, 1])
def test_edge_case_repairs_are_independent_of_part_size(spark, part_rows):
    rows = [
        row
        for conv_id in range(120)
        for row in generate_random_conversation(conv_id, 1 + conv_id % 20)
    ] + generate_random_conversation(None, 30)
    rows += (
        [(200, None, "user", "Same.")] * 40
        + [(201, 0, "user", None)]
        + [(202, n, "user", " ") for n in range(9)]
    )
    actual = repair_and_summarise(spark, rows, part_rows=part_rows)
    assert actual == reference_repair_summaries(rows)
    assert actual[-1] == (202, 0, 9, 0, 0, 8, 27, "D" * 9, EMPTY_HASH)


def test_long_texts_get_separate_parts_without_truncation(spark):
    long_text = "word " * 1_000_000
    rows = [
        (1, 0, "user", f"{long_text}."),
        (1, 1, "assistant", long_text),
        (1, 2, "user", f"{long_text}."),
        (2, 0, "user", "Hi."),
    ]
    assert repair_and_summarise(
        spark, rows, part_rows=100
    ) == reference_repair_summaries(rows)
    assert (
        repair_conversations(create_local_df(spark, rows, TURNS_SCHEMA), 100).count()
        == 4
    )


def test_skewed_conversation_is_split_across_partitions(spark):
    rows = generate_random_conversation(1, 3000) + generate_random_conversation(2, 5)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        parts_df = repair_conversations(
            create_local_df(spark, rows, TURNS_SCHEMA), 100
        ).filter("conv_id = 1")
        assert (
            parts_df.count() == 30
            and parts_df.select(F.spark_partition_id()).distinct().count() > 2
        )
    assert (
        collect_sorted_rows(summarize_repairs(parts_df))
        == reference_repair_summaries(rows)[:1]
    )


def test_small_conversations_shuffle_once_and_send_no_text_to_python(spark):
    parts_df = repair_conversations(
        create_local_df(spark, generate_random_conversation(1, 9), TURNS_SCHEMA)
    )
    plan = summarize_repairs(parts_df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.count("ArrowEvalPython") == 1
    assert re.search(r"MapInArrow .*\s+\+- LocalTableScan <empty>", plan)


def test_handles_empty_input(spark):
    assert repair_and_summarise(spark, []) == []
