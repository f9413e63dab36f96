import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
from pyspark.sql import functions as F

from sector_uptake.llm.bin_plans import BinPlan
from sector_uptake.llm.jobs import WORD_VOCABULARY
from sector_uptake.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
)
from sector_uptake.session import session_settings
from sector_uptake.sources.frames import create_local_df
from tests.llm.corpus import (
    documents,
    reference_token_ids,
    sort_nulls_first,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)


def get_packed_lengths(plan):
    """Return the piece lengths in each planned sequence, asserting that the pieces are contiguous."""
    sequences = defaultdict(list)
    for slot in plan.slots:
        for piece_index in range(slot.pieces):
            lengths = sequences[slot.first_sequence + piece_index // slot.each]
            assert slot.first_offset + piece_index % slot.each * slot.length == sum(
                lengths
            )
            lengths.append(slot.length)
    return [sequences[sequence_id] for sequence_id in range(plan.sequences)]


def reference_best_fit(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        if all(space < length for space in free_space):
            free_space.append(capacity)
        free_space[
            free_space.index(min(space for space in free_space if space >= length))
        ] -= length
    return sorted(free_space)


def find_min_sequence_count(lengths, capacity):
    @cache
    def solve(remaining):
        """Return the minimum (sequence count, tokens in the last sequence) for the remaining pieces."""
        subproblems = [
            (solve(remaining[:i] + remaining[i + 1 :]), length)
            for i, length in enumerate(remaining)
        ]
        candidates = [
            (n, used + length) if used + length <= capacity else (n + 1, length)
            for (n, used), length in subproblems
        ]
        return min(candidates, default=(0, capacity))

    return solve(tuple(sorted(lengths)))[0]


def test_reduction_preserves_optimal_sequence_count():
    rng, piece_counts = random.Random(0), Counter()
    for _ in range(600):
        min_length = rng.randint(1, 9)
        lengths = [
            rng.randint(min_length, rng.choice([14, 30]))
            for _ in range(rng.randint(1, 10))
        ]
        plan = BinPlan(Counter(lengths), 30)
        remaining_lengths = sum(get_packed_lengths(plan)[plan.fixed :], [])
        assert plan.fixed + find_min_sequence_count(
            remaining_lengths, 30
        ) == find_min_sequence_count(lengths, 30)
        piece_counts.update(map(len, get_packed_lengths(plan)[: plan.fixed]))
    assert sorted(piece_counts) == [1, 2, 3]


def test_batched_packing_matches_per_piece_best_fit():
    rng = random.Random(1)
    for _ in range(100):
        lengths = rng.choices(
            [rng.randint(1, 60) for _ in range(rng.randint(1, 25))], k=300
        )
        plan = BinPlan(Counter(lengths), 100)
        sequences = get_packed_lengths(plan)
        assert sorted(sum(sequences, [])) == sorted(lengths) and all(
            0 < sum(sequence) <= 100 for sequence in sequences
        )
        remaining = sequences[plan.fixed :]
        assert sorted(
            100 - sum(sequence) for sequence in remaining
        ) == reference_best_fit(sum(remaining, []), 100)


def test_plan_stays_compact_for_a_trillion_pieces():
    counts = {length: 10**12 // (length + 500) for length in range(1, 2049)}
    plan = BinPlan(counts, 2048)
    assert len(plan.slots) < 20_000
    assert (
        plan.sequences
        < 1.001 * sum(length * count for length, count in counts.items()) / 2048
    )


def test_packing_preserves_all_token_ids_for_edge_case_rows(spark, word_tokenizer):
    rows = [
        (None, "no id"),
        (-1, None),
        (0, ""),
        (1, "a " * 63),
        (2, "a " * 64),
        (3, generate_text(0, 30_000)),
    ]
    rows += [(4, "the same row")] * 150 + [
        (10 + seed, generate_text(seed, seed % 40)) for seed in range(300)
    ]
    expected = []
    for doc_id, text in rows:
        ids = np.array([*reference_token_ids(WORD_VOCABULARY, text), 0], "<u4")
        expected += [
            (doc_id, start // 64, start, ids[start : start + 64].tobytes())
            for start in range(0, len(ids), 64)
        ]
    pieces_df = tokenize_into_pieces(
        with_conflicting_columns(documents(spark, rows)), word_tokenizer, capacity=64
    )
    packed_df = pack_pieces(pieces_df, capacity=64)
    assert collect_sorted_rows(
        packed_df, "doc_id", "piece", "start", "ids"
    ) == sort_nulls_first(expected)

    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    packed_rows = packed_df.collect()
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )
    assert len({(row.sequence_id, row.offset) for row in packed_rows}) == len(
        packed_rows
    )
    assert (
        list(sequences) == list(range(len(sequences)))
        and max(map(len, sequences.values())) == 4 * 64
    )
    assert len(sequences) <= len(
        reference_best_fit([row.length for row in packed_rows], 64)
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        assert collect_sorted_rows(
            pack_pieces(pieces_df.repartition(3), capacity=64)
        ) == sort_nulls_first(map(tuple, packed_rows))


def test_preserves_extra_columns_and_leaves_invalid_lengths_unassigned(spark):
    pieces_df = with_conflicting_columns(
        create_local_df(spark, [(None,), (0,), (4,), (6,), (11,)], "length int")
    )
    packed_df = pack_pieces(
        pieces_df.withColumn("notes", F.create_map(F.lit(1), F.lit(2))), capacity=10
    )
    assert collect_sorted_rows(
        packed_df, "length", "sequence_id", "offset", "rank"
    ) == [
        (None, None, None, "extra"),
        (0, None, None, "extra"),
        (4, 0, 6, "extra"),
        (6, 0, 0, "extra"),
        (11, None, None, "extra"),
    ]


def test_handles_empty_input(spark, word_tokenizer):
    assert (
        collect_sorted_rows(
            assemble_sequences(
                pack_pieces(tokenize_into_pieces(documents(spark, []), word_tokenizer))
            )
        )
        == []
    )


def test_token_ids_are_shuffled_only_once(spark):
    pieces_df = spark.range(500).selectExpr(
        "id % 7 + 1 as length", "binary(string(id)) as ids"
    )
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        stack, exchange_schemas = [
            pack_pieces(pieces_df, 16)._jdf.queryExecution().executedPlan()
        ], []
    while stack:
        node = stack.pop()
        stack += [node.children().apply(i) for i in range(node.children().size())]
        exchange_schemas += [node.schema().catalogString()] * (
            node.nodeName() == "Exchange"
        )
    assert sum("ids:binary" in schema for schema in exchange_schemas) == 1
