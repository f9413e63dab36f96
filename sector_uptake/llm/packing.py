"""Bin-pack documents into as few fixed-size sequences as possible, splitting only those that are too long.

The packing is planned for the whole corpus from a histogram of piece lengths, which has at most ``capacity``
entries. Pieces are then ranked within each length, and the rank determines their slot in the plan.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sector_uptake.llm.arrays import sizes_to_run_ids, positions_within_runs
from sector_uptake.llm.bin_plans import BinPlan, Slot
from sector_uptake.llm.prefix_sums import with_hash_buckets, with_exclusive_prefix_sum
from sector_uptake.llm.texts import select_id_and_text, map_batches, slices
from sector_uptake.llm.tokenizing import (
    ENCODING_SLICE_BYTES,
    SharedTokenizer,
    ids_to_binary,
)
from sector_uptake.operators.joins import broadcast_if_small
from sector_uptake.session import materialize_step
from sector_uptake.sources.frames import create_local_df, quoted


def tokenize_into_pieces(
    docs: DataFrame, tokenizer: SharedTokenizer, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each row, append ``eos_id`` and split into pieces of ``capacity`` tokens; the last may be shorter.

    Returns ``doc_id``, ``piece``, ``start`` within the document, ``length``, and ``ids`` as little-endian
    32-bit integers. A null or empty text produces one piece containing only ``eos_id``. Duplicate rows and rows
    with a null id are processed normally, and other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("A sequence needs room for at least one token")

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, ENCODING_SLICE_BYTES):
            token_ids, doc_offsets = tokenizer.encode(batch["text"], eos_id)
            piece_counts = -(-np.diff(doc_offsets) // capacity)
            doc_indices = sizes_to_run_ids(piece_counts)
            piece_indices = positions_within_runs(piece_counts)
            piece_offsets = np.append(
                doc_offsets[doc_indices] + piece_indices * capacity, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(piece_offsets),
                    "ids": ids_to_binary(token_ids, piece_offsets),
                }
            )

    return map_batches(
        select_id_and_text(docs),
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset`` based on its ``length``. Both start at 0 and leave no gaps.

    Existing columns with those names are replaced, and all others are preserved. A row hash breaks ties between
    pieces of equal length, so the result is deterministic. Duplicate rows each get their own position. Both columns
    are null if the length is null or not between 1 and ``capacity``. Empty input gives empty output. Rows are
    shuffled once.
    """
    payload = pieces.drop("sequence_id", "offset")
    length = F.when(
        F.col("length").between(1, capacity), F.col("length").cast("long")
    ).otherwise(0)
    row_hash = F.xxhash64(
        *[quoted(name) for name, dtype in payload.dtypes if "map<" not in dtype]
    )
    keyed = materialize_step(
        payload.select(
            length.alias("length"), row_hash.alias("lot"), F.struct("*").alias("row")
        )
    )
    length_counts = dict(keyed.filter("length > 0").groupBy("length").count().collect())
    schema = ", ".join(f"{name} long" for name in Slot._fields)
    slots = create_local_df(
        pieces.sparkSession, BinPlan(length_counts, capacity).slots, schema
    )

    bucketed = with_hash_buckets(keyed, F.col("lot"))
    ranked = with_exclusive_prefix_sum(
        bucketed, ["length"], ["lot"], F.lit(1), "rank", has_null_groups=False
    )
    rank_in_slot = F.col("rank") - F.col("first_rank")
    in_slot = (
        (ranked["length"] == slots["length"])
        & (rank_in_slot >= 0)
        & (rank_in_slot < F.col("pieces"))
    )
    return ranked.join(broadcast_if_small(slots), in_slot, "left").select(
        "row.*",
        (
            F.col("first_sequence")
            + F.call_function("div", rank_in_slot, F.col("each"))
        ).alias("sequence_id"),
        (F.col("first_offset") + rank_in_slot % F.col("each") * slots["length"]).alias(
            "offset"
        ),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with concatenated ``ids``, ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.filter("sequence_id is not null")
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("members"))
        .select(
            "sequence_id",
            F.aggregate(
                "members.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("members.doc_id").alias("doc_ids"),
            F.col("members.length").alias("lengths"),
        )
    )
