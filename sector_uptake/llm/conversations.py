"""Detect and repair structural errors in chat transcripts.

Rows are grouped into *parts* of bounded size, and nearly every conversation fits in one. Error detection and edits
run in the JVM. Python receives only a two-letter code per row, from which ``audit_paths`` selects the edits.

A conversation that is too long for one part is sorted and split across tasks. Each part is solved for every pair of
entry and exit states, the resulting small tables are combined into a globally optimal path, and each part then applies
its own edits. The result is identical to solving the conversation without splitting it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

from sector_uptake.llm import audit_paths
from sector_uptake.llm.audit_paths import BLANK, DUPLICATE, END, SOUND, START, TRUNCATED
from sector_uptake.llm.prefix_sums import with_range_buckets, with_exclusive_prefix_sum
from sector_uptake.llm.texts import map_batches
from sector_uptake.operators.joins import equi_join, filter_by_keys, skew_safe_join
from sector_uptake.session import materialize_step, register_pickle_by_value

PART_ROWS = 1024
# A row's weight grows by one per this many bytes of text, capping a part at about 16 MB plus one more text.
BYTES_PER_ROW = 16_384
COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
SENTENCE_ENDS = (".", "!", "?")
WHITE_SPACE = " \t\n\x0b\x0c\r"
_TURN_COLUMNS = ("turn", "role", "text")
_PART_KEY = ["conv_id", "part"]


def repair_conversations(turns: DataFrame, part_rows: int = PART_ROWS) -> DataFrame:
    """Repair rows of ``conv_id``, ``turn``, ``role`` and ``text`` into valid conversations at minimum edit cost.

    A row gets the first error that applies: *blank* (whitespace only), *duplicate* (same role and text as an earlier
    row) or *truncated* (no sentence-ending punctuation). Keeping a row (K) costs 0, assigning it the expected role (R)
    2, inserting an empty turn (I) 2 and deleting (D) 3. Blank and duplicate rows must be deleted, and retaining a
    truncated row costs 1 extra. Ties between equal-cost edit sequences are broken alphabetically. Roles are identified
    by their initials s, u and a.

    Returns one row per ``part`` of about ``part_rows`` rows; ``is_whole`` marks a conversation that wasn't split. Each
    row has the repaired ``messages``, the edit sequence (``audit``) and the ``COUNT_COLUMNS``, which are additive
    across parts: skipped turn numbers (``gaps``), error counts, ``illegal`` role transitions and the ``cost``.

    Rows are ordered by turn, nulls first, then by role and text. A null role or text is treated as empty, and rows
    with a null ``conv_id`` form one conversation. A repeated row counts as a duplicate. Texts are never split or
    shortened, other columns are ignored, and empty input produces empty output.
    """
    if part_rows < 1:
        raise ValueError("A part needs room for at least one row")
    filled_columns = [
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    ]
    rows = turns.select("conv_id", F.col("turn").cast("long"), *filled_columns)
    sizes = rows.groupBy("conv_id").agg(F.sum(_row_weight()).alias("size"))
    oversized = materialize_step(sizes.where(F.col("size") > part_rows))
    if oversized.isEmpty():
        return _repair_parts(_group_as_single_part(rows))
    small_df, large_df = (
        filter_by_keys(rows, oversized, ["conv_id"], how, match_nulls=True)
        for how in ("left_anti", "left_semi")
    )
    return _repair_parts(_group_as_single_part(small_df)).union(
        _repair_parts(_resolve_part_boundaries(_split_into_parts(large_df, part_rows)))
    )


def summarize_repairs(parts: DataFrame) -> DataFrame:
    """Return one row per conversation with its ``COUNT_COLUMNS``, ``audit`` and the SHA-256 of its ``role:text`` lines.

    The checksum is sequential, so the parts of a split conversation are streamed through one task in small batches.
    """
    lines = F.transform(
        "messages", lambda message: F.concat_ws(":", message["role"], message["text"])
    )
    serialized = parts.withColumn(
        "lines", F.array_join(lines, "\n").cast("binary")
    ).drop("messages")
    unsplit_df = serialized.where("is_whole").select(
        "conv_id",
        *COUNT_COLUMNS,
        "audit",
        F.sha2("lines", 256).alias("repaired_sha256"),
    )
    schema = pa.schema(to_arrow_type(unsplit_df.schema))

    def merge_parts(conv_id: Any, conv_parts: Iterable[dict]) -> dict:
        counts, audits, digest, separator = (
            dict.fromkeys(COUNT_COLUMNS, 0),
            [],
            hashlib.sha256(),
            b"",
        )
        for part in conv_parts:
            counts = {name: count + part[name] for name, count in counts.items()}
            audits.append(part["audit"])
            if part["lines"]:
                digest.update(separator + part["lines"])
                separator = b"\n"
        return {
            "conv_id": conv_id,
            **counts,
            "audit": "".join(audits),
            "repaired_sha256": digest.hexdigest(),
        }

    def summarize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sorted_parts = (part for batch in batches for part in batch.to_pylist())
        for conv_id, conv_parts in groupby(sorted_parts, itemgetter("conv_id")):
            yield pa.RecordBatch.from_pylist([merge_parts(conv_id, conv_parts)], schema)

    split_df = (
        serialized.where("not is_whole")
        .repartition("conv_id")
        .sortWithinPartitions(*_PART_KEY)
    )
    return unsplit_df.union(
        map_batches(split_df, summarize_partition, unsplit_df.schema)
    )


def _row_weight() -> Column:
    return 1 + F.floor(F.octet_length("text") / BYTES_PER_ROW)


def _collect_sorted_rows(is_duplicate: Column) -> Column:
    """Collect a part's rows into a sorted array. ``is_duplicate`` flags rows already known to be duplicates."""
    return F.sort_array(
        F.collect_list(F.struct(*_TURN_COLUMNS, is_duplicate.alias("repeats")))
    ).alias("rows")


def _group_as_single_part(rows: DataFrame) -> DataFrame:
    grouped = rows.groupBy("conv_id").agg(_collect_sorted_rows(F.lit(False)))
    constants = {
        "part": F.lit(0).cast("long"),
        "is_whole": F.lit(True),
        "entry": F.lit(START),
        "exit": F.lit(END),
    }
    return grouped.withColumns(
        {
            **constants,
            "before": F.lit(None).cast("struct<turn: bigint, initial: string>"),
        }
    )


def _split_into_parts(rows: DataFrame, part_rows: int) -> DataFrame:
    """Split conversations into parts without sending all rows of a conversation, turn or frequent text to one task."""
    bucketed = with_range_buckets(
        rows.withColumn("origin", F.spark_partition_id()),
        "conv_id",
        *_TURN_COLUMNS,
        "origin",
    )
    content_hash = F.concat(F.sha2("role", 256), F.sha2("text", 256))
    indexed = with_exclusive_prefix_sum(
        bucketed, ["conv_id"], _TURN_COLUMNS, _row_weight(), "place"
    )
    indexed = materialize_step(
        indexed.select(
            "conv_id", *_TURN_COLUMNS, "place", F.unhex(content_hash).alias("said")
        )
    )
    first_occurrences = indexed.groupBy("conv_id", "said").agg(
        F.min("place").alias("first_place")
    )
    joined = skew_safe_join(
        indexed, first_occurrences, ["said", "conv_id"], match_nulls=True
    )
    part = F.call_function("div", F.col("place"), F.lit(part_rows)).alias("part")
    return materialize_step(
        joined.groupBy("conv_id", part).agg(
            _collect_sorted_rows(F.col("place") > F.col("first_place"))
        )
    )


def _resolve_part_boundaries(parts: DataFrame) -> DataFrame:
    """Add each part's ``entry`` and ``exit`` states on the optimal path, and the preceding row as ``before``."""
    transitions = _apply_python_udf(
        audit_paths.crossing_table, "array<array<bigint>>", "shape"
    ).alias("crossings")
    transition_tables = materialize_step(
        _with_outline_and_shape(parts).select(
            *_PART_KEY, transitions, F.element_at("outline", -1).alias("last")
        )
    )
    sorted_parts = F.sort_array(F.collect_list(F.struct("part", "crossings", "last")))
    grouped = transition_tables.groupBy("conv_id").agg(sorted_parts.alias("of"))
    exit_states = _apply_python_udf(
        audit_paths.best_exits, "array<int>", F.col("of.crossings")
    )
    boundaries = grouped.withColumn("exit", exit_states).select(
        "conv_id", F.inline(F.arrays_zip("of", "exit"))
    )
    part_window = Window.partitionBy("conv_id").orderBy("part")
    boundaries = boundaries.select("conv_id", "of.part", "of.last", "exit").withColumns(
        {
            "entry": F.lag("exit", 1, START).over(part_window),
            "before": F.lag("last").over(part_window),
        }
    )
    return equi_join(
        parts, boundaries.drop("last"), _PART_KEY, match_nulls=True
    ).withColumn("is_whole", F.lit(False))


def _with_outline_and_shape(parts: DataFrame) -> DataFrame:
    """Add each part's ``outline`` (turn numbers and role initials) and ``shape`` (role and error code per row)."""
    outline = F.transform(
        "rows",
        lambda row: F.struct(
            row["turn"].alias("turn"), _role_initial(row).alias("initial")
        ),
    )
    # Spark can't run a Python UDF on nested lambdas. The explode keeps them from being inlined into the UDF call.
    return parts.withColumn("outline", outline).withColumn(
        "shape", F.explode(F.array(_encode_shape()))
    )


def _role_initial(row: Column) -> Column:
    initial = F.substring(row["role"], 1, 1)
    return F.when(initial.isin("s", "u", "a"), initial).otherwise("?")


def _encode_shape() -> Column:
    def encode_row(row: Column, index: Column) -> Column:
        def is_earlier_match(other: Column, other_index: Column) -> Column:
            return (
                (other_index < index)
                & (other["text"] == row["text"])
                & (other["role"] == row["role"])
            )

        trimmed = F.rtrim(row["text"], F.lit(WHITE_SPACE))
        is_complete = F.greatest(*[trimmed.endswith(end) for end in SENTENCE_ENDS])
        is_duplicate = row["repeats"] | (F.size(F.filter("rows", is_earlier_match)) > 0)
        code = (
            F.when(trimmed == "", BLANK)
            .when(is_duplicate, DUPLICATE)
            .when(is_complete, SOUND)
            .otherwise(TRUNCATED)
        )
        return F.concat(_role_initial(row), code)

    return F.array_join(F.transform("rows", encode_row), "")


def _solve_repair(shape: str, entry: int, leaving: int) -> dict:
    cost, audit = audit_paths.find_min_cost_paths(shape, entry)[leaving]
    return {
        "cost": cost,
        "audit": str(audit),
        "turns": list(audit_paths.replay_audit(shape, str(audit), entry)),
    }


def _repair_parts(parts: DataFrame) -> DataFrame:
    def build_message(turn: Column) -> Column:
        row = F.get("rows", turn["row"])
        role = F.coalesce(turn["role"], row["role"])
        text = F.coalesce(row["text"], F.lit(""))
        return F.struct(role.alias("role"), text.alias("text"))

    def sum_over_adjacent_rows(metric: Callable[[Column, Column], Column]) -> Column:
        values = F.zip_with(
            F.array_prepend("outline", F.col("before")), "outline", metric
        )
        return F.aggregate(
            F.array_compact(values), F.lit(0).cast("long"), lambda acc, x: acc + x
        )

    def count_errors(code: str) -> Column:
        return F.regexp_count("shape", F.lit(code)).cast("long")

    return_type = "struct<cost: bigint, audit: string, turns: array<struct<row: int, role: string>>>"
    solved = _with_outline_and_shape(parts).withColumn(
        "best",
        _apply_python_udf(
            _solve_repair, return_type, "shape", "entry", "exit", remember=True
        ),
    )
    counts = {
        "gaps": sum_over_adjacent_rows(
            lambda prev, curr: F.greatest(curr["turn"] - prev["turn"] - 1, F.lit(0))
        ),
        "blank": count_errors(BLANK),
        "duplicate": count_errors(DUPLICATE),
        "truncated": count_errors(TRUNCATED),
        "illegal": sum_over_adjacent_rows(
            lambda prev, curr: (
                ~F.concat(prev["initial"], curr["initial"]).isin(
                    *VALID_ROLE_TRANSITIONS
                )
            ).cast("long")
        ),
        "cost": F.col("best.cost"),
    }
    messages = F.transform("best.turns", build_message).alias("messages")
    return solved.select(
        *_PART_KEY,
        "is_whole",
        *[counts[name].alias(name) for name in COUNT_COLUMNS],
        "best.audit",
        messages,
    )


def _apply_python_udf(
    func: Callable, return_type: str, *args: Column | str, remember: bool = False
) -> Column:
    """Apply ``func`` to each row as an Arrow UDF. With ``remember``, results are memoized within each batch."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_to_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(
                cache(func) if remember else func,
                *(column.to_pylist() for column in columns),
            ),
            arrow_type,
        )

    register_pickle_by_value()
    return F.arrow_udf(apply_to_batch, return_type)(*args)
