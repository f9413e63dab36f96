"""Near-duplicate detection using word shingles and locality-sensitive hashing (LSH).

1. Sketch each text in one pass: a fingerprint of its shingle set and the band keys of its SuperMinHash signature.
2. Link documents with identical shingle sets immediately, keeping one representative for the remaining steps.
3. Among documents that share a band key, the smallest id is the leader and the rest are its followers. Verify each
   follower against its leader. This resolves any number of copies of one original in linear time.
4. Verify followers that don't match their leader against all its other followers, using blockwise comparisons.
   In large groups, such as pages from one template, first prune documents with too many unique shingles.
   Every pair that shares a band is therefore verified, already connected, or provably below the threshold.
5. Compute connected components from the links, using union-find within tiles and contraction across tiles.

Only texts that share a band are shuffled. If there are too many of their ids to broadcast, a Bloom filter is used
instead, so its false positives (0.1% of the other texts) are shuffled too.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sector_uptake.llm.arrays import sizes_to_run_ids
from sector_uptake.llm.grouping import union_find, with_connected_components
from sector_uptake.llm.shingles import ShingleSets, hash_bands
from sector_uptake.llm.texts import select_id_and_text, map_batches, slices
from sector_uptake.llm.tiles import compare_in_tiles
from sector_uptake.llm.vectors import as_lists
from sector_uptake.operators.joins import broadcast_if_small, filter_by_keys
from sector_uptake.session import materialize_step

SLOTS_PER_BAND = 5
BLOCK_BYTES = 2 << 20
# With at least this many followers, counting shingles is cheaper than comparing all pairs.
CROWD = 32
# Per-row overhead added to each text's size, which also bounds the number of rows per block.
_ROW_BYTES = 1024


def group_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-6,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Group near-duplicates, returning ``n_shingles``, ``component_id`` and ``kept`` per ``doc_id``/``text`` row.

    Two documents are linked if the Jaccard similarity of their full sets of ``width``-word shingles is at least
    ``threshold``. The band count is chosen so that a pair exactly at the threshold has a false negative rate of
    ``miss_rate``. ``component_id`` is the smallest id in the connected component, and that document is kept.

    Null or blank texts have no shingles. Neither they nor rows with a null id are linked, and both are kept.
    Rows that share an id are always in the same group. Other columns are ignored, and empty input gives empty output.
    """
    if width < 1 or not 0.5 <= threshold < 1:
        raise ValueError(
            "Shingles need at least one word, and a threshold from 0.5 to below 1"
        )
    bands = math.ceil(math.log(miss_rate) / math.log1p(-(threshold**SLOTS_PER_BAND)))
    texts = select_id_and_text(docs)
    sketches = materialize_step(_compute_sketches(texts, width, bands))

    valid_sketches = sketches.filter("n_shingles > 0 and doc_id is not null")
    exact_groups = _with_group_leaders(valid_sketches, "fingerprint", "left")
    band_keys = exact_groups.filter("leader is null or leader = doc_id").select(
        "doc_id", F.explode("bands").alias("band")
    )
    followers = (
        _with_group_leaders(band_keys, "band")
        .filter("leader != doc_id")
        .select("doc_id", "leader")
    )
    links = _find_verified_links(
        materialize_step(followers.distinct()), texts, width, threshold, block_bytes
    )
    links = links.union(exact_groups.select("doc_id", "leader"))
    return with_connected_components(
        sketches.select("doc_id", "n_shingles"), "doc_id", links
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the rows with the smallest id in each group, deduplicated by id and text, preserving all columns."""
    groups = group_near_duplicates(docs, width, threshold).filter("doc_id is not null")
    id_counts = groups.groupBy("doc_id", "kept").count()
    duplicate_ids = materialize_step(id_counts.filter("not kept or count > 1"))
    keyed = docs.select("doc_id", F.struct("*").alias("row"))
    unique_rows = filter_by_keys(keyed, duplicate_ids, ["doc_id"], "left_anti").select(
        "row.*"
    )
    if duplicate_ids.filter("kept").isEmpty():
        return unique_rows
    repeated_id_rows = filter_by_keys(
        keyed, duplicate_ids.filter("kept"), ["doc_id"]
    ).select("row.*")
    return unique_rows.union(repeated_id_rows.dropDuplicates(["doc_id", "text"]))


def _compute_sketches(texts: DataFrame, width: int, bands: int) -> DataFrame:
    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = ShingleSets.of(batch["text"], width)
            keys = as_lists(hash_bands(sets.signatures(bands * SLOTS_PER_BAND), bands))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sets.sizes,
                    "fingerprint": sets.fingerprints(),
                    "bands": keys,
                }
            )

    return map_batches(
        texts,
        sketch_batches,
        "doc_id long, n_shingles long, fingerprint binary, bands array<long>",
    )


def _with_group_leaders(df: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Add ``leader``, the smallest ``doc_id`` per key, for keys shared by multiple documents."""
    id_ranges = df.groupBy(key).agg(
        F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    )
    leaders = materialize_step(id_ranges.filter("leader < last").drop("last"))
    return df.join(broadcast_if_small(leaders), key, how)


def _find_verified_links(
    followers: DataFrame,
    texts: DataFrame,
    width: int,
    threshold: float,
    block_bytes: int,
) -> DataFrame:
    """Return id pairs that connect all similar documents among each leader and its followers."""
    candidate_ids = materialize_step(
        followers.select(
            F.explode(F.array("doc_id", "leader")).alias("doc_id")
        ).distinct()
    )
    candidates = filter_by_keys(texts, candidate_ids, ["doc_id"]).distinct()
    tiling_columns = {
        "lot": F.xxhash64("text"),
        "load": (F.octet_length("text") + _ROW_BYTES) / block_bytes,
    }
    candidates = materialize_step(candidates.withColumns(tiling_columns))
    min_jaccard = Fraction(threshold).limit_denominator(10_000)

    def link_similar_docs(left: pa.Table, right: pa.Table) -> pa.Table:
        left_sets, right_sets = (
            ShingleSets.of(side["text"].combine_chunks(), width)
            for side in (left, right)
        )
        overlap = left_sets.overlaps(right_sets)
        union = np.add.outer(left_sets.sizes, right_sets.sizes) - overlap
        rows, columns = np.nonzero(
            (overlap * min_jaccard.denominator >= union * min_jaccard.numerator)
            & (overlap > 0)
        )
        ids = np.concatenate([left["doc_id"].to_numpy(), right["doc_id"].to_numpy()])
        roots = union_find(ids, rows, len(left) + columns)
        return pa.table({"doc_id": ids, "leader": roots}).filter(ids != roots)

    def with_texts(members: DataFrame) -> DataFrame:
        return candidates.join(
            broadcast_if_small(members.select("doc_id", F.col("leader").alias("key"))),
            "doc_id",
        )

    def verify(left: DataFrame, right: DataFrame, spread: int) -> DataFrame:
        return materialize_step(
            compare_in_tiles(
                left, right, link_similar_docs, "doc_id long, leader long", spread
            )
        )

    def filter_by_group_size(min_size: int) -> DataFrame:
        return followers.join(
            broadcast_if_small(leaders.filter(F.col("count") >= min_size)),
            "leader",
            "left_semi",
        )

    def anti_join(members: DataFrame, excluded: DataFrame) -> DataFrame:
        return members.join(
            broadcast_if_small(excluded), ["doc_id", "leader"], "left_anti"
        )

    leaders = materialize_step(followers.groupBy("leader").count())
    # Small blocks replicate only the leader here, but replicate every follower in the second pass below.
    leader_links = verify(
        with_texts(leaders.withColumn("doc_id", F.col("leader"))),
        with_texts(followers),
        spread=32,
    )
    large_groups = filter_by_group_size(CROWD)
    isolated = _find_isolated_docs(
        candidates.join(broadcast_if_small(large_groups), "doc_id", "left_semi"),
        width,
        min_jaccard,
    )
    pruned = materialize_step(isolated.join(broadcast_if_small(large_groups), "doc_id"))
    unmatched = anti_join(anti_join(filter_by_group_size(2), pruned), leader_links)
    return leader_links.union(
        verify(
            with_texts(unmatched), with_texts(anti_join(followers, pruned)), spread=5
        )
    )


def _find_isolated_docs(
    texts: DataFrame, width: int, min_jaccard: Fraction
) -> DataFrame:
    """Return ids of documents that share too few shingles with all others combined to reach ``min_jaccard``."""

    def explode_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = ShingleSets.of(batch["text"], width)
            docs = batch.select(["doc_id"]).append_column("size", pa.array(sets.sizes))
            yield docs.take(sizes_to_run_ids(sets.sizes)).append_column(
                "shingle", pa.array(sets.hashes.view(np.int64))
            )

    shingles = map_batches(
        texts, explode_shingles, "doc_id long, size long, shingle long"
    )
    agg_exprs = [F.min(name).alias(name) for name in ("doc_id", "size")]
    unique = (
        shingles.groupBy("shingle")
        .agg(F.count("*").alias("holders"), *agg_exprs)
        .filter("holders = 1")
    )
    overlap = F.col("size") - F.col("count")
    isolated = (
        unique.groupBy("doc_id", "size")
        .count()
        .filter(
            overlap * min_jaccard.denominator < F.col("size") * min_jaccard.numerator
        )
    )
    # Never prune an id with multiple texts, since any one of them could produce a link.
    return isolated.select("doc_id").join(
        texts.groupBy("doc_id").count().filter("count = 1"), "doc_id", "left_semi"
    )
