"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

Totals are additive, so a batch of changes aggregates to one delta row per key. A commit neither reads
nor rewrites earlier documents, so its cost is proportional to the batch size.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sector_uptake.llm.texts import apply_text_udf
from sector_uptake.llm.tokenizing import ENCODING_SLICE_BYTES, SharedTokenizer
from sector_uptake.sources import files
from sector_uptake.sources.frames import create_local_df, union_all
from sector_uptake.sources.stored import BATCHES_PER_SNAPSHOT, StoredTableSpec

GROUP_KEYS = "source", "lang", "tokenizer"


def count_tokens(docs: DataFrame, tokenizer: SharedTokenizer) -> DataFrame:
    """Return ``doc_id``, ``source``, ``lang``, ``tokenizer`` and ``n_tokens`` for every row, including duplicates.

    Null or empty texts have 0 tokens, and long texts are never truncated. Empty input produces an empty result.
    """

    def count_slice_tokens(texts: pa.Array) -> pa.Array:
        _, offsets = tokenizer.encode(texts)
        return pa.array(np.diff(offsets))

    n_tokens = apply_text_udf(
        count_slice_tokens, "text", "long", ENCODING_SLICE_BYTES
    ).alias("n_tokens")
    return docs.select(
        "doc_id",
        "source",
        "lang",
        F.lit(tokenizer.version).alias("tokenizer"),
        n_tokens,
    )


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy(*GROUP_KEYS).agg(
        *(F.sum(name).alias(name) for name in ("n_documents", "n_tokens"))
    )


_DELTAS = StoredTableSpec(
    "token_totals",
    "source string, lang string, tokenizer string, n_documents long, n_tokens long",
    _sum_deltas,
    BATCHES_PER_SNAPSHOT,
)
_CLAIMED_FILES = StoredTableSpec("token_totals_files", "path string, tokenizer string")


class TokenRollup:
    """Token totals persisted in a folder. Supports a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, folder: str | os.PathLike) -> None:
        self._spark, self._folder = spark, folder

    def commit(
        self,
        batch_id: str,
        inserted: DataFrame | None = None,
        deleted: DataFrame | None = None,
        revised: DataFrame | None = None,
    ) -> bool:
        """Apply a batch atomically. If ``batch_id`` is already committed, do nothing and return ``False``.

        All three DataFrames use the ``count_tokens`` schema; extra columns are ignored. ``deleted`` holds rows
        as originally counted, and ``revised`` carries the old count in ``previous_tokens``. Represent a change
        to a document's source, language or tokenizer as a delete plus an insert.

        Rows are not deduplicated. Null is a valid grouping key, and null counts are treated as 0.
        An empty batch is recorded but leaves the totals unchanged.
        """
        tokens = F.zeroifnull(F.col("n_tokens").cast("long"))
        changes = (
            (inserted, 1, tokens),
            (deleted, -1, -tokens),
            (revised, 0, tokens - F.zeroifnull("previous_tokens")),
        )
        deltas = [
            _build_deltas(df, doc_delta, token_delta)
            for df, doc_delta, token_delta in changes
            if df is not None
        ]
        net_deltas = _sum_deltas(
            union_all([create_local_df(self._spark, [], _DELTAS.schema), *deltas])
        )
        return _DELTAS.open(self._spark, self._folder).apply(
            files.encode_file_name(batch_id), net_deltas
        )

    def add_new_files(self, table_path: str, tokenizer: SharedTokenizer) -> None:
        """Add documents from the Parquet files at ``table_path`` that have not been counted with this tokenizer.

        Files are identified by path. New files are first claimed for a batch, which is then committed under the same
        id. If the job fails between these steps, each file is still counted exactly once, even if more have arrived.
        """
        spark = self._spark
        version = F.lit(tokenizer.version).alias("tokenizer")
        claims = _CLAIMED_FILES.open(spark, self._folder)
        base_path = files.qualify_path(spark, table_path)
        current_files = files.list_file_metadata(spark, table_path).select(
            "path", version
        )
        new_files = current_files.join(
            claims.read(), ["path", "tokenizer"], "left_anti"
        )
        prefix = hashlib.sha256(f"{base_path} {tokenizer.version}".encode()).hexdigest()
        if not new_files.isEmpty():
            claims.apply(f"{prefix}-{len(claims.batches)}", new_files)
        reader = (
            spark.read.option("basePath", base_path)
            if files.is_folder(spark, table_path)
            else spark.read
        )
        for batch_id in sorted(
            set(claims.batches) - set(_DELTAS.open(spark, self._folder).batches)
        ):
            if batch_id.startswith(prefix):
                paths = claims.read_batches(batch_id).toArrow()["path"].to_pylist()
                self.commit(
                    batch_id,
                    inserted=count_tokens(
                        reader.parquet(*map(files.literal_glob, paths)), tokenizer
                    ),
                )

    def totals(self) -> DataFrame:
        """Return ``n_documents`` and ``n_tokens`` per key, omitting keys where both are zero.

        Batches are commutative, so a delete may arrive before its insert; the total is negative until then.
        """
        return (
            _DELTAS.open(self._spark, self._folder)
            .read()
            .filter("n_documents != 0 or n_tokens != 0")
        )


def _build_deltas(df: DataFrame, doc_delta: int, token_delta: Column) -> DataFrame:
    keys = [F.col(key).cast("string") for key in GROUP_KEYS]
    return df.select(
        *keys,
        F.lit(doc_delta).cast("long").alias("n_documents"),
        token_delta.alias("n_tokens"),
    )
