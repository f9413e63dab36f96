"""Read and write a tokenized corpus as Arrow stream files of fixed-length sequences.

::

    shards/<shard>-<attempt>.arrows    record batches with one row per sequence
    manifest.parquet/                  the shard files in order, with their sizes and start offsets

``input_ids`` and ``attention_mask`` are fixed-size lists, so each batch is a contiguous matrix and a trainer can
memory-map a file for zero-copy access. Documents are packed consecutively across sequences; ``doc_ids`` and
``doc_ends`` record which documents end in a sequence, and at what offset. Only a shard's last sequence is padded.

Each task attempt writes its own file and Spark commits the manifest, so a failed or retried task leaves at
most an orphan file.
"""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Generator, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sector_uptake.llm.prefix_sums import with_exclusive_prefix_sum
from sector_uptake.llm.texts import select_id_and_text, map_batches, slices
from sector_uptake.llm.tokenizing import (
    ENCODING_SLICE_BYTES,
    SharedTokenizer,
    ids_to_binary,
)
from sector_uptake.session import (
    repartition_evenly,
    materialize_step,
    get_shuffle_partitions,
)
from sector_uptake.sources import files

TOKENS_PER_BATCH = 1 << 20
_MANIFEST = "manifest.parquet"
_SHARD = "shard long, file string, n_documents long, n_tokens long, n_sequences long"
_SHARDS_PER_STRETCH = 1000


def write_token_files(
    docs: DataFrame,
    tokenizer: SharedTokenizer,
    folder: str | os.PathLike,
    sequence_length: int = 2048,
    end_id: int = 0,
    shards: int | None = None,
) -> DataFrame:
    """Write the token ids of each ``text``, followed by ``end_id``, in ``doc_id`` order, and return the manifest.

    ``folder`` must not already contain a corpus and must be accessible to PyArrow on the executors. Writes at most
    ``shards`` files, by default one per shuffle partition. Token ids are stored in 16 bits if the vocabulary fits.

    A null or empty text produces only ``end_id``, and long texts span multiple sequences. Rows are not
    deduplicated. Null document ids sort first, ties are broken by a hash of the text, and extra columns are
    ignored. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    manifest_path = files.join(folder, _MANIFEST)
    if sequence_length < 1:
        raise ValueError("A sequence needs at least one token")
    if files.exists(spark, manifest_path):
        raise FileExistsError(f"{folder} already holds a corpus")
    uri = files.get_full_uri(spark, str(folder))
    id_type = pa.uint16() if max(tokenizer.largest_id, end_id) < 2**16 else pa.uint32()
    schema = pa.schema(
        {
            "input_ids": pa.list_(id_type, sequence_length),
            "attention_mask": pa.list_(pa.bool_(), sequence_length),
            "doc_ids": pa.list_(pa.int64()),
            "doc_ends": pa.list_(pa.int32()),
        },
        {"tokenizer": tokenizer.version, "end_id": str(end_id)},
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_batches = slices(batches, ENCODING_SLICE_BYTES)
        sequences = _sequences(
            (
                (batch["doc_id"], *tokenizer.encode(batch["text"], end_id))
                for batch in text_batches
            ),
            schema,
        )
        if first_batch := next(sequences, None):
            yield _write_shard(
                chain([first_batch], sequences),
                schema,
                uri,
                TaskContext.get().partitionId(),
            )

    sort_keys = "doc_id", F.xxhash64("text")
    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange(shards or get_shuffle_partitions(spark), *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    shard_stats = materialize_step(map_batches(sorted_docs, write_partition, _SHARD))
    bucketed_stats = shard_stats.withColumn(
        "stretch", F.floor(F.col("shard") / _SHARDS_PER_STRETCH)
    )
    with_exclusive_prefix_sum(
        bucketed_stats, [], ["shard"], F.col("n_tokens"), "start"
    ).drop("stretch").write.parquet(manifest_path)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str | os.PathLike) -> DataFrame:
    """Read the manifest, one row per file. ``start`` is the token count of all preceding files, excluding padding."""
    path = files.join(folder, _MANIFEST)
    if files.is_incomplete_write(spark, path):
        raise FileNotFoundError(
            f"{path} is unfinished: the job that writes it is running or was stopped"
        )
    return spark.read.schema(f"{_SHARD}, start long").parquet(files.literal_glob(path))


def read_token_files(spark: SparkSession, folder: str | os.PathLike) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start``, ``n_tokens``, and ``ids`` as little-endian 32-bit integers."""
    uri = files.get_full_uri(spark, str(folder))

    def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_stream(f"{root}/{shard['file']}") as source:
                end = yield from _iter_documents(
                    pa.ipc.open_stream(source), shard["start"]
                )
            if end - shard["start"] != shard["n_tokens"]:
                raise OSError(
                    f"{shard['file']} doesn't hold the {shard['n_tokens']:,} ids that were written"
                )

    shards = repartition_evenly(read_manifest(spark, folder))
    return map_batches(
        shards, read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


class MappedShard:
    """A memory-mapped local shard with random access to sequences for training. Opening it reads only batch headers."""

    def __init__(self, path: str | os.PathLike) -> None:
        with pa.memory_map(str(path)) as source:
            self._sequences = pa.ipc.open_stream(source).read_all()

    def __len__(self) -> int:
        return len(self._sequences)

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and bit-packed attention mask as zero-copy views of the file."""
        ids, mask = (
            self._sequences[name][index].values
            for name in ("input_ids", "attention_mask")
        )
        return ids.to_numpy(zero_copy_only=True), mask


def _sequences(
    encoded_batches: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Pack encoded documents into batches with a fixed number of sequences. The last batch may be smaller."""
    sequence_length = schema.field("input_ids").type.list_size
    batch_tokens = max(1, TOKENS_PER_BATCH // sequence_length) * sequence_length
    doc_ids = pa.array([], pa.int64())
    ids = np.empty(0, np.uint32)
    doc_ends = np.empty(0, np.int64)
    for new_doc_ids, new_ids, offsets in encoded_batches:
        doc_ids = pa.concat_arrays([doc_ids, new_doc_ids])
        doc_ends = np.concatenate([doc_ends, len(ids) + offsets[1:]])
        ids = np.concatenate([ids, new_ids])
        while len(ids) >= batch_tokens:
            num_complete = np.searchsorted(doc_ends, batch_tokens, side="right")
            yield _batch(
                doc_ids[:num_complete],
                ids[:batch_tokens],
                doc_ends[:num_complete],
                schema,
            )
            doc_ids = doc_ids[num_complete:]
            ids = ids[batch_tokens:]
            doc_ends = doc_ends[num_complete:] - batch_tokens
    if len(ids):
        yield _batch(doc_ids, ids, doc_ends, schema)


def _batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_ends: np.ndarray, schema: pa.Schema
) -> pa.RecordBatch:
    list_type = schema.field("input_ids").type
    sequence_length = list_type.list_size
    num_rows = math.ceil(len(ids) / list_type.list_size)
    padded = np.zeros(
        num_rows * sequence_length, list_type.value_type.to_pandas_dtype()
    )
    mask = np.zeros(num_rows * sequence_length, bool)
    padded[: len(ids)], mask[: len(ids)] = ids, True
    row_offsets = np.searchsorted(
        doc_ends, np.arange(num_rows + 1) * sequence_length, side="right"
    ).astype(np.int32)
    columns = [
        pa.FixedSizeListArray.from_arrays(pa.array(padded), sequence_length),
        pa.FixedSizeListArray.from_arrays(pa.array(mask), sequence_length),
        pa.ListArray.from_arrays(row_offsets, doc_ids),
        pa.ListArray.from_arrays(
            row_offsets, ((doc_ends - 1) % sequence_length + 1).astype(np.int32)
        ),
    ]
    return pa.record_batch(columns, schema=schema)


def _write_shard(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema, uri: str, shard: int
) -> pa.RecordBatch:
    fs, root = FileSystem.from_uri(uri)
    fs.create_dir(f"{root}/shards")
    relative_path = f"shards/{shard:06d}-{uuid.uuid4().hex}.arrows"
    entry = {
        "shard": shard,
        "file": relative_path,
        "n_documents": 0,
        "n_tokens": 0,
        "n_sequences": 0,
    }
    with fs.open_output_stream(f"{root}/{relative_path}") as sink, pa.ipc.new_stream(
        sink, schema
    ) as writer:
        for batch in batches:
            writer.write_batch(batch)
            entry["n_documents"] += len(batch["doc_ids"].flatten())
            entry["n_tokens"] += batch["attention_mask"].flatten().true_count
            entry["n_sequences"] += len(batch)
    return pa.RecordBatch.from_pylist([entry])


def _iter_documents(
    batches: Iterable[pa.RecordBatch], start: int
) -> Generator[pa.RecordBatch, None, int]:
    """Yield the documents that end in each batch, and return the end offset of the last document."""
    pending_ids = np.empty(0, np.uint32)
    for batch in batches:
        row_indices = pc.list_parent_indices(batch["doc_ends"]).to_numpy()
        doc_ends = batch["doc_ends"].flatten().to_numpy()
        offsets = np.concatenate(
            [
                [0],
                len(pending_ids)
                + row_indices * batch["input_ids"].type.list_size
                + doc_ends,
            ]
        )
        unpadded_ids = batch["input_ids"].flatten()[
            : batch["attention_mask"].flatten().true_count
        ]
        ids = np.concatenate([pending_ids, unpadded_ids.to_numpy()])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_ids"].flatten(),
                "start": start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": ids_to_binary(ids, offsets),
            }
        )
        pending_ids = ids[offsets[-1] :]
        start = start + int(offsets[-1])
    return start
