"""Helpers for splitting Arrow text arrays on row boundaries so that NumPy can process them in bounded memory."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sector_uptake.session import register_pickle_by_value

SLICE_BYTES = 1 << 20
# Large enough for a typical slice, so only very long texts need multiple windows.
WINDOW_CHARACTERS = 5 << 18
_NON_LETTER = re.compile(r"[\W\d_]")
# Fixed overhead added to each row's text size, which also caps the number of rows per slice.
_ROW_BYTES = 256
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit("")).alias("text")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), sanitize_text())


def slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``max_bytes`` of ``text``, preserving row order. Texts are never split."""
    for batch in batches:
        for start, stop in _iter_row_ranges(batch["text"], max_bytes):
            yield batch[start:stop]


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    text: Column | str,
    return_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF. It receives a slice of complete texts and returns one value per text."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[start:stop])
                for start, stop in _iter_row_ranges(texts, max_bytes)
            ]
        )

    _prepare_session(SparkSession.active())
    return F.arrow_udf(apply_to_slices, return_type)(sanitize_text(text))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` with small batches. Executors do not need this package installed."""
    _prepare_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit each text."""
    large_strings = texts.cast(pa.large_string())
    _, offsets_buffer, data = large_strings.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        large_strings.offset : large_strings.offset + len(large_strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_letter_windows(
    texts: pa.Array, whole_words: bool = False
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield windows of code points from the concatenated texts, with all text offsets relative to each window.

    Letters are lowercased and all other characters map to 0. Every text is preceded and followed by a 0. Each position
    is interior to exactly one window, which also includes both neighbours. With ``whole_words``, the same holds for
    each run of letters.
    """
    strings = texts.to_pylist()
    joined = " ".join(["", *strings, ""])
    offsets = np.cumsum([0, *(len(text) + 1 for text in strings)])
    start = 0
    while True:
        last = min(start + WINDOW_CHARACTERS, len(joined) - 1)
        if whole_words:
            last = _NON_LETTER.search(joined, last).start()
        code_points = np.frombuffer(
            joined[start : last + 1].encode("utf-32-le"), np.uint32
        ).astype(np.int64)
        lowercase_lookup = np.bincount(code_points)
        for code_point in np.flatnonzero(lowercase_lookup):
            character = chr(code_point)
            lowercase_lookup[code_point] = (
                ord(character.lower()[0]) if character.isalpha() else 0
            )
        yield lowercase_lookup[code_points], offsets - start
        if last == len(joined) - 1:
            return
        start = last if whole_words else last - 1


def _prepare_session(spark: SparkSession) -> None:
    """Enable pickling by value and cap the Arrow batch size, unless the session already sets a limit.

    Batches are kept small because each is buffered twice off-heap. The setting is not restored, because Spark reads
    it only at execution time. It does not affect results.
    """
    register_pickle_by_value()
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def _iter_row_ranges(texts: pa.Array, max_bytes: int) -> Iterator[tuple[int, int]]:
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    _, starts = np.unique((np.cumsum(sizes) - sizes) // max_bytes, return_index=True)
    for row_range in pairwise([*starts.tolist(), len(texts)]):
        yield row_range
        # Workers live as long as their executor, and Arrow's memory pool would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()
