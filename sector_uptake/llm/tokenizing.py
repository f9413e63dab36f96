"""Tokenization with a ``tokenizers`` vocabulary, caching encoded words in each Python worker.

A tokenizer spends most of its time splitting and normalizing words it has already seen. The two
common BPE pre-tokenization patterns have boundaries that no token can span, so texts can be split
there and the pieces looked up in bulk. The resulting ids are identical to those the library produces
for the full text. All other tokenizers fall back to encoding full texts.
"""

from __future__ import annotations

import hashlib
import json
import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from sector_uptake.llm.arrays import sizes_to_offsets
from sector_uptake.llm.texts import utf8_bytes

# Slightly larger than a batch from Spark, since every slice requires a full scan of the word cache.
ENCODING_SLICE_BYTES = 5 << 20
MAX_CACHE_BYTES = 64 << 20
MAX_VOCABULARY_BYTES = 64 << 20

# The split pattern of lowercase end-of-word vocabularies, and normalizers that never cross a split point.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WHITESPACE_BYTES = b" \n"
_PUNCTUATION_BYTES = b".,;:!?"
_BEFORE, _BETWEEN = 1, 2
# Uncached words are encoded in batches, delimited by this rare single-token word.
_SEPARATOR_WORD = " jazz"
_WORDS_PER_CALL = 128


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class SharedTokenizer:
    """A tokenizer loaded on the driver and broadcast, so executors do not need the vocabulary file.

    ``version`` combines the file name with a content hash. No special tokens are added.
    """

    def __init__(self, spark: SparkSession, path: str | os.PathLike) -> None:
        definition = Path(path).read_bytes()
        if len(definition) > MAX_VOCABULARY_BYTES:
            raise ValueError(
                f"{path} is larger than {MAX_VOCABULARY_BYTES:,} bytes; is this a vocabulary?"
            )
        self.version = (
            f"{Path(path).stem}@{hashlib.sha256(definition).hexdigest()[:12]}"
        )
        self.largest_id = max(Tokenizer.from_buffer(definition).get_vocab().values())
        self._per_worker = spark.sparkContext.broadcast({"definition": definition})

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, appending ``end_id`` to each text if given."""
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
        state = self._per_worker.value
        if "encoder" not in state:
            state["encoder"] = WordEncoder(state["definition"])
        ids, offsets = state["encoder"].encode(texts)
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


class WordEncoder:
    """A per-worker tokenizer with a cache of encoded words."""

    def __init__(
        self, definition: bytes, max_cache_bytes: int = MAX_CACHE_BYTES
    ) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts = (
            _safe_split_points() if _splits_at_words(json.loads(definition)) else None
        )
        self._divider = self._tokenizer.encode(
            _SEPARATOR_WORD, add_special_tokens=False
        ).ids
        self._max_cache_bytes = max_cache_bytes
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._cuts is None:
            ids, sizes = self._encode_each(texts.to_pylist())
            return ids, sizes_to_offsets(sizes)
        data, text_offsets = utf8_bytes(texts)
        split_types = np.empty(len(data) + 1, np.uint8)
        split_types[1:-1] = self._cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        split_types[text_offsets] = _BETWEEN
        is_boundary = split_types == _BETWEEN
        is_boundary[:-1] |= split_types[1:] == _BEFORE
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        dict_encoded = words.dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > self._max_cache_bytes:
            # Evict the newer half of the cache, since frequent words tend to be cached first.
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )

        data, offsets = utf8_bytes(distinct_words)
        has_leading_space = np.isin(data[offsets[:-1]], list(_WHITESPACE_BYTES))
        words, ids = [self._words], [self._ids]
        for mask, encode in (
            (has_leading_space, self._encode_together),
            (~has_leading_space, self._encode_each),
        ):
            cache_misses = np.flatnonzero(mask & (cache_indices < 0))
            if len(cache_misses):
                cache_indices[cache_misses] = sum(map(len, words)) + np.arange(
                    len(cache_misses)
                )
                words.append(distinct_words.take(cache_misses))
                batches = np.array_split(
                    words[-1].to_numpy(zero_copy_only=False),
                    len(cache_misses) // _WORDS_PER_CALL + 1,
                )
                values, sizes = map(
                    np.concatenate, zip(*(encode(batch.tolist()) for batch in batches))
                )
                ids.append(
                    pa.LargeListArray.from_arrays(sizes_to_offsets(sizes), values)
                )
        self._words, self._ids = pa.concat_arrays(words), pa.concat_arrays(ids)
        return self._ids.take(cache_indices)

    def _encode_together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if len(self._divider) == 1:
            ids, _ = self._encode_each([_SEPARATOR_WORD.join([*words, ""])])
            separator_indices = np.flatnonzero(ids == self._divider[0])
            if len(separator_indices) == len(words):
                return (
                    np.delete(ids, separator_indices),
                    np.diff(separator_indices, prepend=-1) - 1,
                )
        return self._encode_each(words)

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(
            map(len, ids), np.int64
        )


def _safe_split_points() -> np.ndarray:
    """Build a lookup table, indexed by byte pair, of split points that no token can span.

    It is safe to split between an ASCII letter and one of ``_PUNCTUATION_BYTES``, and before a space or newline
    that is not followed by more whitespace.
    """
    split_types = np.zeros((256, 256), np.uint8)
    split_types[
        np.ix_(
            [byte for byte in range(128) if chr(byte).isalpha()],
            list(_PUNCTUATION_BYTES),
        )
    ] = _BETWEEN
    whitespace_lead_bytes = {
        chr(code_point).encode()[0]
        for code_point in range(0x3001)
        if chr(code_point).isspace()
    }
    split_types[
        np.ix_(
            list(_WHITESPACE_BYTES),
            [byte for byte in range(256) if byte not in whitespace_lead_bytes],
        )
    ] = _BEFORE
    return split_types.ravel()


def _splits_at_words(definition: dict) -> bool:
    """Return whether ``_safe_split_points`` is valid for this tokenizer definition."""
    normalizer = definition["normalizer"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    *split_steps, last_step = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    has_supported_pattern = split_steps == (
        [] if last_step.get("use_regex", True) else [_WORD_SPLIT]
    )
    has_unsafe_added_tokens = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or {*token["content"].encode()} & {*_WHITESPACE_BYTES, *_PUNCTUATION_BYTES}
        for token in definition["added_tokens"]
    )
    return (
        last_step.get("type") == "ByteLevel"
        and not last_step["add_prefix_space"]
        and has_supported_pattern
        and all(step in _LOCAL_NORMALIZERS for step in normalizers)
        and not definition["model"].get("dropout")
        and not has_unsafe_added_tokens
    )


def ids_to_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each run of ids as little-endian uint32 values, which ``numpy.frombuffer`` reads without copying."""
    buffers = [
        None,
        pa.py_buffer((offsets * 4).astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(ids, "<u4")),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
