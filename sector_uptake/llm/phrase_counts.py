"""Task-local phrase counting, and the Bloom filter helpers that select which phrases to count."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from sector_uptake.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    positions_within_runs,
    random_bits,
)
from sector_uptake.llm.texts import utf8_bytes

# PIECE_BREAKS delimit segments, which phrases cannot cross. WORD_BREAKS only delimit words.
PIECE_BREAKS = b".,;:!?\n\x0b\x0c\r"
WORD_BREAKS = b" \t"
_BITS_SET_PER_KEY = 4


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens of a text batch: ``spellings`` is the vocabulary and ``numbers`` the token IDs.

    ``continues`` indicates whether each token is in the same segment as the previous one.
    """

    spellings: pa.Array
    numbers: np.ndarray
    continues: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Lowercase ASCII letters and tokenize. All delimiters are ASCII, so it is safe to operate on bytes."""
        data, text_offsets = utf8_bytes(pc.ascii_lower(texts))
        class_lookup = np.zeros(256, np.uint8)
        class_lookup[list(WORD_BREAKS)], class_lookup[list(PIECE_BREAKS)] = 1, 2
        byte_classes = np.frombuffer(
            data.tobytes().translate(class_lookup.tobytes()), np.uint8
        )
        in_word = byte_classes == 0
        follows_word = np.concatenate([[False], in_word])
        follows_word[text_offsets] = False
        is_word_start = in_word & ~follows_word[:-1]
        starts = np.flatnonzero(is_word_start)
        continues = np.ones(len(starts) + 1, bool)
        continues[
            np.searchsorted(
                starts, np.append(np.flatnonzero(byte_classes == 2), text_offsets)
            )
        ] = False
        word_bytes = data[in_word]
        word_offsets = np.append(
            np.flatnonzero(is_word_start[in_word]), len(word_bytes)
        )
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(word_bytes)]
        encoded = pa.Array.from_buffers(
            pa.large_string(), len(starts), buffers
        ).dictionary_encode()
        return cls(
            encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy(), continues
        )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word. Words must be non-empty."""
    data, offsets = utf8_bytes(words)
    return random_bits(
        np.add.reduceat(
            random_bits(positions_within_runs(np.diff(offsets)) << 8 | data),
            offsets[:-1],
        )
    )


def hash_phrases(phrases: pa.Array) -> np.ndarray:
    """Return the hash of each phrase, matching the incremental hash used by ``count_phrases``."""
    words = pc.split_pattern(phrases, " ")
    sizes = pc.list_value_length(words).to_numpy()
    word_hashes = hash_words(words.flatten())
    starts = sizes_to_offsets(sizes)[:-1]
    keys = word_hashes[starts]
    for position in range(1, sizes.max(initial=0)):
        active = np.flatnonzero(sizes > position)
        keys[active] = _extend_hashes(
            keys[active], word_hashes[starts[active] + position]
        )
    return keys


def _extend_hashes(keys: np.ndarray, next_word_hashes: np.ndarray) -> np.ndarray:
    return keys * np.uint64(GOLDEN_GAMMA) + next_word_hashes


def bloom_positions(keys: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's cell index and bit mask in a blocked Bloom filter with ``cells`` 64-bit cells."""
    masks = np.zeros(len(keys), np.uint64)
    for bit in range(_BITS_SET_PER_KEY):
        masks |= np.uint64(1) << (keys >> np.uint64(6 * bit) & np.uint64(63))
    return ((keys >> np.uint64(32)) * np.uint64(cells) >> np.uint64(32)).view(
        np.int64
    ), masks.view(np.int64)


def bloom_contains(bloom: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Test each key for membership. There are no false negatives, and false positives are deterministic."""
    cell_indices, masks = bloom_positions(keys, len(bloom))
    return bloom[cell_indices] & masks == masks


def count_phrases(
    texts: pa.Array,
    max_words: int,
    bloom: np.ndarray,
    prev_bloom: np.ndarray | None = None,
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield the distinct phrases that are candidates under ``bloom`` but not ``prev_bloom``, with their counts.

    A phrase is a candidate if the filter contains all its proper subphrases, which covers the filter's members and
    their negative border. Single words are always candidates, so they are counted only when ``prev_bloom`` is None,
    along with the empty phrase, which holds the total word count. Hashes only select what to count; phrases are
    grouped by their actual words.
    """
    tokens = TokenizedTexts.of(texts)
    if not len(tokens.numbers):
        return
    if prev_bloom is None:
        yield pa.array([""]), np.array([len(tokens.numbers)])
        yield tokens.spellings, np.bincount(tokens.numbers)

    # ``ids`` holds the ID of the phrase starting at each position, or the maximum ID + 1 if there is none.
    ids = tokens.numbers
    word_hashes = hash_words(tokens.spellings)
    vocab_size = len(tokens.spellings)
    keys, word_cols, counted = (
        word_hashes,
        [np.arange(vocab_size)],
        np.full(vocab_size, prev_bloom is not None),
    )
    for n in range(2, max_words + 1):
        extendable = np.append(bloom_contains(bloom, keys), False)[ids]
        was_extendable = (
            counted
            if prev_bloom is None
            else counted & bloom_contains(prev_bloom, keys)
        )
        starts = np.flatnonzero(
            extendable[:-1] & extendable[1:] & tokens.continues[n - 1 : -1]
        )
        codes, uniques = pd.factorize(
            ids[starts].astype(np.int64) * vocab_size + tokens.numbers[starts + n - 1]
        )
        example_starts = np.empty(len(uniques), np.int64)
        example_starts[codes] = starts
        prefix, suffix, last = (
            ids[example_starts],
            ids[example_starts + 1],
            tokens.numbers[example_starts + n - 1],
        )
        keys, word_cols = _extend_hashes(keys[prefix], word_hashes[last]), [
            *(col[prefix] for col in word_cols),
            last,
        ]
        counted = was_extendable[prefix] & was_extendable[suffix]
        new_ids = np.flatnonzero(~counted)
        phrases = pc.binary_join_element_wise(
            *(tokens.spellings.take(col[new_ids]) for col in word_cols), " "
        )
        yield phrases, np.bincount(codes)[new_ids]
        ids = np.full(max(len(ids) - 1, 0), len(uniques), np.int32)
        ids[starts] = codes
