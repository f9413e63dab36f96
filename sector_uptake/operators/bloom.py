"""A Bloom filter over join keys, built and probed with DataFrame functions alone.

It is a split-block filter (Putze, Sanders and Singler, 2007): a key picks one block and sets one bit in each of its
eight words. Blocks are rows, so building is an aggregation and probing a broadcast join, both in generated code.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sector_uptake.session import materialize_step

# Sixteen bits a key let about one stranger in a thousand pass.
KEYS_PER_BLOCK = 32
# This bounds the broadcast at 64 MB of bits. Beyond 33 million keys more strangers pass, but no listed key is lost.
MAX_BLOCKS = 1 << 20
_WORDS = [f"_bloom_word_{number}" for number in range(8)]
_BLOCK = "_bloom_block"


@dataclass(frozen=True)
class KeyFilter:
    """Tells rows whose key is surely not listed from those whose key may be. Null is a key like any other."""

    key_types: dict[str, str]
    blocks: DataFrame
    size: int

    @classmethod
    def of(cls, listed: DataFrame, keys: Sequence[str], count: int) -> KeyFilter:
        """The filter of about ``count`` listed keys. Tasks merge their own bits first, so repeats cost no shuffle."""
        size = max(1, min(MAX_BLOCKS, math.ceil(count / KEYS_PER_BLOCK)))
        key_types = dict(listed.select(*keys).dtypes)
        block, bits = _bit_positions(key_types, size)
        words = [F.bit_or(bit).alias(word) for word, bit in zip(_WORDS, bits)]
        return cls(
            key_types,
            materialize_step(listed.groupBy(block.alias(_BLOCK)).agg(*words)),
            size,
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The rows that may be listed, and those that surely aren't. Neither is shuffled."""
        block, bits = _bit_positions(self.key_types, self.size)
        probed = rows.join(F.broadcast(self.blocks), block == F.col(_BLOCK), "left")
        all_set = reduce(
            and_, (F.col(word).bitwiseAND(bit) != 0 for word, bit in zip(_WORDS, bits))
        ).eqNullSafe(True)
        return probed.filter(all_set).drop(_BLOCK, *_WORDS), probed.filter(
            ~all_set
        ).drop(_BLOCK, *_WORDS)


def _bit_positions(key_types: dict[str, str], size: int) -> tuple[Column, list[Column]]:
    """Keys are hashed in the list's types, since equal numbers of different widths have different hashes."""
    hashed = F.xxhash64(*(F.col(key).try_cast(kind) for key, kind in key_types.items()))
    positions = [
        F.shiftrightunsigned(hashed, 6 * number).bitwiseAND(63).cast("int")
        for number in range(len(_WORDS))
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    ]
    return F.pmod(F.xxhash64(hashed), F.lit(size)), bits
