"""Bin packing on a histogram of lengths: dominance reduction (Martello and Toth, 1990), then best-fit decreasing.

Items of equal length are interchangeable, as are sequences (bins) containing the same lengths, so both steps
assign them in bulk. Runtime and plan size depend on the capacity, not on the number of items.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import islice, repeat
from typing import NamedTuple


class Slot(NamedTuple):
    """An assignment of equal-length items to consecutive sequences.

    Covers ``pieces`` items starting at ``first_rank``, with ``each`` items per sequence starting at ``first_offset``.
    """

    length: int
    first_rank: int
    pieces: int
    each: int
    first_sequence: int
    first_offset: int


class BinPlan:
    """A packing plan that assigns slots given the item count for each length from 1 to ``capacity``.

    ``fixed`` is the number of ``sequences`` produced by the reduction; at least one optimal packing contains them all.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.slots: list[Slot] = []
        self.sequences = 0
        self._capacity = capacity
        self._counts = dict(counts)
        self._left = Counter(counts)
        self._lengths = sorted(+self._left)
        while self._reduce():
            pass
        self.fixed = self.sequences
        self._best_fit()

    def _reduce(self) -> bool:
        """Run one reduction pass and return whether it added any sequences.

        Each dominating set is repeated while enough items remain, since removing items cannot add competing sets.
        """
        initial_sequences = self.sequences
        for length in self._lengths[::-1]:
            while self._left[length] and (
                pattern := Counter(self._dominating_set(length))
            ):
                num_sequences = min(
                    self._left[item_length] // per_sequence
                    for item_length, per_sequence in pattern.items()
                )
                offset = 0
                for item_length, per_sequence in pattern.items():
                    self._place(
                        item_length, per_sequence, self.sequences, num_sequences, offset
                    )
                    offset += item_length * per_sequence
                self.sequences += num_sequences
        return self.sequences > initial_sequences

    def _dominating_set(self, length: int) -> list[int]:
        """Return a dominating set of up to three item lengths starting with ``length``, or an empty list.

        A set dominates if the additional items of any competing set fit within its own additional items.
        """
        free_space = self._capacity - length
        second = self._longest(free_space, length)
        if not second:
            return [length]
        shortest = list(islice(self._longer_than(0, length), 3))
        max_extra_items = sum(
            sum(shortest[: i + 1]) <= free_space for i in range(len(shortest))
        )
        if second == free_space or max_extra_items == 1:
            return [length, second]
        if max_extra_items > 2:
            return []
        if third := self._longest(free_space - second, length, second):
            longer_items = list(islice(self._longer_than(third, length), 2))
            return (
                [length, second, third]
                if len(longer_items) < 2 or sum(longer_items) > free_space
                else []
            )
        short_items = (
            item
            for item in self._lengths
            if 2 * item <= free_space and self._left[item] > (item == length)
        )
        has_better_pair = any(
            item + self._longest(free_space - item, length, item) > second
            for item in short_items
        )
        return [] if has_better_pair else [length, second]

    def _best_fit(self) -> None:
        """Pack the remaining items using best-fit decreasing, opening new sequences when an item does not fit."""
        runs: list[tuple[int, int, int]] = []
        while self._lengths:
            length = self._lengths[-1]
            best_fit_index = bisect_left(runs, (length,))
            if best_fit_index == len(runs):
                num_new_sequences = -(-self._left[length] // (self._capacity // length))
                runs.append((self._capacity, self.sequences, num_new_sequences))
                self.sequences += num_new_sequences
            free_space, first_sequence, num_sequences = runs.pop(best_fit_index)
            # A sequence remains the best fit until it cannot hold another item of this length.
            per_sequence = min(free_space // length, self._left[length])
            num_filled = min(num_sequences, self._left[length] // per_sequence)
            self._place(
                length,
                per_sequence,
                first_sequence,
                num_filled,
                self._capacity - free_space,
            )
            insort(
                runs, (free_space - per_sequence * length, first_sequence, num_filled)
            )
            if num_filled < num_sequences:
                insort(
                    runs,
                    (
                        free_space,
                        first_sequence + num_filled,
                        num_sequences - num_filled,
                    ),
                )

    def _place(
        self,
        length: int,
        per_sequence: int,
        first_sequence: int,
        num_sequences: int,
        offset: int,
    ) -> None:
        first_rank = self._counts[length] - self._left[length]
        self.slots.append(
            Slot(
                length,
                first_rank,
                per_sequence * num_sequences,
                per_sequence,
                first_sequence,
                offset,
            )
        )
        self._left[length] -= per_sequence * num_sequences
        if not self._left[length]:
            del self._lengths[bisect_left(self._lengths, length)]

    def _longest(self, free_space: int, *reserved: int) -> int:
        """Return the longest remaining item length that fits, excluding ``reserved`` items, or 0 if there is none."""
        candidates = (
            self._lengths[i]
            for i in reversed(range(bisect_right(self._lengths, free_space)))
        )
        return next(
            (
                length
                for length in candidates
                if self._left[length] > reserved.count(length)
            ),
            0,
        )

    def _longer_than(self, lower_bound: int, reserved: int) -> Iterator[int]:
        """Yield remaining item lengths above ``lower_bound`` in ascending order, excluding one ``reserved`` item."""
        for i in range(bisect_right(self._lengths, lower_bound), len(self._lengths)):
            length = self._lengths[i]
            yield from repeat(length, self._left[length] - (length == reserved))
