"""Find the minimum-cost edits that make a conversation's role sequence valid, using dynamic programming (DP).

A valid sequence is either empty or an optional system turn followed by user/assistant pairs. The DP keeps the best
audit (edit script) for each of the four states of that state machine. Audits are linked lists with shared prefixes,
so extending one needs no copying, and cost ties are broken by a logarithmic search for the first differing edit.

A conversation is encoded as a *shape* string with two characters per row: the role's initial and a defect code.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, END = range(5)
SOUND = "-"
BLANK = "b"
DUPLICATE = "d"
TRUNCATED = "t"
COSTS = {"K": 0, "R": 2, "I": 2, "D": 3}
TRUNCATION_COST = 1
HASH_BASE, HASH_MODULUS = 1_000_003, 2**61 - 1


class AuditPrefix:
    """An audit stored as its last edit and a link to the preceding prefix.

    ``ancestors`` is a binary lifting table: ``ancestors[k]`` is the prefix that is ``2**k`` edits shorter.
    """

    __slots__ = ("ancestors", "digest", "edit", "length")

    def __init__(self, before: AuditPrefix | None = None, edit: str = "") -> None:
        self.edit = edit
        self.ancestors = []
        self.length = 0
        self.digest = 0
        if before is not None:
            self.length = before.length + 1
            self.digest = (before.digest * HASH_BASE + ord(edit)) % HASH_MODULUS
            self.ancestors.append(before)
            for level in range(self.length.bit_length() - 1):
                self.ancestors.append(self.ancestors[level].ancestors[level])

    def __str__(self) -> str:
        edits, node = [], self
        while node.length:
            edits.append(node.edit)
            node = node.ancestors[0]
        return "".join(reversed(edits))

    def __lt__(self, other: AuditPrefix) -> bool:
        min_length = min(self.length, other.length)
        mismatch = _first_difference(
            self.shortened_to(min_length), other.shortened_to(min_length)
        )
        return mismatch[0] < mismatch[1] if mismatch else self.length < other.length

    def shortened_to(self, length: int) -> AuditPrefix:
        node = self
        while node.length > length:
            node = node.ancestors[(node.length - length).bit_length() - 1]
        return node


def _first_difference(one: AuditPrefix, other: AuditPrefix) -> tuple[str, str] | None:
    """Return the first differing pair of edits in two equal-length audits, or ``None`` if they are identical.

    Different prefix hashes guarantee an earlier mismatch, so the search can jump back. Equal hashes may be a collision,
    so it then walks back to a common ancestor. This takes one step unless a collision hid an earlier mismatch.
    """
    for level in reversed(range(len(one.ancestors))):
        if (
            level < len(one.ancestors)
            and one.ancestors[level].digest != other.ancestors[level].digest
        ):
            one = one.ancestors[level]
            other = other.ancestors[level]
    mismatch = None
    while one is not other and one.length:
        if one.edit != other.edit:
            mismatch = one.edit, other.edit
        one, other = one.ancestors[0], other.ancestors[0]
    return mismatch


class Path(NamedTuple):
    """An edit path, ordered by cost and then lexicographically by audit."""

    cost: int
    audit: AuditPrefix


def find_min_cost_paths(shape: str, entry: int = START) -> dict[int, Path]:
    """Return the minimum-cost path through all rows from state ``entry`` to each reachable state.

    Insertions are attributed to the row they precede. Only the path to ``END`` has insertions after the last row.
    """
    paths = {entry: Path(0, AuditPrefix())}
    for initial, defect in zip(shape[::2], shape[1::2]):
        paths = _best(
            (next_state, Path(path.cost + cost, AuditPrefix(path.audit, edit)))
            for state, path in _with_insertions(paths).items()
            for edit, next_state, cost in _candidate_edits(state, initial, defect)
        )
    final_paths = _with_insertions(paths)
    return {
        **paths,
        END: min(
            final_paths[state]
            for state in (START, AFTER_ASSISTANT)
            if state in final_paths
        ),
    }


def crossing_table(shape: str) -> list[tuple[int, int, int]]:
    """Return ``(entry state, exit state, cost)`` for each best path through a conversation chunk, sorted by audit."""
    paths = [
        (path, entry, state)
        for entry in range(END)
        for state, path in find_min_cost_paths(shape, entry).items()
    ]
    return [
        (entry, state, path.cost)
        for path, entry, state in sorted(paths, key=lambda item: str(item[0].audit))
    ]


def best_exits(tables: Sequence[Sequence[Sequence[int]]]) -> list[int]:
    """Return each chunk's exit state on the conversation's best path, given the chunks' transition tables.

    This runs the same DP over chunks instead of rows. Two audits first differ in a chunk that they enter in the same
    state, where table order breaks the tie, so a transition's rank in the table can represent all of its edits.
    """
    paths = {START: Path(0, AuditPrefix())}
    for chunk_number, table in enumerate(tables, 1):
        paths = _best(
            (
                state,
                Path(
                    paths[entry].cost + cost, AuditPrefix(paths[entry].audit, chr(rank))
                ),
            )
            for rank, (entry, state, cost) in enumerate(table)
            if entry in paths and (state == END) == (chunk_number == len(tables))
        )
    return [
        table[ord(rank_char)][1]
        for table, rank_char in zip(tables, str(paths[END].audit))
    ]


def replay_audit(
    shape: str, audit: str, entry: int = START
) -> Iterator[tuple[int | None, str | None]]:
    """Apply an audit and yield ``(source row index, new role)`` for each output turn.

    The index is ``None`` for inserted turns, and the role is ``None`` if unchanged.
    """
    state, row_index = entry, 0
    for edit in audit:
        if edit == "K":
            state = _next_state(state, shape[2 * row_index])
            yield row_index, None
        elif edit != "D":
            role = _expected_role(state)
            state = _next_state(state, role[0])
            yield (row_index if edit == "R" else None), role
        row_index += edit != "I"


def _expected_role(state: int) -> str:
    return "assistant" if state == AFTER_USER else "user"


def _next_state(state: int, initial: str) -> int | None:
    """Return the state after a turn, or ``None`` if its role is invalid in the current state."""
    if initial == _expected_role(state)[0]:
        return AFTER_ASSISTANT if state == AFTER_USER else AFTER_USER
    return AFTER_SYSTEM if (state, initial) == (START, "s") else None


def _candidate_edits(
    state: int, initial: str, defect: str
) -> Iterator[tuple[str, int, int]]:
    """Yield ``(edit, next state, cost)`` for each edit allowed on a row."""
    yield "D", state, COSTS["D"]
    if defect not in (BLANK, DUPLICATE):
        penalty = TRUNCATION_COST * (defect == TRUNCATED)
        if (next_state := _next_state(state, initial)) is not None:
            yield "K", next_state, COSTS["K"] + penalty
        if initial != (expected_initial := _expected_role(state)[0]):
            yield "R", _next_state(state, expected_initial), COSTS["R"] + penalty


def _with_insertions(paths: dict[int, Path]) -> dict[int, Path]:
    """Extend the paths with up to two insertions. A third would only return to the same state as the first."""
    candidates = list(paths.items())
    for state, path in paths.items():
        for _ in range(2):
            state = _next_state(state, _expected_role(state)[0])
            path = Path(path.cost + COSTS["I"], AuditPrefix(path.audit, "I"))
            candidates.append((state, path))
    return _best(candidates)


def _best(candidates: Iterable[tuple[int, Path]]) -> dict[int, Path]:
    best_by_state: dict[int, Path] = {}
    for state, path in candidates:
        if state not in best_by_state or path < best_by_state[state]:
            best_by_state[state] = path
    return best_by_state
