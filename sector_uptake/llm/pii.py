"""PII detection and redaction using anchor expansion.

A single Aho-Corasick pass finds the anchors: at-signs, digits, URL schemes and keywords. A parser then
expands each anchor to the match boundaries and validates the match. Text without anchors costs only
that pass, and no shuffle is needed.
"""

from __future__ import annotations

from collections import defaultdict

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sector_uptake.llm.pii_parsers import ANCHORS, KINDS, Span
from sector_uptake.llm.texts import apply_text_udf

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)


def find_pii_spans(text: Column | str) -> Column:
    """Return an array of (``kind``, ``start``, ``end``) structs, sorted in ``KINDS`` order and then by start.

    Offsets are zero-based code point indices with an exclusive end. Spans of different kinds may overlap.
    Texts are never truncated. Null and empty texts have no spans, and empty input produces no rows.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        scanner = PiiScanner()
        return pa.array(
            [scanner.spans(text) for text in texts.to_pylist()], _SPANS_TYPE
        )

    return apply_text_udf(
        scan_batch, text, "array<struct<kind: string, start: int, end: int>>"
    )


def redact(docs: DataFrame) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    All rows and columns are preserved, including duplicate rows. Null text stays null.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        scanner = PiiScanner()
        return pa.array(
            [scanner.masked(text) for text in texts.to_pylist()], pa.string()
        )

    return docs.withColumn(
        "text", F.coalesce(apply_text_udf(redact_batch, "text", "string"), "text")
    )


class PiiScanner:
    """Aho-Corasick scanner that dispatches each anchor match to its parser."""

    def __init__(self) -> None:
        self._anchors = ahocorasick.Automaton()
        for parser, anchors in ANCHORS:
            for anchor in anchors:
                self._anchors.add_word(anchor, (parser, len(anchor)))
        self._anchors.make_automaton()

    def spans(self, text: str) -> list[Span]:
        """Return the PII spans. Each parser scans left to right and skips text it has already accepted or rejected."""
        all_spans, cursors = set(), defaultdict(int)
        # bytes.lower() only affects ASCII, so character offsets are preserved.
        for last_index, (parser, length) in self._anchors.iter(
            text.encode().lower().decode()
        ):
            start = last_index + 1 - length
            if start >= cursors[parser]:
                cursors[parser], spans = parser(
                    text, start, last_index + 1, cursors[parser]
                )
                all_spans.update(spans)
        return sorted(all_spans, key=lambda span: (KINDS.index(span[0]), span))

    def masked(self, text: str) -> str | None:
        """Return the redacted text, or None if no PII is found. Overlapping spans merge into one placeholder.

        Redacting one number can turn an adjacent number into a valid match, so the result is rescanned.
        """
        redacted = None
        while spans := self.spans(text):
            parts, cursor = [], 0
            for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
                if start >= cursor:
                    parts += text[cursor:start], f"[{kind.upper()}]"
                cursor = max(cursor, end)
            redacted = text = "".join([*parts, text[cursor:]])
        return redacted
