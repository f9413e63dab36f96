"""Generate counterfactual texts by swapping identity terms."""

from __future__ import annotations

import re
import zlib
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc

# Single-word identity terms, grouped by category. Terms are swapped within their category.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "protestant",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "protestants",
        "sikhs",
    ),
    ("bisexual", "gay", "heterosexual", "homosexual", "lesbian", "queer", "straight"),
    ("female", "male", "nonbinary", "transgender"),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    (
        "african",
        "arab",
        "asian",
        "black",
        "european",
        "hispanic",
        "indigenous",
        "latino",
        "white",
    ),
    (
        "american",
        "chinese",
        "french",
        "german",
        "indian",
        "mexican",
        "nigerian",
        "russian",
    ),
    ("citizens", "foreigners", "immigrants", "migrants", "refugees"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
)
# An extra replacement for every term. Without it, a model could learn to treat a whole category as harmful.
NEUTRAL_TERM = "ordinary"


class IdentitySwap:
    """Swaps each identity term for a same-category or neutral term, chosen deterministically by hashing the text."""

    def __init__(self, terms: Sequence[Sequence[str]] = IDENTITY_TERMS) -> None:
        groups = [[term.lower() for term in group] for group in terms]
        if not all(term.isalpha() for group in groups for term in group):
            raise ValueError(
                "Identity terms must be single words, so that a swap leaves the passages in place"
            )
        self._others = {
            term: [*sorted({*group} - {term}), NEUTRAL_TERM]
            for group in groups
            for term in group
        }

    def swapped(self, texts: pa.Array) -> pa.Array:
        has_term = pc.match_substring_regex(
            texts, rf"(?i)(^|\PL)({'|'.join(self._others)})($|\PL)"
        )
        counterfactuals = pa.array(
            [self._swap(text) for text in texts.filter(has_term).to_pylist()],
            texts.type,
        )
        return pc.replace_with_mask(texts, has_term, counterfactuals)

    def _swap(self, text: str) -> str:
        text_hash = zlib.crc32(text.encode())

        def replace_term(match: re.Match) -> str:
            choices = self._others.get(match[0].lower(), [match[0]])
            return choices[(text_hash + match.start()) % len(choices)]

        return re.sub(r"[^\W\d_]+", replace_term, text)
