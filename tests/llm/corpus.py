"""Small synthetic corpora and plain Python reference implementations of the operators."""

import random
import re
import tracemalloc
from functools import cache

from tokenizers import Tokenizer

from sector_uptake.llm.tokenizing import resolve_tokenizer_path
from sector_uptake.sources.frames import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
# Syllables for each synthetic language.
SYLLABLES = {
    "aa": ["th", "ing", "er", "wh", "ed", "ly", "on", "an", "sh", "ble"],
    "bb": ["sch", "ung", "keit", "ü", "ber", "ach", "ge", "ein", "pf", "ß"],
    "cc": ["ция", "про", "ст", "ов", "ый", "на", "же", "ли", "ко", "ть"],
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key lot load left right leader band stretch row copies size count rank score kept component_id found node "
    "weight target place n sequence_id offset first_rank fingerprint n_tokens tokenizer with.dot hash script"
).split()


def generate_text(seed, num_words, lang="aa"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def mutate_text(text, num_edits, seed):
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def documents(spark, rows):
    """Create a documents DataFrame from rows of ID, text and optionally language and source."""
    return create_local_df(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENTS_SCHEMA
    )


def with_conflicting_columns(df):
    extra_columns = [
        f"'extra' as `{name}`" for name in CONFLICTING_COLUMNS if name not in df.columns
    ]
    return df.selectExpr("*", *extra_columns)


def collect_sorted_rows(df, *columns):
    """Collect the rows as tuples, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sort_nulls_first(map(tuple, rows))


def measure_peak_bytes(action):
    """Return the peak memory allocated by Python and NumPy while ``action`` runs."""
    tracemalloc.start()
    try:
        action()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def sort_nulls_first(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_shingles(text, width):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its component, by flood fill from each node in ascending order."""
    neighbours = {node: set() for node in nodes}
    component_ids = {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids


@cache
def library_tokenizer(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def reference_token_ids(name, text):
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids
