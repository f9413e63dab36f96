import json
from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sector_uptake.llm.jobs import BYTE_VOCABULARY, WORD_VOCABULARY
from sector_uptake.llm.tokenizing import WordEncoder, resolve_tokenizer_path
from tests.llm.corpus import reference_token_ids, generate_text

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x00.,;!?'sS1é̸́\xa0\x85 　᠎​Σİ漢😀",
    "  ",
    "'ll",
    "word",
    " jazz",
]
TEXTS = st.lists(
    st.lists(
        st.sampled_from([*EDGE_CASE_FRAGMENTS, "<|endoftext|>"]) | st.text(max_size=2)
    ).map("".join),
    min_size=1,
)
VOCABULARIES = pytest.mark.parametrize("name", [BYTE_VOCABULARY, WORD_VOCABULARY])


@cache
def encoder(name):
    return WordEncoder(
        Path(resolve_tokenizer_path(name)).read_bytes(), max_cache_bytes=20_000
    )


def encode(word_encoder, texts):
    ids, offsets = word_encoder.encode(pa.array(["skipped", *texts])[1:])
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@VOCABULARIES
@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(texts=TEXTS)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    assert encode(encoder(name), texts) == [
        reference_token_ids(name, text) for text in texts
    ]


@VOCABULARIES
def test_cache_eviction_does_not_change_token_ids(name):
    for seed in range(6):
        texts = [
            generate_text(seed, 3000),
            "",
            generate_text(seed, 500, "bb").replace("ge ", "ge.\n"),
            generate_text(seed, 200, "cc"),
        ]
        assert encode(encoder(name), texts) == [
            reference_token_ids(name, text) for text in texts
        ]


def test_falls_back_to_full_text_encoding_when_normalizer_spans_words():
    tokenizer_config = json.loads(
        Path(resolve_tokenizer_path(BYTE_VOCABULARY)).read_bytes()
    )
    tokenizer_config["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "a b"},
        "content": "c",
    }
    expected = Tokenizer.from_str(json.dumps(tokenizer_config)).encode("x a b, y").ids
    assert encode(
        WordEncoder(json.dumps(tokenizer_config).encode()), ["x a b, y", ""]
    ) == [expected, []]
