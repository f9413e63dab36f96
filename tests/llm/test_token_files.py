import shutil

import numpy as np
import pyarrow as pa
import pytest

from sector_uptake.llm import token_files
from sector_uptake.llm.jobs import BYTE_VOCABULARY
from sector_uptake.llm.token_files import (
    MappedShard,
    read_token_files,
    write_token_files,
)
from tests.llm.corpus import (
    documents,
    reference_token_ids,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)

ROWS = [
    (None, "no id"),
    (-5, None),
    (0, ""),
    (1, "twice"),
    (1, "twice"),
    (2, generate_text(0, 100_000)),
    (3, " a" * 15),
]
ROWS += [(10 * seed, generate_text(seed, seed, "bb")) for seed in range(1, 120)]
EXPECTED_TOKEN_IDS = [
    [*reference_token_ids(BYTE_VOCABULARY, text), 0] for _, text in ROWS
]


@pytest.fixture(scope="module")
def corpus(spark, byte_tokenizer, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus") / "odd name [1] é"
    docs = with_conflicting_columns(documents(spark, ROWS[::-1]))
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(token_files, "TOKENS_PER_BATCH", 1000)
        manifest_df = write_token_files(
            docs, byte_tokenizer, folder, sequence_length=16, shards=3
        )
    return folder, manifest_df.orderBy("shard").collect()


def test_round_trip_preserves_document_tokens_and_order(spark, corpus):
    actual_rows = read_token_files(spark, corpus[0]).orderBy("start").collect()
    assert [row.doc_id for row in actual_rows] == [doc_id for doc_id, _ in ROWS]
    assert [
        np.frombuffer(row.ids, "<u4").tolist() for row in actual_rows
    ] == EXPECTED_TOKEN_IDS
    assert [row.start + row.n_tokens for row in actual_rows] == np.cumsum(
        [len(ids) for ids in EXPECTED_TOKEN_IDS]
    ).tolist()


def test_sequences_have_fixed_length_and_reads_are_zero_copy(corpus):
    folder, manifest = corpus
    allocated_bytes_before = pa.total_allocated_bytes()
    shards = [MappedShard(folder / entry.file) for entry in manifest]
    sequences = [shard[i] for shard in shards for i in range(len(shard))]
    assert pa.total_allocated_bytes() <= allocated_bytes_before
    assert len(shards) == 3 and [len(shard) for shard in shards] == [
        entry.n_sequences for entry in manifest
    ]
    assert {(len(ids), len(mask), ids.dtype.name) for ids, mask in sequences} == {
        (16, 16, "uint16")
    }
    assert sum(mask.false_count > 0 for _, mask in sequences) <= 3
    unpadded_ids = np.concatenate(
        [ids[mask.to_numpy(zero_copy_only=False)] for ids, mask in sequences]
    )
    assert np.array_equal(unpadded_ids, np.concatenate(EXPECTED_TOKEN_IDS))


def test_orphaned_shard_from_failed_attempt_is_ignored(spark, corpus):
    folder, manifest = corpus
    shutil.copy(folder / manifest[0].file, folder / "shards" / "000000-lost.arrows")
    assert read_token_files(spark, folder).count() == len(ROWS)


def test_truncated_shard_raises_error(spark, corpus, tmp_path):
    folder = shutil.copytree(corpus[0], tmp_path / "copy")
    path = folder / corpus[1][0].file
    stream = pa.ipc.open_stream(path.read_bytes())
    with pa.ipc.new_stream(str(path), stream.schema) as writer:
        writer.write_batch(stream.read_next_batch())
    with pytest.raises(Exception, match="doesn't hold"):
        read_token_files(spark, folder).count()


def test_existing_corpus_is_not_overwritten(spark, byte_tokenizer, corpus):
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), byte_tokenizer, corpus[0])


def test_handles_token_ids_above_uint16_in_unpadded_sequence(
    spark, byte_tokenizer, tmp_path
):
    manifest_df = write_token_files(
        documents(spark, [(1, "a")]), byte_tokenizer, tmp_path, 2, end_id=70_000
    )
    assert MappedShard(tmp_path / manifest_df.first().file)[-1][0].tolist() == [
        *reference_token_ids(BYTE_VOCABULARY, "a"),
        70_000,
    ]
    assert collect_sorted_rows(
        read_token_files(spark, tmp_path), "doc_id", "start", "n_tokens"
    ) == [(1, 0, 2)]


def test_empty_input_round_trips(spark, byte_tokenizer, tmp_path):
    assert (
        collect_sorted_rows(
            write_token_files(documents(spark, []), byte_tokenizer, tmp_path)
        )
        == []
    )
    assert collect_sorted_rows(read_token_files(spark, tmp_path)) == []
