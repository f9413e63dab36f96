"""Validate the jobs on the provided tables against plain Python, SQL or held-out labels."""

import hashlib
import zlib
from collections import Counter
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sector_uptake.llm import jobs, jobs_sql
from sector_uptake.llm.__main__ import main
from sector_uptake.llm.conversations import summarize_repairs
from sector_uptake.llm.token_counts import TokenRollup
from tests.llm.corpus import reference_token_ids, collect_sorted_rows, split_words
from tests.llm.test_conversations import (
    reference_repair_summaries as repairs_by_brute_force,
)
from tests.llm.test_embedding_duplicates import (
    reference_duplicate_groups as groups_by_brute_force,
)
from tests.llm.test_near_duplicates import brute_force as near_duplicates_by_brute_force
from tests.llm.test_pii import reference_pii_spans
from tests.support import Stopped, inject_failure


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def docs(folder):
    return pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id").to_pylist()


def checksum(token_ids):
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


def test_token_totals_are_idempotent_when_rerun_from_cli(spark, folder, docs, tmp_path):
    expected = Counter()
    for doc in docs:
        expected[doc["source"], doc["lang"]] += len(
            reference_token_ids(jobs.BYTE_VOCABULARY, doc["text"])
        )
    jobs.token_totals(spark, folder, tmp_path)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("sector_uptake.llm.__main__.build_session", lambda _: spark)
        main(["token_totals", "--input", folder, "--output", str(tmp_path)])
    totals = spark.read.parquet(str(tmp_path / "token_totals.parquet")).collect()
    assert {(row.source, row.lang): row.n_tokens for row in totals} == expected


def test_new_files_are_counted_exactly_once_after_commit_failure(spark, docs, tmp_path):
    def add_file_and_count(filename, rows):
        (tmp_path / "documents.parquet").mkdir(exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(rows), tmp_path / "documents.parquet" / filename
        )
        return sum(
            row.n_documents
            for row in jobs.token_totals(
                spark, str(tmp_path), tmp_path / "out"
            ).collect()
        )

    assert add_file_and_count("first.parquet", docs[:10]) == 10
    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stopped):
        inject_failure(patch, TokenRollup, "commit", lambda *_, **__: True)
        add_file_and_count("second.parquet", docs[10:30])
    assert add_file_and_count("third.parquet", docs[30:70]) == 70


def test_embedding_groups_match_brute_force(spark, folder, tmp_path):
    base_vectors = np.array(
        pq.read_table(f"{folder}/embeddings.parquet")["embedding"].to_pylist()
    )
    # The input has no near-duplicates, so add linear combinations on both sides of the similarity threshold.
    vectors = np.vstack([base_vectors, base_vectors[:80] + 0.48 * base_vectors[80:160]])
    table = pa.table({"vec_id": np.arange(len(vectors)), "embedding": vectors.tolist()})
    pq.write_table(table, tmp_path / "embeddings.parquet")
    expected = groups_by_brute_force(vectors)
    assert collect_sorted_rows(
        jobs.embedding_groups(spark, str(tmp_path))
    ) == expected and any(row[1] for row in expected)


def test_personal_data_report(spark, folder, docs):
    expected = []
    for doc in docs:
        spans = reference_pii_spans(doc["text"])
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        expected.append(
            (
                doc["doc_id"],
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    actual = collect_sorted_rows(jobs.personal_data_report(spark, folder))
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert all(
        row[-1].startswith(expected_row[-1])
        for row, expected_row in zip(actual, expected)
    )


def test_nearest_embeddings(spark, folder):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = sorted(connection.sql(jobs_sql.NEAREST_EMBEDDINGS).fetchall())
    assert collect_sorted_rows(jobs.nearest_embeddings(spark, folder)) == expected


def test_near_duplicate_groups(spark, folder, docs):
    expected = near_duplicates_by_brute_force(
        [(doc["doc_id"], doc["text"]) for doc in docs], 4
    )
    assert collect_sorted_rows(jobs.near_duplicate_groups(spark, folder)) == expected


def test_toxicity_on_held_out_labels(spark, data_root):
    folder = str(data_root / "sf0.1")
    eval_df = jobs.toxicity_scores(spark, folder).join(
        jobs.read_table(spark, folder, "labels"), "doc_id"
    )
    flag_rates = dict(
        eval_df.where("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert flag_rates[1] > 0.8 and flag_rates[0] < 0.01


def test_language_predictions_on_held_out_documents(spark, folder, docs):
    predictions = collect_sorted_rows(jobs.language_predictions(spark, folder))
    assert [row[:2] for row in predictions] == [
        (doc["doc_id"], zlib.crc32(b"%d" % doc["doc_id"]) % 3 == 1) for doc in docs
    ]
    assert (
        np.mean(
            [row[2] == doc["lang"] for row, doc in zip(predictions, docs) if row[1]]
        )
        > 0.95
    )


def test_token_file_export(spark, folder, docs):
    tokenized_docs = [
        [*reference_token_ids(jobs.BYTE_VOCABULARY, doc["text"]), 0] for doc in docs
    ]
    offsets = accumulate(map(len, tokenized_docs), initial=0)
    expected = [
        (doc["doc_id"], offset, len(ids), checksum(ids))
        for doc, offset, ids in zip(docs, offsets, tokenized_docs)
    ]
    assert collect_sorted_rows(jobs.token_file_export(spark, folder)) == expected


def test_source_mix(spark, folder, docs):
    mix = jobs.source_mix(spark, folder).toPandas().sort_values("doc_id")
    assert mix["size"].tolist() == [len(split_words(doc["text"])) for doc in docs]
    sources = mix.groupby("source").agg(
        {"target": "max", "taken": "sum", "size": "max"}
    )
    assert sources["target"].sum() == pytest.approx(1.5 * mix["size"].sum())
    assert all(abs(sources["taken"] - sources["target"]) <= sources["size"]) and all(
        mix["taken"] <= 2 * mix["size"]
    )


def test_sequence_packing(spark, folder, docs):
    expected = []
    for doc in docs:
        ids = [*reference_token_ids(jobs.WORD_VOCABULARY, doc["text"]), 0]
        pieces = [ids[start : start + 2048] for start in range(0, len(ids), 2048)]
        expected += [
            (doc["doc_id"], n, 2048 * n, len(piece), checksum(piece))
            for n, piece in enumerate(pieces)
        ]
    packed_df = jobs.sequence_packing(spark, folder)
    assert (
        collect_sorted_rows(
            packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
        )
        == expected
    )
    sequence_lengths = [
        num_tokens
        for _, num_tokens in packed_df.groupBy("sequence_id").sum("length").collect()
    ]
    assert max(sequence_lengths) <= 2048 and np.mean(sequence_lengths) > 0.97 * 2048


def test_top_collocations(spark, data_root):
    with duckdb.connect() as connection:
        connection.read_parquet(
            str(data_root / "sf0.01/documents.parquet")
        ).create_view("documents")
        expected = sorted(connection.sql(jobs_sql.TOP_COLLOCATIONS).fetchall())
    assert (
        collect_sorted_rows(jobs.top_collocations(spark, str(data_root / "sf0.01")))
        == expected
    )
    assert len(expected) > 1000


def test_quality_on_held_out_labels(spark, data_root):
    folder = str(data_root / "sf0.1")
    eval_pdf = (
        jobs.quality_scores(spark, folder)
        .join(jobs.read_table(spark, folder, "labels"), "doc_id")
        .toPandas()
    )
    assert eval_pdf["held_out"].tolist() == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in eval_pdf["doc_id"]
    ]
    pass_rates = eval_pdf[eval_pdf["held_out"]].groupby("quality")["predicted"].mean()
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.03


def test_repaired_conversations(spark, folder):
    turns = collect_sorted_rows(
        jobs.read_table(spark, folder, "conversations"),
        "conv_id",
        "turn",
        "role",
        "text",
    )
    assert collect_sorted_rows(
        summarize_repairs(jobs.repaired_conversations(spark, folder))
    ) == repairs_by_brute_force(turns)
