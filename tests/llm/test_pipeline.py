"""End-to-end pipeline tests. The corpus, including the email address, is synthetic."""

import zlib

import numpy as np

import corpus_pipeline
from sector_uptake.llm.jobs import WORD_VOCABULARY
from sector_uptake.llm.packing import assemble_sequences
from tests.llm.corpus import (
    documents,
    mutate_text,
    reference_token_ids,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)


def run(spark, folder, rows):
    docs = with_conflicting_columns(
        documents(spark, rows).selectExpr("*", "bigint(length(text)) as n_chars")
    )
    docs.write.parquet(str(folder / "documents.parquet"))
    packed_df = corpus_pipeline.run(spark, str(folder), folder / "out")
    stage_dfs = [
        spark.read.parquet(str(folder / "out" / f"{name}.parquet"))
        for name, _ in corpus_pipeline.PIPELINE_STAGES[:-1]
    ]
    assert [stage_df.dtypes for stage_df in stage_dfs] == [docs.dtypes] * 4
    return *stage_dfs, packed_df


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    original_text = generate_text(1, 300)
    pii_text = f"{generate_text(2, 50)} jo@example.org"
    long_text = generate_text(3, 30_000, "bb")
    rows = [(1, original_text, "aa", "web")] * 2 + [
        (2, mutate_text(original_text, 2, 0), "aa", "web"),
        (3, pii_text, None, "web"),
    ]
    rows += [
        (4, long_text, "bb", "web"),
        (5, None, "aa", "web"),
        (6, "", None, None),
        (7, "404 !", "aa", "web"),
    ]
    rows += [
        (8, "καλημέρα κόσμε", None, "web"),
        (None, generate_text(4, 20), "aa", "web"),
    ]
    rows += [
        (100 + seed, generate_text(100 + seed, 2000), "aa", None) for seed in range(40)
    ]
    lang_filtered_df, deduplicated_df, redacted_df, mixed_df, packed_df = run(
        spark, tmp_path, rows
    )

    def collect_edge_case_rows(stage_df, *columns):
        return collect_sorted_rows(
            stage_df.filter("doc_id is null or doc_id < 100"), "doc_id", *columns
        )

    assert collect_edge_case_rows(lang_filtered_df) == [
        (None,),
        (1,),
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert (
        collect_edge_case_rows(deduplicated_df) == [(None,), (1,), (3,), (4,)]
        and deduplicated_df.count() == 44
    )
    expected_rows = [
        (None, generate_text(4, 20)),
        (1, original_text),
        (3, f"{generate_text(2, 50)} [EMAIL]"),
        (4, long_text),
    ]
    assert collect_edge_case_rows(redacted_df, "text", "n_chars") == [
        (*row, len(row[1])) for row in expected_rows
    ]
    # The web source is upsampled 2x, leaving 1.5 * 110,371 - 2 * 30,371 words (52.4 documents) for the null source.
    assert collect_edge_case_rows(mixed_df, "text") == [
        row for row in expected_rows for _ in range(2)
    ] and mixed_df.count() - 8 in (52, 53)
    assert packed_df.filter("piece = 0").count() == mixed_df.count()
    ids = np.array(
        [*reference_token_ids(WORD_VOCABULARY, expected_rows[2][1]), 0], "<u4"
    )
    assert (
        collect_sorted_rows(packed_df.filter("doc_id = 3"), "length", "ids_crc32")
        == [(len(ids), zlib.crc32(ids.tobytes()))] * 2
    )


def test_packing_stage_output_preserves_all_tokens(spark, tmp_path):
    texts = [
        generate_text(seed, n_words) for seed, n_words in enumerate([3000, 200, 5])
    ]
    corpus_pipeline.pack_sequences(
        spark, documents(spark, enumerate(texts)), ""
    ).write.parquet(str(tmp_path / "out"))
    packed_df = spark.read.parquet(str(tmp_path / "out"))
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    token_ids_by_doc = [[] for _ in texts]
    for doc_id, _, sequence_id, offset, length in collect_sorted_rows(
        packed_df, "doc_id", "piece", "sequence_id", "offset", "length"
    ):
        token_ids_by_doc[doc_id] += sequences[sequence_id][
            offset : offset + length
        ].tolist()
    assert token_ids_by_doc == [
        [*reference_token_ids(WORD_VOCABULARY, text), 0] for text in texts
    ]


def test_empty_corpus_produces_empty_stage_outputs(spark, tmp_path):
    assert [stage_df.count() for stage_df in run(spark, tmp_path, [])] == [0] * 5
