import pytest
from pyspark.sql import functions as F

from sector_uptake.llm.jobs import BYTE_VOCABULARY
from sector_uptake.llm.token_counts import TokenRollup, count_tokens
from sector_uptake.sources.frames import create_local_df
from tests.llm.corpus import (
    documents,
    reference_token_ids,
    sort_nulls_first,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)

TOKEN_COUNTS_SCHEMA = "source string, lang string, tokenizer string, n_tokens long"


def create_token_counts_df(spark, *rows):
    return create_local_df(spark, rows, TOKEN_COUNTS_SCHEMA)


def test_counts_match_reference_tokenizer_on_edge_case_rows(spark, byte_tokenizer):
    rows = [
        (1, "Two words"),
        (1, "Two words"),
        (2, None),
        (3, ""),
        (None, " x "),
        (4, generate_text(0, 200_000)),
    ]
    result_df = count_tokens(
        with_conflicting_columns(documents(spark, rows)), byte_tokenizer
    )
    expected = [
        (doc_id, len(reference_token_ids(BYTE_VOCABULARY, text)))
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(result_df, "doc_id", "n_tokens") == sort_nulls_first(
        expected
    )
    assert result_df.first().tokenizer.startswith("byte_bpe_50k@")


def test_rollup_applies_inserts_deletes_and_updates(spark, tmp_path):
    rollup = TokenRollup(spark, tmp_path)
    initial_rows = [
        ("web", "en", "v1", 10),
        ("web", "en", "v1", 10),
        ("web", "de", "v1", 7),
        (None, None, "v1", None),
    ]
    rollup.commit(
        "monday",
        inserted=with_conflicting_columns(create_token_counts_df(spark, *initial_rows)),
    )
    rollup.commit(
        "tuesday/am_1",
        inserted=create_token_counts_df(spark, ("web", "en", "v2", 8)),
        deleted=create_token_counts_df(spark, ("web", "de", "v1", 7)),
        revised=create_token_counts_df(spark, ("web", "en", "v1", 13)).withColumn(
            "previous_tokens", F.lit(10)
        ),
    )
    assert collect_sorted_rows(rollup.totals()) == [
        (None, None, "v1", 1, 0),
        ("web", "en", "v1", 2, 23),
        ("web", "en", "v2", 1, 8),
    ]


def test_batch_commit_is_atomic_and_idempotent(spark, tmp_path):
    counts_df = create_token_counts_df(spark, ("web", "en", "v1", 5))
    with pytest.raises(Exception, match="lost"):
        TokenRollup(spark, tmp_path).commit(
            "a b", counts_df.withColumn("n_tokens", F.raise_error("lost").cast("long"))
        )
    assert collect_sorted_rows(TokenRollup(spark, tmp_path).totals()) == []
    assert TokenRollup(spark, tmp_path).commit("a b", counts_df)
    assert not TokenRollup(spark, tmp_path).commit("a b", counts_df)
    assert collect_sorted_rows(TokenRollup(spark, tmp_path).totals()) == [
        ("web", "en", "v1", 1, 5)
    ]


def test_rollup_handles_empty_and_out_of_order_batches(spark, tmp_path, byte_tokenizer):
    rollup = TokenRollup(spark, tmp_path)
    counts_df = create_token_counts_df(spark, ("web", "en", "v1", 5))
    assert rollup.commit("nothing") and rollup.commit(
        "no rows", count_tokens(documents(spark, []), byte_tokenizer)
    )
    rollup.commit("delete", deleted=counts_df)
    assert collect_sorted_rows(rollup.totals()) == [("web", "en", "v1", -1, -5)]
    rollup.commit("insert", inserted=counts_df)
    assert collect_sorted_rows(rollup.totals()) == []
