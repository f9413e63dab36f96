"""Jobs that run the operators with production settings on the tables in an input directory.

``documents`` has ``doc_id``, ``text``, ``lang`` and ``source``; ``labels`` has ``doc_id``, ``toxic`` and ``quality``;
``embeddings`` has ``vec_id`` and ``embedding``; ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``.
Results contain checksums in place of large outputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sector_uptake.llm.conversations import repair_conversations
from sector_uptake.llm.embedding_duplicates import group_embeddings
from sector_uptake.llm.identities import IDENTITY_TERMS
from sector_uptake.llm.language import LanguageProfiles
from sector_uptake.llm.mixing import plan_mix
from sector_uptake.llm.near_duplicates import group_near_duplicates
from sector_uptake.llm.packing import tokenize_into_pieces, pack_pieces
from sector_uptake.llm.phrases import rank_collocations, find_frequent_phrases
from sector_uptake.llm.pii import find_pii_spans
from sector_uptake.llm.pii_parsers import BASE_KINDS
from sector_uptake.llm.quality import QualityModel
from sector_uptake.llm.token_counts import TokenRollup, count_tokens
from sector_uptake.llm.token_files import read_token_files, write_token_files
from sector_uptake.llm.tokenizing import SharedTokenizer, resolve_tokenizer_path
from sector_uptake.llm.top_k import quantize, top_k_inner_products
from sector_uptake.llm.toxicity import ToxicityModel
from sector_uptake.sources import files
from sector_uptake.sources.outputs import OutputDir, Outputs

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048
MIX = {"weights": (5, 2, 1), "budget": 1.5, "max_copies": 2}
TOXIC_FROM = 0.7
GOOD_FROM = 0.7


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(files.literal_glob(files.join(folder, f"{name}.parquet")))


def is_held_out(folds: int = 3, fold: int = 1) -> Column:
    """Return whether a document is in the fold held out from training. Folds are assigned by hashing ``doc_id``."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def token_totals(
    spark: SparkSession,
    input_dir: str,
    output_dir: OutputDir = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Incrementally update the token totals in ``output_dir`` from new files. Each file is counted exactly once."""
    tokenizer = SharedTokenizer(
        spark, resolve_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir)
    )
    rollup = TokenRollup(spark, Outputs(spark, output_dir).folder)
    rollup.add_new_files(files.join(input_dir, "documents.parquet"), tokenizer)
    return rollup.totals()


def personal_data_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's email, IP, card and phone counts, a checksum of those spans, and all its PII spans."""
    pii_df = read_table(spark, input_dir, "documents").select(
        "doc_id", find_pii_spans("text").alias("found")
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return pii_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans("found").alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find every 50th embedding's five nearest neighbours by inner product, with vectors quantized to 1/256."""
    vectors = read_table(spark, input_dir, "embeddings").select(
        "vec_id", quantize("embedding", 256).alias("vector")
    )
    return top_k_inner_products(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def embedding_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group embeddings connected by a cosine similarity of at least 0.9, and mark one per group to keep."""
    return group_embeddings(read_table(spark, input_dir, "embeddings"), threshold=0.9)


def toxicity_scores(
    spark: SparkSession,
    input_dir: str,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> DataFrame:
    """Score every document's toxicity with a model trained without the held-out labels."""
    docs = read_table(spark, input_dir, "documents")
    labels = read_table(spark, input_dir, "labels")
    model = ToxicityModel.learn(
        docs, labels.filter(~is_held_out()), identity_terms=identity_terms
    )
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document's quality with a network trained on three of four folds."""
    docs = read_table(spark, input_dir, "documents")
    held_out = is_held_out(folds=4, fold=2)
    model = QualityModel.learn(
        docs, read_table(spark, input_dir, "labels").filter(~held_out)
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def top_collocations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each language's top 2,000 bigram and trigram collocations that occur at least ten times."""
    phrases = find_frequent_phrases(
        read_table(spark, input_dir, "documents"), min_count=10, max_words=3
    )
    return rank_collocations(phrases, top=2000, absorbed_pct=50)


def repaired_conversations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each conversation's messages after a minimum-cost structural repair, with error counts and edits."""
    return repair_conversations(read_table(spark, input_dir, "conversations"))


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group documents that share at least 80% of their four-word shingles, and mark one per group to keep."""
    return group_near_duplicates(
        read_table(spark, input_dir, "documents"), width=4, threshold=0.8
    )


def language_predictions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Identify every document's language with profiles trained without the held-out documents."""
    docs = read_table(spark, input_dir, "documents")
    best_match = LanguageProfiles.learn(docs.filter(~is_held_out())).identify("text")
    predictions = docs.select(
        "doc_id", is_held_out().alias("held_out"), best_match.alias("nearest")
    )
    return predictions.select(
        "doc_id", "held_out", F.col("nearest.lang").alias("lang_pred"), "nearest.score"
    )


def token_file_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: OutputDir = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the tokenized corpus as Arrow files in ``tokens/``, and read back each document's position and checksum."""
    tokenizer = SharedTokenizer(
        spark, resolve_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir)
    )
    tokens_dir = Outputs(spark, output_dir).path("tokens")
    write_token_files(
        read_table(spark, input_dir, "documents"),
        tokenizer,
        tokens_dir,
        SEQUENCE_LENGTH,
    )
    return _with_checksum(read_token_files(spark, tokens_dir))


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Plan a data mix 1.5 times the size of the corpus, and return the number of words sampled per document."""
    plan = plan_mix(read_table(spark, input_dir, "documents"), **MIX)
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def sequence_packing(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the corpus into sequences of 2048 tokens, and return each piece's position and checksum."""
    return packing_layout(read_table(spark, input_dir, "documents"), tokenizer_dir)


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Compute the ``sequence_packing`` result for any DataFrame of documents."""
    tokenizer = SharedTokenizer(
        docs.sparkSession, resolve_tokenizer_path(WORD_VOCABULARY, tokenizer_dir)
    )
    return pack_pieces(
        _with_checksum(tokenize_into_pieces(docs, tokenizer, SEQUENCE_LENGTH)),
        SEQUENCE_LENGTH,
    )


def packed_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each piece's position, checksum and token ``ids``, ready for ``assemble_sequences``."""
    tokenizer = SharedTokenizer(
        docs.sparkSession, resolve_tokenizer_path(WORD_VOCABULARY, tokenizer_dir)
    )
    return pack_pieces(
        tokenize_into_pieces(docs, tokenizer, SEQUENCE_LENGTH), SEQUENCE_LENGTH
    ).withColumn("ids_crc32", F.crc32("ids"))


def _with_checksum(rows: DataFrame) -> DataFrame:
    return rows.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
