"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the full output of the previous stage and is written to Parquet before the next one starts.
All stages except the last preserve their input columns, including any extra ones. Empty input produces empty
output, and texts are never truncated on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sector_uptake.llm.jobs import MIX, packed_tokens, read_table
from sector_uptake.llm.language import LanguageProfiles, filter_identified_languages
from sector_uptake.llm.mixing import apply_mix, plan_mix
from sector_uptake.llm.near_duplicates import drop_near_duplicates
from sector_uptake.llm.pii import redact
from sector_uptake.session import scratch_scope
from sector_uptake.sources.outputs import OutputDir, Outputs


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages labelled in ``lang``.

    Rows with a null ``lang`` are not used to train the language profiles but are filtered like any other row.
    Dropped rows are logged per language.
    """
    return filter_identified_languages(docs, LanguageProfiles.learn(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (texts sharing 80% of their five-word shingles), keeping the smallest id in each group.

    Exact duplicate rows collapse to one. Rows with no words or no id never match other rows and are kept.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and recompute ``n_chars``, preserving all rows and nulls."""
    masked_df = redact(docs)
    return (
        masked_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else masked_df
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including the null source, to its target share.

    Upsampled rows keep their ``doc_id``. Rows with no words are dropped, and rows with the same id and source
    are sampled together.
    """
    return apply_mix(docs, plan_mix(docs, **MIX))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, including repeats, returning each chunk's token ``ids`` and sequence position.

    A null text yields only the end token id.
    """
    return packed_tokens(docs)


PIPELINE_STAGES = [
    ("language_id", identify_language),
    ("near_dedup", deduplicate),
    ("pii", mask_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: OutputDir = None) -> DataFrame:
    """Run the pipeline on ``documents``, write each stage to ``<stage>.parquet`` and return the final output.

    If ``output_dir`` is omitted, outputs go to a new directory under ``spark.checkpoint.dir``. Each stage's
    scratch tables are released once its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    outputs = Outputs(spark, output_dir)
    for name, stage in PIPELINE_STAGES:
        with scratch_scope(spark):
            docs = outputs.write_table(name, stage(spark, docs, sf_dir))
    return docs
