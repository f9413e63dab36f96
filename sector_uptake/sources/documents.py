"""Read and write the dashboard's time series documents: one nested JSON object per agent."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from sector_uptake.session import materialize
from sector_uptake.sources import files
from sector_uptake.sources.frames import create_local_df, collect_settings_rows
from sector_uptake.sources.outputs import Outputs

logger = logging.getLogger(__name__)

FOLDER = "web"
FILE_SUFFIX = "_cumulative.json"
DOCUMENT_SCHEMA = (
    "months array<string>, "
    "industries array<struct<code: string, name: string, color: string, "
    "values: array<bigint>, monthly: array<bigint>>>, "
    "total_repos bigint"
)


def write_documents(outputs: Outputs, documents_df: DataFrame) -> str:
    """Write each agent's document to ``web/<agent>_cumulative.json`` and return the ``web`` folder."""
    return outputs.write_agent_files(
        FOLDER, _build_json_writer(documents_df), "{agent}" + FILE_SUFFIX
    )


def update_documents(outputs: Outputs, documents_df: DataFrame) -> str:
    """Like ``write_documents``, but replace each file atomically so that a live dashboard can keep reading."""
    return outputs.update_agent_files(
        FOLDER, _build_json_writer(documents_df), "{agent}" + FILE_SUFFIX
    )


def _build_json_writer(documents_df: DataFrame) -> DataFrameWriter:
    return documents_df.select(
        "agent", "months", "industries", "total_repos"
    ).write.format("json")


def read_documents(
    spark: SparkSession,
    folder: str,
    expected_agents: Sequence[str] = (),
    check_sums: bool = False,
) -> DataFrame:
    """The sound documents in a folder of ``<agent>_cumulative.json`` files, indented or not.

    A document that is missing, unreadable or has series out of step with its months is reported
    and left out: pairing values with months by position would give wrong figures without an error.
    With ``check_sums``, so is one whose figures contradict each other.
    """
    error = (
        F.coalesce(_get_structure_error(), _get_consistency_error())
        if check_sums
        else _get_structure_error()
    )
    documents_df = materialize(_scan(spark, str(folder)).withColumn("problem", error))
    validation_results = collect_settings_rows(
        documents_df.select("agent", "problem"), "series documents"
    )
    for agent in sorted(
        set(expected_agents) - {row.agent for row in validation_results}
    ):
        logger.warning("The series document of %s is missing", agent)
    for agent, error in validation_results:
        if error:
            logger.warning("The series document of %s is rejected: %s", agent, error)
    return documents_df.filter("problem is null").select(
        "agent", "months", "industries", "total_repos"
    )


def _scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read all documents in a single scan, deriving ``agent`` from each file name."""
    if not files.exists(spark, folder):
        return create_local_df(spark, [], f"{DOCUMENT_SCHEMA}, agent string")
    reader = spark.read.schema(DOCUMENT_SCHEMA).options(
        multiLine=True, pathGlobFilter=f"*{FILE_SUFFIX}"
    )
    # Decode twice: Spark URI-encodes the file name, in which the agent name is already percent-encoded.
    file_name = _url_decode(_url_decode(F.col("_metadata.file_name")))
    agent = F.left(file_name, F.length(file_name) - len(FILE_SUFFIX))
    return reader.json(files.literal_glob(folder)).select(
        "months", "industries", "total_repos", agent.alias("agent")
    )


def _url_decode(text: Column) -> Column:
    """Percent-decode a string column, preserving ``+``. Malformed values are returned unchanged."""
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)


def _get_structure_error() -> Column:
    def has_length_mismatch(industry: Column) -> Column:
        num_months = F.array_size("months")
        monthly_length = F.coalesce(F.array_size(industry["monthly"]), num_months)
        return ~F.array_size(industry["values"]).eqNullSafe(num_months) | (
            monthly_length != num_months
        )

    is_malformed = F.expr("months is null or industries is null or total_repos is null")
    return F.when(is_malformed, "it is unreadable").when(
        F.exists("industries", has_length_mismatch),
        "its series and months differ in length",
    )


def _get_consistency_error() -> Column:
    checks = {
        "its monthly counts and months differ in length": "forall(industries, i -> size(i.monthly) = size(months))",
        "its values aren't the running sums of its monthly counts": """
            forall(industries, i -> i.values = transform(i.monthly, (n, at) -> n + nvl(get(i.values, at - 1), 0))
                                    and forall(i.monthly, n -> n >= 0))""",
        "its total isn't the sum of its industries": (
            "total_repos = aggregate(flatten(industries.monthly), 0L, (total, n) -> total + n)"
        ),
        "a month or code is malformed or comes twice": """
            forall(months, month -> month rlike '^[0-9]{4}-(0[1-9]|1[0-2])$') and months = array_distinct(months)
            and industries.code = array_distinct(array_compact(industries.code))""",
    }
    return F.coalesce(
        *[
            F.when(~F.expr(condition).eqNullSafe(True), message)
            for message, condition in checks.items()
        ]
    )
