"""Cross-fitting: out-of-fold predictions, so no row is scored by a model trained on its label."""

from __future__ import annotations

from functools import partial

from pyspark.ml import Estimator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sector_uptake.models.fitting import fit_to_tolerance
from sector_uptake.session import materialize, run_concurrently
from sector_uptake.sources.frames import union_all

HASHED_FEATURES = 2**14
NEUTRAL_PROBABILITY = 0.5


def cross_fit_probabilities(
    df: DataFrame, label_col: str, fold_key: str, estimator: Estimator, folds: int
) -> DataFrame:
    """Replace ``tokens`` with ``chance``, the out-of-fold probability that the boolean ``label_col`` is true.

    Rows are assigned to folds by a hash of ``fold_key``, and each fold is scored by a model fitted on the
    labelled rows of the other folds. If those rows don't contain both classes, the probability is 0.5.
    """
    with_folds = materialize(
        df.withColumn("_fold", F.pmod(F.xxhash64(fold_key), folds))
    )
    fold_label_pairs = with_folds.select("_fold", label_col).distinct().take(3 * folds)
    non_null_pairs = [
        (fold, label) for fold, label in fold_label_pairs if label is not None
    ]
    # If only some rows are labelled, materialize them once so that each fit avoids a full scan.
    rebalanced = with_folds.filter(F.col(label_col).isNotNull()).hint("rebalance")
    labelled = (
        with_folds
        if len(non_null_pairs) == len(fold_label_pairs)
        else materialize(rebalanced)
    )
    hasher = HashingTF(
        inputCol="tokens",
        outputCol="features",
        numFeatures=HASHED_FEATURES,
        binary=True,
    )
    examples = hasher.transform(labelled).select(
        "_fold", "features", F.col(label_col).cast("double").alias("label")
    )

    def score_fold(fold: int) -> DataFrame:
        held_out = with_folds.filter(F.col("_fold") == fold)
        if (
            len({label for other_fold, label in non_null_pairs if other_fold != fold})
            < 2
        ):
            return held_out.select(
                *passthrough_cols, F.lit(NEUTRAL_PROBABILITY).alias("chance")
            )
        model = fit_to_tolerance(
            estimator.copy(), examples.filter(F.col("_fold") != fold)
        )
        probability = vector_to_array(F.col("probability"))[1]
        return model.transform(hasher.transform(held_out)).select(
            *passthrough_cols, probability.alias("chance")
        )

    passthrough_cols = [name for name in df.columns if name != "tokens"]
    return union_all(
        run_concurrently(
            df.sparkSession, *[partial(score_fold, fold) for fold in range(folds)]
        )
    )
