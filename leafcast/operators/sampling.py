"""Class counts, class-capped sampling and deterministic splits for labelled data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit, try_divide, when

from leafcast.functions.draws import uniform_draw
from leafcast.models.tree import ClassCounts
from leafcast.operators.anchors import LABEL

# Cap on the expected number of rows per class in a training sample.
CLASS_CAP = 10_000

TRAINING, EVALUATION = "training", "evaluation"


def count_classes(
    labelled_df: DataFrame, group_cols: Sequence[str | Column] = ()
) -> DataFrame:
    """Count the positive (``n_pos``) and negative (``n_neg``) rows per group."""
    return labelled_df.groupBy(*group_cols).agg(
        expr(f"count_if({LABEL} = 1) AS n_pos"), expr(f"count_if({LABEL} = 0) AS n_neg")
    )


def class_count_sums() -> list[Column]:
    """Return aggregate expressions that sum the output of ``count_classes``."""
    return [F.sum(name).alias(name) for name in ("n_pos", "n_neg")]


def class_sizes(labelled_df: DataFrame) -> ClassCounts:
    return ClassCounts(*count_classes(labelled_df).first())


def capped_fraction(class_size: Column, cap: Column | int) -> Column:
    """Return the sampling fraction, at most 1, that downsamples a class to an expected ``cap`` rows."""
    return least(lit(1.0), try_divide(lit(cap), class_size))


def sampling_fraction(
    class_counts: ClassCounts, cap: Column | int = CLASS_CAP
) -> Column:
    """Return each row's sampling probability, which depends only on its label."""
    return capped_fraction(
        when(col(LABEL) == 1, class_counts.pos).otherwise(class_counts.neg), cap
    )


def is_sampled(key: str, fraction: Column, seed: int = 0) -> Column:
    """Return whether a row is in the sample. For a given seed, smaller samples are subsets of larger ones."""
    return uniform_draw(key, "sample", seed) < fraction


def assign_dataset_split(
    key: str, seed: int = 0, training_fraction: float = 0.5
) -> Column:
    """Assign each row to ``training`` or ``evaluation``, independently of sampling."""
    return when(
        uniform_draw(key, "split", seed) < training_fraction, TRAINING
    ).otherwise(EVALUATION)


def assign_fold(key: str, n_folds: int, seed: int = 0) -> Column:
    """Assign each row to a cross-validation fold from 1 to ``n_folds``."""
    return (uniform_draw(key, "fold", seed) * n_folds).cast("int") + 1
