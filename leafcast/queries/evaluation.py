"""Exact AUC and lift metrics for logged scores and individual features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leafcast.operators import metrics
from leafcast.operators.columns import number_columns, with_label
from leafcast.queries import shop
from leafcast.sources.warehouse import read_table

MODEL_DATASET_COLS = ("model_name", "dataset")

_LOGGED_SCORES_CTE = (
    "logged AS (FROM logged_scores WHERE score IS NOT NULL AND label IN (0, 1))"
)


def _rank_logged_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = metrics.score_counts(
        shop.logged_scores(spark, data_dir), MODEL_DATASET_COLS
    )
    return metrics.rank_scores(counts, MODEL_DATASET_COLS)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC AUC on its training and evaluation sets."""
    return metrics.roc_auc(_rank_logged_scores(spark, data_dir), MODEL_DATASET_COLS)


ROC_AUC_SQL = f"""
WITH {_LOGGED_SCORES_CTE},
ranked AS (
    SELECT *, (rank() OVER up + count(*) OVER up) / 2 AS mid_rank
    FROM logged WINDOW up AS (PARTITION BY model_name, dataset ORDER BY score))
SELECT model_name, dataset, sum(label)::BIGINT AS n_pos, sum(1 - label)::BIGINT AS n_neg,
       (sum(label * mid_rank) - n_pos * (n_pos + 1) / 2) / nullif(n_pos * n_neg, 0) AS auc
FROM ranked GROUP BY model_name, dataset"""


def lift_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full cumulative lift curve, with one point per distinct score."""
    return metrics.lift_curve(_rank_logged_scores(spark, data_dir), MODEL_DATASET_COLS)


LIFT_CURVE_SQL = f"""
WITH {_LOGGED_SCORES_CTE}
SELECT DISTINCT model_name, dataset, dense_rank() OVER down AS point, score,
       100 * count(*) OVER down / count(*) OVER whole AS x,
       sum(label) OVER down / count(*) OVER down / nullif(sum(label) OVER whole / count(*) OVER whole, 0) AS y
FROM logged
WINDOW whole AS (PARTITION BY model_name, dataset), down AS (PARTITION BY model_name, dataset ORDER BY score DESC)
UNION ALL
SELECT DISTINCT model_name, dataset, 0, NULL, 0, 0 FROM logged"""


def best_score_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the decision threshold that maximises class separation (TPR - FPR) for each model."""
    return metrics.find_best_cutoff(
        _rank_logged_scores(spark, data_dir), MODEL_DATASET_COLS
    )


BEST_SCORE_CUTOFFS_SQL = f"""
WITH {_LOGGED_SCORES_CTE},
cutoffs AS (
    SELECT model_name, dataset, score AS cutoff,
           sum(label) OVER down / sum(label) OVER whole
               - sum(1 - label) OVER down / sum(1 - label) OVER whole AS separation,
           avg(label) OVER down AS precision, sum(label) OVER down / sum(label) OVER whole AS recall
    FROM logged
    WINDOW whole AS (PARTITION BY model_name, dataset), down AS (PARTITION BY model_name, dataset ORDER BY score DESC)
    QUALIFY min(label) OVER whole < max(label) OVER whole)
FROM cutoffs QUALIFY row_number() OVER (PARTITION BY model_name, dataset ORDER BY separation DESC, cutoff DESC) = 1"""


def feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric column's univariate AUC to identify strong features and target leakage."""
    features = read_table(spark, data_dir, "training_rows")
    return metrics.single_feature_auc(with_label(features), number_columns(features))


FEATURE_AUC_SQL = f"""
WITH {shop.TRAINING_CELLS_CTE}
SELECT name AS column_name,
       (sum(target_event * mid_rank) - sum(target_event) * (sum(target_event) + 1) / 2)
           / nullif(sum(target_event) * sum(1 - target_event), 0) AS auc,
       greatest(auc, 1 - auc) AS strength
FROM (SELECT *, (rank() OVER up + count(*) OVER up) / 2 AS mid_rank
      FROM cells JOIN anchors USING (customer_id)
      WINDOW up AS (PARTITION BY name ORDER BY coalesce(value, 0)))
GROUP BY name"""
