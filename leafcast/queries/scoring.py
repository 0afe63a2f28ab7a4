"""Queries for scoring customers with stored decision trees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leafcast.models.schemes import churn_scheme, conversion_scheme
from leafcast.operators import metrics, scoring
from leafcast.operators.anchors import LABEL
from leafcast.operators.sampling import count_classes
from leafcast.plans.segmentation import run_annotation_job
from leafcast.queries import shop
from leafcast.runtime import checkpoint
from leafcast.sources import catalog


def build_routing_cte(feature_set: str) -> str:
    """Build the CTEs that route customers through the stored trees of a feature set.

    Requires the ``anchors`` and ``cells`` CTEs. Defines ``nodes`` (the flattened trees), ``visits``
    (every node on each customer's path) and ``scored`` (each customer's leaf).
    """
    return f"""unfolded AS (
    SELECT model_name, features, tree::JSON AS node, NULL::BIGINT AS parent_id, []::VARCHAR[] AS path
    FROM tree_models WHERE feature_set = '{feature_set}'
    UNION ALL
    SELECT model_name, features, child, (node ->> 'node_id')::BIGINT, list_append(path, child ->> 'rules')
    FROM (SELECT *, unnest(node -> '$.children[*]') AS child FROM unfolded)),
nodes AS (
    SELECT model_name, (node ->> 'node_id')::BIGINT AS node_id, parent_id, path,
           features[(node ->> 'attribute_id')::INT + 1] AS split_feature,
           (node ->> 'threshold')::DOUBLE AS threshold, node ->> 'rules' AS rule,
           (node ->> 'prediction')::DOUBLE AS prediction
    FROM unfolded),
visits AS (
    SELECT unnest((SELECT list(DISTINCT model_name) FROM nodes)) AS model_name, customer_id, 1::BIGINT AS node_id
    FROM anchors
    UNION ALL
    SELECT model_name, v.customer_id, 2 * node_id + (coalesce(value, 0) > threshold)::INT
    FROM visits v JOIN nodes USING (model_name, node_id)
    LEFT JOIN cells c ON c.customer_id = v.customer_id AND c.name = split_feature
    WHERE split_feature IS NOT NULL),
scored AS (
    FROM visits JOIN nodes USING (model_name, node_id) JOIN anchors USING (customer_id)
    WHERE split_feature IS NULL)"""


SCORED_ROWS_CTE = (
    f"RECURSIVE {shop.TRAINING_CELLS_CTE}, {build_routing_cte('training')}"
)
SCORED_CHURN_CTE = f"RECURSIVE {shop.CHURN_CELLS_CTE}, {build_routing_cte('churn')}"


def _score_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.score(
        shop.read_labelled_rows(spark, data_dir),
        shop.load_stored_trees(spark, data_dir, "training"),
    )


def assign_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's leaf and predicted class for every stored tree of the training feature set."""
    return _score_training_rows(spark, data_dir).select(
        "model_name", "customer_id", "node_id", "prediction"
    )


ASSIGN_LEAVES_SQL = f"WITH {SCORED_ROWS_CTE} SELECT model_name, customer_id, node_id, prediction FROM scored"


def annotate_trees_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate the stored trees with per-node class counts, write them out and return the written nodes."""
    output_path = shop.get_temp_output_path(spark)
    trees = shop.load_stored_trees(spark, data_dir, "training")
    run_annotation_job(shop.read_labelled_rows(spark, data_dir), trees, output_path)
    return scoring.node_table(spark, catalog.read_trees(spark, output_path))


ANNOTATE_TREES_JOB_SQL = f"""
WITH {SCORED_ROWS_CTE}
SELECT model_name, node_id, parent_id, len(path)::INT AS depth, split_feature IS NULL AS is_leaf,
       split_feature, threshold, rule, prediction,
       count(*) FILTER (target_event = 1) AS n_pos, count(*) FILTER (target_event = 0) AS n_neg
FROM nodes LEFT JOIN visits USING (model_name, node_id) LEFT JOIN anchors USING (customer_id)
GROUP BY ALL"""


def explain_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the human-readable rule path, size and conversion rate of each customer's segment."""
    trees = shop.load_stored_trees(spark, data_dir, "training")
    scored_df = scoring.with_segment_stats(
        scoring.score(shop.read_labelled_rows(spark, data_dir), trees)
    )
    return scoring.with_rule_paths(scored_df, trees).select(
        "model_name", "customer_id", "rule_path", "segment_size", "segment_rate"
    )


EXPLAIN_SEGMENTS_SQL = f"""
WITH {SCORED_ROWS_CTE}
SELECT model_name, customer_id, coalesce(array_to_string(path, ' AND '), '') AS rule_path,
       count(*) OVER leaf AS segment_size, avg(target_event) OVER leaf AS segment_rate
FROM scored WINDOW leaf AS (PARTITION BY model_name, node_id)"""


def sql_leaf_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class counts per leaf and plan using Spark SQL.

    The temporary views ``feature_rows`` and ``scored_rows`` remain registered afterwards.
    """
    shop.read_labelled_rows(spark, data_dir).createOrReplaceTempView("feature_rows")
    trees = shop.load_stored_trees(spark, data_dir, "training")
    scoring.score(spark.table("feature_rows"), trees).createOrReplaceTempView(
        "scored_rows"
    )
    return spark.sql(
        """SELECT model_name, node_id, plan, count_if(target_event = 1) AS n_pos,
                  count_if(target_event = 0) AS n_neg, count(*) AS n_total
           FROM scored_rows GROUP BY model_name, node_id, plan"""
    )


SQL_LEAF_STATS_SQL = f"""
WITH {SCORED_ROWS_CTE}
SELECT model_name, node_id, plan, sum(target_event)::BIGINT AS n_pos, sum(1 - target_event)::BIGINT AS n_neg,
       count(*) AS n_total
FROM scored JOIN training_rows USING (customer_id) GROUP BY ALL"""


def tree_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and error rate of each stored tree."""
    return metrics.confusion_matrix(
        _score_training_rows(spark, data_dir), ["model_name"]
    )


TREE_ERROR_RATE_SQL = f"""
WITH {SCORED_ROWS_CTE}
SELECT model_name, sum(prediction * target_event)::BIGINT AS true_pos,
       sum(prediction * (1 - target_event))::BIGINT AS false_pos,
       sum((1 - prediction) * target_event)::BIGINT AS false_neg,
       sum((1 - prediction) * (1 - target_event))::BIGINT AS true_neg,
       (false_pos + false_neg) / count(*) AS error_rate
FROM scored GROUP BY model_name"""


def tree_lift_and_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift curve and AUC of each stored tree, ranking its segments by conversion rate."""
    leaf_counts_df = count_classes(
        _score_training_rows(spark, data_dir), scoring.LEAF_KEY
    )
    ranked_df = metrics.rank_scores_in_small_groups(
        leaf_counts_df.selectExpr("*", "n_pos / (n_pos + n_neg) AS score"),
        ["model_name"],
    )
    lift_df = metrics.lift_curve(ranked_df, ["model_name"])
    return lift_df.join(
        metrics.roc_auc(ranked_df, ["model_name"]), "model_name"
    ).selectExpr("model_name", "int(point) AS point", "x", "y", "auc")


TREE_LIFT_AND_AUC_SQL = f"""
WITH {SCORED_ROWS_CTE},
levels AS (
    SELECT model_name, score, sum(target_event) AS pos, count(*) AS n
    FROM (SELECT *, sum(target_event) OVER leaf / count(*) OVER leaf AS score
          FROM scored WINDOW leaf AS (PARTITION BY model_name, node_id))
    GROUP BY ALL),
aucs AS (
    SELECT model_name, sum(a.pos * (b.n - b.pos) * (sign(a.score - b.score) + 1) / 2)
                       / nullif(sum(a.pos * (b.n - b.pos)), 0) AS auc
    FROM levels a JOIN levels b USING (model_name) GROUP BY ALL)
SELECT model_name, row_number() OVER down::INT AS point, 100 * sum(n) OVER down / sum(n) OVER model AS x,
       sum(pos) OVER down / sum(n) OVER down / nullif(sum(pos) OVER model / sum(n) OVER model, 0) AS y, auc
FROM levels JOIN aucs USING (model_name)
WINDOW model AS (PARTITION BY model_name), down AS (PARTITION BY model_name ORDER BY score DESC)
UNION ALL
SELECT model_name, 0, 0, 0, auc FROM aucs"""


def score_customers_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers directly from their events using the stored conversion trees."""
    events_df = shop.events(spark, data_dir)
    trees = shop.load_stored_trees(spark, data_dir, "conversion")
    scored_df = scoring.score_from_events(
        events_df,
        shop.compute_payment_anchors(events_df),
        conversion_scheme([shop.PAYMENT_EVENT_TYPE]),
        trees,
    )
    return scored_df.select("model_name", "customer_id", LABEL, "node_id", "prediction")


SCORE_CUSTOMERS_FROM_EVENTS_SQL = f"""
WITH RECURSIVE {shop.CONVERSION_CELLS_CTE}, {build_routing_cte("conversion")}
SELECT model_name, customer_id, target_event, node_id, prediction FROM scored"""


def top_churn_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each churn tree's top 100 active customers by segment churn rate, for a retention campaign."""
    events_df = shop.events(spark, data_dir)
    trees = shop.load_stored_trees(spark, data_dir, "churn")
    scored_df = checkpoint(
        scoring.score_from_events(
            events_df, shop.compute_delivery_anchors(events_df), churn_scheme(), trees
        )
    )
    return scoring.most_at_risk(scored_df, limit=100).selectExpr(
        "model_name",
        "rank",
        "customer_id",
        "anchor_ts",
        "node_id",
        "segment_rate AS churn_rate",
    )


TOP_CHURN_RISKS_SQL = f"""
WITH {SCORED_CHURN_CTE},
rates AS (SELECT model_name, node_id, sum(target_event) / count(*) AS churn_rate FROM scored GROUP BY ALL)
SELECT model_name,
       row_number() OVER (PARTITION BY model_name ORDER BY churn_rate DESC, anchor_ts, customer_id)::INT AS rank,
       customer_id, anchor_ts, node_id, churn_rate
FROM scored JOIN rates USING (model_name, node_id) WHERE target_event = 0 QUALIFY rank <= 100"""
