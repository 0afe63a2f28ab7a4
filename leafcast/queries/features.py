"""Label and feature queries for conversion and churn."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from leafcast.models.filters import event
from leafcast.models.schemes import CHURN_IGNORED_TYPES, churn_scheme, conversion_scheme
from leafcast.operators import anchors
from leafcast.operators.events import (
    explode_properties,
    get_latest_events,
    filter_valid_events,
)
from leafcast.operators.features import (
    feature_columns,
    feature_rows,
    events_up_to_anchor,
)
from leafcast.plans import incremental, snapshots
from leafcast.queries import shop
from leafcast.queries.shop import (
    AGE_SECONDS_TEMPLATE,
    CHURN_FEATURES_TEMPLATE,
    DAY_COUNT_TEMPLATE,
    TOTAL_COUNT_TEMPLATE,
    build_per_type_sql,
)
from leafcast.sources.warehouse import read_table

_DAY_AND_ALL_TIME_WINDOWS = (86400, None)

_SECONDS_BY_TYPE = """nullif(count(*) FILTER (age < 86400), 0) AS count_86400s,
    min(age) AS last_secs, max(age) AS first_secs"""


def _lowercase_column_names(df: DataFrame) -> DataFrame:
    return df.toDF(*map(str.lower, df.columns))


def conversion_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's conversion label (whether they paid) and the anchor timestamp for their features."""
    return shop.compute_payment_anchors(shop.events(spark, data_dir))


CONVERSION_LABELS_SQL = f"WITH {shop.CONVERSION_CTE} SELECT * FROM anchors"


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label customers as churned if their last campaign delivery was at least a week ago."""
    return shop.compute_delivery_anchors(shop.events(spark, data_dir))


CHURN_LABELS_SQL = f"WITH {shop.CHURN_CTE} SELECT * FROM anchors"


def conversion_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide conversion table of browsing frequency, recency and tenure per customer."""
    events = shop.events(spark, data_dir)
    scheme = conversion_scheme([shop.PAYMENT_EVENT_TYPE], _DAY_AND_ALL_TIME_WINDOWS)
    features = scheme.features_of(["session_start", "page_view", "search", "checkout"])
    return feature_columns(
        events, shop.compute_payment_anchors(events), scheme, features
    )


CONVERSION_FEATURES_SQL = f"""
WITH {shop.CONVERSION_CTE}
SELECT customer_id, target_event, anchor_ts,
       {build_per_type_sql(["session_start", "page_view", "search", "checkout"], DAY_COUNT_TEMPLATE, TOTAL_COUNT_TEMPLATE, AGE_SECONDS_TEMPLATE)}
FROM history GROUP BY ALL"""


def churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide churn table of three-day counts, recency and tenure as of the last campaign delivery."""
    events = shop.events(spark, data_dir)
    scheme = churn_scheme()
    features = scheme.features_of(
        ["session_start", "page_view", shop.PAYMENT_EVENT_TYPE, "auto_sync"]
    )
    return _lowercase_column_names(
        feature_columns(events, shop.compute_delivery_anchors(events), scheme, features)
    )


CHURN_FEATURES_SQL = f"""
WITH {shop.CHURN_CTE}
SELECT customer_id, target_event, anchor_ts,
       {build_per_type_sql(["session_start", "page_view", "payment", "auto_sync"], CHURN_FEATURES_TEMPLATE)}
FROM history GROUP BY ALL"""


def churn_features_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three-day counts, recency and tenure for each customer-initiated event type."""
    events = shop.events(spark, data_dir)
    return _lowercase_column_names(
        feature_rows(events, shop.compute_delivery_anchors(events), churn_scheme())
    )


CHURN_FEATURES_BY_TYPE_SQL = f"""
WITH {shop.CHURN_CTE}
SELECT a.customer_id, event_type, a.target_event, a.anchor_ts,
       nullif(count(*) FILTER (age < 3), 0) AS c3d, min(age) AS dlast, max(age) AS dfirst_days
FROM anchors a LEFT JOIN (FROM history WHERE event_type NOT IN ('campaign', 'Nightly')) USING (customer_id)
GROUP BY ALL"""


def churn_count_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per type in the 1, 3, 7 and 28 days before the last campaign delivery."""
    events = shop.events(spark, data_dir)
    look_back_days = (1, 3, 7, 28)
    scheme = churn_scheme(look_back_days=look_back_days, counts_only=True)
    counts = feature_rows(
        events,
        shop.compute_delivery_anchors(events),
        scheme,
        where=col("age") < max(look_back_days),
    )
    return counts.drop("anchor_ts")


CHURN_COUNT_FEATURES_SQL = f"""
WITH {shop.CHURN_CTE}
SELECT a.customer_id, event_type, a.target_event,
       nullif(count(*) FILTER (age < 1), 0) AS c1d, nullif(count(*) FILTER (age < 3), 0) AS c3d,
       nullif(count(*) FILTER (age < 7), 0) AS c7d, nullif(count(age), 0) AS c28d
FROM anchors a
LEFT JOIN (FROM history WHERE event_type NOT IN ('campaign', 'Nightly') AND age < 28) USING (customer_id)
GROUP BY ALL"""


def last_property_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract property features from the latest event per customer and type, as of the last campaign delivery."""
    events = shop.events(spark, data_dir)
    customer_initiated_events = events.filter(
        ~col("event_type").isin(*CHURN_IGNORED_TYPES)
    )
    latest_events = get_latest_events(
        events_up_to_anchor(
            customer_initiated_events, shop.compute_delivery_anchors(events)
        )
    )
    return explode_properties(latest_events).selectExpr(
        "customer_id",
        "event_type",
        "property",
        "concat_ws('_', 'lval', event_type, property) AS feature",
        "value",
    )


LAST_PROPERTY_VALUES_SQL = f"""
WITH {shop.CHURN_CTE},
latest AS (
    FROM history WHERE event_type NOT IN ('campaign', 'Nightly')
    QUALIFY row_number() OVER (PARTITION BY customer_id, event_type ORDER BY ts DESC, event_id DESC) = 1)
SELECT customer_id, event_type, entry.key AS property,
       'lval_' || event_type || '_' || entry.key AS feature, entry.value AS value
FROM (SELECT customer_id, event_type, unnest(map_entries(properties)) AS entry FROM latest)"""


def conversion_features_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion features at a fixed cutoff so that recency does not leak the label of non-converters."""
    events = shop.events(spark, data_dir)
    cutoff_anchors = anchors.conversion_anchors_as_of(
        events, event(shop.PAYMENT_EVENT_TYPE).matches(), datetime(2016, 1, 18)
    )
    return feature_rows(
        events,
        cutoff_anchors,
        conversion_scheme([shop.PAYMENT_EVENT_TYPE], _DAY_AND_ALL_TIME_WINDOWS),
    )


CONVERSION_FEATURES_AS_OF_SQL = f"""
WITH {shop.EVENTS_CTE},
anchors AS (
    SELECT customer_id, bool_or(event_type = 'payment')::INT AS target_event,
           coalesce(min(ts) FILTER (event_type = 'payment'), TIMESTAMP '2016-01-18') AS anchor_ts
    FROM usable WHERE ts <= '2016-01-18' GROUP BY ALL),
history AS (
    SELECT a.*, event_type, (epoch_us(anchor_ts) - epoch_us(ts)) // 1000000 AS age
    FROM anchors a LEFT JOIN (FROM usable WHERE event_type <> 'payment') e
    ON a.customer_id = e.customer_id AND ts <= anchor_ts)
SELECT customer_id, event_type, target_event, anchor_ts,
       nullif(count(*) FILTER (age < 86400), 0) AS count_86400s, nullif(count(age), 0) AS count_all,
       min(age) AS last_secs, max(age) AS first_secs
FROM history GROUP BY ALL"""


def large_purchase_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion features for purchases of 150 or more from ``events``, which has a different schema."""
    events = filter_valid_events(
        read_table(spark, data_dir, "events").withColumnRenamed(
            "user_id", "customer_id"
        )
    )
    scheme = conversion_scheme(look_back_secs=_DAY_AND_ALL_TIME_WINDOWS)
    purchase_anchors = anchors.conversion_anchors(
        events, expr("event_type = 'purchase' AND value >= 150 AND NOT isnan(value)")
    )
    return feature_columns(
        events,
        purchase_anchors,
        scheme,
        scheme.features_of(["click", "error", "signup", "view"]),
    )


LARGE_PURCHASE_FEATURES_SQL = f"""
WITH anchored AS (
    SELECT user_id AS customer_id, event_type, ts,
           min(ts) FILTER (event_type = 'purchase' AND value >= 150 AND NOT isnan(value)) OVER w AS bought_ts,
           coalesce(bought_ts, max(ts) OVER w) AS anchor_ts
    FROM events WHERE user_id IS NOT NULL AND event_type IS NOT NULL AND ts IS NOT NULL
    WINDOW w AS (PARTITION BY user_id))
SELECT customer_id, (bought_ts IS NOT NULL)::INT AS target_event, anchor_ts,
       {build_per_type_sql(["click", "error", "signup", "view"], DAY_COUNT_TEMPLATE, TOTAL_COUNT_TEMPLATE, AGE_SECONDS_TEMPLATE)}
FROM (SELECT *, (epoch_us(anchor_ts) - epoch_us(ts)) // 1000000 AS age FROM anchored WHERE ts <= anchor_ts)
GROUP BY ALL"""


def multi_target_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute conversion features for three target events in one run, each with its own label and anchor."""
    events = shop.events(spark, data_dir)
    target_anchors = anchors.multi_target_anchors(
        events, [shop.PAYMENT_EVENT_TYPE, "checkout", "trial_start"]
    )
    return feature_rows(
        events,
        target_anchors,
        conversion_scheme(),
        where=expr("event_type != target_type"),
    )


MULTI_TARGET_FEATURES_SQL = f"""
WITH {shop.EVENTS_CTE},
aimed AS (
    SELECT customer_id, event_type, ts, unnest(['payment', 'checkout', 'trial_start']) AS target_type FROM usable),
anchors AS (
    SELECT target_type, customer_id, bool_or(event_type = target_type)::INT AS target_event,
           coalesce(min(ts) FILTER (event_type = target_type), max(ts)) AS anchor_ts
    FROM aimed GROUP BY ALL),
history AS (
    SELECT a.*, event_type, (epoch_us(anchor_ts) - epoch_us(ts)) // 1000000 AS age
    FROM anchors a LEFT JOIN (FROM aimed WHERE event_type <> target_type) e
    ON a.target_type = e.target_type AND a.customer_id = e.customer_id AND ts <= anchor_ts)
SELECT target_type, customer_id, event_type, target_event, anchor_ts, {_SECONDS_BY_TYPE}
FROM history GROUP BY ALL"""


def refresh_conversion_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load events incrementally by arrival month and return the stored conversion feature table."""
    view = incremental.create_conversion_feature_view(
        spark, shop.get_temp_output_path(spark), shop.PAYMENT_EVENT_TYPE
    )
    incremental.load_by_month(view, shop.events(spark, data_dir))
    return view.table.read()


REFRESH_CONVERSION_FEATURES_SQL = f"""
WITH {shop.CONVERSION_CTE}
SELECT a.customer_id, event_type, a.target_event, a.anchor_ts, {_SECONDS_BY_TYPE}
FROM anchors a LEFT JOIN (FROM history WHERE event_type <> 'payment') USING (customer_id)
GROUP BY ALL"""


def weekly_churn_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill point-in-time snapshots of churn labels and page-view features for each past Monday."""
    snapshot_table = snapshots.get_snapshot_table(
        spark, shop.get_temp_output_path(spark)
    )
    snapshot_dates = snapshots.get_weekly_dates(date(2015, 11, 9), shop.NOW.date())
    snapshots.write_snapshots(
        shop.events(spark, data_dir), snapshot_dates, ["page_view"], snapshot_table
    )
    return _lowercase_column_names(snapshot_table.read())


WEEKLY_CHURN_SNAPSHOTS_SQL = f"""
WITH {shop.EVENTS_CTE},
seen AS (
    SELECT monday, customer_id, event_type, ts, properties['status'] AS status
    FROM generate_series(TIMESTAMP '2015-11-09', TIMESTAMP '2016-02-01', INTERVAL 7 DAY) AS weeks(monday)
    JOIN usable ON arrived_at <= monday),
anchors AS (
    SELECT monday, customer_id, max(ts) AS anchor_ts FROM seen
    WHERE event_type = 'campaign' AND status = 'delivered' GROUP BY ALL),
history AS (
    SELECT *, (epoch_us(anchor_ts) - epoch_us(ts)) / 86400e6 AS age
    FROM seen JOIN anchors USING (monday, customer_id) WHERE ts <= anchor_ts)
SELECT monday::DATE AS as_of, customer_id, (anchor_ts <= monday - INTERVAL 7 DAY)::INT AS target_event,
       anchor_ts, {build_per_type_sql(["page_view"], CHURN_FEATURES_TEMPLATE)}
FROM history GROUP BY ALL"""
