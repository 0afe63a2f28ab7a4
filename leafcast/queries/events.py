"""Reports on raw lines and typed events."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from leafcast.functions import times
from leafcast.models.filters import DateRange, event
from leafcast.operators import events as ops
from leafcast.operators.features import events_up_to_anchor
from leafcast.queries import shop
from leafcast.runtime import ensure_min_parallelism
from leafcast.sources import event_lines
from leafcast.sources.warehouse import read_table

_EVENT_COLS = ("customer_id", "event_id", "event_type", "ts")

LINES_CTE = r"""documents AS (
    SELECT *, CASE WHEN json_valid(line) THEN line::JSON END AS doc FROM event_lines),
lines AS (
    SELECT *, doc ->> '$.data.customer_id' AS customer_id, doc ->> '$.data.type' AS event_type,
           try_cast(doc ->> '$.data.timestamp' AS DOUBLE) AS epoch_secs,
           CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN (doc ->> '$.type') IS DISTINCT FROM 'add_event' THEN 'other_type'
                WHEN json_type(doc, '$.data') IS DISTINCT FROM 'OBJECT' THEN 'no_data'
                WHEN regexp_full_match((doc -> '$.data.customer_id')::VARCHAR, '".+"|-?[1-9]\d*')
                     IS NOT TRUE THEN 'no_customer'
                WHEN json_type(doc, '$.data.type') IS DISTINCT FROM 'VARCHAR' THEN 'no_event_type'
                WHEN (json_type(doc, '$.data.timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
                     IS NOT TRUE THEN 'no_timestamp'
                ELSE 'valid' END AS outcome
    FROM documents),
valid AS (SELECT * FROM lines WHERE outcome = 'valid')"""


def _read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_parallelism(read_table(spark, data_dir, "event_lines"))


def valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw lines and keep the events that have a customer ID, event type and timestamp."""
    parsed_events = event_lines.parse_valid_lines(_read_raw_lines(spark, data_dir))
    return parsed_events.select(
        "instance", "company", "customer_id", "event_type", "epoch_secs"
    )


VALID_EVENTS_SQL = f"WITH {LINES_CTE} SELECT instance, company, customer_id, event_type, epoch_secs FROM valid"


def event_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw lines by directory and validation outcome, and valid lines stored under the wrong event type."""
    return event_lines.audit_lines(_read_raw_lines(spark, data_dir))


EVENT_LINE_AUDIT_SQL = f"""
WITH {LINES_CTE}
SELECT instance, company, type_dir, outcome, count(*) AS n_lines,
       count(*) FILTER (outcome = 'valid' AND event_type <> url_decode(type_dir)) AS n_misfiled
FROM lines GROUP BY ALL"""


def match_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return campaign deliveries, mobile sessions, one SKU's cart events and all payments within a date range."""
    filters = [
        event("campaign", status="delivered"),
        event("session_start", device=["phone", "tablet"]),
        event(shop.CART_EVENT_TYPE, sku="sku-00000", quantity="1"),
        event(shop.PAYMENT_EVENT_TYPE),
    ]
    date_range = DateRange(datetime(2015, 12, 1), datetime(2016, 1, 25))
    matched_events = shop.events(spark, data_dir).filter(
        ops.matches_any(filters, date_range)
    )
    return matched_events.select("event_id", "customer_id", "event_type", "ts")


MATCH_EVENTS_SQL = f"""
WITH {shop.EVENTS_CTE}
SELECT event_id, customer_id, event_type, ts FROM usable
WHERE ts >= '2015-12-01' AND ts < '2016-01-25' AND CASE event_type
    WHEN 'campaign' THEN properties['status'] = 'delivered'
    WHEN 'session_start' THEN properties['device'] IN ('phone', 'tablet')
    WHEN 'add to cart' THEN properties['sku'] = 'sku-00000' AND properties['quantity'] = '1'
    WHEN 'payment' THEN true END"""


def customer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and distinct customers per event type and overall, to size a prediction before running it."""
    return ops.count_customers(shop.events(spark, data_dir))


CUSTOMER_COUNTS_SQL = f"""
WITH {shop.EVENTS_CTE}
SELECT event_type, count(*) AS n_events, count(DISTINCT customer_id) AS n_customers
FROM usable GROUP BY ROLLUP (event_type)"""


def customer_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's events in ascending and descending time order."""
    # Break ties by file path and row index so that even large groups of exact duplicates can be partitioned.
    tiebreaker = xxhash64("_metadata.file_path", "_metadata.row_index").alias("place")
    events = shop.events(spark, data_dir).select(*_EVENT_COLS, tiebreaker)
    numbered_events = ops.number_events(events, order=("ts", "event_id", "place"))
    return numbered_events.select(
        "customer_id", "seq", "seq_desc", "event_id", "event_type", "ts"
    )


CUSTOMER_TIMELINE_SQL = f"""
WITH {shop.EVENTS_CTE}
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY ts, event_id) AS seq,
       count(*) OVER (PARTITION BY customer_id) + 1 - seq AS seq_desc, event_id, event_type, ts
FROM usable"""


def history_until_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each customer's history at their first payment so that later events cannot leak into features."""
    events = shop.events(spark, data_dir)
    age = times.whole_seconds_between("ts", "anchor_ts", events.schema["ts"].dataType)
    return events_up_to_anchor(events, shop.compute_payment_anchors(events)).select(
        *_EVENT_COLS, "anchor_ts", age.alias("age_secs")
    )


HISTORY_UNTIL_CONVERSION_SQL = f"""
WITH {shop.CONVERSION_CTE}
SELECT customer_id, event_id, event_type, ts, anchor_ts, age AS age_secs FROM history"""


def history_until_last_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each customer's history at their last campaign delivery, excluding customers without one."""
    events = shop.events(spark, data_dir)
    age = times.days_between("ts", "anchor_ts", events.schema["ts"].dataType)
    return events_up_to_anchor(events, shop.compute_delivery_anchors(events)).select(
        *_EVENT_COLS, "anchor_ts", age.alias("age_days")
    )


HISTORY_UNTIL_LAST_ACTIVITY_SQL = f"""
WITH {shop.CHURN_CTE}
SELECT customer_id, event_id, event_type, ts, anchor_ts, age AS age_days FROM history"""


def event_property_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the free-form properties of each event type, including how many values are numeric."""
    return ops.profile_properties(shop.events(spark, data_dir))


IS_NUMBER = r"regexp_full_match(value, '(?i)[\s\v]*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)[\s\v]*')"

EVENT_PROPERTY_PROFILE_SQL = f"""
WITH {shop.EVENTS_CTE},
entries AS (
    SELECT event_type, unnest(map_keys(properties)) AS property, unnest(map_values(properties)) AS value
    FROM usable)
SELECT event_type, property, count(*) AS n_events, count(value) AS n_filled,
       count(DISTINCT value) AS n_distinct, count(*) FILTER ({IS_NUMBER}) AS n_numeric
FROM entries GROUP BY ALL"""
