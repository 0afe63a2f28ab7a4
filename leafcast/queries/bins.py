"""Export, profiling, histogram and binning queries for a feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leafcast.models.schemes import conversion_scheme
from leafcast.operators import binning, columns
from leafcast.operators.columns import number_columns, string_columns, with_label
from leafcast.operators.features import feature_values
from leafcast.operators.sampling import class_sizes
from leafcast.plans.binning_job import bin_features, fit_all_rules
from leafcast.queries import shop
from leafcast.queries.events import IS_NUMBER
from leafcast.runtime import checkpoint
from leafcast.sources import records
from leafcast.sources.warehouse import read_table

# CTEs that fit and apply bins. The enclosing query must define ``cells``, ``texts`` and ``population`` (n).
RANGE_FIT_CTE = """ladder AS (
    SELECT name, value, sum(count(*)) OVER (PARTITION BY name ORDER BY value) AS cum
    FROM cells WHERE value IS NOT NULL GROUP BY name, value),
cuts AS (
    SELECT DISTINCT name, 0 AS number, NULL::DOUBLE AS cut, 0::HUGEINT AS cum FROM cells
    UNION ALL
    SELECT name, number + 1, min(value), min(ladder.cum)
    FROM cuts JOIN ladder USING (name)
    WHERE 5 * (ladder.cum - cuts.cum) >= (FROM population) GROUP BY name, number),
null_bins AS (
    SELECT name, (FROM population) - count(value) AS n_null,
           CASE WHEN 5 * ((FROM population) - count(value)) >= (FROM population) THEN -1 ELSE 1 END AS bin
    FROM cells GROUP BY name),
ranges AS (
    SELECT name, number + 1 AS bin, cut AS lo, lead(cut) OVER (PARTITION BY name ORDER BY number) AS hi
    FROM cuts),
binned_cells AS (
    SELECT c.*, r.bin FROM cells c JOIN ranges r USING (name)
    WHERE value > coalesce(lo, '-inf') AND value <= coalesce(hi, 'inf')
    UNION ALL
    SELECT c.*, n.bin FROM cells c JOIN null_bins n USING (name) WHERE value IS NULL)"""

CATEGORY_FIT_CTE = """ranked AS (
    SELECT name, value, count(*) AS n_rows,
           row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, value NULLS LAST)::INT AS rank
    FROM texts GROUP BY name, value),
judged AS (SELECT *, rank <= 10 AND 20 * n_rows >= (FROM population) AS own FROM ranked),
rest AS (
    SELECT name, sum(IF(own, 0, n_rows))::BIGINT AS n_rest,
           IF(20 * n_rest > (FROM population), 0, count(*) FILTER (own))::INT AS rest_bin
    FROM judged GROUP BY name),
binned_texts AS (
    SELECT t.*, IF(own, rank, rest_bin) AS bin
    FROM texts t JOIN rest USING (name)
    JOIN judged j ON j.name = t.name AND j.value IS NOT DISTINCT FROM t.value)"""

_TABLE_CTE = f"{shop.TRAINING_CELLS_CTE}, population AS (SELECT count(*) AS n FROM training_rows)"

_SAVED_BINS_CTE = f"""{shop.TRAINING_CELLS_CTE},
binned AS (
    SELECT customer_id, name, coalesce(
        min(bin) FILTER (kind = 'category' AND category IS NOT DISTINCT FROM value),
        min(bin) FILTER (kind = 'others'), -1) AS bin
    FROM texts LEFT JOIN saved_bin_rules ON column_name = name GROUP BY customer_id, name
    UNION ALL
    SELECT customer_id, name, coalesce(
        min(bin) FILTER (kind = 'range' AND value > coalesce(lo, '-inf') AND value <= coalesce(hi, 'inf')),
        min(bin) FILTER (kind = 'null'), -1) AS bin
    FROM cells LEFT JOIN saved_bin_rules ON column_name = name GROUP BY customer_id, name)"""

_STRING_COLUMN_NAMES = "'plan', 'country', 'channel', 'device', 'zip'"
_NUMERIC_COLUMN_NAMES = """'count_session_3d', 'count_view_3d', 'count_view_28d', 'count_cart_3d', 'count_search_7d',
    'count_ticket_28d', 'count_purchase_3d', 'first_mail_secs', 'last_visit_secs', 'last_view_days',
    'tenure_days', 'basket_value'"""


def _read_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_rows")


def export_feature_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feature table as sparse JSON records, omitting missing features, and read them back."""
    output_path = shop.get_temp_output_path(spark)
    records.write_records(_read_feature_table(spark, data_dir), output_path)
    return records.read_lines(spark, output_path).selectExpr(
        "bigint(get_json_object(line, '$.customer_id')) AS customer_id",
        "size(json_object_keys(line)) AS n_keys",
        "line AS record",
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column: binning kind, non-null, null and numeric counts, and whether it is a model feature."""
    profile = columns.profile(_read_feature_table(spark, data_dir))
    return profile.select(
        "column_name", "kind", "n_filled", "n_null", "n_numeric", "is_feature"
    )


PROFILE_COLUMNS_SQL = f"""
WITH texts AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM training_rows)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))
SELECT column_name, IF(column_type = 'VARCHAR', 'categorical', 'numeric') AS kind,
       count(value) AS n_filled, (SELECT count(*) FROM training_rows) - count(value) AS n_null,
       count(*) FILTER ({IS_NUMBER}) AS n_numeric,
       column_type <> 'VARCHAR'
           AND NOT regexp_matches(column_name, '^target$|target_event|customer_id|purchase') AS is_feature
FROM (DESCRIBE training_rows) LEFT JOIN texts USING (column_name) GROUP BY column_name, column_type"""


def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per distinct value of each numeric feature, with cumulative counts in value order."""
    features = _read_feature_table(spark, data_dir)
    return columns.histogram(features, number_columns(features))


VALUE_HISTOGRAM_SQL = f"""
WITH {shop.TRAINING_CELLS_CTE}
SELECT name AS column_name, value, count(*) AS n_rows,
       sum(count(*)) OVER (PARTITION BY name ORDER BY value NULLS FIRST)::BIGINT AS cum_rows
FROM cells GROUP BY name, value"""


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of each string column."""
    features = _read_feature_table(spark, data_dir)
    return columns.top_values(features, string_columns(features))


TOP_CATEGORIES_SQL = f"""
WITH {_TABLE_CTE}, {CATEGORY_FIT_CTE}
SELECT name AS column_name, rank, value AS category, n_rows FROM ranked WHERE rank <= 10"""


def fit_categorical_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit bin rules for all string columns, with one bin per frequent value and a shared bin for the rest."""
    features = _read_feature_table(spark, data_dir)
    rules = binning.fit_category_rules(
        features, string_columns(features), features.count()
    )
    return binning.rules_table(spark, rules).drop("lo", "hi")


FIT_CATEGORICAL_BINS_SQL = f"""
WITH {_TABLE_CTE}, {CATEGORY_FIT_CTE}
SELECT name AS column_name, 'category' AS kind, rank AS bin, value AS category, n_rows FROM judged WHERE own
UNION ALL
SELECT name, 'others', rest_bin, NULL, n_rest FROM rest"""


def fit_numeric_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit exact equal-frequency bins for all numeric features, closing each bin once it holds 20% of the rows."""
    features = _read_feature_table(spark, data_dir)
    rules = binning.fit_range_rules(
        features, number_columns(features), features.count()
    )
    return binning.rules_table(spark, rules).drop("category")


FIT_NUMERIC_BINS_SQL = f"""
WITH RECURSIVE {_TABLE_CTE}, {RANGE_FIT_CTE}
SELECT name AS column_name, 'range' AS kind, bin, lo, hi, count(value) AS n_rows
FROM ranges LEFT JOIN binned_cells USING (name, bin) GROUP BY ALL
UNION ALL
SELECT name, 'null', bin, NULL, NULL, n_null FROM null_bins WHERE n_null > 0"""


def bin_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit bin rules for each feature based on its data type and apply them to the table."""
    features = _read_feature_table(spark, data_dir)
    return bin_features(features, fit_all_rules(features))


BIN_TABLE_SQL = f"""
WITH RECURSIVE {_TABLE_CTE}, {RANGE_FIT_CTE}, {CATEGORY_FIT_CTE},
binned AS (
    SELECT customer_id, name, bin FROM binned_cells UNION ALL SELECT customer_id, name, bin FROM binned_texts)
SELECT * FROM (SELECT customer_id, target, target_events_ts FROM training_rows)
JOIN (PIVOT binned ON name IN ({_STRING_COLUMN_NAMES}, {_NUMERIC_COLUMN_NAMES}) USING min(bin)) USING (customer_id)"""


def apply_categorical_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the saved bin rules to the string columns, including values unseen during fitting."""
    features = _read_feature_table(spark, data_dir)
    string_cols = string_columns(features)
    return binning.apply_rules(
        features.select("customer_id", *string_cols),
        shop.load_saved_rules(spark, data_dir),
        string_cols,
    )


APPLY_CATEGORICAL_BINS_SQL = f"WITH {_SAVED_BINS_CTE} PIVOT binned ON name IN ({_STRING_COLUMN_NAMES}) USING min(bin)"


def apply_numeric_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the saved range rules to the numeric features."""
    features = _read_feature_table(spark, data_dir)
    numeric_cols = number_columns(features)
    return binning.apply_rules(
        features.select("customer_id", *numeric_cols),
        shop.load_saved_rules(spark, data_dir),
        numeric_cols,
    )


APPLY_NUMERIC_BINS_SQL = f"WITH {_SAVED_BINS_CTE} PIVOT binned ON name IN ({_NUMERIC_COLUMN_NAMES}) USING min(bin)"


def bin_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class counts and lift per saved bin to show which values are associated with the label."""
    features = _read_feature_table(spark, data_dir)
    feature_cols = [*string_columns(features), *number_columns(features)]
    return binning.outcomes_per_bin(
        with_label(features), shop.load_saved_rules(spark, data_dir), feature_cols
    )


BIN_CLASS_COUNTS_SQL = f"""
WITH {_SAVED_BINS_CTE}
SELECT name AS column_name, bin, sum(target_event)::BIGINT AS n_pos, sum(1 - target_event)::BIGINT AS n_neg,
       avg(target_event) AS pos_rate, pos_rate / nullif((SELECT avg(target_event) FROM anchors), 0) AS lift
FROM binned JOIN anchors USING (customer_id) GROUP BY name, bin"""


def feature_information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each binned column's information value, comparable across categorical and numeric columns."""
    return binning.information_value(bin_class_counts(spark, data_dir))


FEATURE_INFORMATION_VALUE_SQL = f"""
SELECT column_name, count(*) AS n_bins, sum((pos - neg) * (ln(pos) - ln(neg))) AS information_value
FROM (SELECT column_name, (2 * n_pos + 1) / sum(2 * n_pos + 1) OVER bins AS pos,
             (2 * n_neg + 1) / sum(2 * n_neg + 1) OVER bins AS neg
      FROM ({BIN_CLASS_COUNTS_SQL}) WINDOW bins AS (PARTITION BY column_name))
GROUP BY ALL"""


def bin_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each column's drift (PSI) from its fitted bin distribution and flag columns that need refitting."""
    features = _read_feature_table(spark, data_dir)
    baseline_counts = read_table(spark, data_dir, "saved_bin_counts")
    feature_cols = [*string_columns(features), *number_columns(features)]
    return binning.compute_drift(
        features, shop.load_saved_rules(spark, data_dir), baseline_counts, feature_cols
    )


BIN_DRIFT_SQL = f"""
WITH {_SAVED_BINS_CTE},
ruled AS (
    SELECT column_name FROM saved_bin_rules WHERE column_name IN ({_STRING_COLUMN_NAMES}, {_NUMERIC_COLUMN_NAMES}) GROUP BY ALL),
sizes AS (
    SELECT column_name, bin, coalesce(now, 0) AS n_rows, coalesce(earlier, 0)::BIGINT AS n_fitted
    FROM (SELECT name AS column_name, bin, count(*) AS now FROM binned GROUP BY ALL)
    FULL JOIN (SELECT column_name, bin, sum(n_rows) AS earlier FROM saved_bin_counts WHERE n_rows > 0 GROUP BY ALL)
    USING (column_name, bin)),
shares AS (
    SELECT *, n_rows / nullif(sum(n_rows) OVER bins, 0) AS share,
           n_fitted / nullif(sum(n_fitted) OVER bins, 0) AS fitted_share
    FROM sizes JOIN ruled USING (column_name) WINDOW bins AS (PARTITION BY column_name))
SELECT *, sum((greatest(share, 1e-4) - greatest(fitted_share, 1e-4))
              * ln(greatest(share, 1e-4) / greatest(fitted_share, 1e-4)))
          FILTER (share + fitted_share IS NOT NULL) OVER (PARTITION BY column_name) AS psi,
       psi > 0.25 AS needs_refit
FROM shares"""


def bin_event_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit bins for the conversion features of every event type and return class counts per bin."""
    events = shop.events(spark, data_dir)
    anchors = checkpoint(shop.compute_payment_anchors(events))
    sparse_features = feature_values(
        events, anchors, conversion_scheme([shop.PAYMENT_EVENT_TYPE])
    )
    return binning.bin_sparse_features(sparse_features, class_sizes(anchors))


BIN_EVENT_FEATURES_SQL = f"""
WITH RECURSIVE {shop.CONVERSION_CELLS_CTE}, population AS (SELECT count(*) AS n FROM anchors), {RANGE_FIT_CTE},
everyone AS (
    SELECT customer_id, target_event, name, bin AS null_bin FROM anchors JOIN null_bins ON n_null < (FROM population))
SELECT name AS feature, coalesce(bin, null_bin) AS bin, max(value) AS max_value,
       sum(target_event)::BIGINT AS n_pos, sum(1 - target_event)::BIGINT AS n_neg
FROM everyone LEFT JOIN binned_cells USING (customer_id, name) GROUP BY ALL"""
