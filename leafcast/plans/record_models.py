"""Training jobs for JSON feature records: a single tree, one tree per feature set, and a scorecard."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leafcast.functions.json_values import json_number
from leafcast.models.segmentation import Segmentation
from leafcast.operators import columns
from leafcast.operators.anchors import LABEL
from leafcast.operators.columns import METADATA_COLUMNS, OUTCOME
from leafcast.operators.sampling import CLASS_CAP, count_classes
from leafcast.operators.training import CONVERGED_LOGISTIC_SETTINGS, fit_logistic
from leafcast.operators.vectors import ColumnFeatures
from leafcast.plans import binning_job
from leafcast.plans.segmentation import segment
from leafcast.runtime import checkpoint, run_concurrently, create_small_dataframe
from leafcast.sources import catalog, files, records
from leafcast.sources.event_store import encode_type_dir

SCORECARD_SCHEMA = "column_name string, bin int, n_pos bigint, n_neg bigint, weight double, intercept double"


def run_modelling_job(
    spark: SparkSession,
    source: str,
    output: str,
    label: str | None = None,
    cap: int = CLASS_CAP,
    require_label: bool = True,
) -> Segmentation:
    """Fit a segmentation tree on a directory of JSON feature records, and write it with its sample counts.

    A record is positive if its ``label`` field is a number >= 1. The field defaults to ``target``, falling
    back to the ``target_event`` written by the feature jobs. Raises if non-empty input has no numeric label,
    unless ``require_label`` is false.
    """
    df, label = _parse_records_and_resolve_label(
        records.read_lines(spark, source), label
    )
    result = _fit_segmentation(df, label, cap, require_label)
    catalog.write_trees(spark, [result.tree.with_counts(result.sample)], output)
    return result


def run_feature_set_job(
    spark: SparkSession,
    source: str,
    feature_sets: Iterable[str],
    output: str,
    label: str = LABEL,
) -> dict[str, Segmentation]:
    """Bin and segment each of the named feature sets that the conversion job wrote to ``source``.

    Each set's ``rules``, ``binned`` records and ``tree`` are written under its URL-encoded name. Trees split
    on the unbinned values and store counts over all records. Empty feature sets are skipped.
    """
    lines = records.read_lines(spark, source, ["feature_set"])

    def process_feature_set(name: str) -> Segmentation | None:
        df = checkpoint(
            _parse_records_and_resolve_label(
                lines.filter(col("feature_set") == encode_type_dir(name)), label
            )[0]
        )
        if df.isEmpty():
            return None
        result = _fit_segmentation(df, label, CLASS_CAP, require_label=True)
        output_dir = files.join(output, encode_type_dir(name))
        binning_job.write_binned(df, output_dir, label=label)
        catalog.write_trees(
            spark,
            [result.tree.named(name).with_counts(result.population)],
            files.join(output_dir, "tree"),
        )
        return result

    names = list(dict.fromkeys(feature_sets))
    results = zip(
        names,
        run_concurrently(spark, [partial(process_feature_set, name) for name in names]),
    )
    return {name: result for name, result in results if result}


def run_scorecard_job(
    spark: SparkSession,
    source: str,
    output: str,
    label: str | None = None,
    require_label: bool = True,
) -> DataFrame:
    """Bin JSON records and fit a logistic regression on the one-hot encoded bins, so fields need not be numeric.

    A record's log odds are the intercept plus the weights of its bins. Writes ``rules`` and ``weights`` under
    ``output`` and returns the weights, which are empty unless both classes are present. The label is resolved
    as in ``run_modelling_job``.
    """
    df, label = _parse_records_and_resolve_label(
        records.read_lines(spark, source), label
    )
    df = checkpoint(df)
    feature_cols = [
        name
        for name in df.columns
        if name not in (OUTCOME, label) and not columns.leaks_label(name)
    ]
    excluded_cols = set(df.columns) - set(feature_cols)
    rules = binning_job.fit_all_rules(df, excluded_cols)
    labelled, aliases = _materialize_labelled_table(
        binning_job.bin_features(df, rules, excluded_cols),
        feature_cols,
        label,
        require_label,
    )

    melted = columns.melt(labelled, list(aliases.values()), "int", keep=[LABEL])
    counts = sorted(count_classes(melted, ["column_name", "value"]).collect())
    bins = {f"int({row.column_name} = {row.value})": row for row in counts}
    model = (
        fit_logistic(
            labelled, ColumnFeatures(dict(zip(bins, bins))), CONVERGED_LOGISTIC_SETTINGS
        )
        if bins
        else None
    )
    original_names = dict(zip(aliases.values(), aliases))
    rows = [
        (
            original_names[bins[indicator].column_name],
            *bins[indicator][1:],
            weight,
            model.intercept,
        )
        for indicator, weight in (model.coefficients.items() if model else ())
    ]
    weights = create_small_dataframe(spark, rows, SCORECARD_SCHEMA)
    catalog.write_rules(spark, rules, files.join(output, "rules"))
    weights.coalesce(1).write.json(files.join(output, "weights"))
    return weights


def _parse_records_and_resolve_label(
    lines: DataFrame, label: str | None
) -> tuple[DataFrame, str]:
    candidates = [label] if label else [OUTCOME, LABEL]
    df = records.infer_and_parse_records(
        lines, untyped=[*METADATA_COLUMNS, *candidates]
    )
    return df, next((name for name in candidates if name in df.columns), candidates[0])


def _fit_segmentation(
    df: DataFrame, label: str, cap: int, require_label: bool
) -> Segmentation:
    labelled, aliases = _materialize_labelled_table(
        df, columns.model_columns(df, label), label, require_label
    )
    return segment(labelled, ColumnFeatures(aliases), "record_id", cap)


def _materialize_labelled_table(
    df: DataFrame, feature_cols: list[str], label: str, require_label: bool
) -> tuple[DataFrame, Mapping[str, str]]:
    """Checkpoint the label and features under sanitized names, and return them with the feature-to-alias mapping."""
    renamed, aliases = columns.sanitize_column_names(df, [*feature_cols, label])
    outcome_expr = aliases.pop(label)
    outcome_expr = json_number(outcome_expr) if label in df.columns else "double(NULL)"
    # Use a surrogate key: records may have no ID, and duplicates are sampled independently.
    keyed = renamed.selectExpr(
        "monotonically_increasing_id() AS record_id",
        f"{outcome_expr} {OUTCOME}",
        *aliases.values(),
    )
    labelled = checkpoint(columns.with_label(keyed))
    if (
        require_label
        and labelled.filter(f"{OUTCOME} IS NOT NULL").isEmpty()
        and not labelled.isEmpty()
    ):
        raise ValueError(f"no record has a number under the label {label!r}")
    return labelled, aliases
