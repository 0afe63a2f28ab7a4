"""Brute-force reference implementations for verifying results that cannot be expressed in SQL."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime, timedelta

import numpy as np
import pandas as pd

from tests.builders import Event


def group_by_customer(events: Iterable[Event]) -> dict[int, list[Event]]:
    valid_events = [
        e for e in events if None not in (e.customer_id, e.event_type, e.ts)
    ]
    timelines = defaultdict(list)
    for e in sorted(valid_events, key=lambda e: (e.ts, e.event_id)):
        timelines[e.customer_id].append(e)
    return timelines


def matches_property_filter(properties: dict | None, spec: dict) -> bool:
    return (properties or {}).get(spec["attribute"]["property"]) in spec["constraint"][
        "operands"
    ]


def matches(event: Event, step: dict) -> bool:
    return event.event_type == step["type"] and all(
        matches_property_filter(event.properties, spec) for spec in step["filter"]
    )


def matches_date_filter(event: Event, node: dict) -> bool:
    bounds = node["date_filter"]
    return (
        bounds.get("from", "0") <= event.ts.date().isoformat() < bounds.get("to", "A")
    )


def find_funnel_completion(timeline: Sequence[Event], funnel: dict) -> datetime | None:
    """Return the earliest completion time, trying each start and greedily matching strictly later events."""
    events = [e for e in timeline if matches_date_filter(e, funnel)]
    max_duration = timedelta.max
    duration_filter = funnel["duration_filter"]
    if duration_filter["enabled"]:
        max_duration = timedelta(
            **{
                duration_filter["duration"]["units"]: duration_filter["duration"][
                    "count"
                ]
            }
        )
    for position, start in enumerate(events):
        if matches(start, funnel["steps"][0]):
            last_match, remaining = start, iter(events[position:])
            for step in funnel["steps"][1:]:
                later_events = (
                    e
                    for e in remaining
                    if (e.ts, e.event_id) > (last_match.ts, last_match.event_id)
                )
                last_match = next((e for e in later_events if matches(e, step)), None)
            if last_match and last_match.ts - start.ts <= max_duration:
                return last_match.ts
    return None


def build_training_table(
    definition: dict, profiles: Mapping[int, dict | None], events: Iterable[Event]
) -> list[tuple]:
    """Return rows of (customer ID, event type, label, anchor, count in the last day, min age, max age)."""
    timelines, rows = group_by_customer(events), []
    target_filter = definition["target_customer_filter"]
    target_funnels = [
        condition["filter"]
        for branch in target_filter["or_filters"]
        for condition in branch["and_filters"]
        if "steps" in condition["filter"] and not condition["negate"]
    ]
    target_types = {funnel["steps"][-1]["type"] for funnel in target_funnels}
    for customer_id, properties in profiles.items():
        timeline = [
            e for e in timelines[customer_id] if matches_date_filter(e, definition)
        ]
        if not _is_member(definition["eligible_customer_filter"], properties, timeline):
            continue
        label = int(_is_member(target_filter, properties, timeline))
        completion_times = [
            ts
            for funnel in target_funnels
            if label and (ts := find_funnel_completion(timeline, funnel))
        ]
        anchor = (
            min(completion_times)
            if completion_times
            else max((e.ts for e in timeline), default=None)
        )
        ages_by_type = defaultdict(list)
        for e in timeline:
            is_feature = e.event_type not in target_types and any(
                matches(e, s) for s in definition["event_filters"]
            )
            if is_feature and e.ts <= anchor:
                ages_by_type[e.event_type].append(
                    (anchor - e.ts) // timedelta(seconds=1)
                )
        for event_type, ages in ages_by_type.items():
            last_day_count = sum(age < 86400 for age in ages) or None
            rows.append(
                (
                    customer_id,
                    event_type,
                    label,
                    anchor,
                    last_day_count,
                    min(ages),
                    max(ages),
                )
            )
        if not ages_by_type:
            rows.append((customer_id, None, label, anchor, None, None, None))
    return rows


def _is_member(
    cohort: dict, properties: dict | None, timeline: Sequence[Event]
) -> bool:
    def is_satisfied(condition: dict) -> bool:
        spec = condition["filter"]
        return (
            bool(
                find_funnel_completion(timeline, spec)
                if "steps" in spec
                else matches_property_filter(properties, spec)
            )
            != condition["negate"]
        )

    return any(
        all(map(is_satisfied, branch["and_filters"])) for branch in cohort["or_filters"]
    )


def auc(scores: Sequence[float], labels: Sequence[int]) -> float | None:
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    positives = scores[labels == 1]
    negatives = np.sort(scores[labels == 0])
    if not len(positives) or not len(negatives):
        return None
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.sum() / 2 / len(positives) / len(negatives)


def best_single_feature_auc(features: pd.DataFrame, labels: pd.Series) -> float:
    return max(
        max(score, 1 - score)
        for score in (auc(features[name], labels) for name in features)
    )


def gini(n_pos, n_rows):
    return 2 * n_pos * (n_rows - n_pos) / np.maximum(n_rows, 1) ** 2


def fit_greedy_tree(
    features: pd.DataFrame,
    labels: pd.Series,
    max_depth: int = 5,
    min_gain: float = 0.01,
    min_rows: int = 1,
    thresholds: Callable[[pd.Series], Sequence[float]] = np.unique,
) -> dict[int, tuple[str, float]]:
    """Fit a tree by evaluating every candidate threshold at every node, and return its splits by node ID."""
    splits, stack = {}, [(1, features, labels)]
    while stack:
        node_id, rows, y = stack.pop()
        best = (min_gain - 2e-12, None, None)
        for name in sorted(rows) if node_id < 2 ** max_depth else ():
            candidates = np.asarray(thresholds(rows[name]), dtype=float)
            n_left = np.searchsorted(np.sort(rows[name]), candidates, "right")
            pos_left = np.searchsorted(np.sort(rows[name][y == 1]), candidates, "right")
            n_right = len(y) - n_left
            pos_right = y.sum() - pos_left
            child_impurity = (
                n_left * gini(pos_left, n_left) + n_right * gini(pos_right, n_right)
            ) / len(y)
            gains = np.where(
                np.minimum(n_left, n_right) >= min_rows,
                gini(y.sum(), len(y)) - child_impurity,
                -1,
            )
            if len(candidates) and gains.max() > best[0] + 1e-12:
                best = (
                    gains.max(),
                    name,
                    candidates[np.argmax(gains >= gains.max() - 1e-12)],
                )
        if best[1]:
            splits[node_id] = best[1:]
            is_left = rows[best[1]] <= best[2]
            stack += [
                (2 * node_id, rows[is_left], y[is_left]),
                (2 * node_id + 1, rows[~is_left], y[~is_left]),
            ]
    return splits


def get_splits(nodes: Iterable) -> dict[int, tuple[str, float]]:
    return {
        node.node_id: (node.split_feature, node.threshold)
        for node in nodes
        if node.split_feature
    }


def route_to_leaves(
    features: pd.DataFrame, splits: Mapping[int, tuple[str, float]]
) -> pd.Series:
    leaves = pd.Series(1, index=features.index)
    for node_id, (name, threshold) in sorted(splits.items()):
        leaves = leaves.mask(
            leaves == node_id, 2 * node_id + (features[name] > threshold)
        )
    return leaves


def leaf_rates(
    features: pd.DataFrame, labels: pd.Series, splits: Mapping[int, tuple[str, float]]
) -> pd.Series:
    return labels.groupby(route_to_leaves(features, splits)).transform("mean")


def tree_error(
    features: pd.DataFrame, labels: pd.Series, splits: Mapping[int, tuple[str, float]]
) -> float:
    return ((leaf_rates(features, labels, splits) > 0.5) != labels).mean()


def assert_node_counts(
    nodes: Sequence, features: pd.DataFrame, labels: pd.Series
) -> None:
    """Assert that the nodes form a full binary tree and that ``n_pos`` and ``n_neg`` match each node's rows."""
    splits = get_splits(nodes)
    assert sorted(node.node_id for node in nodes) == sorted(
        [1, *(2 * i + side for i in splits for side in (0, 1))]
    )
    leaves = route_to_leaves(features, splits)
    for node in nodes:
        subtree_leaves = [
            leaf for leaf in leaves.unique() if bin(leaf).startswith(bin(node.node_id))
        ]
        node_labels = labels[leaves.isin(subtree_leaves)]
        assert (node.n_pos, node.n_neg) == (
            node_labels.sum(),
            len(node_labels) - node_labels.sum(),
        )


class LogisticProblem:
    """Minimises mean log loss plus an L2 penalty of 0.005 on standardised coefficients using Newton's method."""

    def __init__(self, features: pd.DataFrame, labels: pd.Series):
        self.x = self.design(features)
        self.y = labels.to_numpy(float)
        self.penalty = 0.01 * np.append(features.std().to_numpy() ** 2, 0)

    @staticmethod
    def design(features: pd.DataFrame) -> np.ndarray:
        return np.column_stack([features.to_numpy(float), np.ones(len(features))])

    def objective(self, weights: np.ndarray) -> float:
        margins = self.x @ weights
        return (
            np.mean(np.logaddexp(0, margins) - self.y * margins)
            + self.penalty @ weights**2 / 2
        )

    def optimum(self) -> np.ndarray:
        trainable = np.append(self.penalty[:-1] > 0, True)
        x = self.x[:, trainable]
        penalty = self.penalty[trainable]
        weights = np.zeros(len(trainable))
        for _ in range(25):
            p = 1 / (1 + np.exp(-x @ weights[trainable]))
            hessian = (x.T * (p * (1 - p))) @ x / len(p) + np.diag(penalty)
            weights[trainable] -= np.linalg.solve(
                hessian, x.T @ (p - self.y) / len(p) + penalty * weights[trainable]
            )
        return weights

    def probabilities(self, features: pd.DataFrame) -> np.ndarray:
        return 1 / (1 + np.exp(-self.design(features) @ self.optimum()))
