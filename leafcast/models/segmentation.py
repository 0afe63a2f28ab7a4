"""A trained decision tree with per-node class counts, segment summaries and evaluation metrics."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from leafcast.models.tree import ROOT, ClassCounts, Split, Tree

NodeCounts = dict[int, ClassCounts]


@dataclass(frozen=True)
class Segmentation:
    """A tree with per-node class counts for the training set, evaluation set and full population."""

    tree: Tree
    training: NodeCounts
    evaluation: NodeCounts
    population: NodeCounts

    @classmethod
    def from_nodes(
        cls, nodes: Sequence[Mapping], features: Sequence[str] = ()
    ) -> Segmentation:
        """Build a segmentation from one tree's node table rows. ``features`` defaults to the split features."""
        internal_nodes = [node for node in nodes if node["split_feature"] is not None]
        splits = {
            node["node_id"]: Split(node["split_feature"], node["threshold"])
            for node in internal_nodes
        }
        tree = Tree.from_splits(
            features or sorted({split.feature for split in splits.values()}), splits
        )
        training, evaluation, population = (
            {
                node["node_id"]: ClassCounts(
                    node[f"{prefix}_pos"], node[f"{prefix}_neg"]
                )
                for node in nodes
            }
            for prefix in ("train", "eval", "n")
        )
        return cls(tree.predicting_majority(training), training, evaluation, population)

    @property
    def sample(self) -> NodeCounts:
        return {
            node_id: counts + self.evaluation[node_id]
            for node_id, counts in self.training.items()
        }

    def summary(self) -> list[dict]:
        """Return each segment's rule path, population size and positive rate, sorted by descending rate."""
        segment_counts = {
            leaf.rule_path: self.population[leaf.node_id] for leaf in self.tree.leaves
        }
        ranked = sorted(segment_counts.items(), key=lambda item: -item[1].rate)
        return [
            {"segment": path, "size": counts.total, "rate": counts.rate}
            for path, counts in ranked
        ]

    def auc_and_lift(self, node_counts: NodeCounts) -> tuple[float | None, list[dict]]:
        """Compute the AUC and lift curve for ``node_counts``, scoring each leaf by its training positive rate.

        The AUC is None if a class is missing. In each lift point, ``x`` is the cumulative percentage of
        rows and ``y`` is their positive rate divided by the overall rate.
        """
        counts_by_score = defaultdict(ClassCounts)
        for leaf in self.tree.leaves:
            counts_by_score[self.training[leaf.node_id].rate] += node_counts[
                leaf.node_id
            ]
        overall = node_counts[ROOT]
        cumulative = ClassCounts()
        u_statistic = 0.0
        lift_curve = [{"x": 0.0, "y": 0.0}]
        for _, counts in sorted(counts_by_score.items(), reverse=True):
            if counts.total:
                u_statistic += counts.neg * (cumulative.pos + counts.pos / 2)
                cumulative += counts
                lift = cumulative.rate / overall.rate if overall.pos else None
                lift_curve.append(
                    {"x": 100 * cumulative.total / overall.total, "y": lift}
                )
        return (
            u_statistic / overall.pos / overall.neg if all(overall) else None
        ), lift_curve
