"""Decision trees in their serialized, nested form.

A serialized node has ``node_id`` (root 1, children 2i and 2i+1), ``prediction``, the class counts
``good`` (label 1) and ``bad`` (label 0), and ``attribute`` and ``rules``: the feature and condition
of the parent split. An internal node also stores its own split: ``attribute_id`` (an index into the
tree's features), ``threshold`` and two ``children``, the left one for values <= the threshold.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

ROOT = 1


class Split(NamedTuple):
    feature: str
    threshold: float


@dataclass(frozen=True)
class ClassCounts:
    """Row counts for the positive (label 1) and negative (label 0) classes."""

    pos: int = 0
    neg: int = 0

    def __add__(self, other: ClassCounts) -> ClassCounts:
        return ClassCounts(self.pos + other.pos, self.neg + other.neg)

    def __sub__(self, other: ClassCounts) -> ClassCounts:
        return ClassCounts(self.pos - other.pos, self.neg - other.neg)

    def __iter__(self) -> Iterator[int]:
        return iter((self.pos, self.neg))

    @property
    def total(self) -> int:
        return self.pos + self.neg

    @property
    def rate(self) -> float:
        """The positive rate, or 0 if there are no rows."""
        return self.pos / self.total if self.total else 0.0

    @property
    def majority(self) -> float:
        return float(self.pos > self.neg)


@dataclass(frozen=True)
class Node:
    """A flattened tree node. ``rules`` holds the decision path from the root."""

    node_id: int
    rules: tuple[str, ...]
    prediction: float
    counts: ClassCounts
    feature: str | None = None
    threshold: float | None = None

    @property
    def is_leaf(self) -> bool:
        return self.feature is None

    @property
    def parent_id(self) -> int | None:
        return self.node_id // 2 or None

    @property
    def depth(self) -> int:
        return len(self.rules)

    @property
    def rule(self) -> str:
        return self.rules[-1] if self.rules else ""

    @property
    def rule_path(self) -> str:
        return " AND ".join(self.rules)


@dataclass(frozen=True)
class Tree:
    name: str
    feature_set: str
    features: tuple[str, ...]
    root: dict

    @classmethod
    def from_splits(
        cls,
        features: Sequence[str],
        splits: Mapping[int, Split],
        predictions: Mapping[int, float] | None = None,
    ) -> Tree:
        """Build a tree from the splits of its internal nodes, keyed by node id."""

        def build_node(node_id: int, attribute: str | None, rule: str) -> dict:
            prediction = (predictions or {}).get(node_id, 0.0)
            node = dict(
                node_id=node_id,
                attribute=attribute,
                rules=rule,
                good=0,
                bad=0,
                prediction=prediction,
            )
            if node_id in splits:
                feature, threshold = splits[node_id]
                children = [
                    build_node(
                        2 * node_id + offset, feature, f"{feature}{operator}{threshold}"
                    )
                    for offset, operator in enumerate(("<=", ">"))
                ]
                node.update(
                    attribute_id=features.index(feature),
                    threshold=threshold,
                    children=children,
                )
            return node

        return cls("tree", "training", tuple(features), build_node(ROOT, None, ""))

    def named(self, name: str, feature_set: str | None = None) -> Tree:
        return replace(self, name=name, feature_set=feature_set or self.feature_set)

    def to_json(self) -> str:
        return json.dumps(
            {
                "model_name": self.name,
                "feature_set": self.feature_set,
                "features": self.features,
                "tree": self.root,
            }
        )

    @cached_property
    def nodes(self) -> dict[int, Node]:
        """All nodes, keyed and sorted by node id."""
        nodes = {}
        stack = [(self.root, ())]
        while stack:
            node_dict, rules = stack.pop()
            counts = ClassCounts(node_dict["good"], node_dict["bad"])
            node = Node(
                node_dict["node_id"], rules, float(node_dict["prediction"]), counts
            )
            if node_dict.get("children"):
                feature = self.features[node_dict["attribute_id"]]
                node = replace(
                    node, feature=feature, threshold=float(node_dict["threshold"])
                )
                stack += [
                    (child, (*rules, child["rules"])) for child in node_dict["children"]
                ]
            nodes[node.node_id] = node
        return dict(sorted(nodes.items()))

    @property
    def leaves(self) -> list[Node]:
        return [node for node in self.nodes.values() if node.is_leaf]

    def leaves_at(self, depth: int) -> list[Node]:
        """Return the leaves the tree would have if it were pruned to ``depth``."""
        return [
            n
            for n in self.nodes.values()
            if n.depth == depth or (n.is_leaf and n.depth < depth)
        ]

    @property
    def splits(self) -> dict[int, Split]:
        return {
            n.node_id: Split(n.feature, n.threshold)
            for n in self.nodes.values()
            if not n.is_leaf
        }

    @property
    def split_features(self) -> set[str]:
        return {split.feature for split in self.splits.values()}

    def roll_up(self, leaf_counts: Mapping[int, ClassCounts]) -> dict[int, ClassCounts]:
        """Aggregate leaf counts for every node. A leaf's ancestors are the binary prefixes of its id."""
        counts = dict.fromkeys(self.nodes, ClassCounts())
        for leaf_id, class_counts in leaf_counts.items():
            for levels_up in range(leaf_id.bit_length()):
                counts[leaf_id >> levels_up] += class_counts
        return counts

    def with_keys(self, updates: Mapping[int, dict]) -> Tree:
        """Return a copy with ``updates`` merged into each serialized node by id, preserving other keys."""

        def copy_node(node_dict: dict) -> dict:
            node = node_dict | updates[node_dict["node_id"]]
            if node_dict.get("children"):
                node["children"] = [copy_node(child) for child in node_dict["children"]]
            return node

        return replace(self, root=copy_node(self.root))

    def with_counts(self, counts: Mapping[int, ClassCounts]) -> Tree:
        return self.with_keys(
            {node_id: {"good": n.pos, "bad": n.neg} for node_id, n in counts.items()}
        )

    def predicting_majority(self, counts: Mapping[int, ClassCounts]) -> Tree:
        return self.with_keys(
            {node_id: {"prediction": n.majority} for node_id, n in counts.items()}
        )


def get_split_features(trees: Sequence[Tree]) -> list[str]:
    """Return the sorted, distinct features that any of the trees splits on."""
    return sorted({feature for tree in trees for feature in tree.split_features})
