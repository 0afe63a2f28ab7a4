"""Retrain a decision tree from a stream of labelled feature rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, lit

from leafcast.models.tree import ClassCounts, Tree
from leafcast.operators import sampling, scoring
from leafcast.operators.anchors import LABEL
from leafcast.operators.columns import model_columns, with_label
from leafcast.operators.training import (
    CLASSIFIER_TREE_SETTINGS,
    TreeSettings,
    fit_classifier,
)
from leafcast.operators.vectors import ColumnFeatures
from leafcast.runtime import temporary_table
from leafcast.sources import catalog, files
from leafcast.sources.stored import StoredTable
from leafcast.streaming.job import StreamingJob


class TreeRetraining(StreamingJob):
    """Scores each batch with the latest published tree, then retrains and publishes a new tree.

    Rows are scored before they are used for training, so the scores provide a running out-of-sample
    evaluation. The first batch gets null scores because no tree exists yet.

    Trees are trained on a sample of all rows so far, capped per class. A class's sampling fraction never
    increases, so the new sample is a subset of the previous sample plus the new batch. The cost per
    batch therefore does not grow over the lifetime of the stream.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        key: str = "customer_id",
        cap: int = sampling.CLASS_CAP,
        tree_settings: TreeSettings = CLASSIFIER_TREE_SETTINGS,
    ):
        super().__init__(spark, job_dir)
        self.scores = StoredTable(spark, files.join(job_dir, "scores"))
        self.sample = StoredTable(spark, files.join(job_dir, "sample"), sort_by=[key])
        self.table = StoredTable(spark, files.join(job_dir, "trees"))
        self._key = key
        self._cap = cap
        self._tree_settings = tree_settings

    def read(self) -> DataFrame:
        """Return each row's label with its assigned ``model_name``, ``node_id`` and ``prediction``."""
        return self.scores.read()

    def newest_tree(self) -> Tree | None:
        if not self.table.exists():
            return None
        return catalog.collect_trees(
            self.table.read().orderBy(desc("model_name")).limit(1)
        )[0]

    def prepare(self, stream: DataFrame) -> DataFrame:
        features = ColumnFeatures.named(model_columns(stream.drop(self._key)))
        return with_label(stream).select(self._key, LABEL, *features.columns())

    def store(self, batch: DataFrame, load: str) -> None:
        features = ColumnFeatures.named(
            [name for name in batch.columns if name not in (self._key, LABEL)]
        )
        with temporary_table(self.spark, batch) as materialized_batch:
            self.scores.append(
                self._score(materialized_batch, features).withColumn(
                    "batch", lit(load)
                ),
                load,
            )
            if not self.sample.has_load(load):
                self._update_sample(materialized_batch, load)
        self.table.append(
            catalog.build_trees_table(self.spark, [self._train(features)]), load
        )

    def _score(self, batch: DataFrame, features: ColumnFeatures) -> DataFrame:
        if tree := self.newest_tree():
            return scoring.score(batch, [tree], features).select(
                self._key, LABEL, *scoring.LEAF_KEY, "prediction"
            )
        null_score_exprs = [
            "string(NULL) AS model_name",
            "bigint(NULL) AS node_id",
            "double(NULL) AS prediction",
        ]
        return batch.select(self._key, LABEL, *map(expr, null_score_exprs))

    def _update_sample(self, batch: DataFrame, load: str) -> None:
        total_counts = ClassCounts(
            *self.sample.manifest().notes.get("seen", ())
        ) + sampling.class_sizes(batch)
        candidates = (
            self.sample.read().unionByName(batch) if self.sample.exists() else batch
        )
        sampled = candidates.filter(
            sampling.is_sampled(
                self._key, sampling.sampling_fraction(total_counts, self._cap)
            )
        )
        self.sample.replace(
            sampled.repartition(self._key), load, notes={"seen": list(total_counts)}
        )

    def _train(self, features: ColumnFeatures) -> Tree:
        tree = fit_classifier(self.sample.read(), features, self._tree_settings)
        return tree.named(f"tree-{self.table.manifest().version + 1:08d}")
