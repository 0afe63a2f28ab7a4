"""Accessors for a model's features in a DataFrame. Missing values default to 0 in both training and scoring."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, map_keys

from leafcast.functions import sql
from leafcast.runtime import Limit

FEATURE_LIMIT = Limit("features", "spark.leafcast.maxFeatures", 100_000)


class Features(ABC):
    """Named features in vector order."""

    names: tuple[str, ...]

    @abstractmethod
    def value(self, name: str) -> str:
        """Return the SQL expression for one feature as a non-null double."""

    @abstractmethod
    def array(self) -> Column:
        """Return all features as a dense array column."""

    def columns(self) -> list[Column]:
        return [expr(self.value(name)).alias(name) for name in self.names]


class ColumnFeatures(Features):
    """Features backed by columns or arbitrary SQL expressions, keyed by feature name."""

    def __init__(self, expressions: Mapping[str, str]):
        self.names = tuple(expressions)
        self._expressions = dict(expressions)

    @classmethod
    def named(cls, columns: Sequence[str]) -> ColumnFeatures:
        return cls({name: sql.identifier(name) for name in columns})

    def value(self, name: str) -> str:
        return f"coalesce(double({self._expressions[name]}), 0D)"

    def array(self) -> Column:
        return expr(
            f"CAST(array({', '.join(map(self.value, self.names))}) AS array<double>)"
        )


class MapFeatures(Features):
    """Features stored in the sparse map column ``features``."""

    def __init__(self, names: Sequence[str]):
        self.names = tuple(names)

    @classmethod
    def found_in(cls, df: DataFrame) -> MapFeatures:
        feature_names_df = df.select(explode(map_keys("features"))).distinct()
        return cls(sorted(name for (name,) in FEATURE_LIMIT.collect(feature_names_df)))

    def value(self, name: str) -> str:
        return f"coalesce(double(features[{sql.literal(name)}]), 0D)"

    def array(self) -> Column:
        names = (
            f"CAST(array({', '.join(map(sql.literal, self.names))}) AS array<string>)"
        )
        return expr(f"transform({names}, name -> coalesce(double(features[name]), 0D))")
