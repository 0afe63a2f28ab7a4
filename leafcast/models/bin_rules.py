"""Binning rules that encode a column's values as small integers."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from leafcast.functions import sql

CATEGORY = "category"
OTHERS = "others"
RANGE = "range"
NULL = "null"

# Fallback bin for values that match no rule. Also used for nulls when they are frequent.
NO_BIN = -1

RULE_SCHEMA = "column_name string, kind string, bin int, category string, lo double, hi double, n_rows bigint"


class BinRule(NamedTuple):
    """A single binning rule for a column.

    A ``category`` rule matches one string value, which may be null, and ``others`` matches the rest. A
    ``range`` rule matches ``lo < value <= hi``, where a missing bound is unbounded, and ``null`` matches
    numbers that are null or outside every range. ``n_rows`` is the number of rows matched at fit time.
    """

    column_name: str
    kind: str
    bin: int
    category: str | None = None
    lo: float | None = None
    hi: float | None = None
    n_rows: int | None = None

    def covers(self, expr: str) -> str:
        """Build the rule's SQL predicate for ``expr``, assuming no more specific rule has matched."""
        if self.kind == CATEGORY:
            return f"{expr} <=> {sql.literal(self.category)}"
        if self.kind == RANGE:
            bounds = {">": self.lo, "<=": self.hi}
            conditions = [
                f"{expr} {op} {sql.literal(bound)}"
                for op, bound in bounds.items()
                if bound is not None
            ]
            return sql.all_of(conditions or [f"{expr} IS NOT NULL"])
        return "TRUE"


def bin_sql(expr: str, rules: Iterable[BinRule], categorical: bool) -> str:
    """Build SQL that bins ``expr`` using one column's rules. If rules of the same kind overlap, use the lowest bin."""
    kinds = (CATEGORY, OTHERS) if categorical else (RANGE, NULL)
    applicable_rules = sorted(
        (r for r in rules if r.kind in kinds),
        key=lambda r: (kinds.index(r.kind), r.bin),
    )
    cases = " ".join(
        f"WHEN {rule.covers(expr)} THEN {rule.bin}" for rule in applicable_rules
    )
    return f"CASE {cases} ELSE {NO_BIN} END" if cases else str(NO_BIN)
