"""Quoting for generated SQL expressions.

Expressions whose size depends on a model or a definition are built as SQL strings. Spark parses
a string in one call, whereas the Column API makes several JVM calls for every expression node.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col

# Escape dollar signs to prevent Spark's variable substitution.
_STRING_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def identifier(name: str) -> str:
    """Return a quoted SQL identifier for a column name, escaping any special characters.

    Spark substitutes ``${...}`` with config values and environment variables even inside backticks, so a name
    containing a dollar sign is passed to ``IDENTIFIER`` as an escaped string.
    """
    return (
        f"IDENTIFIER({literal(_quote_identifier(name))})"
        if "$" in name
        else _quote_identifier(name)
    )


def column(name: str) -> Column:
    """Return the Column with exactly this name, escaping any special characters."""
    return col(_quote_identifier(name))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | float | date | timedelta | None) -> str:
    """Return a typed SQL literal. Datetimes use TIMESTAMP_NTZ, so the session time zone does not affect them."""
    match value:
        case None:
            return "NULL"
        case str():
            return f"'{value.translate(_STRING_ESCAPES)}'"
        case bool():
            return str(value).upper()
        case int():
            return f"{value}L"
        case float():
            return f"double('{value}')"
        case datetime():
            return f"TIMESTAMP_NTZ '{value.isoformat(' ')}'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case timedelta():
            return f"INTERVAL '{value.total_seconds():.6f}' SECOND"
    raise TypeError(f"no SQL literal for {value!r}")


def all_of(conditions: Iterable[str]) -> str:
    """Combine conditions with AND, returning TRUE if there are none."""
    return " AND ".join(f"({condition})" for condition in conditions) or "TRUE"


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with OR, returning FALSE if there are none."""
    return " OR ".join(f"({condition})" for condition in conditions) or "FALSE"


def is_in(expression: str, values: Iterable) -> str:
    values_sql = ", ".join(map(literal, values))
    return f"{expression} IN ({values_sql})" if values_sql else "FALSE"


def sum_of(terms: Sequence[str]) -> str:
    """Sum terms as a balanced expression tree. A flat chain of a thousand terms is too deep for Spark's parser."""
    middle = len(terms) // 2
    return (
        f"({sum_of(terms[:middle])} + {sum_of(terms[middle:])})" if middle else terms[0]
    )
