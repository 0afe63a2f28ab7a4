"""Predicates and conversions for string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, replace, url_decode, when

# Possessive quantifiers prevent backtracking, keeping the match linear in the length of the text.
_NUMBER_PATTERN = r"(?i)\A\s*+[+-]?+(?:(?:\d++\.?+\d*+|\.\d++)(?:e[+-]?+\d++)?+|nan|inf(?:inity)?+)\s*+\z"


def is_number(text: Column) -> Column:
    """Check whether ``text`` is a decimal number, NaN or infinity. A cast would also accept ``1d``."""
    return text.rlike(_NUMBER_PATTERN)


def percent_decode(text: Column) -> Column:
    """Decode percent-encoded text, preserving plus signs and percent signs that do not start a valid escape."""
    escaped = regexp_replace(
        replace(text, lit("+"), lit("%2B")), "%(?![0-9A-Fa-f]{2})", "%25"
    )
    return when(text.contains("%"), url_decode(escaped)).otherwise(text)
