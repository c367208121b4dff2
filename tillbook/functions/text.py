"""Text expressions: merchants, keyword categorization, name normalization."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default keyword rules for categorizing descriptions, in matching order:
# the first rule with a keyword inside the lower-cased description wins.
DEFAULT_KEYWORD_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Groceries", ("grocery", "supermarket", "food", "market")),
    ("Gas", ("gas station", "fuel", "petrol")),
    ("Restaurant", ("restaurant", "cafe", "dining")),
    ("Utilities", ("electric", "water", "gas bill", "internet")),
    ("Shopping", ("amazon", "store", "retail")),
    ("Transport", ("uber", "taxi", "bus", "train")),
    ("Healthcare", ("pharmacy", "doctor", "hospital", "medical")),
)

# ASCII white space removed around merchants and names.
WHITESPACE = " \t\n\r\f\u000b"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.btrim(col, F.lit(WHITESPACE))


def normalized_name(col: Column) -> Column:
    """Outer white space removed, then lower-cased; inner text untouched."""
    return F.lower(strip_ws(col))


def merchant(description: Column) -> Column:
    """The merchant of a description: trimmed and lower-cased; null stays null."""
    return F.lower(strip_ws(description))


def keyword_label(description: Column,
                  rules: Sequence[tuple[str, Sequence[str]]] = DEFAULT_KEYWORD_RULES
                  ) -> Column:
    """Label of the first rule with a keyword inside the lower-cased text.

    One CASE expression of ``contains`` tests, which runs inside generated
    code; null when nothing matches or the text is null.
    """
    text, label = F.lower(description), F.lit(None).cast("string")
    for name, keywords in reversed(rules):
        found = F.lit(False)
        for keyword in keywords:
            found = found | text.contains(keyword.lower())
        label = F.when(found, F.lit(name)).otherwise(label)
    return label
