"""Row-level quality rules: named boolean columns.

A rule is true when a row breaks it. NULL inputs give NULL, which every
counter treats as "not broken". Callers may pass their own ordered mapping of
rule name to ``Column`` wherever an operator takes ``rules``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_missing(c: Column | str) -> Column:
    """NULL or the empty string; white space and tokens such as 'NA' are values."""
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | (col == F.lit(""))


def is_non_positive(c: Column | str) -> Column:
    """Zero or negative; NULL stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return col <= F.lit(0)


def is_out_of_order(earlier: Column | str, later: Column | str) -> Column:
    """``later`` strictly before ``earlier``, comparing full timestamps."""
    e = F.col(earlier) if isinstance(earlier, str) else earlier
    l = F.col(later) if isinstance(later, str) else later
    return l < e


def default_rules() -> dict[str, Column]:
    """The three order-table rules, in reporting order."""
    return {
        "missing_region": is_missing("region"),
        "bad_amount": is_non_positive("amount"),
        "bad_dates": is_out_of_order("order_date", "ship_date"),
    }


DEFAULT_RULES = ("missing_region", "bad_amount", "bad_dates")


def rule_hits(rules: dict[str, Column]) -> list[Column]:
    """One ``count_if`` aggregate per rule, aliased by the rule name."""
    return [F.count_if(pred).alias(name) for name, pred in rules.items()]


def broken_rules(rules: dict[str, Column]) -> Column:
    """Array of the names of the rules a row breaks, in rule order; empty if none."""
    return F.array_compact(F.array(*[F.when(pred, F.lit(name)) for name, pred in rules.items()]))


#: Every character that counts as white space, no-break and wide spaces included.
WHITE_SPACE = "".join(chr(i) for i in range(0x3001) if chr(i).isspace())


def trimmed(c: Column | str) -> Column:
    """Text without the white space around it."""
    return F.trim(F.col(c) if isinstance(c, str) else c, F.lit(WHITE_SPACE))


def normalise_label(c: Column | str) -> Column:
    """A milestone label without the white space around it, lower-cased."""
    return F.lower(trimmed(c))
