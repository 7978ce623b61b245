"""Row-level quality rules and the list of every rule a row breaks.

A rule is a (name, failed) pair where ``failed`` is a boolean column.  A rule
whose test evaluates to null passes, so tests must guard nulls explicitly where
a null should fail (see :func:`is_finite`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

REASONS_COLUMN = "rejection_reasons"

Rule = tuple[str, Column]


def is_finite(column: Column | str) -> Column:
    """True for a number that is not null, not NaN and not infinite; never null."""
    value = F.col(column) if isinstance(column, str) else column
    return F.coalesce(value.isNotNull() & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), F.lit(False))


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Names of every failed rule, in rule order; an empty list when all pass.

    Built as a concatenation of one conditional single-element array per rule,
    which keeps the projection inside whole-stage code generation (a lambda
    ``filter`` over the array would not).
    """
    empty = F.array().cast(T.ArrayType(T.StringType(), containsNull=False))
    parts = [F.when(failed, F.array(F.lit(name))).otherwise(empty) for name, failed in rules]
    if not parts:
        return empty
    return F.concat(*parts)


def passes_all(rules: Sequence[Rule]) -> Column:
    """True when no rule fails (a null test passes); never null.

    Equivalent to an empty :func:`failed_rules` list, but short-circuits at the
    first failure and builds no array, so it is the cheap way to filter.
    """
    condition = F.lit(True)
    for _, failed in rules:
        condition = condition & ~F.coalesce(failed, F.lit(False))
    return condition


def empty_reasons() -> Column:
    """The reasons of a row that breaks no rule: an empty list of text."""
    return F.array().cast(T.ArrayType(T.StringType(), containsNull=False))


def is_accepted(reasons: str = REASONS_COLUMN) -> Column:
    return F.size(F.col(reasons)) == 0


def is_rejected(reasons: str = REASONS_COLUMN, reason: str | None = None) -> Column:
    if reason is None:
        return F.size(F.col(reasons)) > 0
    return F.array_contains(F.col(reasons), F.lit(reason))
