"""String and array column expressions shared by several operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Inside a lambda, Spark re-evaluates an expression for every reference and every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(_WORD_PATTERN)).cast("long")


def array_sum(numbers: Column) -> Column:
    """Return the sum of an array as a double."""
    return F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)


def running_totals(numbers: Column) -> Column:
    """Return the cumulative sums of an integer array.

    Appending to an array copies it, which would take quadratic time. This uses a Hillis-Steele
    scan instead: log n passes, each adding to every element the one 2^step positions before it.
    """

    def apply_scan_step(acc: Column, step: Column) -> Column:
        offset = F.pow(F.lit(2), step).cast("int")
        return F.transform(acc, lambda x, i: x + F.zeroifnull(F.get(acc, i - offset)))

    def get_scan_steps(values: Column) -> Column:
        return F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))

    return let(
        numbers,
        lambda values: F.aggregate(get_scan_steps(values), values, apply_scan_step),
    )
