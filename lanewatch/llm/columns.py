"""Native column expressions for operators that avoid Python UDFs."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    greatest,
    lit,
    log2,
    sequence,
    sha2,
    size,
    transform,
    translate,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array using ``combine``.

    The stride doubles at each step. Appending to an array instead would take quadratic time.
    """

    def apply_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    steps = sequence(lit(0), log2(greatest(size(values), lit(1))).cast("int"))
    return aggregate(steps, values, apply_step)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def array_sha256(values: Column | str) -> Column:
    """Return the SHA-256 hex digest of an array's comma-joined elements."""
    values = col(values) if isinstance(values, str) else values
    return sha2(array_join(values.cast("array<string>"), ","), 256)
