"""Row-level expressions over multiple columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, col, lit, when


def quoted(name: str) -> str:
    """Quote a column or table name with backticks so that Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(or_, conditions, lit(False))


def differs_from(other: Column, columns: Iterable[str]) -> Column:
    """Check whether any column differs from the same-named field in ``other``, using null-safe equality."""
    return any_of(~col(quoted(name)).eqNullSafe(other[name]) for name in columns)


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array with the names of the conditions that are true, in input order."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )
