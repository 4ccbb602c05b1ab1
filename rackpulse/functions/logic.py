"""Boolean and CASE WHEN expressions over multiple columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(or_, conditions)


def is_true(condition: Column) -> Column:
    """Return the condition, treating null as false."""
    return coalesce(condition, lit(False))


def first_match(cases: Iterable[tuple[Column, object]]) -> Column:
    """Return the result of the first case whose condition is true, or null if none match."""
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, when(*first))


def case_by_value(column_name: str, mapping: Mapping[object, object]) -> Column:
    """Look up the column's value in ``mapping``, returning null if there is no match."""
    return first_match(
        (col(column_name) == value, result) for value, result in mapping.items()
    )
