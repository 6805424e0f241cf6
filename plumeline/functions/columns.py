"""Small helpers for writing column expressions."""

import functools
import operator
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def all_of(conditions: Iterable[Column]) -> Column:
    return functools.reduce(operator.and_, conditions)


def any_of(conditions: Sequence[Column]) -> Column:
    """OR the conditions in a balanced tree to limit expression depth during planning. Return false if empty."""
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    return any_of(conditions[::2]) | any_of(conditions[1::2])


def all_not_null(*names: str) -> Column:
    """Check that none of the columns is null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return all_of(col(name).isNotNull() for name in names)


def is_true(condition: Column) -> Column:
    """Coalesce a null ``condition`` to false, so that it can be negated safely."""
    return coalesce(condition, lit(False))


def null_to_zero(column: ColumnOrName) -> Column:
    return coalesce(as_column(column), lit(0))
