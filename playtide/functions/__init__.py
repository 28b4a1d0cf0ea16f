"""Column expressions that run in the JVM and are independent of the session time zone and ANSI mode."""

from collections.abc import Callable
from functools import cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def built_once[R](build: Callable[..., R]) -> Callable[..., R]:
    """Memoize the expressions returned by `build` per SparkContext. Arguments must be positional and hashable.

    Building a large expression takes thousands of JVM calls, which a stream would repeat for every micro-batch.
    """
    cached_build = cache(lambda sc, *args: build(*args))
    return wraps(build)(lambda *args: cached_build(SparkContext.getOrCreate(), *args))


def with_pushdown_barrier(column: ColumnOrName) -> Column:
    """Block predicate pushdown so filters don't recompute an expensive column. Use at most once per `select`.

    Catalyst inlines a projected expression into every filter it pushes down, including null checks inferred from
    joins, but cannot push a filter below the generator it depends on. Filters on other columns are unaffected.
    """
    return F.explode(F.array(column))
