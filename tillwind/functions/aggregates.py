"""Aggregates with the null handling and precision that the reports need."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(column: Column | str) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return F.zeroifnull(F.sum(column))


def mean(column: Column | str) -> Column:
    """Return the mean as a double. Spark's `avg` adds only four digits of scale to a decimal."""
    return F.try_divide(F.sum(column), F.count(column)).cast("double")


def collect_sorted_set(column: Column | str) -> Column:
    """Return sorted, distinct non-null doubles. `collect_set` alone does not deduplicate NaNs."""
    return F.sort_array(F.array_distinct(F.collect_set(column)))
