"""Statistical column expressions built from partial aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    collect_list,
    collect_set,
    count,
    count_if,
    flatten,
    lit,
    log2,
    shiftright,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

_EXACT_DECIMAL_TYPE = "decimal(38,0)"


def total(col: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when the group has no values."""
    return coalesce(F.sum(col), lit(0))


def array_sum(array_col: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(array_col, lit(0).cast("bigint"), lambda acc, x: acc + x)


def fraction_where(condition: Column) -> Column:
    """Return the fraction of a group's rows for which ``condition`` is true."""
    return try_divide(count_if(condition), count("*"))


def exact_square(col_name: str) -> Column:
    """Square an integer column as a decimal, so sums avoid overflow and precision loss."""
    value = F.col(col_name).cast(_EXACT_DECIMAL_TYPE)
    return value * value


def split_square(col_name: str) -> dict[str, Column]:
    """Split a 16-bit integer's square into high and low bits, which sum faster than a decimal."""
    square = F.col(col_name) * F.col(col_name)
    return {"squares_high": shiftright(square, 16), "squares_low": square % 2**16}


def combine_square_sums() -> Column:
    """Reconstruct the exact sum of squares from the summed :func:`split_square` columns."""
    return F.col("squares_high").cast("decimal(20,0)") * 2**16 + F.col("squares_low")


def sample_std(count_col: str, sum_col: str, sum_of_squares: Column) -> Column:
    """Compute the sample standard deviation from integer sums; null for fewer than two values.

    The subtraction is exact, so identical values yield exactly 0 regardless of the count.
    """
    n = F.col(count_col)
    numerator = n.cast(_EXACT_DECIMAL_TYPE) * sum_of_squares - exact_square(sum_col)
    return when(n > 1, sqrt(numerator.cast("double") / n / (n - 1)))


def entropy_bits(counts: Column) -> Column:
    """Compute the Shannon entropy of a group with one row of ``counts`` per distinct value.

    Null counts are ignored, and fewer than two distinct values yield exactly 0.
    """
    n = F.sum(counts)
    entropy = log2(n) - F.sum(counts * log2(counts)) / n
    return when(count(counts) > 1, entropy).otherwise(0.0)


def collect_sorted_set(col: Column | str) -> Column:
    """Collect sorted distinct non-null values. For low-cardinality columns like ports or flags."""
    return sort_array(collect_set(col))


def collect_sorted_union(array_col: Column | str) -> Column:
    """Collect the distinct elements of all arrays in a group, in ascending order."""
    return sort_array(array_distinct(flatten(collect_list(array_col))))


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return the non-null value with the highest count in a group; ties go to the smallest."""
    sort_key = struct(
        (-F.col(count_col)).alias("rank"), F.col(value_col).alias("value")
    )
    return F.min(when(F.col(value_col).isNotNull(), sort_key))["value"]
