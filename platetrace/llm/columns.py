"""Shared Spark SQL expressions and collision-free names for temporary columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def row_key(doc_id: str, text: str) -> Column:
    """Build a non-null join key that is equal for rows with the same id and text."""
    return F.concat_ws(":", F.col(doc_id), F.hex(F.xxhash64(text_or_empty(text))))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``func``, avoiding per-element re-evaluation inside lambdas."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a cumulative sum or maximum.

    The stride doubles on each pass. Appending to an accumulator instead would take quadratic time.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def prefix_scan(array: Column) -> Column:
        passes = F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))
        return F.aggregate(
            F.transform(passes, lambda n: F.pow(2, n).cast("int")), array, scan_step
        )

    return bind(values, prefix_scan)
