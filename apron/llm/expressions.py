"""Native Spark expression helpers for text processing, all subquadratic in text length."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BYTES_PER_POINT = 4


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once even if a lambda references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def index_range(count: Column, step: int = 1) -> Column:
    """Return ``range(0, count, step)`` as an array; empty if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1, F.lit(step))).otherwise(
        F.array()
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, such as a cumulative sum, in log2(n) passes."""

    def scan_step(acc: Column, power: Column) -> Column:
        stride = F.pow(2, power).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(array: Column) -> Column:
        n_passes = F.ceil(F.log2(F.size(array) + 1)).cast("int")
        return F.aggregate(index_range(n_passes), array, scan_step)

    return let(values, scan)


def code_points(text: Column) -> Column:
    """Encode text as fixed-width UTF-32, so that slicing needn't scan from the start."""
    return F.encode(F.make_valid_utf8(text), "UTF-32")


def slice_code_points(encoded: Column, start: Column, length: Column | int) -> Column:
    """Slice ``length`` code points from ``code_points`` output at zero-based offset ``start``."""
    return F.substring(encoded, start * BYTES_PER_POINT + 1, length * BYTES_PER_POINT)


def text_between(encoded: Column, start: Column, end: Column) -> Column:
    """Decode the range ``[start, end)`` of ``code_points`` output to a string."""
    # A leading space stops the decoder from treating an initial U+FEFF as a byte order mark.
    padded = F.concat(
        code_points(F.lit(" ")), slice_code_points(encoded, start, end - start)
    )
    return F.substr(F.decode(padded, "UTF-32"), F.lit(2))


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def with_struct_fields(
    df: DataFrame, struct_expr: Column, names: Sequence[str]
) -> DataFrame:
    """Add the named fields of an expensive struct as columns, replacing any of the same name."""
    temp_col = unique_column_name(df, "_record")
    # Spark inlines projected expressions into later filters, but not a generator's input.
    struct_df = df.withColumn(temp_col, F.explode_outer(F.array(struct_expr)))
    return struct_df.withColumns({name: F.col(temp_col)[name] for name in names}).drop(
        temp_col
    )
