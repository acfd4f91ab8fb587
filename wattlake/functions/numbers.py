"""Shared numeric helpers for computing statistics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    count,
    greatest,
    lit,
    nanvl,
    pmod,
    shiftright,
    sqrt,
    stddev_samp,
    when,
)

# Differences below this are floating-point noise, since prices have five decimal places.
EPSILON = 1e-9


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null so it does not propagate through aggregates."""
    return nanvl(value, lit(None).cast("double"))


def snap_to_zero(value: Column) -> Column:
    """Replace values within ``EPSILON`` of zero with exactly 0."""
    return when(F.abs(value) < EPSILON, 0.0).otherwise(value)


def has_variation(value: Column | str) -> Column:
    """Return whether a group's values differ. This is exact, unlike a variance check."""
    return F.min(value) < F.max(value)


def sample_std(value: Column | str) -> Column:
    """Compute the sample standard deviation: null for one value, exactly 0 for constant values."""
    return when(has_variation(value), stddev_samp(value)).when(count(value) > 1, 0.0)


def mean_absolute_error(error: Column) -> Column:
    """Compute a group's mean absolute error (MAE), ignoring nulls."""
    return avg(F.abs(error))


def root_mean_square_error(error: Column) -> Column:
    """Compute a group's root mean square error (RMSE), ignoring nulls.

    The result is clamped to at least the MAE, as rounding can make it lower when errors are equal.
    """
    return greatest(sqrt(avg(error * error)), mean_absolute_error(error))


def bitmap_word_index(value: Column | str) -> Column:
    """Return the index of the 64-bit word that a value's ``bitmap_bit_mask`` applies to."""
    return shiftright(value, 6)


def bitmap_bit_mask(value: Column) -> Column:
    """Return a 64-bit mask with bit ``value mod 64`` set.

    Combining masks with ``bit_or`` stores a set of small integers in a fixed-width bitmap, so
    distinct hours or positions can be counted with ordinary partial aggregation.
    """
    bit_position = pmod(value, lit(64)).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_position)
