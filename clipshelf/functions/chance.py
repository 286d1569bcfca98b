"""Deterministic sampling and shuffling based on a hash of a seed and a row's key columns.

Unlike ``rand()``, a hash does not depend on partitioning or row order, so a task that is retried
after an executor failure produces the same result.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    greatest,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)


def random_key(seed: int, salt: str, *key_columns: Column | str) -> Column:
    """Hash the seed and key columns to a uniform 64-bit integer. Different salts give independent values."""
    return xxhash64(lit(f"{salt}:{seed}"), *key_columns)


def random_position(key: Column, size: Column | str) -> Column:
    """Map a random key to a uniformly distributed position from 1 to ``size``."""
    return pmod(key, size) + 1


def random_positions(key: Column, size: Column, count: int) -> Column:
    """Sample an array of ``count`` positions from 1 to ``size``, uniformly and with replacement."""
    return array(*(random_position(xxhash64(key, lit(i)), size) for i in range(count)))


def distinct_positions(key: Column, size: Column, count: int) -> Column:
    """Sample up to ``count`` positions from 1 to ``size``, uniformly and without replacement.

    Returns all positions if ``size`` is less than ``count``. Uses Floyd's algorithm, which takes at most
    ``count`` steps regardless of ``size``.
    """

    def add_sample(acc: Column, upper_bound: Column) -> Column:
        position = random_position(xxhash64(key, upper_bound), upper_bound)
        return array_append(
            acc, when(array_contains(acc, position), upper_bound).otherwise(position)
        )

    upper_bounds = sequence(greatest(size - count + 1, lit(1)), size)
    return aggregate(upper_bounds, array().cast("array<bigint>"), add_sample)


def shuffle_array(values: Column, key: Column) -> Column:
    """Shuffle an array uniformly, using the random ``key`` as the seed."""
    keyed_values = transform(
        values, lambda value, index: struct(xxhash64(key, index), value.alias("value"))
    )
    return sort_array(keyed_values).getField("value")
