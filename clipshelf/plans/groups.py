"""Groups of products that are ready to be posted together, keyed by any catalog column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, sort_array

from clipshelf.functions.chance import random_key
from clipshelf.operators.joins import lookup
from clipshelf.operators.picks import top_n_per_key

_IS_AVAILABLE_SQL = "not is_uploaded and stock > 1"
_MIN_GROUP_SIZE = 3
_NO_LIMIT = 2**31 - 1


def find_available_groups(products: DataFrame, column: str) -> DataFrame:
    """Return each account's values of ``column`` that have at least three unposted products with stock above 1."""
    if column == "account" or column not in products.columns:
        raise ValueError(f"cannot group an account's products by {column!r}")
    groups = (
        products.filter(f"{_IS_AVAILABLE_SQL} and `{column}` is not null")
        .groupBy("account", column)
        .agg(F.count("*").alias("group_size"), F.min("product_row").alias("first_row"))
        .filter(f"group_size >= {_MIN_GROUP_SIZE}")
    )
    return lookup(
        groups,
        groups.groupBy("account").agg(F.count("*").alias("account_groups")),
        ["account"],
    )


def sample_groups(
    products: DataFrame, column: str, count: int = 1, seed: int = 0
) -> DataFrame:
    """Sample ``count`` groups per account uniformly without replacement and return their available products.

    A count of 0 or less selects all groups. Adds ``group_size``; ``account_groups``, the number of candidate
    groups; and ``pick_no``, which numbers the sampled groups by ascending ``column``.
    """
    count = count if count > 0 else _NO_LIMIT
    random_order = [random_key(seed, "groups", "account", column), column]
    sampled_groups = top_n_per_key(
        find_available_groups(products, column).drop("first_row"),
        ["account"],
        random_order,
        count,
        "pick_no",
    )
    ranked_groups = top_n_per_key(
        sampled_groups, ["account"], [column], count, "pick_no"
    )
    return lookup(
        products.filter(_IS_AVAILABLE_SQL), ranked_groups, ["account", column], "inner"
    )


def list_members(sampled_products: DataFrame, column: str) -> DataFrame:
    """Return one row per sampled group, with its ``product_row`` ids in ascending order as ``members``.

    A group's ids must fit in a single row; for very large groups, use ``sampled_products`` directly.
    """
    groups = sampled_products.groupBy("account", "pick_no", "account_groups", column)
    return groups.agg(sort_array(collect_list("product_row")).alias("members"))
