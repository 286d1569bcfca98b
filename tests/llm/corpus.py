"""Small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import make_df, records

EDGE_CASE_TEXTS = [None, "", " \t\n", "\n\n", "x", "né 😀 語\x00", "a\r\nb\r\n"]

# Names that the operators use for internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "digest",
    "text_hash",
    "text_digest",
    "node",
    "place",
    "block",
    "_block",
    "count",
    "a.b `c`",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng: random.Random, num_words: int) -> str:
    syllables = ["ba", "de", "fi", "go", "ku", "la", "mé", "no", "pi", "ra", "so", "tu"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a multi-partition DataFrame of ids and texts, with added columns to test for name collisions."""
    return with_conflicting_columns(
        make_df(spark, f"doc_id bigint, text string{extra_schema}", rows).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def collect_checked_rows(df: DataFrame) -> list[dict]:
    """Assert that the conflicting columns are unchanged and return all rows without them."""
    rows = records(df)
    assert set(CONFLICTING_COLUMNS) <= set(df.columns) and len(set(df.columns)) == len(
        df.columns
    )
    assert all(row.pop(name) == "mine" for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def reference_connected_components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the lowest id in its connected component, using a naive reference algorithm."""
    labels = {node: node for node in node_ids}
    for left, right in edges:
        low, high = sorted([labels[left], labels[right]])
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels
