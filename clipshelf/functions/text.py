"""String expressions for titles, search phrases, keyword lists and hashtags."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    substring_index,
    translate,
    when,
)

_WORD_CHARACTERS = r"\p{L}\p{N}_"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def clean_title(name: Column | str) -> Column:
    """Remove everything except ASCII letters, digits and spaces from a listing name."""
    # Java matches the named ASCII class about ten times faster than the equivalent explicit ranges.
    return regexp_replace(name, r"[^\p{Alnum} ]+", "")


def tokenize_title(title: Column | str) -> Column:
    """Lowercase a title and split it on spaces, dropping empty tokens."""
    return array_remove(split(lower(title), " "), "")


def lead_words(name: Column | str, count: int = 3) -> Column:
    """Build a short label from the first ``count`` words (runs of Unicode letters, numbers and underscores)."""
    words = regexp_extract_all(null_to_empty(name), lit(f"[{_WORD_CHARACTERS}]+"), 0)
    return array_join(F.slice(words, 1, count), " ")


def search_phrase(
    shop_name: Column | str, title: Column | str, word_count: int = 7
) -> Column:
    """Build a product's video search phrase from its brand and the first ``word_count`` words of its clean title.

    The brand is the first word of the shop name, and is omitted if the title already starts with it.
    """
    brand = regexp_extract(null_to_empty(shop_name), r"(?U)\S+", 0)
    title_prefix = array_join(
        F.slice(array_remove(split(null_to_empty(title), " "), ""), 1, word_count), " "
    )
    starts_with_brand = lower(substring_index(title_prefix, " ", 1)) == lower(brand)
    return concat_ws(" ", when(~starts_with_brand, brand), title_prefix)


def keyword_list(typed: Column | str) -> Column:
    """Split user-entered, comma-separated keywords into an array, replacing hyphens with spaces.

    Input that contains only commas gives a single empty keyword, meaning one blank search.
    """
    keywords = regexp_replace(null_to_empty(typed), r"^,+\z", "")
    return split(translate(keywords, "-", " "), ",")


def hashtags(typed: Column | str) -> Column:
    """Format a comma-separated list as hashtags: ``'a-b,c'`` gives ``'#ab #c'``; null or empty gives ``''``."""
    tags = concat(lit("#"), regexp_replace(translate(typed, "-", ""), ",", " #"))
    return when(length(typed) > 0, tags).otherwise("")
