"""Single-pass replacement of any number of terms in a string, executed in the JVM.

The terms are compiled into one trie-based regex, so the cost at each word boundary depends on the match length
rather than the number of terms. Replacements are looked up in a hash table embedded in the query plan.
"""

import json
from collections import defaultdict
from collections.abc import Iterable, Mapping
from functools import cache
from itertools import groupby
from os.path import commonprefix
from zlib import crc32

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    from_json,
    lit,
    regexp_extract_all,
    translate,
    try_element_at,
    zip_with,
)

# Java's lookbehind only handles surrogate pairs if the pattern itself contains one, hence the bold A.
_WORD_CHARACTER = "[\\p{L}\\p{N}_\N{MATHEMATICAL BOLD CAPITAL A}]"

# All cased characters are in the first two Unicode planes.
_CASED_CODE_POINTS = 0x20000
_TERMS_PER_BUCKET = 4


def _fold_case(character: str) -> str:
    """Case-fold a character to a single canonical character."""
    upper = character.upper()
    return (upper if len(upper) == 1 else character).lower()[0]


@cache
def _get_case_variants() -> Mapping[str, str]:
    variants = defaultdict(str)
    for character in map(chr, range(_CASED_CODE_POINTS)):
        if _fold_case(character) != character:
            variants[_fold_case(character)] += character
    return dict(variants)


def _case_insensitive_pattern(text: str) -> str:
    char_classes = (
        character + _get_case_variants().get(character, "") for character in text
    )
    return "".join(
        "[" + "".join(f"\\x{{{ord(variant):X}}}" for variant in variants) + "]"
        for variants in char_classes
    )


def _trie_pattern(terms: list[str]) -> str:
    """Build a trie-based regex that prefers the longest match. ``terms`` must be sorted and distinct."""
    prefix = commonprefix(terms)
    suffixes = [term[len(prefix) :] for term in terms]
    branches = [
        _trie_pattern(list(group))
        for _, group in groupby(filter(None, suffixes), lambda suffix: suffix[0])
    ]
    return _case_insensitive_pattern(prefix) + (
        f"(?:{'|'.join(branches)}){'?' if '' in suffixes else ''}" if branches else ""
    )


def _lookup_replacement(match: Column, replacements: Mapping[str, str]) -> Column:
    """Look up a match in ``replacements``, which is keyed by case-folded term; null if it is not found."""
    buckets = [{} for _ in range(len(replacements) // _TERMS_PER_BUCKET + 1)]
    for term, replacement in replacements.items():
        buckets[crc32(term.encode()) % len(buckets)][term] = replacement
    hash_table = from_json(lit(json.dumps(buckets)), "array<map<string, string>>")
    variants = "".join(
        _get_case_variants().get(character, "")
        for character in sorted(set("".join(replacements)))
    )
    term = translate(match, variants, "".join(map(_fold_case, variants)))
    return try_element_at(hash_table[(F.crc32(term) % len(buckets)).cast("int")], term)


def replace_terms(
    text: Column | str, replacements: Mapping[str, str] | Iterable[tuple[str, str]]
) -> Column:
    """Replace case-insensitive, whole-word matches of each term with its literal replacement.

    A match must not be adjacent to a letter, number or underscore; a term may contain several words. If several terms
    match at the same position, the longest is used and scanning resumes after it. Replacements are not rescanned, so
    two terms can be swapped. Raises ``ValueError`` if a term is empty or has conflicting replacements.
    """
    term_map = {}
    for term, replacement in (
        replacements.items() if isinstance(replacements, Mapping) else replacements
    ):
        if (
            not term
            or term_map.setdefault("".join(map(_fold_case, term)), replacement)
            != replacement
        ):
            raise ValueError(f"the term {term!r} is empty or has two stand-ins")
    if not term_map:
        return concat(text)
    term_pattern = f"(?<!{_WORD_CHARACTER})({_trie_pattern(sorted(term_map))})(?!{_WORD_CHARACTER})"
    gaps, matches = (
        regexp_extract_all(text, lit(rf"(?s)(.*?)(?:{term_pattern}|\z)"), group)
        for group in (1, 2)
    )
    parts = zip_with(
        gaps,
        matches,
        lambda gap, match: concat_ws("", gap, _lookup_replacement(match, term_map)),
    )
    return array_join(parts, "")
