"""Test dictionary-based term replacement against a naive reference implementation."""

import random

import pytest

from clipshelf.functions.dictionary import replace_terms
from tests.helpers import evaluate


def reference_replace_words(text: str, replacements: dict[str, str]) -> str:
    def is_word_char(pos: int) -> bool:
        return 0 <= pos < len(text) and (text[pos].isalnum() or text[pos] == "_")

    result, pos = "", 0
    while pos < len(text):
        match_ends = [
            end
            for end in range(pos + 1, len(text) + 1)
            if text[pos:end].lower() in replacements and not is_word_char(end)
        ]
        if match_ends and not is_word_char(pos - 1):
            result, pos = (
                result + replacements[text[pos : match_ends[-1]].lower()],
                match_ends[-1],
            )
        else:
            result, pos = result + text[pos], pos + 1
    return result


def run_word_replacement(spark, replacements, *texts: str | None) -> list[str | None]:
    return evaluate(spark, lambda text: replace_terms(text, replacements), texts)


def test_large_dictionary_matches_reference(spark):
    rng = random.Random(7)
    terms = sorted(
        {"".join(rng.choices("abcé𐐨 -.", k=rng.randint(1, 7))) for _ in range(6000)}
    )
    replacements = {term: rng.choice(terms) for term in terms}
    texts = [
        "".join(rng.choices("abcABéÉ𐐀𐐨_😀   -.\n", k=rng.randint(0, 50)))
        for _ in range(400)
    ]
    assert len(replacements) > 3000 and run_word_replacement(
        spark, replacements, *texts
    ) == [reference_replace_words(text, replacements) for text in texts]


def test_replacement_is_single_pass_and_prefers_longest_match(spark):
    replacements = [
        ("hot", "cold"),
        ("cold", "hot"),
        ("hot dog", "snack"),
        ("very", ""),
    ]
    texts = [
        "Hot and COLD",
        "hot dog, hot dogs",
        "very shot",
        "",
        None,
        "cold " * 100_000,
    ]
    assert run_word_replacement(spark, replacements, *texts) == [
        "cold and hot",
        "snack, cold dogs",
        " shot",
        "",
        None,
        "hot " * 100_000,
    ]
    assert run_word_replacement(spark, {}, "hot", None) == ["hot", None]


def test_matches_whole_words_only_and_treats_replacement_as_literal(spark):
    assert run_word_replacement(
        spark, {"ñ.a": r"$1\x"}, "Ñ.A ñ.a,ñxa éñ.a 𝐁ñ.a ñ.a_"
    ) == [r"$1\x $1\x,ñxa éñ.a 𝐁ñ.a ñ.a_"]
    assert run_word_replacement(
        spark, {"ΟΔΌΣ": "way", "maß": "size"}, "οδός MAẞ mass"
    ) == ["way size mass"]


@pytest.mark.parametrize("swaps", [{"": "a"}, {"hot": "a", "HOT": "b"}])
def test_rejects_empty_or_conflicting_terms(swaps):
    with pytest.raises(ValueError, match="empty or has two"):
        replace_terms("text", swaps)
