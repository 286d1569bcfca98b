"""Tests for reports that parse URLs, search phrases, titles and paths, using hand-computed expected rows."""

from clipshelf import Settings
from clipshelf.plans import reports
from tests.helpers import collect_tuples, write_inputs
from tests.rows import (
    CAPTCHA_HTML,
    clip,
    make_media_file,
    make_offer,
    product,
    make_results_html,
    make_search_page,
)


def test_link_identifier_parsers_agree_only_for_standard_url_format(report):
    links = [
        "https://market.example/product/1/0?x=/9",
        "/p/%31/./1",
        "https://market.example/1/2/",
        "lonely",
        None,
    ]
    products = [product(row, link=link) for row, link in enumerate(links)]
    columns = "product_row path_shop_id tail_shop tail_product agrees"
    assert report(reports.link_identifiers, columns, products=products) == [
        (0, 1, "1", "0", True),
        (1, None, "1", "1", False),
        (2, 2, "1", "2", False),
        (3, None, None, None, False),
        (4, None, None, None, False),
    ]


def test_search_urls_use_word_replacements_from_settings_file(spark, tmp_path):
    phrases = ["Red blue mug", "Red blue mug", "é a/b*~+", "reddish", None]
    inputs = write_inputs(
        tmp_path,
        products=[
            product(row, search_phrase=phrase) for row, phrase in enumerate(phrases)
        ],
    )
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(
        '[sites]\nsearch_url_prefix = "?q="\n[sites.word_swaps]\nred = "blue"\nblue = "red"\n'
    )
    assert collect_tuples(
        reports.search_requests(
            spark, inputs, settings=Settings.from_toml(str(settings_path))
        )
    ) == [
        ("Red blue mug", "blue red mug", "?q=blue%20red%20mug", 2),
        ("reddish", "reddish", "?q=reddish", 1),
        ("é a/b*~+", "é a/b*~+", "?q=%C3%A9%20a/b%2A~%2B", 1),
    ]


def test_media_inventory_treats_paths_literally_and_rounds_half_to_even(report):
    files = [
        make_media_file("clips/1.mp4", 524_288),
        make_media_file("shop/a.b%20.mp4", 2_621_440),
        make_media_file("Clips/2/3", 0),
    ]
    assert report(
        reports.media_inventory,
        "area file_name album size_mb is_held",
        media_files=files,
    ) == [
        ("clips", "1.mp4", "1", 0, True),
        ("old", "3", "3", 0, False),
        ("shop", "a.b%20.mp4", "b%20", 2, True),
    ]


def test_title_lead_words_preserves_case_and_accents_and_deduplicates_offers(report):
    offers = [
        make_offer(1, name="3-in-1 mug"),
        make_offer(1, name="3-in-1 mug"),
        make_offer(2, 2, name="🔥3 in\t1", shopid=None),
    ]
    offers += [
        make_offer(3, name="Café_x 語"),
        make_offer(4, name="!!"),
        make_offer(5, name=None),
    ]
    lead_word_counts = report(reports.title_lead_words, offers=offers)
    assert lead_word_counts == [
        ("", 2, 1, 1),
        ("3 in 1", 2, 2, 1),
        ("Café_x 語", 1, 1, 1),
    ]


def test_phrases_are_clustered_transitively_by_shared_videos_only(report):
    profile_url = "https://clips.example/@maker"
    urls_by_phrase = {
        "c": [clip(1)],
        "b": [clip(1), clip(2)],
        "a": [clip(2), profile_url],
        "d": [clip(3), profile_url],
        "e": [profile_url],
    }
    pages = [
        make_search_page(number, phrase, make_results_html(*urls))
        for number, (phrase, urls) in enumerate(urls_by_phrase.items())
    ]
    pages += [make_search_page(8, "d", CAPTCHA_HTML + make_results_html(clip(1)))]
    pages += [make_search_page(9, None, make_results_html(clip(1), clip(3)))]
    clusters = report(reports.phrase_clusters, search_pages=pages)
    assert clusters == [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1)]
