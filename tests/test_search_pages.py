"""Test parsing of saved search pages. All HTML is synthetic, and some is intentionally malformed."""

from html.parser import HTMLParser

from hypothesis import given
from hypothesis import strategies as st

from clipshelf import Sites
from clipshelf.plans.search import parse_search_results
from tests.helpers import make_df, collect_tuples
from tests.rows import (
    CAPTCHA_HTML,
    PANEL_HTML,
    clip,
    make_results_html,
    make_search_page,
)

SITES = Sites()

HTML_FRAGMENTS = [
    PANEL_HTML,
    "<DIV class='x' ID = 'tabs-0-panel-search_video'>",
    '<div aria-controls="tabs-0-panel-search_video">',
    '<span id="verify-ele">',
    "<div>",
    "<div\nclass=tile>",
    "<divider>",
    "</div>",
    "</DIV >",
    f'<a href="{clip(1)}">',
    f"<A\n HREF = '{clip(2)}?a=1&amp;amp;b=&#50;&#x33;&eacute;&sol;&#x1F600;'>",
    f"<a href={clip(3)}/ tabindex=-1>",
    f'<a title="more > less" data-href="{clip(4)}" download href="{clip(5)}">',
    f"<a title=' href=\"{clip(6)}\"'>",
    '<a href="https:&#47;&#47;clips.example/&commat;coded">',
    '<a href="HTTPS://clips.example/@shouting">',
    f'<abbr href="{clip(7)}">',
    f"<img alt='<a href=\"{clip(8)}\"></div>'>",
    f'<!-- <a href="{clip(9)}"></div>{CAPTCHA_HTML} -->',
    f"<script>show('<!-- <a href=\"{clip(10)}\"></div>')</script>",
    f"<style>#verify-ele{{}} {CAPTCHA_HTML}</style>",
    "it's 1 < 2 ",
]


class ReferenceLinkParser(HTMLParser):
    """Reference implementation of link extraction using the standard library's HTML parser."""

    def __init__(self, html: str):
        super().__init__()
        self.depth, self.links = 0, None
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        attributes = dict(attrs)
        if tag == "div" and self.depth:
            self.depth += 1
        elif (
            tag == "div"
            and self.links is None
            and attributes.get("id") == SITES.results_panel_id
        ):
            self.depth, self.links = 1, []
        elif (
            tag == "a"
            and self.depth
            and attributes.get("href", "").startswith(SITES.video_url_prefix)
        ):
            self.links.append(attributes["href"])

    def handle_endtag(self, tag):
        if tag == "div" and self.depth:
            self.depth -= 1


def read(spark, pages: list[str | None], sites: Sites = SITES) -> list[tuple]:
    pages_df = make_df(
        spark,
        "search_pages",
        [make_search_page(i, "mug", html) for i, html in enumerate(pages)],
    )
    return [
        row[1:]
        for row in collect_tuples(
            parse_search_results(pages_df, sites), "request_id", "outcome", "links"
        )
    ]


@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), min_size=15).map("".join), min_size=30
    )
)
def test_extracted_links_match_reference_parser(spark, pages):
    pages += [
        PANEL_HTML + "<div>" * 3 + page for page in [*pages, "".join(HTML_FRAGMENTS)]
    ]
    assert [links for _, links in read(spark, pages)] == [
        ReferenceLinkParser(page).links for page in pages
    ]


def test_pages_are_classified_by_first_matching_outcome(spark):
    results_html = make_results_html(clip(1))
    assert read(
        spark,
        [
            results_html + CAPTCHA_HTML,
            CAPTCHA_HTML,
            "<p>",
            None,
            make_results_html(),
            results_html,
        ],
    ) == [
        ("captcha", None),
        ("captcha", None),
        ("no_panel", None),
        ("no_panel", None),
        ("no_links", []),
        ("with_links", [clip(1)]),
    ]


def test_extracts_complete_links_from_truncated_pages(spark):
    prefix = f'{PANEL_HTML}<a href="{clip(1)}">'
    suffixes = [
        "",
        f'<a href="{clip(2)}',
        f'<!-- <a href="{clip(2)}">',
        f'<script><a href="{clip(2)}">',
    ]
    assert (
        read(spark, [prefix + suffix for suffix in suffixes])
        == [("with_links", [clip(1)])] * 4
    )


def test_long_pages_and_tags_are_fully_parsed(spark):
    urls = [clip(i) for i in range(5000)]
    long_tag_html = (
        f"{PANEL_HTML}<a {'data-x=1 ' * 50_000}href='{clip(1)}'>" + "<a " * 50_000
    )
    assert read(spark, [make_results_html(*urls), long_tag_html]) == [
        ("with_links", urls),
        ("with_links", [clip(1)]),
    ]


def test_supports_custom_site_settings(spark):
    sites = Sites(
        video_url_prefix="/watch/", results_panel_id="hits", captcha_id="robot"
    )
    page = '<div id="hits"><a href="/watch/1"><a href="/about">'
    assert read(spark, [page, page + '<div id="robot">'], sites) == [
        ("with_links", ["/watch/1"]),
        ("captcha", None),
    ]


def test_character_references_are_decoded_using_html_attribute_rules(spark):
    encoded_to_decoded = {
        "&#38x&#x26&amp": "&x&&",
        "&amp/&check;&NotEqualTilde;&#150;&#129;": "&/✓\u2242\u0338–\x81",
        "?a&copy=1&ampx&check&nothing;&;&#;&#x": "?a&copy=1&ampx&check&nothing;&;&#;&#x",
        "&#0;&#xD800;&#99999999999999;&#0000000000065;": "\ufffd\ufffd\ufffdA",
    }
    page = make_results_html(
        *(f"https://clips.example/&#64u/{text}" for text in encoded_to_decoded)
    )
    assert read(spark, [page]) == [
        (
            "with_links",
            [
                f"https://clips.example/@u/{text}"
                for text in encoded_to_decoded.values()
            ],
        )
    ]
