"""Generate a full set of small input tables covering the edge cases the schemas allow.

All data is synthetic, and much of it is intentionally malformed. Values are drawn from short lists to force
key collisions and sort ties; ids include negative and widely spaced values and straddle block boundaries.
"""

from random import Random

from clipshelf.schemas import ITEM_CARD
from tests import rows
from tests.helpers import timestamp_at
from tests.rows import CAPTCHA_HTML, PANEL_HTML, clip, product_url

NAN, INFINITY = float("nan"), float("inf")

ACCOUNTS = ["ann", "ann", "ann", "007", "", "é/x %41+b"]
KEYWORDS = ["mug", "Mug", "red cup", "é", "", "hat", "pen", "toy"]
TITLES = [
    "Acme mug",
    " ACME  Mug ",
    "3-in-1 Kéy_ring ✨ of a very long name indeed",
    "日本 ½\u00a0cup\n",
    "long " * 30,
    "  ",
    "NA",
    "",
    None,
]
SHOP_NAMES = [
    "Acme Store",
    " acme\u00a0x",
    'Q "q", \\z\\',
    "a\r\nb\rc\n",
    " #x ",
    "null",
    "",
    None,
]
PHRASES = [
    "Acme mug",
    "acme mug",
    "sexy SEXY,sexy_ ésexy 𝐀sexy",
    "a/b~c*d(e)+%",
    "Q NA",
    "x",
    "",
    None,
]
HASHTAGS = ["#a #b", "#😀" * 38, "#x" * 42, "#y" * 200, "", None]
RATES = [
    "7%",
    "7%",
    "12%",
    "10%",
    "3%",
    "2.5%",
    "4,5%",
    "0.0",
    "-5%",
    "1 0",
    "n/a",
    "9" * 18,
    "0" * 19,
    "٣",
    None,
]
PRICES = [
    "2500000",
    "999999999",
    "1000000000",
    "1.250.000.000",
    "-1",
    "0",
    "9" * 18,
    "9" * 19,
    "",
    None,
]
LINKS = [product_url(shop, item) for shop in (1, 2, 3) for item in range(1, 7)] + [
    product_url(1, 1) + "?from=a/b#top",
    product_url(1, 2) + "/./",
    product_url(9, 9),
    product_url(2**63, 1),
    "https://market.example/product/001/3",
    "https://market.example/product/1%2F2",
    "https://market.example/a+b c%20%zz%/2/5",
    "https://market.example?x=/1/2",
    "/product/3",
    "word",
    "",
    None,
]
CLIPS = [
    clip(clip_id, creator)
    for clip_id in range(1, 9)
    for creator in ("maker", "m%C3%A9")
]
VIDEO_URLS = CLIPS + [
    clip(1) + "/",
    clip(2) + "?a=1",
    clip(3) + ".x",
    "https://clips.example/@maker",
    "",
    None,
]
COMMISSIONS = [
    1.75,
    1.75,
    1.76,
    9.5,
    120.0,
    0.0,
    -3.0,
    0.1 + 0.2,
    NAN,
    INFINITY,
    -INFINITY,
    None,
]
FLAGS = [False, False, False, True, None]
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "<html>",
    "null",
    "3",
    "[]",
    '{"data":null}',
    '{"data":{"list":{}}}',
    '{"data":{"list":[',
]
MALFORMED_BODIES += [
    rows.make_response_body() + "}",
    "[" + rows.make_response_body() + "]",
    rows.make_response_body().replace('"', "'"),
]


class _RowGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.pick = self.random.choice
        self.run_ids = self.ids(8)
        self.run_accounts = {run_id: self.pick(ACCOUNTS) for run_id in self.run_ids}
        self.publish_ids = self.ids(14)
        self.attempt_ids = self.ids(90)

    def ids(self, count: int) -> list[int]:
        boundaries = (-(2**41), 0, 2**16, 2**17, 2**40, 2**55)
        return self.random.sample(
            [
                boundary + offset
                for boundary in boundaries
                for offset in range(-count, count)
            ],
            count,
        )

    def moment(self):
        minutes = self.pick([0, 10, 30, 60, 90, 100, 24 * 60, 72 * 60, 168 * 60])
        return timestamp_at(minutes=minutes, microseconds=self.pick([0, 0, 0, -1, 1]))

    def delivered(self, events: list[dict]) -> list[dict]:
        """Return the events in random order, with duplicates added."""
        events = events + self.random.choices(events, k=len(events) // 4)
        return self.random.sample(events, len(events))

    def listing(self) -> dict:
        shop_video = {
            "default_format": {"url": "https://cdn.example/v/a%20b+c.mp4?q=1"}
        }
        listing = rows.listing(
            item_id=self.pick([1, 1, 1, 2, 3, 5, 10, None]),
            product_link=self.pick(
                LINKS + [product_url(4, item) for item in range(12)]
            ),
            seller_commission_rate=self.pick(RATES + ["8%"] * 10),
            default_commission_rate=self.pick(RATES + ["3%"] * 20),
            name=self.pick(TITLES + ["Acme mug"] * 3),
            shopid=self.pick([1, 2, 3, None]),
            shop_name=self.pick(SHOP_NAMES + ["Acme Store"] * 5),
            price=self.pick(PRICES + ["2500000"] * 15),
            stock=self.pick([9, 10, 99, -1, None] + [100, 2**63 - 1] * 9),
            shop_rating=self.pick([4.0, 4.49, NAN, None] + [4.5, 4.8, INFINITY] * 6),
            historical_sold=self.pick([29, 0, -1, None] + [30, 100, 2**63 - 1] * 6),
            video_info_list=self.pick(
                [None, [], [None, shop_video], [{}], [shop_video]]
            ),
        )
        return self.pick([listing] * 20 + [listing | {ITEM_CARD: None}])

    def collect_runs(self) -> list[dict]:
        return [
            rows.make_collect_run(
                run_id,
                account=self.run_accounts[run_id],
                keywords=self.pick(["mug,red-cup", "mug,,mug,", ",,", "-", "", None]),
                offer_limit=self.pick([None, -3, 0, 2, 50, 120, 260]),
                hashtags=self.pick(["a-b,c", "-", ", x,", "", None]),
                headed=self.pick(FLAGS),
            )
            for run_id in self.run_ids[1:]
        ]

    def offers(self) -> list[dict]:
        metadata_rows = [
            {
                "offer_id": offer_id,
                "run_id": self.pick(self.run_ids[:4]),
                "account": self.pick(ACCOUNTS + ["newcomer"]),
                "keyword": self.pick(KEYWORDS),
                "fetched_at": self.moment(),
            }
            for offer_id in self.ids(300)
        ]
        return self.delivered([metadata | self.listing() for metadata in metadata_rows])

    def offer_pages(self) -> list[dict]:
        pages = []
        for run_id in self.run_ids:
            for keyword_pos in range(3):
                for page_no in self.pick(
                    [[0, 1, 2], [0, 1, 2], [-1, 0, 1], [0, 2, 2**31 - 1], [1], [-2]]
                ):
                    valid_body = rows.make_response_body(
                        *(
                            self.pick([self.listing()] * 9 + [None])
                            for _ in range(self.pick([0, 4, 8]))
                        )
                    )
                    body = self.pick([valid_body] * 3 + [self.pick(MALFORMED_BODIES)])
                    pages.append(
                        rows.make_offer_page(
                            page_no, body, run_id=run_id, keyword_pos=keyword_pos
                        )
                    )
        return self.delivered(pages)

    def search_html(self) -> str | None:
        link_templates = [
            '<div><a href="{}">x</a></div>',
            "<A title='a > b'\nHREF = '{}?a=1&amp;b=2'>",
            '<a data-href="https://clips.example/@no" href={} tabindex=-1>',
            '<!-- <a href="{}"></div> -->',
            "<script>show('<a href=\"{}\"></div>')</script>",
            '<a href="/tag/{}">',
            '</div><a href="{}">',
        ]
        urls = CLIPS + [clip(clip_id) for clip_id in range(20, 120)]
        panel = PANEL_HTML + "".join(
            self.pick(link_templates).format(self.pick(urls))
            for _ in range(self.pick([0, 3, 6]))
        )
        return self.pick(
            [panel + "</div>"] * 6
            + [panel, panel + CAPTCHA_HTML, "<p>nothing</p>", "", None]
        )

    def search_pages(self) -> list[dict]:
        pages = []
        for request_id in self.ids(90):
            run_id = self.pick(self.run_ids)
            page = rows.make_search_page(
                request_id, self.pick(PHRASES + PHRASES[:1] * 3), self.search_html()
            )
            pages.append(
                page
                | {
                    "run_id": run_id,
                    "account": self.run_accounts[run_id],
                    "fetched_at": self.moment(),
                }
            )
        return self.delivered(pages)

    def related_pages(self) -> list[dict]:
        pages = []
        for lookup_id in self.ids(60):
            item_id = self.random.randrange(45)
            related_items = [
                {
                    "shopid": self.pick([1] * 9 + [None]),
                    "itemid": item_id + self.pick([-1, 0, 1, 1, 2]),
                }
                for _ in range(2)
            ]
            data = self.pick(
                [{"items": related_items}] * 9
                + [{"items": [None, *related_items]}, {"items": []}, {}, None]
            )
            request = {
                "shop_id": self.pick([1, 2, None]),
                "item_id": self.pick([item_id] * 12 + [None]),
            }
            pages.append(
                request
                | {"lookup_id": lookup_id, "fetched_at": self.moment(), "data": data}
            )
        return self.delivered(pages)

    def products(self) -> list[dict]:
        return [
            rows.product(
                row,
                account=self.pick(ACCOUNTS),
                keyword=self.pick(KEYWORDS[:5] + [None]),
                hashtags=self.pick(HASHTAGS),
                search_phrase=self.pick(PHRASES),
                link=self.pick(LINKS),
                title=self.pick(TITLES),
                shop_name=self.pick(SHOP_NAMES),
                stock=self.pick([0, 1, 2, 2, 5, 2**63 - 1, None]),
                est_commission=self.pick(COMMISSIONS),
                price=self.pick([25.0, 25.0, 25.0, 1e-300, -1.0, NAN, INFINITY, None]),
                seller_rate=self.pick([7, 7, 7, 2**63 - 1, None]),
                rating=self.pick([4.5, 5.0, NAN, None]),
                shop_id=self.pick([1, 1, 1, 2, 3, 4, 5, 6, None]),
                product_id=self.pick([1, 2, 3, 5, 20, None]),
                is_uploaded=self.pick(FLAGS),
            )
            for row in self.ids(200)
        ]

    def videos(self) -> list[dict]:
        return [
            rows.make_video(
                row,
                account=self.pick(ACCOUNTS + ["newcomer"]),
                video_url=self.pick(VIDEO_URLS),
                search_phrase=self.pick(PHRASES),
                link=self.pick(LINKS),
                is_uploaded=self.pick(FLAGS),
            )
            for row in self.ids(90)
        ]

    def media_files(self) -> list[dict]:
        names = [f"clips/{clip_id}.mp4" for clip_id in (1, 2, 3, 4, 5, 6, 77)] + [
            f"1/{item}/1" for item in range(6)
        ]
        names += [f"2/5/{clip_id}" for clip_id in range(9)]
        names += [
            "shop/a b+c.mp4",
            "clips/a.b.mp4",
            "clips/.mp4",
            "clips/x.",
            "Clips/1.mp4",
            "clips/",
            "noext",
        ]
        file_sizes = [0, -1, 1, 2**19, 3 * 2**19, 5 * 2**19, 2**40]
        return [rows.make_media_file(name, self.pick(file_sizes)) for name in names]

    def publish_runs(self) -> list[dict]:
        return [
            rows.make_publish_run(
                publish_id,
                self.pick([None, -1, 0, 3, 8, 2**31 - 1]),
                self.pick(ACCOUNTS + ["nobody"]),
            )
            for publish_id in self.publish_ids[1:]
        ]

    def publish_attempts(self) -> list[dict]:
        attempts = [
            rows.make_attempt(
                attempt_id,
                self.pick(VIDEO_URLS + CLIPS[:2] * 5),
                self.pick(
                    ["uploaded", "uploaded", "cancelled", "no_media", "Uploaded", None]
                ),
                publish_id=self.pick(self.publish_ids[:8]),
                account=self.pick(ACCOUNTS),
                started_at=self.moment(),
                finished_at=self.pick([self.moment(), None]),
                file_bytes=self.pick([0, -5, 10**6, 2**63 - 1, None]),
            )
            for attempt_id in self.attempt_ids[1:]
        ]
        return self.delivered(attempts)

    def favorite_actions(self) -> list[dict]:
        calls = [
            rows.make_api_call(
                action_id,
                self.pick(VIDEO_URLS + CLIPS[:2] * 10),
                attempt_id=self.pick(self.attempt_ids[:40] + [None]),
                account=self.pick(ACCOUNTS),
                link=self.pick(LINKS),
                is_like=self.pick([True, True, False]),
                error=self.pick([0, 0, 0, 7, None]),
                acted_at=self.moment(),
            )
            for action_id in self.ids(300)
        ]
        return self.delivered(calls)

    def manual_posts(self) -> list[dict]:
        return [
            {
                "post_id": post_id,
                "account": self.pick(ACCOUNTS),
                "entered_at": self.moment(),
                "video_url": self.pick(VIDEO_URLS + ["https://clips.example/"]),
                "product_links": self.pick(
                    [", ".join(self.random.choices(LINKS[:-1], k=2))] * 8 + ["", None]
                ),
                "caption": self.pick(TITLES),
            }
            for post_id in self.ids(40)
        ]


def generate_edge_case_rows(
    table_names: list[str], seed: int = 0
) -> dict[str, list[dict]]:
    """Generate edge-case rows for the given input tables, keyed by table name."""
    generator = _RowGenerator(seed)
    return {name: getattr(generator, name)() for name in table_names}
