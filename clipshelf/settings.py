"""Configurable business rules, URLs and paths for the jobs."""

import tomllib
from dataclasses import dataclass, fields, replace
from typing import Self

# Fixed by the marketplace: offers per response page, and raw price units per currency unit.
PAGE_SIZE = 50
PRICE_SCALE = 100_000

# Defaults for runs started without the corresponding argument.
DEFAULT_OFFER_LIMIT = 50
DEFAULT_VIDEO_COUNT = 1


@dataclass(frozen=True)
class Eligibility:
    """Thresholds an offer must meet to be eligible for promotion. All bounds are inclusive.

    Cheap items sell out faster, so they require more stock than those that cost
    ``costly_from_price`` currency units or more.
    """

    min_total_rate: int = 10
    min_rating: float = 4.5
    min_sold: int = 30
    costly_from_price: int = 10_000
    min_stock_cheap: int = 100
    min_stock_costly: int = 10


@dataclass(frozen=True)
class Sites:
    """URL prefixes and HTML element ids for the marketplace and the video site.

    ``word_swaps`` maps each term that must not be sent to the video search to its replacement. There
    may be thousands of terms, including multi-word ones; in a settings file they have their own TOML table.
    """

    product_url_prefix: str = "https://market.example/product/"
    video_url_prefix: str = "https://clips.example/@"
    search_url_prefix: str = "https://clips.example/search/video?q="
    results_panel_id: str = "tabs-0-panel-search_video"
    captcha_id: str = "verify-ele"
    word_swaps: tuple[tuple[str, str], ...] = (("sexy", "seksi"),)


@dataclass(frozen=True)
class MediaLayout:
    """Download paths in the media folder shared by all accounts."""

    root: str = "data/videos/"
    clips: str = "data/videos/clips/"
    shop: str = "data/videos/shop/"
    clip_suffix: str = ".mp4"


@dataclass(frozen=True)
class PostFormat:
    """Sampling, bundle size and caption settings for posts.

    Products are sampled with replacement, so a bundle is always full but may contain duplicates. With
    ``distinct_products`` they are sampled without replacement, so a small shop yields a smaller bundle. A run
    that requests more videos than are pending uses its account's whole list, or only the pending videos if
    ``repost_when_short`` is disabled.
    """

    bundle_size: int = 6
    distinct_products: bool = False
    repost_when_short: bool = True
    caption_limit: int = 150
    campaign_tags: tuple[str, ...] = (
        "#MarketFinds",
        "#TrendingClipsToday",
        "#BigLookLowPrice",
        "#ShareMarketFinds",
    )


@dataclass(frozen=True)
class StreamPace:
    """Micro-batch size and trigger settings for the streaming jobs.

    Without an ``interval`` such as ``"1 minute"``, a stream processes all available data and stops.
    Late rows are never dropped.
    """

    files_per_batch: int = 1000
    interval: str | None = None


@dataclass(frozen=True)
class Settings:
    """All settings that a deployment can override, grouped by section."""

    eligibility: Eligibility = Eligibility()
    sites: Sites = Sites()
    media: MediaLayout = MediaLayout()
    posts: PostFormat = PostFormat()
    streams: StreamPace = StreamPace()

    @classmethod
    def from_toml(cls, path: str) -> Self:
        """Load settings from a TOML file with one table per section. Omitted values keep their defaults."""
        with open(path, "rb") as file:
            sections = tomllib.load(file)
        unknown_sections = sections.keys() - {field.name for field in fields(cls)}
        if unknown_sections:
            raise ValueError(
                f"unknown sections in {path}: {', '.join(sorted(unknown_sections))}"
            )
        return cls(
            **{
                name: replace(getattr(cls, name), **overrides)
                for name, overrides in sections.items()
            }
        )


DEFAULTS = Settings()
