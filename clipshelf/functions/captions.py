"""Caption expressions: a title truncated to fit, followed by the campaign and product hashtags."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, left, length, lit, split, when

from clipshelf.functions.chance import shuffle_array
from clipshelf.functions.text import null_to_empty
from clipshelf.settings import PostFormat


def hashtags_length(hashtags: Column | str, post_format: PostFormat) -> Column:
    """Return the combined length of the campaign and product hashtags, including the space before each group."""
    return length(null_to_empty(hashtags)) + (
        len(" ".join(post_format.campaign_tags)) + 2
    )


def max_title_length(hashtags: Column | str, post_format: PostFormat) -> Column:
    """Return the number of characters left for the title; negative if the hashtags alone exceed the limit."""
    return post_format.caption_limit - hashtags_length(hashtags, post_format)


def title_part(
    title: Column | str, hashtags: Column | str, post_format: PostFormat
) -> Column:
    """Truncate a title to fit its caption. A negative maximum length drops that many characters from the end."""
    title = null_to_empty(title)
    max_length = max_title_length(hashtags, post_format)
    return left(
        title, when(max_length < 0, length(title) + max_length).otherwise(max_length)
    )


def build_caption(
    truncated_title: Column | str,
    hashtags: Column | str,
    post_format: PostFormat,
    key: Column,
) -> Column:
    """Append the campaign and product hashtags to a title, shuffling the campaign tags by the random ``key``."""
    campaign_tags = shuffle_array(
        split(lit(" ".join(post_format.campaign_tags)), " "), key
    )
    return concat_ws(" ", truncated_title, campaign_tags, null_to_empty(hashtags))
