"""Transform drafts into stored posts, and posts into published messages."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import with_pushdown_barrier
from feedlens.functions.text import decode_utf8, utf16_length
from feedlens.functions.times import parse_time, stored_time, utc_date
from feedlens.operators.accounts import (
    deduplicate_accounts,
    filter_by_username,
    get_distinct_usernames,
)
from feedlens.scaling.joins import join_lookup
from feedlens.sources.topics import POST_PARTITION, POST_TOPIC

MAX_POST_LENGTH = 140
LIVE = "live"


def with_created_ts(posts: DataFrame) -> DataFrame:
    """Add ``created_ts``, which is null for posts without a timestamp. No-op for stored posts."""
    if "created_ts" in posts.columns:
        return posts
    return posts.withColumn("created_ts", parse_time("created_at"))


def filter_timestamped_posts(posts: DataFrame) -> DataFrame:
    """Keep posts with a non-null creation timestamp, exposed as ``ts``."""
    if "created_ts" not in posts.columns:
        posts = posts.withColumn(
            "created_ts", with_pushdown_barrier(parse_time("created_at"))
        )
    return posts.withColumnRenamed("created_ts", "ts").filter("ts IS NOT NULL")


def posts_by_author(
    posts: DataFrame, authors: DataFrame | Collection[str]
) -> DataFrame:
    """Return posts by the given authors, whether or not they have an account."""
    return filter_by_username(posts, authors)


def check_post_length(posts: DataFrame, max_length: int = MAX_POST_LENGTH) -> DataFrame:
    """Add ``chars_left`` and ``is_valid`` using the post form's rule: 1 to ``max_length`` characters.

    The rule is only enforced client-side, so stored posts can violate it. No rows are dropped.
    """
    with_chars_left = posts.withColumn("chars_left", max_length - utf16_length("text"))
    return with_chars_left.withColumn(
        "is_valid", F.col("chars_left").between(0, max_length - 1)
    )


def filter_accepted_drafts(drafts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Keep drafts whose sender has an account. The text is not validated."""
    return filter_by_username(drafts, get_distinct_usernames(accounts))


def with_authors(drafts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the sender's ``name`` and an ``is_accepted`` flag, true if the sender has an account."""
    authors = deduplicate_accounts(accounts).selectExpr(
        "username", "name", "true AS is_accepted"
    )
    return join_lookup(drafts, authors, "username", "left").fillna(
        False, ["is_accepted"]
    )


def refused_drafts(enriched_drafts: DataFrame) -> DataFrame:
    """Return the drafts rejected by :func:`with_authors`.

    ``reason`` is either ``not_logged_in`` or ``unknown_user``.
    """
    reason = F.when(F.isnull("username"), "not_logged_in").otherwise("unknown_user")
    return (
        enriched_drafts.filter("NOT is_accepted")
        .drop("name", "is_accepted")
        .withColumn("reason", reason)
    )


def build_accepted_posts(enriched_drafts: DataFrame) -> DataFrame:
    """Convert the drafts accepted by :func:`with_authors` to posts.

    Each post includes its author's name, timestamp and ``origin``.
    """
    return enriched_drafts.filter("is_accepted").select(
        F.col("draft_id").alias("post_id"),
        "username",
        "name",
        "text",
        stored_time("ts").alias("created_at"),
        F.col("ts").alias("created_ts"),
        F.lit(LIVE).alias("origin"),
        utc_date("ts").alias("created_date"),
    )


def convert_drafts_to_posts(drafts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Convert each accepted draft to a post with its author's name and creation timestamp."""
    return build_accepted_posts(with_authors(drafts, accounts)).drop("origin")


def to_messages(posts: DataFrame) -> DataFrame:
    """Serialize each post as a message with a null key and its UTF-8 text as the value.

    ``ts`` is the post's timestamp, falling back to the current timestamp.
    """
    return with_created_ts(posts).select(
        "post_id",
        F.lit(POST_TOPIC).alias("topic"),
        F.lit(POST_PARTITION).alias("msg_partition"),
        F.lit(None).cast("binary").alias("msg_key"),
        F.col("text").cast("binary").alias("msg_value"),
        F.coalesce("created_ts", F.current_timestamp()).alias("ts"),
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode each message to ``(msg_offset, ts, text)``. Malformed bytes become U+FFFD."""
    return messages.select("msg_offset", "ts", decode_utf8("msg_value").alias("text"))
