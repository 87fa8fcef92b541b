"""Queries for home timelines and profile pages."""

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators import feeds, live_feeds
from feedlens.operators.follows import extract_follow_edges
from feedlens.operators.posts import with_created_ts
from feedlens.sources.inputs import read_table, read_tables


def feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every post formatted for display in a feed."""
    formatted_posts = feeds.add_display_time(read_table(spark, data_dir, "posts"))
    return formatted_posts.select("post_id", "username", "display_time", "text")


def recent_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's ten latest posts."""
    latest_posts = feeds.recent_posts(read_table(spark, data_dir, "posts"))
    return latest_posts.select("username", "rnk", "post_id", "created_ts", "text")


def recent_posts_text_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's top ten posts by raw time string, with their chronological rank."""
    return feeds.get_recent_posts_by_time_string(read_table(spark, data_dir, "posts"))


def followed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts in each account's timeline."""
    accounts, posts = read_tables(spark, data_dir, "accounts", "posts")
    timeline_posts = feeds.join_posts_to_followers(
        extract_follow_edges(accounts), posts.select("username", "post_id")
    )
    return timeline_posts.select("viewer", "post_id", "username")


def order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the posts in each account's timeline, newest first."""
    accounts, posts = read_tables(spark, data_dir, "accounts", "posts")
    posts_with_ts = with_created_ts(posts).select("username", "post_id", "created_ts")
    ranked_timelines = feeds.build_ranked_timelines(
        extract_follow_edges(accounts), posts_with_ts
    )
    return ranked_timelines.select("viewer", "rnk", "post_id", "created_ts")


def home_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full home timeline for each viewer who requested it."""
    page_requests, accounts, posts = read_tables(
        spark, data_dir, "page_requests", "accounts", "posts"
    )
    return feeds.build_home_timeline(
        feeds.get_request_params(page_requests, "home", "viewer"), accounts, posts
    )


def profile_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each profile page requested by a logged-in viewer."""
    page_requests, accounts, posts = read_tables(
        spark, data_dir, "page_requests", "accounts", "posts"
    )
    profile_views = feeds.get_request_params(
        page_requests, "profile", "viewer", "owner_name"
    )
    return feeds.build_profile_pages(profile_views, accounts, posts)


def posts_with_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's posts with its current name, including accounts with no posts."""
    return feeds.join_posts_with_profile(
        *read_tables(spark, data_dir, "accounts", "posts")
    )


def timeline_first_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest posts in each account's home timeline."""
    return feeds.get_timeline_first_page(
        *read_tables(spark, data_dir, "accounts", "posts")
    )


def timeline_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's timeline size and the total fan-out of its own posts."""
    return feeds.compute_timeline_sizes(
        *read_tables(spark, data_dir, "accounts", "posts")
    )


def timeline_at_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest live posts in the viewer's timeline as of each home page request."""
    tables = ("page_requests", "accounts", "follow_requests", "post_drafts")
    return live_feeds.get_timeline_as_of_request(*read_tables(spark, data_dir, *tables))


def unread_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each home page request, count live posts received since the viewer's previous one."""
    tables = ("page_requests", "accounts", "post_drafts")
    return live_feeds.count_unread_posts(*read_tables(spark, data_dir, *tables))
