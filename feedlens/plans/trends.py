"""Hashtag counts and leaderboards over stored posts and over the topic's history."""

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators import posts, trends
from feedlens.sources.inputs import read_table


def _read_timestamped_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.filter_timestamped_posts(read_table(spark, data_dir, "posts"))


def message_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded text of every message in the topic."""
    return posts.decode_messages(read_table(spark, data_dir, "post_messages"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each post into space-delimited tokens."""
    return trends.tokenize(
        read_table(spark, data_dir, "posts").select("post_id", "text")
    )


def hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per hashtag occurrence in each post."""
    return trends.hashtags(
        read_table(spark, data_dir, "posts").select("post_id", "text")
    )


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each hashtag across all posts."""
    return trends.hashtag_counts(read_table(spark, data_dir, "posts"))


def trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hashtags in stored posts per ten-minute window, sliding every minute."""
    return trends.compute_trending_hashtags(_read_timestamped_posts(spark, data_dir))


def trending_by_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank trending hashtags by distinct author count, so that no single account can dominate."""
    return trends.compute_trending_by_authors(_read_timestamped_posts(spark, data_dir))


def sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each hashtag in the topic per ten-minute sliding window."""
    return trends.compute_sliding_counts(message_text(spark, data_dir))


def incremental_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's sliding counts with the counts entering and leaving each window."""
    return trends.compute_incremental_counts(message_text(spark, data_dir))


def counts_with_expired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's sliding counts, retaining expired hashtags with a count of zero."""
    return trends.compute_counts_with_expired(message_text(spark, data_dir))


def rank_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the topic's hashtags within each window."""
    return trends.rank_hashtags(sliding_counts(spark, data_dir))


def top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's top ten hashtags for each window."""
    return trends.get_top_hashtags(sliding_counts(spark, data_dir))


def trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the leaderboard report for every minute of the topic's history."""
    return trends.format_trend_report(top_hashtags(spark, data_dir))


def trend_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each hashtag's streaks of consecutive windows on the topic's leaderboard."""
    return trends.find_trend_streaks(top_hashtags(spark, data_dir))
