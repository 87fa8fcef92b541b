"""Reports on the hashtags and mentions in stored posts."""

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators import activity, hashtags
from feedlens.sources.inputs import read_table, read_tables


def hashtag_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each hashtag's usage by hour, day and week."""
    return hashtags.compute_hashtag_rollup(read_table(spark, data_dir, "posts"))


def hashtag_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hashtags whose count is split across spelling variants."""
    return hashtags.find_hashtag_variants(read_table(spark, data_dir, "posts"))


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashtag pairs that co-occur in at least three posts, with their lift."""
    return hashtags.find_cooccurring_hashtags(read_table(spark, data_dir, "posts"))


def hashtag_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest posts for each hashtag."""
    return hashtags.build_hashtag_pages(read_table(spark, data_dir, "posts"))


def hashtag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the home timelines each hashtag appears in."""
    return hashtags.compute_hashtag_reach(
        *read_tables(spark, data_dir, "posts", "accounts")
    )


def personal_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hashtags in each account's home timeline."""
    return hashtags.compute_personal_trends(
        *read_tables(spark, data_dir, "posts", "accounts")
    )


def mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions by author and mentioned account, and flag whether the author follows it."""
    return hashtags.count_mentions(*read_tables(spark, data_dir, "posts", "accounts"))


def approx_hashtag_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each hashtag's distinct author count, per day and over the trailing week."""
    return activity.estimate_hashtag_authors(read_table(spark, data_dir, "posts"))
