"""Queries that validate, timestamp, format and publish posts."""

from pyspark.sql import DataFrame, SparkSession

from feedlens.functions import times
from feedlens.operators import feeds, posts
from feedlens.sources.inputs import read_table, read_tables
from feedlens.sources.scratch import create_scratch_dir
from feedlens.sources.topics import FolderTopic


def parse_created_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's parsed timestamp along with its storage and display formats."""
    posts_df = feeds.add_display_time(read_table(spark, data_dir, "posts"))
    stored_time = times.stored_time("created_ts").alias("stored_time")
    return posts_df.select("post_id", "created_ts", stored_time, "display_time")


def display_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's raw ``created_at`` string and the time displayed in feeds."""
    posts_df = feeds.add_display_time(read_table(spark, data_dir, "posts"))
    return posts_df.select("post_id", "created_at", "display_time")


def format_created_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each draft's timestamp as the stored ``created_at`` string."""
    drafts_df = (
        read_table(spark, data_dir, "post_drafts").select("draft_id", "ts").distinct()
    )
    return drafts_df.withColumn("created_at", times.stored_time("ts"))


def check_post_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each stored post against the 140-character limit."""
    checked_df = posts.check_post_length(read_table(spark, data_dir, "posts"))
    return checked_df.select("post_id", "chars_left", "is_valid")


def posts_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all posts by users whose profile page was requested."""
    posts_df, requests_df = read_tables(spark, data_dir, "posts", "page_requests")
    owners_df = feeds.get_request_params(requests_df, "profile", "owner_name")
    return posts.posts_by_author(posts_df, owners_df).select(posts_df.columns)


def stamp_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate drafts and convert the accepted ones to posts."""
    drafts_df, accounts_df = read_tables(spark, data_dir, "post_drafts", "accounts")
    return posts.convert_drafts_to_posts(drafts_df.distinct(), accounts_df)


def publish_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every stored post to a topic and return the published messages."""
    topic = FolderTopic(create_scratch_dir(spark))
    topic.publish(
        posts.to_messages(read_table(spark, data_dir, "posts")), "stored-posts"
    )
    return topic.read(spark).withColumnRenamed("msg_offset", "post_id").drop("ts")
