"""Queries that run each streaming job over its entire input and return the final result."""

from pyspark.sql import DataFrame, SparkSession

from feedlens.jobs.pages import all_pages
from feedlens.jobs.store import Store
from feedlens.operators.posts import decode_messages
from feedlens.operators.trends import hashtags, format_trend_report
from feedlens.sources import files
from feedlens.sources.inputs import read_table, read_tables, stream_table
from feedlens.sources.scratch import create_scratch_dir
from feedlens.sources.topics import FolderTopic
from feedlens.streaming import follows, posts
from feedlens.streaming.on_time import OnTimeTrends
from feedlens.streaming.runner import RunOptions, archive_stream
from feedlens.streaming.trends import ApproxTrends, BurstAlerts, LiveTrends
from feedlens.streaming.visits import ProfileFollows, ViewerSessions


def _create_run_options(spark: SparkSession) -> RunOptions:
    return RunOptions(checkpoint=create_scratch_dir(spark))


def _run_job_and_read(
    spark: SparkSession, job_cls: type, *inputs: DataFrame | Store
) -> DataFrame:
    job = job_cls(spark, create_scratch_dir(spark))
    job.start(*inputs, _create_run_options(spark)).awaitTermination()
    return job.read()


def _run_live_trends(messages_df: DataFrame) -> LiveTrends:
    job = LiveTrends(
        messages_df.sparkSession, create_scratch_dir(messages_df.sparkSession)
    )
    job.start(
        messages_df, _create_run_options(messages_df.sparkSession)
    ).awaitTermination()
    return job


def _create_author_store(spark: SparkSession, data_dir: str) -> Store:
    authors_df = read_table(spark, data_dir, "accounts").select(
        "account_id", "username", "name"
    )
    return Store.temporary(spark).import_accounts(authors_df)


def _archive_and_read(stream_df: DataFrame) -> DataFrame:
    spark = stream_df.sparkSession
    table, query = archive_stream(
        stream_df, create_scratch_dir(spark), _create_run_options(spark)
    )
    query.awaitTermination()
    return table.read()


def _ingest(spark: SparkSession, data_dir: str) -> tuple[Store, FolderTopic]:
    store = _create_author_store(spark, data_dir)
    topic = FolderTopic(create_scratch_dir(spark))
    drafts_df = stream_table(spark, data_dir, "post_drafts")
    posts.ingest_posts(
        drafts_df, store, topic, _create_run_options(spark)
    ).awaitTermination()
    return store, topic


def read_post_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe to the topic and archive every message."""
    return _archive_and_read(stream_table(spark, data_dir, "post_messages"))


def run_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the hashtags of each message in micro-batches, and archive them."""
    return _archive_and_read(
        hashtags(decode_messages(stream_table(spark, data_dir, "post_messages")))
    )


def trending_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live top ten hashtags per ten-minute window, sliding every minute."""
    return _run_live_trends(stream_table(spark, data_dir, "post_messages")).read()


def write_latest_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live trends job over the whole topic and read its final leaderboard file."""
    job = _run_live_trends(stream_table(spark, data_dir, "post_messages"))
    return spark.read.text(files.matching(spark, job.report_path), wholetext=True).toDF(
        "report"
    )


def print_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live trends job, which prints its leaderboard, and return each minute's report."""
    return format_trend_report(trending_stream(spark, data_dir))


def trending_stream_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each leaderboard once, after a two-minute grace period for late messages."""
    messages_df = stream_table(spark, data_dir, "post_messages")
    job = OnTimeTrends(spark, create_scratch_dir(spark))
    job.start(messages_df, _create_run_options(spark)).awaitTermination()
    job.close()
    return job.read()


def approx_trending_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the live top ten hashtags using fixed-size state per window."""
    return _run_job_and_read(
        spark, ApproxTrends, stream_table(spark, data_dir, "post_messages")
    )


def stream_burst_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for hashtags whose usage spikes relative to the previous hour."""
    return _run_job_and_read(
        spark, BurstAlerts, stream_table(spark, data_dir, "post_messages")
    )


def ingest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert incoming drafts to posts, store and publish them, and return the stored posts."""
    store, _ = _ingest(spark, data_dir)
    return store.posts.read().drop("created_ts", "origin", "extra")


def posts_to_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming pipeline (drafts, store, topic, trends) and return the leaderboards."""
    _, topic = _ingest(spark, data_dir)
    return _run_live_trends(topic.subscribe(spark)).read()


def stream_timeline_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out each new post to the timelines of its author's followers."""
    drafts_df = stream_table(spark, data_dir, "post_drafts")
    accounts_df = read_table(spark, data_dir, "accounts")
    store = _create_author_store(spark, data_dir).import_follows(accounts_df)
    return _run_job_and_read(spark, posts.TimelineFanout, drafts_df, store)


def stream_recent_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's ten latest posts from the stream."""
    drafts_df = stream_table(spark, data_dir, "post_drafts")
    return _run_job_and_read(
        spark, posts.RecentPosts, drafts_df, _create_author_store(spark, data_dir)
    )


def stream_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply follow requests, which may arrive out of order, and return the edge table."""
    store = Store.temporary(spark).import_follows(
        read_table(spark, data_dir, "accounts")
    )
    requests_df = stream_table(spark, data_dir, "follow_requests")
    follows.stream_follows(
        requests_df, store, _create_run_options(spark)
    ).awaitTermination()
    return store.edges().withColumnRenamed("seq", "last_seq")


def stream_follower_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's follower and following counts, updated as requests arrive."""
    store = Store.temporary(spark).import_follows(
        read_table(spark, data_dir, "accounts")
    )
    requests_df = stream_table(spark, data_dir, "follow_requests")
    job = follows.FollowerCounts(store)
    job.start(requests_df, _create_run_options(spark)).awaitTermination()
    return job.read()


def live_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest posts and follows concurrently, then return each account's home and profile page."""
    accounts_df, posts_df = read_tables(spark, data_dir, "accounts", "posts")
    store = (
        _create_author_store(spark, data_dir)
        .import_posts(posts_df)
        .import_follows(accounts_df)
    )
    drafts_df = stream_table(spark, data_dir, "post_drafts")
    requests_df = stream_table(spark, data_dir, "follow_requests")
    queries = [
        posts.ingest_posts(
            drafts_df,
            store,
            FolderTopic(create_scratch_dir(spark)),
            _create_run_options(spark),
        ),
        follows.stream_follows(requests_df, store, _create_run_options(spark)),
    ]
    for query in queries:
        query.awaitTermination()
    return all_pages(store)


def stream_viewer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the page request stream by viewer."""
    return _run_job_and_read(
        spark, ViewerSessions, stream_table(spark, data_dir, "page_requests")
    )


def stream_profile_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each profile view to the follow it led to, if any, across the two request streams."""
    page_requests_df = stream_table(spark, data_dir, "page_requests")
    follow_requests_df = stream_table(spark, data_dir, "follow_requests")
    return _run_job_and_read(
        spark, ProfileFollows, page_requests_df, follow_requests_df
    )
