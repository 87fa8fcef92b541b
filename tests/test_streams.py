"""Tests that streaming jobs match batch results regardless of batching, arrival order or restarts."""

import logging
import time
from collections import defaultdict
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from feedlens.jobs.pages import home_pages, profile_pages
from feedlens.jobs.store import Store
from feedlens.operators.posts import decode_messages
from feedlens.plans import streams_sql, trends_sql
from feedlens.sources.inputs import read_table, stream_files
from feedlens.sources.topics import FolderTopic
from feedlens.streaming.follows import FollowerCounts, stream_follows
from feedlens.streaming.on_time import OnTimeTrends
from feedlens.streaming.posts import RecentPosts, TimelineFanout, ingest_posts
from feedlens.streaming.runner import LIVE_INTERVAL, RunOptions
from feedlens.streaming.trends import ApproxTrends, BurstAlerts, LiveCounts, LiveTrends
from feedlens.streaming.visits import ProfileFollows, ViewerSessions
from tests.support.frames import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    at,
    make_df,
    collect_rows,
    run_sql,
)
from tests.support.stops import stopped_at
from tests.support.world import write_tables


class StreamInputs:
    """Input directories that supply test rows to file-based streaming sources."""

    def __init__(self, spark, input_dir):
        self._spark = spark
        self._folder = input_dir
        self._deliveries = 0

    def deliver(self, table, rows):
        self._deliveries += 1
        (self._folder / table).mkdir(parents=True, exist_ok=True)
        staging_path = self._folder / "pending"
        pq.write_table(make_arrow_table(table, rows), staging_path)
        staging_path.rename(self._folder / table / f"{self._deliveries}.parquet")

    def say(self, *timestamped_texts):
        start_offset = 100 * self._deliveries
        rows = [
            (offset, "tweets", 0, None, text.encode(), ts)
            for offset, (ts, text) in enumerate(timestamped_texts, start_offset)
        ]
        self.deliver("post_messages", rows)

    def stream(self, table="post_messages"):
        return stream_files(self._spark, str(self._folder / table), table)

    def in_three_runs(self, tables, start_query, injected_failure):
        """Write a third of each table before each run. Interrupt the second run and retry it."""
        for run_index in range(3):
            for table, rows in tables.items():
                self.deliver(
                    table,
                    rows[len(rows) * run_index // 3 : len(rows) * (run_index + 1) // 3],
                )
            if run_index == 1:
                with injected_failure:
                    start_query().awaitTermination()
            start_query().awaitTermination()


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamInputs(spark, tmp_path / "inbox")


@pytest.fixture
def output(tmp_path):
    return f"{tmp_path}/output"


@pytest.fixture
def options(tmp_path):
    return RunOptions(f"{tmp_path}/checkpoint")


# Job class -> (input tables, table at which to inject a failure, SQL for the expected result).
JOBS = {
    LiveCounts: (["post_messages"], "counts", trends_sql.SLIDING_COUNTS),
    LiveTrends: (["post_messages"], "panes", streams_sql.TRENDING_STREAM),
    BurstAlerts: (["post_messages"], "burst_alerts", streams_sql.STREAM_BURST_ALERTS),
    TimelineFanout: (
        ["post_drafts", "accounts"],
        "deliveries",
        streams_sql.STREAM_TIMELINE_FANOUT,
    ),
    RecentPosts: (
        ["post_drafts", "accounts"],
        "recent_posts",
        streams_sql.STREAM_RECENT_POSTS,
    ),
    ViewerSessions: (["page_requests"], "sessions", streams_sql.STREAM_VIEWER_SESSIONS),
    ProfileFollows: (
        ["page_requests", "follow_requests"],
        "seen_follows",
        streams_sql.STREAM_PROFILE_FOLLOWS,
    ),
}


@pytest.mark.parametrize("job_type", JOBS)
def test_streaming_result_matches_batch_sql(
    spark, world, world_dir, inbox, output, options, job_type
):
    input_tables, failure_table, expected_sql = JOBS[job_type]
    # Only the messages need reordering; the request logs are already out of order.
    out_of_order_tables = {
        **world,
        "post_messages": sorted(world["post_messages"], key=lambda m: m[0] % 11),
    }
    streamed_tables = {
        table: out_of_order_tables[table]
        for table in input_tables
        if table != "accounts"
    }

    def open_source(table):
        if table in streamed_tables:
            return inbox.stream(table)
        accounts_df = read_table(spark, world_dir, table)
        return (
            Store.temporary(spark)
            .import_accounts(accounts_df)
            .import_follows(accounts_df)
        )

    inbox.in_three_runs(
        streamed_tables,
        lambda: job_type(spark, output).start(*map(open_source, input_tables), options),
        stopped_at(failure_table, after_write=True),
    )
    assert_matches_sql(job_type(spark, output).read(), expected_sql, world_dir)


def test_stream_follows_handles_out_of_order_requests(
    spark, world, world_dir, inbox, output, options
):
    Store(spark, output).import_follows(read_table(spark, world_dir, "accounts"))
    inbox.in_three_runs(
        {"follow_requests": world["follow_requests"]},
        lambda: stream_follows(
            inbox.stream("follow_requests"), Store(spark, output), options
        ),
        stopped_at("follows"),
    )
    edges_df = Store(spark, output).edges().withColumnRenamed("seq", "last_seq")
    assert_matches_sql(edges_df, streams_sql.STREAM_FOLLOWS, world_dir)


def test_follower_counts_recover_from_failure_between_table_writes(
    spark, world, world_dir, inbox, output, options
):
    def create_job():
        return FollowerCounts(Store(spark, output))

    Store(spark, output).import_follows(read_table(spark, world_dir, "accounts"))
    inbox.in_three_runs(
        {"follow_requests": world["follow_requests"]},
        lambda: create_job().start(inbox.stream("follow_requests"), options),
        stopped_at("follows"),
    )
    assert_matches_sql(
        create_job().read(), streams_sql.STREAM_FOLLOWER_COUNTS, world_dir
    )


def test_posts_are_counted_exactly_once_after_failure_between_write_and_publish(
    spark, world, world_dir, inbox, output, options, tmp_path
):
    topic = FolderTopic(f"{tmp_path}/topic")
    trends_options = RunOptions(f"{tmp_path}/second-checkpoint")

    def run_both_stages():
        drafts_stream = inbox.stream("post_drafts")
        ingest_posts(
            drafts_stream, Store(spark, output), topic, options
        ).awaitTermination()
        return LiveTrends(spark, output).start(topic.subscribe(spark), trends_options)

    Store(spark, output).import_accounts(read_table(spark, world_dir, "accounts"))
    streamed_tables = {"post_drafts": world["post_drafts"]}
    inbox.in_three_runs(
        streamed_tables, run_both_stages, stopped_at("posts", after_write=True)
    )
    store = Store(spark, output)
    posts_df = store.posts.read().drop("origin")
    assert_matches_sql(
        posts_df.drop("created_ts", "extra"), streams_sql.INGEST_POSTS, world_dir
    )
    assert_rows_equal(
        decode_messages(topic.read(spark)),
        posts_df.select("post_id", "created_ts", "text"),
    )
    processed_ids_df = posts_df.select("post_id").union(
        store.refused_drafts.read().select("draft_id")
    )
    assert_rows_equal(processed_ids_df, {row[:1] for row in world["post_drafts"]})
    assert_matches_sql(
        LiveTrends(spark, output).read(), streams_sql.POSTS_TO_TRENDS, world_dir
    )


def test_draft_older_than_watermark_is_processed_exactly_once(
    spark, inbox, output, tmp_path
):
    options = RunOptions(f"{tmp_path}/checkpoint", max_lateness="1 minute")
    accounts_df = make_df(spark, "accounts", [_make_account_row(1, "a", following="a")])
    store = (
        Store(spark, output).import_accounts(accounts_df).import_follows(accounts_df)
    )
    fanout = TimelineFanout(spark, output)
    fanout_options = replace(options, checkpoint=f"{tmp_path}/c")
    on_time_drafts = [(1, "a", "first", at(0)), (2, "ghost", "refused", at(0))]
    late_drafts = [(4, "a", "late", at(1)), (5, None, "refused", at(1))]
    for drafts in (
        on_time_drafts * 2,
        [(3, "a", "newest", at(3000))],
        on_time_drafts + late_drafts * 2,
        late_drafts,
    ):
        inbox.deliver("post_drafts", drafts)
        topic = FolderTopic(f"{tmp_path}/topic")
        query = ingest_posts(inbox.stream("post_drafts"), store, topic, options)
        query.awaitTermination()
        fanout.start(
            inbox.stream("post_drafts"), store, fanout_options
        ).awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1
    assert_rows_equal(fanout.read().select("draft_id"), [(1,), (3,), (4,)])
    assert_rows_equal(store.posts.read().select("post_id"), [(1,), (3,), (4,)])
    assert_rows_equal(store.refused_drafts.read().select("draft_id"), [(2,), (5,)])


def test_job_without_watermark_support_rejects_max_lateness(
    spark, inbox, output, tmp_path
):
    inbox.deliver("follow_requests", [])
    options = RunOptions(f"{tmp_path}/checkpoint", max_lateness="1 minute")
    with pytest.raises(ValueError, match="max_lateness"):
        stream_follows(inbox.stream("follow_requests"), Store(spark, output), options)


def _make_account_row(account_id, username, following=()):
    return account_id, username, username.upper(), [], list(following), ""


def test_streamed_follows_update_pages_and_timeline_fanout(
    spark, inbox, output, tmp_path
):
    def open_store():
        return Store(spark, output)

    def make_live_options(checkpoint_name):
        return RunOptions(f"{tmp_path}/{checkpoint_name}", "0 seconds")

    def ingest_and_read_pages(table, row):
        inbox.deliver(table, [row])
        for query in queries:
            query.processAllAvailable()
        home_rows = (
            home_pages(open_store(), make_df(spark, "viewer STRING", "a"))
            .orderBy("rnk")
            .collect()
        )
        profile_df = profile_pages(
            open_store(), make_df(spark, "viewer STRING, owner_name STRING", ["ab"])
        )
        return [post.text for post in home_rows], profile_df.first().action

    open_store().import_accounts(
        make_df(
            spark, "accounts", [_make_account_row(1, "a"), _make_account_row(2, "b")]
        )
    )
    open_store().import_posts(make_df(spark, "posts", [(1, "b", None, "old", None)]))
    for table in ("post_drafts", "follow_requests"):
        inbox.deliver(table, [])
    fanout = TimelineFanout(spark, output)
    topic = FolderTopic(f"{tmp_path}/topic")
    queries = [
        stream_follows(
            inbox.stream("follow_requests"), open_store(), make_live_options("follows")
        ),
        ingest_posts(
            inbox.stream("post_drafts"),
            open_store(),
            topic,
            make_live_options("ingest"),
        ),
        fanout.start(
            inbox.stream("post_drafts"), open_store(), make_live_options("fanout")
        ),
    ]
    follow = (1, "a", "b", "follow", at())
    unfollow = (2, "a", "b", "unfollow", at(2))
    try:
        assert ingest_and_read_pages("follow_requests", follow) == (["old"], "unfollow")
        assert ingest_and_read_pages("post_drafts", (7, "b", "new", at(1))) == (
            ["new", "old"],
            "unfollow",
        )
        assert ingest_and_read_pages("follow_requests", unfollow) == ([], "follow")
        assert ingest_and_read_pages("post_drafts", (8, "b", "unseen", at(3))) == (
            [],
            "follow",
        )
    finally:
        for query in queries:
            query.stop()
    assert_rows_equal(fanout.read(), [("a", 7, "b", at(1))])


def test_follower_counts_reset_when_edges_are_reloaded(spark, inbox, output, options):
    inbox.deliver("follow_requests", [])
    for follower, followee in ("ab", "xy"):
        accounts_df = make_df(
            spark, "accounts", [_make_account_row(1, follower, followee)]
        )
        job = FollowerCounts(Store(spark, output).import_follows(accounts_df))
        job.start(inbox.stream("follow_requests"), options).awaitTermination()
        assert_rows_equal(job.read(), [(follower, 0, 1), (followee, 1, 0)])


def test_on_time_leaderboards_are_independent_of_batching(
    spark, world, world_dir, inbox, output, options
):
    inbox.in_three_runs(
        {"post_messages": world["post_messages"]},
        lambda: OnTimeTrends(spark, output).start(inbox.stream(), options),
        stopped_at("open_windows"),
    )
    for _ in range(2):
        OnTimeTrends(spark, output).close()
    leaderboards_df = OnTimeTrends(spark, output).read()
    assert_matches_sql(leaderboards_df, streams_sql.TRENDING_STREAM_ON_TIME, world_dir)


def test_late_message_is_counted_in_open_windows_and_recorded_as_late(
    spark, inbox, output, options
):
    inbox.say((at(7), "no tag"), (at(0, 30), "#late"), (at(9), "no tag"))
    job = OnTimeTrends(spark, output)
    job.start(inbox.stream(), options).awaitTermination()
    assert_rows_equal(job.read(), [(at(minute), "#late", 1, 1) for minute in (6, 7)])
    assert_rows_equal(job.late_messages(), [(1, at(0, 30), "#late", 5)])
    job.close()
    assert_rows_equal(
        job.read(), [(at(minute), "#late", 1, 1) for minute in range(6, 11)]
    )


def _report(lines):
    return f"\nTop 10 hashtags:\n{lines}\n"


def _wait_for_file_content(path, expected_text):
    deadline = time.monotonic() + 60
    while not (path.exists() and path.read_text() == expected_text):
        assert time.monotonic() < deadline, path.read_text()
        time.sleep(0.05)


def test_live_leaderboard_advances_with_processing_time(spark, inbox, output, tmp_path):
    now = at(1, 5)
    job = LiveTrends(spark, output, clock=lambda: now.timestamp())
    report_path = Path(output, "top_10_hashtags.txt")
    inbox.say((at(0), "#a #a #b"), (at(500_000), "#future"))
    query = job.start(
        inbox.stream(), RunOptions(f"{tmp_path}/checkpoint", LIVE_INTERVAL)
    )
    try:
        _wait_for_file_content(report_path, _report("(2,#a)\n(1,#b)\n"))
        inbox.say((at(0, 50), "#c"), (at(5), "#b #c"), (at(10), "#c"))
        _wait_for_file_content(report_path, _report("(2,#a)\n(1,#b)\n(1,#c)\n"))
        now = at(11, 59)
        _wait_for_file_content(report_path, _report("(2,#c)\n(1,#b)\n"))
        now = at(21)
        _wait_for_file_content(report_path, _report(""))
    finally:
        query.stop()


def test_replay_reports_as_of_latest_event_time(spark, inbox, output, options, capsys):
    next_year = datetime.now(UTC) + timedelta(days=365)
    for messages, expected_lines in [
        ([], ""),
        ([(at(0), "#old")], "(1,#old)\n"),
        ([(at(60), "no tag")], ""),
        ([(next_year, "#future")], ""),
        ([(at(61), "#now #now")], "(2,#now)\n"),
        ([(at(52), "#late"), (at(51, 59), "#gone")], "(2,#now)\n(1,#late)\n"),
        ([], "(2,#now)\n(1,#late)\n"),
    ]:
        inbox.say(*messages)
        LiveTrends(spark, output).start(inbox.stream(), options).awaitTermination()
        assert Path(output, "top_10_hashtags.txt").read_text() == _report(
            expected_lines
        )
        assert capsys.readouterr().out.endswith(_report(expected_lines))


def test_report_write_failure_is_logged_without_failing_job(
    spark, inbox, output, options, caplog
):
    job = LiveTrends(spark, output)
    Path(job.report_path).mkdir(parents=True)
    inbox.say((at(), "#a"))
    with caplog.at_level(logging.ERROR):
        job.start(inbox.stream(), options).awaitTermination()
    assert "could not write the leaderboard" in caplog.text
    assert job.read().count() == 10


def test_watermark_bounds_state_size(spark, inbox, output, tmp_path):
    options = RunOptions(f"{tmp_path}/checkpoint", max_lateness="0 seconds")
    for ts, text in [(at(5, 30), "#a"), (at(0, 30), "#late"), (at(60), "no tag")]:
        inbox.say((ts, text))
        query = LiveCounts(spark, output).start(inbox.stream(), options)
        query.awaitTermination()
    expected = [(at(minute), "#a", 1) for minute in range(6, 16)]
    expected += [(at(minute), "#late", 1) for minute in range(6, 11)]
    assert_rows_equal(LiveCounts(spark, output).read(), expected)
    assert query.lastProgress.stateOperators[0].numRowsTotal == 0


def test_late_data_retracts_burst_alert(spark, inbox, output, options):
    job = BurstAlerts(spark, output)
    for ts, tag_count, slot_end in [(at(61), 5, at(70)), (at(0), 10, at(10))]:
        inbox.say((ts, "#a " * tag_count))
        job.start(inbox.stream(), options).awaitTermination()
        assert_rows_equal(job.read(), [(slot_end, "#a", tag_count, 0)])


def test_out_of_order_view_does_not_change_existing_follow_match(
    spark, inbox, output, options
):
    job = ProfileFollows(spark, output)
    inbox.deliver("follow_requests", [(7, "a", "b", "follow", at(15))])
    for request_id, ts in [(2, at(5)), (1, at(0))]:
        inbox.deliver("page_requests", [(request_id, "a", "profile", "b", ts)])
        streams = inbox.stream("page_requests"), inbox.stream("follow_requests")
        job.start(*streams, options).awaitTermination()
    assert_rows_equal(job.read(), [(1, "a", "b", None, None), (2, "a", "b", 7, at(15))])


def test_approx_trends_stay_within_error_bounds_at_high_cardinality(
    spark, inbox, output, options, tmp_path
):
    texts = [
        f"#rare{i} #rarer{i} #often{int(i**0.5) % 40 * i % 23}" for i in range(9000)
    ]
    messages = [
        (i, "tweets", 0, None, text.encode(), at(i % 3)) for i, text in enumerate(texts)
    ]
    inbox.in_three_runs(
        {"post_messages": messages},
        lambda: ApproxTrends(spark, output).start(inbox.stream(), options),
        stopped_at("estimated_leaderboards", after_write=True),
    )
    exact_counts = defaultdict(dict)
    leaderboards = defaultdict(list)
    data_dir = write_tables({"post_messages": messages}, tmp_path)
    for window_end, tag, count in run_sql(trends_sql.SLIDING_COUNTS, data_dir)[1]:
        exact_counts[window_end][tag] = count
    for window_end, _, tag, estimate in sorted(
        collect_rows(ApproxTrends(spark, output).read())
    ):
        leaderboards[window_end].append((tag, estimate))

    assert leaderboards.keys() == exact_counts.keys()
    for window_end, leaderboard in leaderboards.items():
        counts, total_count = exact_counts[window_end], sum(
            exact_counts[window_end].values()
        )
        assert len(leaderboard) == 10
        assert leaderboard == sorted(
            leaderboard, key=lambda entry: (-entry[1], entry[0])
        )
        assert all(
            abs(estimate - counts[tag]) <= 0.002 * total_count
            for tag, estimate in leaderboard
        )
        top_tag_counts = [counts.pop(tag) for tag, _ in leaderboard]
        assert max(counts.values()) <= min(top_tag_counts) + 0.004 * total_count
