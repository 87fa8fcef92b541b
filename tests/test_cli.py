"""End-to-end tests for the command-line interface."""

import shlex

import pytest

from feedlens.cli import main
from feedlens.jobs.store import Store
from feedlens.plans import accounts_sql, feeds_sql, follows_sql, streams_sql, trends_sql
from feedlens.plans.catalog import get_all_queries
from feedlens.sources.topics import FolderTopic
from feedlens.streaming.follows import FollowerCounts
from feedlens.streaming.on_time import OnTimeTrends
from feedlens.streaming.posts import RecentPosts, TimelineFanout
from feedlens.streaming.trends import ApproxTrends, BurstAlerts, LiveCounts, LiveTrends
from feedlens.streaming.visits import ProfileFollows, ViewerSessions
from tests.support.frames import assert_matches_sql, assert_rows_equal, run_sql

TOPIC = "--topic IN/post_messages.parquet"
DRAFTS = "--drafts IN/post_drafts.parquet --store OUT"
PAGES = "--pages IN/page_requests.parquet"
REQUESTS = "--requests IN/follow_requests.parquet"
# Tag cardinality is low enough that the approximate counts are exact.
ESTIMATES_SQL = (
    f"SELECT window_end, rnk, tag, cnt AS est_cnt FROM ({trends_sql.TOP_HASHTAGS})"
)


@pytest.fixture
def run(spark, world_dir, tmp_path):
    """Return a CLI runner that maps ``IN`` to the input directory and ``OUT`` to an empty one."""
    return lambda command: main(
        [
            arg.replace("IN", world_dir).replace("OUT", str(tmp_path))
            for arg in shlex.split(command)
        ]
    )


def test_lists_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == get_all_queries().keys()


def test_query_writes_output_and_refuses_to_overwrite(spark, run, world_dir, tmp_path):
    run("query hashtag_counts --data IN --output OUT/counts")
    output_df = spark.read.parquet(f"{tmp_path}/counts")
    assert_matches_sql(output_df, trends_sql.HASHTAG_COUNTS, world_dir)
    with pytest.raises(Exception, match="already exists"):
        run("query hashtags --data IN --output OUT/counts")


def test_loads_dumps_and_publishes_posts(spark, run, tmp_path):
    # Synthetic dumps with one record each.
    (tmp_path / "a.json").write_text('{"username": "a"}\n')
    (tmp_path / "b.json").write_text('{"username": "b", "following": ["a"]}\n')
    (tmp_path / "posts.json").write_text('{"text": "hello"}\n')
    run(
        "bulk-load --account-dump OUT/a.json --post-dump OUT/posts.json --store OUT/store"
    )
    run("merge-accounts --account-dump OUT/b.json --store OUT/store --batch 1")
    run("append-posts --post-dump OUT/posts.json --store OUT/store --batch 1")
    run("rebuild-documents --store OUT/store")
    run("publish --store OUT/store --topic OUT/topic --batch 1")
    accounts_df = Store(spark, f"{tmp_path}/store").accounts.read()
    assert_rows_equal(
        accounts_df.select("username", "followers"), [("a", ["b"]), ("b", [])]
    )
    assert_rows_equal(
        FolderTopic(f"{tmp_path}/topic").read(spark).select("msg_value"),
        [(b"hello",)] * 2,
    )


def test_streaming_pipeline_end_to_end(spark, run, world_dir, tmp_path):
    run("import --data IN --store OUT/store")
    run(
        "apply-follows --requests IN/follow_requests.parquet --store OUT/store --batch 1"
    )
    run(
        "ingest --drafts IN/post_drafts.parquet --store OUT/store --topic OUT/topic"
        " --checkpoint OUT/c1 --once"
    )
    run("trends --topic OUT/topic --output OUT/trends --checkpoint OUT/c2 --once")
    edges_df = Store(spark, f"{tmp_path}/store").edges()
    assert_matches_sql(edges_df, follows_sql.REPLAY_FOLLOWS, world_dir)
    leaderboards_df = LiveTrends(spark, f"{tmp_path}/trends").read()
    assert_matches_sql(leaderboards_df, streams_sql.POSTS_TO_TRENDS, world_dir)


def test_replay_writes_report_for_last_ten_minutes(run, world_dir, tmp_path):
    run(f"trends {TOPIC} --output OUT --checkpoint OUT/checkpoint --once")
    report = (tmp_path / "top_10_hashtags.txt").read_bytes().decode()
    assert [(report,)] == run_sql(streams_sql.WRITE_LATEST_TRENDS, world_dir)[1]


@pytest.mark.parametrize(
    "command, job_type, statement",
    [
        (f"trends-on-time {TOPIC}", OnTimeTrends, streams_sql.TRENDING_STREAM_ON_TIME),
        (f"trends-approx {TOPIC}", ApproxTrends, ESTIMATES_SQL),
        (
            f"counts {TOPIC} --max-lateness '2 hours'",
            LiveCounts,
            trends_sql.SLIDING_COUNTS,
        ),
        (f"bursts {TOPIC}", BurstAlerts, streams_sql.STREAM_BURST_ALERTS),
        (f"fanout {DRAFTS}", TimelineFanout, streams_sql.STREAM_TIMELINE_FANOUT),
        (f"recent-posts {DRAFTS}", RecentPosts, streams_sql.STREAM_RECENT_POSTS),
        (f"sessions {PAGES}", ViewerSessions, streams_sql.STREAM_VIEWER_SESSIONS),
        (
            f"profile-follows {PAGES} {REQUESTS}",
            ProfileFollows,
            streams_sql.STREAM_PROFILE_FOLLOWS,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_stream_output_matches_reference_sql(
    spark, run, world_dir, tmp_path, command, job_type, statement
):
    if "--store" in command:
        run("import --data IN --store OUT")
    run(f"{command} --output OUT --checkpoint OUT/checkpoint --once")
    if job_type is OnTimeTrends:
        run("close-on-time --output OUT")
    assert_matches_sql(job_type(spark, str(tmp_path)).read(), statement, world_dir)


def test_follow_streams_and_signups_update_store(spark, run, world_dir, tmp_path):
    for command in ("follows", "follower-counts"):
        run("import --data IN --store OUT")
        run(
            f"{command} {REQUESTS} --store OUT --checkpoint OUT/checkpoints/{command} --once"
        )
        edges_df = (
            Store(spark, str(tmp_path)).edges().withColumnRenamed("seq", "last_seq")
        )
        assert_matches_sql(edges_df, streams_sql.STREAM_FOLLOWS, world_dir)
    run("register --signups IN/signups.parquet --store OUT --batch 1")
    store = Store(spark, str(tmp_path))
    assert_matches_sql(
        FollowerCounts(store).read(), streams_sql.STREAM_FOLLOWER_COUNTS, world_dir
    )
    assert_matches_sql(store.signups.read(), accounts_sql.REGISTER_ACCOUNTS, world_dir)


def test_renders_pages_from_store(spark, run, world_dir, tmp_path):
    run("import --data IN --store OUT")
    for page, statement in [
        ("home", feeds_sql.HOME_TIMELINE),
        ("profile", feeds_sql.PROFILE_VIEW),
    ]:
        run(f"{page} {PAGES} --store OUT --output OUT/{page}")
        assert_matches_sql(
            spark.read.parquet(f"{tmp_path}/{page}"), statement, world_dir
        )


def test_backlog_processing_respects_batch_size(spark, run, world_dir, tmp_path):
    backlog_df = spark.read.parquet(f"{world_dir}/post_messages.parquet").repartition(3)
    backlog_df.write.parquet(f"{tmp_path}/topic")
    run(
        "counts --topic OUT/topic --output OUT --checkpoint OUT/checkpoint --once --batch-size 1"
    )
    assert len(list((tmp_path / "counts").iterdir())) == 3
    counts_df = LiveCounts(spark, str(tmp_path)).read()
    assert_matches_sql(counts_df, trends_sql.SLIDING_COUNTS, world_dir)


def test_rejects_max_lateness_where_unsupported(run, capsys):
    with pytest.raises(SystemExit):
        run(
            f"follows {REQUESTS} --store OUT --checkpoint OUT/c --max-lateness '2 hours'"
        )
    assert "unrecognized arguments: --max-lateness" in capsys.readouterr().err
