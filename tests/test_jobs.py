"""Tests for batch job output, idempotency and recovery after interruption."""

import json
import re
from collections import Counter

import pytest

from feedlens.jobs import accounts, edges, loading
from feedlens.jobs.replay import get_serving_table
from feedlens.jobs.store import Store
from feedlens.operators.accounts import deduplicate_accounts
from feedlens.plans import (
    accounts_sql,
    feeds_sql,
    follows_sql,
    loading_sql,
    streams_sql,
)
from feedlens.plans.service import service_replay
from feedlens.sources.inputs import read_table
from tests.support.frames import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    make_df,
    collect_rows,
    run_sql,
)
from tests.support.stops import stopped_at
from tests.support.world import write_tables


@pytest.fixture
def table(spark, world_dir):
    return lambda name: read_table(spark, world_dir, name)


@pytest.fixture
def store(spark, tmp_path):
    """Return a factory that reopens the same store on each call to simulate a job restart."""
    return lambda: Store(spark, f"{tmp_path}/store")


@pytest.fixture
def dumps(world, tmp_path):
    for name in ("account_lines", "post_lines"):
        (tmp_path / name).write_bytes(
            "".join(f"{line}\n" for _, line in world[name]).encode()
        )
    return f"{tmp_path}/account_lines", f"{tmp_path}/post_lines"


def test_bulk_load_overwrites_both_tables_and_reconciles_line_counts(
    store, table, dumps, world_dir
):
    store().import_accounts(table("accounts")).import_posts(table("posts"))
    with stopped_at("posts"):
        loading.bulk_load(store(), *dumps)
    report_df = loading.bulk_load(store(), *dumps)

    sql = f"WITH {loading_sql.CHECKED_LINES} SELECT source, outcome, line FROM checked"
    _, lines = run_sql(sql, world_dir)
    counts = Counter(row[:2] for row in lines)
    assert_rows_equal(
        report_df, [(*outcome, count) for outcome, count in counts.items()]
    )
    assert store().accounts.read().count() == counts["accounts", "loaded"]
    assert store().posts.read().count() == counts["posts", "loaded"]
    rejected_df = (
        store()
        .rejected_accounts.read()
        .union(store().rejected_posts.read())
        .drop("line_no")
    )
    assert_rows_equal(
        rejected_df, [row[1:] for row in lines if row[1] not in ("loaded", "blank")]
    )

    deduplicated_account = store().accounts.read().filter("username = 'twice'").first()
    assert json.loads(deduplicated_account.extra) == {"x": {"y": 2.5}, "ok": True}
    assert re.fullmatch(
        r"\w+ \d+\w\w \d{4}, \d+:\d\d:\d\d [ap]m", deduplicated_account.joined
    )


@pytest.mark.parametrize("stop", ["follows", "posts"])
def test_reload_overwrites_edges_and_allows_batch_id_reuse(
    spark, store, tmp_path, stop
):
    def run_bulk_load(follower, followee):
        # Synthetic dumps with one record each.
        (tmp_path / "a").write_text(
            json.dumps({"username": follower, "following": [followee]})
        )
        (tmp_path / "p").write_text('{"text": "loaded"}')
        loading.bulk_load(store(), f"{tmp_path}/a", f"{tmp_path}/p")

    def run_daily_batch():
        loading.append_posts(
            store(), make_df(spark, "post_lines", [(1, '{"text": "new"}')]), "day1"
        )
        accounts.register_accounts(
            store(), make_df(spark, "signups", [(1, "a", "A", at())]), "day1"
        )

    run_bulk_load("a", "b")
    run_daily_batch()
    with stopped_at(stop):
        run_bulk_load("x", "y")
    run_bulk_load("x", "y")
    assert_rows_equal(store().edges(), [("x", "y", None)])
    for _ in range(2):
        run_daily_batch()
        store().posts.compact()
    assert_rows_equal(store().posts.read().select("text"), [("loaded",), ("new",)])
    assert_rows_equal(store().accounts.read().select("username"), [("x",), ("a",)])


def test_reads_dumps_without_a_store(spark, dumps, world_dir):
    for read_dump, path, sql in [
        (loading.read_users, dumps[0], loading_sql.READ_USERS),
        (loading.read_posts, dumps[1], loading_sql.READ_POSTS),
    ]:
        records_df = read_dump(spark, path).drop("line_no", "extra")
        assert_matches_sql(
            records_df, f"SELECT * EXCLUDE (line_no) FROM ({sql})", world_dir
        )


def test_append_posts_is_idempotent(store, table, world, world_dir):
    store().import_posts(table("posts"))
    with stopped_at("posts"):
        loading.append_posts(store(), table("post_lines"), "dump")
    report_df = loading.append_posts(store(), table("post_lines"), "dump")
    assert_matches_sql(report_df, loading_sql.APPEND_POSTS, world_dir)

    rerun_report_df = loading.append_posts(store(), table("post_lines"), "dump")
    assert_rows_equal(
        rerun_report_df,
        [(day, total, 0, total) for day, _, _, total in collect_rows(report_df)],
    )
    stored_rows = collect_rows(store().posts.read().select(table("posts").columns))
    assert set(world["posts"]) < set(stored_rows)
    assert len({row[0] for row in stored_rows}) == len(stored_rows)
    rejected_sql = f"SELECT * EXCLUDE (source) FROM ({loading_sql.REJECTED_LINES} AND source = 'posts')"
    assert_matches_sql(store().rejected_posts.read(), rejected_sql, world_dir)


def test_merge_account_dump_is_idempotent(store, table, world):
    store().import_accounts(table("accounts"))
    loading.merge_account_dump(store(), table("account_lines"), "first")
    merged_rows = collect_rows(store().accounts.read())
    assert set(collect_rows(world["accounts"])) < {row[:6] for row in merged_rows}
    assert (
        store().rejected_accounts.read().filter("reason = 'username-taken'").count() > 0
    )

    loading.merge_account_dump(store(), table("account_lines"), "second")
    assert_rows_equal(store().accounts.read(), merged_rows)


def test_register_accounts_is_idempotent(store, table, world, world_dir):
    store().import_accounts(table("accounts"))
    with stopped_at("accounts"):
        accounts.register_accounts(store(), table("signups"), "day1")
    for _ in range(2):
        decisions_df = accounts.register_accounts(store(), table("signups"), "day1")
        assert_matches_sql(decisions_df, accounts_sql.REGISTER_ACCOUNTS, world_dir)

    created_rows = [row for row in collect_rows(decisions_df) if row[3] == "created"]
    expected = [row[1:] for row in world["accounts"]]
    expected += [
        (username, name, [], [], joined)
        for _, username, name, _, joined in created_rows
    ]
    assert_rows_equal(
        store().accounts.read().select(table("accounts").columns[1:]), expected
    )


def test_apply_follow_requests_is_idempotent(store, table, world_dir):
    store().import_accounts(table("accounts"))
    with stopped_at("accounts", after_write=True):
        accounts.apply_follow_requests(store(), table("follow_requests"), "day1")
    accounts.apply_follow_requests(store(), table("follow_requests"), "day1")
    accounts_df = deduplicate_accounts(store().accounts.read())
    accounts_df = accounts_df.select("username", "name", "followers", "following")
    assert_matches_sql(accounts_df, follows_sql.APPLY_FOLLOW_REQUESTS, world_dir)


def test_incremental_follow_replay_recovers_from_interruption(store, table, world_dir):
    initial_edges = collect_rows(store().import_follows(table("accounts")).edges())
    requests_df = table("follow_requests")
    with stopped_at("follows"):
        edges.replay_follows(store(), requests_df.filter("seq < 1500"), "early")
    assert_rows_equal(store().edges(), initial_edges)

    for batch_id, predicate in [
        ("early", "seq < 1500"),
        ("late", "seq >= 1500"),
        ("early", "seq < 1500"),
    ]:
        edges.replay_follows(store(), requests_df.filter(predicate), batch_id)
    assert_matches_sql(store().edges(), follows_sql.REPLAY_FOLLOWS, world_dir)


@pytest.mark.parametrize("job", [edges.add_follows, edges.remove_follows])
def test_edge_updates_are_idempotent_across_batch_ids(store, table, job):
    store().import_follows(table("accounts"))
    job(store(), table("follow_requests"), "first")
    first_run_edges = collect_rows(store().edges())
    job(store(), table("follow_requests"), "second")
    assert_rows_equal(store().edges(), first_run_edges)


def test_service_replay_recovers_from_interruption(spark, store, tmp_path):
    # Synthetic records, including one deliberately truncated dump line.
    records = {
        "account_lines": [(1, '{"username": "ada", "name": "Ada"}'), (2, "{cut")],
        "post_lines": [
            (
                1,
                '{"username": "ada", "text": "#old", "created_at": "2023-01-01T00:00:00Z"}',
            )
        ],
        "signups": [(1, "bo", "Bo", at()), (2, "ada", "Other", at())],
        "follow_requests": [(1, "bo", "ada", "follow", at())],
        "post_drafts": [(1, "ada", "#new", at())] * 2 + [(2, "ghost", "#no", at())],
        "page_requests": [
            (1, "bo", "home", None, at(1)),
            (2, "bo", "profile", "ada", at(1)),
            (3, None, "followers", "ada", at(1)),
            (4, None, "following", "ada", at(1)),
        ],
    }
    data_dir = write_tables(records, tmp_path)
    with stopped_at("refused_drafts", after_write=True):
        service_replay(spark, data_dir, store())
    row_counts = dict(collect_rows(service_replay(spark, data_dir, store())))

    assert row_counts == {
        "accounts": 2,
        "posts": 2,
        "follows": 1,
        "signups": 2,
        "rejected_accounts": 1,
        "rejected_posts": 0,
        "refused_drafts": 1,
        "home_pages": 2,
        "profile_pages": 2,
        "following_pages": 0,
        "followers_pages": 1,
        "leaderboards": 10,
    }
    home_pages_df = get_serving_table(store(), "home_pages").read()
    assert_rows_equal(
        home_pages_df.select("viewer_name", "rnk", "text"),
        [("Bo", 1, "#new"), ("Bo", 2, "#old")],
    )
    assert_rows_equal(
        get_serving_table(store(), "followers_pages").read(), [("ada", 0, "bo")]
    )
    assert_rows_equal(
        get_serving_table(store(), "leaderboards").read().select("tag").distinct(),
        [("#new",)],
    )


def test_serving_tables_match_base_tables_after_replay(
    spark, store, world, world_dir, tmp_path
):
    service_replay(spark, world_dir, store())
    account_rows = collect_rows(store().accounts.read().drop("origin", "extra"))
    post_rows = collect_rows(
        store().posts.read().drop("created_ts", "origin", "extra", "created_date")
    )

    usernames = {row[0] for row in run_sql(loading_sql.LOAD_ACCOUNTS, world_dir)[1]}
    usernames |= {row[1] for row in world["signups"]} - {None}
    assert sorted(row[1] for row in account_rows) == sorted(usernames)
    expected_posts = [row[1:3] for row in run_sql(loading_sql.LOAD_POSTS, world_dir)[1]]
    expected_posts += [
        row[1:3] for row in set(world["post_drafts"]) if row[1] in usernames
    ]
    assert_rows_equal([(row[1], row[3]) for row in post_rows], expected_posts)

    rebuilt_dir = write_tables(
        {**world, "accounts": account_rows, "posts": post_rows}, tmp_path
    )
    for table_name, sql in {
        "home_pages": feeds_sql.HOME_TIMELINE,
        "profile_pages": feeds_sql.PROFILE_VIEW,
        "following_pages": follows_sql.FOLLOWING_LIST,
        "followers_pages": follows_sql.FOLLOWERS_LIST,
        "leaderboards": streams_sql.POSTS_TO_TRENDS,
    }.items():
        assert_matches_sql(
            get_serving_table(store(), table_name).read(), sql, rebuilt_dir
        )
