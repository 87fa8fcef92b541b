"""Tests for trend, feed and follow business rules, using small hand-checkable examples."""

import pytest

from feedlens.operators import feeds, follow_log, follows, hashtags, trends
from feedlens.operators.accounts import find_users
from feedlens.operators.posts import posts_by_author
from feedlens.operators.trends import SlidingWindow
from feedlens.plans import follows as queries
from feedlens.plans.feeds import home_timeline
from feedlens.plans.feeds_sql import HOME_TIMELINE
from tests.support.frames import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    make_df,
    collect_rows,
)
from tests.support.world import account


@pytest.fixture
def texts(spark):
    rows = [(at(0), "#a #a #b"), (at(5, 30), "#b #c"), (at(10), "#c")]
    return make_df(spark, "ts TIMESTAMP, text STRING", rows)


def _make_window_rows(first_minute, last_minute, *entries):
    return [
        (at(minute), *entry)
        for minute in range(first_minute, last_minute + 1)
        for entry in entries
    ]


def test_window_start_is_inclusive_and_ties_break_by_ascending_tag(texts):
    assert_rows_equal(
        trends.compute_trending_hashtags(texts),
        _make_window_rows(1, 5, ("#a", 2, 1), ("#b", 1, 2))
        + _make_window_rows(6, 10, ("#a", 2, 1), ("#b", 2, 2), ("#c", 1, 3))
        + _make_window_rows(11, 15, ("#c", 2, 1), ("#b", 1, 2))
        + _make_window_rows(16, 20, ("#c", 1, 1)),
    )


def test_expired_tags_are_retained_with_zero_count(texts):
    expired_df = trends.compute_counts_with_expired(texts).filter("cnt = 0")
    assert_rows_equal(
        expired_df,
        _make_window_rows(11, 20, ("#a", 0)) + _make_window_rows(16, 20, ("#b", 0)),
    )


def test_trend_report_format(texts):
    reports = dict(
        collect_rows(
            trends.format_trend_report(trends.compute_trending_hashtags(texts))
        )
    )
    assert reports[at(1)] == "\nTop 10 hashtags:\n(2,#a)\n(1,#b)\n"


def test_trending_hashtags_with_custom_window_and_top_k(texts):
    top_tags_df = trends.compute_trending_hashtags(
        texts, SlidingWindow(size=600, slide=300), k=1
    ).drop("rnk")
    expected = [
        (at(5), "#a", 2),
        (at(10), "#a", 2),
        (at(15), "#c", 2),
        (at(20), "#c", 1),
    ]
    assert_rows_equal(top_tags_df, expected)


def test_window_size_must_be_multiple_of_slide():
    with pytest.raises(ValueError, match="multiple"):
        SlidingWindow(size=90, slide=60)


def test_hashtag_variants_are_grouped_by_normalized_tag(spark):
    rows = [("#Spark #spark! #ｓpark #spark!",), ("#alone #alone # #?",), (None,)]
    variants_df = hashtags.find_hashtag_variants(make_df(spark, "text STRING", rows))
    assert_rows_equal(
        variants_df, [("#spark", 3, 4, "#spark!", 2), ("#", 2, 2, "#", 1)]
    )


@pytest.mark.parametrize(
    ("order", "days"),
    [("time", [7, 6, 5, 4, 3, 2, 1]), ("text", [3, 2, 4, 7, 6, 1, 5])],
)
def test_feeds_sort_chronologically_or_lexicographically(spark, order, days):
    timestamps = {
        day: f"{at((day - 1) * 1440):%a %b %d %H:%M:%S +00:00 %Y}"
        for day in range(1, 8)
    }
    posts_df = make_df(
        spark, "posts", [(day, "b", None, "", ts) for day, ts in timestamps.items()]
    )
    accounts_df = make_df(spark, "accounts", [account(1, "a", ["b"])])
    timeline_df = feeds.build_home_timeline(
        accounts_df.select("username"), accounts_df, posts_df, order
    )
    for feed_df in (timeline_df, feeds.recent_posts(posts_df, order=order)):
        assert_rows_equal(feed_df.select("rnk", "post_id"), enumerate(days, 1))


def test_feeds_read_only_the_following_list(spark):
    account_rows = [
        account(1, "a", ["b", "b"]),
        account(2, "b"),
        account(3, "c", followers=["a"]),
    ]
    accounts_df = make_df(spark, "accounts", account_rows)
    posts_df = make_df(
        spark,
        "posts",
        [(i, author, None, "", None) for i, author in enumerate("b" * 12 + "ac")],
    )

    timeline_df = feeds.build_home_timeline(
        make_df(spark, "viewer STRING", ["a", "z"]), accounts_df, posts_df
    )
    assert_rows_equal(
        timeline_df.select("viewer", "post_id"),
        [("a", post_id) for post_id in range(12)],
    )

    views_df = make_df(
        spark, "viewer STRING, owner_name STRING", ["aa", "ab", "ac", "az"]
    )
    page_counts_df = (
        feeds.build_profile_pages(views_df, accounts_df, posts_df)
        .groupBy("owner_name", "action")
        .count()
    )
    assert_rows_equal(
        page_counts_df, [("a", "none", 1), ("b", "unfollow", 10), ("c", "follow", 1)]
    )
    assert_rows_equal(
        follows.get_edge_status(accounts_df),
        [("a", "b", True, False), ("a", "c", False, True)],
    )


def test_home_timeline_matches_sql_above_broadcast_threshold(
    spark, world_dir, monkeypatch
):
    monkeypatch.setattr(feeds, "_FEW_AUTHORS_BYTES", 0)
    assert_matches_sql(home_timeline(spark, world_dir), HOME_TIMELINE, world_dir)


def test_looks_up_users_and_posts_by_exact_username(spark):
    accounts_df = make_df(
        spark, "accounts", [account(2, "a"), account(1, "a"), account(3, "A")]
    )
    posts_df = make_df(
        spark, "posts", [(1, "a", None, "", None), (2, "a ", None, "", None)]
    )
    assert_rows_equal(find_users(accounts_df, ["a", "z"]).select("account_id"), [(1,)])
    assert_rows_equal(posts_by_author(posts_df, ["a"]).select("post_id"), [(1,)])


def test_refollow_appends_to_end_of_following_list(spark):
    steps = [
        ("b", "follow", "applied"),
        ("c", "follow", "applied"),
        ("b", "follow", "already_following"),
        ("d", "unfollow", "already_unfollowed"),
        ("b", "unfollow", "applied"),
        ("b", "follow", "applied"),
    ]
    request_rows = [
        (seq, "a", followee, op, at(-seq))
        for seq, (followee, op, _) in enumerate(steps)
    ]
    requests_df = make_df(spark, "follow_requests", request_rows)
    accounts_df = make_df(spark, "accounts", [account(1, "a"), account(2, "b")])
    outcomes_df = follow_log.compute_follow_outcomes(accounts_df, requests_df).select(
        "seq", "outcome"
    )
    assert_rows_equal(outcomes_df, enumerate(outcome for *_, outcome in steps))
    documents_df = follow_log.build_updated_documents(accounts_df, requests_df)
    assert_rows_equal(
        documents_df.select("username", "followers", "following"),
        [("a", [], ["c", "b"]), ("b", ["a"], [])],
    )


def _replay_requests_sequentially(tables):
    follow_lists = {}
    for _, username, _, followers, following, _ in sorted(tables["accounts"]):
        if username is not None:
            follow_lists.setdefault(
                username, (list(followers or []), list(following or []))
            )
    outcomes = {}
    for seq, follower, followee, op, _ in sorted(set(tables["follow_requests"])):
        incoming, outgoing = (
            follow_lists.get(followee, ([], []))[0],
            follow_lists.get(follower, ([], []))[1],
        )
        edge_exists = follower in incoming or followee in outgoing
        if None in (follower, followee) or op not in ("follow", "unfollow"):
            outcomes[seq] = "invalid"
        elif op == "follow":
            outcomes[seq] = "already_following" if edge_exists else "applied"
            if not edge_exists:
                incoming.append(follower)
                outgoing.append(followee)
        else:
            outcomes[seq] = "applied" if edge_exists else "already_unfollowed"
            incoming[:] = [name for name in incoming if name != follower]
            outgoing[:] = [name for name in outgoing if name != followee]
    return follow_lists, outcomes


def test_batch_follow_processing_matches_sequential_replay(spark, world, world_dir):
    expected_lists, expected_outcomes = _replay_requests_sequentially(world)
    documents_df = queries.apply_follow_requests(spark, world_dir).drop("name")
    assert_rows_equal(
        documents_df,
        [(username, *user_lists) for username, user_lists in expected_lists.items()],
    )
    outcomes_df = queries.follow_outcomes(spark, world_dir)
    assert_rows_equal(outcomes_df.select("seq", "outcome"), expected_outcomes.items())


def test_rebuild_user_documents_is_idempotent(spark, world):
    rebuilt_df = follows.rebuild_user_documents(
        make_df(spark, "accounts", world["accounts"])
    )
    assert_rows_equal(follows.rebuild_user_documents(rebuilt_df), rebuilt_df)
