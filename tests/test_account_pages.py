"""Tests for account page contents and the number of scans over the posts table."""

import pytest

from feedlens.operators.feeds import build_account_pages
from feedlens.session import HOT_ROWS_SETTING
from feedlens.sources.scratch import materialize
from tests.support.frames import assert_rows_equal, at, make_df, settings
from tests.support.traffic import shuffled

POST_SCHEMA = (
    "origin STRING, post_id BIGINT, username STRING, created_ts TIMESTAMP, text STRING"
)


def _make_input_dfs(spark, usernames, follows, posts):
    return (
        make_df(spark, "username STRING", [(username,) for username in usernames]),
        make_df(spark, "follower STRING, followee STRING", follows),
        materialize(make_df(spark, POST_SCHEMA, posts)),
    )


def _compute_expected_pages(usernames, follows, posts):
    sorted_posts = sorted(
        posts, key=lambda p: (p[3] or at(-1), p[1], p[0] == "live"), reverse=True
    )
    rows = []
    for owner in set(usernames) - {None}:
        home = [
            post
            for post in sorted_posts
            if post[2] is not None and (owner, post[2]) in follows
        ]
        profile = [post for post in sorted_posts if post[2] == owner][:10]
        for page, page_posts in [("home", home), ("profile", profile)]:
            rows += [
                (owner, page, rank, *post) for rank, post in enumerate(page_posts, 1)
            ]
    return rows


def test_author_skew_keeps_post_scans_bounded(spark):
    # The posts are synthetic.
    posts = [("stored", n, f"u{n % 20}", at(n % 50), "text") for n in range(3000)]
    posts += [("stored", n, "busy", at(n % 50), "text") for n in range(3000, 3300)]
    follows = {(f"v{n}", f"u{n}") for n in range(20)} | {("u0", "busy")}
    usernames = {username for edge in follows for username in edge}
    input_dfs = _make_input_dfs(spark, usernames, follows, posts)
    with settings(spark, {HOT_ROWS_SETTING: "200"}), shuffled(spark) as metrics:
        assert_rows_equal(
            build_account_pages(*input_dfs),
            _compute_expected_pages(usernames, follows, posts),
        )
    assert 0 < metrics["scanned"] < 10 * len(posts)


@pytest.mark.parametrize("hot_rows", ["6", "300", "600", "100000"])
def test_pages_handle_nulls_ties_and_duplicate_posts(spark, hot_rows):
    # The posts are synthetic.
    authors = ["busy"] * 8 + ["quiet", "", "no account", None]
    posts = [
        (
            "stored",
            n,
            authors[n % 12],
            at(n % 9) if n % 7 else None,
            [None, "", f"t{n}"][n % 3],
        )
        for n in range(1100)
    ]
    posts += posts[::13] + [("live", *post[1:]) for post in posts[::11]]
    usernames = ["busy", "quiet", "quiet", "", "reader", "loner", None]
    follows = {
        (a, b)
        for a in ["busy", "", "quiet", "reader", "no account", None]
        for b in authors
    }
    follows -= {("quiet", "quiet")}
    follows |= {("loner", "quiet")}
    with settings(spark, {HOT_ROWS_SETTING: hot_rows}):
        pages_df = build_account_pages(
            *_make_input_dfs(spark, usernames, follows, posts)
        )
        assert_rows_equal(pages_df, _compute_expected_pages(usernames, follows, posts))


def test_empty_posts_table_produces_no_pages(spark):
    assert_rows_equal(
        build_account_pages(*_make_input_dfs(spark, ["a", "b"], [("a", "b")], [])), []
    )
