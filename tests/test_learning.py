"""Tests that evaluate models and approximations against held-out data or exact results."""

import random
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.graph.model import FollowGraph
from feedlens.learning import forecasts, hashtags, tag_vectors, themes
from feedlens.learning.follows import predict_follows
from feedlens.operators.posts import with_created_ts
from feedlens.plans import learning as queries
from feedlens.plans.accounts import approx_posting_gaps
from feedlens.plans.common_sql import FOLLOW_LOG, TIMED_POSTS
from feedlens.plans.hashtags import approx_hashtag_authors, hashtag_variants
from feedlens.plans.learning import FOLLOW_CUTOFF, POST_CUTOFF
from feedlens.sources.inputs import read_table, read_tables
from tests.support import graphs
from tests.support.frames import (
    assert_rows_equal,
    at,
    make_df,
    collect_rows,
    run_sql,
    settings,
)

HOUR = timedelta(hours=1)
WEEK = timedelta(days=7)


class Post(NamedTuple):
    id: int
    author: str | None
    ts: datetime | None
    tags: list[str]
    has_words: bool


@pytest.fixture(scope="module")
def all_posts(sample_dir):
    sql = f"WITH {TIMED_POSTS} SELECT post_id, username, created_ts, text FROM timed"
    posts = []
    for *metadata, text in run_sql(sql, sample_dir)[1]:
        tokens = [token for token in (text or "").split(" ") if token]
        tags = [token for token in tokens if token.startswith("#")]
        posts.append(Post(*metadata, tags, len(tokens) > len(tags)))
    return posts


@pytest.fixture(scope="module")
def past(all_posts):
    return [post for post in all_posts if post.ts and post.ts < POST_CUTOFF]


@pytest.fixture(scope="module")
def future(all_posts):
    return [post for post in all_posts if post.ts and post.ts >= POST_CUTOFF]


def _rank_by_frequency(counts):
    return sorted(counts, key=lambda item: (-counts[item], item))


def _group_tags_by_author(posts):
    tags_by_author = defaultdict(set)
    for post in posts:
        if post.author is not None and post.tags:
            tags_by_author[post.author].update(post.tags)
    return tags_by_author


def _collect_recommendations(df, k):
    """Collect ``(key, rnk, item, score)`` rows into item sets by key, checking count and order."""
    entries_by_key = defaultdict(list)
    for key, *entry in sorted(collect_rows(df)):
        entries_by_key[key].append(entry)
    for entries in entries_by_key.values():
        assert [rank for rank, _, _ in entries] == list(range(1, k + 1))
        assert all((-a[2], a[1]) < (-b[2], b[1]) for a, b in pairwise(entries))
    return {
        key: {item for _, item, _ in entries} for key, entries in entries_by_key.items()
    }


def _get_top_unused_items(ranking, used_items):
    return set(
        [item for item in ranking[: 10 + len(used_items)] if item not in used_items][
            :10
        ]
    )


def test_predicted_follows_outperform_popularity_baseline(spark, sample_dir):
    train_follows = graphs.load_follow_graph(sample_dir)
    popular = _rank_by_frequency(
        {
            node: len(followers)
            for node, followers in graphs.reverse_graph(train_follows).items()
        }
    )
    holdout_follows = defaultdict(set)
    sql = f"WITH {FOLLOW_LOG} SELECT follower, followee, ts FROM requests WHERE op = 'follow'"
    for follower, followee, ts in run_sql(sql, sample_dir)[1]:
        if follower in train_follows:
            (train_follows if ts < FOLLOW_CUTOFF else holdout_follows)[follower].add(
                followee
            )

    predictions = _collect_recommendations(
        queries.predict_follows(spark, sample_dir), 10
    )
    assert predictions.keys() == train_follows.keys()
    assert not any(
        predictions[node] & (train_follows[node] | {node}) for node in train_follows
    )
    hits = sum(len(predictions[node] & holdout_follows[node]) for node in train_follows)
    baseline = sum(
        len(
            _get_top_unused_items(popular, train_follows[node] | {node})
            & holdout_follows[node]
        )
        for node in train_follows
    )
    assert hits >= 1.5 * baseline


def test_suggested_hashtags_outperform_popularity_baseline(
    spark, sample_dir, past, future
):
    popular = set(
        _rank_by_frequency(Counter(tag for post in past for tag in set(post.tags)))[:3]
    )
    holdout_tags = {post.id: set(post.tags) for post in future if post.has_words}
    predictions = _collect_recommendations(
        queries.suggest_hashtags(spark, sample_dir), 3
    )
    assert predictions.keys() == holdout_tags.keys()
    hits = sum(
        bool(predictions[post_id] & tags) for post_id, tags in holdout_tags.items()
    )
    assert hits >= 2 * sum(bool(popular & tags) for tags in holdout_tags.values())


def test_recommended_hashtags_outperform_popularity_baseline(
    spark, sample_dir, past, future
):
    train_tags = _group_tags_by_author(past)
    holdout_tags = _group_tags_by_author(future)
    popular = _rank_by_frequency(
        Counter(tag for tags in train_tags.values() for tag in tags)
    )
    predictions = _collect_recommendations(
        queries.recommend_hashtags(spark, sample_dir), 10
    )
    assert predictions.keys() == train_tags.keys()
    assert not any(predictions[author] & train_tags[author] for author in train_tags)
    hits = sum(len(predictions[author] & holdout_tags[author]) for author in train_tags)
    baseline = sum(
        len(_get_top_unused_items(popular, train_tags[author]) & holdout_tags[author])
        for author in train_tags
    )
    assert hits >= 1.5 * baseline


def test_forecast_outperforms_mean_and_median_baselines(
    spark, sample_dir, past, future
):
    top_tags = _rank_by_frequency(Counter(tag for post in past for tag in post.tags))[
        :10
    ]
    hourly_counts = Counter(
        (tag, (post.ts - POST_CUTOFF) // HOUR)
        for post in past + future
        for tag in post.tags
    )
    history = np.array(
        [[hourly_counts[tag, hour] for hour in range(-21 * 24, 0)] for tag in top_tags]
    )
    actuals = np.array(
        [[hourly_counts[tag, hour] for hour in range(168)] for tag in top_tags]
    )
    predictions = {
        row[:2]: row[2]
        for row in collect_rows(queries.forecast_hashtags(spark, sample_dir))
    }
    hours = [POST_CUTOFF + hour * HOUR for hour in range(168)]
    forecast = np.array(
        [[predictions.pop((tag, hour)) for hour in hours] for tag in top_tags]
    )
    assert not predictions
    for baseline_fn in (np.mean, np.median):
        assert (
            abs(actuals - forecast).sum()
            < abs(actuals - baseline_fn(history, axis=1, keepdims=True)).sum()
        )


def test_silent_author_predictions_meet_auc_and_brier_thresholds(
    spark, sample_dir, past, future
):
    rows = collect_rows(queries.predict_silent_authors(spark, sample_dir))
    post_counts = Counter(post.author for post in past if post.author is not None)
    assert_rows_equal([row[:2] for row in rows], post_counts.items())
    active_authors = {post.author for post in future if post.ts < POST_CUTOFF + WEEK}
    is_silent = np.array([author not in active_authors for author, _, _ in rows])
    probabilities = np.array([p_silent for _, _, p_silent in rows])
    auc = (
        np.sign(
            np.subtract.outer(probabilities[is_silent], probabilities[~is_silent])
        ).mean()
        + 1
    ) / 2
    assert auc >= 0.75
    assert ((probabilities - is_silent) ** 2).mean() < 0.9 * is_silent.var()


@pytest.mark.parametrize(
    "model",
    [
        hashtags.recommend_hashtags,
        forecasts.forecast_hashtags,
        forecasts.predict_silent_authors,
    ],
)
def test_posts_after_cutoff_do_not_leak_into_model(spark, world_dir, model):
    posts_df = with_created_ts(read_table(spark, world_dir, "posts"))
    cutoff = at(8 * 1440)
    assert_rows_equal(
        model(posts_df, cutoff),
        model(posts_df.filter(F.col("created_ts") < cutoff), cutoff),
    )


def test_holdout_tags_do_not_leak_into_suggestions(spark, world_dir):
    posts_df = with_created_ts(read_table(spark, world_dir, "posts"))
    cutoff = at(5 * 1440)
    untagged_text = F.when(
        F.col("created_ts") >= cutoff, F.regexp_replace("text", "(^| )#[^ ]*", " ")
    )
    stripped_df = posts_df.withColumn("text", F.coalesce(untagged_text, "text"))
    expected_df = hashtags.suggest_hashtags(posts_df, cutoff)
    assert_rows_equal(hashtags.suggest_hashtags(stripped_df, cutoff), expected_df)


def test_requests_after_cutoff_do_not_leak_into_predicted_follows(spark, world_dir):
    accounts_df, requests_df = read_tables(
        spark, world_dir, "accounts", "follow_requests"
    )
    graph = FollowGraph.of(accounts_df)
    cutoff = at(100)
    train_df = requests_df.filter(F.col("ts") < cutoff)
    assert_rows_equal(
        predict_follows(graph, requests_df, cutoff),
        predict_follows(graph, train_df, cutoff),
    )


def _compute_between_cluster_ss(vectors, labels):
    clusters = [vectors[labels == label] for label in set(labels)]
    uncentred_ss = sum(
        (cluster.sum(axis=0) ** 2).sum() / len(cluster) for cluster in clusters
    )
    return uncentred_ss - (vectors.sum(axis=0) ** 2).sum() / len(vectors)


def _run_reference_k_means(vectors, seed):
    centroids = np.random.default_rng(seed).choice(vectors, 16, replace=False)
    previous_labels = None
    labels = np.zeros(len(vectors))
    while not np.array_equal(previous_labels, labels):
        distances = (centroids**2).sum(axis=1) - 2 * vectors @ centroids.T
        previous_labels = labels
        labels = distances.argmin(axis=1)
        for label in set(labels):
            centroids[label] = vectors[labels == label].mean(axis=0)
    return labels


def test_interest_groups_are_close_to_reference_k_means_and_deterministic(
    spark, sample_dir, all_posts
):
    tags_by_author = _group_tags_by_author(all_posts)
    rows = sorted(collect_rows(queries.author_interest_groups(spark, sample_dir)))
    assert_rows_equal(
        [row[:2] for row in rows],
        [(author, len(tags)) for author, tags in tags_by_author.items()],
    )
    tags = sorted(set().union(*tags_by_author.values()))
    vectors = np.array(
        [
            [(tag in tags_by_author[name]) / n**0.5 for tag in tags]
            for name, n, _ in rows
        ]
    )
    labels = np.array([row[2] for row in rows])
    assert set(labels) <= set(range(16))
    reference_ss = np.median(
        [
            _compute_between_cluster_ss(vectors, _run_reference_k_means(vectors, seed))
            for seed in range(5)
        ]
    )
    assert _compute_between_cluster_ss(vectors, labels) >= 0.9 * reference_ss
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert_rows_equal(queries.author_interest_groups(spark, sample_dir), rows)


@pytest.fixture
def planted_posts(spark):
    """Generate synthetic single-tag posts on four topics with distinct vocabularies and tags."""
    rng = random.Random(0)
    rows = []
    for post_id in range(1200):
        topic = "abcd"[post_id % 4]
        words = [f"{topic}{rng.randrange(30)}" for _ in range(8)]
        text = " ".join(["the", *words, f"#{topic}{rng.randrange(4)}"])
        rows.append((post_id, "u", None, text, at(60 * (post_id % 4)).isoformat()))
    rows_without_words = [(-1, None, None, None, None), (-2, "u", None, "#a0", None)]
    return make_df(spark, "posts", rows + rows_without_words)


def test_topic_model_recovers_synthetic_topics(planted_posts):
    model = themes.Themes.learn(planted_posts, themes=8)
    rows = sorted(collect_rows(themes.post_topics(planted_posts, model)))
    assert rows[:2] == [(-2, None, None, None, None), (-1, None, None, None, None)]
    for _, topic_id, _, weight, distribution in rows[2:]:
        assert (
            sum(distribution) == pytest.approx(1) and distribution[topic_id] == weight
        )
    assert (
        np.mean(
            [label[0] == "abcd"[post_id % 4] for post_id, _, label, _, _ in rows[2:]]
        )
        >= 0.95
    )

    top_topics_df = themes.trending_topics(planted_posts, model, k=1)
    expected = [(at(60 * hour), topic) for hour, topic in enumerate("abcd")]
    assert_rows_equal(
        top_topics_df.selectExpr("period_start", "left(topic_label, 1)"), expected
    )


def test_tags_with_shared_vocabulary_are_related_without_cooccurring(planted_posts):
    related_tags = _collect_recommendations(
        tag_vectors.find_nearest_tags(
            tag_vectors.build_tag_vectors(planted_posts), k=3
        ),
        3,
    )
    tag_groups = [{f"#{topic}{i}" for i in range(4)} for topic in "abcd"]
    assert related_tags == {tag: group - {tag} for group in tag_groups for tag in group}


def test_nearest_tags_recall_across_many_blocks(spark):
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.normal(size=(100, tag_vectors.DIMENSIONS)), 30, axis=0)
    vectors += 0.5 * rng.normal(size=vectors.shape)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = [(str(i), vector) for i, vector in enumerate(vectors)]
    vectors_df = make_df(spark, "tag STRING, vector ARRAY<DOUBLE>", rows)
    neighbours = _collect_recommendations(
        tag_vectors.find_nearest_tags(vectors_df, reach=40), 10
    )
    exact_neighbours = np.argsort(-vectors @ vectors.T, axis=1)[:, 1:11]
    assert (
        np.mean(
            [
                len(neighbours[str(n)] & set(map(str, row)))
                for n, row in enumerate(exact_neighbours)
            ]
        )
        >= 9
    )


def test_nearest_tags_recall_when_multiple_passes_are_needed(spark):
    # Sorting gives little locality on unclustered vectors, and the first pass checks at most 480 candidates.
    vectors = np.random.default_rng(0).normal(size=(5000, tag_vectors.DIMENSIONS))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = [(str(i), vector) for i, vector in enumerate(vectors)]
    vectors_df = make_df(spark, "tag STRING, vector ARRAY<DOUBLE>", rows)
    neighbours = _collect_recommendations(
        tag_vectors.find_nearest_tags(vectors_df, reach=20), 10
    )
    exact_neighbours = np.argsort(-vectors @ vectors.T, axis=1)[:, 1:11]
    assert (
        np.mean(
            [
                len(neighbours[str(n)] & set(map(str, row)))
                for n, row in enumerate(exact_neighbours)
            ]
        )
        >= 9.7
    )


@pytest.mark.parametrize("tags", ["", "a", "ab", "abcde"])
def test_nearest_tags_search_terminates_with_few_or_identical_vectors(spark, tags):
    vector = np.eye(tag_vectors.DIMENSIONS)[0]
    vectors_df = make_df(
        spark, "tag STRING, vector ARRAY<DOUBLE>", [(tag, vector) for tag in tags]
    )
    expected = [
        (a, rank, b, 1.0)
        for a in tags
        for rank, b in enumerate(tags.replace(a, "")[:2], 1)
    ]
    assert_rows_equal(
        tag_vectors.find_nearest_tags(vectors_df, k=2, recall=1), expected
    )


def test_topics_cover_posts_with_words_and_correlate_with_tags(
    spark, sample_dir, all_posts
):
    topics = dict(
        collect_rows(
            queries.post_topics(spark, sample_dir).select("post_id", "topic_id")
        )
    )
    assert {post.id: post.has_words for post in all_posts} == {
        post_id: topic is not None for post_id, topic in topics.items()
    }
    # Tags are not model features, so posts with the same tag share a topic only through their words.
    topic_sizes = Counter(topics.values())
    topic_counts_by_tag = defaultdict(Counter)
    for post in all_posts:
        for tag in set(post.tags) if post.has_words else ():
            topic_counts_by_tag[tag][topics[post.id]] += 1
    purity = np.mean(
        [
            max(c.values()) / c.total()
            for c in topic_counts_by_tag.values()
            if c.total() >= 20
        ]
    )
    assert purity >= 0.5 and max(topic_sizes.values()) <= 0.25 * len(topics)

    hourly_counts = defaultdict(Counter)
    for post in all_posts:
        if post.ts and post.has_words:
            hourly_counts[post.ts.replace(minute=0, second=0, microsecond=0)][
                topics[post.id]
            ] += 1
    assert_rows_equal(
        queries.trending_topics(spark, sample_dir).drop("topic_label"),
        [
            (hour, topic, counts[topic], rank)
            for hour, counts in hourly_counts.items()
            for rank, topic in enumerate(_rank_by_frequency(counts)[:3], 1)
        ],
    )


def test_related_hashtags_coverage_and_recall(spark, sample_dir, all_posts):
    related_df = queries.related_hashtags(spark, sample_dir)
    neighbours = _collect_recommendations(related_df.drop("texts", "related_texts"), 10)
    assert neighbours.keys() == {
        tag for post in all_posts if post.has_words for tag in post.tags
    }

    vector_rows = collect_rows(
        tag_vectors.build_tag_vectors(read_table(spark, sample_dir, "posts"))
    )
    assert_rows_equal(
        related_df.select("tag", "texts").distinct(), [row[:2] for row in vector_rows]
    )
    tag_index = {tag: i for i, (tag, _, _) in enumerate(vector_rows)}
    vectors = np.array([vector for _, _, vector in vector_rows])
    similarity = vectors @ vectors.T
    top_k_threshold = np.sort(similarity, axis=1)[:, -11]
    is_top_k = similarity >= top_k_threshold[:, None] - 1e-6
    assert (
        np.mean(
            [
                is_top_k[tag_index[a], tag_index[b]]
                for a in neighbours
                for b in neighbours[a]
            ]
        )
        >= 0.95
    )


def test_hashtag_variants_are_grouped_by_normalized_tag(spark, sample_dir, all_posts):
    counts = Counter(tag for post in all_posts for tag in post.tags)
    punctuation = "".join(
        c for c in map(chr, range(0x20000)) if unicodedata.category(c)[0] == "P"
    )
    variants = defaultdict(list)
    for tag in _rank_by_frequency(counts):
        normalized = unicodedata.normalize("NFKC", tag).lower()
        variants["#" + normalized[1:].rstrip(punctuation + " \t\n\r")].append(tag)
    expected = [
        (
            base_tag,
            len(tags),
            sum(counts[tag] for tag in tags),
            tags[0],
            counts[tags[0]],
        )
        for base_tag, tags in variants.items()
        if len(tags) > 1
    ]
    assert_rows_equal(hashtag_variants(spark, sample_dir), expected)


def test_approx_author_counts_are_within_tolerance(spark, sample_dir, past, future):
    authors = defaultdict(list)
    for post in past + future:
        for tag in set(post.tags) if post.author is not None else ():
            authors[tag, post.ts.date()].append(post.author)
    rows = collect_rows(approx_hashtag_authors(spark, sample_dir))
    assert_rows_equal(
        [row[:3] for row in rows],
        [(*key, len(names)) for key, names in authors.items()],
    )
    for tag, day, _, *estimates in rows:
        daily_authors = [
            set(authors.get((tag, day - timedelta(days=days_ago)), ()))
            for days_ago in range(7)
        ]
        assert estimates == pytest.approx(
            [len(daily_authors[0]), len(set().union(*daily_authors))], rel=0.05, abs=1
        )


def test_approx_gap_quantiles_are_observed_values_within_rank_tolerance(
    spark, sample_dir, past, future
):
    gaps_by_day = defaultdict(list)
    posts = sorted(
        (post.author, post.ts) for post in past + future if post.author is not None
    )
    for (author, ts), (next_author, next_ts) in pairwise(posts):
        if author == next_author:
            gaps_by_day[next_ts.date()].append((next_ts - ts).total_seconds())
    rows = collect_rows(approx_posting_gaps(spark, sample_dir))
    assert_rows_equal(
        [row[:2] for row in rows],
        [(day, len(gaps)) for day, gaps in gaps_by_day.items()],
    )
    for day, gap_count, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            ranks = [
                rank
                for rank, gap in enumerate(sorted(gaps_by_day[day]), 1)
                if gap == estimate
            ]
            assert (
                min(abs(rank - quantile * gap_count) for rank in ranks)
                <= 0.005 * gap_count + 1
            )
