"""Tests for the shuffle volume of the related-hashtag search."""

import numpy as np

from feedlens.learning.hashtags import TagCooccurrences
from feedlens.learning.tag_vectors import DIMENSIONS, find_nearest_tags
from tests.support.frames import assert_rows_equal, make_df
from tests.support.traffic import shuffled


def test_search_pass_shuffles_each_vector_about_once_per_sort_order(spark):
    vectors = np.random.default_rng(0).normal(size=(1000, DIMENSIONS))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = [(str(i), vector) for i, vector in enumerate(vectors)]
    vectors_df = make_df(spark, "tag STRING, vector ARRAY<DOUBLE>", rows)
    with shuffled(spark) as shuffle_metrics:
        assert find_nearest_tags(vectors_df, reach=20, recall=0).count() == 10_000
    assert vectors.nbytes < shuffle_metrics["bytes"] < 14 * vectors.nbytes


def test_cooccurrences_include_all_pairs_for_short_and_long_texts(spark, either_path):
    # The post texts are synthetic test data.
    posts_df = make_df(
        spark, "text STRING", [("a #x",), ("a b c d #x #y",), ("#z",), (None,)]
    )
    pairs = [(word, tag) for word in "abcd" for tag in ("#x", "#y")]
    assert_rows_equal(
        TagCooccurrences(posts_df).together,
        [(*pair, 1 + (pair == ("a", "#x"))) for pair in pairs],
    )
