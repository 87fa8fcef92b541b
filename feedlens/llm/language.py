"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword of +1 and -1 values, and each bit has a logistic classifier over hashed
character n-grams. The predicted language is the one whose codeword has the lowest loss, with each
bit weighted by its reliability for that language (Escalera et al., "Loss-weighted decoding for
error-correcting output coding", 2008). Codewords are far apart, so decoding tolerates a wrong bit.
"""

import math
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import groupby, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.tasks import (
    make_batched_udf,
    prepare_session,
    text_or_empty,
    with_struct_fields,
)
from feedlens.scaling.ordering import get_first_per_key, get_top_k_per_key
from feedlens.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"
MAX_LANGUAGES = 1024

_BUCKET_BITS = 17
# Odd hash multipliers, indexed both by position within an n-gram and by n-gram length.
_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)
_CONTEXT = len(_MULTIPLIERS) - 1
_CHARS_AT_A_TIME = 1 << 18
_TEXTS_PER_LANE = 10
_TEXTS_PER_LEARNER = 1000
_MAX_LEARNERS = 8
_EPOCHS = 3
_LEARNING_RATE = 0.5


@dataclass(frozen=True)
class LanguageModel:
    """A trained ECOC language classifier.

    ``codes`` and ``reliability`` have shape (languages, bits); ``weights`` has shape (buckets, bits).
    """

    languages: tuple[str, ...]
    codes: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert classifier margins to language probabilities by a softmax over negated losses."""
        losses = (self.reliability * np.logaddexp(0, -self.codes * margins)).sum(axis=1)
        odds = np.exp((losses.min() - losses) * len(margins))
        return odds / odds.sum()


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score_gap: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Classify each full text, adding ``lang_pred``, ``score``, ``ambiguous`` and ``rejected``.

    The score is the top language's probability, from 0 to 1. A text is ambiguous if the gap to the
    runner-up is below ``min_score_gap``, as with mixed languages or an unknown script; exact ties
    are broken alphabetically. A text that is null or has no letters is ``und`` with score 0. Both
    cases are rejected. A model with no languages predicts ``und`` for all texts, but does not
    reject those with letters. Existing columns with these four names are replaced. Rows are
    classified independently without a shuffle, so duplicates are preserved and empty input gives
    empty output.
    """
    broadcast_model = prepare_session(docs.sparkSession).sparkContext.broadcast(model)

    def identify(text: str) -> tuple[str, float, bool, bool]:
        local_model = broadcast_model.value
        has_letter = any(map(str.isalpha, text))
        if not has_letter or not local_model.languages:
            return UNDETERMINED, 0.0, False, not has_letter
        probs = local_model.decode(_compute_margins(text, local_model.weights))
        second_score, top_score = sorted([0.0, *probs.tolist()])[-2:]
        is_ambiguous = top_score - second_score < min_score_gap
        return (
            local_model.languages[probs.argmax()],
            top_score,
            is_ambiguous,
            is_ambiguous,
        )

    schema = "lang_pred STRING, score DOUBLE, ambiguous BOOLEAN, rejected BOOLEAN"
    return with_struct_fields(
        docs, make_batched_udf(identify, schema)(text_or_empty(text_col))
    )


def fit_language_model(
    docs: DataFrame,
    texts_per_language: int = 1000,
    lang_col: str = "lang",
    text_col: str = "text",
) -> LanguageModel:
    """Train a classifier on at most ``texts_per_language`` distinct full texts per language.

    Texts are sampled by hash, so duplicates count once and the model does not depend on the input
    partitioning. Rows with a null language or no letters are dropped.
    """
    prepare_session(docs.sparkSession)
    labeled_docs = (
        docs.filter(F.isnotnull(lang_col) & F.col(text_col).rlike(r"\p{L}"))
        .select(
            F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")
        )
        .withColumn("draw", F.xxhash64("text"))
    )
    with scratch_scope():
        sample_keys = materialize(
            _sample_per_language(labeled_docs, texts_per_language)
        )
        class_counts = dict(
            sample_keys.groupBy("lang").count().sort("lang").take(MAX_LANGUAGES + 1)
        )
        if len(class_counts) > MAX_LANGUAGES:
            raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
        languages = tuple(class_counts)
        codes = build_codewords(len(class_counts))
        if len(languages) < 2:
            return LanguageModel(
                languages, codes, codes, np.zeros((1 << _BUCKET_BITS, 0))
            )
        sample = materialize(_fetch_sample_texts(sample_keys, labeled_docs, languages))
        weights = _train(sample, codes, np.array(list(class_counts.values())))
        return LanguageModel(
            languages, codes, _compute_bit_reliability(sample, codes, weights), weights
        )


def build_codewords(num_languages: int) -> np.ndarray:
    """Build the code matrix, with one row of +1 and -1 values per language.

    Up to six languages use an exhaustive code of all binary splits. Larger sets use 10 log2(n)
    random balanced splits, choosing the candidate matrix with the largest minimum Hamming distance.
    """
    if num_languages <= 6:
        splits = [
            (1, *rest) for rest in product((-1, 1), repeat=max(num_languages - 1, 0))
        ][:-1]
        return np.array(splits, np.float32).reshape(len(splits), num_languages).T
    rng = np.random.default_rng(0)
    balanced_split = np.resize(np.float32([1, -1]), (num_languages, 1))
    balanced_splits = np.tile(balanced_split, math.ceil(10 * math.log2(num_languages)))
    candidates = (rng.permuted(balanced_splits, axis=0) for _ in range(100))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


def ngram_profile(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's 1- to 4-gram hash buckets and the square roots of their frequencies."""
    window_profiles = map(_count_ngrams, _letter_windows(text + " "))
    buckets, counts = next(window_profiles)
    for window_buckets, window_counts in window_profiles:
        buckets, inverse = np.unique(
            np.concatenate([buckets, window_buckets]), return_inverse=True
        )
        counts = np.bincount(inverse, np.concatenate([counts, window_counts]))
    return buckets, np.sqrt(counts / counts.sum(), dtype=np.float32)


def _letter_windows(text: str) -> Iterator[np.ndarray]:
    """Yield windows of lowercase code points, collapsing each run of non-letters to a single 0.

    Consecutive windows overlap by ``_CONTEXT`` elements.
    """
    window = np.zeros(_CONTEXT, np.uint32)
    for start in range(0, len(text), _CHARS_AT_A_TIME):
        code_points = np.frombuffer(
            text[start : start + _CHARS_AT_A_TIME].encode("utf-32-le"), "<u4"
        )
        codes = np.concatenate([window[-1:], _letter_codes().take(code_points)])
        window = np.concatenate(
            [window[-_CONTEXT:], codes[1:][(codes[1:] | codes[:-1]) > 0]]
        )
        yield window


def _count_ngrams(window: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hashes = np.empty((len(_MULTIPLIERS), len(window) - _CONTEXT), np.uint32)
    running_hash = np.zeros(len(window) - _CONTEXT, np.uint32)
    for lag, multiplier in enumerate(_MULTIPLIERS):
        running_hash += window[_CONTEXT - lag : len(window) - lag] * multiplier
        hashes[lag] = running_hash * multiplier
    return np.unique(hashes >> (32 - _BUCKET_BITS), return_counts=True)


@cache
def _letter_codes() -> np.ndarray:
    """Build a code point lookup table: lowercase for letters and combining marks, otherwise 0."""
    characters = map(chr, range(sys.maxunicode + 1))
    codes = (
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else 0
        for c in characters
    )
    return np.fromiter(codes, np.uint32)


def _compute_margins(text: str, weights: np.ndarray) -> np.ndarray:
    buckets, values = ngram_profile(text)
    return (values @ weights.take(buckets, axis=0)).astype(np.float64)


def _sample_per_language(labeled_docs: DataFrame, texts_per_language: int) -> DataFrame:
    """Return the sampled ``(lang, draw)`` keys, splitting each language's quota across shards."""
    num_shards = math.ceil(texts_per_language / _TEXTS_PER_LANE)
    keys = labeled_docs.select("lang", "draw").distinct()
    sharded_keys = keys.withColumn("lane", F.pmod("draw", F.lit(num_shards)))
    sample_keys = get_top_k_per_key(
        sharded_keys, ["lang", "lane"], ["draw"], texts_per_language // num_shards
    )
    return sample_keys.select(keys.columns)


def _fetch_sample_texts(
    sample_keys: DataFrame, labeled_docs: DataFrame, languages: tuple[str, ...]
) -> DataFrame:
    """Look up the sampled texts. The earlier language count check bounds the broadcast size."""
    sampled_docs = labeled_docs.join(
        F.broadcast(sample_keys), sample_keys.columns, "left_semi"
    )
    label = F.array_position(F.lit(list(languages)), F.col("lang")) - 1
    return get_first_per_key(sampled_docs, sample_keys.columns, ["draw"]).select(
        label.alias("label"), "draw", text_or_empty("text").alias("text")
    )


def _train(
    sample: DataFrame, codes: np.ndarray, class_counts: np.ndarray
) -> np.ndarray:
    """Train an online AdaGrad learner on each shard of the sample and average their weights."""
    num_learners = min(
        math.ceil(class_counts.sum() / _TEXTS_PER_LEARNER), _MAX_LEARNERS
    )
    class_weights = np.sqrt(class_counts.mean() / class_counts, dtype=np.float32)
    shape = (1 << _BUCKET_BITS, codes.shape[1])

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for learner_id, examples in groupby(rows, itemgetter("learner")):
            weights = np.zeros(shape, np.float32)
            grad_sq_sum = np.full(shape, 1e-4, np.float32)
            for example in examples:
                buckets, values = ngram_profile(example["text"])
                errors = (
                    codes[example["label"]] - np.tanh(values @ weights[buckets] / 2)
                ) / 2
                neg_grad = np.outer(values, errors * class_weights[example["label"]])
                grad_sq_sum[buckets] += neg_grad * neg_grad
                weights[buckets] += (
                    _LEARNING_RATE * neg_grad / np.sqrt(grad_sq_sum[buckets])
                )
            yield pa.record_batch(
                {"learner": [learner_id], "weights": [weights.tobytes()]}
            )

    learner_weights = (
        sample.withColumn("learner", F.pmod(F.xxhash64("draw"), F.lit(num_learners)))
        .repartition(4 * num_learners, "learner")
        .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(_EPOCHS))))
        .sortWithinPartitions("learner", "epoch", F.xxhash64("draw", "epoch", "label"))
        .mapInArrow(train_partition, "learner BIGINT, weights BINARY")
    )
    models = [
        np.frombuffer(row.weights, np.float32)
        for row in sorted(learner_weights.collect())
    ]
    return (sum(models) / len(models)).reshape(shape)


def _compute_bit_reliability(
    sample: DataFrame, codes: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return each bit classifier's accuracy on each language, normalized to sum to 1 per language."""
    broadcast_weights = sample.sparkSession.sparkContext.broadcast(weights)
    correct_bits_udf = make_batched_udf(
        lambda text, label: (
            _compute_margins(text, broadcast_weights.value) * codes[label] > 0
        ).tolist(),
        "ARRAY<BOOLEAN>",
    )
    outcomes = F.posexplode_outer(correct_bits_udf("text", "label"))
    bit_outcomes = sample.select("label", outcomes.alias("bit", "hit"))
    correct_counts = np.ones(codes.shape)
    for label, bit, count in (
        bit_outcomes.groupBy("label", "bit").agg(F.count_if("hit")).collect()
    ):
        correct_counts[label, bit] += count
    return correct_counts / correct_counts.sum(axis=1, keepdims=True)
