"""A multinomial mixture model over bags of items, such as a post's words or an author's tags.

Each expectation-maximization (EM) iteration scans every item of every bag. Feature hashing maps
items to a fixed number of buckets, which bounds the size of the collected and broadcast model
without dropping any items.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.columns import ColumnOrName
from feedlens.sources.scratch import ScratchTable

BUCKETS = 1 << 18

# Weight of the global item frequencies in each component, to account for items such as stop words.
_BACKGROUND_WEIGHT = 0.25
# Values are rounded to multiples of 1 / scale, so sums don't depend on summation order.
_FIXED_POINT_SCALE = 1 << 20


def bucket_of(item: ColumnOrName) -> Column:
    """Return the hash bucket that represents an item in a bag."""
    return F.pmod(F.xxhash64(item), F.lit(BUCKETS)).cast("int")


@dataclass(frozen=True)
class Mixture:
    """A mixture model holding the sorted observed ``buckets`` and their log rates per component.

    The items in a bag are not independent, so its effective sample size is capped at ``evidence``.
    This keeps the posteriors of large bags from saturating at 0 or 1.
    """

    buckets: np.ndarray
    log_rates: np.ndarray
    evidence: float

    @classmethod
    def fit(
        cls,
        bags: DataFrame,
        num_components: int,
        evidence: float,
        min_gain: float = 0.002,
    ) -> "Mixture":
        """Run EM on the ``bag`` column until the per-item log-likelihood gain is below ``min_gain``."""
        table = ScratchTable(bags.sparkSession)
        bags = table.write(bags.select("bag").filter("size(bag) > 0"))
        bucket_counts = (
            bags.selectExpr("explode(bag) AS bucket").groupBy("bucket").count()
        )
        buckets, freqs = (
            column.to_numpy()
            for column in bucket_counts.toArrow().sort_by("bucket").columns
        )
        initial_log_rates = np.random.default_rng(0).normal(
            size=(len(buckets), num_components)
        )
        model = cls(buckets, initial_log_rates, evidence)
        log_liks = []
        # The random initialization is unnormalized, so the first log-likelihood isn't comparable.
        while len(buckets) and (
            len(log_liks) < 3 or log_liks[-1] - log_liks[-2] >= min_gain * freqs.sum()
        ):
            counts, log_lik = model._expected_counts(bags)
            component_rates = counts / np.maximum(counts.sum(axis=0), math.ulp(1))
            rates = (1 - _BACKGROUND_WEIGHT) * component_rates + _BACKGROUND_WEIGHT * (
                freqs / freqs.sum()
            )[:, None]
            model = cls(buckets, np.log(rates), evidence)
            log_liks.append(log_lik)
        table.discard()
        return model

    def shares(self, spark: SparkSession, bag: ColumnOrName) -> Column:
        """Return a bag's posterior probability per component, or null if it has no known items."""
        score_bags = self._weigher(spark)

        @F.arrow_udf("ARRAY<DOUBLE>")
        def compute_posteriors(bags: pa.Array) -> pa.Array:
            bag_indices, _, posteriors, _ = score_bags(bags)
            has_no_known_items = pa.array(
                np.bincount(bag_indices, minlength=len(bags)) == 0
            )
            offsets = np.arange(
                0, posteriors.size + 1, posteriors.shape[1], dtype=np.int32
            )
            return pa.ListArray.from_arrays(
                offsets, posteriors.ravel(), mask=has_no_known_items
            )

        return compute_posteriors(bag)

    def _weigher(
        self, spark: SparkSession
    ) -> Callable[[pa.Array], tuple[np.ndarray, ...]]:
        """Broadcast the model and return a function that scores an array of bags.

        The function returns each known item's bag index and slot (its index in ``buckets``),
        followed by each bag's posteriors and log-likelihood.
        """
        broadcast_model = spark.sparkContext.broadcast(
            (self.buckets, self.log_rates.T.copy(), self.evidence)
        )

        def score_bags(bags: pa.Array) -> tuple[np.ndarray, ...]:
            buckets, log_rates, evidence = broadcast_model.value
            bucket_to_slot = np.full(BUCKETS, -1)
            bucket_to_slot[buckets] = np.arange(len(buckets))
            slots = bucket_to_slot[bags.flatten().to_numpy()]
            bag_indices = bags.value_parent_indices().to_numpy()[slots >= 0]
            slots = slots[slots >= 0]
            log_probs = np.array(
                [np.bincount(bag_indices, row[slots], len(bags)) for row in log_rates]
            )
            temperature = np.maximum(
                np.bincount(bag_indices, minlength=len(bags)) / evidence, 1
            )
            logits = log_probs / temperature
            log_normalizers = np.logaddexp.reduce(logits)
            return (
                bag_indices,
                slots,
                np.exp(logits - log_normalizers).T,
                log_normalizers * temperature,
            )

        return score_bags

    def _expected_counts(self, bags: DataFrame) -> tuple[np.ndarray, float]:
        """Run the E-step: return expected counts per bucket and component, and total log-likelihood."""
        score_bags, (num_buckets, num_components) = (
            self._weigher(bags.sparkSession),
            self.log_rates.shape,
        )
        count_cols = [f"component_{i}" for i in range(num_components)]

        def accumulate_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # An extra slot after the last bucket stores the log-likelihood.
            counts = np.zeros((num_components, num_buckets + 1))
            for batch in batches:
                bag_indices, slots, posteriors, log_liks = score_bags(batch["bag"])
                for row, weights in zip(
                    counts,
                    np.rint(posteriors.T * _FIXED_POINT_SCALE) / _FIXED_POINT_SCALE,
                    strict=True,
                ):
                    row += np.bincount(slots, weights[bag_indices], num_buckets + 1)
                counts[0, num_buckets] += (
                    np.rint(log_liks * _FIXED_POINT_SCALE).sum() / _FIXED_POINT_SCALE
                )
            used_slots = np.append(
                np.flatnonzero(counts[:, :num_buckets].any(axis=0)), num_buckets
            )
            yield pa.record_batch(
                {
                    "slot": used_slots,
                    **dict(zip(count_cols, counts[:, used_slots], strict=True)),
                }
            )

        schema = ", ".join(["slot BIGINT", *(f"{name} DOUBLE" for name in count_cols)])
        sums = (
            bags.mapInArrow(accumulate_counts, schema)
            .groupBy("slot")
            .sum(*count_cols)
            .toArrow()
            .sort_by("slot")
        )
        counts = np.column_stack([column.to_numpy() for column in sums.columns[1:]])
        return counts[:-1], counts[-1, 0]
