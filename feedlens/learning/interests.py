"""Cluster authors by the hashtags they use, with k-means over sparse vectors.

Each author is a unit vector with one dimension per tag. The centroids also have one dimension per
tag, so they are stored as a table and joined rather than broadcast. Coordinates are fixed-point
integers, which makes the clustering deterministic.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators.trends import hashtags
from feedlens.scaling.joins import join_lookup
from feedlens.sources.scratch import ScratchTable, materialize

_UNIT_VECTOR_SCALE = 10_000


def author_interest_groups(
    posts: DataFrame, num_clusters: int = 16, min_gain: float = 0.01
) -> DataFrame:
    """Return ``(username, tag_count, group_id)`` for every author who used a tag.

    The most widely used tags each seed a cluster, and authors who use none of them form the
    remaining one. Iteration stops when the objective's relative improvement is at most ``min_gain``.
    """
    spark = posts.sparkSession
    author_tags = (
        hashtags(posts.filter("username IS NOT NULL"))
        .select("username", "tag")
        .distinct()
    )
    author_tags = materialize(author_tags)
    top_tags = (
        author_tags.groupBy("tag")
        .count()
        .orderBy(F.desc("count"), "tag")
        .limit(num_clusters - 1)
    )
    seed_tags = F.lit([row.tag for row in top_tags.collect()]).cast("array<string>")
    rarest_seed = (
        F.max(F.array_position(seed_tags, F.col("tag"))).cast("int").alias("group_id")
    )
    initial_assignments = author_tags.groupBy("username").agg(
        F.count("*").alias("tag_count"), rarest_seed
    )

    cluster_ids = range(num_clusters)
    coordinate = f"bigint({_UNIT_VECTOR_SCALE} / sqrt(tag_count))"
    size_metrics = {f"g{g}": F.expr(f"count_if(group_id = {g})") for g in cluster_ids}
    sum_exprs = [
        F.expr(f"sum(if(group_id = {g}, {coordinate}, 0)) AS g{g}") for g in cluster_ids
    ]
    squared_norm_metrics = {
        f"g{g}": F.expr(f"sum(g{g}::DECIMAL(18) * g{g}::DECIMAL(18))")
        for g in cluster_ids
    }
    assignment_table = ScratchTable(spark)
    centroid_table = ScratchTable(spark)
    assignments = assignment_table.write(initial_assignments, **size_metrics)
    objective = 0.0
    while True:
        cluster_sums = (
            join_lookup(author_tags, assignments, "username")
            .groupBy("tag")
            .agg(*sum_exprs)
        )
        cluster_sums = centroid_table.write(cluster_sums, **squared_norm_metrics)
        sizes = {
            g: assignment_table.metrics[f"g{g}"]
            for g in cluster_ids
            if assignment_table.metrics[f"g{g}"]
        }
        squared_norms = {g: float(centroid_table.metrics[f"g{g}"]) for g in sizes}
        previous_objective = objective
        objective = sum(squared_norms[g] / sizes[g] for g in sizes)
        if objective <= previous_objective * (1 + min_gain):
            break
        # Squared distances to the centroids, omitting the author's squared norm, which is common to all.
        distances = ", ".join(
            f"struct({squared_norms[g] / n**2!r}D - 2D * {coordinate} * g{g} / {n} AS distance, {g} AS id)"
            for g, n in sizes.items()
        )
        dot_products = join_lookup(author_tags, cluster_sums, "tag").groupBy("username")
        dot_products = dot_products.agg(
            F.count("*").alias("tag_count"),
            *(F.expr(f"sum(g{g}) AS g{g}") for g in sizes),
        )
        nearest = f"array_min(array({distances})).id AS group_id"
        assignments = assignment_table.write(
            dot_products.selectExpr("username", "tag_count", nearest), **size_metrics
        )
    return assignments
