"""K-means clustering of postings into job types by their technology tags.

MLlib's k-means initialises from random rows, so its result depends on partitioning. This implementation
initialises from the job categories and uses exact counts. It is deterministic and, with more clusters than
categories, guaranteed to fit better than the categories do.
"""

import json
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    col,
    from_json,
    lit,
    struct,
    transform,
    zip_with,
)

from hirelake.operators.rows import explode_with_total
from hirelake.plans.marts import TAGS, read_tagged
from hirelake.sources.scratch import materialize

# Convergence threshold: stop when an iteration reduces the cost by less than this fraction.
TOLERANCE = 0.005


@dataclass(frozen=True)
class Cluster:
    """A cluster's posting count and centroid: the fraction of its postings that mention each term."""

    size: float
    shares: dict[str, float]

    def spread(self, term: str) -> float:
        """Return the within-cluster sum of squares along the ``term`` dimension."""
        return self.size * self.shares[term] * (1 - self.shares[term])


def cluster_postings(tagged: DataFrame, k: int) -> DataFrame:
    """Assign each tagged posting a ``cluster_id`` from 0 to ``k - 1``. Iterations scan only the distinct tag sets."""
    postings = materialize(
        tagged.filter(F.size(TAGS) > 0).select("external_job_id", "job_category", TAGS),
        "tagged",
    )
    tag_sets = materialize(postings.groupBy("job_category", TAGS).count(), "baskets")
    clusters = sorted(
        _compute_centroids(tag_sets, col("job_category")),
        key=lambda cluster: -cluster.size,
    )[:k]
    while True:
        previous_cost = _total_cost(clusters)
        clusters = _compute_centroids(
            tag_sets, _nearest_centroid(_split_clusters(k, clusters))
        )
        if _total_cost(clusters) >= previous_cost * (1 - TOLERANCE):
            break
    return postings.select(
        "external_job_id",
        "job_category",
        _nearest_centroid(clusters).alias("cluster_id"),
    )


def _compute_centroids(tag_sets: DataFrame, group_col: Column) -> list[Cluster]:
    """Compute each group's centroid, collecting one row per group and dictionary term to the driver."""
    exploded = tag_sets.withColumn("group", group_col).select(
        "group", explode_with_total(col(TAGS)).alias("term"), "count"
    )
    counts = defaultdict(dict)
    for group_key, term, posting_count in (
        exploded.groupBy("group", "term").sum("count").collect()
    ):
        counts[group_key][term] = posting_count
    clusters = []
    for _, term_counts in sorted(counts.items()):
        size = term_counts.pop(None)
        clusters.append(
            Cluster(
                size, {term: term_counts[term] / size for term in sorted(term_counts)}
            )
        )
    return clusters


def _total_cost(clusters: list[Cluster]) -> float:
    return sum(cluster.spread(term) for cluster in clusters for term in cluster.shares)


def _split_clusters(k: int, clusters: list[Cluster]) -> list[Cluster]:
    """Bisect by term presence to get up to ``k`` clusters, picking the cluster and term with the largest sum of squares."""
    clusters = list(clusters)
    while len(clusters) < k and _total_cost(clusters) > 0:
        candidates = (
            (cluster, term) for cluster in clusters for term in cluster.shares
        )
        parent, term = max(candidates, key=lambda candidate: Cluster.spread(*candidate))
        clusters.remove(parent)
        clusters.append(
            Cluster(parent.size * parent.shares[term], parent.shares | {term: 1.0})
        )
        clusters.append(
            Cluster(
                parent.size * (1 - parent.shares[term]), parent.shares | {term: 0.0}
            )
        )
    return clusters


def _nearest_centroid(clusters: list[Cluster]) -> Column:
    """Return the index of the centroid nearest to a row's tags.

    The row's own squared norm is the same for every centroid, so it is omitted from the distance.
    """
    terms = {term for cluster in clusters for term in cluster.shares}
    shares_by_term = {
        term: [cluster.shares.get(term, 0.0) for cluster in clusters]
        for term in sorted(terms)
    }
    shares = from_json(lit(json.dumps(shares_by_term)), "map<string, array<double>>")
    squared_norms = lit(
        [sum(share**2 for share in cluster.shares.values()) for cluster in clusters]
    )
    distances = aggregate(
        TAGS,
        squared_norms.cast("array<double>"),
        lambda acc, term: zip_with(
            acc, shares[term], lambda distance, share: distance - 2 * share
        ),
    )
    indexed_distances = transform(
        distances,
        lambda distance, index: struct(distance.alias("distance"), index.alias("id")),
    )
    return array_min(indexed_distances)["id"]


def technology_clusters(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Cluster postings by their technology tags to find job types that titles do not reveal.

    Returns one row per tagged posting. Postings with the same tags are in the same cluster.
    """
    return cluster_postings(read_tagged(spark, data_dir), k)
