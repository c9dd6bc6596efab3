"""Connected components for grouping transitively linked rows."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    xxhash64,
)

from hirelake.operators.joins import lookup_join
from hirelake.operators.similarity import similarity_edges
from hirelake.sources.scratch import materialize


def find_connected_components(
    df: DataFrame, links_col: str, similarity: float | None = None
) -> DataFrame:
    """Replace the link key array ``links_col`` with a ``component`` id shared by transitively linked rows.

    Null keys are ignored. Rows sharing a key are each connected to the first of them, so a key shared by n rows
    produces n - 1 edges rather than all pairs. If ``similarity`` is given, rows are also linked when their ``elements``
    sets meet that threshold, and that column is dropped too. Component ids are only meaningful within the result.
    """
    nodes = materialize(
        df.withColumn("component", monotonically_increasing_id()), "nodes"
    )
    node_links = nodes.select(
        col("component").alias("a"), explode(links_col).alias("link")
    ).filter("link IS NOT NULL")
    hubs = (
        node_links.groupBy("link")
        .agg(F.min("a").alias("b"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges = lookup_join(node_links, hubs, ["link"], "inner").select("a", "b")
    if similarity is not None:
        sets = nodes.selectExpr("component AS number", "elements").filter(
            "elements IS NOT NULL"
        )
        edges = edges.union(similarity_edges(sets, similarity, connected_components))
        nodes = nodes.drop("elements")
    return materialize(
        _relabel(nodes.drop(links_col), "component", connected_components(edges)),
        "components",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``a, b``, map each ``node`` that has a neighbour to a representative node of its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
    2020). Each iteration relabels every node with the lowest-ranked node it reaches, using a different ranking
    each time. The graph never grows, fully contracted components drop out, and even a long path contracts in a
    logarithmic number of iterations. The label mappings are then composed in reverse order.
    """
    remaining_edges = _materialize_edges(edges)
    mappings = []
    while not remaining_edges.isEmpty():
        mappings.append(
            materialize(_propagate_labels(remaining_edges, len(mappings)), "renaming")
        )
        remaining_edges = _materialize_edges(
            _relabel(_relabel(remaining_edges, "a", mappings[-1]), "b", mappings[-1])
        )
    if not mappings:
        return remaining_edges.toDF("node", "component")
    components = mappings.pop()
    while mappings:
        components = _relabel(mappings.pop(), "component", components)
    return components


def _propagate_labels(edges: DataFrame, iteration: int) -> DataFrame:
    """Label each node with the lowest-ranked node reachable through the edges of any single Arrow batch."""

    def find_local_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, rank_a, rank_b = (column.to_numpy() for column in batch.columns)
            ranks, first_indices, endpoints = np.unique(
                np.concatenate([rank_a, rank_b]), return_index=True, return_inverse=True
            )
            nodes = np.concatenate([a, b])[first_indices]
            endpoints = endpoints.reshape(2, -1)
            parents = np.arange(len(nodes))
            previous_parents = None
            while not np.array_equal(parents, previous_parents):
                previous_parents = parents.copy()
                np.minimum.at(
                    parents,
                    previous_parents[endpoints].max(axis=0),
                    previous_parents[endpoints].min(axis=0),
                )
                parents = parents[parents]
            yield pa.record_batch(
                {"node": nodes, "component": nodes[parents], "rank": ranks[parents]}
            )

    # For a fixed seed, hashing a single 64-bit value is collision-free, so node ranks are unique.
    ranked_edges = edges.select(
        "a",
        "b",
        *(
            xxhash64(lit(iteration), endpoint).alias(f"rank_{endpoint}")
            for endpoint in "ab"
        ),
    )
    candidate_labels = ranked_edges.mapInArrow(
        find_local_components, "node long, component long, rank long"
    )
    return candidate_labels.groupBy("node").agg(
        min_by("component", "rank").alias("component")
    )


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    new_labels = mapping.select(
        col("node").alias(column), col("component").alias("_new")
    )
    return (
        lookup_join(df, new_labels, [column])
        .withColumn(column, coalesce("_new", column))
        .drop("_new")
    )


def _materialize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter("a <> b").select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return materialize(canonical_edges.distinct(), "edges")
