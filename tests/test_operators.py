"""Tests that compare the generic operators with brute-force results."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, collect_list, desc, spark_partition_id, when
from hirelake.operators.components import find_connected_components
from hirelake.operators.joins import lookup_join, tiled_join
from hirelake.operators.ranking import exact_quantiles, with_row_number
from tests.comparing import rows


@pytest.fixture
def many_partitions(spark, settings):
    """Disable AQE partition coalescing so small inputs span multiple tasks, as large inputs do."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_lookup_join_is_null_safe(spark):
    left = spark.createDataFrame(
        [("a", None), ("a", ""), (None, None)], "x string, y string"
    )
    lookup = spark.createDataFrame(
        [("a", None, 1), (None, None, 2)], "x string, y string, found int"
    )
    assert rows(lookup_join(left, lookup, ["x", "y"])) == [
        ("a", "", None),
        ("a", None, 1),
        (None, None, 2),
    ]


def test_tiled_join_matches_inner_join_and_distributes_skewed_key(spark):
    key = when(col("id") < 200, -1).otherwise(col("id") % 40).alias("key")
    left = spark.range(300).select(key, col("id").alias("a"))
    right = spark.range(230).select(key, col("id").alias("b"))
    joined = tiled_join(left, right, ["key"], tile_size=16)
    assert rows(joined) == rows(left.join(right, "key"))
    partition_sizes = [
        count for _, count in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_rows_are_numbered_across_partitions(spark, many_partitions):
    df = spark.range(500).select(when(col("id") % 5 > 0, "hot").alias("key"), "id")
    sorted_ids = {
        "hot": [row_id for row_id in range(499, 0, -1) if row_id % 5],
        None: range(495, -1, -5),
    }
    expected = {
        (key, row_id, position)
        for key, ids in sorted_ids.items()
        for position, row_id in enumerate(ids, 1)
    }
    assert set(rows(with_row_number(df, ["key"], [desc("id")], "position"))) == expected


def test_quantiles_are_exact(spark, many_partitions):
    rng = random.Random(3)
    groups = {
        "one": [5.0],
        "two": [1.0, 2.0],
        "many": [rng.choice([0.3, rng.random()]) for _ in range(402)],
    }
    data = [
        (key, value) for key, samples in groups.items() for value in [*samples, None]
    ]
    result = exact_quantiles(
        spark.createDataFrame(data, "key string, v double"),
        ["key"],
        "v",
        {"a": 0.25, "b": 0.9},
    )
    assert {key: stats for key, *stats in rows(result)} == {
        key: pytest.approx(
            [*np.quantile(samples, [0.25, 0.9]), np.mean(samples), len(samples)]
        )
        for key, samples in groups.items()
    }


@pytest.mark.parametrize("edges_per_batch", [2, 10_000])
def test_connected_components_handle_long_chains_and_skewed_links(
    spark, settings, edges_per_batch
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": edges_per_batch})
    chain = [(f"chain{i}", [f"c{i}", f"c{i + 1}"]) for i in range(60)]
    star = [(f"star{i}", ["hub", None]) for i in range(200)]
    isolated = [
        ("no links", []),
        ("null", [None]),
        ("null too", [None]),
        ("no array", None),
        ("own", ["x", "x"]),
    ]
    data = chain + star + isolated
    random.Random(4).shuffle(data)
    result = find_connected_components(
        spark.createDataFrame(data, "name string, links array<string>"), "links"
    )
    components = {
        frozenset(names)
        for _, names in result.groupBy("component").agg(collect_list("name")).collect()
    }
    assert components == {
        frozenset(dict(members))
        for members in [chain, star, *([row] for row in isolated)]
    }


def similar_groups(spark, sets):
    schema = "name string, links array<string>, elements array<long>"
    df = spark.createDataFrame(
        [(name, [], elements) for name, elements in sets.items()], schema
    )
    result = find_connected_components(df, "links", similarity=0.8)
    return {
        frozenset(names)
        for _, names in result.groupBy("component").agg(collect_list("name")).collect()
    }


def test_groups_near_duplicates_among_jobs_sharing_a_template(spark):
    rng = random.Random(6)

    def generate_hashes(count):
        return [rng.getrandbits(64) - 2**63 for _ in range(count)]

    # Jaccard similarity is 0.73 between different jobs and exactly 0.8 between copies of the same job.
    template = generate_hashes(76)
    sets = {}
    expected = set()
    for job, n_copies in enumerate([120, *[2] * 100, *[1] * 400]):
        shared = template + generate_hashes(4)
        copies = {
            f"{job}-{copy}": shared + generate_hashes(10) for copy in range(n_copies)
        }
        sets |= copies
        expected.add(frozenset(copies))
    assert similar_groups(spark, sets) == expected


def test_groups_near_duplicates_with_no_shared_lsh_band(spark):
    rng, sets = random.Random(7), {}
    for job in range(3000):
        hashes = [rng.getrandbits(64) - 2**63 for _ in range(30)]
        sets |= {
            f"{job}-whole": hashes,
            f"{job}-equal": hashes,
            f"{job}-cut": hashes[:24],
        }
    expected = {
        frozenset(f"{job}-{variant}" for variant in ("whole", "equal", "cut"))
        for job in range(3000)
    }
    assert similar_groups(spark, sets) == expected


def make_boilerplate_sets(count, n_sentences):
    """Build distinct sets of six sentences from a small pool, with pairwise Jaccard similarity at most 5/7."""
    rng = random.Random(8)
    sentence_pool = [
        [rng.getrandbits(64) - 2**63 for _ in range(12)] for _ in range(n_sentences)
    ]
    documents = rng.sample(list(combinations(sentence_pool, 6)), count)
    return {
        str(i): [element for sentence in document for element in sentence]
        for i, document in enumerate(documents)
    }
