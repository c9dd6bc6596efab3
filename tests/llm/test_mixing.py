import random
from collections import Counter

import pytest

from hirelake.llm.mixing import (
    apply_mix,
    assign_cyclic_weights,
    plan_mix,
    allocate_sainte_lague,
)
from tests.comparing import rows
from tests.llm.texts import table, with_clashing_columns


def make_corpus(spark, sizes_by_source):
    docs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    make_text = lambda size: size and " ".join(f"w{i}" for i in range(size)) or None
    return table(
        spark,
        "documents",
        [
            (doc_id, make_text(size), None, source, None)
            for doc_id, (source, size) in enumerate(docs)
        ],
    )


def allocate_seats_sequentially(votes, seats):
    allocations = [0] * len(votes)
    for _ in range(seats):
        allocations[
            max(
                range(len(votes)),
                key=lambda party: (votes[party] / (2 * allocations[party] + 1), -party),
            )
        ] += 1
    return allocations


def test_sainte_lague_quotas_match_sequential_allocation(spark):
    rng = random.Random(1)
    elections = [
        ([53_000, 24_000, 23_000], 7),
        ([5, 5, 5], 4),
        ([9, 3, 1], 0),
        ([1000] + [1] * 40, 30),
        ([7] * 30, 15),
    ]
    elections += [
        ([rng.randint(1, 99) for _ in range(rng.randint(1, 25))], rng.randint(1, 400))
        for _ in range(40)
    ]
    parties = [
        (election_id, party, party_votes, sum(votes), len(votes), seats)
        for election_id, (votes, seats) in enumerate(elections)
        for party, party_votes in enumerate(votes)
    ]
    parties_df = spark.createDataFrame(
        parties,
        "house int, party int, votes long, all_votes long, parties int, seats long",
    )
    expected = [
        (election_id, *quota)
        for election_id, election in enumerate(elections)
        for quota in enumerate(allocate_seats_sequentially(*election))
    ]
    assert rows(allocate_sainte_lague(parties_df, ["house"], "party")) == expected


def test_redistributes_excess_from_capped_sources_and_meets_targets(spark):
    # With a 7,000-word budget and weights 1, 2, 3, 1, c is capped at 300, then b at 2,700. The others split 4,000.
    docs_df = make_corpus(
        spark, {"a": [10] * 300 + [0], "b": [900], "c": [40, 60], None: [30] * 100}
    )
    plan = (
        plan_mix(
            docs_df, assign_cyclic_weights(docs_df), block_words=4, shard_documents=50
        )
        .toArrow()
        .to_pylist()
    )
    targets = {row["source"]: row["target"] for row in plan}
    assert targets == pytest.approx({"a": 2000, "b": 2700, "c": 300, None: 2000})
    for source, target in targets.items():
        assert sum(
            row["taken"] for row in plan if row["source"] == source
        ) == pytest.approx(target, abs=4)
    assert len(plan) == 404
    assert all(0 <= row["taken"] <= 3 * row["size"] for row in plan)


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs_df = make_corpus(spark, {"a": [10] * 200, "b": [7] * 100})
    weights_df = assign_cyclic_weights(docs_df)
    collect_plan = lambda df, seed: rows(
        plan_mix(df, weights_df, shard_documents=30, seed=seed), "doc_id", "taken"
    )
    assert (
        collect_plan(docs_df.repartition(5), 1)
        == collect_plan(docs_df, 1)
        != collect_plan(docs_df, 2)
    )


def test_mix_matches_planned_word_counts_and_preserves_columns(spark):
    docs_df = make_corpus(
        spark, {"a": [20_000, 0, 11], "b": [300, 50], "unweighed": [99]}
    )
    docs_df = with_clashing_columns(
        docs_df.union(docs_df.filter("doc_id = 3")),
        "size",
        "start",
        "pieces",
        "doc",
        "shard",
    )
    weights_df = spark.createDataFrame(
        [("a", 1), ("b", 1), ("absent", 5)], "source string, weight int"
    )
    plan_df = plan_mix(docs_df, weights_df, share=0.5)
    mix_df = apply_mix(docs_df, plan_df)
    planned_counts = Counter()
    actual_counts = Counter()
    for doc_id, n_words in rows(plan_df, "doc_id", "taken"):
        planned_counts[doc_id] += n_words
    for doc_id, text, n_chars, passthrough_value in rows(
        mix_df, "doc_id", "text", "n_chars", "start"
    ):
        actual_counts[doc_id] += len(text.split())
        assert (n_chars, passthrough_value) == (len(text), "mine")
    assert mix_df.columns == docs_df.columns
    assert actual_counts == planned_counts
    assert (planned_counts[3], planned_counts[5]) == (1800, 0)


@pytest.mark.parametrize("sizes", [{}, {"a": [0, 0]}])
def test_corpus_without_words_produces_empty_mix(spark, sizes):
    docs_df = make_corpus(spark, sizes)
    assert (
        rows(plan_mix(docs_df, assign_cyclic_weights(docs_df)), "target", "taken")
        == [(0, 0)] * docs_df.count()
    )


def test_plan_includes_rows_with_null_id(spark):
    docs_df = table(spark, "documents", [(None, "a b c d", None, None, None)])
    assert rows(
        plan_mix(docs_df, assign_cyclic_weights(docs_df), block_words=2),
        "doc_id",
        "taken",
    ) == [(None, 4)]
