import random
from itertools import combinations

import numpy as np
import pytest

from hirelake.llm import near_duplicates
from hirelake.llm.corpus import read_corpus
from hirelake.llm.minhash import (
    POSITION_BITS,
    CirculantMinHash,
    SimilarityConfig,
    symmetric_difference_size,
    fold_sketch,
    build_parity_sketch,
)
from hirelake.llm.near_duplicates import (
    drop_near_duplicates,
    near_copies,
    find_near_duplicate_groups,
)
from tests.comparing import rows
from tests.llm.texts import (
    documents,
    lower_words,
    generate_prose,
    with_clashing_columns,
)


def brute_force_groups(docs, threshold_percent):
    shingles = {}
    for doc_id, text in docs:
        words = lower_words(text)
        shingles[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, 1))
            if words
        }
    components = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        n_shared = len(shingles[a] & shingles[b])
        if (
            n_shared
            and 100 * n_shared
            >= threshold_percent * (len(shingles[a]) + len(shingles[b]) - n_shared)
            and components[a] != components[b]
        ):
            min_id, max_id = sorted((components[a], components[b]))
            components = {
                doc_id: min_id if component_id == max_id else component_id
                for doc_id, component_id in components.items()
            }
    return sorted(
        (
            doc_id,
            len(shingles[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id in shingles
    )


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def random_set(size, seed):
    return np.sort(np.random.default_rng(seed).integers(0, 1 << 64, size, np.uint64))


def test_signature_holds_minimum_of_each_circular_shift():
    minhash = CirculantMinHash(12, seed=3)
    shingles = random_set(2500, 1)
    positions = minhash.scatter[shingles >> np.uint64(64 - POSITION_BITS)]
    actual = minhash.signature(shingles).tolist()
    assert actual == [
        np.roll(minhash.circle, -shift)[positions].min() for shift in range(12)
    ]
    assert (
        len(np.unique(minhash.circle))
        == len(np.unique(minhash.scatter))
        == 1 << POSITION_BITS
    )


def test_signature_agreement_estimates_jaccard_similarity():
    minhash = CirculantMinHash(2000, seed=0)
    shingles = random_set(1000, 2)
    actual = np.mean(
        minhash.signature(shingles[:800]) == minhash.signature(shingles[200:])
    )
    assert actual == pytest.approx(0.6, abs=0.04)


def test_sketch_distance_is_lower_bound_on_symmetric_difference():
    for seed in range(50):
        shingles = random_set(300, seed)
        a, b = shingles[: 200 + seed], shingles[seed // 2 :]
        sketches = [
            np.frombuffer(build_parity_sketch(subset), np.uint64) for subset in (a, b)
        ]
        left, right = (
            fold_sketch(sketch, min(map(len, sketches))) for sketch in sketches
        )
        assert (
            0.7 * symmetric_difference_size(a, b)
            <= np.bitwise_count(left ^ right).sum()
            <= symmetric_difference_size(a, b)
        )


@pytest.mark.parametrize(("percent", "tile_side"), [(85, 1000), (80, 12)])
def test_groups_match_brute_force(spark, percent, tile_side):
    rng = random.Random(5)
    shared_prefix = generate_prose(150, 1)
    texts = [
        None,
        "",
        " \n",
        "",
        "one",
        "ONE ",
        "one two",
        "É",
        "é",
        generate_prose(30_000, 2),
        generate_prose(30_000, 2) + " more",
    ]
    texts += [
        f"{shared_prefix} {generate_prose(rng.randint(8, 60), 100 + seed)}"
        for seed in range(80)
    ]
    for seed_offset in range(4):
        variants = [generate_prose(200, 10 + seed_offset)]
        for _ in range(50):
            variants.append(
                apply_random_edits(rng.choice(variants), rng.randint(0, 6), rng)
            )
        texts += variants
    rng.shuffle(texts)
    groups_df = find_near_duplicate_groups(
        documents(spark, texts), SimilarityConfig(percent), tile_side
    )
    assert rows(groups_df) == brute_force_groups(enumerate(texts), percent)


def test_groups_large_bucket_when_hub_has_no_matches(spark):
    text = generate_prose(300, 1)
    texts = [f"{text} {generate_prose(60, 2)}", *(f"{text} end{i}" for i in range(100))]
    groups_df = find_near_duplicate_groups(
        documents(spark, texts), SimilarityConfig(85)
    )
    assert rows(groups_df) == brute_force_groups(enumerate(texts), 85)


def test_retiles_only_documents_with_remaining_candidates(spark, monkeypatch):
    text = generate_prose(300, 1)
    duplicate_ids = range(100, 130)
    texts = [
        *(generate_prose(50, seed) for seed in range(2, 102)),
        *(f"{text} end{doc_id}" for doc_id in duplicate_ids),
    ]
    doc_ids_per_call = []
    original_tiles = near_duplicates._tiles

    def spy_on_tiles(members_df, *args):
        doc_ids_per_call.append(
            {doc_id for (doc_id,) in members_df.select("doc_id").distinct().collect()}
        )
        return original_tiles(members_df, *args)

    monkeypatch.setattr(near_duplicates, "_tiles", spy_on_tiles)
    # Force all documents into one LSH bucket whose hub is not one of the near-duplicates.
    monkeypatch.setattr(
        near_duplicates,
        "band_keys",
        lambda signatures, _: np.zeros((len(signatures), 1), np.int64),
    )
    groups_df = find_near_duplicate_groups(
        documents(spark, texts), SimilarityConfig(85, band_rows=1, miss_chance=0.5)
    )
    assert rows(groups_df) == brute_force_groups(enumerate(texts), 85)
    assert len(doc_ids_per_call) > 1
    assert all(doc_ids <= set(duplicate_ids) for doc_ids in doc_ids_per_call[1:])


def test_similarity_threshold_is_inclusive(spark):
    make_text = lambda prefix, n_shingles: " ".join(
        f"{prefix}{i}" for i in range(n_shingles + 4)
    )
    docs_df = documents(
        spark,
        [
            make_text("a", 100),
            make_text("a", 85),
            make_text("b", 100),
            make_text("b", 84),
        ],
    )
    actual = rows(
        find_near_duplicate_groups(docs_df, SimilarityConfig(85)),
        "doc_id",
        "component_id",
    )
    assert actual == [(0, 0), (1, 0), (2, 2), (3, 3)]


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_prose(100, 1)
    docs_df = documents(
        spark,
        [
            (-4, text),
            (-4, text),
            (2, text),
            (3, f"{text} more"),
            (5, None),
            (None, text),
        ],
    )
    docs_df = with_clashing_columns(docs_df, "kept", "component_id", "bucket")
    assert rows(drop_near_duplicates(docs_df)) == rows(
        docs_df.filter("doc_id IN (-4, 5)").distinct()
    )
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_groups_rows_with_duplicate_or_null_ids_by_content(spark):
    a, b, c, d = (generate_prose(size, size) for size in (104, 114, 124, 134))
    docs = [
        (1, a),
        (2, a),
        (2, b),
        (3, b),
        (7, c),
        (7, f"{c} more"),
        (42, None),
        (None, a),
        (None, d),
        (None, None),
    ]
    actual = rows(find_near_duplicate_groups(documents(spark, docs + docs[:2] * 20)))
    assert [row for row in actual if row[0] != 7] == [
        (1, 100, 1, True),
        (2, 100, 1, False),
        (2, 110, 2, True),
        (3, 110, 2, False),
        (42, 0, 42, True),
        (None, 0, None, True),
        (None, 100, 1, False),
        (None, 130, None, True),
    ]
    assert sorted(row[2:] for row in actual if row[0] == 7) == [(7, False), (7, True)]


def test_sample_corpus_groups_match_brute_force(spark, sample_data):
    docs = rows(read_corpus(spark, sample_data), "doc_id", "text")
    assert rows(near_copies(spark, sample_data)) == brute_force_groups(docs, 85)
