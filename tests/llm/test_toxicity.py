import random

import pytest

from hirelake.llm.corpus import read_corpus
from hirelake.llm.saved_models import load_weights, save_weights
from hirelake.llm.toxicity import (
    THRESHOLD,
    fit_toxicity,
    score_toxicity,
    toxicity_scores,
)
from tests.comparing import rows, values
from tests.llm.texts import (
    by_id,
    documents,
    generate_prose,
    table,
    with_clashing_columns,
)

# Made-up words used as placeholders for insults in these tests.
INSULTS = ["grumblewort", "grumblesnitch", "grumblefink", "snarfquack"]


def make_toxic_text(n_words, seed, insults=INSULTS):
    rng = random.Random(seed)
    words = generate_prose(n_words, seed).split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        make_toxic_text(120, doc_id) if doc_id % 4 == 0 else generate_prose(120, doc_id)
        for doc_id in range(200)
    ] + [None, "", "?"]
    labels = [(doc_id, None, int(doc_id % 4 == 0)) for doc_id in range(205)] + [
        (None, 1, 1),
        (3, 1, None),
        (0, None, 1),
    ]
    return fit_toxicity(
        with_clashing_columns(documents(spark, texts), "toxic"),
        table(spark, "labels", labels),
    )


def test_reloaded_model_produces_same_scores(spark, model, tmp_path):
    docs = documents(spark, [make_toxic_text(150, 900), generate_prose(150, 901)])
    path = str(tmp_path / "model")
    save_weights(spark, model, path)
    assert rows(score_toxicity(docs, load_weights(spark, path))) == rows(
        score_toxicity(docs, model)
    )


def test_generalizes_to_unseen_documents_and_spellings(spark, model):
    toxic_texts = [
        *(make_toxic_text(150, seed) for seed in range(900, 920)),
        make_toxic_text(30, 1, ["GRUMBLEWORTS!"]),
    ]
    actual = by_id(
        score_toxicity(
            documents(
                spark,
                toxic_texts + [generate_prose(150, seed) for seed in range(900, 920)],
            ),
            model,
        )
    )
    assert {
        doc_id for doc_id, row in actual.items() if row["score"] >= THRESHOLD
    } == set(range(len(toxic_texts)))


def test_detects_toxic_passage_at_end_of_long_text(spark, model):
    text = generate_prose(60_000, 1000)
    actual = by_id(
        score_toxicity(
            documents(spark, [text, f"{text} {make_toxic_text(20, 1001)}"]), model
        )
    )
    assert actual[0]["score"] < THRESHOLD < actual[1]["score"]
    assert actual[1]["window_start"] > 59_900


def test_score_is_not_diluted_in_texts_longer_than_training_examples(spark, model):
    prefix = f"{make_toxic_text(40, 1002)} {generate_prose(8000, 1003)}"
    actual = by_id(
        score_toxicity(
            documents(spark, [prefix, f"{prefix} {generate_prose(100_000, 1004)}"]),
            model,
        )
    )
    assert actual[0]["score"] > THRESHOLD
    assert actual[1]["score"] == pytest.approx(actual[0]["score"], abs=1e-5)


def test_toxic_near_duplicates_do_not_bias_model_against_benign_words(spark):
    texts = [
        make_toxic_text(120, doc_id) if doc_id % 4 == 0 else generate_prose(120, doc_id)
        for doc_id in range(200)
    ]
    texts += [f"{make_toxic_text(120, 0)} version{i}" for i in range(100)]
    labels_df = table(
        spark,
        "labels",
        [
            (doc_id, None, int(doc_id % 4 == 0 or doc_id >= 200))
            for doc_id in range(300)
        ],
    )
    benign_df = documents(spark, [generate_prose(120, 0)])
    assert (
        score_toxicity(benign_df, fit_toxicity(documents(spark, texts), labels_df))
        .first()
        .score
        < THRESHOLD
    )


def test_edge_case_rows_are_scored_independently(spark, model):
    docs = with_clashing_columns(
        documents(spark, [(1, None), (1, None), (2, ""), (None, "?!")]), "score"
    )
    assert rows(score_toxicity(docs, model)) == [
        (1, 0, None),
        (1, 0, None),
        (2, 0, None),
        (None, 0, None),
    ]
    assert score_toxicity(documents(spark, []), model).count() == 0


@pytest.mark.parametrize("labels", [[], [(0, 1, 0)]])
def test_scores_stay_below_threshold_without_toxic_training_examples(spark, labels):
    docs = documents(spark, [generate_prose(50, 1), make_toxic_text(50, 2)])
    (score,) = set(
        values(
            score_toxicity(docs, fit_toxicity(docs, table(spark, "labels", labels))),
            "score",
        )
    )
    assert 0 < score < THRESHOLD


def test_held_out_accuracy_on_sample_corpus(spark, sample_data):
    actual = by_id(toxicity_scores(spark, sample_data))
    labels = by_id(read_corpus(spark, sample_data, "labels"))
    held_out = [
        (row["toxic"], actual[doc_id])
        for doc_id, row in labels.items()
        if actual[doc_id]["held_out"]
    ]
    toxic_scores, clean_scores = (
        [row["score"] for label, row in held_out if label == target_label]
        for target_label in (1, 0)
    )
    assert len(actual) == read_corpus(spark, sample_data).count()
    assert sum(
        toxic > clean for toxic in toxic_scores for clean in clean_scores
    ) >= 0.9 * len(toxic_scores) * len(clean_scores)
    assert sum(label == row["predicted"] for label, row in held_out) >= 0.93 * len(
        held_out
    )
