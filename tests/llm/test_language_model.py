import math
import random
import zlib
from collections import Counter

import pytest

from hirelake.llm import language_model
from hirelake.llm.corpus import read_corpus
from hirelake.llm.language_model import (
    fit_language_model,
    language_model_scores,
    score_documents,
)
from hirelake.llm.saved_models import load_language_model, save_language_model
from tests.comparing import rows
from tests.llm.texts import (
    by_id,
    documents,
    lower_words,
    generate_prose,
    with_clashing_columns,
)


def reference_unigram_scores(train_texts, texts):
    tokenize = lambda text: [*lower_words(text), "<end> "]
    counts = Counter(token for text in train_texts for token in tokenize(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for tokens in map(tokenize, texts):
        score = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        yield len(tokens), sum(counts[token] > 0 for token in tokens), pytest.approx(
            score, rel=1e-9
        )


@pytest.mark.parametrize("frequent_tokens", [1_000_000, 50])
def test_unigram_scores_match_reference_regardless_of_frequent_token_limit(
    spark, monkeypatch, frequent_tokens
):
    monkeypatch.setattr(language_model, "MAX_FREQUENT_TOKENS", frequent_tokens)
    train_texts = [
        None,
        "",
        "É é A a",
        "x" * 500,
        generate_prose(500, 1),
        generate_prose(500, 1),
        generate_prose(3000, 2),
    ]
    docs = [
        (0, None),
        (1, " \t"),
        (2, "É\x0bA unseen"),
        (3, "x" * 500),
        (4, generate_prose(20_000, 3)),
        (5, "the"),
        (5, "the"),
    ]
    docs.append((None, generate_prose(50, 1)))
    model = fit_language_model(documents(spark, train_texts), phases=1)
    scored_df = score_documents(
        with_clashing_columns(documents(spark, docs), "score", "row", "token"), model
    )
    actual = rows(scored_df, "doc_id", "n_tokens", "n_known", "base_score", "score")
    assert [row[1:4] for row in actual] == list(
        reference_unigram_scores(train_texts, (text for _, text in docs))
    )
    assert all(-math.inf < row[4] < 0 for row in actual)


def test_word_order_affects_perplexity_but_not_unigram_score(spark):
    rng = random.Random(0)
    cycle = "one two three four five six seven eight".split()
    model = fit_language_model(
        documents(
            spark, [" ".join(cycle * rng.randint(5, 40)) for _ in range(300)]
        ).coalesce(2)
    )
    scores = by_id(
        score_documents(
            documents(
                spark, [" ".join(cycle * 10), " ".join(rng.sample(cycle * 10, 80))]
            ),
            model,
        )
    )
    assert scores[0]["base_score"] == pytest.approx(scores[1]["base_score"])
    assert scores[0]["perplexity"] < 1.5 < 8 < scores[1]["perplexity"]


def test_save_load_round_trip_preserves_scores(spark, tmp_path):
    docs_df = documents(
        spark, [generate_prose(2000, seed) for seed in range(6)]
    ).coalesce(2)
    model = fit_language_model(docs_df.filter("doc_id < 4"), phases=1)
    save_language_model(spark, model, str(tmp_path))
    assert rows(
        score_documents(docs_df, load_language_model(spark, str(tmp_path)))
    ) == rows(score_documents(docs_df, model))


def test_handles_empty_tables(spark):
    model = fit_language_model(documents(spark, []), phases=1)
    assert score_documents(documents(spark, []), model).count() == 0
    actual = rows(
        score_documents(documents(spark, ["a b"]), model), "n_known", "perplexity"
    )
    assert actual == [(0, pytest.approx(1025, 1e-3))]


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_data):
    texts = dict(rows(read_corpus(spark, sample_data), "doc_id", "text"))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    scores = by_id(language_model_scores(spark, sample_data))
    expected = reference_unigram_scores(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids],
        texts.values(),
    )
    actual = [
        (
            scores[doc_id]["n_tokens"],
            scores[doc_id]["n_known"],
            scores[doc_id]["base_score"],
        )
        for doc_id in texts
    ]
    assert actual == list(expected)
    assert {doc_id for doc_id, row in scores.items() if row["held_out"]} == held_out_ids
    assert scores[0]["train_tokens"] == sum(
        row["n_tokens"] for row in scores.values() if not row["held_out"]
    )
    assert sum(scores[doc_id]["score"] for doc_id in held_out_ids) > 0.97 * sum(
        scores[doc_id]["base_score"] for doc_id in held_out_ids
    )
