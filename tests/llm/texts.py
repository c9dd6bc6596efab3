"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from hirelake.llm.corpus import SCHEMAS, WORD_PATTERN
from hirelake.llm.quality import COMMON_WORDS

SYLLABLES = "ba ke lo mi nu ra se ti vo ze an er in on ül éa".split()
ASCII_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def generate_prose(n_words, seed, language="en"):
    """Generate sentences of synthetic words, mixing in the language's common words at roughly natural frequencies."""
    rng = random.Random(seed)
    common_words = COMMON_WORDS[language]
    words = []
    for _ in range(n_words):
        if rng.random() < 0.3:
            (word,) = rng.choices(
                common_words, [1 / rank for rank in range(1, len(common_words) + 1)]
            )
        else:
            word = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        is_sentence_start = not words or words[-1].endswith(".")
        words.append(
            (word.capitalize() if is_sentence_start else word)
            + rng.choices(["", ",", "."], [85, 7, 8])[0]
        )
    return " ".join(words)


def lower_words(text, pattern=WORD_PATTERN):
    return re.findall(pattern, (text or "").translate(ASCII_LOWER))


def table(spark, name, rows):
    return spark.createDataFrame(list(rows), SCHEMAS[name])


def documents(spark, texts, language="en", source="web"):
    """Build a documents DataFrame from (id, text) pairs or plain texts, which get their zero-based index as ID."""
    pairs = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    return table(
        spark,
        "documents",
        [(doc_id, text, language, source, len(text or "")) for doc_id, text in pairs],
    )


def with_clashing_columns(df, *names):
    """Add columns whose names collide with those an operator uses internally."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in names))


def by_id(df, key="doc_id"):
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
