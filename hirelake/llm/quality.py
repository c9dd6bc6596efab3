"""Quality filters that compare a document's character and common-word distributions with those of ordinary prose.

Each document has two histograms: one of character classes and one of a language's most common words. Each is compared
with a language profile by Jensen-Shannon distance, which ranges from 0 (identical) to 1 (disjoint). The first detects
all-caps text, symbol spam and numeric tables; the second detects menus and keyword lists, which lack stop words. Only
built-in Spark functions are used, and no text is shuffled.
"""

import math
import string
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_min,
    array_prepend,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    expr,
    flatten,
    least,
    lit,
    log2,
    lower,
    posexplode,
    regexp_extract,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from hirelake.llm.corpus import (
    WORD_PATTERN,
    repartition_if_small,
    read_corpus,
    split_on_whitespace,
)
from hirelake.operators.rows import string_array, with_pushdown_barrier

# The most common words in each language.
COMMON_WORDS = {
    "en": "the of and to a in is that it for was on with as be by at this are from".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par sur au pas avec".split(),
    "es": "de la que el en y los del se las por un para con no una su al lo es".split(),
}

# Uppercase letters, digits and sentence punctuation. Histograms also count whitespace, other letters, and the rest.
MARK_CLASSES = (r"\p{Lu}\p{Lt}", r"\p{N}", r""".,;:'"()\-–—‘’“”„«»""")
OTHER_LETTERS = r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+"
# Java regex uses a lookup table for listed characters, which is several times faster than ranges and categories.
ASCII_LOWER_OR_SPACE = f"[{string.ascii_lowercase}{string.whitespace}]+"
SYMBOLS = "#*$%&|<>"
# Values of ``lang`` that mean the language is unknown.
UNKNOWN_LANGUAGE_LABELS = ("", "und", "unknown")


@dataclass(frozen=True)
class LanguageProfile:
    """Reference distributions for a language's prose. The last word share covers all words not in ``words``."""

    language: str
    words: Sequence[str]
    character_shares: Sequence[float]
    word_shares: Sequence[float]


@dataclass(frozen=True)
class QualityThresholds:
    """Rejection thresholds. Each ``guard`` is a minimum sample size, below which the histogram is too noisy to use.

    Above the guard, a distance may exceed its threshold by the sampling noise expected for the text's length.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    character_distance: float = 0.22
    character_guard: int = 200
    word_distance: float = 0.22
    word_guard: int = 60


def fit_language_profiles(
    docs: DataFrame, common_words: Mapping[str, Sequence[str]] = COMMON_WORDS
) -> list[LanguageProfile]:
    """Fit a profile for each language in ``common_words`` from the documents with that ``lang``.

    The corpus need not be clean. Duplicates count once, texts with none of the language's common words are skipped,
    and character proportions are averaged by their square roots, so a class found only in junk stays near zero.
    """
    texts = docs.filter(col("lang").isin(*common_words)).select(
        "lang", coalesce("text", lit("")).alias("text")
    )
    counts_df = _with_counts(texts, common_words)
    word_counts = coalesce(
        *(when(col("lang") == code, col("histograms")[code]) for code in common_words)
    )
    doc_profile = struct("characters", word_counts.alias("words"), "n_words")
    doc_profiles = with_pushdown_barrier(counts_df, "profile", doc_profile).select(
        "lang", "profile.*"
    )
    doc_profiles = doc_profiles.filter(
        element_at("words", -1) < col("n_words")
    ).distinct()
    bins = concat(
        transform(_to_proportions(col("characters")), lambda share: sqrt(share)),
        _to_proportions(col("words")),
    )
    means = (
        doc_profiles.select("lang", posexplode(bins))
        .groupBy("lang", "pos")
        .agg(F.round(avg("col"), 6))
    )

    means_by_language: dict[str, list[float]] = {}
    for language, _, mean in sorted(means.collect()):
        means_by_language.setdefault(language, []).append(mean)
    profiles = []
    for language, values in means_by_language.items():
        word_offset = -len(common_words[language]) - 1
        char_shares = _normalize([root**2 for root in values[:word_offset]])
        profiles.append(
            LanguageProfile(
                language,
                common_words[language],
                char_shares,
                _normalize(values[word_offset:]),
            )
        )
    return profiles


def assess_quality(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the counts, distances and ``kept`` flag for each row of ``docs``.

    * ``word_chars``: code points in words. ``n_symbols``: characters in ``SYMBOLS``.
    * ``n_dup_lines``: lines that contain a word and duplicate an earlier line.
    * ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    * ``base_failed``: too few words, or too many repeated words.
    * ``language``, ``word_distance``, ``character_distance``: from the profile with the smallest word distance,
      regardless of ``lang``. Ties are broken by language name.

    Good prose in a language without a profile is far from every profile, so if ``lang`` names such a language, only
    the base rules apply. Case and region, as in ``EN-gb``, are ignored. All rules apply to rows with no language.

    Null or empty text has no words and null distances, and is rejected. With no profiles, only the base rules apply.
    Rows are evaluated independently and without truncation, so duplicate rows and null ids get no special handling.
    Other columns are ignored.
    """
    input_df = docs.select("doc_id", "text", _get_language_label(docs).alias("lang"))
    return _with_quality_report(input_df, profiles, thresholds).select(
        "doc.doc_id", "report.*"
    )


def drop_low_quality(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that ``assess_quality`` keeps, with all of their columns."""
    return (
        _with_quality_report(docs, profiles, thresholds)
        .filter("report.kept")
        .select("doc.*")
    )


def jensen_shannon_distance(p: Column, q: Column) -> Column:
    """Return the square root of the Jensen-Shannon divergence, in bits, between two probability arrays."""

    def kl_term(prob: Column, other_prob: Column) -> Column:
        return when(prob == 0, 0.0).otherwise(
            prob * log2(2 * prob / (prob + other_prob))
        )

    return sqrt(
        F.abs(
            _array_sum(zip_with(p, q, lambda a, b: kl_term(a, b) + kl_term(b, a))) / 2
        )
    )


def _with_quality_report(
    docs: DataFrame, profiles: Sequence[LanguageProfile], thresholds: QualityThresholds
) -> DataFrame:
    languages = [_parse_language_code(lit(profile.language)) for profile in profiles]
    comparable = (
        _parse_language_code(_get_language_label(docs))
        .isin(*UNKNOWN_LANGUAGE_LABELS, *languages)
        .alias("comparable")
    )
    texts = docs.select(
        struct("*").alias("doc"), coalesce("text", lit("")).alias("text"), comparable
    )
    df = _with_repeated_word_count(
        _with_counts(texts, {profile.language: profile.words for profile in profiles})
    )
    df = df.withColumn("nearest", _find_nearest_profile(profiles))

    n_words = col("n_words")
    nearest = col("nearest")
    base_failed = (n_words < thresholds.min_words) | (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    length = col("length")
    n_classes = size("characters")
    is_char_outlier = _exceeds_threshold(
        nearest["character_distance"], thresholds.character_distance, n_classes, length
    )
    is_word_outlier = _exceeds_threshold(
        nearest["word_distance"],
        thresholds.word_distance,
        nearest["word_bins"],
        n_words,
    )
    is_outlier = is_char_outlier & (
        length >= thresholds.character_guard
    ) | is_word_outlier & (n_words >= thresholds.word_guard)
    report = struct(
        "n_words",
        col("word_chars").cast("long").alias("word_chars"),
        _count_chars(SYMBOLS).cast("long").alias("n_symbols"),
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & ~(is_outlier & col("comparable")).eqNullSafe(True)).alias(
            "kept"
        ),
        *(
            nearest[name].alias(name)
            for name in ("language", "character_distance", "word_distance")
        ),
    )
    return with_pushdown_barrier(df, "report", report)


def _get_language_label(docs: DataFrame) -> Column:
    return (
        coalesce(col("lang").cast("string"), lit(""))
        if "lang" in docs.columns
        else lit("")
    )


def _parse_language_code(label: Column) -> Column:
    return lower(regexp_extract(label, r"[^\s_-]+", 0))


def _exceeds_threshold(
    distance: Column, threshold: float, n_bins: Column, sample_size: Column
) -> Column:
    """Check whether ``distance`` exceeds ``threshold`` after allowing for sampling noise.

    A sample drawn from the profile itself has an expected divergence of ``(n_bins - 1) / (8 * ln(2) * sample_size)``.
    """
    return distance**2 > threshold**2 + try_divide(
        n_bins - 1, 8 * math.log(2) * sample_size
    )


def _with_counts(
    texts: DataFrame, common_words: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add ``words``, basic counts, the ``characters`` histogram, and per-language word ``histograms``.

    Lowercase letters and spaces make up most of a text, so they are stripped and the other classes are counted in the
    remaining ``marks``. A text's common words are sorted with one sentinel copy of each vocabulary word, so their
    counts follow from the gaps between first occurrences.
    """
    vocabulary = sorted({word for words in common_words.values() for word in words})
    case_variants = sorted(
        {
            variant
            for word in vocabulary
            for variant in (word, word.capitalize(), word.upper())
        }
    )
    marks = regexp_replace(
        regexp_replace("text", ASCII_LOWER_OR_SPACE, ""), OTHER_LETTERS, ""
    )
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    df = texts.withColumns(
        {
            "words": split_on_whitespace(col("text")),
            "marks": marks,
            "length": F.length("text"),
        }
    )
    matched_words = transform(
        F.filter("words", lambda word: word.isin(case_variants)),
        lambda word: lower(word),
    )
    df = df.withColumn("lines", lines).withColumns(
        {
            "n_words": size("words").cast("long"),
            "n_dup_lines": (size("lines") - size(array_distinct("lines"))).cast("long"),
            "word_chars": F.length(concat_ws("", "words")),
            "classes": array(*map(_count_chars, MARK_CLASSES)),
            "common": sort_array(concat(matched_words, string_array(vocabulary))),
        }
    )
    is_repeat = zip_with(
        "common",
        array_prepend("common", ""),
        lambda word, previous: word.eqNullSafe(previous),
    )
    df = df.withColumn(
        "firsts",
        array_compact(transform(is_repeat, lambda repeated, i: when(~repeated, i))),
    )
    counts = zip_with(
        "firsts",
        F.slice("firsts", 2, len(vocabulary)),
        lambda start, next_start: next_start - start - 1,
    )

    def build_histogram(words: Sequence[str]) -> Column:
        count_exprs = [f"counts[{vocabulary.index(word)}]" for word in words]
        return expr(
            f"array({', '.join(count_exprs)}, n_words - {' - '.join(count_exprs)})"
        )

    n_spaces = col("length") - col("word_chars")
    n_letters = col("word_chars") - F.length("marks")
    n_other = F.length("marks") - _array_sum(col("classes"))
    return with_pushdown_barrier(df, "counts", counts).withColumns(
        {
            "characters": concat(array(n_spaces, n_letters), "classes", array(n_other)),
            "histograms": struct(
                *(
                    build_histogram(words).alias(code)
                    for code, words in common_words.items()
                )
            ),
        }
    )


def _with_repeated_word_count(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words`` by sorting each text's word trigrams so that duplicates are adjacent.

    Integers sort much faster than strings, so each trigram is first packed into a key with its hash in the upper 32
    bits and its start index in the lower 32. Only trigrams that share a hash are then sorted by their text.
    """

    def encode_trigram(third_word: Column, i: Column) -> Column:
        return shiftleft(
            xxhash64(col("words")[i], col("words")[i + 1], third_word), 32
        ).bitwiseOR(i)

    def keys_if_same_hash(key: Column, next_key: Column) -> Column:
        return when(
            shiftright(key, 32) == shiftright(next_key, 32), array(key, next_key)
        )

    def decode_trigram(key: Column) -> Column:
        start = key.bitwiseAND(0xFFFFFFFF).cast("int")
        trigram = concat_ws(" ", *(col("words")[start + offset] for offset in range(3)))
        return struct(trigram.alias("run"), start.alias("at"))

    def starts_if_equal(trigram: Column, next_trigram: Column) -> Column:
        return when(
            trigram["run"] == next_trigram["run"],
            array(trigram["at"], next_trigram["at"]),
        )

    def collect_adjacent_matches(
        column: str, match_fn: Callable[[Column, Column], Column]
    ) -> Column:
        matches = zip_with(column, F.slice(column, 2, size(column)), match_fn)
        return array_distinct(flatten(array_compact(matches)))

    df = df.withColumn(
        "keys",
        sort_array(transform(F.slice("words", 3, size("words")), encode_trigram)),
    )
    df = df.withColumn(
        "runs",
        sort_array(
            transform(
                collect_adjacent_matches("keys", keys_if_same_hash), decode_trigram
            )
        ),
    )
    df = df.withColumn(
        "starts", sort_array(collect_adjacent_matches("runs", starts_if_equal))
    )
    next_starts = F.slice("starts", 2, size("starts"))
    span_lengths = zip_with(
        "starts",
        next_starts,
        lambda start, next_start: least(lit(3), next_start - start),
    )
    return df.withColumn("n_repeat_words", _array_sum(span_lengths).cast("long"))


def _find_nearest_profile(profiles: Sequence[LanguageProfile]) -> Column:
    def compute_distances(profile: LanguageProfile) -> Column:
        word_shares = _to_proportions(
            col("histograms")[profile.language], col("n_words")
        )
        char_shares = _to_proportions(col("characters"), col("length"))
        return struct(
            jensen_shannon_distance(word_shares, lit(list(profile.word_shares))),
            lit(profile.language),
            jensen_shannon_distance(char_shares, lit(list(profile.character_shares))),
            lit(len(profile.word_shares)),
        )

    schema = "array<struct<word_distance: double, language: string, character_distance: double, word_bins: int>>"
    return when(
        col("n_words") > 0,
        array_min(array(*map(compute_distances, profiles)).cast(schema)),
    )


def _count_chars(characters: str) -> Column:
    return F.length(regexp_replace("marks", f"[^{characters}]+", ""))


def _to_proportions(counts: Column, total: Column | None = None) -> Column:
    return transform(
        counts,
        lambda count: try_divide(count, _array_sum(counts) if total is None else total),
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _normalize(values: Sequence[float]) -> list[float]:
    return [value / math.fsum(values) for value in values]


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess every document's quality against language profiles fitted on the whole corpus."""
    docs = repartition_if_small(read_corpus(spark, data_dir))
    return assess_quality(docs, fit_language_profiles(docs))
