"""Parsing and validation of the curated technology dictionary, a CSV file with a header and one term per line."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    trim,
    when,
)

from hirelake.functions.patterns import is_valid_pattern
from hirelake.operators.joins import with_group_totals

TERM_COLUMNS = ("canonical_term", "match_pattern")
HEADER = ",".join(TERM_COLUMNS)
OK = "ok"

# Exactly two fields, each unquoted or quoted with inner quotes doubled. Spark's CSV reader would tolerate an
# unclosed quote and treat a backslash as an escape character, and it does not report line numbers.
_FIELD = r'(?:"((?:[^"]|"")*+)"|(?!")([^,]*+))'
_RECORD = rf"\A{_FIELD},{_FIELD}\z"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a dictionary file as rows of ``line_no`` (1-based) and ``line_text``."""
    text_without_bom = regexp_replace("value", r"\A\x{FEFF}", "")
    lines = spark.read.text(path, wholetext=True).select(
        posexplode(split(text_without_bom, r"\r?\n"))
    )
    return lines.select(
        (col("pos") + 1).cast("long").alias("line_no"), col("col").alias("line_text")
    )


def check_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate each line, skipping the header and blank lines. ``status`` is the first error, or ``OK``."""
    line = col("line_text")
    term = col("canonical_term")
    pattern = col("match_pattern")
    records = lines.filter((line != HEADER) & (trim(line) != "")).select(
        "line_no",
        _extract_field(line, 1).alias("canonical_term"),
        _extract_field(line, 3).alias("match_pattern"),
        line.rlike(_RECORD).alias("is_well_formed"),
    )
    status = (
        when(~col("is_well_formed"), "malformed")
        .when(term.isNull(), "missing_term")
        .when(pattern.isNull(), "missing_pattern")
        .when(col("uses") > 1, "duplicate_term")
        .when(~is_valid_pattern(pattern), "invalid_pattern")
        .otherwise(OK)
    )
    with_counts = with_group_totals(
        records, ["canonical_term"], count("*").alias("uses")
    )
    return with_counts.select("line_no", *TERM_COLUMNS, status.alias("status"))


def select_valid_terms(checked_lines: DataFrame) -> DataFrame:
    return checked_lines.filter(col("status") == OK).select(*TERM_COLUMNS)


def _extract_field(line: Column, group: int) -> Column:
    quoted = regexp_extract(line, _RECORD, group)
    unquoted = regexp_extract(line, _RECORD, group + 1)
    return nullif(concat(replace(quoted, lit('""'), lit('"')), unquoted), lit(""))
