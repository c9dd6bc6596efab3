"""Rule-based classification of job titles by category and relevance to data roles."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, nullif, trim, when

from hirelake.functions.patterns import matches_pattern

# Patterns for each job category, matched against the lowercased title. The first match wins.
CATEGORY_PATTERNS = {
    "data_engineer": r"\b(data\s*(&|and)?\s*analytics|data|analytics) engineer\b",
    "ai_engineer": r"\b(ai|ml|machine learning)\s*engineer\b",
    "data_scientist": r"\bdata scientist\b|data science",
    "business_intelligence": r"business intelligence|\bbi\b",
    "data_analyst": r"\bdata analyst\b",
}

# An unmatched title is still relevant if it mentions data, unless it is a general management role.
DATA_PATTERN = r"\bdata\b"
MANAGER_PATTERN = r"\b(product|project|program)\s+manager\b"

OTHER = "other"
IRRELEVANT = "irrelevant"
CATEGORIES = (*CATEGORY_PATTERNS, OTHER)


def classify_relevant_title(title: Column) -> Column:
    """Return the category of a relevant title, or null if the title is irrelevant or null."""
    lower_title = lower(title)
    category_matches = [
        when(matches_pattern(lower_title, pattern), name)
        for name, pattern in CATEGORY_PATTERNS.items()
    ]
    return coalesce(
        *category_matches,
        when(
            matches_pattern(lower_title, DATA_PATTERN)
            & ~matches_pattern(lower_title, MANAGER_PATTERN),
            OTHER,
        )
    )


def job_category(title: Column) -> Column:
    """Return the category of a title, defaulting to ``other`` when no pattern matches."""
    return coalesce(classify_relevant_title(title), lit(OTHER))


def is_relevant(title: Column) -> Column:
    return classify_relevant_title(title).isNotNull()


def rule_result(title: Column) -> Column:
    """Return the rule-based classification as a review label: a category or ``irrelevant``."""
    return coalesce(classify_relevant_title(title), lit(IRRELEVANT))


def normalize_seniority(level: Column) -> Column:
    """Lowercase and trim a board's seniority label, defaulting to ``unknown`` if it is null or blank."""
    return coalesce(nullif(trim(lower(level)), lit("")), lit("unknown"))
