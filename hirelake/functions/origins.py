"""Where a posting was found. Feeds label the board and the method as ``www.Board.example (Crawler)``."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, regexp_extract, regexp_replace

# The capture methods that the main feed is known to report.
CAPTURE_METHODS = ("Crawler", "Direct", "Websites")


def origin_site(label: Column) -> Column:
    """Return the lowercased board name, after stripping parenthesized text and one leading lowercase ``www.``."""
    stripped_label = regexp_replace(label, r"(?<!\s)\s*+\([^)]*+\)", "")
    return lower(regexp_replace(stripped_label, r"\Awww\.", ""))


def capture_method(label: Column) -> Column:
    """Extract the first non-empty parenthesized text verbatim, or null if there is none."""
    return nullif(regexp_extract(label, r"\(([^)]++)\)", 1), lit(""))


def page_address(url: Column) -> Column:
    """Strip the query string, fragment and trailing slashes from a URL, returning null if the result is empty."""
    return nullif(regexp_extract(url, r"\A[^?#]*[^?#/]", 0), lit(""))
