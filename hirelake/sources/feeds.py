"""Job posting feed definitions. Adding a source only requires defining a new ``Feed``."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from hirelake.functions.dates import date_in_path, parse_posted_date

# Bronze lineage columns describing each capture's source file.
LINEAGE = StructType(
    [
        StructField("source_platform", StringType()),
        StructField("source_file", StringType()),
        StructField("file_modification_time", TimestampType()),
    ]
)

# A posting's canonical text columns, in schema order.
TEXT_COLUMNS = (
    "title",
    "employer",
    "description",
    "url",
    "location",
    "seniority_raw",
    "origin_site_raw",
)


@dataclass(frozen=True)
class Feed:
    """A scraped source of job postings.

    ``fields`` lists the documented fields of its JSON records. ``mapping`` holds SQL expressions over those fields for
    the raw text of ``external_job_id``, ``posted_date`` and ``TEXT_COLUMNS``. Unmapped columns are null.
    """

    platform: str
    fields: tuple[str, ...]
    mapping: Mapping[str, str]

    @property
    def bronze_name(self) -> str:
        return f"{self.platform}_captures"

    @property
    def bronze_schema(self) -> StructType:
        return StructType(
            [*(StructField(name, StringType()) for name in self.fields), *LINEAGE]
        )

    def canonical(self, bronze: DataFrame) -> DataFrame:
        """Map Bronze rows to the 13 canonical columns shared by all feeds, keeping null keys and duplicates."""
        return bronze.select(
            self.text("external_job_id").alias("external_job_id"),
            lit(self.platform).alias("source_platform"),
            *(self.text(name).alias(name) for name in TEXT_COLUMNS),
            parse_posted_date(self.text("posted_date")).alias("posted_date"),
            date_in_path(col("source_file")).alias("scraped_date"),
            "source_file",
            col("file_modification_time").alias("_ingested_at"),
        )

    def text(self, name: str) -> Column:
        """Return an expression that extracts a canonical column's raw text from Bronze rows."""
        return expr(f"CAST({self.mapping.get(name, 'NULL')} AS STRING)")


# The primary source, which aggregates postings from many job boards.
PORTAL = Feed(
    platform="portal",
    fields=(
        "id",
        "title",
        "company",
        "description",
        "url",
        "source",
        "date",
        "location",
        "level",
        "portal_job_id",
    ),
    mapping={
        "external_job_id": "portal_job_id",
        "title": "title",
        "employer": "company",
        "description": "description",
        "url": "url",
        "location": "location",
        "seniority_raw": "level",
        "origin_site_raw": "source",
        "posted_date": "date",
    },
)

# A professional network whose result cards list title, employer and location on separate lines.
NETWORK = Feed(
    platform="network",
    fields=("category", "card_text", "job_id", "description"),
    mapping={
        "external_job_id": "job_id",
        "title": "get(split(card_text, chr(10)), 0)",
        "employer": "get(split(card_text, chr(10)), 1)",
        "location": "get(split(card_text, chr(10)), 2)",
        "description": "description",
    },
)

FEEDS = (PORTAL, NETWORK)
