from datetime import date

from pyspark.sql.functions import rand

from hirelake.plans.marts import build_feed
from hirelake.plans.questions import poll
from hirelake.plans.silver import build_silver, clean_postings, latest_captures
from hirelake.sources.dataset import read_captures
from hirelake.sources.feeds import Feed
from tests.comparing import rows, values
from tests.datasets import START, make_capture, captures


def test_deduplication_prefers_latest_upload_then_longest_description_then_last_file(
    spark,
):
    bronze = captures(
        spark,
        make_capture("later", description="a long text", url="loses"),
        make_capture("later", day=1, description="short", url="wins"),
        make_capture("backfill", day=5, url="loses"),
        make_capture("backfill", day=1, uploaded=9, url="wins"),
        make_capture("longer", description="🚀🚀", url="loses"),
        make_capture("longer", description="abc", url="wins"),
        make_capture("null", description=None, url="loses"),
        make_capture("null", description="", url="wins"),
        make_capture("file", day=1, uploaded=2, url="loses"),
        make_capture("file", day=2, url="wins"),
        make_capture("", company=None, url="loses"),
        make_capture("", company="Z", url="wins"),
        make_capture(None, url="has no key"),
    )
    assert values(latest_captures(bronze), "url") == ["wins"] * 6


def test_posting_is_excluded_when_latest_capture_is_irrelevant(spark):
    bronze = captures(
        spark,
        make_capture("a"),
        make_capture("a", 1, title="Chef"),
        make_capture("b", title="Chef"),
        make_capture("b", 1),
    )
    assert values(build_silver(bronze), "external_job_id") == ["b"]


def test_silver_is_invariant_to_row_order_partitioning_and_duplicates(
    spark, awkward_data
):
    bronze = read_captures(spark, awkward_data)
    shuffled = bronze.union(bronze).repartition(7).sortWithinPartitions(rand(1))
    assert rows(build_silver(shuffled)) == rows(build_silver(bronze))


def test_silver_is_registered_as_view(spark, awkward_data):
    silver = clean_postings(spark, awkward_data)
    assert (
        spark.sql("SELECT count(*) FROM clean_postings").first()[0]
        == silver.count()
        > 0
    )


def test_new_source_requires_only_a_column_mapping(spark):
    campus = Feed(
        "campus", ("ref", "headline"), {"external_job_id": "ref", "title": "headline"}
    )
    bronze = spark.createDataFrame(
        [("a", "BI Intern", "campus", "/2026-01-02.json", START)], campus.bronze_schema
    )
    silver = build_silver(
        captures(spark, make_capture("a")).union(campus.canonical(bronze))
    )
    assert rows(
        silver, "source_platform", "external_job_id", "job_category", "employer"
    ) == [
        ("campus", "a", "business_intelligence", None),
        ("portal", "a", "data_engineer", "Northwind"),
    ]


def test_polling_advances_cursor_to_latest_capture_date(spark):
    bronze = captures(
        spark,
        make_capture("a"),
        make_capture("b", day=2),
        make_capture("undated", source_file="/latest.json"),
    )
    feed = build_feed(build_silver(bronze))

    def poll_feed(cursor, inclusive=False):
        result = poll(feed, cursor, inclusive)
        return values(result.postings, "external_job_id"), result.next_cursor()

    assert poll_feed(None) == (["a", "b", "undated"], date(2026, 3, 11))
    assert poll_feed(date(2026, 3, 9)) == (["b"], date(2026, 3, 11))
    assert poll_feed(date(2026, 4, 1)) == ([], date(2026, 4, 1))
    assert poll_feed(date(2026, 3, 11), inclusive=True) == (["b"], date(2026, 3, 11))
