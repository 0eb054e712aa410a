"""Tests for per-host boilerplate line removal. All pages are synthetic."""

from collections import Counter

from pyspark.sql.functions import array_join, col, lit, sequence

from stumpline.llm import queries
from stumpline.llm.html_text import extract_host, extract_visible_text
from stumpline.llm.line_dedup import drop_boilerplate_lines
from tests.llm.corpus import EDGE_CASE_TEXTS, index_by_key, run_sql

PAGE_SCHEMA = "page_id long, host string, text string"


def test_sample_pages_match_reference_sql(spark, sample_tables):
    actual = index_by_key(
        queries.pages_without_boilerplate(spark, sample_tables), "page_id"
    )
    assert actual == {
        row[0]: row for row in run_sql("pages_without_boilerplate", sample_tables)
    }
    assert any(row.n_dropped for row in actual.values())


def test_drops_line_only_on_hosts_where_it_exceeds_max_ratio(spark):
    texts_by_host = {
        "a": ["menu\nhalf\nown\nmenu", " menu\r\nhalf\n\ntwice\ntwice", "\nmenu", None],
        "b": ["menu", "x", "y"],
        "single": ["menu"],
        None: ["menu", "menu\nz"],
        "odd": EDGE_CASE_TEXTS,
    }
    pages = [
        (host, text)
        for host, host_texts in texts_by_host.items()
        for text in host_texts
    ]
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    extra_rows = [rows[4]] * 3 + [(None, "b", "no id")]
    df = spark.createDataFrame(rows + extra_rows, PAGE_SCHEMA).withColumns(
        {"page": lit(1), "n_lines": lit("mine")}
    )
    actual = Counter(
        map(tuple, drop_boilerplate_lines(df, max_ratio=0.5, min_pages=2).collect())
    )
    unchanged = [
        (*row, 0 if row[2] is None else row[2].count("\n") + 1, 0)
        for row in rows[3:] + extra_rows
    ]
    changed = [
        (0, "a", "half\nown", 4, 2),
        (1, "a", "half\n\ntwice\ntwice", 5, 1),
        (2, "a", "", 2, 1),
    ]
    assert actual == Counter(changed + unchanged)


def test_empty_input_returns_no_rows(spark):
    assert (
        drop_boilerplate_lines(spark.createDataFrame([], PAGE_SCHEMA)).collect() == []
    )


def test_extracts_host_and_visible_text(spark):
    html = "<P class=x>a <b>b</b><br/>1 < 2 &amp;lt;"
    cases = {
        ("HTTPS://me@WWW.Example.org:80/a//b", html): (
            "example.org",
            "a b\n1 < 2 &lt;",
        ),
        ("//m.example.org?x=//y", '<script>"</p>"</script>shown<!-- <p>never closed'): (
            "m.example.org",
            "shown",
        ),
        ("no url", ""): (None, ""),
        (None, None): (None, None),
    }
    pages = spark.createDataFrame(list(cases), "url string, html string")
    assert pages.select(
        extract_host(col("url")), extract_visible_text(col("html"))
    ).collect() == list(cases.values())


def test_handles_very_long_pages_of_mostly_boilerplate(spark):
    page_text = array_join(
        sequence(lit(1), col("id") + 100_000).cast("array<string>"), "\n"
    )
    pages = spark.range(3).select(
        col("id").alias("page_id"), lit("a").alias("host"), page_text.alias("text")
    )
    assert [row.text for row in sorted(drop_boilerplate_lines(pages).collect())] == [
        "",
        "100001",
        "100001\n100002",
    ]
