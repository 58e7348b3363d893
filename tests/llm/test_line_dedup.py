"""Test removal of boilerplate lines that appear on too many pages of the same host."""

from collections import Counter
from urllib.parse import urlsplit

from pyspark.sql.functions import concat, lit

from rainledger.llm import queries
from rainledger.llm.html_text import host_of, visible_text
from rainledger.llm.line_dedup import remove_site_boilerplate
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_edge_case_documents,
)

# All URLs and pages in these tests are synthetic.
PAGE_SCHEMA = "page_id long, url string, text string"


def evaluate_function(spark, function, values):
    df = spark.createDataFrame([(value,) for value in values], "value string")
    return dict(df.select("value", function("value")).collect())


def test_extracts_host_from_url(spark):
    hosts = {
        "HTTPS://User@News.Example:8080/a?b=//c": "news.example",
        "//cdn.example#top": "cdn.example",
        "http://[::1]:80/": "[::1]",
        "/only/a/path": None,
        None: None,
    }
    assert evaluate_function(spark, host_of, hosts) == hosts


def test_extracts_visible_text_from_html(spark):
    texts = {
        '<!DOCTYPE html><script>x = "</p>"</script><P>One <b>two<br>three': "One two\nthree",
        "<style>p{}</style><!-- <p>no</p> --><li>1 < 2 &amp;lt; &copy;</li>": "1 < 2 &lt; ©",
        "kept<script>never closed": "kept",
        None: None,
    }
    assert evaluate_function(spark, visible_text, texts) == texts


def test_max_ratio_applies_per_host(spark):
    large_host_texts = [
        f"story {n}" + "\n Menu \n" * (n < 5) + "\nAt the limit" * (n < 4)
        for n in range(10)
    ]
    rows = [
        (n, f"http://big.example/{n}", text) for n, text in enumerate(large_host_texts)
    ]
    rows += [
        (10 + n, "http://small.example/", f"At the limit\nnote {n}") for n in range(3)
    ]
    rows += [(20, "http://lone.example/", "Menu\nMenu\nMenu"), (21, "no host", "Menu")]
    pages = spark.createDataFrame(rows, PAGE_SCHEMA)
    actual = {
        row.page_id: row
        for row in remove_site_boilerplate(pages, max_ratio=0.4).collect()
    }
    assert actual[0].text == "story 0\n\nAt the limit"
    assert (actual[0].n_lines, actual[0].n_removed) == (4, 1)
    texts = [actual[page_id].text for page_id in (9, 10, 20, 21)]
    assert texts == ["story 9", "note 0", "Menu\nMenu\nMenu", "Menu"]


def test_sample_data_matches_brute_force(spark, sample_dir):
    pages = queries.read_table(spark, sample_dir, "pages")
    pages = sorted(pages.select("page_id", "url", visible_text("html")).collect())
    pages = [(urlsplit(url).hostname, text.split("\n")) for _, url, text in pages]
    pages_per_host = Counter(host for host, _ in pages)
    pages_per_line = Counter(
        (host, line) for host, lines in pages for line in set(map(str.strip, lines))
    )

    def should_keep(host, line):
        return (
            not line
            or pages_per_line[host, line] < 3
            or pages_per_line[host, line] / pages_per_host[host] <= 0.02
        )

    expected = [
        "\n".join(x for x in lines if should_keep(host, x.strip()))
        for host, lines in pages
    ]
    rows = sorted(queries.pages_without_boilerplate(spark, sample_dir).collect())
    assert [row.text for row in rows] == expected
    assert any(row.n_removed for row in rows)


def test_handles_edge_case_rows(spark):
    pages = make_edge_case_documents(spark).withColumns(
        {
            "url": concat(lit("http://"), "source"),
            "text": concat("text", lit("\nFooter")),
            "host": lit(1),
        }
    )
    rows = remove_site_boilerplate(pages, id_column="doc_id", min_pages=2).collect()
    assert_extra_columns_preserved(rows)
    expected = [
        text if text is None or source in ("web", "books") else f"{text}\nFooter"
        for _, text, _, source in EDGE_CASE_ROWS
    ]
    assert Counter(row.text for row in rows) == Counter(expected)
    assert (
        remove_site_boilerplate(spark.createDataFrame([], PAGE_SCHEMA)).collect() == []
    )
