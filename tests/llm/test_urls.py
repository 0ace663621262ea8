import re

import pytest
from pyspark.sql.functions import col

from gridspark.cli import build_parser
from gridspark.llm import bloom_cascade, queries, queries_sql, urls
from gridspark.llm.bloom_cascade import Cascade
from tests.llm.support import create_df, records, run_sql
from tests.support import assert_same_table, collect_rows

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"


def test_query_matches_sql_without_joins_shuffles_or_python_udfs(
    spark, sample_dir, capsys
):
    verdicts = queries.url_verdicts(spark, sample_dir)
    assert_same_table(
        verdicts.toArrow(), run_sql(sample_dir, "pages", queries_sql.URL_VERDICTS_SQL)
    )
    verdicts.explain()
    assert not re.search("Join|Exchange|Python|Arrow", capsys.readouterr().out)


def test_query_is_registered_as_cli_subcommand():
    options = build_parser([queries]).parse_args(
        ["url_verdicts", "corpus", "--save", "verdicts"]
    )
    assert vars(options) == {
        "function": queries.url_verdicts,
        "data_dir": "corpus",
        "save": "verdicts",
    }


def test_cascade_with_few_bits_per_key_is_exact_on_universe(spark, monkeypatch):
    universe = spark.range(3000, numPartitions=2).select(
        "id", (col("id") % 1000).cast("string").alias("key")
    )
    members = universe.filter("id % 20 = 0")
    cascade = Cascade.build(members, universe, bits_per_key=3)
    assert len(cascade.levels) >= 3
    assert universe.filter(
        cascade.contains(col("key")) != (col("id") % 20 == 0)
    ).isEmpty()
    monkeypatch.setattr(bloom_cascade, "MAX_BITS", 64)
    with pytest.raises(ValueError, match="split the list"):
        Cascade.build(members, universe)


@pytest.mark.parametrize("keys", [5_000, 5_000_000])
def test_cascade_stays_small_as_universe_grows(spark, keys):
    universe = spark.range(keys).select("id", col("id").cast("string").alias("key"))
    cascade = Cascade.build(universe.filter("id < 100"), universe)
    assert (
        sum(len(level.words) for level in cascade.levels) * bloom_cascade.WORD_BITS
        <= 50 * 100
    )
    assert collect_rows(universe.filter(cascade.contains(col("key"))), "id") == [
        (key,) for key in range(100)
    ]


def test_edge_case_urls_and_rules(spark):
    rules = [
        ("org", "/", "allow"),
        ("Example.org", "es/", "block"),
        ("a.net", "/", "allow"),
        ("net", "/xy", "block"),
        ("both.net", None, "allow"),
        ("both.net", "", "block"),
        (None, "/", "block"),
        ("com", "/", "maybe"),
    ]
    cases = [
        (None, "", "", None, "block"),
        ("example.org/es/", "", "", None, "block"),
        (
            "http://WWW.EXAMPLE.ORG/es/É?x#y",
            "www.example.org",
            "/es/É",
            "example.org/es/",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://Éxample.org/es/", "Éxample.org", "/es/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?to=http://a.org/", "example.org", "", None, "block"),
        ("http://a.net/xyz", "a.net", "/xyz", "a.net/", "allow"),
        ("http://both.net#/", "both.net", "", "both.net", "block"),
        ("://a.com/", "a.com", "/", None, "block"),
        (
            f"http://{'a.' * 50_000}org/\n",
            f"{'a.' * 50_000}org",
            "/\n",
            "org/",
            "allow",
        ),
    ]
    pages = create_df(
        spark, [(page_id, case[0]) for page_id, case in enumerate(cases)] * 2, PAGES
    )
    verdicts = urls.apply_url_rules(
        pages, create_df(spark, rules, RULES), default="block"
    )
    expected = sorted([(page_id, *case) for page_id, case in enumerate(cases)] * 2)
    assert (
        collect_rows(verdicts, "page_id", "url", "host", "path", "rule", "verdict")
        == expected
    )
    assert verdicts.columns == pages.columns


def test_empty_pages_or_rules(spark):
    assert (
        records(
            urls.apply_url_rules(
                create_df(spark, [], PAGES), spark.sql(queries.URL_RULES)
            )
        )
        == []
    )
    verdicts = urls.apply_url_rules(
        create_df(spark, [(1, "http://a.org/")], PAGES), create_df(spark, [], RULES)
    )
    assert collect_rows(verdicts, "rule", "verdict") == [(None, "allow")]
