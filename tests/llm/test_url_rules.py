import random
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from dealmill.llm import url_rules
from dealmill.llm.queries import URL_RULES, url_verdicts
from dealmill.llm.sql import URL_VERDICTS
from dealmill.llm.url_rules import apply_url_rules, build_rule_table
from tests.compare import to_multiset
from tests.llm.samples import assert_clashing_columns_preserved, with_clashing_columns


def urls(spark, values):
    return spark.createDataFrame([(value,) for value in values], "url string")


def brute_force(url, rules):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (
            len(domain + path_prefix),
            len(domain),
            verdict == "block",
            domain + path_prefix,
            verdict,
        )
        for domain, path_prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return (
        url,
        host,
        path,
        *(max(matching_rules)[3:] if matching_rules else (None, "allow")),
    )


def test_parses_and_classifies_example_urls(spark):
    # These URLs are synthetic.
    expected = [
        (
            "https://WWW.Example.NET/en/1?q=/de/#top",
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("https://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
        ("https://example.net/en", "example.net", "/en", "net/", "block"),
        ("https://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net?to=http://org/fr/", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        ("://É.org/fr/\nx", "É.org", "/fr/\nx", "org/fr/", "allow"),
        ("example.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    result_df = apply_url_rules(
        with_clashing_columns(urls(spark, [row[0] for row in expected])),
        build_rule_table(spark, URL_RULES),
    )
    assert to_multiset(
        result_df.select("url", "host", "path", "rule", "verdict")
    ) == to_multiset(expected)
    assert_clashing_columns_preserved(result_df)


@pytest.mark.parametrize("prefixes_collide", [False, True])
def test_verdicts_match_brute_force(spark, monkeypatch, prefixes_collide):
    if prefixes_collide:
        monkeypatch.setattr(url_rules, "_prefix", lambda digest: F.ascii(digest) % 2)
    rng = random.Random(0)

    def generate_host():
        return ".".join(rng.choices(["a", "b", "ab", "é"], k=rng.randint(1, 4)))

    def generate_path():
        return ("/" + "".join(rng.choices("xy/😀", k=5)))[: rng.randrange(7)]

    rules = [
        (generate_host(), generate_path(), rng.choice(["allow", "block"]))
        for _ in range(80)
    ]
    input_urls = [f"http://{generate_host()}{generate_path()}" for _ in range(600)] + [
        "http://" + "a." * 20_000 + "b" + "/x" * 20_000
    ]
    result_df = apply_url_rules(urls(spark, input_urls), build_rule_table(spark, rules))
    assert to_multiset(result_df) == to_multiset(
        brute_force(url, rules) for url in input_urls
    )


def test_handles_edge_case_rules_and_empty_inputs(spark):
    rules = [
        ("A.Test", None, "block"),
        (None, "/", "block"),
        ("test", "/", None),
        ("b.te", "st/", "block"),
    ]
    result_df = apply_url_rules(
        urls(spark, ["x://a.test", "x://b.test/"]), build_rule_table(spark, rules)
    )
    assert to_multiset(result_df.select("rule", "verdict")) == to_multiset(
        [("a.test", "block"), (None, "allow")]
    )
    reapplied_df = apply_url_rules(
        result_df, build_rule_table(spark, []), default="block"
    )
    assert reapplied_df.columns == result_df.columns and to_multiset(
        reapplied_df.select("rule", "verdict")
    ) == to_multiset([(None, "block")] * 2)
    assert (
        apply_url_rules(urls(spark, []), build_rule_table(spark, rules)).collect() == []
    )


def test_verdicts_match_reference_sql_on_sample_without_python_udfs(spark, sample):
    result_df = url_verdicts(spark, sample)
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW pages AS FROM '{sample}/pages.parquet'")
        assert to_multiset(result_df) == to_multiset(
            connection.sql(URL_VERDICTS).fetchall()
        )
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
