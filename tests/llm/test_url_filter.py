import random
import re

import pytest
from pyspark.sql.functions import col, lit

from farebox.llm.bloom_cascade import Cascade
from farebox.llm.plans import URL_RULES
from farebox.llm.url_filter import apply_url_rules, create_rules_df
from tests.llm.support import PAGE_SCHEMA, collect_by_id, table
from tests.support import get_executed_plan


def reference_verdict(url, rules):
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (re.sub("[A-Z]", lambda letter: letter[0].lower(), url_match[1]), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = [
        (len(rule_host + rule_path), verdict == "block", rule_host + rule_path, verdict)
        for verdict, rule_host, rule_path in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    return host, path, *(max(matching_rules)[2:] if matching_rules else (None, "allow"))


def collect_verdicts(spark, urls, rules, **options):
    results = collect_by_id(
        apply_url_rules(
            table(spark, enumerate(urls), PAGE_SCHEMA),
            create_rules_df(spark, rules),
            **options,
        )
    )
    return [tuple(results[n])[3:] for n in range(len(urls))]


def test_bloom_cascade_is_exact_despite_high_first_level_error_rate(spark):
    universe_df = spark.range(30_000).select(col("id").cast("string").alias("key"))
    is_member = col("key").cast("long") % 7 == 0
    cascade = Cascade.of(
        universe_df.where(is_member),
        universe_df.union(universe_df),
        first_error_rate=0.5,
    )
    assert len(cascade.levels) >= 4
    assert universe_df.where(cascade.contains(col("key")) != is_member).isEmpty()


def test_handles_edge_case_urls(spark):
    urls = [
        *(
            None,
            "",
            "example.com/en/",
            "://",
            "http://com",
            "http://com/",
            "http://a.com?x=/en/",
            "http://a.com:80/",
        ),
        *(
            "HTTP://WWW.Example.COM/en/x",
            "http://a.www.example.com/en/",
            "http://awww.example.com/en/#/",
        ),
        *(
            "http://example.com/EN/",
            "http://example.com/en",
            "http://notexample.com/en/",
            "http://É.net/es/\nx",
        ),
        *("http://a.org/?u=http://b.net/es/", "http://a.net./fr/"),
        "http://" + "a." * 50_000 + "net/fr/" + "x" * 100_000,
    ]
    assert collect_verdicts(spark, urls, URL_RULES) == [
        reference_verdict(url, URL_RULES) for url in urls
    ]


@pytest.mark.parametrize("rules_per_pass", [1_000, 80])
def test_large_rule_set_matches_brute_force(spark, rules_per_pass):
    rng = random.Random(4)

    def generate_host():
        return ".".join(rng.choices(["a", "b", "cc", "dd", "e"], k=rng.randint(1, 4)))

    def generate_path():
        return "".join(rng.choices(["/x", "/y", "/", "/xz"], k=rng.randint(0, 3)))

    rules = [
        (rng.choice(["allow", "block"]), generate_host(), generate_path())
        for _ in range(200)
    ]
    urls = [f"https://{generate_host()}{generate_path()}" for _ in range(2_000)]
    assert collect_verdicts(spark, urls, rules, rules_per_pass=rules_per_pass) == [
        reference_verdict(url, rules) for url in urls
    ]


def test_handles_edge_case_rules(spark):
    rules = [
        ("allow", "a.org", "/"),
        ("block", "A.org", "/"),
        (None, "b.org", None),
        ("block", "c.or", "g/"),
    ]
    urls = ["http://a.org/", "http://b.org", "http://c.org/", None]
    outcomes = [
        row[2:]
        for row in collect_verdicts(
            spark, urls, [*rules, ("block", None, "/"), ("block", "", "")]
        )
    ]
    assert outcomes == [
        ("a.org/", "block"),
        ("b.org", "block"),
        (None, "allow"),
        (None, "allow"),
    ]
    assert collect_verdicts(spark, urls[:1], [], default="block") == [
        ("a.org", "/", None, "block")
    ]


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark):
    pages_df = table(
        spark,
        [("http://a.net/fr/", 1, 2, 3)] * 2,
        "url string, host int, key int, _best int",
    )
    result_df = apply_url_rules(pages_df, create_rules_df(spark, URL_RULES))
    assert [row[1:] for row in result_df.collect()] == [
        ("a.net", 2, 3, "/fr/", "net/fr/", "block")
    ] * 2
    assert (
        apply_url_rules(pages_df.limit(0), create_rules_df(spark, URL_RULES)).collect()
        == []
    )


def test_applying_rules_uses_no_join_shuffle_or_python_udf(spark):
    pages_df = spark.range(3).select(lit("http://a.com/").alias("url"))
    assert not re.search(
        "Join|Exchange|Python|Arrow",
        get_executed_plan(apply_url_rules(pages_df, create_rules_df(spark, URL_RULES))),
    )
