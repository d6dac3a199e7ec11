"""Tests for URL verdicts against brute-force rule matching. All URLs are synthetic."""

import random

import duckdb
import pyarrow.parquet as pq
import pytest

from cinderline.definitions import build_sql_definition
from cinderline.llm.url_filter import RULE_SCHEMA, apply_url_rules, url_verdicts
from cinderline.sources.tables import create_local_df
from tests.builders import collect_sorted_rows
from tests.comparison import assert_same_rows
from tests.llm.corpus import make_df, add_conflicting_columns, write_folder

EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.com/en/",
        "://",
        "x://com/",
        "http://example.com",
        "http://example.com?q=/en/",
    ),
    *(
        "HTTP://WWW.Example.COM/en/a",
        "http://a.www.example.com/en/",
        "http://notexample.com/en/",
        "http://É.net/es/",
    ),
    *(
        "http://example.com/EN/",
        "http://example.com/en",
        "http://example.com:80/en/",
        "http://example.com./en/",
    ),
    *("http://a.net/fr/?to=http://b.com/", "http://a.net#/es/", "http://a..net/es/\n"),
    "http://com.net/fr/" + "x" * 99_999,
]


@pytest.mark.parametrize(
    "urls", [None, EDGE_CASE_URLS * 2, []], ids=["generated", "awkward", "empty"]
)
def test_default_rules_match_sql_definition(spark, medium_dir, tmp_path, urls):
    data_dir = (
        medium_dir if urls is None else write_folder(tmp_path, pages=enumerate(urls))
    )
    with duckdb.connect() as connection:
        connection.register("pages", pq.read_table(f"{data_dir}/pages.parquet"))
        assert_same_rows(
            url_verdicts(spark, data_dir),
            connection.sql(build_sql_definition("url_verdicts")).to_arrow_table(),
        )


def test_nested_rules_match_brute_force_across_ranges(strained):
    rng = random.Random(6)

    def generate_address(max_depth):
        host = ".".join(
            rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, max_depth))
        )
        return host, "".join(
            rng.choices(["/", "/a", "/ab", "/!"], k=rng.randint(0, max_depth))
        )

    rules = [(rng.choice(["allow", "block"]), *generate_address(3)) for _ in range(300)]
    addresses = [generate_address(4) for _ in range(2000)] + [("a.ab", "/a/a")] * 1000
    expected = []
    for host, path in addresses:
        matching_rules = [
            (len(domain + prefix), domain.count("."), domain + prefix, verdict)
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        expected.append(max(matching_rules, default=(0, 0, None, "review"))[2:])
    pages = make_df(
        strained,
        "pages",
        enumerate(f"http://{host}{path}?q" for host, path in addresses),
    )
    result_df = apply_url_rules(
        pages, create_local_df(strained, rules, RULE_SCHEMA), default="review"
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(result_df.select("page_id", "rule", "verdict"))
    ] == expected


@pytest.mark.parametrize(
    "rules", [[], [(None, "org", "/"), ("block", None, "/"), ("block", "org", None)]]
)
def test_falls_back_to_default_verdict_without_valid_rules(spark, rules):
    pages = add_conflicting_columns(
        make_df(spark, "pages", [(None, "http://a.org/x")] * 2)
    )
    result_df = apply_url_rules(pages, create_local_df(spark, rules, RULE_SCHEMA))
    actual = collect_sorted_rows(
        result_df.select("host", "path", "rule", "verdict", "page")
    )
    assert actual == [("a.org", "/x", None, "allow", "theirs")] * 2
