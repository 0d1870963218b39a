"""URL filter tests, checked against a linear scan of the rules. Hosts and rules are synthetic."""

import random

import pytest

from lapsewatch.errors import DataError
from lapsewatch.llm import queries
from lapsewatch.llm.url_filter import build_index, filter_urls
from tests.llm.corpus import collect_by_id, table, with_conflicting_columns
from tests.support import assert_matches_sql, plan_of

RULES = "host string, path string, verdict string"
PAGES = "page_id bigint, url string"


@pytest.fixture(scope="module")
def standing(spark):
    return build_index(table(spark, queries.URL_RULES, RULES))


def test_url_parsing_and_rule_precedence(spark, standing):
    expected = {
        "https://A.Example.NET/en/1?x#y": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.net?to=/en/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "x://É.org/fr/a://b\nc": ("É.org", "/fr/a://b\nc", "org/fr/", "allow"),
        "://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        f"a://{'b.' * 50_000}net/": (f"{'b.' * 50_000}net", "/", "net/", "block"),
    }
    verdicts_df = filter_urls(table(spark, enumerate(expected), PAGES), standing)
    assert {row.url: row[2:] for row in verdicts_df.collect()} == expected
    assert "Exchange" not in plan_of(verdicts_df)


@pytest.mark.parametrize("digest_bits", [64, 3])
def test_sharded_index_matches_linear_scan_despite_hash_collisions(spark, digest_bits):
    rng = random.Random(1)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "cd"], k=rng.randint(1, 3)))
        return host, "".join(rng.choices(["/x", "/é", "/"], k=rng.randint(0, 3)))

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(60)
    ]
    url_parts = [generate_host_and_path() for _ in range(400)]
    index = build_index(
        table(spark, rules, RULES), shard_bytes=300, digest_bits=digest_bits
    )
    pages_df = table(
        spark, enumerate(f"http://{host}{path}" for host, path in url_parts), PAGES
    )
    rows_by_id = collect_by_id(
        filter_urls(pages_df, index, default="unruled"), "page_id"
    )
    assert len(index.shards) > 8
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            (len(rule_host + rule_path), verdict, len(rule_host), rule_host + rule_path)
            for rule_host, rule_path, verdict in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        _, verdict, _, rule = max(matching_rules, default=(0, "unruled", 0, None))
        assert (rows_by_id[page_id].rule, rows_by_id[page_id].verdict) == (
            rule,
            verdict,
        )


def test_build_index_does_not_collect_shards_to_driver(spark, monkeypatch):
    rules_df = table(
        spark, [(f"host{n}.example", "/", "block") for n in range(500)], RULES
    )
    collected_types = set()

    def spy_on(action):
        def wrapper(df, *args, **kwargs):
            collected_types.update(data_type for _, data_type in df.dtypes)
            return action(df, *args, **kwargs)

        return wrapper

    for name in ("collect", "toLocalIterator", "toArrow", "toPandas"):
        monkeypatch.setattr(type(rules_df), name, spy_on(getattr(type(rules_df), name)))
    index = build_index(rules_df, shard_bytes=10_000)
    assert len(index.shards) > 1 and collected_types <= {"int", "bigint"}
    pages_df = table(
        spark, [(n, f"http://host{n}.example/") for n in range(600)], PAGES
    )
    blocked_df = filter_urls(pages_df, index).where("verdict = 'block'")
    assert sorted(collect_by_id(blocked_df, "page_id")) == list(range(500))


def test_handles_edge_case_rules_duplicate_pages_and_conflicting_columns(spark):
    rules = [
        ("A", None, "allow"),
        ("a", None, "block"),
        (None, "/", "block"),
        ("b", "/", None),
    ]
    pages_df = table(spark, [(1, "x://a"), (1, "x://a"), (None, "x://b/")], PAGES)
    index = build_index(table(spark, rules, RULES))
    verdicts_df = filter_urls(
        with_conflicting_columns(pages_df, "RULE", "host", "key"), index
    )
    assert sorted(verdicts_df.select("host", "verdict", "key", "`a.b`").collect()) == [
        *[("a", "block", "theirs", "theirs")] * 2,
        ("b", "allow", "theirs", "theirs"),
    ]


def test_handles_empty_inputs_and_rejects_oversized_index(spark, standing):
    empty_index = build_index(table(spark, [], RULES))
    assert (
        filter_urls(table(spark, [(1, "x://a/")], PAGES), empty_index).first().verdict
        == "allow"
    )
    assert filter_urls(table(spark, [], PAGES), standing).isEmpty()
    with pytest.raises(DataError, match="max_index_bytes"):
        build_index(table(spark, queries.URL_RULES, RULES), max_index_bytes=10)


def test_query_matches_reference_sql(spark, sample_shop):
    verdicts_df = queries.url_verdicts(spark, sample_shop)
    assert_matches_sql(verdicts_df, queries.URL_VERDICTS_SQL, sample_shop)
