"""Compare the URL rule range join with a brute-force check of every rule against every URL."""

import random

from marketvane.llm import jobs, jobs_sql
from marketvane.llm.url_filter import apply_url_rules
from tests.llm.support import run_duckdb_query, create_documents_df, to_multiset

PAGES_SCHEMA = "page_id long, url string"
RULES_SCHEMA = "host string, path string, verdict string"


def test_url_verdicts_job_matches_sql(spark, medium_dir):
    expected = run_duckdb_query(jobs_sql.URL_VERDICTS, medium_dir, "pages")
    assert to_multiset(jobs.url_verdicts(spark, medium_dir)) == expected


def test_edge_case_urls(spark):
    expected = {
        None: ("", "", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "x://A.Example.NET/en/x?q=/de/#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?to=/en/": ("example.net", "", None, "allow"),
        "://net/" + "x" * 100_000: ("net", "/" + "x" * 100_000, "net/", "block"),
        "http://É.planet/\n://net/": ("É.planet", "/\n://net/", None, "allow"),
    }
    pages_df = create_documents_df(
        spark, [(None, url) for url in expected] * 2, PAGES_SCHEMA
    )
    rules = [tuple(rule.values()) for rule in jobs.URL_RULES]
    rules += [(None, "/", "block"), ("a", "", None)]
    result_df = apply_url_rules(
        pages_df, create_documents_df(spark, rules, RULES_SCHEMA)
    )
    assert to_multiset(result_df) == to_multiset(
        [(None, url, *fields) for url, fields in expected.items()] * 2
    )


def test_nested_rules_and_skewed_host_match_brute_force(spark, many_slices):
    rng = random.Random(0)

    def random_host():
        return ".".join(rng.choices(["a", "b", "ab", "a-b"], k=rng.randint(1, 4)))

    def random_path():
        return "".join(rng.choices(["/", "/x", "/xy"], k=rng.randint(0, 3)))

    rules = [
        (random_host(), random_path() or None, rng.choice(["allow", "block"]))
        for _ in range(150)
    ]
    urls = [
        ("a.b.ab", "/x/") if n % 3 == 0 else (random_host(), random_path())
        for n in range(1500)
    ]

    def match_brute_force(host, path):
        matches = [
            (len(h + p), len(h), h + p, verdict)
            for h, p, verdict in ((h, p or "", verdict) for h, p, verdict in rules)
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return max(matches)[2:] if matches else (None, "review")

    pages_df = create_documents_df(
        spark, [(n, f"https://{h}{p}") for n, (h, p) in enumerate(urls)], PAGES_SCHEMA
    )
    result_df = apply_url_rules(
        pages_df, create_documents_df(spark, rules, RULES_SCHEMA), "review"
    ).drop("url")
    assert to_multiset(result_df) == to_multiset(
        (n, *url, *match_brute_force(*url)) for n, url in enumerate(urls)
    )


def test_empty_rules_or_pages(spark):
    pages_df = create_documents_df(spark, [(1, "x://a/")], PAGES_SCHEMA)
    rules_df = create_documents_df(spark, [("a", "/", "block")], RULES_SCHEMA)
    assert apply_url_rules(pages_df, rules_df.limit(0)).first().verdict == "allow"
    assert apply_url_rules(pages_df.limit(0), rules_df).collect() == []
