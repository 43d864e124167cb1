from __future__ import annotations

import re
from collections import Counter
from random import Random

from cartrank.functions.frames import create_small_df
from cartrank.llm.url_rules import RULE_SCHEMA, apply_url_rules
from tests.llm.builders import ascii_lower, get_executed_plan, with_clashing_columns

PAGE_SCHEMA = "page_id long, url string"


def classify_urls_reference(pages, rules):
    for page_id, url in pages:
        url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
        host, path = (
            (ascii_lower(url_match[1]), url_match[2]) if url_match else ("", "")
        )
        matching_rules = [
            (len(domain + path_prefix), len(domain), domain + path_prefix, verdict)
            for domain, path_prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        yield page_id, host, path, *max(matching_rules, default=(0, 0, None, "allow"))[
            2:
        ]


def run_judge_urls(spark, pages, rules, **options):
    input_dfs = with_clashing_columns(
        create_small_df(spark, pages, PAGE_SCHEMA)
    ), create_small_df(spark, rules, RULE_SCHEMA)
    return apply_url_rules(*input_dfs, **options)


def test_deeply_nested_rules_and_skewed_urls_match_brute_force(spark):
    rng = Random(1)

    def generate_host() -> str:
        return ".".join(
            [
                *rng.choices(["a", "b", "ab", "é"], k=rng.randint(0, 3)),
                rng.choice(["test", "t"]),
            ]
        )

    def generate_path(max_length: int) -> str:
        return "/" + "".join(rng.choices("xy/ü", k=rng.randint(0, max_length)))

    rules = [
        (
            generate_host(),
            rng.choice(["", generate_path(3), generate_path(4)]),
            rng.choice(["allow", "block"]),
        )
        for _ in range(400)
    ]
    pages = [
        (page_id, f"https://{generate_host()}{generate_path(6)}?q=/x")
        for page_id in range(1500)
    ]
    pages += [(page_id, "http://a.b.test/xy") for page_id in range(1500, 2300)]
    assert Counter(
        map(tuple, run_judge_urls(spark, pages, rules).collect())
    ) == Counter(classify_urls_reference(pages, rules))


def test_handles_edge_case_urls_and_duplicate_rows(spark):
    rules = [
        ("org", "/", "allow"),
        ("example.org", "/es/", "block"),
        ("example.org", "/es/", "allow"),
    ]
    urls = [
        *(
            None,
            "",
            "example.org/es/",
            "://",
            "http://example.org",
            "http://example.org?x=/es/",
        ),
        *(
            "x://EXAMPLE.Org/es/#y",
            "http://notexample.org/es/",
            "http://example.org:80/es/",
        ),
        *("http://example.org./es/", "http://example.org/ES/"),
        *(
            "a?b=c://example.org/es/://x",
            "http://É.org/\n",
            "http://w.example.org/es/" + "x" * 100_000,
        ),
    ]
    pages = [*enumerate(urls), (6, urls[6]), (None, urls[6]), (None, None)]
    result_df = run_judge_urls(
        spark, pages, [*rules, (None, "/", "block"), ("org", "/es", None)]
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(
        classify_urls_reference(pages, rules)
    )
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", get_executed_plan(result_df)
    )


def test_handles_empty_rules_and_empty_pages(spark):
    assert [
        tuple(row)
        for row in run_judge_urls(
            spark, [(1, "x://a/b")], [], default="block"
        ).collect()
    ] == [(1, "a", "/b", None, "block")]
    assert run_judge_urls(spark, [], [("org", None, "allow")]).isEmpty()
