import random
import re
from itertools import combinations

import pytest

from featurequery.llm import jobs, urls
from tests.helpers import assert_same_rows
from tests.llm.texts import generate_words, with_conflicting_columns

# All URLs are synthetic test data.
LABELLED_SCHEMA = "url STRING, blocked BOOLEAN"


def pages(spark, page_urls):
    return spark.createDataFrame(
        list(enumerate(page_urls)), "page_id BIGINT, url STRING"
    )


def listed(url, verdicts):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    host_rules = [
        rule for rule in verdicts if f".{host}".endswith("." + rule[: rule.index("/")])
    ]
    matching_rules = [
        rule for rule in host_rules if path.startswith(rule[rule.index("/") :])
    ]
    rule = max(
        matching_rules,
        key=lambda rule: (len(rule), verdicts[rule] == "block"),
        default=None,
    )
    return host, path, rule, verdicts.get(rule)


def test_host_list_applies_longest_matching_rule(spark, either_plan):
    verdicts = (
        jobs.HOST_RULES
        | {"a.org/": "block", "org/x/": "allow"}
        | {f"host{n}.com/": "block" for n in range(9)}
    )
    page_urls = [
        *(
            None,
            "",
            "example.net/en/",
            "://",
            "http://net/",
            "http://example.net",
            "http://planet/",
        ),
        *(
            "HTTP://WWW.Example.NET/en/x?a=/b#c",
            "http://example.net/EN/",
            "http://myexample.net/en/",
        ),
        "http://É.net/\n",
        *(
            "http://example.net:80/",
            "http://example.com?u=http://a.net/",
            "http://a.org/x/",
            "http://a.org/x/",
        ),
        "http://" + "a." * 20_000 + "org/fr/" + "x" * 100_000,
    ]
    result_df = urls.apply_host_list(
        with_conflicting_columns(pages(spark, page_urls), "host", "ending"),
        urls.build_host_list(spark, verdicts),
    )
    expected = [(n, *listed(url, verdicts), "mine") for n, url in enumerate(page_urls)]
    assert_same_rows(
        result_df.select(
            "page_id", "host", "path", "rule", "verdict", "ending"
        ).collect(),
        expected,
    )


def examples_and_rules(token_counts):
    """Generate URLs with the given token counts and brute-force minimal rules (support >= 10, confidence >= 0.9)."""
    rng, examples = random.Random(0), []
    for i, size in enumerate(token_counts):
        tokens = set(rng.sample("abcdefg", size))
        blocked = (
            {"a", "b"} <= tokens
            or ("c" in tokens and rng.random() < 0.97)
            or rng.random() < 0.05
        )
        examples.append((tokens, f"http://{i}/{'/'.join(tokens)}", blocked))
    minimal_rules = {}
    for rule in (
        rule for size in range(1, 8) for rule in combinations("abcdefg", size)
    ):
        labels = [blocked for tokens, _, blocked in examples if tokens >= set(rule)]
        if sum(labels) >= max(10, 0.9 * len(labels)) and not any(
            set(shorter) < set(rule) for shorter in minimal_rules
        ):
            minimal_rules[rule] = (sum(labels), sum(labels) / len(labels))
    return examples, minimal_rules


def test_mines_minimal_rules_meeting_support_and_confidence(spark, either_plan):
    examples, expected = examples_and_rules([3] * 300)
    edge_cases = [(None, True), ("http://d/d", None)] + [
        ("http://d/repeated", True)
    ] * 50
    labelled_df = spark.createDataFrame(
        [example[1:] for example in examples] + edge_cases, LABELLED_SCHEMA
    )
    rules_df = urls.mine_rules(
        labelled_df, urls.RuleMiningConfig(least_support=10, confidence=0.9)
    )
    assert_same_rows(
        rules_df.collect(),
        [([f"path:{token}" for token in rule], *expected[rule]) for rule in expected],
    )

    unseen_df = pages(
        spark,
        [
            "http://new/B/x/A",
            "http://new/c/a/b",
            "http://new/c",
            "http://a.b/a?b",
            None,
        ],
    )
    actual = (
        urls.apply_rules(
            with_conflicting_columns(unseen_df, "confidence", "held"), rules_df
        )
        .orderBy("page_id")
        .collect()
    )
    best_rule = [
        f"path:{token}"
        for token in max([("a", "b"), ("c",)], key=lambda rule: expected[rule][::-1])
    ]
    assert [row.mined_rule for row in actual] == [
        ["path:a", "path:b"],
        best_rule,
        ["path:c"],
        None,
        None,
    ]


@pytest.mark.parametrize("basket_tokens", [0, 3])
def test_basket_size_does_not_affect_mined_rules(spark, basket_tokens):
    examples, expected = examples_and_rules([1, 2, 3, 4, 6] * 60)
    labelled_df = spark.createDataFrame(
        [example[1:] for example in examples], LABELLED_SCHEMA
    )
    rules_df = urls.mine_rules(
        labelled_df,
        urls.RuleMiningConfig(
            least_support=10, confidence=0.9, basket_tokens=basket_tokens
        ),
    )
    assert_same_rows(
        rules_df.collect(),
        [([f"path:{token}" for token in rule], *expected[rule]) for rule in expected],
    )


def test_counts_support_from_long_urls_with_or_without_short_urls(spark):
    filler = "/".join(generate_words(0, 12))
    blocked = [f"a/b/c/{filler}"] * 4 + ["x/y", f"x/y/{filler}"] * 2
    allowed = [f"{prefix}/{filler}" for prefix in ("a/b", "a/c", "b/c", "x", "y")]
    rows = [
        (f"http://{n}/{path}", path in blocked)
        for n, path in enumerate(blocked + allowed)
    ]
    rules_df = urls.mine_rules(
        spark.createDataFrame(rows, LABELLED_SCHEMA),
        urls.RuleMiningConfig(least_support=4),
    )
    assert_same_rows(
        rules_df.collect(),
        [(["path:a", "path:b", "path:c"], 4, 1.0), (["path:x", "path:y"], 4, 1.0)],
    )


@pytest.mark.parametrize(("needed", "fillers"), [("abcde", 0), ("abcd", 40)])
def test_rule_length_is_not_capped_for_short_or_long_urls(spark, needed, fillers):
    baskets = [needed] * 3 + list(combinations(needed, len(needed) - 1))
    rows = [
        (
            f"http://{n}/{'/'.join([*basket, *generate_words(0, fillers)])}",
            basket == needed,
        )
        for n, basket in enumerate(baskets)
    ]
    rules_df = urls.mine_rules(spark.createDataFrame(rows, LABELLED_SCHEMA))
    assert_same_rows(
        rules_df.collect(), [([f"path:{token}" for token in needed], 3, 1.0)]
    )


def test_cooccurring_tokens_do_not_cause_combinatorial_explosion(spark):
    labelled_df = spark.createDataFrame(
        [(f"http://x/{'/'.join(generate_words(0, 60))}/{n}", True) for n in range(20)],
        LABELLED_SCHEMA,
    )
    expected = [["host:x"], *([f"path:{word}"] for word in generate_words(0, 60))]
    assert sorted(
        rule.tokens for rule in urls.mine_rules(labelled_df).collect()
    ) == sorted(expected)


def test_handles_empty_input(spark):
    rules_df = urls.mine_rules(spark.createDataFrame([], LABELLED_SCHEMA))
    assert (
        urls.apply_rules(pages(spark, ["http://a/b"]), rules_df).first().mined_rule
        is None
    )
    assert (
        urls.apply_rules(
            urls.apply_host_list(pages(spark, []), urls.build_host_list(spark, {})),
            rules_df,
        ).collect()
        == []
    )


def test_url_filter_job_assigns_expected_verdict_to_every_page(run, duck):
    urls_by_page_id = dict(duck.sql("SELECT page_id, url FROM pages").fetchall())
    actual = run(jobs.filter_urls)
    assert sorted(row.page_id for row in actual) == sorted(urls_by_page_id)
    for row in actual:
        *expected_match, verdict = listed(urls_by_page_id[row.page_id], jobs.HOST_RULES)
        assert [row.host, row.path, row.rule] == expected_match
        assert row.verdict == (verdict or ("block" if row.mined_rule else "allow"))
        assert (
            verdict
            or row.verdict == "allow"
            or any(word in row.host for word in jobs.BLOCKED_HOST_KEYWORDS)
        )
