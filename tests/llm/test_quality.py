import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from featurequery.llm import jobs, quality
from featurequery.llm.quality import Rule
from tests.helpers import assert_same_rows, physical_plan
from tests.llm.texts import documents, generate_words, split, with_conflicting_columns


def measures(text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_quality_metrics_on_edge_case_texts(spark):
    rng = random.Random(0)
    texts = [None, "", " \n \n", "a a a", "a a a a", "😀\xa0é <b>\r\n<b>\n<b>"]
    texts += [" ".join(generate_words(0, 100_000) + ["x"] * 5000)]
    texts += [
        "".join(rng.choices(["a", "b", "#", " ", " ", "\n", "\t", "\x0b"], k=60))
        for _ in range(200)
    ]
    metrics_df = quality.add_quality_metrics(
        with_conflicting_columns(documents(spark, texts), "n_words", "x", "words")
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert [tuple(row) for row in metrics_df.select(*metric_columns).collect()] == list(
        map(measures, texts)
    )
    assert metrics_df.filter(
        quality.repeated_words(F.coalesce("text", F.lit(""))) != F.col("n_repeat_words")
    ).isEmpty()


@pytest.mark.parametrize("judge", [quality.judge, quality.measure_and_judge])
def test_each_rule_rejects_violating_text(spark, judge):
    words = generate_words(0, 60)
    violations_by_rule = {
        "too_few_words": words[:49],
        "repeated_windows": words * 2,
        "odd_word_length": [word * 3 for word in words],
        "many_symbols": [f"{word}#" for word in words],
        "words_without_letters": words + [str(number) for number in range(1000, 1020)],
        "shouting": [word.upper() for word in words],
        "duplicate_lines": " ".join(words) + "\nagain" * 4,
        "bullet_lines": "\n".join(
            f"• {' '.join(words[i : i + 10])}" for i in range(0, 60, 10)
        ),
        "ellipsis_lines": " ".join(words) + "… ",
        "placeholder_text": ["Lorem", "ipsum", *words],
    }
    texts = [
        *violations_by_rule.values(),
        None,
        "",
        words,
        (12, words),
        (None, generate_words(1, 50_000)),
    ]
    actual = judge(
        with_conflicting_columns(documents(spark, texts), "kept", "trials", "n_words")
    ).collect()
    assert [row.failed_rule for row in actual] == [
        *violations_by_rule,
        "too_few_words",
        "too_few_words",
        None,
        None,
        None,
    ]
    assert [row.kept for row in actual] == [False] * 12 + [True] * 3


def test_rules_are_ordered_by_marginal_rejections_per_cost(spark):
    docs_df = documents(
        spark, [[str(i % 10), *generate_words(i, 2000)] for i in range(100)]
    )
    rules = [
        Rule("idle", lambda text, n_words: quality.repeated_words(text) < 0),
        Rule(
            "costly",
            lambda text, n_words: (quality.repeated_words(F.upper(text)) >= 0)
            & text.rlike("^[0-6]"),
        ),
        Rule("cheap", lambda text, n_words: F.ascii(text) <= ord("4")),
    ]
    actual = quality.order_rules(docs_df, rules)
    assert [(rule.name, rejection_rate) for rule, _, rejection_rate in actual] == [
        ("cheap", 0.5),
        ("costly", 0.4),
        ("idle", 0),
    ]


def test_rules_short_circuit_after_first_rejection(spark):
    def raise_on_short_text(text, n_words):
        return F.when(n_words < 3, F.raise_error(text).cast("boolean"))

    rules = [
        Rule("short", lambda text, n_words: n_words < 3),
        Rule("fragile", raise_on_short_text),
    ]
    actual = quality.judge(
        documents(spark, ["a", "a b c"]), rules, sample_rows=0
    ).collect()
    assert [row.failed_rule for row in actual] == ["short", None]


def test_empty_input(spark):
    assert (
        quality.add_quality_metrics(quality.judge(documents(spark, []))).collect() == []
    )
    assert quality.measure_and_judge(documents(spark, [])).collect() == []


def test_full_corpus_matches_reference_without_python_udfs_or_shuffle(
    spark, data, duck
):
    result_df = jobs.judge_quality(spark, data.folder)
    actual = result_df.collect()
    assert_same_rows(
        [row[:-1] for row in actual], duck.sql(jobs.BASE_MEASURES_SQL).fetchall()
    )
    labels = dict(
        duck.sql(
            "SELECT doc_id, quality = 1 FROM labels WHERE quality IS NOT NULL"
        ).fetchall()
    )
    is_correct = [
        row.kept == labels[row.doc_id]
        for row in actual
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct) > 0 and not any(
        row.kept and row.base_failed for row in actual
    )
    assert not any(
        node in physical_plan(result_df) for node in ("Python", "Arrow", "Exchange")
    )
