import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from featurequery.llm import alignment, jobs
from featurequery.llm.decontamination import find_leaks
from featurequery.llm.words import split
from tests.llm.texts import (
    documents,
    replace_words,
    generate_words,
    with_conflicting_columns,
)

SEQUENCES = st.lists(st.integers(0, 3), max_size=14)


def best_score(item, passage):
    best, prev_row = 0, [0] * (len(passage) + 1)
    for word in item:
        row = [0]
        for j, passage_word in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[j] + (2 if word == passage_word else -1),
                    prev_row[j + 1] - 1,
                    row[-1] - 1,
                )
            )
        best, prev_row = max(best, *row), row
    return best


def items(spark, texts):
    return documents(spark, texts).withColumnRenamed("doc_id", "item_id")


@given(SEQUENCES, SEQUENCES)
@settings(deadline=None, max_examples=300)
def test_alignment_returns_smith_waterman_score_and_optimal_span(item, passage):
    score, start, end = alignment.align(np.array(item), np.array(passage))
    assert score == best_score(item, passage) == best_score(item, passage[start:end])


@given(st.lists(st.tuples(SEQUENCES, SEQUENCES), max_size=8), st.sampled_from([1, 500]))
@settings(deadline=None, max_examples=100)
def test_batched_scores_match_smith_waterman(pairs, repeats):
    columns = (
        pa.array(
            [" ".join(map(str, pair[side])) for pair in pairs] * repeats, pa.string()
        )
        for side in (0, 1)
    )
    assert (
        alignment.best_scores(*map(split, columns)).tolist()
        == [best_score(*pair) for pair in pairs] * repeats
    )


def test_detects_exact_edited_and_partial_copies(spark, either_plan):
    item = generate_words("item", 20)
    long_item = generate_words("long item", 90)
    prefix = generate_words(1, 30)
    suffix = generate_words(2, 30)
    contaminated = [
        prefix + item + suffix,
        prefix + [f"{word.upper()}," for word in item],
        replace_words(item, 4) + suffix,
        item[:6] + generate_words(3, 3) + item[6:12] + item[14:],
        prefix + long_item[40:55] + suffix,
        generate_words(4, 60_000) + long_item + replace_words(item, 10) + prefix + item,
    ]
    clean = [
        prefix + item[:5] + suffix,
        item[::-1],
        item[:4] + prefix + item[8:12] + suffix + item[16:],
        None,
        "",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*contaminated, *clean, (0, contaminated[0]), (None, item)]),
        "leaks",
        "version",
        "item",
    )
    benchmark_df = items(spark, [item, long_item, None, "", prefix[:5], (0, item)])
    actual = find_leaks(
        docs_df, with_conflicting_columns(benchmark_df, "n_words", "doc_id")
    ).collect()
    assert (
        sorted(row.doc_id for row in actual if not row.contaminated) == [6, 7, 8, 9, 10]
        and len(actual) == 13
    )
    leaks = {row.doc_id: [tuple(leak) for leak in row.leaks] for row in actual}
    assert (
        leaks[0] == leaks[1] == [(0, 1.0, 30, 50)]
        and leaks[2] == [(0, 0.65, 0, 19)]
        and leaks[6] == []
    )
    assert leaks[5] == [(0, 1.0, 60_140, 60_160), (1, 1.0, 60_000, 60_090)]


def test_flags_frequent_items_and_long_excerpts_but_not_short_common_phrases(spark):
    phrase = generate_words("phrase", 14)
    frequent_item = generate_words("popular", 20)
    other_item = generate_words("other", 40) + phrase
    texts = [
        generate_words(n, 10) + (frequent_item if n % 3 else phrase) for n in range(90)
    ] + [other_item]
    short_phrase_texts = [generate_words(n, 10) + phrase[:12] for n in range(30)]
    actual = find_leaks(
        documents(spark, texts + short_phrase_texts),
        items(spark, [frequent_item, other_item]),
    ).collect()
    expected = [[0] if n % 3 else [1] for n in range(91)] + [[]] * 30
    assert {row.doc_id: [leak.item_id for leak in row.leaks] for row in actual} == dict(
        enumerate(expected)
    )


def test_detects_edited_and_partial_leaks_in_large_duplicate_clusters(spark):
    # The benchmark items and their corrupted copies are synthetic.
    def corrupt_all_but_one_ngram(item):
        return item[:1] + replace_words(item[1:], 3)

    cases = [
        (20, lambda item: replace_words(item, 4), (26 / 40, 30, 49)),
        (90, lambda item: item[40:53], (26 / 180, 30, 43)),
        (21, corrupt_all_but_one_ngram, (24 / 42, 30, 51)),
    ]
    benchmark, texts, expected = [], [], []
    for is_near_duplicate in (False, True):
        for size, make_leak, expected_match in cases:
            item_id = len(benchmark)
            benchmark.append(generate_words(f"item {item_id}", size))
            text = generate_words(f"page {item_id}", 30) + make_leak(benchmark[-1])
            texts += [
                text + generate_words(n if is_near_duplicate else 0, 2)
                for n in range(1000)
            ]
            expected += [[(item_id, *expected_match)]] * 1000
    actual = find_leaks(documents(spark, texts), items(spark, benchmark)).collect()
    assert sum(row.contaminated for row in actual) == 6000
    assert {row.doc_id: [tuple(leak) for leak in row.leaks] for row in actual} == dict(
        enumerate(expected)
    )


def test_empty_documents_or_benchmark(spark):
    assert (
        find_leaks(
            documents(spark, []), items(spark, [generate_words(0, 20)])
        ).collect()
        == []
    )
    assert (
        not find_leaks(documents(spark, [generate_words(0, 20)]), items(spark, []))
        .first()
        .contaminated
    )


def test_full_corpus_matches_reference(run, duck):
    def load_normalized_words(table):
        rows = duck.sql(f"SELECT #1, coalesce(text, '') FROM {table}").fetchall()
        return {key: re.findall(r"[^\W_]+", text.lower()) for key, text in rows}

    def extract_ngrams(words):
        return set(zip(words, words[1:], words[2:], words[3:]))

    benchmark = [
        (item_id, item, extract_ngrams(item))
        for item_id, item in load_normalized_words("benchmark").items()
    ]
    expected = {}
    for doc_id, words in load_normalized_words("documents").items():
        doc_ngrams = extract_ngrams(words)
        candidates = [
            (item_id, item)
            for item_id, item, item_ngrams in benchmark
            if item_ngrams & doc_ngrams
        ]
        expected[doc_id] = {
            item_id
            for item_id, item in candidates
            if best_score(item, words) >= min(len(item), 26)
        }
    actual = run(jobs.find_benchmark_leaks)
    assert {row.doc_id: set(row.item_ids) for row in actual} == expected and any(
        expected.values()
    )
    assert all(
        row.contaminated == bool(row.item_ids) == (row.similarity > 0) for row in actual
    )
