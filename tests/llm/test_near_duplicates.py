import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from featurequery.llm import jobs, near_duplicates, shingles
from tests.llm.texts import (
    documents,
    replace_words,
    generate_words,
    split,
    with_conflicting_columns,
)


def compute_shingle_weights(texts):
    def count_shingles(text):
        words = split((text or "").lower())
        return Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        )

    def idf(doc_freq):
        return 1 + math.log(max(len(texts) / max(doc_freq, 20, len(texts) / 100), 1))

    bags = {doc_id: count_shingles(text) for doc_id, text in texts.items()}
    doc_freqs = Counter(shingle for bag in bags.values() for shingle in bag)
    return {
        doc_id: {
            shingle: (1 + math.log(tf)) * idf(doc_freqs[shingle]) / idf(1)
            for shingle, tf in bag.items()
        }
        for doc_id, bag in bags.items()
    }


def similarity(a, b):
    intersection = sum(min(a[shingle], b[shingle]) for shingle in a.keys() & b.keys())
    return intersection / (sum(a.values()) + sum(b.values()) - intersection)


def brute_force_clusters(texts):
    bags, inverted_index, labels = (
        compute_shingle_weights(texts),
        defaultdict(list),
        {doc_id: doc_id for doc_id in texts},
    )
    for doc_id, bag in bags.items():
        for shingle in bag:
            inverted_index[shingle].append(doc_id)
    for a, b in {
        pair
        for doc_ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(doc_ids, 2)
    }:
        if labels[a] != labels[b] and similarity(bags[a], bags[b]) >= 0.8 - 1e-9:
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    return labels


def assert_matches_brute_force(docs_df, **options):
    actual = near_duplicates.find_duplicate_classes(docs_df, **options).collect()
    assert {row.doc_id: row.class_id for row in actual} == brute_force_clusters(
        dict(docs_df.collect())
    )
    return actual


@pytest.mark.parametrize("size", [30, 3000])
def test_minhash_collision_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(0)
    shingle_hashes, (a, b) = rng.integers(
        2**64, size=size, dtype=np.uint64
    ), rng.choice([0.3, 1, 1, 4], (2, size))
    bags = shingles.ShingleBags(
        np.repeat([0, 1], size), np.tile(shingle_hashes, 2), np.append(a, b)
    )
    sig_a, sig_b = shingles.WeightedMinHashSampler(1000).samples(bags)
    assert (sig_a == sig_b).mean() == pytest.approx(
        np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.05
    )


def test_shingle_weights_match_exact_tf_idf(spark):
    common = generate_words("common", 6)
    rare = generate_words("rare", 6)
    texts = [
        " ".join(
            generate_words(n, 8) * (1 + n % 2) + common * (n % 3 > 0) + rare * (n < 20)
        )
        for n in range(90)
    ]
    bags = shingles.fit_weighting(documents(spark, texts)).bags(pa.array(texts))
    for row, expected in compute_shingle_weights(dict(enumerate(texts))).items():
        assert sorted(bags.weight[bags.row == row]) == pytest.approx(
            sorted(expected.values())
        )
    assert bags.weight.min() < 1 < bags.weight.max()


def test_tiling_mixed_buckets_preserves_clusters(spark):
    rng, texts = random.Random(0), []
    for group_id in range(3):
        variants = [generate_words(group_id, 100)]
        for step in range(40):
            variants.append(
                replace_words(
                    rng.choice(variants),
                    rng.choice([30, 45, 60]),
                    seed=100 * group_id + step,
                )
            )
        texts += variants
    texts += [
        generate_words("passage", 80) + generate_words(f"own {n}", 25)
        for n in range(18)
    ]
    rng.shuffle(texts)
    actual = assert_matches_brute_force(documents(spark, texts), block_shingles=1000)
    assert 30 < sum(row.kept for row in actual) < 120


def test_edge_case_rows(spark, either_plan):
    text = generate_words(0, 200)
    long_text = generate_words(1, 40_000)
    texts = [
        None,
        None,
        "",
        " ",
        "Two words",
        "two  WORDS",
        "two",
        text,
        (7, text),
        text,
        replace_words(text, 150),
        long_text,
    ]
    texts += [replace_words(long_text, 100), long_text[:20_000], (None, text)]
    docs_df = with_conflicting_columns(documents(spark, texts), "kept", "row", "size")
    classes_df = near_duplicates.find_duplicate_classes(docs_df)
    assert [row.class_id for row in sorted(classes_df.collect())] == [
        0,
        1,
        2,
        3,
        4,
        4,
        6,
        7,
        7,
        7,
        11,
        11,
        13,
    ]
    deduplicated_df = near_duplicates.keep_one_per_class(docs_df, classes_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter((row.doc_id, row.kept) for row in deduplicated_df.collect()) == {
        (doc_id, "mine"): 1 for doc_id in (0, 1, 2, 3, 4, 6, 7, 11, 13, None)
    }


def test_empty_input(spark):
    docs_df = documents(spark, [])
    assert (
        near_duplicates.keep_one_per_class(
            docs_df, near_duplicates.find_duplicate_classes(docs_df)
        ).collect()
        == []
    )


def test_full_corpus_matches_brute_force(run, duck):
    actual = run(jobs.find_near_duplicates)
    expected = brute_force_clusters(
        dict(duck.sql("SELECT doc_id, text FROM documents").fetchall())
    )
    assert {row.doc_id: row.class_id for row in actual} == expected and not all(
        row.kept for row in actual
    )
