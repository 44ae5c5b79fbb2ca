import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from featurequery.llm import jobs, language
from tests.llm.texts import documents, with_conflicting_columns

VOCABULARY = language.Vocabulary(
    [" a", "ab", "ba", "aba", " the", "the", "und", " und", "sch", "é", "éa"]
)
LABELLED = [
    ("the cat and the other cat", "en"),
    ("und schon schlief der hund", "de"),
    (None, "fr"),
    ("ohne", None),
]


@pytest.fixture(scope="module")
def model(spark):
    return language.fit(
        spark.createDataFrame(LABELLED, "text STRING, lang STRING"), VOCABULARY
    )


def segmentations(word_bytes):
    if not word_bytes:
        yield []
    for piece_id, piece in enumerate(VOCABULARY.pieces):
        if word_bytes.startswith(piece):
            yield from (
                [piece_id, *rest] for rest in segmentations(word_bytes[len(piece) :])
            )


def test_forward_algorithm_sums_over_all_segmentations():
    log_probs = np.log(np.random.default_rng(0).random((len(VOCABULARY), 2)))
    words = ["ababa", "a", "éaba", "xyz", "thethe"]
    actual = language.LanguageModel(["x", "y"], VOCABULARY, log_probs).score_words(
        pa.array(words)
    )
    likelihoods = [
        sum(
            np.exp(log_probs[pieces].sum(axis=0))
            for pieces in segmentations(f" {word}".encode())
        )
        for word in words
    ]
    assert actual == pytest.approx(np.log(likelihoods))


def test_expected_counts_match_weighted_average_over_segmentations():
    log_probs = np.log(np.random.default_rng(1).random(len(VOCABULARY)))
    lattice = language.Lattice(pa.array(["ababa"]), VOCABULARY)
    actual = np.bincount(
        lattice.piece, lattice.edge_shares(log_probs[lattice.piece]), len(VOCABULARY)
    )
    paths = [
        (math.exp(log_probs[pieces].sum()), pieces)
        for pieces in segmentations(b" ababa")
    ]
    weighted_counts = sum(
        weight * np.bincount(pieces, minlength=len(VOCABULARY))
        for weight, pieces in paths
    )
    assert actual == pytest.approx(weighted_counts / sum(weight for weight, _ in paths))


def test_edge_case_texts(spark, model):
    texts = [
        None,
        "",
        "12 ?! ́",
        "THE CAT!!",
        (3, "THE CAT!!"),
        (None, "hund"),
        "sch" * 3000,
        "the cat " * 200_000,
    ]
    actual = language.identify_language(
        with_conflicting_columns(documents(spark, texts), "SCORE", "n"), model
    ).collect()
    assert [(row.lang_pred, row.accepted) for row in actual] == [("und", False)] * 3 + [
        (lang, True) for lang in ("en", "en", "de", "de", "en")
    ]
    assert [row.score for row in actual[:3]] == [0, 0, 0] and all(
        0.5 < row.score <= 1 for row in actual[3:]
    )
    assert {row.n for row in actual} == {"mine"}


def test_end_of_long_text_affects_prediction(spark, model):
    [row] = language.identify_language(
        documents(spark, ["the cat " * 2000 + "der hund " * 20_000]), model
    ).collect()
    assert row.lang_pred == "de"


def test_unknown_script_with_tied_scores_is_rejected(spark, model):
    tied_model = language.LanguageModel(
        ["a", "b", "c"], VOCABULARY, model.log_probabilities[:, [0, 0, 0]]
    )
    [row] = language.identify_language(
        documents(spark, ["привет"]), tied_model
    ).collect()
    assert (row.lang_pred, row.score, row.accepted) == ("a", 0.333333, False)


def test_empty_input_or_training_set(spark, model):
    assert language.identify_language(documents(spark, []), model).collect() == []
    empty_model = language.fit(
        spark.createDataFrame([], "text STRING, lang STRING"), VOCABULARY
    )
    actual = language.identify_language(
        documents(spark, ["word", "1"]), empty_model
    ).collect()
    assert [(row.lang_pred, row.score, row.accepted) for row in actual] == [
        ("und", 0, True),
        ("und", 0, False),
    ]


def test_fit_raises_on_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 1 "):
        language.fit(
            spark.createDataFrame(LABELLED, "text STRING, lang STRING"),
            VOCABULARY,
            most_languages=1,
        )


def test_held_out_accuracy(run, duck):
    labels = dict(
        duck.sql(
            "SELECT doc_id, IF(text IS NULL, 'und', lang) FROM documents"
        ).fetchall()
    )
    actual = run(jobs.identify_languages)
    assert sorted(row.doc_id for row in actual) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in actual
    )
    is_correct = [
        row.lang_pred == labels[row.doc_id]
        for row in actual
        if row.held_out and labels[row.doc_id]
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0
