import random
import zlib

import pytest

from featurequery.llm import jobs, toxicity
from tests.llm.texts import documents, generate_words, with_conflicting_columns

# These insults and their misspellings below are synthetic test data.
INSULTS = ["grumbleworm", "snotwaffle", "dunderpuff"]
LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def generate_sentence(seed, *extra_words):
    return random.Random(seed).choices(generate_words("vocabulary", 200), k=30) + list(
        extra_words
    )


@pytest.fixture(scope="module")
def examples(spark):
    docs_df = documents(
        spark,
        [generate_sentence(n, *[INSULTS[n % 3]] * (n % 4 == 0)) for n in range(400)]
        + [None],
    )
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (0, 0),
        (400, 0),
        (1, None),
        (None, 1),
        (999, 1),
        (2, 7),
    ]
    return with_conflicting_columns(docs_df, "toxic"), spark.createDataFrame(
        labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(examples):
    return toxicity.fit(*examples)


def test_generalizes_to_unseen_misspellings(spark, model):
    misspelled = [
        generate_sentence(n, word, word)
        for n, word in enumerate(["grumblewurm", "SNOTWAFFEL!", "dundrpuff"], 1000)
    ]
    scored_df = toxicity.score(
        documents(
            spark,
            misspelled + [generate_sentence(n, "novel") for n in range(1000, 1020)],
        ),
        model,
    )
    assert [row.predicted for row in scored_df.collect()] == [1] * 3 + [0] * 20


def test_detects_short_toxic_passage_anywhere_in_long_document(spark, model):
    clean_words = [
        word for seed in range(2000, 3000) for word in generate_sentence(seed)
    ]
    texts = [
        clean_words[:offset] + INSULTS * 6 + clean_words[offset:]
        for offset in (0, 245, 12_345, len(clean_words))
    ]
    actual = toxicity.score(documents(spark, [*texts, clean_words]), model).collect()
    assert [row.predicted for row in actual] == [1, 1, 1, 1, 0]


def test_learns_toxic_passages_from_document_level_labels(spark):
    def generate_document(doc_id):
        clean_words = [
            word for i in range(50) for word in generate_sentence(f"{doc_id} {i}")
        ]
        return (
            clean_words[: 7 * doc_id]
            + INSULTS * (doc_id % 2)
            + clean_words[7 * doc_id :]
        )

    docs_df = documents(spark, map(generate_document, range(200)))
    model = toxicity.fit(
        docs_df, spark.createDataFrame([(n, n % 2) for n in range(160)], LABELS_SCHEMA)
    )
    assert [
        row.predicted
        for row in toxicity.score(docs_df.filter("doc_id >= 160"), model).collect()
    ] == [0, 1] * 20


def test_handles_edge_case_rows(spark, model):
    toxic_suffix_doc = generate_sentence(0) * 5000 + INSULTS * 5000
    texts = [
        None,
        "",
        "?!",
        toxic_suffix_doc,
        (3, toxic_suffix_doc),
        (None, generate_sentence(1)),
        "z" * 100_000,
    ]
    actual = toxicity.score(
        with_conflicting_columns(documents(spark, texts), "score", "toxic"), model
    ).collect()
    assert [row.predicted for row in actual] == [0, 0, 0, 1, 1, 0, 0]
    assert actual[0].score == actual[1].score == actual[2].score and all(
        0 <= row.score <= 1 for row in actual
    )


def test_training_sample_respects_row_and_byte_limits(examples):
    row_limited_df = toxicity._sample_training_docs(
        *examples, toxicity.TrainingConfig(sample_rows=7)
    )
    assert dict(row_limited_df.groupBy("toxic").count().collect()) == {0: 7, 1: 7}
    assert (
        toxicity._sample_training_docs(
            *examples, toxicity.TrainingConfig(sample_bytes=500)
        )
        .filter("text != ''")
        .count()
        == 6
    )


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 0), ([(0, 0)], 0), ([(0, 1)], 1)]
)
def test_handles_empty_input_missing_labels_and_single_class(spark, labels, predicted):
    docs_df = documents(spark, ["some words"])
    model = toxicity.fit(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert toxicity.score(docs_df, model).first().predicted == predicted
    assert toxicity.score(documents(spark, []), model).collect() == []


def test_held_out_accuracy(run, duck):
    true_labels = dict(
        duck.sql(
            "SELECT doc_id, toxic FROM documents LEFT JOIN labels USING (doc_id)"
        ).fetchall()
    )
    actual = run(jobs.score_toxicity)
    assert sorted(row.doc_id for row in actual) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in actual
    )
    for label, min_recall in ((0, 0.95), (1, 0.7)):
        is_correct = [
            row.predicted == label
            for row in actual
            if row.held_out and true_labels[row.doc_id] == label
        ]
        assert sum(is_correct) >= min_recall * len(is_correct) > 0
