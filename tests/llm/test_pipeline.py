import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from featurequery.plans.staging import stage_columns
from tests.llm.texts import (
    documents,
    replace_words,
    generate_words,
    split,
    with_conflicting_columns,
)

ARTICLE = generate_words("article", 300)
PASSAGE = generate_words("passage", 60)
ITEM = generate_words("item", 25)
TEXTS = [
    ARTICLE,
    ARTICLE,
    replace_words(ARTICLE, 100),
    generate_words(3, 100) + PASSAGE,
    generate_words(4, 100) + PASSAGE,
    PASSAGE,
    generate_words(6, 100) + replace_words(ITEM, 8),
    None,
    "",
    "123 456",
    generate_words(10, 5000),
    (10, generate_words(10, 5000)),
    (None, generate_words(12, 20)),
]


@pytest.fixture
def folder(spark, tmp_path):
    documents(spark, [ITEM]).toDF("item_id", "text").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def create_corpus_df(spark, texts):
    metadata_columns = {
        "lang": F.expr("IF(doc_id = 3, NULL, 'xx')"),
        "source": F.lit(None).cast("string"),
    }
    return documents(spark, texts).withColumns(
        metadata_columns | {"n_chars": F.length("text").cast("long")}
    )


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, folder):
    docs_df = input_df = with_conflicting_columns(
        create_corpus_df(spark, TEXTS),
        "score",
        "accepted",
        "kept",
        "n_words",
        "leaks",
        "document",
    )
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        previous_df, docs_df = docs_df, stage_columns(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_df.dtypes
        dropped_ids.append(
            sorted(
                row.doc_id
                for row in previous_df.select("doc_id")
                .exceptAll(docs_df.select("doc_id"))
                .collect()
            )
        )
    assert dropped_ids == [[7, 8, 9], [1, 2, 10], [5], [6]]
    remaining = {row.doc_id: row for row in docs_df.collect()}
    assert split(remaining[3].text) == TEXTS[3] and split(
        remaining[4].text
    ) == generate_words(4, 100)
    assert all(
        row.n_chars == len(row.text) and row.score == row.document == "mine"
        for row in remaining.values()
    )

    packed_rows = corpus_pipeline.pack_sequences(spark, docs_df, folder).collect()
    assert {row.doc_id for row in packed_rows} == {0, 3, 4, 10, None}
    assert all(len(row.ids) == 4 * row.length for row in packed_rows)


@pytest.mark.parametrize(("texts", "kept"), [([], set()), (TEXTS[:7], {0, 3, 4})])
def test_pipeline_end_to_end(spark, folder, texts, kept):
    create_corpus_df(spark, texts).write.parquet(f"{folder}/documents.parquet")
    assert {row.doc_id for row in corpus_pipeline.run(spark, folder).collect()} == kept


def test_pipeline_resumes_from_failed_stage(spark, folder, monkeypatch, capsys):
    def failing_stage(spark, docs_df, sf_dir):
        return docs_df.filter(F.raise_error("stopped").isNull())

    create_corpus_df(spark, [ARTICLE, None, PASSAGE]).write.parquet(
        f"{folder}/documents.parquet"
    )
    first_stage, *_, last_stage = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [first_stage, ("packing", failing_stage)]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run_pipeline(spark, folder, f"{folder}/out")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("language_id", failing_stage), last_stage]
    )
    corpus_pipeline.main([folder, f"{folder}/out"])
    report = dict(
        line.split(" rows in ") for line in capsys.readouterr().out.splitlines()
    )
    assert list(report) == ["language_id: 2", "packing: 2", "sequences: 1"]
    assert spark.read.parquet(report["sequences: 1"]).first().doc_ids == [0, 2]
