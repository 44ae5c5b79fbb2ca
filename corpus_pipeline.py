"""Clean raw documents and pack them into training sequences with ``run(spark, sf_dir)``.

Each stage consumes the full output of the previous one. All stages but the last return the ``documents`` columns
and pass through any extra input columns unchanged, even if an operator outputs a column with the same name.

The first stage drops texts that are null or contain no letters. The second deduplicates on ``doc_id``. Ties between
texts are broken by the lowest ``doc_id``; rows with a null ``doc_id`` are never treated as duplicates. Texts are
never truncated, and empty input produces empty output.

``python corpus_pipeline.py DATA_DIR OUT_DIR`` also saves each stage's output and resumes interrupted runs.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurequery.llm import decontamination, jobs, near_duplicates, packing, substrings
from featurequery.plans.staging import stage_columns
from featurequery.session import build_session
from featurequery.sources.versions import VersionedFolder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or are unlikely to be in any one of the labelled languages."""
    return (
        jobs.with_languages(_select_inputs_with_document(docs, "lang"))
        .filter("accepted")
        .select("document.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each cluster of exact and near duplicates. Texts with no words are not clustered."""
    return near_duplicates.keep_one_per_class(
        docs, near_duplicates.find_duplicate_classes(docs)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in an earlier document, update ``n_chars``, and drop documents that lose every word."""
    deduped_df = substrings.remove_repeated_passages(
        _select_inputs_with_document(docs)
    ).filter("n_removed = 0 OR n_removed < n_words")
    updated_doc = (
        F.col("document")
        .withField("text", F.col("text"))
        .withField("n_chars", F.length("text").cast("long"))
    )
    return deduped_df.select(updated_doc.alias("document")).select("document.*")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a ``benchmark`` item. Null texts are kept."""
    flagged_df = decontamination.find_leaks(
        _select_inputs_with_document(docs), jobs.read(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter("NOT contaminated").select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids``, their checksum and its position in a sequence."""
    packed_df = packing.pack(jobs.token_pieces(docs), jobs.SEQUENCE_TOKENS).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results in the shared staging directory."""
    docs = jobs.read(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = stage_columns(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def run_pipeline(spark: SparkSession, sf_dir: str, out_dir: str) -> dict[str, str]:
    """Write each stage's output and the assembled ``sequences`` under ``out_dir``, and return their paths.

    An output is committed only once it is fully written. Rerunning with the same ``out_dir`` resumes from the first
    stage with no committed output, so use a new directory for different input documents.
    """
    steps = [
        *STAGES,
        ("sequences", lambda spark, pieces, sf_dir: packing.sequences(pieces)),
    ]
    df = jobs.read(spark, sf_dir, "documents")
    output_paths = {}
    resuming = True
    for name, step in steps:
        versions = VersionedFolder(spark, f"{out_dir}/{name}")
        resuming = resuming and any(versions.newest_first())
        if not resuming:
            with versions.writing() as path:
                step(spark, df, sf_dir).write.parquet(path, compression="zstd")
        output_paths[name] = versions.current()
        df = spark.read.parquet(output_paths[name])
    return output_paths


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Clean documents and pack them into training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "out_dir", help="where the results go; name the same folder again to resume"
    )
    args = parser.parse_args(argv)
    spark = build_session()
    for name, path in run_pipeline(spark, args.data_dir, args.out_dir).items():
        print(f"{name}: {spark.read.parquet(path).count():,} rows in {path}")


def _select_inputs_with_document(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select an operator's inputs plus the full row as a ``document`` struct, so outputs cannot overwrite its columns."""
    return docs.select("doc_id", "text", *extra_cols, F.struct("*").alias("document"))


if __name__ == "__main__":
    main()
