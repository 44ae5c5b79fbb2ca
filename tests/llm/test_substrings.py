import random

import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from featurequery.llm import holders, jobs, substrings, words
from featurequery.llm.automaton import SuffixAutomaton
from tests.helpers import assert_same_rows
from tests.llm.texts import documents, generate_words, split, with_conflicting_columns

PASSAGE = st.tuples(
    st.integers(-2, 2), st.lists(st.sampled_from([b"a", b"b", b""]), max_size=12)
)
PASSAGES = st.lists(PASSAGE, max_size=4)


def brute_force_deduplicate(rows, width):
    def get_ngrams(text):
        return list(zip(*(split(text)[offset:] for offset in range(width))))

    first_doc_ids = {}
    for doc_id, text in sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    ):
        for ngram in get_ngrams(text):
            first_doc_ids.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        starts = [
            i
            for i, ngram in enumerate(get_ngrams(text))
            if doc_id is not None and first_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(width)
        }
        remaining_words = [
            word for i, word in enumerate(split(text)) if i not in removed_positions
        ]
        yield doc_id, len(split(text)), len(removed_positions), remaining_words


def assert_matches_brute_force(docs_df, width=13, **options):
    actual = substrings.remove_repeated_passages(docs_df, width, **options).collect()
    expected = brute_force_deduplicate(
        docs_df.select("doc_id", "text").collect(), width
    )
    assert_same_rows(
        [(row.doc_id, row.n_words, row.n_removed, split(row.text)) for row in actual],
        expected,
    )
    assert all(
        row.n_removed == sum(end - start for start, end in row.removed_spans)
        for row in actual
    )
    return actual


@given(
    PASSAGES,
    st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=12),
    st.integers(-2, 3),
)
@settings(deadline=None, max_examples=300)
def test_matching_statistics_use_only_earlier_documents(passages, query, query_doc_id):
    corpus = b"|".join(
        b"".join(word or b"|" for word in tokens)
        for doc_id, tokens in passages
        if doc_id < query_doc_id
    )
    ends = range(1, len(query) + 1)
    expected_lengths = [
        max(n for n in range(end + 1) if b"".join(query[end - n : end]) in corpus)
        for end in ends
    ]
    assert (
        list(SuffixAutomaton(passages).matching_statistics(query, query_doc_id))
        == expected_lengths
    )


def test_deduplicates_small_vocabulary_across_many_shards(spark, either_plan):
    rng = random.Random(0)
    texts = [
        (rng.randrange(-500, 500), rng.choices("abc", k=rng.randrange(40)))
        for _ in range(80)
    ]
    actual = assert_matches_brute_force(documents(spark, texts), 7, shard_words=50)
    assert any(0 < row.n_removed < row.n_words for row in actual)


def test_handles_edge_case_rows(spark, either_plan):
    passage = generate_words("passage", 13)
    long_passage = generate_words("long", 30_000)
    texts = [
        None,
        "",
        passage * 2,
        passage[:12],
        f" Keep\tthis\n{'  '.join(passage)}\n\nand  that\n",
        (4, passage),
        (4, passage),
        (None, passage),
        [word.upper() for word in passage],
        long_passage,
        long_passage[4000:4200] + ["own"] + long_passage[:20_000] + passage,
        ["la"] * 9000,
        ["la"] * 9001,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "n_words", "spans", "version", "block"
    )
    actual = assert_matches_brute_force(docs_df, shard_words=2000)
    assert {row.text for row in actual if row.doc_id in (0, 4)} == {
        None,
        "",
        "Keep\tthis\nand  that",
    }
    assert {(row.spans, row["a.b c"]) for row in actual} == {("mine", "mine")}


def test_handles_empty_and_duplicate_free_input(spark):
    assert substrings.remove_repeated_passages(documents(spark, [])).collect() == []
    assert_matches_brute_force(
        documents(spark, [generate_words(1, 30), generate_words(2, 5)])
    )


def test_hot_fingerprint_does_not_skew_buckets():
    bucket_sizes = [0] * 50
    for start in range(0, 4000, 100):
        texts = pa.array(["the same"] * 100)
        batch = pa.record_batch(
            {
                "doc_id": range(start, start + 100),
                "block": pa.array([0] * 100, pa.int32()),
            }
        )
        partitioned = holders._partition_by_fingerprint(
            batch, words.split(texts).grams(2), len(bucket_sizes)
        )
        for bucket, entry_count in zip(
            partitioned["bucket"],
            pc.list_value_length(partitioned["doc_id"]).to_pylist(),
        ):
            bucket_sizes[bucket] += entry_count
    assert sum(bucket_sizes) >= 4000 and max(bucket_sizes) <= 500


def test_deduplication_job_matches_duckdb(run, duck):
    assert_same_rows(
        run(jobs.remove_repeated_passages), duck.sql(jobs.KEPT_WORDS_SQL).fetchall()
    )


def test_fingerprint_lookup_avoids_arrow_table_join(monkeypatch):
    """Arrow's join engine leaks memory on each call, which accumulates in a long-lived worker."""
    monkeypatch.setattr("pyarrow.acero._perform_join", None)
    grams = words.split(pa.array(["a b a", "a c", "c b"])).grams(1)
    a, b = grams.fingerprint.view("int64")[:2].tolist()
    for fingerprints, expected in (
        ([[a, a], [], [a, b]], {(0, 0, 0), (0, 0, 1), (0, 2, 0), (0, 2, 1), (2, 1, 3)}),
        ([[], [], []], set()),
    ):
        matches = substrings._find_listed_grams(
            grams, pa.array(fingerprints, pa.list_(pa.int64()))
        )
        assert sorted(
            (row, *pair) for row, *columns in matches for pair in zip(*columns)
        ) == sorted(expected)
