import math
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from featurequery.llm import jobs, packing, tokens
from featurequery.llm.island import Island
from tests.llm.texts import documents, with_conflicting_columns

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "It's  a\ttest!",
    "Ǆ ΣΑΣ é ́a\xa0b 👩‍👩‍👧 <|endoftext|>",
    "x" * 3000,
    "one two " * 3000,
]


def assert_valid_packing(rows, capacity):
    """Assert that each sequence's pieces are contiguous and fit within capacity. Return the number of sequences."""
    by_sequence = defaultdict(list)
    for row in rows:
        by_sequence[row.sequence_id].append((row.offset, row.length or 0))
    for pieces in by_sequence.values():
        offsets, lengths = zip(*sorted(pieces))
        assert (
            list(offsets) == [sum(lengths[:i]) for i in range(len(lengths))]
            and sum(lengths) <= capacity
        )
    return len(by_sequence)


def generate_adversarial_lengths(n_bins, seed=0):
    """Generate lengths that exactly fill `n_bins` bins of capacity 1000, in a packing that best-fit alone misses."""
    rng = np.random.default_rng(seed)
    first = rng.integers(380, 490, n_bins)
    second = rng.integers(250, (1000 - first) // 2)
    return np.sort(np.concatenate([first, second, 1000 - first - second]))[::-1]


def create_pieces_df(spark, lengths):
    rows = [(doc_id, 0, int(length)) for doc_id, length in enumerate(lengths)]
    return spark.createDataFrame(rows, "doc_id LONG, piece INT, length LONG")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(tokenizer_dir, name):
    encoder = tokens.Encoder(f"{tokenizer_dir}/{name}")
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{name}")
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in EDGE_CASE_TEXTS
    ]
    for _ in range(2):
        ids, counts = encoder.encode(pa.array(EDGE_CASE_TEXTS))
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])
        ] == expected


def test_per_word_fast_path_is_enabled_and_preserves_token_ids(tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    rng = np.random.default_rng(0)
    characters = [*map(chr, range(32, 256)), *" '.s" * 20]
    texts = ["".join(rng.choice(characters, 200)) for _ in range(300)]
    encoder = tokens.Encoder(path)
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert encoder._by_word
    assert encoder.encode(pa.array(texts))[0].tolist() == [
        token_id for encoding in expected for token_id in encoding.ids
    ]


def test_crossover_yields_valid_packing_and_inherits_donor_bins():
    island = Island(generate_adversarial_lengths(40), 1000, np.random.default_rng(0))
    receiver, _, donor = island.settle(3)

    def get_bins(assignment):
        return {
            frozenset(np.flatnonzero(assignment == bin_id))
            for bin_id in range(assignment.max() + 1)
        }

    for _ in range(20):
        child = island.cross(receiver, donor)
        loads = np.bincount(child, island.lengths)
        assert (
            0 < loads.min()
            and loads.max() <= 1000
            and get_bins(child) & get_bins(donor)
        )


def test_genetic_search_outperforms_best_fit_decreasing():
    island = Island(generate_adversarial_lengths(40), 1000, np.random.default_rng(0))
    initial_population = island.settle(4)
    [best, *_] = island.evolve(initial_population, 4, 300)
    assert (
        island.fewest_bins
        == 40
        <= island.rank(best)[0]
        < island.rank(initial_population[0])[0]
    )
    assert island.rank(best) < min(map(island.rank, initial_population))


def test_lower_bound_accounts_for_items_that_cannot_share_a_bin():
    assert (
        Island(
            np.array([700, 700, 700, 400, 400]), 1000, np.random.default_rng(0)
        ).fewest_bins
        == 4
    )


def test_elites_migrate_to_next_island_in_ring(spark):
    rows = [(0, island, [[island], [9]], island == 1) for island in range(3)] + [
        (1, 0, [[5]], False)
    ]
    islands_df = spark.createDataFrame(
        rows, "shard LONG, island INT, population ARRAY<ARRAY<INT>>, optimal BOOLEAN"
    )
    actual = sorted(packing._migrate_elites(islands_df).collect())
    assert [(row.population[-1], row.solved) for row in actual] == [
        ([2], True),
        ([0], True),
        ([1], True),
        ([5], False),
    ]


def test_multi_shard_multi_epoch_packing_is_valid_and_independent_of_partitioning(
    spark,
):
    pieces_df = create_pieces_df(spark, generate_adversarial_lengths(100))
    config = packing.GeneticSearchConfig(shard_size=80, islands=2, epochs=2)
    actual = packing.pack(pieces_df, 1000, search=config).collect()
    assert len(actual) == 300 and assert_valid_packing(actual, 1000) <= 112
    assert sorted(
        packing.pack(pieces_df.repartition(5), 1000, search=config).collect()
    ) == sorted(actual)


def test_edge_case_rows_round_trip_through_packed_sequences(spark, tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, (3, EDGE_CASE_TEXTS[3]), (None, "no id")]),
        "length",
        "ids",
    )
    packed_df = packing.pack(
        with_conflicting_columns(
            tokens.tokenize(docs_df, path, 1, 64), "offset", "row", "lot"
        ),
        64,
    )
    rows = packed_df.collect()
    assert_valid_packing(rows, 64)
    assert {row.lot for row in rows} == {"mine"} and [
        row.length for row in rows if row.doc_id in (0, 1, 2)
    ] == [1] * 3
    assert len([row for row in rows if row.doc_id in (3, None)]) == 3
    sequences = {
        row.sequence_id: row.ids for row in packing.sequences(packed_df).collect()
    }
    pieces = sorted((row for row in rows if row.doc_id == 6), key=lambda row: row.start)
    token_bytes = b"".join(
        sequences[row.sequence_id][4 * row.offset :][: 4 * row.length] for row in pieces
    )
    expected = Tokenizer.from_file(path).encode(
        EDGE_CASE_TEXTS[6], add_special_tokens=False
    ).ids + [1]
    assert np.frombuffer(token_bytes, "<u4").tolist() == expected


def test_null_lengths_duplicate_keys_empty_input_and_oversized_pieces(spark):
    duplicates_df = spark.createDataFrame(
        [(1, 0, 5)] * 40 + [(None, None, None)], "doc_id LONG, piece INT, length LONG"
    )
    actual = packing.pack(
        duplicates_df, 10, search=packing.GeneticSearchConfig(shard_size=15)
    ).collect()
    assert len(actual) == 41 and assert_valid_packing(actual, 10) == 20
    assert packing.pack(create_pieces_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="do not fit"):
        packing.pack(create_pieces_df(spark, [11]), 10)


def test_full_corpus_packing_is_near_optimal(run, duck, tokenizer_dir):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json")
    expected = []
    for doc_id, text in duck.sql(
        "SELECT doc_id, coalesce(text, '') FROM documents"
    ).fetchall():
        ids = np.array(
            tokenizer.encode(text, add_special_tokens=False).ids + [1], "<u4"
        )
        for start in range(0, len(ids), 4096):
            piece = ids[start : start + 4096]
            expected.append(
                (doc_id, start // 4096, start, len(piece), zlib.crc32(piece.tobytes()))
            )
    actual = run(jobs.pack_documents)
    assert sorted(
        (row.doc_id, row.piece, row.start, row.length, row.ids_crc32) for row in actual
    ) == sorted(expected)
    assert (
        assert_valid_packing(actual, 4096)
        <= math.ceil(sum(row.length for row in actual) / 4096) + 1
    )
