"""Best-fit bin packing of document pieces into training sequences, using an island-model genetic algorithm.

Pieces are hash-partitioned into bounded-size shards, so each shard reflects the length distribution of the corpus.
Several islands evolve packings for each shard, and each island is a row that any task can process. Between epochs,
a shuffle migrates each island's best packing to the next island in a ring topology.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurequery.llm.batches import temp_column_name
from featurequery.llm.island import Island
from featurequery.plans.columns import first_per_key, union_all
from featurequery.plans.staging import stage, stage_table

_ISLANDS_PER_TASK = 64
_ISLAND_SCHEMA = (
    "shard BIGINT, island INT, lengths ARRAY<INT>, population ARRAY<ARRAY<INT>>, "
    "n_bins BIGINT, looseness DOUBLE, optimal BOOLEAN"
)


@dataclass(frozen=True)
class GeneticSearchConfig:
    """Genetic search settings. A shard stops after the epoch in which any of its islands reaches the lower bound."""

    shard_size: int = 4000
    islands: int = 4
    population: int = 4
    generations: int = 40
    epochs: int = 3
    seed: int = 0


def pack(
    pieces: DataFrame,
    capacity: int = 4096,
    key: Sequence[str] = ("doc_id", "piece"),
    search: GeneticSearchConfig = GeneticSearchConfig(),
) -> DataFrame:
    """Pack rows by ``length`` into as few sequences as the search can find, adding ``sequence_id`` and ``offset``.

    Pieces are never split, and are contiguous from offset 0 within a sequence. The hash of ``key`` assigns pieces
    to shards and breaks ties on length, so the result does not depend on the input partitioning. Rows with duplicate
    keys are all packed. A null length counts as 0; a length outside 0 to ``capacity`` raises a ``ValueError``.
    """
    row_id_col = temp_column_name()
    with_row_id = pieces.drop("sequence_id", "offset").withColumn(
        row_id_col, F.monotonically_increasing_id()
    )
    staged = stage_table(
        with_row_id, unfit=f"count_if(length NOT BETWEEN 0 AND {capacity:d})"
    )
    if staged.metrics["unfit"]:
        raise ValueError(
            f"{staged.metrics['unfit']} pieces do not fit a sequence of {capacity} tokens."
        )
    length = F.coalesce("length", F.lit(0)).cast("int")
    items = staged.rows.select(
        F.col(row_id_col).alias("row"),
        length.alias("length"),
        F.xxhash64(*key).alias("lot"),
    )
    items = _redistribute_duplicate_keys(items)

    n_shards = max(math.ceil(staged.count / search.shard_size), 1)
    packed = _pack_shards(items, range(n_shards), capacity, search)
    if n_shards > 1:
        # Each shard's unused capacity is concentrated in its last bin, so repack those bins together.
        first_pass = stage(packed, rest="count_if(in_last_bin)")
        extra_shard_ids = range(
            n_shards,
            n_shards + math.ceil(first_pass.metrics["rest"] / search.shard_size),
        )
        repacked = _pack_shards(
            first_pass.rows.filter("in_last_bin"), extra_shard_ids, capacity, search
        )
        packed = first_pass.rows.filter("NOT in_last_bin").unionByName(repacked)

    sequence_window = Window.partitionBy("sequence_id").orderBy(
        F.desc("length"), "lot", "row"
    )
    offset = F.sum("length").over(sequence_window) - F.col("length")
    assignments = packed.select(
        F.col("row").alias(row_id_col), "sequence_id", offset.alias("offset")
    )
    return staged.rows.join(assignments, row_id_col).drop(row_id_col)


def sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids``, plus ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _redistribute_duplicate_keys(items: DataFrame) -> DataFrame:
    """Rehash rows with duplicate keys by row ID, so they do not all land in the same shard."""
    hash_counts = items.groupBy("lot").count().filter("count > 1")
    shard_hash = F.when(F.col("count").isNull(), F.col("lot")).otherwise(
        F.xxhash64("row")
    )
    return items.join(hash_counts, "lot", "left").select(
        "row", "length", shard_hash.alias("lot")
    )


def _pack_shards(
    items: DataFrame, shard_ids: range, capacity: int, search: GeneticSearchConfig
) -> DataFrame:
    """Assign each ``(row, length, lot)`` item a ``sequence_id``, flagging those in their shard's emptiest bin."""
    shard = (F.pmod("lot", F.lit(len(shard_ids))) + shard_ids.start).alias("shard")
    sorted_items = F.sort_array(
        F.collect_list(F.struct("length", "lot", "row")), asc=False
    )
    shards = stage(items.groupBy(shard).agg(sorted_items.alias("items")))
    best_packings = _search_best_packings(
        shards.rows.select("shard", F.col("items.length").alias("lengths")),
        shards.count,
        capacity,
        search,
    )
    return (
        shards.rows.join(best_packings, "shard")
        .selectExpr("shard", "n_bins", "inline(arrays_zip(items, bins))")
        .selectExpr(
            "items.*",
            "shiftleft(shard, 24) + bins AS sequence_id",
            "bins = n_bins - 1 AS in_last_bin",
        )
    )


def _search_best_packings(
    shards: DataFrame, count: int, capacity: int, search: GeneticSearchConfig
) -> DataFrame:
    """Return the best packing ``(shard, bins, n_bins)`` found by any island for each ``(shard, lengths)`` row."""
    islands = shards.selectExpr(
        "shard",
        f"explode(sequence(0, {search.islands - 1:d})) AS island",
        "lengths",
        "CAST(array() AS ARRAY<ARRAY<INT>>) AS population",
    )
    parallelism = shards.sparkSession.sparkContext.defaultParallelism
    count, elites = count * search.islands, []
    for epoch in range(search.epochs):
        n_partitions = max(
            math.ceil(count / _ISLANDS_PER_TASK), min(count, parallelism), 1
        )
        evolved = _evolve_islands(
            islands.repartition(n_partitions, "shard", "island"),
            capacity,
            search,
            epoch,
        )
        state = stage(_migrate_elites(evolved), unsolved="count_if(NOT solved)")
        elites.append(
            state.rows.selectExpr(
                "shard", "population[0] AS bins", "n_bins", "looseness"
            )
        )
        islands = state.rows.filter("NOT solved").select(*islands.columns)
        if not (count := state.metrics["unsolved"]):
            break
    return first_per_key(union_all(elites), ["shard"], ["n_bins", "looseness", "bins"])


def _evolve_islands(
    islands: DataFrame, capacity: int, search: GeneticSearchConfig, epoch: int
) -> DataFrame:
    def evolve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
            rng = np.random.default_rng(
                [search.seed, epoch, row["shard"][0].as_py(), row["island"][0].as_py()]
            )
            island = Island(row["lengths"].flatten().to_numpy(), capacity, rng)
            population = [
                packing.values.to_numpy() for packing in row["population"].flatten()
            ]
            evolved = island.evolve(
                population or island.settle(search.population),
                search.population,
                search.generations,
            )
            n_bins, looseness = island.rank(evolved[0])
            yield pa.record_batch(
                {
                    **{name: row[name] for name in ("shard", "island", "lengths")},
                    "population": pa.array([evolved], pa.list_(pa.list_(pa.int32()))),
                    "n_bins": [n_bins],
                    "looseness": [looseness],
                    "optimal": [n_bins <= island.fewest_bins],
                }
            )

    return islands.mapInArrow(evolve_partition, _ISLAND_SCHEMA)


def _migrate_elites(islands: DataFrame) -> DataFrame:
    """Append the previous island's best packing to each population, and flag whether the shard is ``solved``."""
    ring_window = Window.partitionBy("shard").orderBy("island")
    shard_window = ring_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    elite = F.col("population")[0]
    migrant = F.coalesce(
        F.lag(elite).over(ring_window), F.last(elite).over(shard_window)
    )
    return islands.withColumns(
        {
            "population": F.array_append("population", migrant),
            "solved": F.max("optimal").over(shard_window),
        }
    )
