"""Pack documents into training sequences, splitting only those that exceed the sequence length.

Pieces are hash-partitioned into *pools* of bounded size, each a representative sample of the length
distribution. An island-model genetic algorithm packs each pool, with islands evolving in separate
tasks. Between epochs, a shuffle migrates each island's best packing to the next island, and the best
packing per pool is selected at the end. A pool never uses more sequences than best-fit decreasing.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.llm.batches import map_texts
from wakeline.llm.columns import restore_columns
from wakeline.llm.grouping_search import Island
from wakeline.llm.tokenizer import TokenEncoder
from wakeline.scaling.workspace import materialize

SEQUENCE_TOKENS = 2048
ID_BYTES = 4
ISLANDS_PER_TASK = 256
ISLANDS_SCHEMA = "pool bigint, island int, lengths array<int>, packings array<array<int>>, cost double"


@dataclass(frozen=True)
class EvolutionConfig:
    """Settings for the genetic search, which stops early once a packing is proven optimal.

    Attributes:
        pool_size: Average number of pieces packed together in one pool.
        n_islands: Number of populations per pool.
        population: Number of packings each island retains.
        n_epochs: Number of evolution rounds. Elites migrate between rounds.
        patience: Consecutive crossovers that save no sequence before an island ends its epoch.
        seed: Random seed, which makes task retries deterministic.
    """

    pool_size: int = 8192
    n_islands: int = 3
    population: int = 4
    n_epochs: int = 3
    patience: int = 40
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.pool_size, self.n_islands, self.population, self.n_epochs) < 1:
            raise ValueError("pools, islands, populations and epochs cannot be empty")


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split it every ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). A null or empty text yields only ``end_id``. Duplicate rows
    and rows with a null id are processed normally. Other columns are ignored, and empty input
    produces empty output.
    """
    encoder = TokenEncoder.on_workers(tokenizer_path)

    def tokenize_batch(texts: pa.StringArray) -> list[list[list[bytes]]]:
        def split_ids(ids: np.ndarray) -> list[bytes]:
            starts = range(0, len(ids), capacity)
            return [
                ids[start : start + capacity].astype("<u4").tobytes()
                for start in starts
            ]

        return [
            list(map(split_ids, encoder.get().encode_documents(texts, end_id).rows()))
        ]

    tokenized = docs.select(
        F.col(doc_id), map_texts(text, "pieces array<binary>", tokenize_batch)
    )
    pieces = tokenized.toDF("doc_id", "cut").select(
        "doc_id", F.posexplode("cut.pieces").alias("piece", "ids")
    )
    return pieces.select(
        "doc_id",
        "piece",
        (F.col("piece").cast("bigint") * capacity).alias("start"),
        (F.octet_length("ids") / ID_BYTES).cast("bigint").alias("length"),
        "ids",
    )


def _run_epoch(
    islands: DataFrame, epoch: int, capacity: int, config: EvolutionConfig, n_tasks: int
) -> DataFrame:
    """Evolve each island for one epoch and migrate a copy of its best packing to the next island."""

    def evolve_island(group: pa.Table) -> pa.Table:
        group = group.sort_by([("cost", "ascending")])
        pool_id = group["pool"][0].as_py()
        island_id = group["island"][0].as_py()
        lengths = group["lengths"].drop_null()[0].values.to_numpy()
        island = Island(lengths, capacity, [config.seed, pool_id, island_id, epoch])
        packings = group["packings"].combine_chunks().flatten()
        population = [
            packing.values.to_numpy().astype(np.int64) for packing in packings
        ]
        population = island.evolve(
            population or island.populate(config.population),
            config.population,
            config.patience,
        )
        return pa.table(
            {
                "pool": [pool_id, pool_id],
                "island": pa.array(
                    [island_id, (island_id + 1) % config.n_islands], pa.int32()
                ),
                "lengths": pa.array([lengths, None], pa.list_(pa.int32())),
                "packings": pa.array(
                    [population, population[:1]], pa.list_(pa.list_(pa.int32()))
                ),
                "cost": [island.cost(population[0]), None],
            }
        )

    repartitioned = islands.repartition(n_tasks, "pool", "island")
    return repartitioned.groupBy("pool", "island").applyInArrow(
        evolve_island, ISLANDS_SCHEMA
    )


def _find_best_packings(
    pools: DataFrame, n_pools: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Return the best packing per ``pool`` as ``bins``, the bin assigned to each of its ``lengths``."""
    n_islands = n_pools * config.n_islands
    cores = pools.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(min(n_islands, 2 * cores), math.ceil(n_islands / ISLANDS_PER_TASK))
    islands = pools.select(
        "pool",
        F.explode(F.sequence(F.lit(0), F.lit(config.n_islands - 1))).alias("island"),
        "lengths",
        F.array().cast("array<array<int>>").alias("packings"),
        F.lit(0.0).alias("cost"),
    )
    for epoch in range(config.n_epochs):
        islands = _run_epoch(islands, epoch, capacity, config, n_tasks)
    best_packing = F.min_by(F.col("packings")[0], F.struct("cost", "island"))
    return (
        islands.where(F.col("cost").isNotNull())
        .groupBy("pool")
        .agg(best_packing.alias("bins"))
    )


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    config: EvolutionConfig = EvolutionConfig(),
    length: str = "length",
) -> DataFrame:
    """Assign each piece to a sequence, adding or replacing ``sequence_id`` and ``offset``.

    Sequences hold at most ``capacity`` tokens, without gaps. Their ids are unique but not
    consecutive. Every row is assigned exactly once, including duplicates. A null length counts as
    0, and a length outside 0 to ``capacity`` raises an error. Empty input produces empty output.
    The search uses only the lengths; the other columns are checkpointed and joined to its result.
    """
    size = F.coalesce(F.col(length), F.lit(0))
    size_error = F.raise_error(f"pieces must have 0 to {capacity} tokens")
    keyed_pieces = materialize(
        pieces.select(
            F.struct("*").alias("row"),
            F.when(size.between(0, capacity), size)
            .otherwise(size_error)
            .cast("int")
            .alias("size"),
            F.monotonically_increasing_id().alias("key"),
        )
    )
    short_pieces = materialize(
        keyed_pieces.where(F.col("size") < capacity).select("size", "key")
    )
    n_pools = max(1, math.ceil(short_pieces.count() / config.pool_size))
    members = F.sort_array(F.collect_list(F.struct("size", "key"))).alias("members")
    pools = short_pieces.groupBy(
        F.pmod(F.xxhash64("key"), F.lit(n_pools)).alias("pool")
    ).agg(members)
    lengths = pools.select("pool", F.col("members.size").alias("lengths"))
    packed_pools = pools.join(
        _find_best_packings(lengths, n_pools, capacity, config), "pool"
    )

    sequence_window = Window.partitionBy("pool", "bins").orderBy("members.key")
    assignments = packed_pools.select(
        "pool", F.inline(F.arrays_zip("members", "bins"))
    ).select(
        "members.key",
        F.first("members.key").over(sequence_window).alias("first_key"),
        (F.sum("members.size").over(sequence_window) - F.col("members.size")).alias(
            "before"
        ),
    )
    return restore_columns(
        keyed_pieces.join(assignments.hint("shuffle_hash"), "key", "left"),
        "row",
        sequence_id=F.coalesce("first_key", "key"),
        offset=F.coalesce("before", F.lit(0)),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with concatenated ``ids`` and per-piece ``doc_ids`` and ``offsets``.

    Duplicate pieces keep their own offsets, and null document ids are preserved in ``doc_ids``.
    Other columns are ignored, and empty input produces empty output.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
    )
