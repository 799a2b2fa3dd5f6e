"""Pack documents into as few fixed-length training sequences as possible, without splitting any that fit.

Full-length pieces get their own sequence. The rest are hash-partitioned into pools of bounded size, each with
a representative length distribution. Every pool is bin-packed by an island-model grouping genetic algorithm,
with islands evolving in separate tasks. Between epochs, a shuffle migrates each island's best packing to the
next island. All randomness is seeded by pool, island and epoch, so task retries are deterministic.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import isin_null_safe
from tillhouse.llm.genetic import Island
from tillhouse.llm.tasks import map_groups
from tillhouse.llm.tokens import Vocabulary, tokenize_and_split
from tillhouse.operators.skew import find_hot_keys
from tillhouse.sources.scratch import Workspace

# Full-length pieces only need a rank within their pool, so a pool can hold many more of them.
_MAX_POOL_SIZE = 1_000_000

_PACKING_COLUMNS = (
    "pool long, island int, sizes array<int>, bins array<int>, n_bins int"
)


@dataclass(frozen=True)
class EvolutionConfig:
    """Search budget per pool of about ``pool_pieces``. An island produces up to ``children`` offspring per epoch."""

    pool_pieces: int = 4096
    islands: int = 3
    population: int = 4
    epochs: int = 3
    children: int = 40
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.pool_pieces, self.islands, self.population, self.epochs) < 1:
            raise ValueError("pools, islands, populations and epochs can't be empty")


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    max_tokens: int = 2048,
    evolution: EvolutionConfig = EvolutionConfig(),
    with_ids: bool = False,
) -> DataFrame:
    """Assign each piece from ``tokenize_and_split`` a ``sequence_id`` and an ``offset``, contiguous from 0.

    No pool uses more sequences than best-fit decreasing would. A null or empty text becomes a piece with only
    the end token. Every row is packed, including duplicates and rows with null ids. Pieces of equal length are
    placed in id order. Empty input returns no rows, and other columns are ignored.
    """
    pieces = tokenize_and_split(documents, vocabulary, max_tokens, with_ids)
    with_row_id = pieces.withColumn("row", F.monotonically_increasing_id())
    stored = Workspace(documents.sparkSession, "pieces").store(with_row_id)
    pooled, num_pools = _assign_pools(stored, max_tokens, evolution.pool_pieces)
    length_window = Window.partitionBy("pool").orderBy(
        "length", "doc_id", "piece", "ids_crc32"
    )
    ranked = pooled.withColumn("rank", F.row_number().over(length_window) - 1)

    partial_by_pool = pooled.filter(F.col("length") < max_tokens).groupBy("pool")
    packings = _best_packings(
        partial_by_pool.agg(F.sort_array(F.collect_list("length")).alias("sizes")),
        max_tokens,
        evolution,
    )
    assigned = ranked.join(
        packings.select("pool", F.posexplode("bins").alias("rank", "bin")),
        ["pool", "rank"],
        "left",
    )
    # Full-length pieces rank last, so using their rank as a bin number cannot collide with a packed bin.
    assigned = assigned.withColumn(
        "sequence_id",
        F.coalesce("bin", "rank").cast("long") * num_pools + F.col("pool"),
    )
    cumulative_length = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(F.desc("rank"))
    )
    return assigned.select(
        *pieces.columns,
        "sequence_id",
        (cumulative_length - F.col("length")).alias("offset"),
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate pieces packed ``with_ids`` into ``ids``, ``doc_ids`` and ``offsets`` arrays per ``sequence_id``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .selectExpr(
            "sequence_id",
            "flatten(pieces.ids) ids",
            "pieces.doc_id doc_ids",
            "pieces.offset offsets",
        )
    )


def _assign_pools(
    pieces: DataFrame, max_tokens: int, pieces_per_pool: int
) -> tuple[DataFrame, int]:
    """Return the pieces with a ``pool`` column, and the pool count. Only hot keys are distributed by row id."""
    num_pieces, num_partial = pieces.select(
        F.count("*"), F.count_if(F.col("length") < max_tokens)
    ).first()
    num_pools = math.ceil(
        max(1, num_partial / pieces_per_pool, num_pieces / _MAX_POOL_SIZE)
    )
    keyed = pieces.withColumn("key", F.xxhash64("doc_id", "piece", "ids_crc32"))
    partition_key = F.when(
        isin_null_safe("key", find_hot_keys(keyed, "key")), F.xxhash64("row")
    ).otherwise(F.col("key"))
    return keyed.withColumn("pool", F.pmod(partition_key, F.lit(num_pools))), num_pools


def _best_packings(
    pools: DataFrame, max_tokens: int, evolution: EvolutionConfig
) -> DataFrame:
    """Return the ``bins`` of the best packing found by any island for each ``pool`` of ``sizes``."""
    island_ids = F.explode(F.sequence(F.lit(0), F.lit(evolution.islands - 1)))
    packings = pools.withColumn("island", island_ids).withColumn(
        "bins", F.lit(None).cast("array<int>")
    )
    # These rows are small but CPU-heavy, so set the partition count explicitly to prevent AQE coalescing.
    num_partitions = int(pools.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for epoch in range(evolution.epochs):
        evolve = partial(_evolve_epoch, max_tokens, evolution, epoch)
        packings = map_groups(
            packings.repartition(num_partitions, "pool", "island"),
            ["pool", "island"],
            evolve,
            _PACKING_COLUMNS,
        )
    return packings.groupBy("pool").agg(
        F.min(F.struct("n_bins", "bins"))["bins"].alias("bins")
    )


def _evolve_epoch(
    max_tokens: int, evolution: EvolutionConfig, epoch: int, residents: pa.Table
) -> dict:
    """Evolve an island for one epoch. Return its survivors and a copy of the best to migrate to the next island."""
    pool_id = residents["pool"][0].as_py()
    island_id = residents["island"][0].as_py()
    sizes = residents["sizes"][0].values.to_numpy().astype(np.int64)
    island = Island(
        sizes,
        max_tokens,
        np.random.default_rng([evolution.seed, pool_id, island_id, epoch]),
    )
    previous_packings = [
        bins.values.to_numpy().astype(np.int64)
        for bins in residents["bins"]
        if bins.is_valid
    ]
    population = sorted(previous_packings, key=np.ndarray.tobytes) or island.founders(
        evolution.population
    )
    survivors = island.evolve(population, evolution.population, evolution.children)
    packings = [*survivors, survivors[0]]
    return {
        "pool": [pool_id] * len(packings),
        "island": [island_id] * len(survivors) + [(island_id + 1) % evolution.islands],
        "sizes": [sizes.astype(np.int32)] * len(packings),
        "bins": [packing.astype(np.int32) for packing in packings],
        "n_bins": [packing.max() + 1 for packing in packings],
    }
