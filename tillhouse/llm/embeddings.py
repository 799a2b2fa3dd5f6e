"""Exact near-duplicate detection for embeddings, with an int8 candidate filter.

Distinct vectors are normalised, quantised to int8 and hash-partitioned into tiles. If ``e`` is the L2 norm of
a unit vector's quantisation error, the dot product of two quantised vectors is within ``e1 + e2 + e1 * e2``
of their cosine similarity, by the Cauchy-Schwarz inequality. Every pair of tiles is multiplied, and only the
pairs whose upper bound reaches the threshold are recomputed in double precision. There are no false negatives.

Only the int8 tiles are replicated across tasks, and each task returns link counts and a spanning forest
instead of pairs, so even a huge cluster of near-duplicates produces few rows. The number of tile
multiplications is quadratic in the number of distinct vectors.
"""

import math
from functools import partial
from itertools import chain, combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.linking import components, label_components
from tillhouse.llm.tasks import map_cogroups, map_groups
from tillhouse.sources.scratch import Workspace

TILE_VECTORS = 4096

# Maximum tiles per band. Each task multiplies two bands, so a tile is replicated once per band, not per tile.
BAND_TILES = 16

# Allows for single-precision rounding error when computing the upper bound.
_SIMILARITY_TOLERANCE = 1e-5
# Dot products of int8 vectors with up to this many dimensions are exact in single precision.
_MAX_EXACT_FLOAT32_DIMS = 2**24 // 127**2
_ROWS_PER_PRODUCT = 128
_TILE_PAIR_KEYS = ["dimensions", "left_tile", "right_tile"]


def cluster_embeddings(
    embeddings: DataFrame, threshold: float = 0.95, tile_vectors: int = TILE_VECTORS
) -> DataFrame:
    """Cluster rows by linking those whose ``embedding`` cosine similarity is at least ``threshold``.

    Returns each row's ``vec_id``, ``n_links`` (the number of other rows directly linked to it), ``component_id``
    (the smallest id in its connected component) and ``kept`` (whether ``component_id`` is its own id).

    Rows are never linked if the id is null, or the vector is null, empty, zero or has a null or non-finite
    element. Vectors with different dimensions are never linked. Duplicate rows link to each other, and rows with
    the same id belong to the same component. Empty input returns no rows, and other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    spark = embeddings.sparkSession
    df = embeddings.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.forall("embedding", lambda value: F.abs(value) < math.inf)
        & F.exists("embedding", lambda value: value != 0)
    ).eqNullSafe(True)

    with Workspace(spark, "embeddings") as workspace:
        grouped = df.filter(is_valid).groupBy("embedding")
        distinct = grouped.agg(
            F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
        )
        distinct = workspace.store(
            distinct.withColumn("vector", F.monotonically_increasing_id())
        )
        candidates = workspace.store(
            _find_candidates(_build_tiles(distinct, tile_vectors, workspace), threshold)
        )
        verified = workspace.store(_verify_candidates(candidates, distinct, threshold))

        degrees = distinct.join(
            verified.groupBy("vector").agg(F.sum("links").alias("links")),
            "vector",
            "left",
        )
        link_counts = df.filter(is_valid).join(degrees, "embedding")
        link_counts = link_counts.selectExpr(
            "vec_id", "first_id", "copies - 1 + coalesce(links, 0) as n_links"
        )
        link_counts = workspace.store(
            link_counts.union(df.filter(~is_valid).selectExpr("vec_id", "vec_id", "0"))
        )
        edges = link_counts.select("vec_id", "first_id").union(
            verified.select("first_id", "root_id")
        )
        clusters = components(edges.filter("vec_id != first_id"), workspace).toDF(
            "vec_id", "component"
        )
        component = F.coalesce("component", "vec_id")
        result = link_counts.join(clusters, "vec_id", "left").select(
            "vec_id",
            "n_links",
            component.alias("component_id"),
            component.eqNullSafe(F.col("vec_id")).alias("kept"),
        )
        return Workspace(spark, "classes").store(result)


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalise and quantise vectors, returning their int8 codes, scales and quantisation error norms."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scales = np.abs(unit_vectors).max(axis=1) / 127
    codes = np.rint(unit_vectors / scales[:, None])
    return (
        codes.astype(np.int8),
        scales,
        np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1),
    )


def _to_scaled_matrix(table: pa.Table) -> np.ndarray:
    """Scale each embedding by a power of two, which preserves cosines exactly and avoids overflow when squaring."""
    vectors = pc.list_flatten(table["embedding"]).to_numpy().reshape(len(table), -1)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _build_tiles(
    distinct: DataFrame, tile_vectors: int, workspace: Workspace
) -> DataFrame:
    """Build one row per tile of quantised vectors. ``tiles`` is the tile count for that row's ``dimensions``."""

    def build_tile(members: pa.Table) -> dict:
        members = members.sort_by("vector")
        codes, scales, errors = quantise(_to_scaled_matrix(members))
        tile = {
            "vectors": members["vector"].to_numpy(),
            "codes": codes.tobytes(),
            "scales": scales,
            "errors": errors,
        }
        metadata = {name: members[name][:1] for name in ("dimensions", "tiles", "tile")}
        return metadata | {name: [value] for name, value in tile.items()}

    df = distinct.withColumn("dimensions", F.size("embedding"))
    tile_counts = [
        (dim, math.ceil(count / tile_vectors))
        for dim, count in df.groupBy("dimensions").count().collect()
    ]
    n_tiles = F.create_map(*map(F.lit, chain((0, 1), *tile_counts)))[
        F.col("dimensions")
    ]
    tiled = df.withColumns(
        {"tiles": n_tiles, "tile": F.pmod(F.hash("vector"), n_tiles)}
    )
    schema = "dimensions int, tiles int, tile int, vectors array<long>, codes binary"
    schema += ", scales array<double>, errors array<double>"
    return workspace.store(
        map_groups(tiled, ["dimensions", "tile"], build_tile, schema)
    )


def _find_candidates(tiles: DataFrame, threshold: float) -> DataFrame:
    """Return the vector ids and a bit matrix of candidate pairs for each tile pair that has candidates."""
    spark = tiles.sparkSession
    # Use smaller bands when necessary so that every core gets some band pairs.
    min_bands = F.least(
        "tiles", F.lit(math.isqrt(8 * spark.sparkContext.defaultParallelism))
    )
    n_bands = F.greatest(F.ceil(F.col("tiles") / BAND_TILES), min_bands)
    banded = tiles.withColumn("band", F.col("tile") % n_bands)
    replicated = banded.withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_bands - 1))
    )
    band_pairs = replicated.withColumns(
        {"low": F.least("band", "other"), "high": F.greatest("band", "other")}
    )
    # Tiles are small but compute-heavy, so Spark must not coalesce their partitions by size.
    keys = ["dimensions", "low", "high"]
    band_pairs = band_pairs.repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), *keys
    )
    schema = "dimensions int, left_tile int, right_tile int, left array<long>, right array<long>, suspected binary"
    return map_groups(
        band_pairs, keys, partial(_find_band_candidates, threshold), schema
    )


class _Tile:
    """A deserialised tile, with its codes cast to a floating-point type that keeps dot products exact."""

    def __init__(self, table: pa.Table, idx: int):
        self.dimensions = table["dimensions"][idx].as_py()
        self.number = table["tile"][idx].as_py()
        dtype = np.float32 if self.dimensions <= _MAX_EXACT_FLOAT32_DIMS else np.float64
        self.vectors = table["vectors"][idx].values.to_numpy()
        self.codes = (
            np.frombuffer(table["codes"][idx].as_py(), np.int8)
            .reshape(-1, self.dimensions)
            .astype(dtype)
        )
        self.scales, self.errors = (
            table[name][idx].values.to_numpy().astype(dtype)
            for name in ("scales", "errors")
        )


def _find_band_candidates(threshold: float, tiles: pa.Table) -> dict:
    tiles = tiles.sort_by("tile")
    bands = tiles["band"].to_pylist()
    other_bands = tiles["other"].to_pylist()
    candidates: dict[str, list] = {
        name: [] for name in (*_TILE_PAIR_KEYS, "left", "right", "suspected")
    }
    for i, j in combinations_with_replacement(range(len(tiles)), 2):
        if other_bands[i] != bands[j]:
            continue
        left, right = _Tile(tiles, i), _Tile(tiles, j)
        mask = _candidate_mask(left, right, threshold)
        left_mask = mask.any(axis=1)
        right_mask = mask.any(axis=0)
        if left_mask.any():
            bits = np.packbits(mask[left_mask][:, right_mask], axis=1).tobytes()
            row = (
                left.dimensions,
                left.number,
                right.number,
                left.vectors[left_mask],
                right.vectors[right_mask],
                bits,
            )
            for column, value in zip(candidates.values(), row):
                column.append(value)
    return candidates


def _candidate_mask(left: _Tile, right: _Tile, threshold: float) -> np.ndarray:
    """Flag the pairs whose cosine upper bound reaches the threshold. Pairs within one tile are flagged once."""
    mask = np.empty((len(left.codes), len(right.codes)), np.bool_)
    for start in range(0, len(left.codes), _ROWS_PER_PRODUCT):
        rows = slice(start, start + _ROWS_PER_PRODUCT)
        upper_bound = left.codes[rows] @ right.codes.T
        upper_bound *= left.scales[rows, None]
        upper_bound *= right.scales
        # Add the error bound e1 + e2 + e1 * e2, plus 1, which the comparison below offsets.
        upper_bound += np.outer(1 + left.errors[rows], 1 + right.errors)
        mask[rows] = upper_bound >= 1 + threshold - _SIMILARITY_TOLERANCE
    return np.triu(mask, 1) if left.number == right.number else mask


def _verify_candidates(
    suspects: DataFrame, distinct: DataFrame, threshold: float
) -> DataFrame:
    """Verify candidates, returning each linked vector's count of linked rows and its root id, per tile pair."""
    ids = suspects.select(
        *_TILE_PAIR_KEYS, F.explode(F.array_union("left", "right")).alias("vector")
    )
    schema = "vector long, first_id long, links long, root_id long"
    return map_cogroups(
        suspects,
        ids.join(distinct, "vector"),
        _TILE_PAIR_KEYS,
        partial(_compute_exact_links, threshold),
        schema,
    )


def _compute_exact_links(
    threshold: float, suspects: pa.Table, members: pa.Table
) -> dict:
    members = members.sort_by("vector")
    vector_ids, first_ids, row_counts = (
        members[name].to_numpy() for name in ("vector", "first_id", "copies")
    )
    left, right = (
        np.searchsorted(vector_ids, suspects[side][0].values)
        for side in ("left", "right")
    )
    packed_mask = np.frombuffer(suspects["suspected"][0].as_py(), np.uint8).reshape(
        len(left), -1
    )
    matrix = _to_scaled_matrix(members)
    norms = np.linalg.norm(matrix, axis=1)

    link_counts = np.zeros(len(vector_ids), np.int64)
    roots = np.arange(len(vector_ids))
    for idx, bits in zip(left, packed_mask):
        neighbours = right[np.flatnonzero(np.unpackbits(bits))]
        neighbours = neighbours[
            matrix[neighbours] @ matrix[idx] / (norms[neighbours] * norms[idx])
            >= threshold
        ]
        link_counts[idx] += row_counts[neighbours].sum()
        link_counts[neighbours] += row_counts[idx]
        roots_to_merge = roots[neighbours][roots[neighbours] != roots[idx]]
        if len(roots_to_merge):
            roots = label_components(
                roots_to_merge, np.full(len(roots_to_merge), roots[idx]), len(roots)
            )[roots]
    has_links = link_counts > 0
    return {
        "vector": vector_ids[has_links],
        "first_id": first_ids[has_links],
        "links": link_counts[has_links],
        "root_id": first_ids[roots[has_links]],
    }
