"""Maximum inner product search using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Unit vectors are encoded as binary codes using rotations learned by iterative quantisation (Gong and
Lazebnik, 2011). A code is split into `m` substrings, each with its own hash table. By the pigeonhole
principle, probing all tables within `r` bit flips retrieves every code closer than `m * (r + 1)` bits.
The radius grows until it covers enough candidates, which are then reranked on the original vectors.

Codes do not capture magnitude, so each index shard holds vectors of similar norm. Shards are bounded
in size and hash-partitioned by id, which spreads out duplicates. Queries run in blocks of bounded size.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    desc,
    exists,
    explode,
    forall,
    hypot,
    lit,
    log2,
    pmod,
    rint,
    sequence,
    size,
    xxhash64,
)

from tillwise.functions.literals import local_table
from tillwise.llm.frames import materialise
from tillwise.llm.texts import lengths_to_offsets
from tillwise.operators.ordering import top_n_per_group

RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"

SHARD_ROWS = 2**14

# Every shard is replicated for each query block, so small blocks are used only when cores would be idle.
LEAST_QUERIES, MOST_QUERIES = 2**10, 2**14

BITS_PER_DIMENSION = 4
MIN_CODE_BITS = 256
QUANTISATION_ITERATIONS = 15

# Norms within a shard differ by a factor of at most 2 ** (1 / 8).
BANDS_PER_DOUBLING = 8


class MultiIndex:
    """Substring hash tables for one shard's binary codes, given as rows of bits."""

    def __init__(self, bits: np.ndarray) -> None:
        # Choose a substring width that leaves a few codes in each bucket.
        self._width = min(max(len(bits).bit_length() - 3, 4), 16)
        self._tables = bits.shape[1] // self._width
        self._codes = _pack_codes(bits)
        keys = self._keys(bits).ravel()
        row_indices = (np.argsort(keys) // self._tables).astype(np.int32)
        offsets = (
            lengths_to_offsets(np.bincount(keys, minlength=self._tables << self._width))
            * row_indices.itemsize
        )
        # Store each bucket's rows as one binary value, because Arrow gathers many short runs faster than NumPy.
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(row_indices)]
        self._buckets = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        masks = np.arange(2**self._width)
        self._masks = [
            masks[np.bitwise_count(masks) == n_flips]
            for n_flips in range(self._width + 1)
        ]

    def nearest(self, bits: np.ndarray, min_candidates: int) -> np.ndarray:
        """Return all row indices within the smallest Hamming radius of a code that covers `min_candidates` rows.

        The radius always covers at least one bit flip per table, because codes cannot rank vectors that close.
        """
        keys = self._keys(bits[None])[0]
        code = _pack_codes(bits[None])
        unvisited = len(bits) + 1
        distances = np.full(self._codes.shape[1], unvisited, np.int32)
        for n_flips, masks in enumerate(self._masks):
            probed_buckets = self._buckets.take((keys[:, None] ^ masks).ravel())
            is_candidate = np.zeros(len(distances), bool)
            is_candidate[
                np.frombuffer(probed_buckets.buffers()[2], np.int32).astype(np.intp)
            ] = True
            new_rows = np.flatnonzero(is_candidate & (distances == unvisited))
            distances[new_rows] = np.bitwise_count(
                self._codes.take(new_rows, axis=1) ^ code
            ).sum(axis=0, dtype=np.int32)
            n_within_radius = np.count_nonzero(
                distances < min(self._tables * (n_flips + 1), unvisited)
            )
            if (
                n_flips
                and n_within_radius >= min_candidates
                or distances.max() < unvisited
            ):
                break
        radius = np.searchsorted(np.cumsum(np.bincount(distances)), min_candidates)
        return np.flatnonzero(distances <= max(radius, 2 * self._tables - 1))

    def _keys(self, bits: np.ndarray) -> np.ndarray:
        """Return each code's bucket key in each table."""
        substrings = bits[:, : self._tables * self._width].reshape(
            len(bits), self._tables, self._width
        )
        return substrings @ (1 << np.arange(self._width)).astype(np.uint16) + (
            np.arange(self._tables) << self._width
        )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    shortlist_factor: int = 25,
    sample_size: int = 4096,
    shard_rows: int = SHARD_ROWS,
    seed: int = 42,
) -> DataFrame:
    """Return the approximate top `k` vectors by inner product for each query, as `RESULT_SCHEMA` rows.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. The rotations are fitted on
    at most `sample_size` vectors, and all vectors are indexed. Each shard reranks at least
    `shortlist_factor * k` candidates in double precision. Ties are broken by the smaller id.

    Results exclude the query's own id, and have fewer than `k` rows only if there are too few vectors.
    Rows are dropped if the id or vector is null, or the vector is zero, has a null or non-finite component,
    or does not have the most common dimension. Results are deduplicated by id, keeping the best score.
    """
    spark = vectors.sparkSession
    band = rint(log2(_norm()) * BANDS_PER_DOUBLING)
    vectors, queries = materialise(
        _filter_valid_vectors(vectors).withColumn("band", band)
    ), _filter_valid_vectors(queries)
    most_common = (
        vectors.groupBy(size("embedding").alias("length"))
        .count()
        .orderBy(desc("count"), "length")
        .first()
    )
    if most_common is None:
        return local_table(spark, [], RESULT_SCHEMA)
    vectors, queries = (
        df.filter(size("embedding") == most_common.length) for df in (vectors, queries)
    )
    sample = (
        vectors.orderBy(xxhash64("vec_id", lit(seed)), "embedding")
        .limit(sample_size)
        .toArrow()
    )
    centre, rotations = learn_rotations(
        _normalise_rows(_to_embedding_matrix(sample)), seed
    )
    sharded_vectors, n_shards = _with_shards(vectors, shard_rows)
    n_queries = queries.count()
    target_blocks = 2 * spark.sparkContext.defaultParallelism / n_shards
    n_blocks = math.ceil(
        max(n_queries / MOST_QUERIES, min(n_queries / LEAST_QUERIES, target_blocks), 1)
    )
    replicated_vectors = sharded_vectors.withColumn("block", _explode_range(n_blocks))
    replicated_queries = queries.withColumns(
        {
            "shard": _explode_range(n_shards),
            "block": pmod(xxhash64("vec_id"), lit(n_blocks)),
        }
    )
    # The search is CPU-heavy for its input size, so repartition explicitly to prevent size-based coalescing.
    n_partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_shards)
    partitioned = (
        df.toDF(*df.columns).repartition(n_partitions, "shard", "block")
        for df in (replicated_vectors, replicated_queries)
    )
    left, right = (df.groupBy("shard", "block") for df in partitioned)
    search = partial(_search_shard, centre, rotations, k, shortlist_factor * k)
    candidates = left.cogroup(right).applyInArrow(
        lambda shard, query_block: search(shard, query_block),
        RESULT_SCHEMA.replace("rank int, ", ""),
    )
    best_scores = candidates.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    ranked = top_n_per_group(
        best_scores, "rank", [desc("score"), "vec_id"], ["query_id"], k
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def learn_rotations(
    unit_vectors: np.ndarray, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean vector and horizontally stacked rotations, each fitted to reduce binary quantisation error."""
    centre = unit_vectors.mean(axis=0)
    centred = unit_vectors - centre
    dimensions = len(centre)
    rng = np.random.default_rng(seed)
    rotations = []
    for _ in range(max(BITS_PER_DIMENSION, math.ceil(MIN_CODE_BITS / dimensions))):
        rotation, _ = np.linalg.qr(rng.standard_normal((dimensions, dimensions)))
        for _ in range(QUANTISATION_ITERATIONS):
            # Regularise towards the previous rotation to constrain directions that the sample does not span.
            u, _, vt = np.linalg.svd(centred.T @ np.sign(centred @ rotation) + rotation)
            rotation = u @ vt
        rotations.append(rotation)
    return centre, np.hstack(rotations)


def _norm() -> Column:
    return aggregate(
        "embedding", lit(0.0), lambda norm, component: hypot(norm, component)
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda component: F.abs(component) < math.inf)
    is_nonzero = exists("embedding", lambda component: component != 0)
    return (
        df.select(col("vec_id").cast("long"), "embedding")
        .dropna(subset="vec_id")
        .filter(is_finite & is_nonzero)
    )


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(count - 1)))


def _with_shards(vectors: DataFrame, shard_rows: int) -> tuple[DataFrame, int]:
    """Return the vectors with a `shard` column, and the number of shards.

    Collecting the band counts to the driver is safe: the range of a double allows fewer than 17,000 bands.
    """
    layout, n_shards = [], 0
    for band, count in sorted(vectors.groupBy("band").count().collect()):
        layout.append((band, n_shards, math.ceil(count / shard_rows)))
        n_shards += layout[-1][-1]
    bands = broadcast(
        local_table(
            vectors.sparkSession, layout, "band double, first_shard long, shards long"
        )
    )
    shard = col("first_shard") + pmod(xxhash64("vec_id"), "shards")
    return (
        vectors.join(bands, "band").select("vec_id", "embedding", shard.alias("shard")),
        n_shards,
    )


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _pack_codes(bits: np.ndarray) -> np.ndarray:
    """Pack binary codes into 64-bit words, with one column per code."""
    packed = np.zeros((len(bits), math.ceil(bits.shape[1] / 64) * 8), np.uint8)
    packed[:, : math.ceil(bits.shape[1] / 8)] = np.packbits(bits, axis=1)
    return np.ascontiguousarray(packed.view(np.uint64).T)


def _search_shard(
    centre: np.ndarray,
    rotations: np.ndarray,
    k: int,
    shortlist: int,
    shard: pa.Table,
    queries: pa.Table,
) -> pa.Table:
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(shard) and len(queries):
        ids = shard["vec_id"].to_numpy()
        vectors = _to_embedding_matrix(shard)
        query_vectors = _to_embedding_matrix(queries)
        index = MultiIndex((_normalise_rows(vectors) - centre) @ rotations > 0)
        query_codes = (_normalise_rows(query_vectors) - centre) @ rotations > 0
        for query_id, query, code in zip(
            queries["vec_id"].to_numpy(), query_vectors, query_codes, strict=True
        ):
            candidates = index.nearest(code, shortlist + 1)
            candidates = candidates[ids[candidates] != query_id]
            # Unlike a matrix product, this gives identical vectors identical scores regardless of row position.
            scores = (vectors[candidates] * query).sum(axis=1)
            order = np.lexsort((ids[candidates], -scores))
            top_k = order[
                np.sort(np.unique(ids[candidates[order]], return_index=True)[1])[:k]
            ]
            results.append(
                (np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k])
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*results, strict=True)],
        ["query_id", "vec_id", "score"],
    )
