"""Exact best matches of many queries among all vectors, by tiled matrix products.

Queries and candidates are packed into blocks of rows.  Each pair of a query
block and a candidate block is one tile: one matrix product, of which only every
query's best rows leave the tile.  The lists of the tiles are merged in two
steps, first within lanes of candidate blocks and then over the lanes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campuslens.llm.vectors import usable_matrices

SCALE = 1024
QUERY_ROWS = 512
CANDIDATE_ROWS = 4096
BLOCK = "width int, ids binary, vectors binary"


def distinct_rows(ids: np.ndarray, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows without repeats of the same id and vector."""
    if len(np.unique(ids)) == len(ids):
        return ids, matrix
    kept = list({(row_id, row.tobytes()): at for at, (row_id, row) in enumerate(
        zip(ids.tolist(), matrix, strict=True))}.values())
    return ids[kept], matrix[kept]


def _blocks(rows: DataFrame, block_rows: int, scale: int) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, matrix in usable_matrices(batch.column(0), batch.column(1)):
                # Adding 0 turns -0.0 into 0.0, so that equal rows have equal bytes.
                ids, matrix = distinct_rows(ids, np.floor(scale * matrix) + 0.0)
                for k in range(0, len(ids), block_rows):
                    part = matrix[k:k + block_rows]
                    yield pa.record_batch([
                        pa.array([matrix.shape[1]], pa.int32()),
                        pa.array([ids[k:k + block_rows].astype(np.int64).tobytes()]),
                        pa.array([part.tobytes()])], names=["width", "ids", "vectors"])

    return rows.mapInArrow(pack, BLOCK)


def integer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of whole-number rows, exact as 64-bit integers.

    Doubles are exact below 2**53; larger values use integer arithmetic.
    """
    bound = np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * left.shape[1]
    if bound < 2 ** 53:
        return (left @ right.T).astype(np.int64)
    return left.astype(np.int64) @ right.astype(np.int64).T


def tile_best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray,
              vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's best ``k`` rows of one tile: query ids, row ids, scores."""
    scores = integer_products(queries, vectors)
    own = query_ids[:, None] == ids[None, :]
    scores[own] = np.iinfo(np.int64).min
    cut = max(0, len(ids) - k)
    least = np.partition(scores, cut, axis=1)[:, cut]
    query, row = np.nonzero((scores >= least[:, None]) & ~own)
    order = np.lexsort((ids[row], -scores[query, row], query))
    query, row = query[order], row[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    query, row = query[place < k], row[place < k]
    return query_ids[query], ids[row], scores[query, row]


def exact_top_k(queries: DataFrame, candidates: DataFrame, k: int = 10,
                scale: int = SCALE) -> DataFrame:
    """The ``k`` candidates with the highest integer inner product for each query.

    Both tables hold an id and a vector as their first two columns.  Components
    become ``floor(scale * x)``.  Returns query_id, rank (from 1), vec_id and
    score; ties go to the smaller id and a query never matches its own id.
    Vectors that are null, empty or hold null or non-finite components take no
    part, and vectors meet only vectors of their own length.  Fewer candidates
    give fewer ranks; empty tables give an empty result.  Rows repeated in a
    table count as one.
    """
    count = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lanes = F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("lane")
    asked = _blocks(queries, QUERY_ROWS, scale).select(
        "width", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), lanes)
    held = _blocks(candidates, CANDIDATE_ROWS, scale).withColumn(
        "lane", F.pmod(F.xxhash64("ids"), F.lit(count)).cast("int"))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in range(len(batch)):
                lane, width, *parts = (batch.column(c)[tile].as_py() for c in range(6))
                query_ids, ids = (np.frombuffer(parts[n], np.int64) for n in (0, 2))
                left, right = (np.frombuffer(parts[n]).reshape(-1, width) for n in (1, 3))
                found = tile_best(query_ids, left, ids, right, k)
                yield pa.record_batch(
                    [pa.array(np.full(len(found[0]), lane, np.int32)), *map(pa.array, found)],
                    names=["lane", "query_id", "vec_id", "score"])

    tiles = asked.join(held, ["lane", "width"]).select(
        "lane", "width", "query_ids", "queries", "ids", "vectors")
    best = tiles.mapInArrow(multiply, "lane int, query_id long, vec_id long, score long")
    order = [F.desc("score"), F.asc("vec_id")]
    for keys in (["query_id", "lane"], ["query_id"]):
        place = F.dense_rank().over(Window.partitionBy(*keys).orderBy(*order))
        best = best.withColumn("rank", place).where(F.col("rank") <= k)
        best = best.dropDuplicates([*keys, "rank"])
    return best.select("query_id", "rank", "vec_id", "score")
