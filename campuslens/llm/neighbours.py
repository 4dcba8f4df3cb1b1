"""Find near-duplicate vectors through an index of nearest reference points.

Each vector is described by its nearest pivots, in order of nearness.  It stands in
the inverted lists of the first few.  Two vectors of a class that meet in a list are
candidates when they share enough of all their pivots, and only candidates are
verified by their exact cosine.  Pivots grow in number with the root of the table,
so lists stay short, and no two of them are alike, so near copies agree on theirs.
Long lists are split into blocks that are compared two at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campuslens.llm.components import connected_components
from campuslens.llm.vectors import usable_matrices
from campuslens.session import checkpointed

MAX_PIVOTS = 8192
PIVOT_COSINE = 0.8
NEAREST = 8
LISTED = 4
SHARED = 3
BLOCK_ROWS = 1024


def apart(units: np.ndarray) -> np.ndarray:
    """The unit vectors that are not close to one before them."""
    close = np.zeros(len(units), bool)
    for start in range(0, len(units), 512):
        block = units[start:start + 512]
        alike = block @ units[:start + len(block)].T >= PIVOT_COSINE
        close[start:start + 512] = np.tril(alike, start - 1).any(1)
    return units[~close]


def choose_pivots(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Reference directions for each vector length, drawn by hash.

    Four times the root of the number of vectors are drawn, up to ``MAX_PIVOTS``.
    """
    width = F.size("vector")
    counts = {row["width"]: min(MAX_PIVOTS, int(4 * row["rows"] ** 0.5) + 1) for row in
              vectors.groupBy(width.alias("width")).agg(F.count("*").alias("rows")).collect()}
    place = F.row_number().over(Window.partitionBy(width).orderBy(F.xxhash64("vector"), "id"))
    rows = vectors.withColumn("place", place).where(
        F.col("place") <= max(counts.values(), default=0)).orderBy("place").toPandas()
    pivots: dict[int, np.ndarray] = {}
    for _, matrix in usable_matrices(pa.array(rows["id"], pa.int64()), pa.array(
            [None if x is None else list(x) for x in rows["vector"]], pa.list_(pa.float64()))):
        matrix = matrix[:counts[matrix.shape[1]]]
        pivots[matrix.shape[1]] = apart(matrix / np.linalg.norm(matrix, axis=1, keepdims=True))
    return pivots


def nearest_pivots(units: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The numbers of the pivots nearest to each unit vector, nearest first."""
    count = min(NEAREST, len(pivots))
    near = np.zeros((len(units), count), np.int32)
    for start in range(0, len(units), 512):
        distance = -(units[start:start + 512] @ pivots.T)
        some = np.argpartition(distance, count - 1, axis=1)[:, :count]
        order = np.argsort(np.take_along_axis(distance, some, 1), axis=1, kind="stable")
        near[start:start + 512] = np.take_along_axis(some, order, 1)
    return near


def candidates(one: np.ndarray, two: np.ndarray, pivot: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows of two blocks of a pivot's list that share enough of their nearest pivots.

    A pair counts only in the list of the lowest pivot that lists both, so no
    pair counts twice.
    """
    known = np.unique(np.concatenate([one.ravel(), two.ravel()]))

    def marks(near: np.ndarray) -> np.ndarray:
        marked = np.zeros((len(near), len(known)), np.float32)
        np.put_along_axis(marked, np.searchsorted(known, near), 1, axis=1)
        return marked

    def earlier(near: np.ndarray) -> np.ndarray:
        listed = np.zeros((len(near), len(known) + 1), np.float32)
        first = near[:, :LISTED]
        np.put_along_axis(listed, np.where(first < pivot, np.searchsorted(known, first),
                                           len(known)), 1, axis=1)
        return listed[:, :-1]

    # Vectors of a length with few pivots cannot share more than those.
    least = min(SHARED, one.shape[1])
    return np.nonzero((marks(one) @ marks(two).T >= least) & (earlier(one) @ earlier(two).T == 0))


def block_links(left: tuple[np.ndarray, ...], right: tuple[np.ndarray, ...], pivot: int,
                least_cosine: float) -> np.ndarray:
    """Which rows of two blocks, each of unit vectors and their nearest pivots, link."""
    (one, one_near), (two, two_near) = left, right
    links = np.zeros((len(one), len(two)), bool)
    rows, others = candidates(one_near, two_near, pivot)
    step = max(1, 4_000_000 // one.shape[1])
    for start in range(0, len(rows), step):
        a, b = rows[start:start + step], others[start:start + step]
        links[a, b] = np.einsum("ij,ij->i", one[a], two[b]) >= least_cosine
    return links


def tile_labels(links: np.ndarray, one: np.ndarray,
                two: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row of a tile reaches by the tile's links."""
    none = np.iinfo(np.int64).max
    while True:
        reached = np.minimum(two, np.where(links, one[:, None], none).min(0, initial=none))
        back = np.minimum(one, np.where(links, reached[None, :], none).min(1, initial=none))
        if (reached == two).all() and (back == one).all():
            return one, two
        one, two = back, reached


def near_duplicates(vectors: DataFrame, least_cosine: float = 0.98) -> DataFrame:
    """Links between vectors of one class and the groups that they form.

    The first three columns of ``vectors`` are an id, the vector and its class.
    Returns vec_id, n_links, component_id (the smallest id reachable by links)
    and kept (the row is that smallest id).  Vectors that are null, zero or hold
    null or non-finite components, and rows without a class, link with nothing.
    Equal vectors of a class are one row of the index.  The index finds nearly
    all links (see the tests for its recall) and no pair below the cosine.
    """
    rows = vectors.toDF("id", "vector", "class", *vectors.columns[3:]).select(
        F.col("id").cast("long"), "vector", "class")
    usable = F.col("class").isNotNull() & F.col("vector").isNotNull() & F.forall(
        "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(
            "vector", lambda x: x != 0)
    distinct = checkpointed(rows.where(usable).groupBy(
        F.xxhash64("class", "vector").alias("key")).agg(
            F.any_value("class").alias("class"), F.any_value("vector").alias("vector"),
            F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")))
    pivots = choose_pivots(distinct.select("id", "vector"))

    def list_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = pa.array(np.arange(len(batch)))
            for row, matrix in usable_matrices(at, batch.column("vector")):
                matrix = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
                near = nearest_pivots(matrix, pivots[matrix.shape[1]])
                yield pa.record_batch(
                    [batch.column(name).take(pa.array(row)) for name in ("class", "id", "copies")]
                    + [pa.array([x.tobytes() for x in matrix]),
                       pa.array([x.tobytes() for x in near]),
                       pa.array(near[:, :LISTED].tolist(), pa.list_(pa.int64()))],
                    names=["class", "id", "copies", "unit", "near", "lists"])

    kind = distinct.schema["class"].dataType.simpleString()
    listed = checkpointed(distinct.mapInArrow(
        list_pivots, f"class {kind}, id long, copies long, unit binary, near binary, "
                     "lists array<long>").withColumn("width", F.length("unit")))
    places = listed.select("class", "width", F.explode("lists").alias("pivot"), "id", "copies",
                           "unit", "near")
    keys = ["class", "width", "pivot"]
    blocks = places.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks"))
    packed = checkpointed(
        places.join(blocks, keys).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
        .groupBy(*keys, "block").agg(F.collect_list(F.struct("id", "copies", "unit", "near"))
                                     .alias("rows")))
    tiles = packed.withColumnRenamed("rows", "one").join(
        packed.select(*keys, F.col("block").alias("other"), F.col("rows").alias("two")),
        keys).where(F.col("block") <= F.col("other"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def read(rows: pa.StructArray) -> tuple[np.ndarray, ...]:
            ids, copies, unit, near = (rows.field(k) for k in range(4))
            return (np.array(ids), np.array(copies),
                    np.frombuffer(b"".join(unit.to_pylist())).reshape(len(ids), -1),
                    np.frombuffer(b"".join(near.to_pylist()), np.int32).reshape(len(ids), -1))

        for batch in batches:
            for tile in range(len(batch)):
                pivot = batch.column("pivot")[tile].as_py()
                same = batch.column("same")[tile].as_py()
                one, two = (read(batch.column(name)[tile].values) for name in ("one", "two"))
                links = block_links(one[2:], two[2:], pivot, least_cosine)
                if same:
                    np.fill_diagonal(links, False)
                labels = tile_labels(links, one[0], two[0])
                sides = [(one[0], links, two[1], labels[0])]
                if not same:
                    sides.append((two[0], links.T, one[1], labels[1]))
                for ids, linked, copies, label in sides:
                    own = np.flatnonzero(linked.any(1))
                    yield pa.record_batch(
                        [pa.array(ids[own]), pa.array(linked[own] @ copies),
                         pa.array(label[own])], names=["id", "links", "label"])

    found = checkpointed(tiles.select(
        "pivot", (F.col("block") == F.col("other")).alias("same"), "one", "two").mapInArrow(
            compare, "id long, links long, label long"))
    components = connected_components(found.select(F.col("id").alias("a"),
                                                   F.col("label").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    nodes = (distinct.select("key", "id", "copies").join(links, "id", "left")
             .join(components.withColumnRenamed("node", "id"), "id", "left")
             .select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    return (rows.withColumn("key", F.when(usable, F.xxhash64("class", "vector")))
            .join(nodes, "key", "left")
            .select(F.col("id").alias("vec_id"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
