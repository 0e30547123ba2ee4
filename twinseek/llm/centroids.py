"""Cluster vectors with Lloyd's algorithm, sharded by dimension.

The components are cut into blocks of columns. A task that holds one block of some
vectors adds up their exact squared distances to the same columns of all centroids.
Adding these partial distances over the blocks gives each vector's nearest centroid.
Every block then sums its own columns per cluster and so moves its own slice of the
centroids. No task needs whole vectors, and the driver only sees the centroids.

Components are scaled to whole numbers first, so results do not depend on the order of
additions or the number of tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from twinseek.llm.components import save, save_dealt
from twinseek.llm.packing import pack, unpack

#: Columns of a block, and vectors that are handled together.
BLOCK_COLUMNS, TILE_ROWS = 32, 4096
#: Components are multiplied by this and rounded down.
SCALE = 1024
#: Larger components could exceed 64 bits in a squared distance.
LARGEST = 1 << 17


def _scaled(values: np.ndarray, dims: int) -> np.ndarray:
    return np.floor(values.astype(np.float64) * SCALE).astype(np.int64).reshape(-1, dims)


def _usable(vectors: DataFrame, key: str, vector: str, dims: int) -> DataFrame:
    """``(key, vector)`` of the vectors with ``dims`` components, all of them numbers in range."""
    column = F.col(f"`{vector}`").cast("array<double>")
    whole = F.forall(column, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    return vectors.select(F.col(f"`{key}`").alias("key"), column.alias("vector")).where((F.size("vector") == dims) & whole)


def _first_centroids(usable: DataFrame, k: int, seed: int, dims: int) -> np.ndarray:
    """The vectors whose seeded key has the smallest digests, in that order."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    first = usable.select(draw.alias("draw"), "vector").orderBy("draw", "vector").limit(k).collect()
    return _scaled(np.array([r["vector"] for r in first]), dims)


def _shards(usable: DataFrame, dims: int) -> DataFrame:
    """``(tile, block, keys, columns)``: each block of columns of each tile of vectors.

    The first block also carries the tile's keys.
    """
    schema = StructType([StructField("tile", LongType()), StructField("block", IntegerType()),
                         StructField("keys", ArrayType(usable.schema["key"].dataType)), StructField("columns", BinaryType())])

    def cut(batches):
        tile = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, batch.num_rows, TILE_ROWS):
                part = batch.slice(start, TILE_ROWS)
                values = _scaled(part.column("vector").flatten().to_numpy(), dims)
                slices = [pack(values[:, at:at + BLOCK_COLUMNS]) for at in range(0, dims, BLOCK_COLUMNS)]
                keys = part.column("key")
                lists = pa.ListArray.from_arrays(pa.array([0] + [len(keys)] * len(slices), pa.int32()), keys)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([tile] * len(slices)), pa.array(range(len(slices)), pa.int32()), lists, pa.array(slices)], names=schema.names)
                tile += 1

    return save_dealt(usable.mapInArrow(cut, schema), "tile")


def _nearest(shards: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``(tile, clusters, distances)``: the nearest centroid of each vector, the smaller number among equals."""

    def measure(batches):
        for batch in batches:
            found = []
            for block, columns in zip(batch.column("block").to_pylist(), batch.column("columns").to_pylist()):
                own = centroids[:, block * BLOCK_COLUMNS:(block + 1) * BLOCK_COLUMNS]
                values = unpack(columns).astype(np.int64).reshape(-1, own.shape[1])
                found.append(pack(np.stack([((values - c) ** 2).sum(axis=1) for c in own])))
            yield pa.RecordBatch.from_arrays([batch.column("tile"), pa.array(found, pa.binary())], names=["tile", "partial"])

    def decide(table: pa.Table) -> pa.Table:
        total = sum(unpack(p).astype(np.int64) for p in table.column("partial").to_pylist()).reshape(len(centroids), -1)
        return pa.table({"tile": table.column("tile")[:1], "clusters": [pack(total.argmin(axis=0))], "distances": [pack(total.min(axis=0))]})

    return (shards.select("tile", "block", "columns").mapInArrow(measure, "tile bigint, partial binary")
            .groupBy("tile").applyInArrow(decide, "tile bigint, clusters binary, distances binary"))


def _moved(shards: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: floored means of their vectors; those without vectors stay."""
    k, dims = centroids.shape
    blocks = range(0, dims, BLOCK_COLUMNS)

    def add(batches):
        sums, sizes = np.zeros((k, dims), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            for block, columns, clusters in zip(*(batch.column(n).to_pylist() for n in ("block", "columns", "clusters"))):
                own = sums[:, blocks[block]:blocks[block] + BLOCK_COLUMNS]
                values, cluster = unpack(columns).astype(np.int64).reshape(-1, own.shape[1]), unpack(clusters)
                for c in range(k):
                    own[c] += values[cluster == c].sum(axis=0)
                if block == 0:
                    sizes += np.bincount(cluster, minlength=k)
        cluster, column = np.divmod(np.arange(k * dims), dims)
        for places, amounts in (((cluster, column), sums.ravel()), ((np.arange(k), np.full(k, -1)), sizes)):
            yield pa.RecordBatch.from_arrays([pa.array(places[0]), pa.array(places[1]), pa.array(amounts)], names=["cluster", "column", "amount"])

    assigned = shards.select("tile", "block", "columns").join(_nearest(shards, centroids).select("tile", "clusters"), "tile")
    totals = (assigned.mapInArrow(add, "cluster bigint, column bigint, amount bigint")
              .groupBy("cluster", "column").agg(F.sum(F.col("amount").cast("decimal(20,0)")).alias("amount")).collect())
    amount = {(r["cluster"], r["column"]): int(r["amount"]) for r in totals}
    moved = centroids.copy()
    for c in range(k):
        if size := amount.get((c, -1)):
            moved[c] = [amount[c, column] // size for column in range(dims)]
    return moved


def cluster_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", dims: int = 64, k: int = 8,
                    rounds: int = 10, seed: int = 3) -> DataFrame:
    """``(key, cluster, distance, cluster_inertia, inertia, centroid)`` of every usable vector.

    Vectors that are null, of another length, or with a component that is null, not a number or
    not below LARGEST have no row. ``distance`` is squared, in scaled whole numbers, and is summed over
    the cluster and over all. Fewer than ``k`` usable vectors make fewer clusters; none
    give no rows. Repeated rows each count. Rounds end early once no centroid moves.
    """
    usable = _usable(vectors, key, vector, dims)
    centroids = _first_centroids(usable, k, seed, dims)
    schema = StructType([StructField("key", usable.schema["key"].dataType), StructField("cluster", IntegerType()), StructField("distance", LongType())])
    shards = _shards(usable, dims)
    for _ in range(rounds if len(centroids) else 0):
        moved = _moved(shards, centroids)
        if (moved == centroids).all():
            break
        centroids = moved

    def spread(batches):
        for batch in batches:
            for keys, clusters, distances in zip(batch.column("keys"), *(batch.column(n).to_pylist() for n in ("clusters", "distances"))):
                yield pa.RecordBatch.from_arrays([keys.values, pa.array(unpack(clusters).astype(np.int32)), pa.array(unpack(distances).astype(np.int64))],
                                                 names=schema.names)

    rows = save(shards.where("block = 0").select("tile", "keys").join(_nearest(shards, centroids), "tile").mapInArrow(spread, schema))
    inertia = {r["cluster"]: r["inertia"] for r in rows.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    figures = [(c, n, sum(inertia.values()), centroids[c].tolist()) for c, n in inertia.items()]
    table = vectors.sparkSession.createDataFrame(figures, "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return rows.join(F.broadcast(table), "cluster").select(F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
