"""Exact search for the vectors with the largest inner products, by MaxScore over shards of an index.

The dimensions of a query are its terms, and the components of all vectors in one dimension are a postings
list.  Vectors lie in blocks, and each block knows its smallest and largest component per dimension, which
bounds what a term can add to a score there.  Once a query has enough results, the terms with the smallest
bounds that together cannot reach the lowest of them are non-essential: only the postings of the other
terms are traversed, and the non-essential ones are probed for the vectors that can still compete.

Each query visits every shard; the best of all shards are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rigflow.session import ship_code

#: Most vectors of a shard, which one task holds in memory, and vectors of a block within it.
SHARD_VECTORS, BLOCK_VECTORS = 200_000, 2048
#: Non-essential terms that are probed before vectors are compared with the lowest result again.
_PROBED = 16
_EXACT = 2.0**53


def scale_vector(vector: Column, scale: int = 256) -> Column:
    """`vector` with each component times `scale`, rounded down to an integer; null if any component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


class ShardIndex:
    """Postings of one shard: per block the components by dimension, and their bounds."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        # Vectors with the same largest component lie together, which narrows the bounds of their blocks.
        largest = np.abs(vectors).argmax(axis=1) if vectors.shape[1] else np.zeros(len(ids), np.int64)
        order = np.lexsort((ids, vectors[np.arange(len(ids)), largest] > 0, largest)) if vectors.shape[1] else np.argsort(ids)
        blocks = [order[start : start + BLOCK_VECTORS] for start in range(0, len(order), BLOCK_VECTORS)]
        self.ids = [ids[block] for block in blocks]
        # Products of floats are several times faster, and exact while no sum passes 2^53.
        self.largest = float(np.abs(vectors.astype(float)).max(initial=0))
        self.postings = [np.ascontiguousarray(vectors[block].T, float if self.largest < _EXACT else np.int64) for block in blocks]
        self.lowest = np.array([block.min(axis=1) for block in self.postings])
        self.highest = np.array([block.max(axis=1) for block in self.postings])

    def search(self, query: np.ndarray, own_id: int | None, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the `count` best vectors other than `own_id`, equal scores by smaller id."""
        if np.abs(query.astype(float)).sum() * self.largest < _EXACT:
            query = query.astype(float)
        scores, ids = np.empty(0, query.dtype), np.empty(0, np.int64)
        bounds = np.maximum(query * self.lowest, query * self.highest)
        totals = bounds.sum(axis=1)
        for block in np.argsort(-totals, kind="stable"):
            full = len(scores) == count
            if full and totals[block] < scores[-1]:
                break
            terms = np.argsort(-bounds[block], kind="stable")
            # What the terms from each place on can add at most; the essential ones come first.
            rest = np.append(np.cumsum(bounds[block][terms][::-1])[::-1], 0)
            split = int(np.argmax(rest < scores[-1])) if full and rest.min() < scores[-1] else len(terms)
            postings = self.postings[block].astype(query.dtype, copy=False)
            partial = query[terms[:split]] @ postings[terms[:split]]
            alive = np.arange(postings.shape[1])
            while full:
                able = partial + rest[split] >= scores[-1]
                partial, alive = partial[able], alive[able]
                if split == len(terms) or not len(alive):
                    break
                probed = terms[split : split + _PROBED]
                partial += query[probed] @ postings[np.ix_(probed, alive)]
                split += len(probed)
            found = self.ids[block][alive]
            other = found != own_id if own_id is not None else slice(None)
            scores, ids = np.concatenate([scores, partial[other]]), np.concatenate([ids, found[other]])
            best = np.lexsort((ids, -scores))[:count]
            scores, ids = scores[best], ids[best]
        return scores.astype(np.int64), ids


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """The vectors as rows; missing components at the end count as 0, those beyond `width` are left out."""
    sizes = np.diff(vectors.offsets.to_numpy())
    rows, places = np.repeat(np.arange(len(vectors)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    matrix = np.zeros((len(vectors), width), np.int64)
    inside = places < width
    matrix[rows[inside], places[inside]] = vectors.flatten().to_numpy()[inside]
    return matrix


def _search_shards(count: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = index = None
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            while batch.num_rows:
                # Rows are sorted: a shard's vectors, then its queries, then the next shard.
                kinds = batch.column("shard").to_numpy() * 2 + batch.column("is_query").to_numpy(zero_copy_only=False)
                part, batch = batch.slice(0, size := int(np.searchsorted(kinds, kinds[0], "right"))), batch.slice(size)
                if kinds[0] // 2 != shard:
                    shard, index, waiting = kinds[0] // 2, None, []
                if kinds[0] % 2 == 0:
                    waiting.append(part)
                    continue
                if index is None:
                    if not waiting:
                        continue
                    table = pa.Table.from_batches(waiting).combine_chunks()
                    vectors = table["vector"].combine_chunks()
                    width = int(np.diff(vectors.offsets.to_numpy()).max())
                    index, waiting = ShardIndex(table["id"].to_numpy(), _matrix(vectors, width)), []
                ids = part.column("id").to_pylist()
                found = [index.search(query, own, count) for query, own in zip(_matrix(part.column("vector"), width), ids)]
                sizes = [len(scores) for scores, _ in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(np.array(ids, np.int64), sizes)), pa.array(np.concatenate([ids for _, ids in found])), pa.array(np.concatenate([scores for scores, _ in found]))],
                    ["query_id", "id", "score"],
                )

    return run


def search_vectors(queries: DataFrame, vectors: DataFrame, count: int = 5, id_column: str = "vec_id", vector_column: str = "vector") -> DataFrame:
    """The `count` vectors with the highest inner products for each query, or all if there are fewer.

    Both tables hold distinct long ids and arrays of longs; rows with a null vector take no part, and a
    query does not find the row with its own id.  Missing components at the end of a vector count as 0.
    Scores must fit into a long.  Returns `query_id`, `rank` (from 1), `id_column` and `score`; equal scores
    rank by smaller id.
    """
    ship_code()
    spark = vectors.sparkSession
    vectors, queries = (table.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector")).filter("vector is not null") for table in (vectors, queries))
    shards = max(spark.sparkContext.defaultParallelism, -(-vectors.count() // SHARD_VECTORS))
    indexed = vectors.select(F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("is_query"), "id", "vector")
    asked = queries.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.lit(True).alias("is_query"), "id", "vector")
    dealt = indexed.unionAll(asked).repartitionById(shards, "shard").sortWithinPartitions("shard", "is_query")
    found = dealt.mapInArrow(_search_shards(count), "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= count).select("query_id", "rank", F.col("id").alias(id_column), "score")
