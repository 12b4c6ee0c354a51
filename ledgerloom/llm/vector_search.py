"""Exact nearest vectors by inner product over a bit-sliced index.

The index keeps whole-number vectors column-wise: for every dimension and every bit a
bitmap with one bit per row. The inner product with a query is a weighted sum of these
slices. It is computed for all rows of a block at once by adding bitmaps, three to two at
a time, as a chain of full adders would. The result is again a set of slices, from which
the best rows are selected from the most significant slice downward.

Slices for the lowest bits are left out. The sums are then too small by a bounded amount,
so rows within that bound of the last selected one are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.support import map_batches, read_table, stored

SCALE = 1024
TOP = 10

#: Rows of a block of the index, slices kept per dimension, queries of a block, and slots that
#: the index is dealt over.
BLOCK_ROWS = 16_384
SLICES = 7
BLOCK_QUERIES = 1_024
SLOTS_PER_CORE = 4

_INDEX = "dims int, low long, drop int, bits int, ids binary, numbers binary, slices binary"


def whole_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                  scale: int = SCALE) -> DataFrame:
    """``id`` and ``v``, the components times ``scale`` rounded down. Rows with a null id or
    vector, and vectors that are empty or hold a null or non-finite component, are left out."""
    v = F.col(vector_col).cast("array<double>")
    sound = F.forall(v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return (vectors.where(F.col(id_col).isNotNull() & (F.size(v) > 0) & sound)
            .select(F.col(id_col).cast("long").alias("id"), F.transform(v, lambda x: F.floor(x * scale)).alias("v")))


def _bitmaps(flags: np.ndarray) -> np.ndarray:
    """Rows of booleans as rows of 64-bit words."""
    packed = np.packbits(flags, axis=-1, bitorder="little")
    return np.ascontiguousarray(np.pad(packed, ((0, 0), (0, -packed.shape[-1] % 8)))).view(np.uint64)


def bit_sliced_index(whole: DataFrame) -> DataFrame:
    """Blocks of the index: vectors of one length, their ids, numbers and slices."""
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                ids, vectors = part.column(0).to_numpy(), part.column(1)
                sizes, flat = vectors.value_lengths().to_numpy(), vectors.flatten().to_numpy()
                owner = np.repeat(sizes, sizes)
                for dims in np.unique(sizes):
                    numbers = flat[owner == dims].reshape(-1, dims)
                    low = int(numbers.min())
                    bits = int(numbers.max() - low).bit_length()
                    drop = max(0, bits - SLICES)
                    raised = (numbers - low).T >> drop
                    slices = np.stack([_bitmaps((raised >> b) & 1 == 1) for b in range(bits - drop)] or [_bitmaps(raised > 0)], 1)
                    values = [int(dims), low, drop, slices.shape[1], ids[sizes == dims].tobytes(), numbers.tobytes(), slices.tobytes()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([v], t) for v, t in zip(values, [pa.int32(), pa.int64(), pa.int32(), pa.int32()] + [pa.binary()] * 3)],
                        ["dims", "low", "drop", "bits", "ids", "numbers", "slices"])

    return map_batches(whole, _INDEX, work)


def _add(columns: dict[int, list[np.ndarray]], words: int) -> list[np.ndarray]:
    """Sum of bitmaps by weight (powers of two), as slices from the lowest weight up. Three
    bitmaps of a weight become one of the same and one of the next weight."""
    total, weight = [], 0
    while weight <= max(columns):
        column = np.concatenate(columns.get(weight) or [np.zeros((1, words), np.uint64)])
        carried = columns.setdefault(weight + 1, []) if len(column) > 1 else None
        while len(column) > 1:
            n = len(column) // 3
            if n:
                a, b, c = column[:n], column[n:2 * n], column[2 * n:3 * n]
                odd = a ^ b
                carried.append(a & b | odd & c)
                column = np.concatenate([odd ^ c, column[3 * n:]])
            else:
                carried.append(column[:1] & column[1:])
                column = column[:1] ^ column[1:]
        total.append(column[0])
        weight += 1
    return total


def _candidates(total: list[np.ndarray], valid: np.ndarray, k: int, slack: int) -> np.ndarray:
    """Bitmap of the rows whose sum is at most ``slack`` below the k-th largest."""
    better, tied, kth = np.zeros_like(valid), valid, 0
    for weight in range(len(total) - 1, -1, -1):
        with_bit = tied & total[weight]
        if int(np.bitwise_count(better | with_bit).sum()) >= k:
            tied, kth = with_bit, kth | 1 << weight
        else:
            better, tied = better | with_bit, tied & ~total[weight]
    least = kth - slack
    if least <= 0:
        return valid
    above, equal = np.zeros_like(valid), valid
    for weight in range(len(total) - 1, -1, -1):
        if least >> weight & 1:
            equal = equal & total[weight]
        else:
            above, equal = above | equal & total[weight], equal & ~total[weight]
    return above | equal


def best_rows(query: np.ndarray, own_id: int, k: int, ids: np.ndarray, numbers: np.ndarray, slices: np.ndarray,
              drop: int) -> list[tuple[int, int]]:
    """(score, id) of the ``k`` best rows of a block for one query, without its own.

    A negative weight takes the inverted slices, which adds the same amount to every row.
    """
    valid = _bitmaps(np.ones((1, len(ids)), bool))[0]
    sizes, columns = np.abs(query), {}
    for j in range(int(sizes.max()).bit_length()):
        has = sizes >> j & 1 == 1
        if not has.any():
            continue
        planes = np.where((query < 0)[has, None, None], ~slices[has], slices[has])
        for b in range(slices.shape[1]):
            columns.setdefault(j + b, []).append(planes[:, b])
    rows = np.arange(len(ids))
    if columns and len(ids) > k + 1:
        slack = int(sizes.sum()) * ((1 << drop) - 1) + (1 << drop) - 1 >> drop
        found = _candidates(_add(columns, len(valid)), valid, k + 1, slack)
        rows = np.flatnonzero(np.unpackbits(found.view(np.uint8), bitorder="little")[:len(ids)])
    rows = rows[ids[rows] != own_id]
    scores = numbers[rows] @ query
    order = np.lexsort((ids[rows], -scores))[:k]
    return [(int(scores[i]), int(ids[rows[i]])) for i in order]


def query_blocks(queries: DataFrame) -> DataFrame:
    """Queries (``id``, ``v``) of one length packed into rows of up to ``BLOCK_QUERIES``."""
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = batch.column(0).to_numpy(), batch.column(1)
            sizes, flat = vectors.value_lengths().to_numpy(), vectors.flatten().to_numpy()
            owner = np.repeat(sizes, sizes)
            for dims in np.unique(sizes):
                numbers, of_size = flat[owner == dims].reshape(-1, dims), ids[sizes == dims]
                for start in range(0, len(of_size), BLOCK_QUERIES):
                    part = slice(start, start + BLOCK_QUERIES)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([int(dims)], pa.int32()), pa.array([of_size[part].tobytes()], pa.binary()),
                         pa.array([numbers[part].tobytes()], pa.binary())], ["dims", "query_ids", "queries"])

    return map_batches(queries, "dims int, query_ids binary, queries binary", work)


def top_k(index: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` best rows for every
    query (``id``, ``v``) among vectors of its length, without those of the same id. Equal
    scores go to the smaller id.

    The blocks of the index are dealt over slots and every block of queries is sent to each
    slot, where it meets the index blocks one by one. A block of the index is moved once, and
    neither the driver nor a task holds more than a few blocks, however many there are.
    """
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(len(batch)):
                row = batch.slice(n, 1).to_pylist()[0]
                ids = np.frombuffer(row["ids"], np.int64)
                numbers = np.frombuffer(row["numbers"], np.int64).reshape(-1, row["dims"])
                slices = np.frombuffer(row["slices"], np.uint64).reshape(row["dims"], row["bits"], -1)
                asked = zip(np.frombuffer(row["query_ids"], np.int64).tolist(),
                            np.frombuffer(row["queries"], np.int64).reshape(-1, row["dims"]))
                found = [(q, i, s) for q, v in asked for s, i in best_rows(v, q, k, ids, numbers, slices, row["drop"])]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)],
                                                     ["query_id", "vec_id", "score"])

    slots = max(1, min(index.count(), SLOTS_PER_CORE * index.sparkSession.sparkContext.defaultParallelism))
    dealt = index.withColumn("slot", F.pmod(F.xxhash64("ids"), F.lit(slots)))
    asked = (stored(query_blocks(queries), "queries")
             .withColumn("slot", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(slots - 1).cast("long")))))
    matches = stored(map_batches(dealt.join(asked, ["dims", "slot"]), "query_id long, vec_id long, score long", work),
                     "matches")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (matches.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ``TOP`` best other vectors for every hundredth vector of the table ``embeddings``."""
    whole = whole_vectors(read_table(spark, root, "embeddings"))
    return top_k(stored(bit_sliced_index(whole), "index"), whole.where(F.col("id") % 100 == 0))
