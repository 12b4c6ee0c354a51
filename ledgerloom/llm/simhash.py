"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A pivot distance table holds how many bits a fingerprint differs from each of several
reference fingerprints, the pivots. By the triangle inequality two fingerprints that
differ in few bits have nearly equal rows in that table, so comparing rows discards
pairs without comparing the fingerprints.

The table also finds the pairs. Its distances are kept per block of bits. When two
fingerprints differ in at most ``max_bits`` bits, all blocks but ``max_bits`` are equal
in both, and so are the distances over them. Joining on the distances over every choice
of that many blocks therefore meets every close pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.components import connected_components
from ledgerloom.llm.support import map_batches, read_table, stored

BITS = 64
SHINGLE_WORDS = 3
MAX_BITS = 2

#: Pivots: fixed pseudo-random fingerprints.
PIVOTS = [xxhash.xxh64_intdigest(f"pivot {i}") for i in range(10)]

#: Up to this many fingerprints with the same distances are compared pair by pair.
PAIRWISE = 64

#: Hashes whose bits are summed at once.
_HASHES = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text, as a signed 64-bit number.

    A-Z are lower-cased and words are what ASCII white space separates. Every run of
    ``shingle_words`` words votes with the bits of its XXH64 hash, repeats included; a bit
    is set when over half of the hashes have it. A text with fewer words is one run, a
    null text or one without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = max(1, len(words) - shingle_words + 1)
    votes = np.zeros(BITS, np.int64)
    for start in range(0, runs, _HASHES):
        part = range(start, min(runs, start + _HASHES))
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), 42) for i in part], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(votes * 2 > runs, bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row (id, ``fp``) per document."""
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())],
                [id_col, "fp"])

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(docs.select(id_col, text_col), f"`{id_col}` {kind}, fp long", work)


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def _distance(fp: Column, pivot: int, mask: int) -> Column:
    return F.bit_count(fp.bitwiseXOR(F.lit(_signed(pivot))).bitwiseAND(F.lit(_signed(mask))))


def _block_masks(max_bits: int) -> list[int]:
    """Bit masks of ``max_bits`` + 2 blocks that together are the whole fingerprint."""
    edges = [round(i * BITS / (max_bits + 2)) for i in range(max_bits + 3)]
    return [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]


def pivot_table(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``node``, ``fp``, ``row`` (its distances to all pivots) and, for every choice of two
    blocks, ``blocks`` (the choice) and ``near`` (the distances over these blocks, packed
    into one number)."""
    fp = F.col("fp")
    chosen = [a | b for a, b in combinations(_block_masks(max_bits), 2)]
    packed = [reduce(lambda x, y: x.bitwiseOR(y), (F.shiftleft(_distance(fp, p, mask).cast("long"), 6 * i)
                                                   for i, p in enumerate(PIVOTS))) for mask in chosen]
    rows = F.array(*[_distance(fp, p, (1 << BITS) - 1) for p in PIVOTS])
    return fingerprints.select("node", "fp", rows.alias("row"), F.posexplode(F.array(*packed)).alias("blocks", "near"))


def close_pairs(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (``a``, ``b``) of nodes that connect all distinct fingerprints (columns
    ``node``, ``fp``) with at most ``max_bits`` differing bits, directly or over others.

    Fingerprints with equal distances over two blocks are compared pair by pair, unless
    there are many of them, as in a large group of near copies. Those are linked through
    the values half way between them, see :func:`_linked_half_way`.
    """
    table = stored(pivot_table(fingerprints, max_bits), "pivots")
    keys = ["blocks", "near"]
    crowded = stored(table.groupBy(*keys).count().where(F.col("count") > PAIRWISE).select(*keys), "crowded")
    few = table.join(crowded, keys, "left_anti")
    left, right = (few.select(*keys, *[F.col(c).alias(f"{c}_{side}") for c in ("node", "fp", "row")]) for side in "ab")
    apart = F.exists(F.zip_with("row_a", "row_b", lambda x, y: F.abs(x - y)), lambda d: d > max_bits)
    pairs = (left.join(right, keys).where(F.col("fp_a") < F.col("fp_b")).where(~apart)
             .where(F.bit_count(F.col("fp_a").bitwiseXOR(F.col("fp_b"))) <= max_bits)
             .select(F.col("node_a").alias("a"), F.col("node_b").alias("b")))
    return pairs.union(_linked_half_way(table.join(crowded, keys, "left_semi").select("node", "fp").distinct(), max_bits))


def _linked_half_way(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links between fingerprints that reach a common value by changing half of
    ``max_bits`` bits each (one side a bit more when it is odd).

    Fingerprints within ``max_bits`` bits always do, and those that do are within it. At
    most 64 fingerprints are one bit from a value, so linking them in a chain takes time
    in proportion to the fingerprints instead of their pairs.
    """
    if max_bits > 2:
        raise ValueError("crowded groups are linked for up to 2 differing bits")
    flips = F.array(*[F.lit(0)] + [F.lit(_signed(1 << i)) for i in range(BITS if max_bits else 0)])
    reached = fingerprints.select("node", "fp", F.explode(flips).alias("flip"))
    at = reached.groupBy(F.col("fp").bitwiseXOR(F.col("flip")).alias("value"))
    if max_bits == 1:
        own = F.max(F.when(F.col("flip") == 0, F.col("node")))
        met = at.agg(own.alias("a"), F.collect_set("node").alias("met")).where("a is not null")
    else:
        met = at.agg(F.min("node").alias("a"), F.collect_set("node").alias("met"))
    return met.where(F.size("met") > 1).select("a", F.explode("met").alias("b")).where("a <> b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row (id, ``fp``, ``component_id``) per document: the smallest id that links of
    at most ``max_bits`` differing bits lead to, itself included.

    Documents with equal fingerprints are one node from the start, so a text repeated any
    number of times costs one comparison. A row without an id keeps its fingerprint and
    has no part in links; rows that repeat an id are returned as often as they occur.
    """
    docs = stored(with_fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    nodes = stored(docs.where(F.col(id_col).isNotNull()).groupBy("fp").agg(F.min(id_col).alias("node")), "nodes")
    linked = connected_components(close_pairs(nodes, max_bits))
    named = stored(nodes.join(linked, "node", "left")
                   .select("fp", F.coalesce("component", "node").alias("component_id")), "named")
    return (docs.join(named, "fp", "left")
            .select(id_col, "fp", F.when(F.col(id_col).isNotNull(), F.col("component_id")).alias("component_id")))


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row, with all its columns, of every group of near duplicates: one with the smallest
    id, or any if none has an id. Rows that repeat an id are duplicates like others.

    Rows are numbered and stored once, so that equal rows can be told apart.
    """
    rows = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "rows")
    key = F.struct(F.col("doc")[id_col].isNull().alias("unnamed"), F.col("doc")[id_col].alias("id"), "row")
    groups = near_duplicates(rows.select(key.alias("key"), F.col("doc")[text_col].alias("text")), "key", "text",
                             shingle_words, max_bits)
    extra = stored(groups.where(F.col("component_id") < F.col("key")).select("key.row"), "extra")
    return rows.join(extra, "row", "left_anti").select("doc.*")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every
    document: three-word runs, and links at two or fewer differing bits."""
    groups = near_duplicates(read_table(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
