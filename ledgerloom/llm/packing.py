"""Packing documents into training windows with lexically similar neighbours.

A window is filled with a seed document and the documents that an inverted index ranks
highest for the seed's most telling terms, so that what a model sees together has words in
common. The last document is cut where the window is full and goes on in the next one.

The terms are token ids, so their document frequencies over the whole corpus fit a table as
long as the vocabulary. Documents are dealt to shards by min-hashes of their tokens, which
brings those with many tokens in common together; every shard has an index of its own.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.support import map_batches, read_table, stored

#: The ranks of a byte-level vocabulary, its split pattern and its special token.
RANKS_FILE = "byte_bpe_50k.tiktoken"
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
SPECIAL = {"<|endoftext|>": 50256}

WINDOW = 2048
END_OF_DOCUMENT = 1

#: Tokens that one index covers. This bounds the memory of a task, however many documents
#: its partition has.
SHARD_TOKENS = 4_000_000

#: Characters that are encoded together.
GROUP_CHARS = 8_000_000

#: Terms of a seed that are looked up, and the usual constants of the BM25 weight.
QUERY_TERMS = 12
K1, B = 1.2, 0.75


class Encoder:
    """Token ids of texts as 16-bit numbers, with every distinct word of a group of texts
    encoded once.

    A text can be cut before every blank and line break, unless three pieces of white space
    follow each other or two end it. For the same reason the distinct words can be encoded
    as one text, but for those that end in white space or start a text."""

    def __init__(self, ranks_path: str):
        with open(ranks_path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.encoding = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = list(map(len, ranks))
        self.special = re.compile("(" + "|".join(map(re.escape, SPECIAL)) + ")")
        self.uncuttable = re.compile(r"\s\s(?:\s|\Z)")

    def _plain(self, text: str) -> np.ndarray:
        return np.array(self.encoding.encode_ordinary(text), np.uint16)

    def encode(self, text: str) -> np.ndarray:
        return np.concatenate([np.array([SPECIAL[part]], np.uint16) if i % 2 else self._plain(part)
                               for i, part in enumerate(self.special.split(text))])

    def encode_all(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The ids of every text, worked out in groups of about ``GROUP_CHARS`` characters."""
        group: list[str] = []
        size = 0
        for text in texts:
            group.append(text)
            size += len(text)
            if size >= GROUP_CHARS:
                yield from self._group(group)
                group, size = [], 0
        yield from self._group(group)

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct words, one after another, and how many each has. A word follows a
        blank, or starts with its line break, or with a zero byte where it starts a text."""
        alone = pc.match_substring_regex(words, r"^\x00|^$|[\s\v\x{85}\p{Z}]$")
        after_blank = pc.binary_join_element_wise(" ", words, "")
        marked = pc.if_else(alone, "", pc.if_else(pc.starts_with(words, "\n"), words, after_blank))
        word_ends = np.cumsum(pc.binary_length(marked).to_numpy(), dtype=np.int64)
        joined = marked.buffers()[2].slice(0, word_ends[-1]).to_pybytes().decode() if len(words) else ""
        ids = self.encoding.encode_to_numpy(joined).astype(np.uint16)
        ends = np.searchsorted(np.cumsum(self.sizes[ids]), word_ends, "right")
        counts = np.diff(ends, prepend=0)
        others = np.flatnonzero(alone.to_numpy(zero_copy_only=False))
        found = [self._plain(w[1:] if w[:1] == "\0" else w if w[:1] == "\n" else " " + w)
                 for w in words.take(pa.array(others)).to_pylist()]
        counts[others] = list(map(len, found))
        return np.insert(ids, np.repeat(ends[others], counts[others]), np.concatenate([ids[:0], *found])), counts

    def _group(self, texts: list[str]) -> Iterator[np.ndarray]:
        whole = {i: self.encode(text) for i, text in enumerate(texts)
                 if "\0" in text or any(s in text for s in SPECIAL) or self.uncuttable.search(text)}
        words = pc.split_pattern(pa.array(["\0" if i in whole else "\0" + text.replace("\n", " \n")
                                           for i, text in enumerate(texts)], pa.string()), " ")
        coded = words.flatten().dictionary_encode()
        ids, lengths = self._words(coded.dictionary)
        index = coded.indices.to_numpy()
        first, n = (np.cumsum(lengths) - lengths)[index], lengths[index]
        ends = np.append(0, np.cumsum(n))
        ids = ids[np.repeat(first - ends[:-1], n) + np.arange(ends[-1])]
        ends = ends[words.offsets.to_numpy()]
        for i in range(len(texts)):
            yield whole[i] if i in whole else ids[ends[i]:ends[i + 1]]


def crc32_of(ids: np.ndarray) -> int:
    """CRC-32 of token ids written as little-endian unsigned 32-bit numbers."""
    return zlib.crc32(ids.astype("<u4").tobytes())


_TOKENIZED = ("n long, windows array<long>, rest binary, near long, next_near long, token int, docs long")


def tokenize(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A stored table with one row per document: its id as ``id``, its tokens ``n`` with the
    closing one, the CRC-32 of every full window, the ids of the ``rest`` and two min-hashes.
    Rows with a ``token`` say how many ``docs`` of one partition hold it."""
    kind = docs.schema[id_col].dataType

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks_path)
        size = max(encoder.encoding.max_token_value, *SPECIAL.values()) + 1
        orders = [np.random.default_rng(seed).permutation(size) for seed in (1, 2)]
        holders = np.zeros(size, np.int64)
        schema = None
        for batch in batches:
            rows = []
            for ids in encoder.encode_all(text.as_py() or "" for text in batch.column(1)):
                ids = np.append(ids, np.uint16(END_OF_DOCUMENT))
                full = len(ids) // WINDOW * WINDOW
                present = np.unique(ids)
                holders[present] += 1
                rows.append((len(ids), [crc32_of(ids[i:i + WINDOW]) for i in range(0, full, WINDOW)],
                             ids[full:].tobytes(), *[int(order[present].min()) for order in orders]))
            n, windows, rest, near, next_near = zip(*rows) if rows else ((),) * 5
            empty = pa.nulls(len(rows), pa.int64())
            found = pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(windows, pa.list_(pa.int64())),
                 pa.array(rest, pa.binary()), pa.array(near, pa.int64()), pa.array(next_near, pa.int64()),
                 empty.cast(pa.int32()), empty], ["id", "n", "windows", "rest", "near", "next_near", "token", "docs"])
            schema = found.schema
            yield found
        if schema is not None:
            tokens = np.flatnonzero(holders)
            columns = [pa.nulls(len(tokens), field.type) for field in schema][:-2]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(tokens, pa.int32()), pa.array(holders[tokens])],
                                             schema=schema)

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return stored(map_batches(texts, f"id {kind.simpleString()}, {_TOKENIZED}", work), "tokenized")


class Neighbours:
    """A BM25 inverted index over the token ids of some documents."""

    def __init__(self, rests: list[np.ndarray], idf: np.ndarray, mean_length: float):
        self.rests, self.idf = rests, idf
        lengths = np.array([len(r) for r in rests])
        owners = np.repeat(np.arange(len(rests)), lengths)
        postings, counts = np.unique(np.concatenate(rests).astype(np.int64) << 32 | owners, return_counts=True)
        tokens, self.docs = postings >> 32, postings & 0xFFFFFFFF
        norm = K1 * (1 - B + B * lengths[self.docs] / mean_length)
        self.weights = idf[tokens] * counts * (K1 + 1) / (counts + norm)
        self.first = np.searchsorted(tokens, np.arange(len(idf) + 1))

    def ranked(self, seed: int, unused: np.ndarray) -> Iterator[int]:
        """The ``unused`` documents that share a telling term with the seed, best first."""
        tokens, counts = np.unique(self.rests[seed], return_counts=True)
        telling = tokens[np.argsort(-self.idf[tokens] * counts / (counts + K1), kind="stable")[:QUERY_TERMS]]
        slices = [slice(self.first[t], self.first[t + 1]) for t in telling]
        scores = np.bincount(np.concatenate([self.docs[s] for s in slices]),
                             np.concatenate([self.weights[s] for s in slices]), len(unused)) * unused
        found = np.flatnonzero(scores)
        best = found
        if len(found) > 64:  # usually enough to fill a window; the others follow if not
            best = found[np.argpartition(-scores[found], 64)[:64]]
        yield from best[np.lexsort((best, -scores[best]))]
        if len(best) < len(found):
            others = np.setdiff1d(found, best)
            yield from others[np.lexsort((others, -scores[others]))]


def fill_windows(rests: list[np.ndarray], idf: np.ndarray, mean_length: float) -> Iterator[list[tuple[int, int, int]]]:
    """Lay documents shorter than a window into windows of pieces (document, start, length).

    All windows but the last are full. A document that a full window cuts is the seed of the
    next one."""
    index = Neighbours(rests, idf, mean_length)
    unused = np.ones(len(rests), bool)
    position, cut = 0, None  # the first document that may be unused; a document's rest
    while True:
        while position < len(rests) and not unused[position]:
            position += 1
        if cut is None and position == len(rests):
            return
        seed, start = cut or (position, 0)
        unused[seed] = False
        pieces, room, cut = [(seed, start, len(rests[seed]) - start)], WINDOW - len(rests[seed]) + start, None
        others = index.ranked(seed, unused) if room else iter(())
        while room:
            if (other := next(others, None)) is None:
                while position < len(rests) and not unused[position]:
                    position += 1
                if position == len(rests):
                    break
                other = position
            unused[other] = False
            length = min(room, len(rests[other]))
            pieces.append((int(other), 0, length))
            room -= length
            if length < len(rests[other]):
                cut = int(other), length
        yield pieces


def in_powers_of_two(pieces: list[tuple[int, int, int]]) -> Iterator[list[tuple[int, int, int]]]:
    """Cut a window that is not full into windows whose lengths are powers of two."""
    left = sum(length for _, _, length in pieces)
    while left:
        room = size = 1 << (left.bit_length() - 1)
        window = []
        while room:
            doc, start, length = pieces[0]
            taken = min(room, length)
            window.append((doc, start, taken))
            pieces = pieces[1:] if taken == length else [(doc, start + taken, length - taken), *pieces[1:]]
            room -= taken
        yield window
        left -= size


def pack(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most ``WINDOW`` tokens.

    One row per piece of a document: the id, the ``start`` and ``length`` of the piece in the
    document's tokens (a closing token ends every document), ``ids_crc32`` of the piece,
    ``doc_tokens``, and the ``sequence_id`` and ``offset`` where it lies. Sequences are full,
    but for what is left at the end of a shard, which makes sequences with a power of two of
    tokens; none needs padding.

    Null and empty texts have the closing token alone. Rows are packed one by one, also when
    their id is null or repeated. A text may have any length: full windows of it stand alone.
    """
    tokenized = tokenize(docs, ranks_path, id_col, text_col)
    documents = tokenized.where(F.col("token").isNull())
    total, left, n_docs = documents.agg(F.sum("n"), F.sum(F.octet_length("rest")), F.count(F.lit(1))).first()
    holders = tokenized.where(F.col("token").isNotNull()).groupBy("token").agg(F.sum("docs").alias("docs")).collect()
    idf = np.zeros(max([row["token"] for row in holders], default=0) + 1)
    for row in holders:
        idf[row["token"]] = np.log1p((n_docs - row["docs"] + 0.5) / (row["docs"] + 0.5))
    mean_length = (left or 0) / 2 / max(n_docs, 1) + 1e-9
    kind = docs.schema[id_col].dataType.simpleString()

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = None
        for owners, rows, partition in _shards(batches):
            if sequence is None:
                sequence = partition << 40
            pieces = []

            def add(window: list[tuple[int, int, int, int]]) -> None:
                nonlocal sequence
                offset = 0
                for doc, start, length, crc in window:
                    pieces.append((doc, start, length, crc, rows[doc][0], sequence, offset))
                    offset += length
                sequence += 1

            rests, before, where = [], [], []
            for doc, (_, windows, rest) in enumerate(rows):
                for k, crc in enumerate(windows):
                    add([(doc, k * WINDOW, WINDOW, crc)])
                if rest:
                    rests.append(np.frombuffer(rest, "<u2"))
                    before.append(len(windows) * WINDOW)
                    where.append(doc)
            for found in fill_windows(rests, idf, mean_length) if rests else ():
                full = sum(length for _, _, length in found) == WINDOW
                for window in [found] if full else in_powers_of_two(found):
                    add([(where[i], before[i] + start, length, crc32_of(rests[i][start:start + length]))
                         for i, start, length in window])
            doc, *numbers = zip(*pieces)
            yield pa.RecordBatch.from_arrays(
                [owners.take(pa.array(doc, pa.int64())), *[pa.array(x, pa.int64()) for x in numbers]],
                [id_col, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    order = ["near", "next_near", "row"]
    shards = max(1, round((left or 0) / 2 / SHARD_TOKENS))
    dealt = (documents.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(shards, *order)
             .sortWithinPartitions(*order).select("id", "n", "windows", "rest", F.spark_partition_id().alias("partition")))
    return map_batches(dealt, f"`{id_col}` {kind}, start long, length long, ids_crc32 long, doc_tokens long, "
                              "sequence_id long, offset long", work)


def _shards(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[tuple], int]]:
    """The documents of a partition in groups of about ``SHARD_TOKENS``: ids, (tokens,
    window CRCs, ids of the rest) of each, and the number of the partition."""
    ids: list[pa.Array] = []
    rows: list[tuple] = []
    size = partition = 0
    for batch in batches:
        taken = 0
        for i, row in enumerate(zip(*[batch.column(c).to_pylist() for c in (1, 2, 3)])):
            rows.append(row)
            size += len(row[2]) // 2 + len(row[1])
            if size >= SHARD_TOKENS:
                yield pa.concat_arrays([*ids, batch.column(0)[taken:i + 1]]), rows, batch.column(4)[i].as_py()
                ids, rows, size, taken = [], [], 0, i + 1
        if taken < len(batch):
            ids.append(batch.column(0)[taken:])
            partition = batch.column(4)[0].as_py()
    if rows:
        yield pa.concat_arrays(ids), rows, partition


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The pieces of all documents in their sequences, see :func:`pack`. The tokenizer's folder
    defaults to the setting TOKENIZER_DIR."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return pack(read_table(spark, root, "documents"), ranks)
