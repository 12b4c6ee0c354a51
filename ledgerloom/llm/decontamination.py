"""Finding benchmark items inside documents.

The measure is containment: the share of an item's word shingles that a document has, which
does not fall when the document is long. The search keeps a MinHash sketch of every item,
the shingles with the smallest hashes, and looks for these in all shingles of a document.

An item with n shingles of which a share t must be present can miss n - t*n of them, so
one more than that in its sketch makes sure that a match shares a sketched shingle.
Items are partitioned by size: a document is only searched for items that are short
enough to fit in, and the sketch grows with the item. What is found is then verified on
all shingles of the item, word by word. An item too short for a shingle is looked for as a
run of words of its own length.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type

from ledgerloom.llm.support import map_batches, read_table

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8

#: Items are indexed in blocks of about this many characters; documents pass every block.
BLOCK_CHARS = 20_000_000

#: Scripts written without spaces between words: Thai, Lao, Burmese, Khmer, Japanese, Chinese.
_UNSPACED = ("\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff"
             "\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff")
_WORD = re.compile(rf"[^\W_{_UNSPACED}]+|(?=[^\W_])[{_UNSPACED}]")
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class ItemIndex:
    """Sketches and shingles of one block of items.

    Words are letters and digits, lower-cased; in scripts without spaces every character is
    one. An item with fewer than ``SHINGLE_WORDS`` words is held by every text that has these
    words in a row. Items with the same shingles, or the same few words, are searched for once
    and all reported. Items with fewer than ``min_words`` words are left out.
    """

    def __init__(self, items: list[tuple[object, str]], min_containment: float = MIN_CONTAINMENT, min_words: int = 1):
        self.min_containment = min_containment
        self.numbers: dict[str, int] = {}
        for _, text in items:
            for word in _WORD.findall(text.lower()):
                self.numbers.setdefault(word, len(self.numbers) + 1)
        found: dict[frozenset, list] = {}
        self.short: dict[int, dict[tuple, list]] = {}
        for item, text in items:
            words = self._words(text)
            if len(words) >= SHINGLE_WORDS:
                key = frozenset(map(tuple, self._runs(words, SHINGLE_WORDS).tolist()))
                found.setdefault(key, []).append(item)
            elif len(words) >= max(min_words, 1):
                self.short.setdefault(len(words), {}).setdefault(tuple(words.tolist()), []).append(item)
        self.short_hashes = {n: np.sort(self._hashes(np.array(list(runs), np.uint64))) for n, runs in self.short.items()}
        self.items = sorted(((items, key) for key, items in found.items()), key=lambda x: len(x[1]))
        sketches: dict[int, list[tuple[int, int]]] = {}
        for i, (_, key) in enumerate(self.items):
            spare = len(key) - ceil(min_containment * len(key))
            hashes = np.sort(self._hashes(np.array(sorted(key), np.uint64)))[:spare + 1]
            sketches.setdefault(len(key).bit_length(), []).extend((int(h), i) for h in hashes)
        self.partitions = []
        for size_class, entries in sorted(sketches.items()):
            entries.sort()
            self.partitions.append((ceil(min_containment * (1 << size_class - 1)),
                                    np.array([h for h, _ in entries], np.uint64), [i for _, i in entries]))

    def _words(self, text: str) -> np.ndarray:
        """The numbers of the words, 0 for those that no item has."""
        return np.array([self.numbers.get(w, 0) for w in _WORD.findall(text.lower())], np.uint64)

    @staticmethod
    def _runs(words: np.ndarray, length: int) -> np.ndarray:
        """All runs of ``length`` words, one row each, without those that have a 0."""
        if len(words) < length:
            return np.zeros((0, length), np.uint64)
        rows = np.lib.stride_tricks.sliding_window_view(words, length)
        return rows[rows.all(axis=1)]

    @staticmethod
    def _hashes(shingles: np.ndarray) -> np.ndarray:
        value = np.zeros(len(shingles), np.uint64)
        for column in shingles.T:
            value = (value ^ column) * _MULTIPLIER
            value ^= value >> np.uint64(29)
        return value

    def search(self, text: str | None) -> list[tuple[object, float]]:
        """(item id, containment) of every item that the text holds enough of."""
        words = self._words(text or "")
        return self._search_short(words) + self._search_long(words)

    def _search_short(self, words: np.ndarray) -> list[tuple[object, float]]:
        found = []
        for length, items in self.short.items():
            runs = self._runs(words, length)
            known = runs[np.isin(self._hashes(runs), self.short_hashes[length])]
            found += [(item, 1.0) for run in set(map(tuple, known.tolist())) for item in items.get(run, ())]
        return found

    def _search_long(self, words: np.ndarray) -> list[tuple[object, float]]:
        shingles = self._runs(words, SHINGLE_WORDS)
        hashes = self._hashes(shingles)
        candidates = set()
        for least, sketched, owners in self.partitions:
            if len(hashes) < least:
                break
            first = np.searchsorted(sketched, hashes)
            last = np.searchsorted(sketched, hashes, "right")
            for a, b in {(int(first[i]), int(last[i])) for i in np.flatnonzero(last > first)}:
                candidates.update(owners[a:b])
        if not candidates:
            return []
        present = set(map(tuple, shingles.tolist()))
        shares = ((self.items[i][0], len(self.items[i][1] & present) / len(self.items[i][1])) for i in sorted(candidates))
        return [(item, share) for items, share in shares if share >= self.min_containment for item in items]


def item_blocks(items: DataFrame, id_col: str, text_col: str, min_containment: float = MIN_CONTAINMENT,
                min_words: int = 1) -> Iterator[ItemIndex]:
    """Index the items block by block, so that neither the driver nor a task ever holds
    more than one block's worth of new texts. Rows with a null id or text are left out.

    The documents are read once per block. That suits benchmarks, which are small next to
    a corpus, not the search for one corpus in another."""
    block: list[tuple[object, str]] = []
    size = 0
    for item, text in items.select(id_col, text_col).dropna().toLocalIterator():
        block.append((item, text))
        size += len(text)
        if size >= BLOCK_CHARS:
            yield ItemIndex(block, min_containment, min_words)
            block, size = [], 0
    if block:
        yield ItemIndex(block, min_containment, min_words)


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text",
               min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """One row (id, item id, ``containment``) for every document and item it holds."""
    kinds = [f"`{c}` {df.schema[c].dataType.simpleString()}" for df, c in ((docs, id_col), (items, item_col))]
    schema = f"{', '.join(kinds)}, containment double"
    item_type = to_arrow_type(items.schema[item_col].dataType)

    def search_with(index: ItemIndex):
        def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [(i, *hit) for i, text in enumerate(batch.column(1)) for hit in index.search(text.as_py())]
                rows, ids, shares = zip(*found) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(ids, item_type),
                     pa.array(shares, pa.float64())], [id_col, item_col, "containment"])
        return work

    hits = docs.sparkSession.createDataFrame([], schema)
    for index in item_blocks(items, item_col, item_text_col, min_containment):
        hits = hits.union(map_batches(docs.select(id_col, text_col), schema, search_with(index)))
    return hits


def without_items(docs: DataFrame, items: DataFrame, text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text", min_containment: float = MIN_CONTAINMENT,
                  min_words: int = 1) -> DataFrame:
    """The documents, with all their columns, that hold none of the items of ``min_words`` or
    more words. Fewer words than three occur in texts that have nothing to do with an item."""
    def drop_with(index: ItemIndex):
        def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = batch.column(batch.schema.get_field_index(text_col))
                yield batch.filter(pa.array([not index.search(t.as_py()) for t in texts], pa.bool_()))
        return work

    for index in item_blocks(items, item_col, item_text_col, min_containment, min_words):
        docs = map_batches(docs, docs.schema, drop_with(index))
    return docs


def documents_with_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id``, ``item_id`` and ``containment`` of every benchmark item that a document
    holds at least four fifths of."""
    return find_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
