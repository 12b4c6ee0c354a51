"""Language identification by cross-parsing.

For every language a suffix automaton of labelled text answers how far a new text can be
read before its wording stops occurring in that language. Parsing a text greedily into
such longest matches gives a number of phrases per language. Each phrase costs a pointer
into the labelled text, so the phrases are normalised by the logarithm of its length; the
language with the smallest total wins.

All texts of a batch are parsed side by side: the automaton is a dense table, and one
step advances every text by a character.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.support import class_sample, id_remainder, map_batches, pieces, read_table

UNDETERMINED = "und"

#: A model is built from whole labelled texts: up to this many per language, as many as have
#: this many characters together. Its memory grows with the characters.
SAMPLE_ROWS = 200
SAMPLE_CHARS = 40_000

#: Letters with a class of their own; rarer ones share classes by code point.
OWN_LETTERS = 120
SHARED_CLASSES = 8

#: Texts are parsed in blocks of this many characters, each from the start state.
BLOCK = 512
PIECE = BLOCK * 128
BATCH_CHARS = 2_000_000


@dataclass(frozen=True)
class LanguageModel:
    """``classes`` maps a code point to its letter class (0: no letter); ``tables`` holds,
    for every language, the automaton's transitions; ``phrase_bits`` what a phrase costs."""

    languages: list[str]
    classes: np.ndarray
    n_classes: int
    tables: list[np.ndarray]
    phrase_bits: np.ndarray


def _letter_classes(texts: Iterable[str]) -> tuple[np.ndarray, int]:
    counts = Counter(c for text in texts for c in text.lower() if c.isalpha())
    own = {c: i + 1 for i, (c, _) in enumerate(sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:OWN_LETTERS])}
    classes = np.zeros(0x110000, np.uint8)
    for point in range(0x110000):
        letter = chr(point)
        if letter.isalpha():
            classes[point] = own.get(letter.lower()[0], len(own) + 1 + point % SHARED_CLASSES)
    return classes, len(own) + 1 + SHARED_CLASSES


def _automaton(symbols: list[int], n_classes: int) -> np.ndarray:
    """Dense transitions of the suffix automaton of ``symbols``.

    An entry is twice the target's row offset, plus 1 where the longest match ends: the
    next phrase then begins with the current symbol.
    """
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in symbols:
        state, new = last, len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        while state >= 0 and symbol not in moves[state]:
            moves[state][symbol] = new
            state = link[state]
        if state >= 0:
            target = moves[state][symbol]
            if length[target] != length[state] + 1:
                split = len(moves)
                moves.append(dict(moves[target]))
                link.append(link[target])
                length.append(length[state] + 1)
                link[target] = split
                while state >= 0 and moves[state].get(symbol) == target:
                    moves[state][symbol] = split
                    state = link[state]
                target = split
            link[new] = target
        last = new
    start = np.ones(n_classes, np.int32)
    for symbol, target in moves[0].items():
        start[symbol] = 2 * target * n_classes + 1
    table = np.tile(start, (len(moves), 1))
    for state, out in enumerate(moves):
        for symbol, target in out.items():
            table[state, symbol] = 2 * target * n_classes
    return table.ravel()


def _symbols(text: str, classes: np.ndarray) -> np.ndarray:
    """Letter classes of a text, runs of other characters as one 0, none at the start."""
    found = classes[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    return found[(found > 0) | (np.append(0, found[:-1]) > 0)]


def learn_languages(samples: list[tuple[str, str]]) -> LanguageModel:
    """Build a model from (language, text) pairs. Languages without a letter are left out."""
    classes, n_classes = _letter_classes(text for _, text in samples)
    joined: dict[str, list[int]] = {}
    for language, text in samples:
        joined.setdefault(language, []).extend(_symbols(text + " ", classes).tolist())
    known = sorted(k for k, symbols in joined.items() if any(symbols))
    return LanguageModel(known, classes, n_classes, [_automaton(joined[k], n_classes) for k in known],
                         np.log2([len(joined[k]) + 1.0 for k in known]))


def _phrases(parts: list[str], model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Phrases per (part, language), and whether a part has a letter."""
    rows = [_symbols(part, model.classes) for part in parts]
    sizes = np.array([len(r) for r in rows])
    blocks = -(-sizes // BLOCK)
    first = np.cumsum(blocks) - blocks
    cells = np.zeros(int(blocks.sum()) * BLOCK, np.uint8)
    used = np.repeat(first * BLOCK - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    cells[used] = np.concatenate(rows)
    steps = np.ascontiguousarray(cells.reshape(-1, BLOCK).T)
    ends = np.minimum(BLOCK, np.repeat(sizes, blocks) - BLOCK * (np.arange(len(steps[0])) - np.repeat(first, blocks)))
    order = np.argsort(-ends, kind="stable")
    steps, open_at = steps[:, order], np.searchsorted(-ends[order], -np.arange(BLOCK), "left")
    owner = np.repeat(np.arange(len(parts)), blocks)[order]
    counts = np.zeros((len(parts), len(model.languages)))
    for k, table in enumerate(model.tables):
        state = np.zeros(len(owner), np.int32)
        ended = np.ones(len(owner), np.int32)
        for step, n in zip(steps, open_at):
            if not n:
                break
            move = table.take(state[:n] + step[:n])
            ended[:n] += move & 1
            state[:n] = move >> 1
        counts[:, k] = np.bincount(owner, ended, len(parts))
    return counts, np.array([r.any() for r in rows], bool)


def identify(texts: list[str | None], model: LanguageModel) -> list[tuple[str, float]]:
    """(language, score) per text. The score is the winner's share when each language is
    weighed by two to the minus of its bits; a text without letters, and every text when
    no language was learned, is ``und`` with score 0. Ties go to the first name."""
    bits = np.zeros((len(texts), len(model.languages)))
    lettered = np.zeros(len(texts), bool)
    if model.languages:
        for owners, parts in pieces(texts, PIECE, BATCH_CHARS):
            if not any(map(str.strip, parts)):
                continue
            counts, letters = _phrases(parts, model)
            np.add.at(bits, owners, counts * model.phrase_bits)
            np.logical_or.at(lettered, owners, letters)
    result = [(UNDETERMINED, 0.0)] * len(texts)
    for i in np.flatnonzero(lettered):
        best = int(bits[i].argmin())
        result[i] = model.languages[best], float(1 / np.exp2(np.maximum(bits[i, best] - bits[i], -1000)).sum())
    return result


def predict_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """One row (id, ``lang_pred``, ``score``) per document, from its text alone."""
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = identify(batch.column(1).to_pylist(), model)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.float64())], [id_col, "lang_pred", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(docs.select(id_col, text_col), f"`{id_col}` {kind}, lang_pred string, score double", work)


def keep_identified(docs: DataFrame, model: LanguageModel, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The documents, with all their columns, that have a language: null texts and texts
    without a letter go. However short a text is, it stays. ``lang_col``, which must be one of
    the columns, then names the language that the text was found to be in. When no
    language was learned, it keeps its values."""
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, place = batch.column(text_col).to_pylist(), batch.schema.get_field_index(lang_col)
            found = [name for name, _ in identify(texts, model)]
            if model.languages:
                batch = batch.set_column(place, batch.schema.field(place), pa.array(found, batch.schema.field(place).type))
            yield batch.filter(pa.array([name != UNDETERMINED or any(map(str.isalpha, text or ""))
                                         for text, name in zip(texts, found)], pa.bool_()))

    return map_batches(docs, docs.schema, work)


def model_of_documents(docs: DataFrame) -> LanguageModel:
    """Learn from a bounded sample of the documents with a known language, leaving out
    the fifth of all ids that is held out for measuring accuracy.

    The texts are taken whole. Those with over a quarter of the characters that a language
    may have are not drawn, so that each is learned from several."""
    size = F.length("text")
    known = docs.where(id_remainder("doc_id", 5) != 0).where(size <= SAMPLE_CHARS // 4)
    sample = class_sample(known.select("doc_id", "lang", size.alias("size")), "doc_id", "lang", SAMPLE_ROWS)
    so_far = F.sum("size").over(Window.partitionBy("lang").orderBy("draw", "doc_id"))
    ids = [row["doc_id"] for row in sample.withColumn("so_far", so_far).where(F.col("so_far") <= SAMPLE_CHARS).collect()]
    texts = known.where(F.col("doc_id").isin(ids)).select("lang", "text", "doc_id").dropna().dropDuplicates(["doc_id"])
    return learn_languages([(row["lang"], row["text"]) for row in texts.orderBy("doc_id").collect()])


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document: ``doc_id``, ``held_out`` (not learned from),
    ``lang_pred`` and ``score``. Null texts and texts without a letter are ``und``."""
    docs = read_table(spark, root, "documents")
    return predict_languages(docs, model_of_documents(docs)).select(
        "doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")
