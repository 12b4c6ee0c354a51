"""Token counts per document without tokenizing every document.

A tokenizer cuts a text into pre-tokens, mostly words, and each of these into pieces.
How many pieces a pre-token has does not depend on where it stands. So every distinct
pre-token of the corpus is cut once, and a document's count is the sum of its pre-token
frequencies times these numbers. Token ids are never kept.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import compress, repeat
from operator import is_

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm.support import map_batches, read_table, stored

TOKENIZER_FILE = "word_bpe_49k.json"
TOKEN_LIMIT = 2048

#: The most frequent pre-tokens, up to this many of up to this length, are sent to every
#: task. Only the others of a document are joined by a shuffle.
COMMON = 100_000
COMMON_CHARS = 32

#: Words whose pre-tokens a task remembers.
KNOWN_WORDS = 200_000


#: Letters whose lower case and composed form are single letters too, and a sign after them.
_PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")


class PreTokens:
    """Cuts texts into pre-tokens, and pre-tokens into pieces, as the tokenizer would."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        special = [t["content"] for t in json.loads(definition).get("added_tokens", [])]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.known: dict[str, list[str]] = {}
        self.by_word = self._cut("a b") == self._cut("a") + self._cut("b")
        self.letters = {ord(c): "".join(self._cut(c)) for c in "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"}
        self.plain_words = (self.by_word and self._cut("Ab.") == ["ab", "."]
                            and self._cut("ÉßAb,") == ["éßab".translate(self.letters), ","])

    def _cut(self, part: str) -> list[str]:
        if self.tokenizer.normalizer:
            part = self.tokenizer.normalizer.normalize_str(part)
        return [word for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(part)]

    def cut(self, word: str) -> list[str]:
        """The pre-tokens of a word found by :meth:`words`."""
        if self.plain_words and (plain := _PLAIN_WORD.fullmatch(word)):
            core = plain[1].lower()
            core = core if core.isascii() else core.translate(self.letters)
            return [core, plain[2]] if plain[2] else [core]
        if (found := self.known.get(word)) is None:
            found = self._cut(word)
            if len(word) <= COMMON_CHARS:
                if len(self.known) >= KNOWN_WORDS:
                    self.known.clear()
                self.known[word] = found
        return found

    def words(self, text: str | None) -> tuple[list[str], int]:
        """The words of a text, and the number of special tokens in it.

        A word is what can be cut on its own: text between blanks where the tokenizer drops
        white space, else all text between special tokens."""
        parts = self.special.split(text or "") if self.special else [text or ""]
        if not self.by_word:
            return parts, len(parts) - 1
        return " ".join(parts).replace("\n", " ").split(" "), len(parts) - 1

    def pieces(self, pretoken: str) -> int:
        return len(self.tokenizer.model.tokenize(pretoken))


def piece_counts(docs: DataFrame, definition: str, text_col: str = "text") -> DataFrame:
    """``pretoken``, its number of ``pieces`` and how often it occurs, ``n``, for every distinct
    pre-token of the texts."""
    def collect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter = PreTokens(definition)
        for batch in batches:
            seen: Counter = Counter()
            words: Counter = Counter()
            for text in batch.column(0):
                words.update(cutter.words(text.as_py())[0])
            for word, n in words.items():
                for pretoken in cutter.cut(word):
                    seen[pretoken] += n
            yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())],
                                             ["pretoken", "n"])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter = PreTokens(definition)
        for batch in batches:
            counts = [cutter.pieces(word.as_py()) for word in batch.column(0)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts, pa.int64())], ["pretoken", "n", "pieces"])

    distinct = map_batches(docs.select(text_col), "pretoken string, n long", collect).groupBy("pretoken").agg(
        F.sum("n").alias("n"))
    return stored(map_batches(distinct, "pretoken string, n long, pieces long", cut), "pretokens")


def common_pretokens(vocabulary: DataFrame) -> dict[str, int]:
    """The pieces of the most frequent pre-tokens, at most about ``COMMON``. A quantile of
    the frequencies comes first, so that only these reach the driver, however many partitions
    hold others."""
    short = vocabulary.where(F.length("pretoken") <= COMMON_CHARS)
    distinct = short.count()
    least = 0
    if distinct > COMMON:
        least = short.agg(F.percentile_approx("n", 1 - COMMON / distinct, 100_000)).first()[0]
    return dict(map(tuple, short.where(F.col("n") > least).select("pretoken", "pieces").collect()))


def measure_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, ``n_bytes``, ``n_tokens``) per row of ``docs``: the size of the text in UTF-8
    and its tokens, as the library's tokenizer at ``tokenizer_path`` counts them without adding
    special tokens. Special strings inside a text are one token each. A null text has no
    bytes and no tokens. Rows are counted one by one, also when their id is null or repeated."""
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    n_bytes = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
    docs = docs.select(F.monotonically_increasing_id().alias("row"), F.col(text_col).alias("text"),
                       F.col(id_col).alias("id"), n_bytes.alias("n_bytes"))
    vocabulary = piece_counts(docs, definition)
    common = common_pretokens(vocabulary)

    def sum_common(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter = PreTokens(definition)
        known: dict[str, int] = {}  # pieces of words whose pre-tokens are all common
        for batch in batches:
            rows: list[tuple] = []  # index in the batch, pre-token, number
            whole: list[int | None] = []  # the index again, in the one row that has the id and the size
            for doc, text in enumerate(batch.column(1)):
                words, total = cutter.words(text.as_py())
                found = list(map(known.get, words))
                total += sum(filter(None, found))
                for word, n in Counter(compress(words, map(is_, found, repeat(None)))).items():
                    pretokens = cutter.cut(word)
                    pieces = sum(common.get(pretoken, 0) for pretoken in pretokens)
                    rare = [(doc, pretoken, n) for pretoken in pretokens if pretoken not in common]
                    rows += rare
                    if not rare and len(word) <= COMMON_CHARS:
                        if len(known) >= KNOWN_WORDS:
                            known.clear()
                        known[word] = pieces
                    total += n * pieces
                whole.extend([None] * (len(rows) - len(whole)))
                rows.append((doc, None, total))
                whole.append(doc)
            owners, pretokens, numbers = zip(*rows) if rows else ((), (), ())
            once = pa.array(whole, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owners, pa.int64())), batch.column(2).take(once), batch.column(3).take(once),
                 pa.array(pretokens, pa.string()), pa.array(numbers, pa.int64())], ["row", "id", "n_bytes", "pretoken", "n"])

    kind = docs.schema["id"].dataType.simpleString()
    counted = stored(map_batches(docs, f"row long, id {kind}, n_bytes long, pretoken string, n long", sum_common),
                     "frequencies")
    rare = (counted.where(F.col("pretoken").isNotNull()).join(vocabulary.select("pretoken", "pieces"), "pretoken")
            .select("row", "id", "n_bytes", (F.col("n") * F.col("pieces")).alias("n")))
    return (counted.where(F.col("pretoken").isNull()).select("row", "id", "n_bytes", "n").union(rare)
            .groupBy("row").agg(F.max("id").alias(id_col), F.max("n_bytes").alias("n_bytes"), F.sum("n").alias("n_tokens"))
            .drop("row"))


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``n_tokens`` of every row, see :func:`measure_texts`."""
    return measure_texts(docs, tokenizer_path, id_col, text_col).select(id_col, "n_tokens")


def document_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``TOKEN_LIMIT`` tokens)
    of every document. The tokenizer's folder defaults to the setting TOKENIZER_DIR."""
    docs = read_table(spark, root, "documents")
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return measure_texts(docs, path).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
