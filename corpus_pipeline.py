"""From raw documents to training shards: identify languages, drop near duplicates and
benchmark leaks, mix domains, and deal what is left into shards.

Every stage takes the documents that the stage before it kept. :func:`run` writes the
result of a stage as Parquet in the shared folder and reads it for the next one, so a lost
executor or a stopped run costs one stage at most.

Besides ``doc_id``, ``text`` and ``lang`` the documents may have any columns, which all stages
hand on; only the last one replaces those named ``size``, ``shard`` and ``slot``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import decontamination, language, mixing, sharding, simhash
from ledgerloom.llm.support import read_table, stored

#: Benchmark items with fewer words do not show that a document leaks them.
LEAK_WORDS = 3


def _carrying(docs: DataFrame, work: Callable[[DataFrame], DataFrame], *used: str) -> DataFrame:
    """Apply ``work`` to the columns it uses, with the others packed into one that it hands on,
    so that no name among them can clash with its own. Columns it adds come last."""
    used = ("doc_id", "text", *used)
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    result = work(docs.select(*used, F.struct(F.lit(0).alias("_"), *others).alias("others")))
    added = [c for c in result.columns if c not in used and c != "others"]
    return result.select(*[F.col(c) if c in used else F.col("others")[c].alias(c) for c in docs.columns if c not in added],
                         *added)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any text in a language go; ``lang`` tells the language of the others."""
    model = language.model_of_documents(docs)
    return _carrying(docs, lambda rows: language.keep_identified(rows, model), "lang")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents whose fingerprints link up, one with the smallest id stays."""
    return _carrying(docs, simhash.one_per_group)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item of at least ``LEAK_WORDS`` words go."""
    items = read_table(spark, sf_dir, "benchmark")
    return _carrying(docs, lambda rows: decontamination.without_items(rows, items, min_words=LEAK_WORDS))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Junk and toxic documents are thinned out to their target shares; clean ones stay."""
    labels = mixing.domains(read_table(spark, sf_dir, "labels"))
    return _carrying(docs, lambda rows: mixing.mix_documents(rows, labels, mixing.TARGETS, whole="clean")
                     .where("mix.copies > 0").drop("mix"))


def deal_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their ``size``, ``shard`` and ``slot``."""
    return _carrying(docs, sharding.deal_into_shards)


STAGES = [
    ("identify_language", identify_language),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_benchmark_leaks", drop_benchmark_leaks),
    ("mix_domains", mix_domains),
    ("deal_shards", deal_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
