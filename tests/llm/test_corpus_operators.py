"""Operators on whole tables against brute force: near duplicates, decontamination, mixing,
shards, vector search, and the pipeline over them."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerloom.llm import components, decontamination, mixing, sharding, simhash, vector_search

DOCS = "doc_id long, text string, size string, mix int, shard int"  # with clashing extra columns


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in enumerate(texts)], DOCS)


def _groups(nodes, linked):
    group = {n: {n} for n in nodes}
    for a, b in linked:
        if group[a] is not group[b]:
            merged = group[a] | group[b]
            group.update((n, merged) for n in merged)
    return {n: min(g) for n, g in group.items()}


def test_components_equal_brute_force(spark):
    rng = random.Random(5)
    edges = [(i, i + 1) for i in range(100, 160)] + [(200, i) for i in range(201, 240)] + [(7, 7)]
    edges += [(rng.randrange(60), rng.randrange(60)) for _ in range(40)]
    found = dict(map(tuple, components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    proper = [e for e in edges if e[0] != e[1]]
    assert found == _groups({n for e in proper for n in e}, proper)


@pytest.mark.parametrize("max_bits, pairwise", [(2, 64), (2, 1), (1, 1), (0, 64)])
def test_close_fingerprints_equal_brute_force(spark, monkeypatch, max_bits, pairwise):
    monkeypatch.setattr(simhash, "PAIRWISE", pairwise)
    rng = random.Random(2)
    values = {rng.getrandbits(64) for _ in range(60)}
    for value in list(values)[:25]:
        for _ in range(6):
            value ^= 1 << rng.randrange(64) ^ (1 << rng.randrange(64) if rng.random() < .5 else 0)
            values.add(value)
    values = sorted(values)
    nodes = spark.createDataFrame([(i, simhash._signed(v)) for i, v in enumerate(values)], "node long, fp long")
    found = [tuple(r) for r in simhash.close_pairs(nodes, max_bits).collect()]
    want = [(a, b) for a in range(len(values)) for b in range(a) if (values[a] ^ values[b]).bit_count() <= max_bits]
    assert _groups(range(len(values)), found) == _groups(range(len(values)), want)


def test_fingerprint_is_the_majority_of_shingle_hashes():
    words = "One two  three\nfour é".encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(3)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 3)
    assert simhash.fingerprint("One two  three\nfour é".encode()) == simhash._signed(want)
    assert simhash.fingerprint(None) == simhash.fingerprint(b" ") == 0
    assert simhash.fingerprint(b"A b") == simhash._signed(xxhash.xxh64_intdigest(b"a b", 42))


def test_one_document_of_a_group_stays(spark):
    docs = _docs(spark, ["a b c d", "x y z w", "A b c  d", None, "", "q"]).union(
        spark.createDataFrame([(None, "a b c d", "x", 1, 2)], DOCS))
    kept = simhash.one_per_group(docs)
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == [0, 1, 3, 5]
    assert kept.where("doc_id is null").count() == 0 and kept.columns == docs.columns
    assert simhash.near_duplicates(_docs(spark, [])).count() == 0


def test_repeated_rows_and_ids_are_duplicates(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (1, "A b c d"), (2, "a b c d"), (3, "x y z w"), (3, "k l m n"),
            (None, "p q r s"), (None, "p q r s"), (None, "x y z w")]
    kept = simhash.one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
    found = sorted((r.doc_id or 0, r.text.lower()) for r in kept.collect())
    assert found == [(0, "p q r s"), (1, "a b c d"), (3, "k l m n"), (3, "x y z w")]


def test_items_in_documents_equal_brute_force(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(40)]
    items = [" ".join(rng.choices(words, k=rng.randint(1, 30))) for _ in range(40)] + ["", "w1 w2", "only here"]
    texts = [None, "", "W1, w2!", *[" ".join(rng.choices(words, k=50)) for _ in range(30)]]
    for item in items[:30]:
        held = item.split()
        held[rng.randrange(len(held))] = rng.choice(words)
        texts.append(" ".join(rng.choices(words, k=200) + held + rng.choices(words, k=50)))

    def runs(text, length):
        w = (text or "").lower().replace(",", "").replace("!", "").split()
        return {tuple(w[i:i + length]) for i in range(len(w) - length + 1)}

    want = {}
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            length = min(5, len(item.split()))
            if length and len(runs(item, length) & runs(text, length)) / len(runs(item, length)) >= 0.8:
                want[d, i] = len(runs(item, length) & runs(text, length)) / len(runs(item, length))
    item_rows = spark.createDataFrame([*enumerate(items), (99, None)], "item_id long, text string")
    found = decontamination.find_items(_docs(spark, texts), item_rows)
    assert {(r.doc_id, r.item_id): r.containment for r in found.collect()} == want and len(want) > 5
    clean = decontamination.without_items(_docs(spark, texts), item_rows)
    assert {r.doc_id for r in clean.collect()} == set(range(len(texts))) - {d for d, _ in want}
    long = [i for i, item in enumerate(items) if len(item.split()) >= 5]
    clean = decontamination.without_items(_docs(spark, texts), item_rows.where(F.col("item_id").isin(long)))
    assert {r.doc_id for r in clean.collect()} == set(range(len(texts))) - {d for d, i in want if i in long}
    assert decontamination.find_items(_docs(spark, texts), item_rows.limit(0)).count() == 0


def test_short_items_and_scripts_without_spaces_are_found_inside_texts():
    items = ["Who wrote Hamlet?", "中国的首都是哪个城市？", "日本で一番高い山は何ですか", "ประเทศไทยมีกี่จังหวัด", "首都"]
    index = decontamination.ItemIndex(list(enumerate(items)))
    assert [i for i, _ in index.search("They asked: who wrote Hamlet, and when?")] == [0]
    for i, item in enumerate(items[1:4], 1):
        assert i in [found for found, _ in index.search(f"前文很长{item}后文也很长")]
    assert index.search("Who ever wrote Hamlet? 首先 都") == []


def test_mix_meets_the_targets(spark):
    texts = ["good calm words here"] * 60 + ["bad noise !! noise"] * 60 + [None, ""]
    docs = _docs(spark, texts)
    labels = spark.createDataFrame([(i, "a" if i < 60 else "b") for i in range(20, 100)], "doc_id long, domain string")
    mixed = mixing.mix_documents(docs, labels, {"a": 0.8, "b": 0.2})
    sums = defaultdict(float)
    for r in mixed.collect():
        assert 0 <= r.mix.rate <= 1 and r.mix.copies in (0, 1) and r.size == "x"
        for domain, p in r.mix.p.items():
            sums[domain] += r.mix.tokens * r.mix.rate * p
    assert sums["a"] / (sums["a"] + sums["b"]) == pytest.approx(0.8, abs=0.01)
    assert {r.mix.copies for r in mixing.mix_documents(docs, labels.limit(0), {"a": 1.0}).collect()} == {1}
    assert mixing.mix_documents(docs.limit(0), labels, {"a": 1.0}).count() == 0


def test_clean_documents_stay_in_any_language_and_length(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = mixing.domains(spark.read.parquet(f"{sf001}/labels.parquet"))
    learned = labels.where("doc_id % 2 = 0")
    mixed = mixing.mix_documents(docs, learned, mixing.TARGETS, whole="clean")
    groups = defaultdict(list)
    for r in mixed.join(labels.where("domain = 'clean'"), "doc_id").where("text is not null").collect():
        groups[r.lang].append(r.mix.rate)
        groups["long" if r.mix.tokens > 1000 else "short"].append(r.mix.rate)
    means = {group: np.mean(rates) for group, rates in groups.items() if len(rates) >= 10}
    assert len(means) >= 5 and min(means.values()) > 0.9, means


def test_a_scarce_domain_does_not_shrink_the_one_taken_whole(spark):
    docs = _docs(spark, ["good calm words here"] * 99 + ["bad noise !! noise"])
    labels = spark.createDataFrame([(i, "a" if i < 99 else "b") for i in range(100)], "doc_id long, domain string")
    mixed = mixing.mix_documents(docs, labels, {"a": 0.5, "b": 0.5}, whole="a")
    assert mixed.where("doc_id < 99 and mix.copies = 1").count() == 99


def test_shards_are_equal_and_gapless(spark):
    texts = ["copy " * 20] * 700 + [f"text {i} " * (i % 30) for i in range(1400)] + [None, ""]
    rows = sharding.deal_into_shards(_docs(spark, texts), 8).collect()
    assert len(rows) == len(texts) and all(r["size"] == 16 + len(texts[r.doc_id] or "") for r in rows)
    slots, sizes = defaultdict(list), defaultdict(int)
    for r in rows:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r["size"]
    assert sorted(slots) == list(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) < 1.05 * min(sizes.values())
    assert sharding.deal_into_shards(_docs(spark, [])).count() == 0


def test_nearest_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 130)
    rng = np.random.default_rng(6)
    vectors = [list(map(float, v)) for v in rng.normal(0, 0.3, (300, 9))] + [[0.25] * 9] * 40 + [[0.0] * 9, [1.0, 2.0]]
    odd = [None, [], [None] * 9, [float("nan")] * 9, [float("inf")] * 9]
    table = spark.createDataFrame([*enumerate(vectors + odd)], "vec_id long, embedding array<double>")
    whole = vector_search.whole_vectors(table)
    found = vector_search.top_k(vector_search.bit_sliced_index(whole), whole.where(F.col("id") % 20 == 0), 10)
    numbers = {i: np.floor(np.array(v) * 1024).astype(int) for i, v in enumerate(vectors)}
    want = set()
    for q in range(0, len(vectors), 20):
        best = sorted((-int(numbers[q] @ v), i) for i, v in numbers.items() if i != q and len(v) == len(numbers[q]))[:10]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert set(map(tuple, found.collect())) == want


def test_pipeline_keeps_columns_and_ends_in_shards(spark, sf0001):
    import corpus_pipeline

    result = corpus_pipeline.run(spark, sf0001)
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    assert result.columns == [*documents.columns, "size", "shard", "slot"]
    assert 0.5 * documents.count() < result.count() < documents.count()


def test_pipeline_carries_columns_with_any_name(spark, sf0001, scratch):
    import corpus_pipeline

    names = ["mix", "range", "cell", "size", "lang_pred", "others", "key", "row", "doc", "fp", "id", "a.b"]
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    docs.withColumns({name: F.concat(F.lit(f"{name} "), "doc_id") for name in names}).write.parquet(
        f"{scratch}/in/documents.parquet")
    for table in ("benchmark", "labels"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").write.parquet(f"{scratch}/in/{table}.parquet")
    result = corpus_pipeline.run(spark, f"{scratch}/in")
    assert result.columns == [*docs.columns, *[n for n in names if n != "size"], "size", "shard", "slot"]
    rows = result.collect()
    assert len(rows) > 100 and all(r[name] == f"{name} {r.doc_id}" for r in rows for name in names if name != "size")
    assert {r["lang"] for r in rows} <= {r["lang"] for r in docs.select("lang").distinct().collect()} - {None}


def test_items_with_equal_texts_are_all_found(spark, monkeypatch):
    items = [("q1", "one two three four five six"), ("q2", "One, two three four five six!"), ("q3", "two three"),
             ("q4", "two three"), ("q5", "six")]
    docs = _docs(spark, ["so one two three four five six it is", "six", "nothing"])
    for size in (decontamination.BLOCK_CHARS, 10):
        monkeypatch.setattr(decontamination, "BLOCK_CHARS", size)
        for kind, ids in (("string", [i for i, _ in items]), ("int", range(5)), ("long", range(5))):
            table = spark.createDataFrame([(i, text) for i, (_, text) in zip(ids, items)], f"item_id {kind}, text string")
            found = {(r.doc_id, r.item_id) for r in decontamination.find_items(docs, table).collect()}
            assert found == {(0, i) for i in ids} | {(1, ids[4])}
        assert [r.doc_id for r in decontamination.without_items(docs, table, min_words=3).collect()] == [1, 2]


def test_equal_rows_without_an_id_fill_all_shards(spark):
    docs = spark.createDataFrame([(None, "the same text")] * 4000, "doc_id long, text string")
    sizes = [r["count"] for r in sharding.deal_into_shards(docs, 8).groupBy("shard").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 1.1 * min(sizes)


def test_equal_texts_share_a_shard(spark, sf001):
    dealt = sharding.document_shards(spark, sf001)
    split = dealt.groupBy("text_crc32").agg(F.count_distinct("shard").alias("n"), F.sum("size").alias("bytes"))
    found = split.where("n > 1").collect()
    largest = dealt.agg(F.max("size")).first()[0]
    assert all(r["bytes"] > largest for r in found)
    assert set(dealt.columns) == {"doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"}
