"""Results of the operators over whole stored tables, column by column, against plain Python
over the same rows. One of the folders holds nulls, repeated rows and repeated ids."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from test_text_operators import _plain_by_regex
from tokenizers import Tokenizer

from ledgerloom.llm import mixing, personal_data, sharding, simhash, token_counts, vector_search

KINDS = ["email", "ip", "card", "phone"]


@pytest.fixture(params=["sf0.001", "odd"], scope="module")
def root(request, data_dir) -> str:
    return str(data_dir / request.param)


def _documents(spark, root):
    return [tuple(r) for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()]


def _rows(df, *columns) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def test_personal_data_of_a_table(spark, root):
    found = personal_data.document_personal_data(spark, root)
    want = Counter()
    for doc_id, text in _documents(spark, root):
        spans = ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in _plain_by_regex(text or ""))
        want[doc_id, hashlib.sha256(spans.encode()).hexdigest()] += 1
    assert _rows(found, "doc_id", "base_sha256") == want
    for row in found.collect():
        kinds = Counter(span.split(":")[0] for span in row.spans.split(",") if span)
        assert [kinds[k] for k in KINDS] == [row[f"n_{k}"] for k in KINDS]


def test_token_counts_of_a_table(spark, root):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    want = Counter()
    for doc_id, text in _documents(spark, root):
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        want[doc_id, len((text or "").encode()), n, n > 2048] += 1
    assert _rows(token_counts.document_token_counts(spark, root), "doc_id", "n_bytes", "n_tokens", "over_limit") == want


def test_shards_of_a_table(spark, root):
    found = sharding.document_shards(spark, root).collect()
    want = Counter((d, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for d, t in _documents(spark, root))
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in found) == want
    slots = defaultdict(list)
    for row in found:
        slots[row.shard].append(row.slot)
    assert set(slots) <= set(range(40)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {(r.law, r.grown_shard) for r in found} == {("bytes", None)}


def test_fingerprints_of_a_table(spark, root):
    prints = {}
    docs = _documents(spark, root)
    for doc_id, text in docs:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^ \t-\r]+", lowered)
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = np.array([xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64)
        bits = [int((hashes >> np.uint64(b) & np.uint64(1)).sum()) * 2 > len(hashes) for b in range(64)]
        prints.setdefault(sum(1 << b for b, on in enumerate(bits) if on), set()).add(doc_id)
    values = np.array(list(prints), np.uint64)
    group = {v: {v} for v in prints}
    for value in prints:
        for other in values[np.bitwise_count(values ^ np.uint64(value)) <= 2].tolist():
            if group[value] is not group[other]:
                merged = group[value] | group[other]
                group.update((v, merged) for v in merged)
    # An id of several rows links the groups of its rows only where their fingerprints are close.
    smallest = {v: min((d for w in group[v] for d in prints[w] if d is not None), default=None) for v in prints}
    want = {(d, f"{v:016x}", smallest[v]) for v, ids in prints.items() for d in ids}
    found = _rows(simhash.document_near_duplicates(spark, root), "doc_id", "fingerprint", "component_id")
    assert set(found) == want and sum(found.values()) == len(docs)


def test_nearest_vectors_of_a_table(spark, root):
    vectors = []
    for row in spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding").collect():
        if row.vec_id is not None and row.embedding and all(x is not None and math.isfinite(x) for x in row.embedding):
            vectors.append((row.vec_id, np.floor(np.array(row.embedding, float) * 1024).astype(np.int64)))
    ids = np.array([i for i, _ in vectors])
    numbers = np.stack([v for _, v in vectors])
    want = Counter()
    asked = [(i, v) for i, v in vectors if i % 100 == 0]
    if len({i for i, _ in asked}) < len(asked) or len(set(ids.tolist())) < len(ids):
        pytest.skip("repeated vector ids have no single ranking")
    for query, vector in asked:
        scores = numbers @ vector
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:10]
        want.update((query, rank, int(ids[i]), int(scores[i])) for rank, i in enumerate(order, 1))
    assert _rows(vector_search.nearest_embeddings(spark, root), "query_id", "rank", "vec_id", "score") == want


def test_posteriors_equal_brute_force(spark):
    texts = {"a": ["red apple pie", "green apple, red pear"], "b": ["fast car", "red car fast road"], "c": ["wet rain"]}
    rows = [(i, text, domain) for i, (domain, text) in enumerate((d, t) for d, ts in texts.items() for t in ts)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(9, "red rain, fast apple zebra")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, d) for i, _, d in rows], "doc_id long, domain string")

    def features(text):
        tokens = re.findall(r"\w+|[^\w\s]+", text)
        return {(h - (h >> 63 << 64)) % mixing.FEATURES for h in (xxhash.xxh64_intdigest(t.encode(), 42) for t in tokens)}

    overall = Counter(f for _, text, _ in rows for f in features(text))
    scores = {}
    for domain, own in texts.items():
        counts = Counter(f for text in own for f in features(text))
        total = sum(counts.values()) + mixing.SMOOTHING * sum(overall.values())
        scores[domain] = math.log(len(own) / len(rows)) + sum(
            math.log((counts[f] + mixing.SMOOTHING * overall[f]) / total)
            for f in features("red rain, fast apple zebra") if overall[f])
    weights = {d: math.exp(s - max(scores.values())) for d, s in scores.items()}
    model = mixing.learn_domains(docs, labels)
    found = mixing.with_posteriors(docs, model).where("doc_id = 9").first()
    assert found.tokens == 6 and list(model) == sorted(texts)
    assert found.p == pytest.approx([weights[d] / sum(weights.values()) for d in sorted(texts)])


def test_rows_without_an_id_are_drawn_one_by_one(spark):
    docs = spark.createDataFrame([(None, "same text")] * 2000, "doc_id long, text string").repartition(5)
    labels = spark.createDataFrame([], "doc_id long, domain string")
    mixed = mixing.mix_documents(docs, labels, {}, tokens=2000.0)
    assert 850 < mixed.agg(F.sum("mix.copies")).first()[0] < 1150
