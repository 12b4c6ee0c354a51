"""Operators on single texts: language, quality, personal data, token counts, page text."""

from __future__ import annotations

import os
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import language, page_text, personal_data, quality, token_counts
from ledgerloom.llm.support import class_sample

DOCS = "doc_id long, text string, score string, lang_pred int, lang string"  # with clashing extra columns
ODD_TEXTS = [None, "", " \n\t", "7!? 8", "the cat", "the cat", "ab" * 60_000]

SAMPLES = [("en", "the house and the garden were quiet that morning when they came home"),
           ("de", "das haus und der garten waren an diesem morgen still als sie heimkamen"),
           ("xx", "123 456")]


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, None) for i, t in enumerate(texts)], DOCS)


def test_languages_of_odd_texts(spark):
    model = language.learn_languages(SAMPLES)
    assert model.languages == ["de", "en"]
    texts = [*ODD_TEXTS, "WHEN they came home, the garden", "als sie heimkamen war der garten"]
    rows = sorted(language.predict_languages(_docs(spark, texts), model).collect())
    assert [r.lang_pred for r in rows][:4] == ["und"] * 4
    assert [r.lang_pred for r in rows][-2:] == ["en", "de"]
    assert rows[4].lang_pred == rows[5].lang_pred == "en" and all(0 <= r.score <= 1 for r in rows)
    kept = language.keep_identified(_docs(spark, texts), model)
    assert kept.columns == _docs(spark, []).columns
    assert [r.lang for r in sorted(kept.collect())] == [r.lang_pred for r in rows[4:]]
    assert language.predict_languages(_docs(spark, []), model).count() == 0
    assert language.identify(["the"], language.learn_languages([])) == [("und", 0.0)]


def test_documents_stay_when_no_language_is_known(spark):
    docs = _docs(spark, ODD_TEXTS).withColumn("lang", F.lit(None).cast("string"))
    kept = language.keep_identified(docs, language.model_of_documents(docs))
    assert sorted(r.doc_id for r in kept.collect()) == [4, 5, 6]


def test_phrases_are_longest_matches():
    text = "abracadabra abacus"
    model = language.learn_languages([("a", text)])
    learned = re.sub("[^a-z]+", " ", text) + " "
    rng = random.Random(3)
    for _ in range(100):
        new = "".join(rng.choice("abcdrus ") for _ in range(rng.randint(1, 40))).strip() or "a"
        new, phrases, current = re.sub(" +", " ", new), 1, ""
        for c in new:
            if current + c in learned:
                current += c
            else:
                phrases, current = phrases + 1, c if c in learned else ""
        assert language._phrases([new], model)[0][0, 0] == phrases


def test_held_out_language_accuracy(spark, sf001):
    known = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, sf001).where("held_out").join(known, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_held_out_quality(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    found = quality.document_quality(spark, sf001).where("held_out").join(labels, "doc_id")
    assert found.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.93


def test_quality_of_odd_texts(spark):
    model = quality.learn_quality([(1, "a quiet house by the sea"), (0, "BUY!!! NOW!!!")] * 8)
    rows = sorted(quality.score_documents(_docs(spark, [*ODD_TEXTS, "quiet sea", "NOW!!!"]), model).collect())
    assert all(0 <= r.score <= 1 for r in rows) and rows[-2].score > rows[-1].score
    assert rows[0].score == rows[1].score and rows[4].score == rows[5].score
    assert quality.learn_quality([(1, "only one kind")] * 5) is None and quality.score("x", None) == 0.5


def _plain_by_regex(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        found += [(m.start(), 1, m.end())] * all(int(x) < 256 for x in m[0].split("."))
    for m in re.finditer(r"[0-9]([ -]?[0-9])+", text):
        digits = [int(c) for c in re.sub("[ -]", "", m[0])][::-1]
        total = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits))
        found += [(m.start(), 2, m.end())] * (14 <= len(digits) <= 19 and total % 10 == 0)
    for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text):
        found += [(m.start(), 3, m.end())] * (10 <= len(re.sub("[^0-9]", "", m[0])) <= 15)
    return sorted(found)


def test_plain_personal_data_equals_regular_expressions():
    rng = random.Random(1)
    for _ in range(20_000):
        text = "".join(rng.choice("a1-.@+ (9_0") for _ in range(rng.randint(1, 40)))
        assert personal_data.find_plain(text) == _plain_by_regex(text), text
    assert personal_data.find_plain("1" * 200_000 + "a" * 200_000) == []


@pytest.mark.parametrize("text, kind", [  # all made up
    ("john [at] example [dot] com", 0), ("john dot doe at mail dot example dot org", 0), ("аnna@exаmple.com", 0),
    ("192 dot 168 dot 0 dot 1", 1), ("one nine two dot one six eight dot zero dot one", 1), ("４５３９１４８８０３４３６４６７", 2), ("+one two three four five six seven eight nine zero", 3)])
def test_disguised_personal_data_maps_to_the_source(text, kind):
    source = f"ñ write {text} today"
    base = personal_data.find_plain(source)
    assert personal_data.find_disguised(source, base) == [(8, kind, 8 + len(text))]


@pytest.mark.parametrize("text, plain", [  # all made up
    ("jоhn@example.com", (2, 0, 16)), ("john dot doe@example.com", (9, 0, 24))])
def test_partly_disguised_addresses_are_found_whole(text, plain):
    assert personal_data.find_plain(text) == [plain]
    assert personal_data.find_disguised(text, [plain]) == [(0, 0, len(text))]


def test_long_texts_take_linear_time():
    blanks, n = " " * 1_000_000, 100_000
    texts = ["“" + blanks + "(" + blanks + "at", "one " * n, "a dot " * n, "x at " * n, "(at) " * n, "é a@b.cd " * n, "+1 " * n,
             "jоhn@example.com " * n]
    for text in texts:
        began = time.time()
        personal_data.find_disguised(text, personal_data.find_plain(text))
        assert time.time() - began < 10, text[:20]


def test_personal_data_of_odd_texts(spark):
    rows = sorted(personal_data.find_personal_data(_docs(spark, [*ODD_TEXTS, "a@b.c 1.2.3.4"])).collect())
    assert {r.spans for r in rows[:-1]} == {""} and rows[-1].spans == "email:0:5,ip:6:13"
    assert (rows[-1].n_email, rows[-1].n_ip, rows[-1].n_card) == (1, 1, 0)


def test_token_counts_equal_the_tokenizer(spark, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_counts, "COMMON", 3)  # so that most words take the join
    for name in (token_counts.TOKENIZER_FILE, "byte_bpe_50k.json"):
        path = os.path.join(os.environ["TOKENIZER_DIR"], name)
        texts = [*ODD_TEXTS[:-1], "ab" * 500, "a<|endoftext|>b", "J̌ İx don't ''s 12 é\x1cé", "Plain words, and more."]
        found = dict(map(tuple, token_counts.count_tokens(_docs(spark, texts), path).collect()))
        library = Tokenizer.from_file(path)
        assert found == {i: len(library.encode(t or "", add_special_tokens=False)) for i, t in enumerate(texts)}


def test_tokens_of_rows_with_repeated_and_null_ids(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "COMMON", 1)
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE)
    rows = [(1, "the cat sat"), (1, "the cat sat"), (1, "the"), (None, "the cat"), (None, None)]
    found = token_counts.measure_texts(spark.createDataFrame(rows, "doc_id long, text string"), path).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_tokens) for r in found) == [
        (0, 0, 0), (0, 7, 2), (1, 3, 1), (1, 11, 3), (1, 11, 3)]


def test_main_text():
    page = ("<html><head><title>t</title></head><body><nav>n</nav><div class='ad'>x</div><article><h1>A&amp;B</h1><p>one"
            "<b>two</b>\n three<br>four<p>five</article><aside>s</aside><section id=comments><article>no</article></section>")
    assert page_text.main_text(page) == "A&B onetwo three four five"
    assert [page_text.main_text(t) for t in (None, "", "plain &lt;b&gt;", "<p>cut <a href='")] == ["", "", "plain <b>", "cut"]


@pytest.mark.parametrize("wrapper", ["class='site has-sidebar'", "class=no-comments", 'class="post share-enabled"',
                                     "id=widget", "class='page sidebar'", "role=banner"])
def test_a_wrapper_does_not_take_the_article_along(wrapper):
    for tag in ("article", "main"):
        page = f"<body><div>Logo</div><div {wrapper}><{tag}><p>The text of the page.</{tag}><div class='sidebar'>s</div></div>"
        assert page_text.main_text(page) == "The text of the page."


def test_comments_are_not_the_article():
    comments = "<article>A first comment, rather long</article><article>Another comment</article>"
    for name in ("comments", "comments-area", "site-footer"):
        assert page_text.main_text(f"<div>Short story.</div><section class='x {name}'>{comments}</section>") == "Short story."


def test_template_of_a_site_goes_and_copies_stay(spark):
    box = "<div>Our shop is open</div>"
    pages = [(i, f"http://a.example/{i}", f"<body>{box}<p>text {i}</p>") for i in range(6)]
    pages += [(10 + i, "http://b.example/x", f"<body>{box}<p>same</p>") for i in range(6)]  # copies of one page
    pages += [(20, None, None), (21, "no url", f"<body>{box}")]
    found = {r.page_id: r.text for r in page_text.extract_pages(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert all(found[i] == f"text {i}" and found[10 + i] == "Our shop is open same" for i in range(6))
    assert (found[20], found[21]) == ("", "Our shop is open")


def test_content_that_recurs_on_a_site_stays(spark):
    table, body = "<table><tr><td>Sizes and prices</table>", "<div>The same long report.</div>"
    pages = [(i, "http://a.example/", f"<article><p>A text of its own, number {i}{table if i < 5 else ''}</article>")
             for i in range(60)]
    pages += [(100 + i, "http://b.example/", f"<article><h1>Headline {i}</h1>{body}</article>") for i in range(5)]
    pages += [(200 + i, "http://c.example/", f"<body><h1>Headline {i}</h1>{body}") for i in range(5)]
    pages += [(300 + i, "http://d.example/", f"<body><p>By author {i}</p><div>{'word ' * 50}</div>") for i in range(5)]
    found = {r.page_id: r.text for r in page_text.extract_pages(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    for i in range(5):
        assert found[i] == f"A text of its own, number {i} Sizes and prices"
        assert found[100 + i] == found[200 + i] == f"Headline {i} The same long report."
        assert found[300 + i] == f"By author {i} " + " ".join(["word"] * 50)


def test_samples_are_bounded_whole_and_alike_for_any_partitioning(spark):
    rows = [(i, "a" if i % 50 else "b", "word " * 50) for i in range(5000)] + [(None, "a", "x"), (1, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    samples = [{(r.doc_id, r.lang) for r in class_sample(docs.repartition(n), "doc_id", "lang", 60).collect()} for n in (1, 40)]
    assert samples[0] == samples[1]
    assert [sum(label == x for _, label in samples[0]) for x in "ab"] == [60, 60]


@pytest.mark.parametrize("name", ["class='user-comments'", "class='comment-thread dark'", "id=respond"])
def test_comments_inside_the_article_go(name):
    page = f"<article><p>The story.</p><div {name}><div>Nice!</div><div>I agree</div></div></article>"
    assert page_text.main_text(page) == "The story."


def test_signs_inside_quoted_attributes_are_markup():
    assert page_text.main_text('<p>See <img alt="a > b" src=\'<x>\'> here, it\'s <b it\'s>good</b>') == "See here, it's good"


def test_many_articles_in_a_comment_block_take_linear_time():
    page = "<div class=comments>" + "<div class=comment><article>a</article></div>" * 20_000 + "</div>"
    began = time.time()
    page_text.main_text(page)
    assert time.time() - began < 10


def test_template_counts_equal_brute_force(spark):
    """Boxes on random pages of one site: those on at least five pages and a tenth of them go,
    also from rows that repeat an id or have none."""
    rng = random.Random(6)
    boxes = [f"<div>Box {chr(65 + b)} {'x' * b * 9}</div>" for b in range(12)]
    held = [{b for b in range(12) if rng.random() < b / 20} for _ in range(80)]
    texts = [f"Page {i} tells a story of its own, which is longer than any box." for i in range(80)]
    pages = [(i // 2 if i % 3 else None, "http://a.example/", f"<body><p>{texts[i]}</p>{''.join(boxes[b] for b in sorted(held[i]))}")
             for i in range(80)]
    count = [sum(b in h for h in held) for b in range(12)]
    want = sorted(" ".join([texts[i], *[re.sub("<.*?>", "", boxes[b]).strip() for b in sorted(held[i]) if count[b] < 8]])
                  for i in range(80))
    found = page_text.extract_pages(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert sorted(r.text for r in found.collect()) == want
