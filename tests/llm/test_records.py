"""Tokens, packing, token totals, archives, page texts and nearest vectors.

All texts and pages are made up for the tests.
"""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tillroll.llm import token_counts, web_archive
from tillroll.llm.main_text import extract_main_text, main_text
from tillroll.llm.nearest import fit_forest, nearest_vectors, share_needed
from tillroll.llm.packing import pack_documents
from tillroll.llm.tokens import TokenizerFile
from tillroll.workspace import new_work_dir

TEXTS = ["Don't stop—“été,”x <|endoftext|> Y", "x≠y e,́ ###'s 12,5 It's 3rd", None, "", "  <|ENDOFTEXT|>a", "word " * 900]


@pytest.fixture(scope="module")
def tokenizer():
    return TokenizerFile.read(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_packing_is_an_exact_round_trip(spark, tokenizer):
    docs = spark.createDataFrame(list(enumerate(TEXTS)) + [(None, "x")], "doc_id long, text string").repartition(3)
    pieces = pack_documents(docs, tokenizer, length=64).collect()
    plain = Tokenizer.from_str(tokenizer.content)
    for doc_id, text in list(enumerate(TEXTS)) + [(None, "x")]:
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), dtype="<u4").tolist()
        assert ids == plain.encode(text or "", add_special_tokens=False).ids + [1]
        assert {p.doc_tokens for p in own} == {len(ids)} and all(4 * p.length == len(p.ids) for p in own)
    at = 0
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert (p.sequence_id, p.offset) == divmod(at, 64)
        at += p.length
    assert pack_documents(docs.limit(0), tokenizer).count() == 0


def test_token_totals_follow_changes_and_repeats(spark, tokenizer):
    store = new_work_dir(spark, "test-totals")
    schema = "doc_id long, source string, lang string, tokenizer string, tokens long"

    def totals():
        return {(r.source, r.lang): (r.documents, r.tokens) for r in token_counts.token_totals(spark, store).collect()}

    first = spark.createDataFrame([(1, "a", "en", "t", 10), (2, "a", None, "t", 5), (3, "b", "en", "t", 7)], schema)
    assert totals() == {}
    assert token_counts.commit_batch(spark, store, "one", first)
    assert not token_counts.commit_batch(spark, store, "one", first)
    assert totals() == {("a", "en"): (1, 10), ("a", None): (1, 5), ("b", "en"): (1, 7)}
    revised = spark.createDataFrame([(1, "b", "en", "t", 12), (1, "b", "en", "t", 12)], schema)
    token_counts.commit_batch(spark, store, "two", revised, spark.createDataFrame([(2,), (9,)], "doc_id long"))
    assert totals() == {("b", "en"): (2, 19)}


def test_archives_round_trip(spark):
    folder = new_work_dir(spark, "test-archives")
    page = "<p>" + "ä" * 600 + "</p>\r\n\r\n"
    rows = [(1, "http://a/ü x", page), (2, None, page), (5, "http://b", page), (3, "u", "short"), (4, "u", "short"),
            (6, "u", None), (None, "u", page)]
    index = web_archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2), folder)
    got = {r.page_id: r for r in web_archive.read_records(index, folder).collect()}
    assert len(got) == 7
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {1: 5, 2: 5}
    assert got[5].payload == page and got[1].payload is None and got[1].payload_bytes == len(page.encode())
    assert got[6].payload == "" and got[3].payload == "short" and got[None].payload == page
    some = web_archive.read_records(index.filter("page_id in (3, 5)"), folder)
    assert {r.page_id for r in some.collect()} == {3, 5}
    where = index.filter("page_id = 3").first()
    with open(f"{folder.removeprefix('file:')}/{where.file}", "rb") as file:  # readable as plain WARC
        file.seek(where.offset)
        assert zlib.decompress(file.read(where.length), 31).startswith(b"WARC/1.1\r\nWARC-Type: response")


def test_main_text_keeps_the_article_only(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body><header><h1>Site</h1></header>
    <nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies, many of them, all day.</div>
    <div id=content><h2>Head &amp; line</h2><p>One,
      two <b>bold<br>next<p>Three &eacute;</p><form><p>Your name, please</p></form><script>var a="<p>no</p>";</script>
    <div class=comments><p>First comment, a long one, with commas, to be sure.</p></div></div>
    <div class="sidebar"><p>Other, stories, here</p></div><footer>(c)</footer>"""
    assert main_text(page) == "Head & line\nOne, two bold next\nThree é"
    assert main_text("<article>x</article><div class=ad>" + "long, text, " * 50 + "</div>") == "x"
    assert main_text(None) == main_text("") == main_text("<nav>menu</nav>") == ""
    got = extract_main_text(spark.createDataFrame([(1, "<p>a</p>"), (2, None)], "page_id long, html string")).collect()
    assert sorted(map(tuple, got)) == [(1, "a"), (2, "")]


def test_nearest_vectors_recall_and_ties(spark):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((3000, 24)) * rng.uniform(0.5, 2, (3000, 1))
    x[100:140] = x[50] * 3  # copies of one long vector
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(9001, None), (9002, [0.0] * 24), (9003, [float("nan")] * 24),
                                                         (9004, [None] * 24), (9005, [1.0]), (None, x[0].tolist())]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_vectors(vectors, vectors.filter("vec_id % 50 = 0"), k=10).collect()
    hits = 0
    for q in range(0, 3000, 50):
        own = sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)
        scores = x @ x[q]
        scores[q] = -np.inf
        best = np.lexsort((np.arange(3000), -scores.round(9)))[:10]
        hits += len(set(best.tolist()) & {r.vec_id for r in own})
        assert [r.rank for r in own] == list(range(1, 11))
        assert np.allclose([r.score for r in own], [x[r.vec_id] @ x[q] for r in own])
    assert hits >= 0.9 * 600
    assert [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == 50] == list(range(100, 110))


def test_clustered_vectors_need_a_small_search():
    rng = np.random.default_rng(4)
    loose = rng.standard_normal((5000, 32))
    tight = np.repeat(rng.standard_normal((100, 32)), 50, axis=0) + 0.1 * rng.standard_normal((5000, 32))
    shares = []
    for x in (tight, loose):
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        shares.append(share_needed(fit_forest(x, 1.0, 8), x, 20, 0.95))
    assert shares[0] <= 0.2 < shares[1]


def test_token_counts_of_odd_texts(spark, tokenizer):
    rows = [(i, "s", None if i % 2 else "en", t) for i, t in enumerate([*TEXTS, "long words " * 100_000])] + [(None, None, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, text string").selectExpr("*", "1 as tokens", "2 as sign")
    plain = Tokenizer.from_str(tokenizer.content)
    got = {r.doc_id: (r.source, r.lang, r.tokens) for r in token_counts.count_tokens(docs, tokenizer).collect()}
    assert got == {i: (s, lang, len(plain.encode(t or "", add_special_tokens=False).ids)) for i, s, lang, t in rows}
    assert token_counts.count_tokens(docs.limit(0), tokenizer).count() == 0
