"""The language model against a plain one, and the limits that follow from it.

All texts are made up for the tests.
"""

import math
import random
from collections import Counter

import pytest

from tillroll.llm.language_quality import rate_documents, surprise

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "so") for b in ("na", "ve", "di", "po", "gu")]
SCHEMA = "doc_id long, text string, lang string"


def _text(rng, n, words=WORDS):
    text = rng.choices(words, weights=[1 / (1 + i) for i in range(len(words))], k=n)
    return " ".join(w for w, before in zip(text, [None, *text], strict=False) if w != before)


def _said(text):
    """The words of a text with a mark for repeated ones."""
    words = text.lower().split()
    return ["(again)" if i and w == words[i - 1] else w for i, w in enumerate(words)]


def _discounts(counts):
    n = [max(1, sum(c == i for c in counts)) for i in range(1, 5)]
    y = n[0] / (n[0] + 2 * n[1])
    return [0, *(min(max(i - (i + 1) * y * n[i] / n[i - 1], 0.05), i - 0.05) for i in (1, 2, 3))]


def _plain(trusted, texts, frequent=None):
    """Mean surprise of each text by a Kneser-Ney model without pairs seen once.
    Words beyond the ``frequent`` first share a place in pairs."""
    words = Counter(w for t in trusted for w in t.lower().split())
    known = {w for w, _ in words.most_common(frequent)}
    others = {w: n for w, n in words.items() if w not in known}
    other_off = _discounts(others.values())
    unseen = sum(other_off[min(n, 3)] for n in others.values()) / sum(others.values()) / (len(others) + 1) if others else 1

    def symbols(text):
        return [w if w in known or w == "(again)" else "(other)" for w in _said(text)]

    def among_others(word):
        n = others.get(word, 0)
        return (n - other_off[min(n, 3)]) / max(1, sum(others.values())) + unseen

    pairs = Counter((a, b) for t in trusted for a, b in zip(["(start)", *symbols(t)], symbols(t), strict=False))
    after = Counter(b for _, b in pairs)
    off, single_off = _discounts(pairs.values()), _discounts(after.values())
    total = sum(after.values())
    freed = sum(single_off[min(c, 3)] for c in after.values()) / total / (len(known) + 3)

    def single(word):
        count = after[word]
        return (count - single_off[min(count, 3)]) / total + freed

    def p(before, word):
        context = {b: n for (a, b), n in pairs.items() if a == before}
        held = {b: n - off[min(n, 3)] for b, n in context.items() if n > 1}
        size = sum(context.values())
        rest = 1 - sum(held.values()) / size if size else 1
        return held.get(word, 0) / max(size, 1) + rest * single(word)

    means = []
    for text in texts:
        said = symbols(text)
        surprises = sum(-math.log(p(a, b)) for a, b in zip(["(start)", *said], said, strict=False))
        surprises -= sum(math.log(among_others(w)) for w, symbol in zip(_said(text), said, strict=True) if symbol == "(other)")
        means.append(surprises / max(1, len(said)))
    return means


@pytest.mark.parametrize("known", [4, 1024])
def test_against_a_plain_model(spark, monkeypatch, known):
    monkeypatch.setattr("tillroll.llm.language_quality.KNOWN_PAIRS", known)  # few pairs known to all tasks, or all
    rng = random.Random(4)
    trusted = [_text(rng, 40) for _ in range(60)] + ["so so so lo lo"]
    texts = trusted[:5] + [_text(rng, 300), "unseen words kana lona", "Kana kana kana", "kana " * 700 + "love", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").selectExpr("*", "'xx' as lang").repartition(3)
    got = {r.id: r.mean for r in surprise(docs, spark.createDataFrame([(t,) for t in trusted], "text string")).collect()}
    assert [got[i] for i in range(len(texts))] == pytest.approx(_plain(trusted, texts), abs=1e-5)


def test_less_frequent_words_keep_their_own_counts(spark, monkeypatch):
    monkeypatch.setattr("tillroll.llm.language_quality.FREQUENT_WORDS", 3)
    trusted = ["kana love midi"] * 9 + ["kana rupo love", "rupo midi tegu"] * 3 + ["kana sona love sodi", "tegu", "rupo kana"]
    texts = ["kana rupo love", "kana sona love", "kana unseen love", "rupo rupo tegu sodi", "midi", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").selectExpr("*", "'xx' as lang")
    got = {r.id: r for r in surprise(docs, spark.createDataFrame([(t,) for t in trusted], "text string")).collect()}
    assert [got[i].mean for i in range(len(texts))] == pytest.approx(_plain(trusted, texts, 3), abs=1e-5)
    assert got[0].mean < got[1].mean < got[2].mean and got[0].singly < got[1].singly < got[2].singly


def test_rejects_noise_and_repeated_words(spark):
    rng = random.Random(1)
    good = [_text(rng, rng.randrange(5, 400)).capitalize() + "." for _ in range(300)] + [_text(rng, 60_000)]
    noise = ["!! ".join(_text(rng, 80).upper().split()), "*** ".join(_text(rng, 80).split()), "kana " * 80, "sogu " * 500]
    rows = [(i, t, None if i % 3 else "xx") for i, t in enumerate(good + noise + [None, "", "  "])] + [(None, "kana", "xx")]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as n", "2 as block", "3 as accepted")
    trusted = spark.createDataFrame([(i,) for i in range(250)] + [(None,)], "doc_id long")
    rated = rate_documents(docs, trusted).collect()
    assert {r.doc_id for r in rated if not r.accepted} == {301, 302, 303, 304}
    assert len(rated) == len(rows)
    assert rate_documents(docs, trusted.limit(0)).filter("not accepted and doc_id <= 300").count() == 0
    assert rate_documents(docs.limit(0), trusted).count() == 0


def test_keeps_clean_texts_of_a_language_without_trusted_ones(spark):
    rng = random.Random(2)
    other = [a + b + c for a in ("zqu", "xÿj", "wkö") for b in ("ypf", "vhü", "jjx") for c in ("qz", "kw", "ßv")]
    common = [_text(rng, rng.randrange(50, 200)) for _ in range(900)]
    rare = [_text(rng, rng.randrange(50, 200), other) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "xx" if i < 900 else "yy") for i, t in enumerate(common + rare)], SCHEMA)
    trusted = spark.createDataFrame([(i,) for i in range(900)], "doc_id long")
    assert rate_documents(docs, trusted).filter("not accepted").count() == 0
