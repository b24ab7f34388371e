"""The operators on documents, against brute-force versions on rows built here.

All texts are made up for the tests.
"""

import random
import re

import pytest
from pyspark.sql import functions as F

from tillroll.llm.boilerplate_lines import drop_boilerplate_lines
from tillroll.llm.components import connected_components
from tillroll.llm.contamination import find_contamination
from tillroll.llm.id_sets import rows_in, rows_not_in
from tillroll.llm.license_scan import label_licenses
from tillroll.llm.similar_sets import similar_groups

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "so") for b in ("na", "ve", "di", "po", "gu")]
SCHEMA = "doc_id long, text string, source string, lang string, shingle int, bits string"


def _text(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def _frame(spark, texts, ids=None):
    """Documents with extra columns whose names the operators use inside."""
    ids = ids or list(range(1, len(texts) + 1))
    return spark.createDataFrame([(i, t, "site", "xx", 0, "") for i, t in zip(ids, texts)], SCHEMA).repartition(3)


def _shingles(text, k=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def _groups(sets):
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return [g + 1 for g in group]


def test_similar_groups_match_all_pairs(spark):
    rng = random.Random(5)
    texts = [None, "", "  \n", "One two", "one TWO", "one two three", "a b c d e"]
    for _ in range(6):
        base = _text(rng, 90).split()
        for _ in range(12):  # near copies, some of them only just linked or not
            words = list(base)
            for _ in range(rng.randrange(5)):
                words[rng.randrange(90)] = rng.choice(WORDS)
            texts.append(" ".join(words))
    texts += [_text(rng, 3000), texts[20], texts[20]] + ["shared line of common words here " + _text(rng, 9) for _ in range(9)]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(_frame(spark, texts)).collect()}
    sets = [_shingles(t) for t in texts]
    assert got == {i + 1: (len(s), g) for i, (s, g) in enumerate(zip(sets, _groups(sets)))}


def test_similar_groups_with_null_and_repeated_ids(spark):
    texts = ["a b c d e f", "a b c d e f", "x y z x y z", "x y z x y z"]
    got = similar_groups(_frame(spark, texts, [None, 4, 7, 7])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (4, 4), (7, 7), (7, 7)]
    assert similar_groups(_frame(spark, ["x"]).limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(5, 5), (None, 3)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "x long, y long")).collect()))
    assert got == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 160)}


def test_contamination_finds_whole_partial_and_short_items(spark):
    rng = random.Random(2)
    items = [(i, _text(rng, n)) for i, n in enumerate((12, 30, 60, 17), start=1)] + [(5, "solo words"), (6, None), (None, "x y")]
    words = items[2][1].split()
    texts = [_text(rng, 4000) + " " + items[0][1].upper() + ", " + _text(rng, 50), " ".join(words[:50]),
             " ".join(words[:20]), _text(rng, 200), None, "", "so: solo, WORDS!", items[1][1], items[1][1]]
    found = find_contamination(_frame(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    got = {(r.doc_id, r.item_id) for r in found.collect()}
    assert got == {(1, 1), (2, 3), (7, 5), (8, 2), (9, 2)}
    assert find_contamination(_frame(spark, texts), spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_boilerplate_is_relative_to_the_site(spark):
    rows = [(i, "a", f"Menu \nown {i}\n\nMenu") for i in range(20)] + [(100 + i, "b", f"page {i}") for i in range(200)]
    rows += [(400, "b", "Menu\nkept"), (401, None, "x"), (402, "a", None)] + [(500 + i, "b", "copied\ntext") for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("lines", F.lit(1))
    got = {r.doc_id: (r.text, r.dropped) for r in drop_boilerplate_lines(docs, 0.3, 5, dropped_col="dropped").collect()}
    assert got[3] == ("own 3\n", 2)
    assert got[400] == ("Menu\nkept", 0) and got[401] == ("x", 0) and got[402] == (None, 0)
    assert got[510] == ("copied\ntext", 0)  # one page copied many times is no boilerplate
    assert len(got) == len(rows)


def test_boilerplate_spares_the_text_of_near_copies(spark):
    rng = random.Random(3)
    article = [_text(rng, 40) for _ in range(4)]
    rows = []
    for i in range(300):
        lines = list(article) if i < 100 else [_text(rng, 40) for _ in range(4)]
        if i < 100:  # one word of one line differs
            lines[i % 4] = lines[i % 4].replace(" ", f" w{i} ", 1)
        rows.append((i, "a", "\n".join(["Home", *lines, "All about " + "us " * 60])))
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = {r.doc_id: r.text for r in drop_boilerplate_lines(docs).collect()}
    assert got == {i: "\n".join(text.split("\n")[1:-1]) for i, _, text in rows}


def test_boilerplate_goes_from_one_page_in_fifty(spark):
    rng = random.Random(4)
    rows = [(i, "a", ("Read more\n" if i % 50 == 0 else "") + _text(rng, 30)) for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    assert drop_boilerplate_lines(docs).filter("text like '%Read more%'").count() == 0


def test_license_phrases_and_notices(spark):
    texts = ["CC-BY cc by; All rights reserved.", "Licensed under the new Apache License, Version 2.0", None, "",
             "all rights are reserved", "General  Public License " * 3, "accby"]
    got = {r.doc_id: r for r in label_licenses(_frame(spark, texts)).collect()}
    assert [got[i].n_base for i in range(1, 8)] == [3, 0, 0, 0, 0, 3, 0]
    assert (got[1].first_word, got[1].last_word, got[1].base_labels) == (0, 4, "cc-by,reserved")
    assert got[2].labels == "apache-2.0" and 0.7 < got[2].score < 1
    assert (got[3].n_words, got[3].first_word, got[3].labels, got[3].score) == (0, None, "", 0.0)


@pytest.mark.parametrize("column", ["id", "bits"])
def test_rows_by_id_sets(spark, column):
    rows = spark.createDataFrame([(i,) for i in (-40000, -1, 0, 1, 7, 8, 32767, 32768, 10**12)] + [(None,)], f"{column} long")
    ids = spark.createDataFrame([(-1,), (7,), (32768,), (10**12,), (5,), (None,)], "x long")
    assert sorted(r[0] for r in rows_in(rows, column, ids).collect()) == [-1, 7, 32768, 10**12]
    assert {r[0] for r in rows_not_in(rows, column, ids).collect()} == {-40000, 0, 1, 8, 32767, None}
