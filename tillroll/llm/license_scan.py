"""Finds license phrases and notices in texts by voting along diagonals.

Every run of k words of a text is hashed and joined with the runs of the
license templates. A match at word p of the text and word q of a template votes
for the diagonal p - q: a notice quoted word for word has all its votes on one
diagonal, and a word left out or added moves the rest to a neighbouring one.
Neighbouring diagonals are merged, and what they cover together decides whether
the text holds the notice.

Short phrases (``exact``) count only where their words stand consecutively,
which is where one diagonal has every vote.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.keyfilter import key_bitmap, may_match
from tillroll.llm.words import LETTERS_AND_DIGITS, WordReader
from tillroll.workspace import materialize


class Template(NamedTuple):
    label: str
    text: str
    exact: bool = False


# Opening words of well-known public license notices, as their owners publish them.
TEMPLATES = (
    Template("cc-by", "cc by", exact=True),
    Template("gpl", "general public license", exact=True),
    Template("reserved", "all rights reserved", exact=True),
    Template("apache-2.0", "licensed under the apache license version 2 0"),
    Template("mit", "released under the mit license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                    "associated documentation files to deal in the software without restriction"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
                    "provided that the following conditions are met"),
    Template("gpl-3.0", "licensed under the gnu general public license version 3"),
    Template("gpl-notice", "this program is free software you can redistribute it and or modify it under the terms of "
                           "the gnu general public license as published by the free software foundation"),
    Template("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    Template("cc-by-nc", "licensed under cc by nc 4 0"),
    Template("cc-by-sa", "licensed under cc by sa 4 0"),
    Template("cc0", "to the extent possible under law the author has waived all copyright and related or neighboring "
                    "rights to this work"),
    Template("unlicense", "this is free and unencumbered software released into the public domain"),
)

LONGEST_RUN = 3


def _template_runs(spark, templates: Sequence[Template]) -> DataFrame:
    rows = []
    for number, template in enumerate(templates):
        (words,) = WordReader(LETTERS_AND_DIGITS).read(pa.array([template.text]))
        k = min(LONGEST_RUN, int(words.counts[0]))
        runs = words.runs(k)[0].view(np.int64).tolist()
        rows += [(run, number, place, template.label, template.exact, len(runs), k) for place, run in enumerate(runs)]
    return spark.createDataFrame(
        rows, "run long, template int, position int, label string, exact boolean, n_runs int, k int")


def _scan(lengths: list[int], bitmap):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader(LETTERS_AND_DIGITS)
        for batch in batches:
            for words in reader.read(batch.column(1)):
                found = []
                for k in lengths:
                    h, text, at = words.runs(k)
                    kept = may_match(bitmap.value, h)
                    found.append((h[kept], text[kept], at[kept]))
                h, text, at = (np.concatenate(x) for x in zip(*found, strict=True))
                order = np.argsort(text, kind="stable")
                offsets = np.searchsorted(text[order], np.arange(len(words.counts) + 1)).astype(np.int32)
                runs = pa.StructArray.from_arrays([pa.array(h[order].view(np.int64)), pa.array(at[order])], ["run", "place"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(words.first, len(words.counts)), pa.array(words.counts),
                     pa.ListArray.from_arrays(pa.array(offsets), runs)], ["id", "n_words", "runs"])
    return run


def scan_licenses(docs: DataFrame, templates: Sequence[Template] = TEMPLATES, coverage: float = 0.75, slack: int = 3,
                  id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """The texts and the license spans found in them.

    ``texts`` has one row per row of ``docs``: ``text_key`` (names the row),
    ``id_col`` and ``n_words``. ``spans`` has one row per place: ``text_key``,
    ``label``, ``exact``, ``first_word``, ``n_span`` (words) and ``coverage``.
    Diagonals up to ``slack`` apart are merged. ``coverage`` is the share of the
    template that the span quotes, or of the span if that is longer; spans below
    the asked share are left out.
    Words are runs of letters and digits, A-Z lower-cased. Null texts have no
    words. Repeated rows and null ids are kept apart. Other columns are ignored.
    """
    spark = docs.sparkSession
    runs = _template_runs(spark, templates)
    bitmap = spark.sparkContext.broadcast(key_bitmap(runs, "run"))
    lengths = sorted({min(LONGEST_RUN, len(t.text.split())) for t in templates})
    scanned = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _scan(lengths, bitmap), "id long, n_words long, runs array<struct<run: long, place: long>>")
    scanned = materialize(scanned.withColumn("text_key", F.monotonically_increasing_id()), "license-runs")

    votes = scanned.select("text_key", F.inline("runs")).join(runs, "run").withColumn(
        "diagonal", F.col("place") - F.col("position"))
    of_template = ["text_key", "template", "label", "exact", "n_runs", "k"]
    diagonals = votes.groupBy(*of_template, "diagonal").agg(F.collect_set("position").alias("positions"))
    exact = diagonals.filter("exact and size(positions) = n_runs").select(
        "text_key", "label", "exact", F.col("diagonal").alias("first_word"), (F.col("n_runs") + F.col("k") - 1).alias("n_span"),
        F.lit(1.0).alias("coverage"))

    along = Window.partitionBy("text_key", "template").orderBy("diagonal")
    apart = (F.col("diagonal") - F.lag("diagonal").over(along) > slack).cast("int")
    merged = diagonals.filter("not exact").withColumn("apart", F.coalesce(apart, F.lit(0))).withColumn(
        "span", F.sum("apart").over(along)).groupBy(*of_template, "span").agg(
        F.array_distinct(F.flatten(F.collect_list("positions"))).alias("positions"),
        F.min(F.col("diagonal") + F.array_min("positions")).alias("first_word"),
        F.max(F.col("diagonal") + F.array_max("positions") + F.col("k")).alias("end"))
    # The template's words that the span quotes, out of the longer of the two.
    words = F.size(F.array_distinct(F.flatten(F.transform(
        "positions", lambda p: F.sequence(p, p + F.col("k") - 1)))))
    n_span = F.col("end") - F.col("first_word")
    near = merged.select("text_key", "label", "exact", "first_word", n_span.alias("n_span"),
                         (words / F.greatest(n_span, F.col("n_runs") + F.col("k") - 1)).alias("coverage")
                         ).filter(F.col("coverage") >= coverage)
    return (scanned.select("text_key", F.col("id").alias(id_col), "n_words"), exact.unionByName(near))


def label_licenses(docs: DataFrame, templates: Sequence[Template] = TEMPLATES, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per row of ``docs`` with what its license spans add up to.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` count the
    exact phrases; ``labels`` has the notices' too. Labels are distinct, sorted
    and joined by commas (empty if there are none). ``score`` is the best
    coverage among the spans, 0 without any.
    """
    texts, spans = scan_licenses(docs, templates, id_col=id_col, text_col=text_col)

    def joined(labels):
        return F.array_join(F.array_sort(F.collect_set(labels)), ",")

    base = F.when(F.col("exact"), F.col("first_word"))
    found = spans.groupBy("text_key").agg(
        F.count(base).alias("n_base"), F.min(base).alias("first_word"), F.max(base).alias("last_word"),
        joined(F.when(F.col("exact"), F.col("label"))).alias("base_labels"), joined(F.col("label")).alias("labels"),
        F.max("coverage").alias("score"))
    return texts.join(found, "text_key", "left").select(
        id_col, "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
