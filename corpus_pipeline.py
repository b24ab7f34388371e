"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept and returns
documents with the same columns; the last returns the packed pieces. ``run``
writes every stage's result to the shared folder and reads it again, so a
stage never recomputes an earlier one and a lost executor costs a re-read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import jobs
from tillroll.llm.boilerplate_lines import drop_boilerplate_lines
from tillroll.llm.contamination import find_contamination
from tillroll.llm.id_sets import rows_in, rows_not_in
from tillroll.llm.language_quality import rate_documents
from tillroll.llm.packing import pack_documents
from tillroll.llm.similar_sets import similar_groups
from tillroll.llm.tokens import TokenizerFile
from tillroll.workspace import materialize


def keep_fluent(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the language model of trusted text rejects. Rows that
    share an id with a rejected one go with it; documents without an id stay."""
    rated = rate_documents(docs, jobs.trusted_documents(spark, sf_dir))
    return rows_not_in(docs, "doc_id", rated.filter("not accepted").select("doc_id"))


def drop_site_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes the lines that a source repeats out of its documents; n_chars follows."""
    cleaned = drop_boilerplate_lines(docs)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group.
    Documents without an id stay; of rows that share an id, one does."""
    groups = similar_groups(docs)
    ids = groups.filter("doc_id is not null").groupBy(F.col("doc_id").alias("id")).agg(
        F.bool_or(F.col("doc_id") != F.col("component_id")).alias("copy"), (F.count("*") > 1).alias("repeated"))
    ids = materialize(ids.filter("copy or repeated"), "pipeline-duplicates")
    others = rows_not_in(docs, "doc_id", ids.select("id"))
    repeated = rows_in(docs, "doc_id", ids.filter("not copy").select("id"))
    return others.union(repeated.dropDuplicates(["doc_id"]))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    found = find_contamination(docs, jobs.read_table(spark, sf_dir, "benchmark"))
    return rows_not_in(docs, "doc_id", found.select("doc_id"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into sequences of 2048 tokens."""
    return pack_documents(docs, TokenizerFile.read(jobs.default_tokenizer()))


STAGES = [
    ("quality", keep_fluent),
    ("site lines", drop_site_lines),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the ``documents`` of ``sf_dir``; returns the packed pieces."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
