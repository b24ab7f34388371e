"""The operators applied to the tables of a corpus folder.

Every job is a function of the session and the folder holding one Parquet table
per name: ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url,
html), ``embeddings`` (vec_id, embedding), ``benchmark`` (item_id, text) and
``labels`` (doc_id, quality). Each covers its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import token_counts, web_archive
from tillroll.llm.boilerplate_lines import drop_boilerplate_lines
from tillroll.llm.contamination import find_contamination
from tillroll.llm.language_quality import rate_documents
from tillroll.llm.license_scan import label_licenses
from tillroll.llm.main_text import extract_main_text
from tillroll.llm.nearest import nearest_vectors
from tillroll.llm.packing import pack_documents
from tillroll.llm.similar_sets import similar_groups
from tillroll.llm.similar_vectors import duplicate_vectors
from tillroll.llm.tokens import TokenizerFile
from tillroll.workspace import new_work_dir


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def default_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def clean_site_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Documents without the lines that their source repeats, and how many went."""
    docs = read_table(spark, tables, "documents")
    return drop_boilerplate_lines(docs, dropped_col="n_dropped").select("doc_id", "source", "text", "n_dropped")


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's shingle count and near-duplicate group."""
    return similar_groups(read_table(spark, tables, "documents"))


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors for every twentieth one."""
    vectors = read_table(spark, tables, "embeddings")
    return nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0"))


def duplicate_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Each vector's links to near-duplicate vectors and its group."""
    return duplicate_vectors(read_table(spark, tables, "embeddings"))


def archive_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Writes all pages to web archives and lists the records as read back."""
    folder = new_work_dir(spark, "archives")
    index = web_archive.write_archives(read_table(spark, tables, "pages"), folder)
    return web_archive.read_records(index, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def corpus_token_totals(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Token totals by source, language and tokenizer version, from a new store."""
    store = new_work_dir(spark, "token-totals")
    counts = token_counts.count_tokens(read_table(spark, tables, "documents"),
                                       TokenizerFile.read(tokenizer or default_tokenizer()))
    token_counts.commit_batch(spark, store, "documents", counts)
    return token_counts.token_totals(spark, store)


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that contain a benchmark item, with the share contained."""
    return find_contamination(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's perplexity, its language's usual range and the verdict."""
    return rate_documents(read_table(spark, tables, "documents"), trusted_documents(spark, tables))


def trusted_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents labelled as good."""
    return read_table(spark, tables, "labels").filter("quality = 1").select("doc_id")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read_table(spark, tables, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))


def packed_documents(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    pieces = pack_documents(read_table(spark, tables, "documents"), TokenizerFile.read(tokenizer or default_tokenizer()))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """License phrases and notices in every document."""
    return label_licenses(read_table(spark, tables, "documents"))
