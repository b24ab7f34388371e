import json
import os

import pyarrow.parquet as pq
import pytest

from tests.oracle import compare
from tillroll.plans import store_changes
from tillroll.sources.schemas import SCHEMAS, read_table
from tillroll.streaming import purchases as sp
from tillroll.streaming import store_changes as ss


def _land_in_parts(src: str, dst: str, parts: int, order_col: str):
    """Split a table file into several files, out of time order, as a feed would deliver them."""
    table = pq.read_table(src).sort_by(order_col)
    n = table.num_rows
    step = -(-n // parts)
    chunks = [table.slice(i * step, step) for i in range(parts)]
    chunks = chunks[1::2] + chunks[0::2]
    os.makedirs(dst, exist_ok=True)
    return chunks


def test_stream_store_changes_survives_restart(spark, sf001, tmp_path):
    chunks = _land_in_parts(os.path.join(sf001, "store_changes.parquet"), str(tmp_path / "feed"), 6, "row_id")
    feed = tmp_path / "feed"
    work = str(tmp_path / "work")
    for i, chunk in enumerate(chunks[:3]):
        pq.write_table(chunk, str(feed / f"part-{i}.parquet"))
    ss.stream_store_changes(spark, sf001, work=work, source_dir=str(feed))
    for i, chunk in enumerate(chunks[3:], start=3):
        pq.write_table(chunk, str(feed / f"part-{i}.parquet"))
    streamed = ss.stream_store_changes(spark, sf001, work=work, source_dir=str(feed))
    batch = store_changes.apply_store_changes(spark, sf001)
    assert streamed.exceptAll(batch).count() == 0
    assert batch.exceptAll(streamed).count() == 0
    again = ss.stream_store_changes(spark, sf001, work=work, source_dir=str(feed))
    assert again.exceptAll(batch).count() == 0 and batch.exceptAll(again).count() == 0


def test_small_change_files_land_together(spark, tmp_path):
    tables, work = str(tmp_path / "tables"), str(tmp_path / "work")
    row = dict.fromkeys(SCHEMAS["store_changes"].names)
    changes = [tuple((row | {"row_id": i, "sales": 1.0, "batch_no": 1}).values()) for i in range(5)]
    sent = spark.createDataFrame(changes, SCHEMAS["store_changes"])
    sent.repartition(5, "row_id").write.option("maxRecordsPerFile", 1).parquet(f"{tables}/store_changes.parquet")
    for name in ("store_lines", "change_notes"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{tables}/{name}.parquet")
    assert ss.stream_store_changes(spark, tables, work).count() == 5
    assert len([f for f in os.listdir(f"{work}/landed") if f.startswith("epoch=")]) == 1


def test_stream_store_changes_on_table_matches_batch(spark, sf001):
    ok, msg = compare(ss.stream_store_changes(spark, sf001), store_changes.APPLY_STORE_CHANGES_SQL, sf001)
    assert ok, msg


def test_stream_category_revenue_matches_reference_sql(spark, sf001):
    ok, msg = compare(sp.stream_category_revenue(spark, sf001), sp.STREAM_CATEGORY_REVENUE_SQL, sf001)
    assert ok, msg


def test_stream_category_revenue_resumes_without_double_counting(spark, sf001, tmp_path):
    chunks = _land_in_parts(os.path.join(sf001, "purchases.parquet"), str(tmp_path / "feed"), 4, "transaction_id")
    feed = tmp_path / "feed"
    work = str(tmp_path / "work")
    for i, chunk in enumerate(chunks[:2]):
        pq.write_table(chunk, str(feed / f"part-{i}.parquet"))
    sp.stream_category_revenue(spark, sf001, work=work, source_dir=str(feed))
    for i, chunk in enumerate(chunks[2:], start=2):
        pq.write_table(chunk, str(feed / f"part-{i}.parquet"))
    result = sp.stream_category_revenue(spark, sf001, work=work, source_dir=str(feed))
    ok, msg = compare(result, sp.STREAM_CATEGORY_REVENUE_SQL, sf001)
    assert ok, msg


def test_stream_purchase_dedup_keeps_one_row_per_id(spark, sf001, tmp_path):
    chunks = _land_in_parts(os.path.join(sf001, "purchases.parquet"), str(tmp_path / "feed"), 4, "transaction_id")
    feed = tmp_path / "feed"
    work = str(tmp_path / "work")
    for i, chunk in enumerate(chunks[:2]):
        pq.write_table(chunk, str(feed / f"part-{i}.parquet"))
    sp.stream_purchase_dedup(spark, sf001, work=work, source_dir=str(feed))
    for i, chunk in enumerate(chunks[2:], start=2):
        pq.write_table(chunk, str(feed / f"part-{i}.parquet"))
    out = sp.stream_purchase_dedup(spark, sf001, work=work, source_dir=str(feed))
    src = read_table(spark, sf001, "purchases")
    assert out.count() == src.select("transaction_id").distinct().count()
    assert out.select("transaction_id").distinct().count() == out.count()
    assert out.exceptAll(src).count() == 0
