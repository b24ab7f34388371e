"""The change feed: deliveries against notes, line history, changed values, and
the stream that holds a batch back until all its rows are in."""

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

from tests.oracle import compare
from tillroll.plans import change_feed, store_changes
from tillroll.sources.schemas import SCHEMAS, STORE_LINE_COLUMNS
from tillroll.streaming import store_changes as stream

T0 = dt.datetime(2025, 1, 6, 8)


@pytest.mark.parametrize("job,sql", [
    (change_feed.check_change_deliveries, change_feed.CHECK_CHANGE_DELIVERIES_SQL),
    (change_feed.store_line_history, change_feed.STORE_LINE_HISTORY_SQL),
    (change_feed.audit_changed_values, change_feed.AUDIT_CHANGED_VALUES_SQL),
], ids=["deliveries", "history", "changed_values"])
def test_matches_reference_sql(spark, sf001, job, sql):
    ok, msg = compare(job(spark, sf001), sql, sf001)
    assert ok, msg


# Made-up sales lines: only the row id, city, sales and profit vary.
def _line(row_id, city="Lido", sales=10.0, profit=1.0):
    return (row_id, "US-2025-1", "1/2/2025", None, "First Class", "AB-1", "Ann Lee", "Consumer", "United States", city,
            "Ohio", "01234", "East", "OFF-PA-1", "Office Supplies", "Paper", "Paper", sales, 1, 0.1, profit)


def _write(spark, root, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{root}/{name}.parquet")


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("feed"))
    _write(spark, root, "store_lines", [
        _line(1), _line(1), _line(2), _line(2, sales=11.0), _line(3), _line(4)])
    _write(spark, root, "store_changes", [
        _line(1, sales=12.0) + (1, T0), _line(1, sales=12.0) + (1, T0), _line(1, city=None) + (3, T0),
        _line(2, profit=2.0) + (2, T0), _line(2, profit=2.0) + (2, T0 + dt.timedelta(days=1)),
        _line(3, sales=1.0) + (2, T0), _line(3, sales=2.0) + (2, T0),       # conflict: rejected
        _line(None) + (2, T0), _line(9) + (3, T0)])
    _write(spark, root, "change_notes", [(1, 1, 1, T0), (2, 1, 1, T0), (3, 2, 4, T0), (4, 7, 2, T0)])
    return root


def test_deliveries(spark, small):
    got = {r.batch_no: tuple(r)[1:] for r in change_feed.check_change_deliveries(spark, small).collect()}
    assert got == {1: (2, 2, True, T0), 2: (4, 5, False, T0 + dt.timedelta(days=1)), 3: (None, 2, False, T0),
                   7: (2, 0, False, None)}


def test_history_of_small_table(spark, small):
    history = change_feed.store_line_history(spark, small)
    got = sorted(((r.row_id, r.sales, r.city, r.valid_from, r.valid_to) for r in history.collect()), key=repr)
    assert got == sorted([
        (1, 10.0, "Lido", 0, 1), (1, 12.0, "Lido", 1, 3), (1, 10.0, None, 3, None),
        (2, 10.0, "Lido", 0, 2), (2, 11.0, "Lido", 0, 2), (2, 10.0, "Lido", 2, None),
        (3, 10.0, "Lido", 0, None), (4, 10.0, "Lido", 0, None), (9, 10.0, "Lido", 3, None)], key=repr)


def test_current_states_are_the_merged_table(spark, sf001):
    current = change_feed.store_line_history(spark, sf001).filter("valid_to is null").select(*STORE_LINE_COLUMNS)
    merged = store_changes.apply_store_changes(spark, sf001)
    assert current.exceptAll(merged).count() == 0 and merged.exceptAll(current).count() == 0


def test_changed_values_of_small_table(spark, small):
    got = sorted((tuple(r) for r in change_feed.audit_changed_values(spark, small).collect()), key=repr)
    # Row 1's sales went to 12 and back, so only its city differs; row 2 had two versions before.
    assert got == sorted([(1, "city", "Lido", None, None, None), (2, "profit", None, None, 1.0, 2.0),
                          (2, "sales", None, None, 11.0, 10.0)], key=repr)


def test_stream_settles_rows_that_arrive_after_their_batch(spark, small, tmp_path):
    """A batch applied as complete gets surplus rows; they count once the input has ended."""
    feed, work = tmp_path / "feed", str(tmp_path / "work")
    feed.mkdir()
    rows = pq.read_table(f"{small}/store_changes.parquet")
    pq.write_table(rows.slice(3, 4), str(feed / "a.parquet"))      # four rows of batch 2, as announced
    stream.stream_store_changes(spark, small, work=work, source_dir=str(feed), ended=False)
    assert stream.rejected_changes(spark, work).count() == 2
    pq.write_table(rows.slice(7, 1), str(feed / "b.parquet"))      # a fifth
    stream.stream_store_changes(spark, small, work=work, source_dir=str(feed), ended=False)
    assert stream.rejected_changes(spark, work).count() == 2
    stream.stream_store_changes(spark, small, work=work, source_dir=str(feed))
    assert stream.rejected_changes(spark, work).count() == 3
