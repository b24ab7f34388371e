"""Jobs without SQL twins, run on small tables that the tests write, with
awkward rows, and checked against brute-force Python models."""

import datetime as dt
import math
import os

import pytest

from tillroll.plans import catalog, store, store_changes
from tillroll.sources.schemas import SCHEMAS
from tillroll.streaming import purchases as stream_purchases
from tillroll.streaming import store_changes as stream_store

T0 = dt.datetime(2024, 5, 1, 10, 0, 0)


# Made-up sales lines, customers and purchases for the tests.
def _line(row_id, customer="AB-1", sales=10.0, discount=0.1, profit=1.0, name="Ann  Lee", date="1/5/2023"):
    return (row_id, f"US-2023-{row_id}", date, "1/9/2023", "Standard Class", customer, name, "Consumer",
            "United States", "Springfield", "Ohio", "01234", "East", "OFF-PA-1", "Office", "Paper",
            'Paper, "A4"', sales, 2, discount, profit)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    lines = [_line(i, customer="HW-00001" if i % 3 else "QD-7", sales=float(i), profit=float(i) / 10)
             for i in range(1, 61)]
    lines += [_line(5, customer="HW-00001", sales=5.0, profit=0.5)] * 2          # whole-row copies
    lines += [_line(7, customer="HW-00001", sales=99.0, profit=1.0)]            # row id with two versions
    lines += [_line(70, discount=None), _line(71, name=None)]                   # NULLs
    spark.createDataFrame(lines, SCHEMAS["store_lines"]).repartition(3).write.parquet(
        os.path.join(root, "store_lines.parquet"))
    # Made-up catalog rows: copies that differ only in a missing discount, odd titles.
    listings = [
        (1, "Rain Jacket", "Jackets", "Acme", 120.0, None, "USD", T0),
        (1, "Rain Jacket", "Jackets", "Acme", 120.0, 0.0, "USD", T0),
        (2, " RAIN JACKET ", "Jackets", None, None, float("nan"), "USD", T0),
        (2, " RAIN JACKET ", "Jackets", None, None, 0.0, "USD", T0),
        (3, 'Coat "Alpine", wool', "Coats", "Brr", 2500.0, 25.0, "EUR", T0),
        (3, 'Coat "Alpine", wool', "Coats", "Brr", 2500.0, 25.0, "EUR", T0),
        (4, "Parka ❄", "Coats", "Brr", 3100.5, 10.0, "EUR", T0 + dt.timedelta(microseconds=7)),
    ]
    spark.createDataFrame(listings, SCHEMAS["listings"]).write.parquet(os.path.join(root, "listings.parquet"))
    purchases = [(i % 9, f"user{i % 4}", 30, "India", "Books", 10.0 + i, "UPI", "2024-01-01") for i in range(25)]
    spark.createDataFrame(purchases, SCHEMAS["purchases"]).repartition(4).write.parquet(
        os.path.join(root, "purchases.parquet"))
    changes = [
        _line(1, sales=11.0) + (2, T0),                       # update, later batch wins
        _line(1, sales=12.0) + (1, T0 + dt.timedelta(days=3)),  # earlier batch arriving late
        _line(2, sales=20.0) + (3, T0),
        _line(2, sales=21.0) + (3, T0),                       # conflict within one batch: both rejected
        _line(3, sales=30.0) + (4, T0),
        _line(3, sales=30.0) + (4, T0),                       # exact resend
        _line(None, sales=1.0) + (4, T0),                     # no row id: rejected
        _line(500, sales=50.0) + (5, T0),                     # insert
    ]
    spark.createDataFrame(changes, SCHEMAS["store_changes"]).repartition(2).write.parquet(
        os.path.join(root, "store_changes.parquet"))
    # Batch 5 has no note and batch 4 one row too few.
    notes = [(1, 1, 1, T0), (2, 2, 1, T0), (3, 3, 2, T0), (4, 4, 4, T0)]
    spark.createDataFrame(notes, SCHEMAS["change_notes"]).write.parquet(os.path.join(root, "change_notes.parquet"))
    return root, lines, listings, purchases


def test_clean_catalog_export(spark, tables):
    root, _, listings, _ = tables
    got = catalog.clean_catalog_export(spark, root).collect()
    expected = set()
    for r in listings:
        d = r[5]
        d = 0.0 if d is None or math.isnan(d) else d
        expected.add(r[:5] + (d,) + r[6:])
    assert sorted((tuple(r)[:8] for r in got), key=repr) == sorted(expected, key=repr)
    for r in got:
        assert 1 <= r.quantity <= 3
        assert (r.total_amount is None) == (r.initial_price is None)
        if r.initial_price is not None:
            assert r.total_amount == r.initial_price * r.quantity
    again = catalog.clean_catalog_export(spark, root).collect()
    assert sorted(map(tuple, again), key=repr) == sorted(map(tuple, got), key=repr)


def test_sample_and_split_sizes(spark, tables):
    root, lines, _, _ = tables
    n = len(lines)
    sample = store.sample_exact(spark, root, 0.25, seed=3).collect()
    assert len(sample) == round(0.25 * n)
    split = store.holdout_split(spark, root, 0.15, seed=3).collect()
    assert len(split) == n
    assert sum(r.split == "holdout" for r in split) == round(0.15 * n)


def test_stream_purchase_dedup_on_resent_ids(spark, tables):
    root, _, _, purchases = tables
    out = stream_purchases.stream_purchase_dedup(spark, root).collect()
    ids = sorted(r.transaction_id for r in out)
    assert ids == sorted({p[0] for p in purchases})
    assert all(tuple(r) in set(purchases) for r in out)


def test_change_stream_equals_batch_upsert_and_model(spark, tables):
    root = tables[0]
    batch = store_changes.apply_store_changes(spark, root)
    streamed = stream_store.stream_store_changes(spark, root)
    assert batch.exceptAll(streamed).count() == 0 and streamed.exceptAll(batch).count() == 0
    rows = {}
    for r in batch.collect():
        rows.setdefault(r.row_id, []).append(r)
    assert [r.sales for r in rows[1]] == [11.0]           # batch 2 beats batch 1
    assert [r.sales for r in rows[2]] == [2.0]            # conflicting batch ignored
    assert [r.sales for r in rows[3]] == [30.0]
    assert [r.sales for r in rows[500]] == [50.0]
    assert None not in rows
    rec = store_changes.merge_reconcile(spark, root).first()
    assert rec.rejected_rows == 3 and rec.inserted_keys == 1 and rec.updated_keys == 2
    assert rec.rows_after == rec.expected_rows
