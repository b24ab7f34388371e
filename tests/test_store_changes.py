import pytest

from tests.oracle import compare
from tillroll.plans import store_changes as sc
from tillroll.sources.schemas import read_table

CASES = [
    (sc.apply_store_changes, sc.APPLY_STORE_CHANGES_SQL),
    (sc.merge_reconcile, sc.MERGE_RECONCILE_SQL),
    (sc.merge_measure_delta, sc.MERGE_MEASURE_DELTA_SQL),
    (sc.merge_row_trace, sc.MERGE_ROW_TRACE_SQL),
    (sc.classify_changes, sc.CLASSIFY_CHANGES_SQL),
    (sc.union_change_batches, sc.UNION_CHANGE_BATCHES_SQL),
    (sc.snapshot_load, sc.SNAPSHOT_LOAD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    ok, msg = compare(job(spark, sf001), sql, sf001)
    assert ok, msg


def test_reconcile_law_holds(spark, sf001):
    r = sc.merge_reconcile(spark, sf001).first()
    assert r.rows_after == r.expected_rows
    assert r.rejected_rows > 0


def test_applying_batches_twice_changes_nothing(spark, sf001, tmp_path):
    m = sc.run_store_merge(spark, sf001)
    from tillroll.operators import changes
    again = changes.merge_upsert(m.after, m.source, ["row_id"])
    assert again.exceptAll(m.after).count() == 0 and m.after.exceptAll(again).count() == 0
