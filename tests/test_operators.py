"""Operator tests on small frames built here, with the awkward rows the
tables may hold: NULLs, ties, copies, one key holding most rows."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.functions import money
from tillroll.operators import changes, cleaning, constraints, filters, ranking, relational, sampling


def _rank_brute(values):
    present = [v for v in values if v is not None]
    return [1 + sum(1 for w in present if w > v) if v is not None else len(present) + 1 for v in values]


def test_rank_desc_matches_brute_force(spark):
    values = [5.0, 3.0, 5.0, None, 1.0, 7.5, 3.0, None, 0.0, -2.0, 7.5, 7.5, 4.0, 9.0, 1.0] + [3.0] * 30
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "k long, v double")
    got = {r.k: r.rank for r in ranking.rank_desc(df, "v").collect()}
    want = _rank_brute(values)
    assert [got[i] for i in range(len(values))] == want


def test_dense_top_n_keeps_ties(spark):
    df = spark.createDataFrame([("a", 10.0), ("b", 10.0), ("c", 9.0), ("d", 8.0), ("e", 7.0), ("f", None)],
                               "k string, v double")
    got = sorted((r.k, r.dense_rank) for r in ranking.dense_top_n(df, "v", 3).collect())
    assert got == [("a", 1), ("b", 1), ("c", 2), ("d", 3)]


def test_sequence_within_matches_row_number(spark):
    import datetime as dt
    rows = [("hot", i, dt.date(2024, 1, 1 + i % 5) if i % 7 else None) for i in range(60)]
    rows += [("hot", 1000 + i % 9, dt.date(2024, 3, 1)) for i in range(40)]   # one busy day, repeated ties
    rows += [("cold", 3, dt.date(2024, 2, 1)), ("cold", 3, dt.date(2024, 2, 1)), ("cold", 1, None)]
    df = spark.createDataFrame(rows, "c string, r long, d date")
    got = ranking.sequence_within(df, "c", "d", "r").select("c", "r", "d", "seq")
    w = Window.partitionBy("c").orderBy(F.col("d").asc_nulls_first(), "r")
    want = df.withColumn("seq", F.row_number().over(w))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_sample_exact_size_and_repeatability(spark):
    rows = [(i, float(i % 17)) for i in range(500)] + [(999, 1.0)] * 40
    df = spark.createDataFrame(rows, "id long, x double")
    a = sampling.sample_exact(df, 0.15, seed=7)
    b = sampling.sample_exact(df.repartition(5), 0.15, seed=7)
    n = len(rows)
    assert a.count() == round(0.15 * n)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert a.exceptAll(df).count() == 0


def test_split_keeps_rows_that_differ_in_where_the_null_is(spark):
    rows = [("x", None)] * 10 + [(None, "x")] * 10
    df = spark.createDataFrame(rows, "a string, b string")
    for frac in (0.1, 0.5, 0.75):
        split = [(r.a, r.b) for r in sampling.holdout_split(df, frac, seed=3).collect()]
        assert sorted(split, key=repr) == sorted(rows, key=repr)


def test_split_drawn_by_one_column_keeps_the_others(spark):
    rows = [("same", i) for i in range(20)]
    df = spark.createDataFrame(rows, "a string, b int")
    split = sampling.holdout_split(df, 0.35, seed=3, cols=["a"]).collect()
    assert sorted((r.a, r.b) for r in split) == rows
    assert sum(r.split == "holdout" for r in split) == 7


def test_null_keys_form_a_group(spark):
    import datetime as dt
    rows = [(None, 1, dt.date(2024, 1, 1), 5.0), (None, 2, None, 7.0), ("a", 3, dt.date(2024, 1, 1), 1.0)]
    df = spark.createDataFrame(rows, "c string, r long, d date, v double")
    assert sorted((r.r, r.seq) for r in ranking.sequence_within(df, "c", "d", "r").collect()) == [(1, 2), (2, 1), (3, 1)]
    assert sorted(r.r for r in relational.rows_at_group_max(df, "c", "v").collect()) == [2, 3]


def test_filter_any_reaches_the_scan(spark, sf0001):
    df = spark.read.parquet(f"{sf0001}/purchases.parquet")
    found = filters.filter_any(df, F.col("country") == "India", F.col("payment_method") == "UPI")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Or(EqualTo(country,India),EqualTo(payment_method,UPI))" in plan


def test_sample_exact_cut_inside_copies(spark):
    rows = [(1, "same")] * 30
    df = spark.createDataFrame(rows, "id long, s string")
    out = sampling.sample_exact(df, 0.5, seed=1)
    assert out.count() == 15
    split = sampling.holdout_split(df, 0.5, seed=1)
    assert split.filter("split = 'holdout'").count() == 15
    assert split.filter("split = 'master'").count() == 15


def test_holdout_split_disjoint_and_complete(spark):
    df = spark.range(0, 1001).withColumnRenamed("id", "row_id")
    split = sampling.holdout_split(df, 0.15, seed=42)
    assert split.count() == 1001
    assert split.filter("split = 'holdout'").count() == round(0.15 * 1001)
    assert split.select("row_id").distinct().count() == 1001


def test_sample_size_rounds_half_to_even():
    assert sampling.sample_size(10, 0.25) == 2
    assert sampling.sample_size(30, 0.05) == 2
    assert sampling.sample_size(9994, 0.15) == 1499


def test_mean_half_away_rounds_exactly(spark):
    df = spark.createDataFrame([("a", 1.005), ("a", 1.005), ("b", -2.345), ("c", None), ("d", 0.125)],
                               "k string, v double")
    got = {r.k: r.avg_value for r in relational.group_average(df, ["k"], "v").collect()}
    assert got == {"a": 1.01, "b": -2.35, "c": None, "d": 0.13}


def test_having_average_uses_unrounded_mean(spark):
    df = spark.createDataFrame([("x", 2000.004), ("y", 2000.0)], "k string, v double")
    got = relational.having_average(df, ["k"], "v", 2000, scale=3).collect()
    assert [(r.k, r.avg_value) for r in got] == [("x", 2000.0)]


def test_rows_at_group_max_keeps_ties_and_copies(spark):
    df = spark.createDataFrame([("a", 1, 5.0), ("a", 2, 5.0), ("a", 2, 5.0), ("a", 3, 1.0), ("b", 4, None)],
                               "c string, r long, v double")
    got = sorted(map(tuple, relational.rows_at_group_max(df, "c", "v").collect()))
    assert got == [("a", 1, 5.0), ("a", 2, 5.0), ("a", 2, 5.0)]


def test_first_by_is_partition_independent(spark):
    rows = [("u", "d", 5, "x"), ("u", "d", 5, "a"), ("u", "d", 7, "z"), (None, None, 1, "n"), (None, None, 2, "m")]
    df = spark.createDataFrame(rows, "u string, d string, id long, other string")
    a = cleaning.dedup_by_key(df, ["u", "d"], ["id"]).collect()
    b = cleaning.dedup_by_key(df.repartition(3), ["u", "d"], ["id"]).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)
    assert sorted(map(tuple, a), key=repr) == sorted([("u", "d", 5, "a"), (None, None, 1, "n")], key=repr)


def test_fill_then_dedup_merges_missing_discount(spark):
    df = spark.createDataFrame([(1, None), (1, 0.0), (2, float("nan")), (2, 0.0), (3, 0.5)], "id long, discount double")
    filled = cleaning.fill_nulls(df, {"discount": 0.0}, nan_too=True)
    assert sorted(map(tuple, cleaning.dedup_rows(filled).collect())) == [(1, 0.0), (2, 0.0), (3, 0.5)]


def test_constraint_checks(spark):
    # Made-up addresses for the test.
    people = spark.createDataFrame([(1, "a@x"), (2, "A@x"), (3, "a@x"), (4, None), (5, None), (None, "b@x")],
                                   "id long, email string")
    dup = sorted(r.id for r in constraints.check_unique(people, ["email"]).collect())
    assert dup == [1, 3]
    repeated = people.unionAll(people.limit(1))
    pk = {(r.id, r.violation) for r in constraints.check_primary_key(repeated, ["id"]).collect()}
    assert (None, "null") in pk
    prices = spark.createDataFrame([(1, -5.0), (2, None), (3, 3.0)], "id long, p double")
    assert [r.id for r in constraints.check_predicate(prices, F.col("p") >= 0).collect()] == [1]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-10, 10)), min_size=1, max_size=40))
def test_rank_property(spark, values):
    df = spark.createDataFrame([(i, None if v is None else float(v)) for i, v in enumerate(values)], "k long, v double")
    got = {r.k: r.rank for r in ranking.rank_desc(df, "v").collect()}
    assert [got[i] for i in range(len(values))] == _rank_brute(values)


def test_round_cast_and_parse_helpers(spark):
    import datetime as dt

    from tillroll.functions import dates, derive
    from tillroll.operators import filters

    df = spark.createDataFrame([(1.005, "12.5", "2024-03-01 10:00:00"), (-2.675, "x", "bad")],
                               "a double, t string, ts string")
    rounded = [r.a for r in money.round_columns(df, ["a"]).collect()]
    assert rounded == [1.01, -2.68]
    cast = [r.t for r in derive.cast_columns(df, {"t": "double"}).collect()]
    assert cast == [12.5, None]
    parsed = dates.parse_timestamp(df, "ts", "event_time").collect()
    assert parsed[0].event_time == dt.datetime(2024, 3, 1, 10) and parsed[1].event_time is None
    stamps = spark.createDataFrame([(dt.datetime(2024, 8, 25, 23, 0),), (dt.datetime(2024, 8, 26, 0, 0),)],
                                   "at timestamp_ntz")
    kept = filters.filter_date_between(stamps, "at", dt.date(2024, 8, 10), dt.date(2024, 8, 25)).count()
    assert kept == 1
    days = spark.createDataFrame([(dt.date(2023, 12, 31),), (dt.date(2024, 1, 1),), (dt.date(2024, 12, 31),)], "d date")
    assert filters.filter_year(days, "d", 2024).count() == 2
    assert filters.filter_year(days, "d", 2024).count() == days.filter(F.year("d") == 2024).count()


def test_set_operations_and_sorts(spark):
    a = spark.createDataFrame([(1,), (2,), (2,), (3,), (None,)], "k long")
    b = spark.createDataFrame([(2,), (3,), (4,), (None,)], "k long")
    assert sorted(r.k for r in relational.key_intersect(a, b, ["k"]).collect() if r.k is not None) == [2, 3]
    assert sorted(r.k for r in relational.key_except(a, b, ["k"]).collect()) == [1]
    # A NULL key matches nothing, so the anti join keeps it; EXCEPT treats NULLs as equal.
    assert sorted((r.k for r in relational.join_anti(a, b, "k").collect()), key=repr) == [1, None]
    assert [r.k for r in relational.join_semi(a, b, "k").orderBy("k").collect()] == [2, 2, 3]
    assert relational.union_all(a, b.withColumn("x", F.lit(1))).count() == 9
    assert [r.k for r in relational.sort_rows(a, [F.col("k").desc_nulls_last()]).collect()] == [3, 2, 2, 1, None]
    assert [r.k for r in relational.head_rows(a, 2, ["k"]).collect()] == [None, 1]
    assert [r.k for r in relational.tail_rows(a, 2, ["k"]).collect()] == [2, 3]


def test_stamp_date_and_multi_format_timestamps(spark):
    import datetime as dt

    from tillroll.functions import dates, derive

    df = spark.createDataFrame([("2024-01-02 03:04:05",), ("02/01/2024 03:04",), ("nope",), (None,)], "t string")
    stamped = derive.stamp_date(df, "loaded_on", dt.date(2025, 1, 6)).collect()
    assert {r.loaded_on for r in stamped} == {dt.date(2025, 1, 6)}
    parsed = df.select(dates.parse_timestamp_multi("t", ["yyyy-MM-dd HH:mm:ss", "dd/MM/yyyy HH:mm"]).alias("ts"),
                       "t").collect()
    assert parsed[0].ts == dt.datetime(2024, 1, 2, 3, 4, 5) and parsed[1].ts == dt.datetime(2024, 1, 2, 3, 4)
    assert parsed[2].ts is None and parsed[3].ts is None


def test_group_sum_and_date_half_open(spark):
    import datetime as dt

    from tillroll.operators import filters

    df = spark.createDataFrame([("a", 0.1, dt.date(2024, 1, 31)), ("a", 0.2, dt.date(2024, 2, 1)),
                                ("b", None, dt.date(2024, 1, 1))], "k string, v double, d date")
    sums = {r.k: r.total for r in relational.group_sum(df, ["k"], "v").collect()}
    assert float(sums["a"]) == 0.3 and sums["b"] is None
    jan = filters.filter_date_half_open(df, "d", dt.date(2024, 1, 1), dt.date(2024, 2, 1))
    assert sorted(r.k for r in jan.collect()) == ["a", "b"]


def test_merge_refuses_bad_source(spark):
    target = spark.createDataFrame([(1, "a")], "k long, v string")
    with pytest.raises(ValueError):
        changes.merge_upsert(target, spark.createDataFrame([(2, "b"), (2, "c")], "k long, v string"), ["k"])
    with pytest.raises(ValueError):
        changes.merge_upsert(target, spark.createDataFrame([(None, "b")], "k long, v string"), ["k"])
    with pytest.raises(ValueError):
        changes.merge_upsert(target, spark.createDataFrame([(2, 1)], "k long, v int"), ["k"])


def test_change_operators_on_small_frames(spark):
    # Made-up customer rows and emails for the test.
    existing = spark.createDataFrame([(1, "a@x"), (2, "b@x")], "id long, email string")
    batch = spark.createDataFrame([(3, "b@x"), (4, "c@x"), (5, None)], "id long, email string")
    clash = [r.id for r in constraints.check_unique(batch, ["email"], existing=existing).collect()]
    assert clash == [3]

    reason = changes.first_failure([("negative", F.col("amount") < 0), ("missing", F.col("amount").isNull())])
    target = spark.createDataFrame([(1, 10.0)], "id long, amount double")
    rows = spark.createDataFrame([(2, 5.0), (3, -1.0), (4, None)], "id long, amount double")
    table, judged = changes.insert_validated(target, rows, reason)
    assert sorted(r.id for r in table.collect()) == [1, 2]
    assert {r.id: r.reason for r in judged.collect()} == {2: None, 3: "negative", 4: "missing"}

    stock = spark.createDataFrame([(201, 10), (208, 5), (300, 1)], "product_id long, stock_qty int")
    sold = spark.createDataFrame([(201, 2), (201, -1), (999, 7)], "product_id long, quantity int")
    after = {r.product_id: r.stock_qty for r in changes.update_by_delta(stock, sold, "product_id", "stock_qty",
                                                                          "quantity").collect()}
    assert after == {201: 9, 208: 5, 300: 1}
    set_to = {r.product_id: r.stock_qty for r in changes.update_where(stock, F.col("product_id").isin(201, 208),
                                                                        {"stock_qty": 50}).collect()}
    assert set_to == {201: 50, 208: 50, 300: 1}

    labelled = changes.classify_changes(stock, spark.createDataFrame([(201,), (202,), (None,)], "product_id long"),
                                        ["product_id"])
    assert sorted((r.product_id, r.change) for r in labelled.collect()) == [(201, "update"), (202, "insert")]


def test_filter_equals_exact_or_ignoring_case(spark):
    from tillroll.operators import filters

    df = spark.createDataFrame([(1, "Delivered"), (2, "delivered"), (3, "Delivered "), (4, None)], "id long, s string")
    assert [r.id for r in filters.filter_equals(df, "s", "Delivered").collect()] == [1]
    assert sorted(r.id for r in filters.filter_equals(df, "s", "Delivered", ignore_case=True).collect()) == [1, 2]
