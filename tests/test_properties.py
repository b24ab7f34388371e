"""Property tests on small random frames built here."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.operators import changes, cleaning, ranking

ROW = st.tuples(st.integers(0, 6), st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(0, 3)))
ROWS = st.lists(ROW, min_size=0, max_size=30)
SCHEMA = "k long, s string, v long"


@settings(max_examples=10, deadline=None)
@given(ROWS)
def test_dedup_is_idempotent_and_partition_free(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    once = cleaning.dedup_rows(df)
    expected = sorted(map(tuple, once.collect()), key=repr)
    assert sorted(map(tuple, cleaning.dedup_rows(once).collect()), key=repr) == expected
    assert sorted(map(tuple, cleaning.dedup_rows(df.repartition(3)).collect()), key=repr) == expected
    assert once.count() == len(set(rows))


@settings(max_examples=10, deadline=None)
@given(ROWS, ROWS)
def test_upsert_is_idempotent_and_matches_dict_model(spark, target_rows, source_rows):
    target = spark.createDataFrame(target_rows, SCHEMA)
    latest = {}
    for r in source_rows:
        latest[r[0]] = r
    source = spark.createDataFrame(list(latest.values()), SCHEMA)
    merged = changes.merge_upsert(target, source, ["k"])
    again = changes.merge_upsert(merged, source, ["k"])
    want = [r for r in target_rows if r[0] not in latest] + list(latest.values())
    got = sorted(map(tuple, merged.collect()), key=repr)
    assert got == sorted(want, key=repr)
    assert sorted(map(tuple, again.collect()), key=repr) == got


DATED = st.lists(st.tuples(st.sampled_from(["x", "y"]), st.integers(0, 9),
                           st.one_of(st.none(), st.dates(dt.date(2024, 1, 1), dt.date(2024, 1, 4)))),
                 min_size=1, max_size=30)


@settings(max_examples=10, deadline=None)
@given(DATED)
def test_sequence_matches_row_number(spark, rows):
    df = spark.createDataFrame(rows, "c string, r long, d date")
    got = ranking.sequence_within(df, "c", "d", "r").select("c", "r", "d", "seq")
    w = Window.partitionBy("c").orderBy(F.col("d").asc_nulls_first(), "r")
    want = df.withColumn("seq", F.row_number().over(w))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 4), st.sampled_from(["p", "q"])), min_size=0, max_size=40),
       st.sampled_from([0.0, 0.1, 0.15, 0.5, 1.0]))
def test_exact_sample_is_a_sub_multiset_of_exact_size(spark, rows, frac):
    from collections import Counter

    from tillroll.operators import sampling

    df = spark.createDataFrame(rows, "k long, s string")
    sample = [tuple(r) for r in sampling.sample_exact(df, frac, seed=9).collect()]
    split = sampling.holdout_split(df, frac, seed=9).collect()
    assert len(sample) == sampling.sample_size(len(rows), frac)
    assert not Counter(sample) - Counter(rows)
    assert Counter((r.k, r.s) for r in split) == Counter(rows)
    assert sum(r.split == "holdout" for r in split) == len(sample)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.decimals(min_value=-10_000, max_value=10_000, places=4, allow_nan=False, allow_infinity=False),
                min_size=1, max_size=60))
def test_exact_sums_do_not_depend_on_partitioning(spark, amounts):
    from decimal import Decimal

    from tillroll.functions.money import exact_sum

    df = spark.createDataFrame([(float(a),) for a in amounts], "v double")
    one = df.repartition(1).agg(exact_sum("v").alias("s")).first().s
    many = df.repartition(7).agg(exact_sum("v").alias("s")).first().s
    assert one == many == sum((Decimal(str(float(a))) for a in amounts), Decimal(0))
