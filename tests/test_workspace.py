from tillroll import workspace


def test_run_folders_are_fresh_and_under_the_shared_root(spark):
    root = workspace.shared_root(spark)
    a, b = workspace.new_work_dir(spark, "job"), workspace.new_work_dir(spark, "job")
    assert a != b
    assert a.startswith(root + "/tillroll/job-") and b.startswith(root + "/tillroll/job-")


def test_materialize_round_trips(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (2, None)], "k long, v string")
    back = workspace.materialize(df, "round_trip")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    assert back.schema.simpleString() == df.schema.simpleString()
