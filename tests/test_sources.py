import datetime as dt

from pyspark.sql import types as T

from tillroll.sources import catalog, files


def test_csv_round_trip_is_exact(spark, tmp_path):
    # Made-up text for the test: quotes, separators, outer spaces, empty
    # strings, NULLs and texts that look like them, line breaks, non-ASCII letters.
    rows = [
        (1, 'say "hi", then go', "  padded  ", 1.5, dt.datetime(2024, 1, 2, 3, 4, 5, 123456)),
        (2, "", None, None, None),
        (3, "line\nbreak", "Zürich / Ñandú", -0.0, dt.datetime(2021, 12, 31, 23, 59, 59, 1)),
        (4, '""', "\\", 1e-7, dt.datetime(2022, 6, 1)),
        (5, "\\N", "\\\\N", 0.0, None),
    ]
    schema = "id long, title string, city string, price double, at timestamp_ntz"
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "out")
    files.csv_sink(df, path)
    back = files.csv_restore(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_latin1_csv_is_decoded(spark, tmp_path):
    path = tmp_path / "latin1.csv"
    path.write_bytes("id,city\n1,Malm\xf6\n2,Bogot\xe1\n".encode("latin-1"))
    got = files.csv_scan_encoded(spark, str(path), "latin1").collect()
    assert [r.city for r in got] == ["Malmö", "Bogotá"]


def test_metadata_check_on_missing_path(spark, tmp_path):
    check = files.file_metadata_check(spark, str(tmp_path / "nothing"), "parquet", ["a"])
    assert check["exists"] is False and check["file_count"] == 0 and check["passed"] is False


def test_metadata_check_reports_columns(spark, tmp_path):
    path = str(tmp_path / "p")
    spark.createDataFrame([(1, "x")], "Row_ID long, extra string").write.parquet(path)
    check = files.file_metadata_check(spark, path, "parquet", ["row_id", "sales"])
    assert check["exists"] and check["row_count"] == 1
    assert check["missing_columns"] == ["sales"] and check["extra_columns"] == ["extra"]
    assert not check["passed"]


def test_typed_table_insert_by_name(spark, tmp_path):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
    catalog.table_create(spark, "t_insert_by_name", schema, str(tmp_path / "tbl"))
    catalog.insert_select(spark.createDataFrame([("a", 1)], "name string, id int"), "t_insert_by_name")
    got = spark.table("t_insert_by_name").collect()
    assert [(r.id, r.name) for r in got] == [(1, "a")]
    assert dict(spark.table("t_insert_by_name").dtypes)["id"] == "bigint"


def test_table_replace_replaces(spark, tmp_path):
    catalog.table_replace(spark.createDataFrame([(1,)], "x long"), "t_replace", str(tmp_path / "a"))
    catalog.table_replace(spark.createDataFrame([(2,), (3,)], "x long"), "t_replace", str(tmp_path / "b"))
    assert sorted(r.x for r in spark.table("t_replace").collect()) == [2, 3]


def test_validate_and_copy_twice_and_on_missing_path(spark, tmp_path):
    from tillroll.plans import extract

    src = str(tmp_path / "src")
    spark.createDataFrame([(1, "a")], "row_id long, city string").write.parquet(src)
    for i in range(2):
        row = extract.validate_and_copy(spark, src, str(tmp_path / f"dst{i}"), ["ROW_ID", "city"]).first()
        assert row.passed and row.copied_rows == 1 and row.file_count >= 1
    missing = extract.validate_and_copy(spark, str(tmp_path / "nope"), str(tmp_path / "dst9"), ["row_id"]).first()
    assert (missing.exists, missing.file_count, missing.row_count, missing.copied_rows) == (False, 0, 0, 0)
