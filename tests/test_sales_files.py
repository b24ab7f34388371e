"""Raw sales files: headers in any style and order, both line ends, broken lines."""

import datetime as dt

import pytest

from tests.oracle import compare
from tillroll.plans import sales_files
from tillroll.sources.schemas import SCHEMAS, STORE_LINE_COLUMNS

NAMES = [c.replace("_", " ").title() for c in STORE_LINE_COLUMNS]

# Made-up lines, keyed by column, as a store might type them.
PLAIN = dict(zip(STORE_LINE_COLUMNS, ["7", "US-2025-7", "1/2/2025", "", " Same Day", "AB-1", "Zoë  Löwe", "Consumer",
                                      "United States", "Lido", "Ohio", "01234", "East", "OFF-PA-1", "Office Supplies",
                                      "Paper", 'Paper, 22" x 20"', "5.289", "1", "0.0", "-0.4557"], strict=True))
EXPECTED = (7, "US-2025-7", "1/2/2025", None, " Same Day", "AB-1", "Zoë  Löwe", "Consumer", "United States", "Lido", "Ohio",
            "01234", "East", "OFF-PA-1", "Office Supplies", "Paper", 'Paper, 22" x 20"', 5.289, 1, 0.0, -0.4557)


def _csv(values):
    return ",".join('"' + v.replace('"', '""') + '"' if set(v) & {",", '"'} else v for v in values)


def _file(header, order, lines, end="\n"):
    return (end.join([_csv(header)] + [_csv(line[c] for c in order) for line in lines]) + end).encode("latin-1")


def _load(spark, root, work, files):
    rows = [(i, f"sales-{i}.csv", dt.datetime(2025, 1, 2), content) for i, content in enumerate(files, start=1)]
    spark.createDataFrame(rows, SCHEMAS["sales_files"]).write.parquet(f"{root}/sales_files.parquet")
    return sales_files.stage_sales_files(spark, root, work=work)


def test_matches_reference_sql(spark, sf001):
    ok, msg = compare(sales_files.stage_sales_files(spark, sf001), sales_files.STAGE_SALES_FILES_SQL, sf001)
    assert ok, msg


def test_header_style_order_and_line_ends_do_not_matter(spark, tmp_path):
    back = STORE_LINE_COLUMNS[::-1]
    staged = _load(spark, str(tmp_path), str(tmp_path / "work"), [
        _file(NAMES, STORE_LINE_COLUMNS, [PLAIN, PLAIN]),
        _file([f" {c.upper().replace('_', '-')} " for c in back], back, [PLAIN], end="\r\n"),
        _file(NAMES, STORE_LINE_COLUMNS, []),                      # a header only
        _file(NAMES, STORE_LINE_COLUMNS, [PLAIN]).rstrip(b"\n"),   # no line end at the end
        b"",
    ])
    assert sorted(map(tuple, staged.collect())) == [(i, *EXPECTED) for i in (1, 1, 2, 4)]


def test_rejected_lines_carry_their_file(spark, tmp_path):
    work = str(tmp_path / "work")
    whole = _file(NAMES, STORE_LINE_COLUMNS, [PLAIN])
    row = whole.split(b"\n")[1]
    staged = _load(spark, str(tmp_path), work, [
        whole + row[:60] + b"\n" + row + b",1\n\n" + row[:row.index(b'"') + 4],
        _file(NAMES[:-1] + ["Margin"], STORE_LINE_COLUMNS, [PLAIN]),
    ])
    assert [tuple(r) for r in staged.collect()] == [(1, *EXPECTED)]
    rejected = spark.read.parquet(f"{work}/rejected").select("file_id", "line_no", "reason")
    assert sorted(map(tuple, rejected.collect())) == [
        (1, 2, "field_count"), (1, 3, "field_count"), (1, 4, "field_count"), (1, 5, "open_quote"), (2, 1, "bad_header")]
    assert spark.read.parquet(f"{work}/report").first().staged_rows == 1


def test_loading_again_replaces_the_staging_table(spark, sf0001):
    once = sales_files.stage_sales_files(spark, sf0001)
    sales_files.stage_sales_files(spark, sf0001)
    table = spark.table(sales_files.STAGED_TABLE)
    assert table.count() == once.count() > 0
    assert table.exceptAll(once).count() == 0
