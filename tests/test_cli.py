import pytest

from tillroll import cli


def test_cli_runs_a_job_and_writes_parquet(spark, sf0001, tmp_path):
    out = str(tmp_path / "rank")
    assert cli.main(["customer_sales_rank", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["customer_ref", "total", "sales_rank"]


def test_cli_rejects_unknown_job():
    with pytest.raises(SystemExit):
        cli.find_job("no_such_job")


def test_cli_offers_jobs_not_helpers():
    assert cli.find_job("apply_store_changes")
    with pytest.raises(SystemExit):
        cli.find_job("merge_changes_into")
    with pytest.raises(SystemExit):
        cli.find_job("judge_store_lines")
    with pytest.raises(SystemExit):
        cli.find_job("run_store_merge")
