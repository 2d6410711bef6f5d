"""The command-line runner finds every job and runs one."""

from tests.compare import data_dir
from tripmart.__main__ import main


def test_running_a_job_writes_its_result(spark, tmp_path):
    out = str(tmp_path / "hour_of_week")
    assert main(["hour_of_week_mart", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_refreshes_go_on_in_a_lasting_warehouse(spark, tmp_path, capsys):
    # The delivered trips hold an unknown vendor, so the fact fails its test and the run as well.
    options = ["--location", f"{tmp_path}/warehouse", "--database", "cli_warehouse"]
    for _ in range(2):
        assert main(["refresh_warehouse", data_dir("sf0.001"), *options]) == 1
        assert "fct_trips" in capsys.readouterr().out
    loads = spark.read.json(f"{tmp_path}/warehouse/fct_trips/_load_log").where("status = 'committed'")
    assert sorted(len(r.months) > 2 for r in loads.collect()) == [False, True]
    assert spark.table("cli_warehouse.fct_trips").count() > 0
    spark.sql("DROP DATABASE cli_warehouse CASCADE")
