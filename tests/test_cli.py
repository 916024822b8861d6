"""The command line lists jobs and runs one."""

from fleetlake.__main__ import main


def test_list_names_jobs(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "monthly_revenue" in out and "stream_payment_expiry" in out


def test_run_writes_result(spark, data_dir, scratch):
    assert main(["fleet_census", f"{data_dir}/sf0.001", "--out", f"{scratch}/census"]) == 0
    row = spark.read.parquet(f"{scratch}/census").first()
    assert row.total_cars == row.available + row.rented + row.maintenance + \
        spark.read.parquet(f"{data_dir}/sf0.001/cars.parquet").where(
            "status IS NULL OR status NOT IN ('available', 'rented', 'maintenance')").count()
