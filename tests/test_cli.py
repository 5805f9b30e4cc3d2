import tempfile

from casewatch import cli


def test_every_registered_job_is_reachable():
    names = set(cli.jobs())
    assert {"case_app_bayes_model", "app_alert_report", "ip_traffic_report", "device_city_extract",
            "seller_app_prior", "ip_owner_pairs_stream"} <= names


def test_runs_a_daily_job_with_options(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = out + "/rows"
    code = cli.main(["app_alert_report", "--source", sf001, "--bizdate", "20261010", "--excluded", "21000000",
                     "--out-root", out + "/store", "--output", rows])
    assert code == 0
    assert spark.read.parquet(rows).count() > 0


def test_options_take_the_type_their_parameter_declares():
    assert cli._convert("20261010,20261011", "list[str] | None") == ["20261010", "20261011"]
    assert cli._convert("owner_id_cnt=5", "Mapping[str, int] | None") == {"owner_id_cnt": 5}
    assert cli._convert("20261010", "str | None") == "20261010"
    assert cli._convert("30", "float") == 30.0
    assert cli._convert("7", "int | None") == 7
