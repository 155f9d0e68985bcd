from tallyfold.cli import main, get_query_registry
from tallyfold.sources.storage import read_published


def test_list_describes_every_query(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_query_registry()
    )


def test_query_prints_result(spark, sample_dir, capsys):
    main(["query", "retail.order_count", sample_dir])
    assert "order_count" in capsys.readouterr().out


def test_query_publishes_result_and_side_outputs(spark, sample_dir, tmp_path):
    main(["query", "retail.upsert_orders", sample_dir, str(tmp_path)])
    for name in ("result", "unusable_lines"):
        assert (
            read_published(spark, f"{tmp_path}/retail.upsert_orders", name).count() > 0
        )


def test_job_publishes_reports(spark, sample_dir, tmp_path):
    main(["job", "stock", sample_dir, str(tmp_path)])
    assert read_published(spark, str(tmp_path), "headline").count() > 0


def test_preserves_active_session_config(spark, sample_dir):
    time_zone = spark.conf.get("spark.sql.session.timeZone")
    main(["query", "retail.order_count", sample_dir])
    assert spark.conf.get("spark.sql.session.timeZone") == time_zone


def test_query_runs_with_only_required_csv_exports(spark, tmp_path):
    (tmp_path / "Orders.csv").write_text(
        "1,2013-08-05,7,COMPLETE\n2,2013-08-05,7,COMPLETE\n"
    )
    main(["query", "retail.order_count", "--csv", str(tmp_path), str(tmp_path / "out")])
    assert (
        read_published(spark, f"{tmp_path}/out/retail.order_count", "result")
        .first()
        .order_count
        == 2
    )
