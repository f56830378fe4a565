"""The command-line launcher."""

from data_paths import data_dir
from flowlake.__main__ import main
from flowlake.plans.refresh import read_gold


def test_report_and_unknown_report(spark, capsys):
    assert main(["report", "traffic_by_label", data_dir("sf0.001")]) == 0
    assert "total_flows" in capsys.readouterr().out
    assert main(["report", "no_such_report", data_dir("sf0.001")]) == 2


def test_refresh_then_resume(spark, tmp_path):
    lines = f"{data_dir('sf0.001')}/flow_export_lines.parquet"
    root = str(tmp_path / "out")
    assert main(["refresh", lines, root]) == 0
    first = sorted(read_gold(spark, root, "traffic_by_label").collect(), key=repr)
    assert main(["refresh", lines, root, "--resume"]) == 0
    assert sorted(read_gold(spark, root, "traffic_by_label").collect(), key=repr) == first


def test_reports_from_stored_silver(spark, tmp_path, capsys):
    root = str(tmp_path / "out")
    main(["refresh", f"{data_dir('sf0.001')}/flow_export_lines.parquet", root])
    capsys.readouterr()
    assert main(["report", "traffic_by_label", root, "--stored"]) == 0
    shown = capsys.readouterr().out
    assert all(f" {r.total_flows}|" in shown or f"|{r.total_flows} " in shown for r in read_gold(spark, root, "traffic_by_label").collect())
    assert main(["report", "csv_scan", root, "--stored"]) == 2
