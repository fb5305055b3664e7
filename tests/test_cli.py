"""Test the command-line interface."""

import pytest

from tests.support.tables import make_order_line, values, write_source
from tillhouse import cli
from tillhouse.registry import get_all_jobs


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(get_all_jobs()) <= set(capsys.readouterr().out.split())


def test_builds_table_and_writes_downstream_report(spark, tmp_path, capsys):
    source = write_source(
        tmp_path / "source", shopify_orders=[make_order_line("#1", total="12.50")]
    )
    target = str(tmp_path / "warehouse")
    output = str(tmp_path / "report")

    cli.main(["fct_orders", source, "--target", target])
    cli.main(["average_order_value_monthly", target, "--output", output])

    assert "#1" in capsys.readouterr().out
    assert values(spark.read.parquet(output), "order_count", "revenue") == [(1, 12.5)]


def test_job_rejects_unsupported_options(capsys):
    with pytest.raises(SystemExit):
        cli.main(["refund_patterns", "anywhere", "--target", "elsewhere"])
    assert "unrecognized arguments" in capsys.readouterr().err
