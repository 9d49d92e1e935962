"""The command line lists every named job and writes a result."""

from __future__ import annotations

import os

import pytest

from cardwatch.__main__ import jobs


def test_cli_knows_every_job():
    names = jobs()
    assert "monthly_fraud_summary" in names and "nightly_load" in names and "feed_hourly_fraud" in names


def test_cli_writes_result(spark, data_root, tmp_path):
    from cardwatch.__main__ import main

    out = str(tmp_path / "hours")
    assert main(["fraud_by_hour", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_cli_passes_month_and_amount(spark, data_root, tmp_path):
    from cardwatch import catalog
    from cardwatch.__main__ import main

    base = os.path.join(data_root, "sf0.001")
    for job, option, value in (("month_stats", "month", "2018-03-09"), ("review_queue", "amount", "20")):
        out = str(tmp_path / job)
        assert main([job, base, f"--{option}", value, "--out", out]) == 0
        expected = getattr(catalog, job)(spark, base, **{option: value})
        assert sorted(spark.read.parquet(out).collect()) == sorted(expected.collect())
    with pytest.raises(SystemExit):
        main(["fraud_by_hour", base, "--month", "2018-01-01"])


def test_cli_passes_months_and_amounts_to_the_procedures(spark, data_root, tmp_path):
    from cardwatch.__main__ import main

    out = str(tmp_path / "calls")
    base = os.path.join(data_root, "sf0.001")
    assert main(["procedure_calls", base, "--month", "2018-03-01,2018-04-30", "--amount", "20", "--out", out]) == 0
    assert {r.argument for r in spark.read.parquet(out).collect()} == {"2018-03-01", "2018-04-30", "20.00"}


def test_cli_loads_a_csv_file(spark, tmp_path):
    """Made-up rows with quotes, line breaks, null tokens and a short line."""
    from cardwatch.__main__ import main

    path, out = tmp_path / "export.csv", str(tmp_path / "landing")
    lines = ['TransactionID,TransactionDT,TransactionAmt,isFraud,card4', '1,0,12.5,0,"a ""b"",\nc"', "2,60,NA,1,", "3,61,1e3,0"]
    path.write_text("\n".join(lines) + "\n")
    assert main(["load_csv", str(path), "--out", out]) == 0
    rows = [tuple(r)[2:] for r in spark.read.parquet(out).collect()]
    assert sorted(map(str, rows)) == sorted(map(str, [(12.5, 0, 'a "b",\nc'), (None, 1, "unknown"), (1000.0, 0, "unknown")]))
    path.write_text("\n".join([*lines, "4,62,1,0,visa,more"]) + "\n")
    with pytest.raises(ValueError, match="more fields"):
        main(["load_csv", str(path), "--out", out])
    with pytest.raises(FileNotFoundError):
        main(["load_csv", str(tmp_path / "none.csv"), "--out", out])
    assert spark.read.parquet(out).count() == 3
