"""The command-line jobs: ingest, one date's gold row, snapshot."""

from __future__ import annotations

import glob
import os

from brewlake.cli import main


def test_ingest_daily_and_snapshot(spark, sf0001, scratch_dir, capsys):
    root = os.path.join(scratch_dir, "orders")
    archive = os.path.join(sf0001, "order_messages.parquet")
    main(["ingest", "--root", root, "--archive", archive, "--until-caught-up"], spark=spark)
    assert glob.glob(os.path.join(root, "bronze", "event_date=*", "*.parquet"))
    main(["daily", "--root", root, "--date", "2026-03-15"], spark=spark)
    line = capsys.readouterr().out.strip().splitlines()[-1]
    assert line.startswith("2026-03-15,")
    assert glob.glob(os.path.join(root, "gold", "day=2026-03-15", "*.csv"))
    main(["snapshot", "--root", root, "--report-date", "2026-03-15"], spark=spark)
    assert capsys.readouterr().out.strip().endswith("daily_kpis: 1 dates")
    assert glob.glob(os.path.join(root, "snapshot", "reports", "minute_metrics_2026-03-15", "*.csv"))
