"""Jobs give the same result when their tasks fail and are retried."""

from __future__ import annotations

import os
import subprocess
import sys

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_raw_daily_kpis_survive_a_failure_of_every_task(small_dir, scratch):
    result = subprocess.run(
        [sys.executable, os.path.join(REPO, "tests", "scripts", "retry_check.py"), small_dir, scratch],
        env=dict(os.environ, PYTHONPATH=REPO), capture_output=True, text=True, timeout=600)
    assert result.returncode == 0, result.stderr[-2000:]
    failures, verdict = result.stdout.strip().splitlines()[-2:]
    assert int(failures) >= 7
    assert verdict == "same"
