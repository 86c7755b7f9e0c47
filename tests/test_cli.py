"""The command-line runner starts a session, runs a job and prints its rows."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

ROOT = Path(__file__).resolve().parents[1]


def test_runs_a_job(data_dir, scratch):
    out = subprocess.run(
        [sys.executable, "-m", "teamscore", "settings_check", str(data_dir / "sf0.001"),
         "--master", "local[2]", "--out", str(scratch / "cli-out")],
        cwd=ROOT, capture_output=True, text=True, timeout=600,
        env={**os.environ, "PYTHONPATH": str(ROOT)})
    assert out.returncode == 0, out.stderr[-2000:]
    assert "rows" in out.stdout.splitlines()[-1]


def test_unknown_job_is_refused(data_dir):
    out = subprocess.run([sys.executable, "-m", "teamscore", "no_such_job", str(data_dir)],
                         cwd=ROOT, capture_output=True, text=True, timeout=600,
                         env={**os.environ, "PYTHONPATH": str(ROOT)})
    assert out.returncode != 0
    assert "unknown job" in out.stderr
