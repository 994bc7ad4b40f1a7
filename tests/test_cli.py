"""The command-line entry runs a job over a tables folder and writes its result."""

import os
import subprocess
import sys

import pyarrow.parquet as pq


def test_cli_writes_a_job_result(sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "top_ships")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run(
        [sys.executable, "-m", "tidewater", "top_ships", sf0001, "--out", out],
        cwd=repo,
        check=True,
        capture_output=True,
        timeout=600,
    )
    table = pq.read_table(out)
    assert table.column_names == ["source_id", "records"]
    assert 0 < table.num_rows <= 20
