"""The command-line runner lists jobs and runs one into an output folder."""

from __future__ import annotations

import os

from sifter.__main__ import available_jobs, main
from tests.conftest import data_root


def test_lists_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "top_outflow_customers" in out and "stream_basket_state" in out
    assert len(available_jobs()) >= 100


def test_runs_a_job_into_a_folder(spark, scratch_dir):
    out = os.path.join(scratch_dir, "cli_riskiest")
    assert main(["run", "riskiest_job", data_root("sf0.01"), "--out", out, "--format", "json"]) == 0
    rows = spark.read.json(out).collect()
    assert len(rows) == 1 and rows[0]["job_type"]


def test_unknown_job_is_refused(capsys):
    assert main(["run", "no_such_job", data_root("sf0.01")]) == 2
