"""A local session needs no configuration to store results."""

import os
import subprocess
import sys

JOB = """
import sys
from tapeline.plans.metrics import ticker_metrics_index
from tapeline.session import fresh_dir, local_session, work_root
spark = local_session(cores=2)
assert ticker_metrics_index(spark, sys.argv[1]).count() > 0
assert work_root(spark) == work_root(spark)
assert fresh_dir(spark, "a") != fresh_dir(spark, "a")
"""


def test_a_storing_job_runs_without_any_settings(sf001, tmp_path):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": repo}
    run = subprocess.run([sys.executable, "-c", JOB, sf001], env=env, capture_output=True, text=True)
    assert run.returncode == 0, run.stderr[-2000:]
