"""The library runs on a Spark installation without any settings of its own."""

import os
import subprocess
import sys

SCRIPT = """
import sys
from playlake.session import build_session
from playlake.plans import facts, loads
spark = build_session("local[2]", driver_memory="2g")
assert facts.top_songs(spark, sys.argv[1]).count() > 0
assert loads.warehouse_star_load(spark, sys.argv[1]).count() > 0
"""


def test_first_example_runs_without_spark_defaults(tmp_path, sf001):
    (tmp_path / "conf").mkdir()
    env = {k: v for k, v in os.environ.items() if not k.startswith("SPARK_")} | {
        "SPARK_CONF_DIR": str(tmp_path / "conf"), "PYTHONPATH": os.path.dirname(os.path.dirname(os.path.abspath(__file__)))}
    done = subprocess.run([sys.executable, "-c", SCRIPT, sf001], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-3000:]
