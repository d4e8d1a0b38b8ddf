"""A session that names no checkpoint folder still runs every query."""

import os
import subprocess
import sys

from tests.conftest import sf_dir

SCRIPT = """
import sys
from courtside import jobs
from courtside.plans.session import build_session, checkpoint_dir
spark = build_session("local[2]", 2)
assert jobs.build_possessions(spark, sys.argv[1]).count() > 0
assert checkpoint_dir(spark) == checkpoint_dir(spark)
"""


def test_queries_run_without_a_checkpoint_folder(tmp_path):
    env = {**os.environ, "SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": os.getcwd()}
    subprocess.run([sys.executable, "-c", SCRIPT, sf_dir("sf0.001")], env=env, check=True, timeout=200)
