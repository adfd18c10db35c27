"""Jobs run where Python workers have no copy of the package."""

from __future__ import annotations

import os
import subprocess
import sys

from conftest import ROOT, data_root

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])  # for this process only
from pyspark.sql import SparkSession
from spanlink.plans import linking_jobs
spark = (SparkSession.builder.master("local[2]").config("spark.sql.shuffle.partitions", "4").config("spark.ui.enabled", "false")
         .config("spark.checkpoint.dir", sys.argv[3]).config("spark.sql.warehouse.dir", sys.argv[3]).getOrCreate())
print("links", linking_jobs.link_entities(spark, sys.argv[2]).count())
"""


def test_linking_without_the_package_on_workers(tmp_path):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    args = [sys.executable, "-c", SCRIPT, str(ROOT), str(data_root() / "sf0.001"), str(tmp_path / "shared")]
    done = subprocess.run(args, cwd=tmp_path, env=env, capture_output=True, text=True, check=False)
    assert done.returncode == 0, done.stderr[-3000:]
    assert int(done.stdout.split("links ")[1].split()[0]) > 0
