"""Shared Spark session and data folders for the tests.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1 (and the
small ``odd`` copy with nulls and repeated keys, when present).
"""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

ROOT = Path(__file__).resolve().parent.parent
sys.path.insert(0, str(ROOT))
sys.path.insert(0, str(Path(__file__).resolve().parent))
os.environ["PYTHONPATH"] = os.pathsep.join([str(ROOT), str(Path(__file__).resolve().parent),
                                           os.environ.get("PYTHONPATH", "")])


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def data_dirs() -> list[str]:
    root = data_root()
    return [str(root / name) for name in ("sf0.001", "odd") if (root / name).exists()]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="spanlink-test-")
    session = (SparkSession.builder.master("local[4]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.driver.memory", "4g")
               .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", f"{scratch}/shared")
        session.sparkContext.setCheckpointDir(f"{scratch}/shared/checkpoints")
    yield session
    session.stop()


@pytest.fixture()
def tables_dir(tmp_path):
    """An empty folder for tables a test builds itself."""
    return tmp_path
