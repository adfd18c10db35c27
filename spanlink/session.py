"""Session helpers: table loading, run folders and size-checked broadcasts."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest number of rows a lookup table may have to be shipped to every
# executor; larger tables are joined by shuffle instead.
DEFAULT_BROADCAST_ROWS = 2_000_000
# Largest approximate size in bytes of a broadcast lookup table.
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate and output tables.

    This is ``spark.checkpoint.dir`` when the session names one, else the
    SQL warehouse folder, which on a cluster lives on shared storage too.
    """
    found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.sql.warehouse.dir")
    return str(found).rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for the outputs of one run of ``job``."""
    return f"{shared_dir(spark)}/spanlink-runs/{job}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable, keeping a folder set by the cluster."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    path = f"{shared_dir(spark)}/spanlink-checkpoints"
    spark.sparkContext.setCheckpointDir(path)
    return path


def _row_bytes(df: DataFrame) -> F.Column:
    """Approximate in-memory bytes of one row: string and binary lengths, 8 per other value, per array element."""
    parts = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            parts.append(F.coalesce(F.octet_length(c), F.lit(0)) + 8)
        elif isinstance(f.dataType, T.ArrayType):
            parts.append(F.coalesce(F.size(c), F.lit(0)) * 8 + 16)
        else:
            parts.append(F.lit(8))
    total = F.lit(16)
    for p in parts:
        total = total + p
    return total


def is_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """True if ``df`` has few enough rows and approximate bytes to be sent to every executor."""
    n, size = df.agg(F.count(F.lit(1)), F.sum(_row_bytes(df))).first()
    return n <= max_rows and (size or 0) <= max_bytes


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                       max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only when its size is proven small.

    Knowledge-base lookups are usually small enough to ship to every
    executor, which keeps the large side of the join in place.  Rows and
    approximate bytes are measured first, in one aggregation; above either
    limit the join is left to the planner (shuffle join with adaptive skew
    handling).
    """
    return F.broadcast(df) if is_small(df, max_rows, max_bytes) else df


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet and return the table read back from ``path``.

    Reading back cuts the lineage, so a later action does not redo the work
    and a lost executor only costs the files it had not yet written.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def share(spark: SparkSession, value: Any) -> Callable[[], Any]:
    """Send ``value`` to every executor; the function returned gives it back inside tasks.

    Objects of this package travel with their code, so workers need no copy of
    the package.  Each Python worker unpacks the value once and keeps it for
    later tasks, with whatever the object remembers by then.  The caller
    answers for its size.
    """
    sent = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    def shared() -> Any:
        held = sent.value
        if "value" not in held:
            held["value"] = cloudpickle.loads(held.pop("packed"))
        return held["value"]

    return shared
