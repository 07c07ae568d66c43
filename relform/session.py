"""Session helpers: recommended settings and the shared checkpoint folder."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

from relform.operators.sizes import parse_bytes

# Settings the jobs are written for.  AQE re-plans joins and coalesces
# shuffle partitions at run time; its skew-join rule splits the partition
# of a hot key (the placeholder crash 0 holds about a tenth of all people).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def configure(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply the recommended settings to a session builder."""
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder


#: For jobs of many steps over long texts. Shuffle files go when the action that wrote them ends,
#: not when the driver's garbage collector finds them; Spark writes a missing one again if a later
#: action needs it. Smaller batches to Python workers bound the memory that texts take there.
LEAN_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
}

#: For steps that send rows by key. A task may hold all rows that it reads until it has sent them, and
#: staged rows take many times their compressed size then, so it reads few of them.
SMALL_READS = {"spark.sql.files.maxPartitionBytes": "16m"}

#: For steps that also group by keys with few rows each. Counts of such keys compress well, so few bytes
#: of them are merged into one task.
SMALL_GROUPS = SMALL_READS | {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m"}


@contextmanager
def _settings(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    before = {name: spark.conf.get(name, None) for name in conf}
    for name, value in conf.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def lean_steps(spark: SparkSession) -> AbstractContextManager[None]:
    """Apply ``LEAN_CONF`` to the actions within this block, then restore the session's settings."""
    return _settings(spark, LEAN_CONF)


def bounded_tasks(spark: SparkSession, sizes: Mapping[str, str]) -> AbstractContextManager[None]:
    """Apply ``sizes`` to the actions within this block, where the session doesn't have smaller ones."""
    now = {name: spark.conf.get(name, None) for name in sizes}
    larger = {n: v for n, v in sizes.items() if now[n] is None or parse_bytes(now[n]) > parse_bytes(v)}
    return _settings(spark, larger)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and scratch tables.

    Taken from the session (``spark.checkpoint.dir`` or a directory set on
    the SparkContext).  Jobs that cut lineage need it on a cluster, where it
    must name storage every executor can reach.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "reachable by all executors"
            )
        # A single-machine session (tests, local runs) may use its own folder.
        conf = tempfile.mkdtemp(prefix="relform-checkpoints-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, run-unique folder under the checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/relform-scratch/{label}-{uuid.uuid4().hex[:12]}"
