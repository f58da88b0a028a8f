"""Session settings the jobs rely on, and the shared folder for checkpoints and outputs."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def builder(master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession.Builder:
    """A session builder with the settings the jobs are written for.

    AQE re-plans joins and partition counts at run time and splits skewed join
    partitions; times are UTC; the web UI is off.  Local sessions spread small
    files over their cores before parsing (``sources.tables.spread``).
    """
    b = SparkSession.builder.appName("shopflow")
    if master:
        b = b.master(master)
        local = re.fullmatch(r"local\[(\d+|\*)\]", master)
        if local:
            cores = os.cpu_count() if local[1] == "*" else local[1]
            b = b.config("spark.shopflow.parse.partitions", str(cores))
    b = (
        b.config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b


LIVE_PARTITIONS = "spark.shopflow.live.partitions"
LEAST_LIVE_PARTITIONS = 12


@contextmanager
def live_settings(spark: SparkSession, settle: bool = True) -> Iterator[None]:
    """Settings for the live query that is started and awaited inside; the session's own come back afterwards.

    Every partition of a live query saves its state in each micro-batch, however small that is.  So there is one
    for each core, not one for each of ``spark.sql.shuffle.partitions`` (which stays the upper limit), and only changes
    are saved.  ``spark.shopflow.live.partitions`` sets another number; a query keeps the one it began with.
    Without ``settle`` no empty micro-batch follows to let go of old state; the next one does that.
    """
    cores = max(spark.sparkContext.defaultParallelism, LEAST_LIVE_PARTITIONS)
    usual = str(min(int(spark.conf.get("spark.sql.shuffle.partitions")), cores))
    store = "spark.sql.streaming.stateStore."
    wanted = {
        "spark.sql.shuffle.partitions": spark.conf.get(LIVE_PARTITIONS, usual),
        f"{store}providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{store}rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.noDataMicroBatches.enabled": str(settle).lower(),
    }
    before = {name: spark.conf.get(name, None) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


_FALLBACK: dict[int, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir``.  When the session has none (a local run or a
    test), one fresh local folder is made for this session and used as the RDD
    checkpoint folder too.
    """
    current = spark.conf.get(CHECKPOINT_CONF, None)
    if current:
        return current
    key = id(spark.sparkContext)
    if key not in _FALLBACK:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        _FALLBACK[key] = tempfile.mkdtemp(prefix="shopflow-")
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(_FALLBACK[key])
    return _FALLBACK[key]


def checkpoint(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared folder, for steps that read it more than once."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of a job."""
    base = shared_dir(spark)
    path = os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")
    if not re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", path):
        os.makedirs(path, exist_ok=True)
    return path


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (for pandas state functions).

    The package is zipped into the shared folder and added with ``addPyFile``, as a
    job submitted with ``--py-files`` would have it.  Done once per session.
    """
    import zipfile

    key = id(spark.sparkContext)
    if key in _SHIPPED:
        return
    if "://" in shared_dir(spark) or re.match(r"(?!file:)[A-Za-z][A-Za-z0-9+.-]*:", shared_dir(spark)):
        # a cluster folder: the package comes with the job (``--py-files``)
        _SHIPPED.add(key)
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    folder = run_dir(spark, "pyfiles").removeprefix("file:")
    os.makedirs(folder, exist_ok=True)
    target = os.path.join(folder, "shopflow.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(key)
