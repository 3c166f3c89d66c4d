"""Session helpers: building a session and locating shared folders.

Jobs never pick machine-local folders on a cluster. Lineage cuts and the
lakehouse default both live under ``spark.checkpoint.dir``, the shared folder
a cluster names; only when it is unset (a laptop or a test) is one set here.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

LAKE_CONF = "spark.pitwall.lake.dir"

# Folders of the tables that this process has staged, so that it removes nothing else
_STAGED: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "pitwall", extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution, UTC time and no web UI."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    Without one, a local session gets a private folder; on a cluster, whose
    machines could not read each other's files there, it is an error.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured
    current = sc.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
    local = tempfile.mkdtemp(prefix="pitwall-ckpt-")
    sc.setCheckpointDir(local)
    return local


def lake_dir(spark: SparkSession, lake: str | None = None, root: str = "") -> str:
    """Root folder of the lakehouse tables (bronze, silver, gold, warehouse, exports, models).

    An explicit ``lake`` is taken as it is. Otherwise each input folder
    ``root`` has a folder of its own, so that runs on different inputs never
    share tables or models, inside the ``spark.pitwall.lake.dir`` setting or
    else inside ``lake`` in the shared checkpoint folder.
    """
    if lake:
        return lake.rstrip("/")
    base = spark.conf.get(LAKE_CONF, None) or ensure_checkpoint_dir(spark).rstrip("/") + "/lake"
    tag = hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{base.rstrip('/')}/{os.path.basename(root.rstrip('/')) or 'input'}-{tag}"


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()``, but the staged copy is
    columnar, so later scans read only the columns they use. Each call takes
    a fresh folder, so nothing already there is overwritten.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/staged/{uuid.uuid4().hex}/{name}"
    df.write.mode("errorifexists").parquet(path)
    staged = spark.read.parquet(path)
    _STAGED[staged] = path
    return staged


def drop_staged(*tables: DataFrame) -> None:
    """Delete tables that :func:`stage_table` returned, once nothing reads them any more; others stay."""
    for table in tables:
        path = _STAGED.pop(table, None)
        if path is not None:
            spark = table.sparkSession
            located = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            located.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(located, True)


def run_concurrently(tasks: dict[str, Callable[[], object]], max_workers: int = 8) -> dict[str, object]:
    """Run independent Spark actions from driver threads so their jobs share the cluster.

    Small jobs (one table each) then fill the executors together instead of
    one after another. Results come back under the tasks' names; if any task
    failed, the first error (in task order) is raised after all have ended.
    """
    if not tasks:
        return {}
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        errors = {name: f.exception() for name, f in futures.items()}
    for name, err in errors.items():
        if err is not None:
            raise err
    return {name: f.result() for name, f in futures.items()}
