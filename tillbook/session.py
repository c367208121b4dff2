"""Session settings and shared storage locations.

``build_session`` returns a session tuned for the ledger jobs: adaptive
execution (runtime partition coalescing, skew-join splitting, runtime
broadcast of small join sides), UTC timestamps and no web UI.

``work_dir`` resolves where jobs that write tables (imports, merges,
snapshots, reports, stream checkpoints) put their output.  On a cluster this
is the shared folder named by ``spark.checkpoint.dir``; it is never guessed.
Only a local-mode session without that setting gets a fresh private folder.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tillbook",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the ledger defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir``, else a directory already set on the
    context.  A local-mode session without either gets a private folder made
    for this process; any other session without one is an error, because a
    machine-local folder is not visible to executors on other hosts.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    key = sc.applicationId
    if key in _LOCAL_ROOTS:
        return _LOCAL_ROOTS[key]
    current = sc.getCheckpointDir()
    if current:
        return current
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors before running jobs that write tables")
    folder = tempfile.mkdtemp(prefix="tillbook-")
    sc.setCheckpointDir(folder)
    _LOCAL_ROOTS[key] = folder
    return folder


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the session's shared checkpoint root."""
    return "/".join([checkpoint_root(spark).rstrip("/"), "tillbook", *parts])
