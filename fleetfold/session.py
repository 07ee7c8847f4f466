"""Spark session defaults and the shared work folder.

Jobs that write (the activity copy, snapshots, exports, streams) need a folder that every
executor can reach. On a cluster that is the folder named by ``spark.checkpoint.dir``; this
module reads it from the session and only creates a private one when the session runs in
local mode and names none (as in tests).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit the jobs at any scale: adaptive execution (coalescing small shuffle
# partitions, splitting skewed join partitions), UTC session time (the data carries no
# zone; UTC keeps date arithmetic free of daylight saving), and Arrow for pandas batches.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "fleetfold",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-visible folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset and the session is
    local, a private folder is created and registered as the checkpoint directory; on a
    cluster an unset value is an error, since a machine-local folder would not be shared.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if value:
        return value.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    value = tempfile.mkdtemp(prefix="fleetfold-")
    spark.sparkContext.setCheckpointDir(value)
    return value


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/fleetfold/{label}-{uuid.uuid4().hex[:12]}"
