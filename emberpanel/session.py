"""Session settings and the shared folder that holds stage tables and checkpoints."""

from __future__ import annotations

import hashlib
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

# Session option naming an explicit folder for stage tables (overrides the checkpoint folder).
STAGE_DIR_CONF = "emberpanel.stage.dir"

_LOCAL_FALLBACK: dict[str, str] = {}


def local_session(app: str = "emberpanel", cores: int | str = "*", partitions: int = 8,
                  memory: str = "8g") -> SparkSession:
    """A local session with the settings every job here expects (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.driver.memory", memory)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (to storage every executor can reach). Only a local
    session without it gets a private temporary folder, made once per application.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for stage tables and checkpoints"
        )
    app_id = spark.sparkContext.applicationId
    if app_id not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[app_id] = tempfile.mkdtemp(prefix="emberpanel-")
    return _LOCAL_FALLBACK[app_id]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the shared folder; returns that folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = checkpoint_root(spark) + "/rdd-checkpoints"
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def stage_root(spark: SparkSession, stage_dir: str | None = None) -> str:
    """Folder for stage tables: explicit argument, then session option, then checkpoint folder."""
    if stage_dir:
        return stage_dir.rstrip("/")
    configured = spark.conf.get(STAGE_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark) + "/emberpanel-stages"


def code_version() -> str:
    """Digest of this library's source, so stage tables made by other code are not reused."""
    digest = hashlib.sha1()
    package = Path(__file__).resolve().parent
    for path in sorted(package.rglob("*.py")):
        digest.update(str(path.relative_to(package)).encode())
        digest.update(path.read_bytes())
    return digest.hexdigest()[:12]
