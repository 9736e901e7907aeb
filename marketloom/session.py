"""Spark session configuration and shared storage for intermediate results."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

# Maps (session ID, config key) to the original value, followed by the active overrides in the order applied.
_conf_overrides: dict[tuple[str, str], dict[object, str | None]] = {}
_conf_overrides_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the UTC time zone and checkpoint cleanup. Jobs do not depend on these defaults."""
    builder = SparkSession.builder.appName("marketloom")
    if master:
        builder = builder.master(master)
    return builder.config(map=_SESSION_DEFAULTS | dict(settings or {})).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the shared directory that is accessible to all executors and survives executor loss.

    On a cluster, it must be configured through ``spark.checkpoint.dir``. Only local mode falls back
    to a temporary directory, which is deleted at process exit.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="marketloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/marketloom-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so the result survives executor loss."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return df.checkpoint()


def store_columns(df: DataFrame) -> DataFrame:
    """Materialize ``df`` like ``cut_lineage``, but as Parquet for smaller files and column pruning."""
    path = scratch_folder(df.sparkSession)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring them on exit.

    Overrides are visible to other threads using the session, so only override settings that cannot affect results.
    Contexts may overlap and exit in any order; the original value is restored when the last one exits.
    """
    session_id = spark._jsparkSession.sessionUUID()
    override_token = object()
    with _conf_overrides_lock:
        for key, value in settings.items():
            _conf_overrides.setdefault(
                (session_id, key), {None: spark.conf.get(key, None)}
            )[override_token] = value
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _conf_overrides_lock:
            for key in settings:
                del _conf_overrides[session_id, key][override_token]
                *earlier_values, value = _conf_overrides[session_id, key].values()
                if not earlier_values:
                    del _conf_overrides[session_id, key]
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
