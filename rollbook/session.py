"""Session helpers: a local session for tests and the shared scratch folder of a cluster."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with the settings the jobs expect (ANSI on, AQE on, UI off)."""
    b = SparkSession.builder
    if checkpoint_dir:
        b = b.config("spark.checkpoint.dir", checkpoint_dir)
    return (
        b.master(f"local[{cores}]")
        .appName("rollbook")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide scratch folder named by ``spark.checkpoint.dir``.

    Lineage cuts and intermediate tables go here, never to a machine-local folder.
    When the setting is unset, a local session gets a private folder under the
    system temp directory (recorded in the session); any other session stops
    with an error, since its executors could not share a local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="rollbook-ckpt-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared scratch folder (not created yet)."""
    return f"{shared_dir(spark)}/rollbook/{name}-{uuid.uuid4().hex[:12]}"


def table_path(root: str, name: str) -> str:
    """Path of a named Parquet table inside a folder of tables."""
    return os.path.join(root, f"{name}.parquet")


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and continue from the saved copy.

    A reliable checkpoint survives the loss of executors, unlike a local one.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of a local session.

    Operators that run Python on executors (workbook decoding and export,
    record delivery) import ``rollbook`` inside their tasks.  On a cluster the
    package is deployed with the application (``--py-files`` or an install on
    the executors), so nothing is done there.  A local session started from
    any folder gets a zip of the package through ``addPyFile``, once per
    application, exactly as ``--py-files`` would ship it.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    _SHIPPED.add(app)
    if not sc.master.startswith("local"):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="rollbook-pkg-"), "rollbook.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _dirs, names in os.walk(package_dir):
            for name in names:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
