"""Session helpers: building a session, the shared work folder and file-system probes.

Every operator in the library is independent of the session time zone, so the helpers
here only set what a standalone job needs. Jobs that write (new table versions, serving
snapshots, stream checkpoints) put their output under the shared folder the cluster names
in ``spark.checkpoint.dir``; only a local session with no such setting gets a fresh
folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "ledgerloom", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    AQE re-plans joins and coalesces shuffle partitions at run time and splits skewed
    join partitions; the session zone is pinned to UTC for display only.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local session where it is unset, a fresh folder is made and registered as the
    checkpoint folder. On a cluster an unset value is an error: a machine-local folder
    would not be visible to executors and would vanish with a lost node.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for jobs that write")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerloom-ckpt-"))
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, empty sub-folder of the shared folder for one job's output."""
    return f"{shared_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of a folder; empty when it does not exist."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, p = _path(spark, path)
    fs.mkdirs(p)


def unique_name(prefix: str) -> str:
    """``prefix`` plus a fresh random suffix: every attempt writes a folder of its own,
    so nothing an earlier attempt wrote has to be removed."""
    return f"{prefix}-{uuid.uuid4().hex[:12]}"


def write_marker(spark: SparkSession, path: str, text: str = "") -> bool:
    """Create a small file once (a commit marker). Returns False, and leaves the file as
    it is, when it already exists."""
    fs, p = _path(spark, path)
    if fs.exists(p):
        return False
    staging = _path(spark, unique_name(path + ".pending"))[1]
    out = fs.create(staging, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.rename(staging, p):
        return True
    fs.delete(staging, False)
    return False


def read_marker(spark: SparkSession, path: str) -> str | None:
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(str(line))
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, which run its Arrow functions, as ``--py-files`` would: zip it once per application
    into the shared folder and register the zip with ``addPyFile``."""
    import io
    import zipfile
    from pathlib import Path

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = Path(__file__).resolve().parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for f in sorted(package_dir.rglob("*.py")):
            zf.write(f, f"{package_dir.name}/{f.relative_to(package_dir)}")
    target = f"{new_work_dir(spark, 'pyfiles')}/{package_dir.name}.zip"
    fs, p = _path(spark, target)
    out = fs.create(p, True)
    try:
        out.write(bytearray(buffer.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)
    _SHIPPED.add(app)


# Bytes of stored input per shuffle partition the jobs are sized for; AQE coalesces
# partitions that turn out smaller.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def stored_bytes(spark: SparkSession, path: str) -> int:
    fs, p = _path(spark, path)
    return int(fs.getContentSummary(p).getLength()) if fs.exists(p) else 0


def size_shuffle_partitions(spark: SparkSession, input_path: str,
                            target_bytes: int = TARGET_PARTITION_BYTES) -> int:
    """Set ``spark.sql.shuffle.partitions`` so a full shuffle of the input gets about
    ``target_bytes`` of stored data per partition (never fewer than the cores), and
    return it. For callers that own their session, such as the command line."""
    cores = spark.sparkContext.defaultParallelism
    n = max(cores, -(-stored_bytes(spark, input_path) // target_bytes))
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    return n
