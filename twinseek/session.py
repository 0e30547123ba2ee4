"""Session helpers: the shared work folder and file-system checks."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app: str = "twinseek", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    On a cluster, leave ``master`` unset and size ``shuffle_partitions`` so that
    one partition of the largest shuffle fits an executor core (roughly
    input bytes / 128 MB); adaptive execution coalesces small ones and splits
    skewed join partitions at run time.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


_LOCAL_ROOTS: dict[int, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Stage outputs, stream checkpoints and lineage cuts live below it, so that
    every executor sees them and they survive the loss of any machine. Only a
    local-mode session with no setting gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder on shared storage "
            "(HDFS, S3, ...) that every executor can reach")
    key = id(sc)
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="twinseek-")
        sc.setCheckpointDir(_LOCAL_ROOTS[key])
    return _LOCAL_ROOTS[key]


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder below the shared root for named job outputs."""
    return "/".join([checkpoint_root(spark), "twinseek", *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder below the shared root (one per run)."""
    return work_dir(spark, *parts, uuid.uuid4().hex[:12])


def save_rows(rows: DataFrame, *parts: str) -> DataFrame:
    """Write the rows to a new table below the shared root and read it back, so that
    later steps neither compute them again nor depend on how they came about."""
    path = fresh_dir(rows.sparkSession, *(parts or ("tables",)))
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, S3, ...)."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a new small marker file, published atomically by a rename.

    Markers are never replaced: a later commit writes a marker of its own.
    """
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        raise FileExistsError(path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(path + "." + uuid.uuid4().hex + ".tmp")
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, jpath):
        raise FileExistsError(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    fs, jpath = _fs(spark, folder)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath))


def read_marker(spark: SparkSession, path: str) -> str | None:
    """The text of a marker file, or None when it does not exist."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(jpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()
