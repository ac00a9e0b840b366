"""Session-level helpers: table loading and shared scratch storage."""

from __future__ import annotations

import tempfile
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shuffle_parts(spark: SparkSession) -> int:
    """The session's shuffle width, the user's sizing knob for wide steps."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written intermediate tables.

    It is the session's ``spark.checkpoint.dir`` (or the folder set with
    ``setCheckpointDir``), which on a cluster names storage every executor
    sees. Only a local-mode session without that setting gets a fresh
    folder of its own, since there the driver and executors share a disk.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if root:
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="kestrel-checkpoints-")
        sc.setCheckpointDir(root)
        return root
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder on shared storage; "
        "jobs write intermediate tables and checkpoints there"
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a directory and return it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = checkpoint_root(spark)
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/kestrel/{label}-{uuid.uuid4().hex}"


def write_once(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder on shared storage and return the written table, so that it is computed once."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the storage its scheme names (local, HDFS, object store)."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Names and bytes of the entries directly under folder ``path``; empty if it is absent."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return {}
    return {str(s.getPath().getName()): int(s.getLen()) for s in fs.listStatus(p)}


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under folder ``path``, in order; empty if it is absent."""
    return sorted(list_sizes(spark, path))


def create_file(spark: SparkSession, path: str, text: str) -> bool:
    """Write ``text`` to a new file; False if the file exists already."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        return False
    try:
        out = fs.create(p, False)
    except Py4JJavaError:  # another writer was faster
        if fs.exists(p):
            return False
        raise
    try:
        out.write(text.encode())
    finally:
        out.close()
    return True


def read_file(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    fs, p = _fs_path(spark, path)
    stream = fs.open(p)
    try:
        return str(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def delete_file(spark: SparkSession, path: str) -> None:
    """Delete one file that this run has written."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, False)


def data_file_count(spark: SparkSession, path: str) -> int:
    """Number of data files (names not starting with '_' or '.') under folder ``path``."""
    return sum(1 for n in list_names(spark, path) if not n.startswith(("_", ".")))
