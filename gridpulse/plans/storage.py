"""Small helpers over the cluster file system (through Hadoop's FileSystem,
so they work on HDFS, object stores and local paths alike)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty if it is missing)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Data files below ``path``: entries not starting with '_' or '.'."""
    return [n for n in list_names(spark, path) if not n.startswith(("_", "."))]


def committed(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the folders ``<path>/<prefix>...`` that hold a ``_SUCCESS``
    marker, i.e. whose write job committed; one call to the file system."""
    fs, pattern = _fs(spark, f"{path.rstrip('/')}/{prefix}*/_SUCCESS")
    return sorted(s.getPath().getParent().getName() for s in fs.globStatus(pattern) or [])


def committed_versions(spark: SparkSession, path: str, prefix: str = "v=") -> list[int]:
    """Numbers of the committed folders ``<path>/<prefix><n>``, ascending."""
    numbers = (name[len(prefix):] for name in committed(spark, path, prefix))
    return sorted(int(n) for n in numbers if n.isdigit())
