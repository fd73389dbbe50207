"""Small file-system operations through Hadoop's FileSystem API.

These work on any URI the cluster can reach (HDFS, object stores, local
paths) and handle only small control files: markers, pointers and the
names of published reports.  Table data always goes through Spark's
distributed readers and writers.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside a folder (empty if missing)."""
    fs, p = _fs_and_path(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p))


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing any file of that name.

    The bytes go to a hidden sibling first and are then renamed into
    place, so a reader sees either the old file or the complete new one.
    """
    fs, p = _fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{p.getName()}.tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    replace(spark, str(tmp.toString()), path)


def replace(spark: SparkSession, source: str, target: str) -> None:
    """Move a file to a target name in one step, replacing a file already there."""
    fs, src = _fs_and_path(spark, source)
    _, dst = _fs_and_path(spark, target)
    jvm = spark.sparkContext._jvm
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    overwrite = spark.sparkContext._gateway.new_array(rename, 1)
    overwrite[0] = rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        fs.makeQualified(dst).toUri(), spark.sparkContext._jsc.hadoopConfiguration()
    )
    context.rename(fs.makeQualified(src), fs.makeQualified(dst), overwrite)


def read_small_text(spark: SparkSession, path: str) -> str:
    """Read a small control file written by write_small_text."""
    fs, p = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def delete_tree(spark: SparkSession, path: str) -> None:
    """Remove a folder this library created itself in the same run."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs_and_path(spark, path)
    fs.mkdirs(p)
