"""Small file-system checks through Spark's Hadoop client (local, HDFS or S3)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def complete_folders(spark: SparkSession, folder: str, label: str = "batch") -> dict[str, str]:
    """Value -> path of the folders ``<label>=<value>`` whose write has ended.

    A write that was stopped leaves a folder without its success marker."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return {}
    names = [f.getPath().getName() for f in fs.listStatus(root)]
    found = {n.partition("=")[2]: f"{folder.rstrip('/')}/{n}" for n in names if n.startswith(f"{label}=")}
    return {v: p for v, p in found.items() if path_exists(spark, f"{p}/_SUCCESS")}


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has made itself."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def file_sizes(spark: SparkSession, path: str) -> list[int]:
    """Bytes of each file below a folder, or of the one file at ``path``."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(hpath, True)
    sizes = []
    while files.hasNext():
        sizes.append(files.next().getLen())
    return sizes


def stream_reader_for(spark: SparkSession, reader, path: str):
    """Point a file-stream reader at ``path``: a folder is read with all the
    files landed below it; a single file is read through its parent folder
    filtered to its name (file streams watch folders)."""
    if is_directory(spark, path):
        return reader.option("recursiveFileLookup", "true"), path
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name), parent
