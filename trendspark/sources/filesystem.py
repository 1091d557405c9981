"""Helpers for small marker files on any file system: local, HDFS or an object store.

PySpark has no file system API, so all Hadoop FileSystem calls are confined to this module.
"""

from contextlib import closing

from pyspark.sql import SparkSession


def join_path(root: str, *parts: str) -> str:
    """Append path segments to a directory or URI."""
    return "/".join([str(root).rstrip("/"), *parts])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_marker_names(spark: SparkSession, directory: str) -> list[str]:
    """List a directory's marker file names, or return [] if it does not exist. Names must not contain commas."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM to avoid one Py4J call per entry.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths).strip("{}")
    return (
        listing.replace(qualify_path(spark, directory) + "/", "").split(",")
        if listing
        else []
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file. It has no content, so a partial write is impossible."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a file with a short string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.writeUTF(text)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a string written by :func:`write_text`, or return None if the file does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readUTF()


def make_session_folder(spark: SparkSession, path: str) -> None:
    """Create a new directory that is deleted when the application exits."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
