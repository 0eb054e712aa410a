"""File utilities built on the Hadoop FileSystem API, so they work on any shared file system."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    hadoop_fs, hadoop_path = resolve_hadoop_path(spark, path)
    return hadoop_fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    hadoop_fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not hadoop_fs.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in hadoop_fs.listStatus(hadoop_path)
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files under a folder."""
    hadoop_fs, hadoop_path = resolve_hadoop_path(spark, path)
    return hadoop_fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and any missing parents. Do nothing if it already exists."""
    hadoop_fs, hadoop_path = resolve_hadoop_path(spark, path)
    hadoop_fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and any missing parent folders."""
    write_text(spark, path, "")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file."""
    hadoop_fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = hadoop_fs.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    hadoop_fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = hadoop_fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
