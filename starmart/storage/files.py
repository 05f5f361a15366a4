"""File utilities for any Hadoop-compatible file system."""

from contextlib import closing

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return (
        jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        jvm_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    file_system, jvm_path = hadoop_path(spark, directory)
    if not file_system.exists(jvm_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(jvm_path)
    )


def make_folder(spark: SparkSession, directory: str) -> None:
    file_system, jvm_path = hadoop_path(spark, directory)
    file_system.mkdirs(jvm_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    file_system, jvm_path = hadoop_path(spark, path)
    file_system.create(jvm_path, False).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    file_system, jvm_path = hadoop_path(spark, path)
    with closing(file_system.create(jvm_path, True)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small UTF-8 file, or None if it doesn't exist."""
    file_system, jvm_path = hadoop_path(spark, path)
    if not file_system.exists(jvm_path):
        return None
    with closing(file_system.open(jvm_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its URI scheme."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.makeQualified(jvm_path).toString()
