"""File utilities for any Hadoop-compatible file system: local, HDFS or an object store."""

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return a sorted list of the files and directories matching a path or glob pattern."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def rename_path(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    (file_system, src), (_, dst) = resolve_hadoop_path(
        spark, source
    ), resolve_hadoop_path(spark, target)
    file_system.mkdirs(dst.getParent())
    if file_system.exists(dst) or not file_system.rename(src, dst):
        raise OSError(f"Could not move {source} to {target}")


def parquet_layout(spark: SparkSession, path: str) -> str:
    """Return a Parquet file's schema as a string, reading only the footer."""
    parquet = spark._jvm.org.apache.parquet
    skip_row_groups = parquet.format.converter.ParquetMetadataConverter.SKIP_ROW_GROUPS
    footer = parquet.hadoop.ParquetFileReader.readFooter(
        spark._jsc.hadoopConfiguration(),
        resolve_hadoop_path(spark, path)[1],
        skip_row_groups,
    )
    return footer.getFileMetaData().getSchema().getFields().toString()
