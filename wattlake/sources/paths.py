"""Path resolution for any file system that Spark supports."""

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def resolve_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a Spark path to a URI that Python tasks can open with PyArrow."""
    _, qualified_path = resolve_hadoop_path(spark, path)
    return qualified_path.toUri().toASCIIString().replace("s3a://", "s3://", 1)
