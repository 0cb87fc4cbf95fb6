"""Hadoop file system helpers for operations that have no PySpark API."""

import uuid
from urllib.parse import unquote, urlsplit

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"

# Matches the data files, partition directories, markers and hidden files of a completed or interrupted job.
_JOB_OUTPUT_GLOB = "{part-*,*=*,_*,.*}"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the success marker of a completed job."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in ``folder``, excluding hidden and marker files, or ``[]`` if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Atomically create a small text file. Raises ``FileExistsError`` if it already exists."""
    fs, target_path = resolve_hadoop_path(spark, f"{folder}/{name}")
    _, temp_path = resolve_hadoop_path(spark, f"{folder}/.{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(f"{folder}/{name} was written by another job")


def require_disjoint_paths(spark: SparkSession, first: str, second: str) -> None:
    """Raise if the paths are equal or nested, since overwriting one would delete or modify the other."""
    first_prefix = _qualified_prefix(spark, first)
    second_prefix = _qualified_prefix(spark, second)
    if first_prefix.startswith(second_prefix) or second_prefix.startswith(first_prefix):
        raise ValueError(f"the paths {first} and {second} overlap")


def require_only_matching_names(spark: SparkSession, output: str, names: str) -> None:
    """Raise unless ``output`` is absent or is a directory whose entries all match the glob pattern ``names``."""
    fs, output_path = resolve_hadoop_path(spark, output)
    if not fs.exists(output_path):
        return
    _, glob_path = resolve_hadoop_path(spark, f"{output}/{names}")
    if not fs.isDirectory(output_path) or len(fs.globStatus(glob_path) or []) < len(
        fs.listStatus(output_path)
    ):
        raise FileExistsError(
            f"{output} holds something other than earlier output, and will not be replaced"
        )


def require_replaceable(df: DataFrame, output: str) -> None:
    """Raise unless ``output`` is absent, or contains only Spark job output and no input files of ``df``."""
    spark = df.sparkSession
    if not exists(spark, output):
        return
    require_only_matching_names(spark, output, _JOB_OUTPUT_GLOB)
    prefix = _qualified_prefix(spark, output)
    if any(_normalize_uri(uri).startswith(prefix) for uri in df.inputFiles()):
        raise ValueError(f"the output {output} and the input overlap")


def _qualified_prefix(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return _normalize_uri(fs.makeQualified(hadoop_path).toUri().toString())


def _normalize_uri(uri: str) -> str:
    parts = urlsplit(uri)
    return f"{parts.scheme}://{parts.netloc}{unquote(parts.path).rstrip('/')}/"
