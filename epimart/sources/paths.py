"""Path checks for any Hadoop-compatible file system that avoid a full file listing."""

from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def has_data(spark: SparkSession, pattern: str) -> bool:
    """Return whether Spark would read any file at or under the path, which need not exist."""
    file_system, path = _resolve_path(spark, pattern)
    for match in file_system.globStatus(path) or ():
        root = match.getPath().toString()
        files = file_system.listFiles(match.getPath(), True)
        while files.hasNext():
            relative_path = files.next().getPath().toString().removeprefix(root)
            if "/_" not in relative_path and "/." not in relative_path:
                return True
    return False


def overlaps(spark: SparkSession, pattern: str, directories: Sequence[str]) -> bool:
    """Return whether any glob match equals, is inside, or contains one of the directories."""
    prefixes = [
        _as_prefix(_resolve_path(spark, directory)[1]) for directory in directories
    ]
    file_system, path = _resolve_path(spark, pattern)
    matches = (
        _as_prefix(match.getPath()) for match in file_system.globStatus(path) or ()
    )
    return any(a.startswith(b) or b.startswith(a) for a in matches for b in prefixes)


def _resolve_path(spark: SparkSession, path_str: str) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(path_str)
    file_system = path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    return file_system, file_system.makeQualified(path)


def _as_prefix(path: JavaObject) -> str:
    return path.toString().rstrip("/") + "/"
