"""Path utilities for any Hadoop file system configured in the Spark session."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

# On local or mounted disks, Hadoop keeps a checksum file next to each file and fails on names containing a colon.
# These options disable checksum files, including behind a ViewFs mount table. Other file systems are unaffected.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
    "fs.viewfs.impl.disable.cache": "true",
    "fs.viewfs.enable.inner.cache": "false",
}


def join(folder: str, *names: str) -> str:
    """Append ``names`` to a path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def get_java_class(spark: SparkSession, name: str) -> JavaClass:
    """Look up a class in the session's JVM by its fully qualified name."""
    return getattr(spark._jvm, name)


def from_java_strings(spark: SparkSession, array: JavaObject) -> list[str]:
    """Convert a Java array to a list of strings, transferring all elements in one Py4J call."""
    joined = (
        get_java_class(spark, "scala.Predef").genericWrapArray(array).mkString("\0")
    )
    return joined.split("\0") if joined else []


def to_java_strings(spark: SparkSession, locations: Sequence[str]) -> JavaObject:
    """Convert one or more paths to a Java string array, transferring all of them in one Py4J call."""
    return (
        get_java_class(spark, "java.util.regex.Pattern")
        .compile("\0")
        .split("\0".join(locations))
    )


def get_fs_and_path(
    spark: SparkSession, path: str, options: Mapping[str, str] | None = None
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``, applying ``options`` as configuration overrides."""
    hadoop_path = get_java_class(spark, "org.apache.hadoop.fs.Path")(str(path))
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    for name, value in (options or {}).items():
        hadoop_conf.set(name, value)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified absolute path, including its scheme."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def file_fingerprint(spark: SparkSession, path: str) -> str | None:
    """Fingerprint a file by mtime and size. Return None for directories, which have no mtime on some file systems."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return (
        f"{status.getModificationTime()} {status.getLen()}" if status.isFile() else None
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or the total size of all files under a directory."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def _path_components(
    spark: SparkSession, statuses: JavaObject, levels_up: int
) -> list[str]:
    """Return the component ``levels_up`` levels above the base name of each path, in sorted order."""
    hadoop_paths = get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        statuses
    )
    return sorted(
        path.split("/")[-1 - levels_up]
        for path in from_java_strings(spark, hadoop_paths)
    )


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the entries directly under ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    return (
        _path_components(spark, fs.listStatus(hadoop_path), 0)
        if fs.exists(hadoop_path)
        else []
    )


def list_subdirs_containing(spark: SparkSession, folder: str, name: str) -> list[str]:
    """Return the sorted names of the immediate subdirectories of ``folder`` that contain a file called ``name``."""
    fs, pattern = get_fs_and_path(spark, join(folder, "*", name))
    return _path_components(spark, fs.globStatus(pattern), 1)


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    (fs, src_path), (_, dst_path) = get_fs_and_path(spark, path), get_fs_and_path(
        spark, target
    )
    fs.mkdirs(dst_path.getParent())
    if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
        raise OSError(f"{path} cannot be moved to {target}")


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    fs, temp_path = get_fs_and_path(spark, f"{path}.draft")
    stream = fs.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, f"{path}.draft", path)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small text file, or None if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()
