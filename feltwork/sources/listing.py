"""List a flat directory through the Hadoop API, using the session's file systems, endpoints and credentials.

Spark's built-in listing skips empty files and names starting with ``_`` or ``.``, and loads the entire listing into
memory. Storage systems list a directory sequentially, so the work cannot be split across tasks and is paginated instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_micros

from feltwork.errors import MissingInputError
from feltwork.sources import paths

# Maximum number of files held in memory, planned or broadcast at once.
PAGE_FILES = 50_000
_FILES_PER_CALL = 2000


class ListedFile(NamedTuple):
    """A file's name relative to its directory, size in bytes, and modification time in epoch microseconds."""

    path: str
    length: int
    modified: int


def walk(spark: SparkSession, folder: str) -> Iterator[ListedFile]:
    """Iterate over the files directly under ``folder``, including hidden and empty files."""
    fs, hadoop_path = paths.get_fs_and_path(spark, folder, paths.NO_CHECKSUM_OPTIONS)
    if not fs.isDirectory(hadoop_path):
        raise MissingInputError(f"there is no folder at {folder}")
    return _iter_file_statuses(spark, fs.listStatusIterator(hadoop_path))


def iter_listed_files(manifest_df: DataFrame) -> Iterator[ListedFile]:
    """Iterate over the files in a ``(path, length, modified)`` manifest, fetching one partition at a time."""
    files_df = manifest_df.select("path", "length", unix_micros("modified"))
    return map(ListedFile._make, files_df.toLocalIterator(prefetchPartitions=True))


def filter_existing_files(
    spark: SparkSession, folder: str, files: Sequence[ListedFile]
) -> list[ListedFile]:
    """Return the ``files`` that still exist in ``folder``, checked in one JVM batch. ``files`` must not be empty."""
    fs, hadoop_path = paths.get_fs_and_path(spark, folder, paths.NO_CHECKSUM_OPTIONS)
    lookup = paths.get_java_class(
        spark, "java.lang.invoke.MethodHandles"
    ).publicLookup()
    path_class = hadoop_path.getClass()
    method_type, string_class, void_class, boolean_class = (
        paths.get_java_class(spark, f"java.lang.{name}")
        for name in ("invoke.MethodType", "String", "Void", "Boolean")
    )
    fs_class = paths.get_java_class(
        spark, "org.apache.hadoop.fs.FileSystem"
    )._java_lang_class
    path_constructor = lookup.findConstructor(
        path_class,
        method_type.methodType(void_class.TYPE, string_class._java_lang_class),
    )
    exists_handle = lookup.findVirtual(
        fs_class, "exists", method_type.methodType(boolean_class.TYPE, path_class)
    ).bindTo(fs)
    file_paths = paths.to_java_strings(
        spark, [paths.join(folder, file.path) for file in files]
    )
    values = paths.get_java_class(
        spark, "org.apache.commons.collections4.IteratorUtils"
    ).getIterator(file_paths)
    for transformer in _to_java_functions(spark, path_constructor, exists_handle):
        values = paths.get_java_class(
            spark, "org.apache.commons.collections4.CollectionUtils"
        ).collect(values, transformer)
    return [
        file
        for file, exists in zip(files, paths.from_java_strings(spark, values.toArray()))
        if exists == "true"
    ]


def pages(
    files: Iterable[ListedFile], size: int | None = None
) -> Iterator[list[ListedFile]]:
    """Yield ``files`` in pages of at most ``size``, which defaults to ``PAGE_FILES``."""
    files = iter(files)
    while page := list(islice(files, size or PAGE_FILES)):
        yield page


def _iter_file_statuses(
    spark: SparkSession, entries: JavaObject
) -> Iterator[ListedFile]:
    """Consume a Hadoop iterator in batches. Per-file Py4J calls would take far longer than the listing itself."""
    collection_utils, transformer_utils, predicate_utils = (
        paths.get_java_class(spark, f"org.apache.commons.collections4.{name}Utils")
        for name in ("Collection", "Transformer", "Predicate")
    )
    has_next, get_next = _java_getters(spark, "RemoteIterator", "hasNext", "next")
    is_file, *field_getters = _java_getters(
        spark, "FileStatus", "isFile", "getPath", "getLen", "getModificationTime"
    )
    next_or_null = transformer_utils.ifTransformer(
        predicate_utils.asPredicate(has_next),
        get_next,
        transformer_utils.nullTransformer(),
    )
    file_filter = predicate_utils.nullIsFalsePredicate(
        predicate_utils.asPredicate(is_file)
    )
    iterator_refs = paths.get_java_class(spark, "java.util.Collections").nCopies(
        _FILES_PER_CALL, entries
    )
    while entries.hasNext():
        statuses = collection_utils.select(
            collection_utils.collect(iterator_refs, next_or_null), file_filter
        )
        columns = (
            paths.from_java_strings(
                spark, collection_utils.collect(statuses, getter).toArray()
            )
            for getter in field_getters
        )
        for file_path, length, modified_ms in zip(*columns):
            yield ListedFile(
                file_path.rpartition("/")[2], int(length), int(modified_ms) * 1000
            )


def _java_getters(spark: SparkSession, owner: str, *methods: str) -> list[JavaObject]:
    """Wrap methods of the Hadoop file system class ``owner`` as functions that the JVM can map over a collection."""
    lookup = paths.get_java_class(
        spark, "java.lang.invoke.MethodHandles"
    ).publicLookup()
    owner_class = paths.get_java_class(
        spark, f"org.apache.hadoop.fs.{owner}"
    )._java_lang_class
    return _to_java_functions(
        spark,
        *(lookup.unreflect(owner_class.getMethod(method, None)) for method in methods),
    )


def _to_java_functions(spark: SparkSession, *handles: JavaObject) -> list[JavaObject]:
    create_proxy = paths.get_java_class(
        spark, "java.lang.invoke.MethodHandleProxies"
    ).asInterfaceInstance
    transformer_class = paths.get_java_class(
        spark, "org.apache.commons.collections4.Transformer"
    )._java_lang_class
    return [create_proxy(transformer_class, handle) for handle in handles]
