"""File and folder operations using the Hadoop FileSystem API, for any path Spark can read.

This module never deletes data. Output is written to a hidden staging folder and published with a
single rename. Like streaming checkpoints, this requires a file system with atomic renames.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Callable, Iterator
from typing import Any

from pyspark.sql import SparkSession

from rillforge.errors import OutputExists, SourceNotFound


def join(folder: str, *names: object) -> str:
    """Append path segments to a folder path or URI."""
    return posixpath.join(folder, *map(str, names))


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at this exact path."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that every reader resolves it to the same location."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def matches_any(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob pattern matches any file or folder."""
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def require_source_exists(spark: SparkSession, pattern: str) -> None:
    """Raise ``SourceNotFound`` if the path or glob pattern matches nothing."""
    if not matches_any(spark, pattern):
        raise SourceNotFound(f"No file or folder matches {pattern}")


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Raise ``OutputExists`` if the path already exists."""
    if exists(spark, path):
        raise OutputExists(f"The output {path} exists already; choose a new one")


def list_child_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a folder's entry names, skipping those Spark hides. A missing folder yields nothing."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return
    children = file_system.listStatusIterator(hadoop_path)
    while children.hasNext():
        name = children.next().getPath().getName()
        if not name.startswith(("_", ".")):
            yield name


def uri_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path without its scheme or host.

    The result is percent-encoded as in ``_metadata.file_path``.
    """
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().getRawPath()


def find_first_file(spark: SparkSession, pattern: str) -> str | None:
    """Return an arbitrary file that Spark would read for a path or glob pattern, or ``None``."""
    files = _walk(spark, pattern, enter=lambda _: True)
    return next((status.getPath().toString() for status in files), None)


def find_empty_files(
    spark: SparkSession, pattern: str, enter: Callable[[str], bool]
) -> Iterator[str]:
    """Yield the URIs of zero-byte files, which Spark scans omit.

    ``enter`` filters the files and subfolders to visit by name.
    """
    files = _walk(spark, pattern, enter)
    return (
        status.getPath().toUri().toString() for status in files if not status.getLen()
    )


def _walk(
    spark: SparkSession, pattern: str, enter: Callable[[str], bool]
) -> Iterator[Any]:
    file_system, hadoop_path = _get_fs_and_path(spark, pattern)

    def iter_files(status: Any) -> Iterator[Any]:
        if status.isFile():
            yield status
            return
        for child in file_system.listStatus(status.getPath()):
            name = child.getPath().getName()
            if not name.startswith(("_", ".")) and enter(name):
                yield from iter_files(child)

    for match in file_system.globStatus(hadoop_path) or []:
        yield from iter_files(match)


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON file, failing if it already exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def write_atomically(
    spark: SparkSession, folder: str, write: Callable[[str], object]
) -> None:
    """Call ``write`` on a hidden staging folder, then rename it to ``folder``, which must be new.

    Readers never see partial output. Files left by a failed attempt stay hidden.
    """
    staging_folder = join(posixpath.dirname(folder), "_staging", uuid.uuid4().hex)
    write(staging_folder)
    file_system, staging_path = _get_fs_and_path(spark, staging_folder)
    file_system.mkdirs(staging_path)
    require_path_absent(spark, folder)
    if not file_system.rename(staging_path, _get_fs_and_path(spark, folder)[1]):
        raise OSError(f"Could not publish {staging_folder} as {folder}")
