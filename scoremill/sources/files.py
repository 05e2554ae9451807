"""File system utilities for listings and small marker files on local disk, HDFS or an object store."""

import re
import shutil
import uuid
from collections.abc import Iterator, Mapping

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

# Reader options for input files. Hadoop's LocalFileSystem cannot build a checksum path for a file name with a colon.
RAW_LOCAL_FS_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def child(folder: str, *parts: str) -> str:
    """Join the path segments ``parts`` onto ``folder``, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def escape_glob(path: str) -> str:
    """Escape glob characters so Spark readers treat ``path`` literally."""
    return _GLOB_CHARACTER.sub(r"\\\g<0>", path)


def is_hidden(name: str) -> bool:
    """Return whether Spark readers skip files with this name."""
    return name.startswith(("_", "."))


def to_qualified_uri(spark: SparkSession, path: str) -> str:
    """Convert ``path`` to a fully qualified, percent-encoded URI that resolves the same way on every node."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def copy_files(spark: SparkSession, targets: Mapping[str, str]) -> None:
    """Copy each source file to its target path, whose parent folder must exist.

    Executors stream each file to a temporary path and then rename it, so partial copies are never visible.
    """
    uris = [
        (to_qualified_uri(spark, source), to_qualified_uri(spark, target))
        for source, target in targets.items()
    ]

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in batch["id"].to_pylist():
                (src_fs, source), (dst_fs, target) = map(
                    FileSystem.from_uri, uris[index]
                )
                temp_path = child(target.rpartition("/")[0], f".{uuid.uuid4().hex}")
                with src_fs.open_input_stream(
                    source, None
                ) as reader, dst_fs.open_output_stream(temp_path) as writer:
                    shutil.copyfileobj(reader, writer)
                dst_fs.move(temp_path, target)
            yield batch

    if uris:
        spark.range(len(uris), numPartitions=len(uris)).mapInArrow(
            copy_partition, "id long"
        ).count()


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a folder."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def list_file_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the files directly in ``folder``, or an empty list if it does not exist."""
    return sorted(
        entry.getPath().getName()
        for entry in _list_statuses(spark, folder)
        if entry.isFile()
    )


def list_entry_names(spark: SparkSession, path: str) -> list[str]:
    """List the names of the files and folders directly under ``path``, or its own name if it is a file."""
    return [entry.getPath().getName() for entry in _list_statuses(spark, path)]


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Create or overwrite a small text file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _list_statuses(spark: SparkSession, folder: str) -> list[JavaObject]:
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    return list(fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else []
