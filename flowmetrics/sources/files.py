"""Files and folders: checks on the Spark driver through the Hadoop client, listing and reading in tasks.

Spark's file sources pass over empty files and names that begin with ``_`` or ``.``. :func:`list_files` and
:func:`read_files` take every file, whatever its name or size.
"""

from __future__ import annotations

import re
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path`` (scheme included), as file sources report paths."""
    fs, hpath = _fs_path(spark, path)
    return fs.makeQualified(hpath).toString().rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def remove(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the caller itself made in the same run."""
    fs, hpath = _fs_path(spark, folder)
    fs.delete(hpath, True)


def file_system(root: str):
    """File system of a fully qualified ``root`` and the root's path in it, for use in tasks."""
    from pyarrow import fs as pafs

    if root.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + root[len("file:") :].lstrip("/")
    return pafs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", root))


def _lister(root: str):
    """A ``mapInArrow`` function giving what lies directly in each folder, by path relative to ``root``."""
    schema = pa.schema([("path", pa.string()), ("is_folder", pa.bool_()), ("length", pa.int64())])

    def entries(batches):
        from pyarrow import fs as pafs

        filesystem, base = file_system(root)
        for batch in batches:
            for folder in batch.column(0).to_pylist():
                found = filesystem.get_file_info(pafs.FileSelector(f"{base}/{folder}".rstrip("/")))
                rows = [
                    {"path": f"{folder}/{f.base_name}".lstrip("/"), "is_folder": f.type == pafs.FileType.Directory,
                     "length": f.size}
                    for f in found
                ]
                yield pa.RecordBatch.from_pylist(rows, schema)

    return entries


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every file below ``folder``: ``path`` relative to it, and ``length``.

    Folders of one depth are listed side by side in tasks, so there is one round for each level of the tree.
    """
    root = qualified(spark, folder)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folders, files = spark.createDataFrame([("",)], "path string"), []
    while not folders.isEmpty():
        listed = folders.repartition(parts).mapInArrow(_lister(root), "path string, is_folder boolean, length bigint").checkpoint()
        files.append(listed.where("NOT is_folder").drop("is_folder"))
        folders = listed.where("is_folder").select("path")
    return reduce(DataFrame.union, files)


def read_files(files: DataFrame, folder: str) -> DataFrame:
    """``path`` and ``content`` of ``files`` (path relative to ``folder``), read one by one in tasks."""
    root = qualified(files.sparkSession, folder)

    def read(batches):
        filesystem, base = file_system(root)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with filesystem.open_input_stream(f"{base}/{path}", compression=None) as file:
                    yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([file.read()], pa.binary())], ["path", "content"])

    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("path").repartition(parts, "path").mapInArrow(read, "path string, content binary")
