"""The upload inbox as a stream that misses no file: ``inbox/<submission_id>/<file name>``.

Spark's file stream passes over empty files and names that begin with ``_`` or ``.``. This source takes
each submission's folder once, with all files in it. What arrives together is written to a log before it
is read, so a batch that is repeated after a stop holds the same submissions.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from flowmetrics.schemas import TABLES
from flowmetrics.sources.files import file_system, qualified

#: Submissions that one task reads.
FOLDERS_PER_TASK = 64


def inbox_name(name: str) -> str:
    """Name under which a submission or file lies in the inbox: characters that names can't hold are percent-encoded."""
    return quote(name, safe=" !#$&'()+,;=@[]{}~") if name.strip(".") else name.replace(".", "%2E")


@dataclass
class _Folders(InputPartition):
    names: list[str]


class _InboxReader(DataSourceStreamReader):
    def __init__(self, inbox: str, log: str, most: int | None):
        self._inbox, self._log, self._most = inbox, log, most
        self._seen: set[str] | None = None
        self._batches = 0

    def _entry(self, number: int) -> list[str]:
        filesystem, base = file_system(self._log)
        with filesystem.open_input_stream(f"{base}/{number}.json") as file:
            return json.loads(file.read())

    def _load_log(self) -> None:
        from pyarrow import fs as pafs

        filesystem, base = file_system(self._log)
        found = filesystem.get_file_info(pafs.FileSelector(base, allow_not_found=True))
        self._batches = max((int(f.base_name[:-5]) for f in found if f.base_name.endswith(".json")), default=0)
        self._seen = {name for i in range(self._batches) for name in self._entry(i + 1)}

    def initialOffset(self) -> dict:
        return {"batch": 0}

    def latestOffset(self) -> dict:
        from pyarrow import fs as pafs

        if self._seen is None:
            self._load_log()
        filesystem, base = file_system(self._inbox)
        found = filesystem.get_file_info(pafs.FileSelector(base, allow_not_found=True))
        new = sorted({f.base_name for f in found if f.type == pafs.FileType.Directory} - self._seen)[: self._most]
        if new:
            filesystem, base = file_system(self._log)
            filesystem.create_dir(base, recursive=True)
            part = f"{base}/.{uuid4().hex}"
            with filesystem.open_output_stream(part) as file:
                file.write(json.dumps(new).encode())
            filesystem.move(part, f"{base}/{self._batches + 1}.json")
            self._batches += 1
            self._seen.update(new)
        return {"batch": self._batches}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        names = [name for i in range(start["batch"], end["batch"]) for name in self._entry(i + 1)]
        return [_Folders(names[i : i + FOLDERS_PER_TASK]) for i in range(0, len(names), FOLDERS_PER_TASK)]

    def read(self, partition: _Folders):
        from pyarrow import fs as pafs

        filesystem, base = file_system(self._inbox)
        for folder in partition.names:
            for file in filesystem.get_file_info(pafs.FileSelector(f"{base}/{folder}", recursive=True)):
                if file.type == pafs.FileType.File:
                    with filesystem.open_input_stream(file.path, compression=None) as stream:
                        yield unquote(folder), unquote(file.base_name), file.mtime, file.size, stream.read()


class UploadInbox(DataSource):
    """Data source ``upload_inbox`` with the options ``path``, ``log`` and ``foldersPerBatch``."""

    @classmethod
    def name(cls) -> str:
        return "upload_inbox"

    def schema(self):
        return TABLES["uploaded_files"]

    def streamReader(self, schema) -> DataSourceStreamReader:
        most = self.options.get("foldersPerBatch")
        return _InboxReader(self.options["path"], self.options["log"], int(most) if most else None)


def stream_inbox(spark: SparkSession, inbox: str, log: str, folders_per_batch: int | None = None) -> DataFrame:
    """Arriving uploads in the ``uploaded_files`` layout, every file of a submission in the same batch.

    A submission's folder should be moved into ``inbox`` whole, named by :func:`inbox_name` like its
    files. ``log`` is a shared folder that belongs to one stream, like its checkpoint.
    """
    spark.dataSource.register(UploadInbox)
    reader = spark.readStream.format("upload_inbox").option("path", qualified(spark, inbox)).option("log", qualified(spark, log))
    if folders_per_batch:
        reader = reader.option("foldersPerBatch", str(folders_per_batch))
    return reader.load()
