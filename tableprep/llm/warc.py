"""A Spark data source for WARC web archives.

Files are planned as partitions. Headers are parsed first: a record whose type
or other header fields fail the pushed-down predicates is skipped without
reading its payload. Each write adds files named by a commit list, so files of
failed or repeated tasks are never read.
"""

from __future__ import annotations

import io
import json
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    WriterCommitMessage,
)

SCHEMA = (
    "record_id string, record_type string, target_uri string, payload_digest string, "
    "payload_length long, refers_to string, payload binary"
)
#: Header field of each column that a predicate can decide before the payload is read.
FIELDS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
COMMIT_LIST = "_committed-"
HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and inner path of a local path or URI."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", path))


class WarcSource(DataSource):
    """Format ``warc``. Options: ``path``; ``payload`` (``false`` leaves payloads undecoded, as null)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() != "false")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only appended to; write to a new folder instead")
        return WarcWriter(self.options["path"])


@dataclass
class ArchiveFile(InputPartition):
    path: str


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payload: bool) -> None:
        self.path, self.payload = path, payload
        self.wanted: list[tuple[str, set | None]] = []  # header field and its allowed values; None: any

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            column = f.attribute[0] if hasattr(f, "attribute") and len(f.attribute) == 1 else None
            if column not in FIELDS or not isinstance(f, EqualTo | In | IsNotNull):
                yield f
            elif isinstance(f, IsNotNull):
                self.wanted.append((FIELDS[column], None))
            else:
                self.wanted.append((FIELDS[column], {f.value} if isinstance(f, EqualTo) else set(f.value)))

    def partitions(self) -> list[ArchiveFile]:
        store, folder = open_folder(self.path)
        names = [x.path for x in store.get_file_info(fs.FileSelector(folder)) if x.is_file]
        lists = [n for n in names if n.rsplit("/", 1)[-1].startswith(COMMIT_LIST)]
        if lists:
            names = [f"{folder}/{n}" for x in lists for n in json.loads(store.open_input_stream(x).read())]
        return [ArchiveFile(n) for n in sorted(names) if n.endswith((".warc", ".warc.gz"))]

    def read(self, partition: ArchiveFile) -> Iterator[tuple]:
        store, _ = open_folder(self.path)
        packed = partition.path.endswith(".gz")
        raw = store.open_input_stream(partition.path) if packed else store.open_input_file(partition.path)
        with io.BufferedReader(raw, 1 << 18) as file:
            while header := read_header(file):
                size = int(header.get("Content-Length", 0))
                if not all(f in header if v is None else header.get(f) in v for f, v in self.wanted):
                    skip(file, size, packed)
                    continue
                payload = None
                if self.payload:
                    payload = file.read(size)
                    if len(payload) < size:
                        raise ValueError(f"{partition.path} ends within a record")
                    if header.get("Content-Type", "").startswith("application/http"):
                        payload = payload.partition(b"\r\n\r\n")[2]
                else:
                    skip(file, size, packed)
                length = header.get("WARC-Payload-Length")
                yield (
                    *(header.get(FIELDS[c]) for c in ("record_id", "record_type", "target_uri", "payload_digest")),
                    int(length) if length else None if payload is None else len(payload),
                    header.get("WARC-Refers-To"),
                    payload,
                )


def read_header(file: io.BufferedReader) -> dict[str, str]:
    """The next record's header fields; empty at the end of the file."""
    line = file.readline()
    while line in (b"\r\n", b"\n"):
        line = file.readline()
    if not line:
        return {}
    if not line.startswith(b"WARC/"):
        raise ValueError(f"not a WARC record: {line[:40]!r}")
    fields = {}
    while (line := file.readline()).strip():
        name, _, value = line.decode().partition(":")
        fields[name] = value.strip()
    return fields


def skip(file: io.BufferedReader, size: int, packed: bool) -> None:
    if not packed:
        file.seek(size, io.SEEK_CUR)
        return
    while size > 0 and (part := file.read(min(size, 1 << 20))):
        size -= len(part)


@dataclass
class Written(WriterCommitMessage):
    name: str


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str) -> None:
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, folder = open_folder(self.path)
        store.create_dir(folder, recursive=True)
        name = f"part-{uuid.uuid4().hex}.warc"
        date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        with store.open_output_stream(f"{folder}/{name}", buffer_size=1 << 20) as file:
            for batch in iterator:
                for row in batch.to_pylist():
                    file.write(record(row, date))
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        store, folder = open_folder(self.path)
        store.create_dir(folder, recursive=True)
        with store.open_output_stream(f"{folder}/{COMMIT_LIST}{uuid.uuid4().hex}") as file:
            file.write(json.dumps([m.name for m in messages if m]).encode())

    def abort(self, messages: list[Written | None]) -> None:
        """Files without a commit list are never read, so nothing needs to be undone."""


def record(row: dict, date: str) -> bytes:
    """One record; a revisit has no payload of its own, only its digest and length."""
    whole = row["payload"] or b""
    revisit = row["record_type"] == "revisit"
    block = b"" if revisit else HTTP_HEADER + whole
    fields = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": row["target_uri"],
        "WARC-Payload-Digest": row["payload_digest"],
        "WARC-Payload-Length": row["payload_length"],
        "WARC-Refers-To": row["refers_to"],
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{k}: {re.sub(r'[\x00-\x1f\x7f]', ' ', str(v))}" for k, v in fields.items() if v is not None]
    return b"".join([b"WARC/1.1\r\n", "\r\n".join(lines).encode(), b"\r\n\r\n", block, b"\r\n\r\n"])


def write_warc(records: DataFrame, path: str) -> None:
    """Add records (the columns of ``SCHEMA``) to the archives in a folder."""
    records.sparkSession.dataSource.register(WarcSource)
    records.select(*[f.split()[0] for f in SCHEMA.split(", ")]).write.format("warc").mode("append").save(path)


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Records of the ``.warc`` and ``.warc.gz`` files in a folder.

    Switches on the session's filter push-down for Python data sources.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)
