"""WARC archives: writing, normalising to one gzip member per record, and indexed reading."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from ticksmith.llm.shared_store import new_folder, saved

INDEX = "path string, offset long, length long, record_id string, record_type string"
#: Level for archives that are soon rewritten, and for those that stay.
FAST_LEVEL, KEPT_LEVEL = 1, 3


def _open(path: str, write: bool = False):
    system, place = fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")
    if write:
        system.create_dir(place.rpartition("/")[0])
        return system.open_output_stream(place, compression=None)
    return system.open_input_file(place)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(row: dict, date: str) -> bytes:
    """One WARC record; a revisit has the HTTP header of its payload but not the payload."""
    payload = row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {row['payload_bytes']}\r\n\r\n"
    name = lambda page: f"<urn:page:{'' if page is None else page}>"
    fields = {"WARC-Type": row["record_type"], "WARC-Record-ID": name(row["page_id"]), "WARC-Date": date,
              "WARC-Target-URI": "".join((row["url"] or "").split()),
              "Content-Type": "application/http; msgtype=response",
              "WARC-Payload-Digest": f"sha1:{row['payload_digest'] or payload_digest(payload)}"}
    if row["record_type"] == "revisit":
        fields |= {"WARC-Refers-To": name(row["refers_to"]),
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
        payload = b""
    block = http.encode() + payload
    head = "".join(f"{key}: {value}\r\n" for key, value in fields.items())
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def read_record(stream) -> tuple[dict[str, str], bytes, bytes] | None:
    """Next record's fields by lower-case name, its header as written and its block."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    head, fields = [line], {}
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        head.append(line)
        key, _, value = line.decode("utf-8", "replace").partition(":")
        fields[key.strip().lower()] = value.strip()
    return fields, b"".join([*head, b"\r\n"]), stream.read(int(fields["content-length"]))


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 0,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write pages (page_id, url, payload) as WARC files, each one gzip stream; returns their paths.

    Of pages with equal payloads of at least ``least_revisit_bytes``, that with the largest
    page_id is written as response and the others as revisits of it. Null payloads are empty. A task
    writes its rows under a name of its own, so a repeated task leaves no doubled rows.
    """
    rows = pages.select("page_id", "url", F.coalesce("payload", F.lit(b"")).alias("payload")).withColumns(
        {"payload_bytes": F.length("payload").cast("long"), "key": F.sha1("payload")})
    keepers = rows.where(F.col("payload_bytes") >= least_revisit_bytes).groupBy("key").agg(
        F.max("page_id").alias("keeper"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    repeat = F.col("page_id") < F.col("keeper")
    marked = rows.join(keepers, "key", "left").select(
        "page_id", "url", "payload_bytes", F.when(~F.coalesce(repeat, F.lit(False)), F.col("payload"))
        .alias("payload"), F.when(repeat, F.col("key")).alias("key"), F.when(repeat, F.col("keeper"))
        .alias("refers_to"), F.when(repeat, "revisit").otherwise("response").alias("record_type"))

    def run(batches: Iterator[pa.RecordBatch]):
        path, out = f"{folder}/{uuid.uuid4().hex}.warc.gz", None
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    file = _open(path, write=True)
                    out = gzip.GzipFile(fileobj=file, mode="wb", compresslevel=FAST_LEVEL, mtime=0)
                key = row.pop("key")
                row["payload_digest"] = key and base64.b32encode(bytes.fromhex(key)).decode()
                out.write(_record(row, date))
        if out is not None:
            out.close()
            file.close()
            yield pa.RecordBatch.from_pydict({"path": [path]})

    return saved(marked.mapInArrow(run, "path string"), "archives")


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives (path) with every record as a gzip member of its own.

    Each archive is inflated once, from start to end, whether it is one gzip stream or many. Beside
    the new file a sidecar, ``.index.jsonl``, gives every record's offset and length. Returns the
    rows of all sidecars (INDEX). An archive cut short fails with an error rather than losing records.
    """

    def run(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for source in batch.column(0).to_pylist():
                path, rows, offset = f"{folder}/{uuid.uuid4().hex}.warc.gz", [], 0
                with _open(source) as file, gzip.GzipFile(fileobj=file) as stream, _open(path, True) as out:
                    while record := read_record(stream):
                        fields, head, block = record
                        member = gzip.compress(b"".join([head, block, b"\r\n\r\n"]), KEPT_LEVEL, mtime=0)
                        out.write(member)
                        rows.append({"path": path, "offset": offset, "length": len(member),
                                     "record_id": fields.get("warc-record-id", ""),
                                     "record_type": fields.get("warc-type", "")})
                        offset += len(member)
                with _open(path.removesuffix(".warc.gz") + ".index.jsonl", True) as sidecar:
                    for row in rows:
                        sidecar.write(json.dumps(row).encode() + b"\n")
                for start in range(0, len(rows), 10_000):
                    yield pa.RecordBatch.from_pylist(rows[start:start + 10_000])

    # A path is a tiny row for much work, so the number of tasks can't be left to its size.
    tasks = max(1, archives.count())
    index = archives.select("path").repartition(tasks, "path").mapInArrow(run, INDEX)
    return saved(index, "record-index").repartition(tasks, "path").sortWithinPartitions("path", "offset")


def read_records(index: DataFrame) -> DataFrame:
    """Read the records that an index names, each from its own offset.

    Returns page_id, url, payload_bytes, payload_digest, record_type, refers_to and payload (null for
    revisits). Size and digest of responses are taken from the payload itself.
    """

    def page(name: str | None) -> int | None:
        number = (name or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    def run(batches: Iterator[pa.RecordBatch]):
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.int64()), ("payload", pa.binary())])
        for batch in batches:
            rows, name, file = [], None, None
            for entry in batch.to_pylist():
                if entry["path"] != name:
                    name, file = entry["path"], _open(entry["path"])
                file.seek(entry["offset"])
                with gzip.GzipFile(fileobj=pa.BufferReader(file.read(entry["length"]))) as stream:
                    fields, _, block = read_record(stream)
                http, _, payload = block.partition(b"\r\n\r\n")
                revisit = fields["warc-type"] == "revisit"
                size = int(http.rpartition(b"Content-Length: ")[2]) if revisit else len(payload)
                digest = fields["warc-payload-digest"].removeprefix("sha1:") if revisit else payload_digest(
                    payload)
                rows.append({"page_id": page(fields["warc-record-id"]), "url": fields["warc-target-uri"],
                             "payload_bytes": size, "payload_digest": digest,
                             "record_type": fields["warc-type"],
                             "refers_to": page(fields.get("warc-refers-to")),
                             "payload": None if revisit else payload})
                if len(rows) == 500:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, schema)

    return index.mapInArrow(run, "page_id long, url string, payload_bytes long, payload_digest string, "
                                 "record_type string, refers_to long, payload binary")


def archive_round_trip(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Archive pages (page_id, url, html), normalise the archives and read every record back."""
    payloads = pages.select("page_id", "url", F.col("html").cast("binary").alias("payload"))
    archives = write_archives(payloads, new_folder(spark, "warc-streams"))
    return read_records(normalise_archives(archives, new_folder(spark, "warc-records")))
