"""WARC archives: records of captured pages, and archives made readable at random.

An archive compressed as one gzip stream must be inflated from its start to reach any record.
The normaliser inflates such a stream once, writes every record as a gzip member of its own and
puts an index of offsets beside the archive, so later jobs read single records.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logrules.llm.files import located, own_file
from logrules.llm.words import settled

#: Payloads below this size are stored in full even if an equal one exists.
LEAST_REVISIT = 100
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def captures(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """What to archive for each page: ``page_id``, ``url``, ``payload``, ``digest`` and ``refers_to``.

    Of pages with equal payloads of 100 bytes or more, the one with the smallest id is stored and the
    others refer to it. Null html is an empty payload. If the smallest id repeats, each of its rows is stored.
    """
    raw = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                       F.encode(F.coalesce(html_col, F.lit("")), "UTF-8").alias("payload")) \
        .withColumn("digest", F.sha2("payload", 256))
    shared = raw.where(F.octet_length("payload") >= LEAST_REVISIT).groupBy("digest") \
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return raw.join(shared, "digest", "left").select(
        "page_id", "url", "payload", "digest",
        F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
           date: str = "1970-01-01T00:00:00Z") -> bytes:
    """One WARC record: a response, or a revisit that keeps the HTTP header alone."""
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": name(page_id),
              "WARC-Date": date, "WARC-Payload-Digest": f"sha256:{digest}",
              "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    if url is not None:  # a header is one line
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20]", lambda c: f"%{ord(c[0]):02X}", url)
    if refers_to is not None:
        fields |= {"WARC-Refers-To": name(refers_to), "WARC-Profile": _PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _header(stream: BinaryIO) -> tuple[bytes, dict[str, str]]:
    """The next record's header as bytes and as fields by lower-case name; empty at the end."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    raw, fields = line, {}
    while line and (line := stream.readline()).strip():
        raw += line
        key, _, value = line.decode("utf-8", "replace").partition(":")
        fields[key.strip().lower()] = value.strip()
    return (raw + b"\r\n" if raw else b""), fields


def _rewrite(source: str, target: str, level: int) -> int:
    """Copy an archive record by record; returns how many there are."""
    (store, name), (out_store, out_name) = located(source), located(target)
    offset, index = 0, []
    with store.open_input_stream(name, compression=None) as packed, gzip.GzipFile(fileobj=packed) as stream, \
            out_store.open_output_stream(out_name, compression=None) as out:
        while True:
            head, fields = _header(stream)
            if not head:
                break
            member, left = zlib.compressobj(level, wbits=31), int(fields["content-length"])
            size = out.write(member.compress(head))
            while left:  # a record of any size passes in slices
                data = stream.read(min(left, 1 << 20))
                if not data:
                    raise EOFError(f"{source} ends inside a record")
                size += out.write(member.compress(data))
                left -= len(data)
            size += out.write(member.compress(b"\r\n\r\n") + member.flush())
            index.append(json.dumps({"id": fields.get("warc-record-id"), "offset": offset, "length": size}))
            offset += size
    with out_store.open_output_stream(out_name + ".index", compression=None) as out:
        out.write("".join(f"{line}\n" for line in index).encode())
    return len(index)


def write_streams(records: DataFrame, folder: str) -> DataFrame:
    """Write captured pages as archives of one gzip stream each, one per partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out = None, None
        for batch in batches:
            if out is None and batch.num_rows:
                path = own_file(folder, ".warc.gz")
                store, name = located(path)
                raw = store.open_output_stream(name, compression=None)
                out = gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=1)
            for row in batch.to_pylist():
                out.write(record(**row))
        if out is not None:
            out.close()
            raw.close()
            yield pa.RecordBatch.from_pydict({"path": [path]})
    return settled(records.mapInArrow(run, "path string"))


def normalise_archives(archives: DataFrame, folder: str, level: int = 6) -> DataFrame:
    """Rewrite the gzip archives named in column ``path`` into ``folder``; returns ``path`` and ``records``.

    Beside each new archive lies ``<path>.index``, with a line of JSON per record: its id, offset and
    length. Archives may already have several members. One task handles a whole archive, since a gzip
    stream can't be entered in its middle. A null path is skipped; an archive that breaks off is an error.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, source in enumerate(batch.column(0).to_pylist()):
                target = own_file(folder, f"-{i}.warc.gz")
                yield pa.RecordBatch.from_pydict({"path": [target], "records": [_rewrite(source, target, level)]})

    named = settled(archives.where("path is not null").select("path"))
    return settled(named.repartition(max(1, named.count())).mapInArrow(run, "path string, records long"))


def read_record(data: bytes) -> dict:
    """The fields of one gzip member: ids, type, and the size, digest and bytes of the payload."""
    raw = zlib.decompress(data, 31)
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda key: int(found[1]) if (found := re.search(r":(\d+|-\d+)>$", fields.get(key, ""))) else None
    out = {"page_id": number("WARC-Record-ID"), "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To")}
    if out["record_type"] == "revisit":  # the payload lies elsewhere; its size and digest are kept here
        size = int(re.search(rb"Content-Length: (\d+)", http)[1])
        return out | {"payload_bytes": size, "payload_digest": fields["WARC-Payload-Digest"].split(":")[1], "payload": None}
    return out | {"payload_bytes": len(payload), "payload_digest": hashlib.sha256(payload).hexdigest(), "payload": payload}


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of normalised archives, each read at its offset: see :func:`read_record`."""
    kinds = {"page_id": "long", "payload_bytes": "long", "payload_digest": "string", "record_type": "string",
             "refers_to": "long"} | ({"payload": "binary"} if payloads else {})
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for b in batches for p in b.column(0).to_pylist()):
            store, name = located(path)
            with store.open_input_stream(name + ".index", compression=None) as lines:
                index = [json.loads(line) for line in lines.read().splitlines()]
            with store.open_input_file(name) as file:
                for at in range(0, len(index), 256):
                    rows = [read_record(file.read_at(x["length"], x["offset"])) for x in index[at:at + 256]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([r[k] for r in rows], types[t]) for k, t in kinds.items()], list(kinds))

    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(
        run, ", ".join(f"{k} {t}" for k, t in kinds.items()))
