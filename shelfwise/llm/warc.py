"""Web archives in the WARC format: writing, reading, and joining segmented records.

A page is one HTTP response in chunked transfer framing. A response longer
than a segment goes on in continuation records, which name the first record,
carry a number, and end with the total length. Pages with equal content are
stored once; the others are short revisit records that refer to it.

Spark's text source writes the files and reads them back in pieces, cut at the
mark that begins every record of versions 1.0 and 1.1, so no task holds a whole
file. Archives written elsewhere may have the mark within a record: such a
record is put together again by its stated length. Here, chunks are placed so
that the mark never occurs in a payload. Compressed archives are one task a
file, as gzip cannot be split; others are shared between tasks.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import written

#: What every record begins with, and the version written here.
MARK = b"WARC/1."
VERSION = MARK + b"1"
BREAK = b"\r\n"
#: Largest chunk of the transfer framing, and largest part of a response in one record.
CHUNK_BYTES = 1 << 14
SEGMENT_BYTES = 1 << 16
#: Records are handed on in batches of about this size.
BATCH_BYTES = 1 << 23


def digest(payload: bytes) -> str:
    """The SHA-1 of ``payload`` in upper-case base32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def to_chunks(payload: bytes, largest: int = CHUNK_BYTES) -> bytes:
    """``payload`` in chunked transfer framing, with no chunk holding the mark that begins a record."""
    framed, at = [], 0
    while at < len(payload):
        end = min(at + largest, len(payload))
        # A mark that starts in this chunk is cut in two.
        mark = payload.find(MARK, at, end + len(MARK) - 1)
        if mark >= 0:
            end = mark + 4
        framed.append(b"%x\r\n%b\r\n" % (end - at, payload[at:end]))
        at = end
    return b"".join(framed) + b"0\r\n\r\n"


def from_chunks(framed: bytes) -> bytes:
    """The payload of a body in chunked transfer framing; raises if it is cut short."""
    parts, at = [], 0
    while True:
        line = framed.index(BREAK, at)
        size = int(framed[at:line].split(b";")[0], 16)
        if size == 0:
            return b"".join(parts)
        at = line + 2 + size + 2
        if at > len(framed) or framed[at - 2: at] != BREAK:
            raise ValueError("a chunk is cut short")
        parts.append(framed[line + 2: at - 2])


def _record(kind: str, name: str, block: bytes, headers: dict[str, object]) -> bytes:
    lines = {"WARC-Type": kind, "WARC-Record-ID": f"<{name}>", **headers, "Content-Length": len(block)}
    return b"".join([VERSION, BREAK, *(f"{k}: {v}\r\n".encode() for k, v in lines.items()), BREAK, block])


def _one_line(text: str | None) -> str:
    return " ".join((text or "").split())


def page_records(name: str, url: str | None, payload: bytes, said: str, original: str | None,
                 segment: int) -> Iterator[bytes]:
    """The records of one page with digest ``said``: a revisit of the record ``original`` if given, else a response in segments."""
    facts = {"WARC-Target-URI": _one_line(url), "WARC-Payload-Digest": f"sha1:{said}"}
    if original is not None:
        block = b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(payload)
        facts |= {"WARC-Refers-To": f"<{original}>", "Content-Type": "application/http; msgtype=response",
                  "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
        yield _record("revisit", name, block, facts)
        return
    block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + to_chunks(payload)
    facts["Content-Type"] = "application/http; msgtype=response"
    if len(block) <= segment:
        yield _record("response", name, block, facts)
        return
    cuts = range(0, len(block), segment)
    for number, at in enumerate(cuts, 1):
        named = {"WARC-Segment-Number": number}
        if number == len(cuts):
            named["WARC-Segment-Total-Length"] = len(block)
        if number == 1:
            yield _record("response", name, block[at: at + segment], facts | named)
        else:
            named["WARC-Segment-Origin-ID"] = f"<{name}>"
            yield _record("continuation", f"{name}:{number}", block[at: at + segment], named)


def _with_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        made = pa.array([digest(p.as_py() or b"") for p in batch.column("payload")], pa.string())
        yield pa.RecordBatch.from_arrays([*batch.columns, made], [*batch.schema.names, "digest"])


def _records(segment: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, size = [], 0
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                name, url, payload, said, original = (value.as_py() for value in row)
                for record in page_records(name, url, payload or b"", said, original, segment):
                    made.append(record)
                    size += len(record)
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["record"])
                    made, size = [], 0
        yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["record"])
    return run


def write_archive(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html",
                  segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write a gzip-compressed archive of ``pages`` to the new folder ``path``.

    Every row gives a record named ``urn:page:KEY:ROW``. Among rows with equal
    content, that with the smallest key is the response and the others revisit
    it; a missing key counts as largest and is left empty in the name, and of
    equal keys the first row counts as smallest. A null page has an empty
    payload. An empty table gives a folder without records. Other columns are
    ignored.
    """
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(html).cast("binary").alias("payload"))
    rows = rows.mapInArrow(_with_digests, rows.withColumn("digest", F.lit("")).schema)
    rows = written(rows.withColumn("row", F.monotonically_increasing_id()), "pages-to-archive")
    first = rows.groupBy(F.col("digest").alias("same")).agg(
        F.min(F.struct(F.col("key").isNull().alias("unnamed"), "key", "row")).alias("first"), F.count(F.lit(1)).alias("pages"))
    name = lambda key, row: F.concat(F.lit("urn:page:"), F.coalesce(key.cast("string"), F.lit("")), F.lit(":"), row)
    # Only content that several pages share has anything to refer to. Stored, its size is known, and where
    # it is small Spark joins it without shuffling the pages.
    shared = written(first.where("pages > 1"), "shared-content")
    placed = rows.join(shared, F.col("digest") == F.col("same"), "left")
    records = placed.select(
        name(F.col("key"), F.col("row")).alias("name"), "url", "payload", "digest",
        F.when(F.col("row") != F.col("first.row"), name(F.col("first.key"), F.col("first.row"))).alias("original")).mapInArrow(
        _records(segment_bytes), "record binary")
    records.select(F.col("record").cast("string").alias("value")).write.option(
        "lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


RECORD = ("type string, record_id string, refers_to string, origin_id string, segment int, total_length long, "
          "payload_digest string, block binary")
_HEADERS = (b"warc-type", b"warc-record-id", b"warc-refers-to", b"warc-segment-origin-id", b"warc-segment-number",
            b"warc-segment-total-length", b"warc-payload-digest")
_KINDS = (pa.string(), pa.string(), pa.string(), pa.string(), pa.int32(), pa.int64(), pa.string(), pa.binary())


def _fields(head: bytes) -> dict[bytes, bytes]:
    """The header lines after the first of ``head``, by name in lower case."""
    lines = (line.partition(b":") for line in head.split(BREAK)[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def cut_record(piece: bytes) -> tuple | None:
    """The values of RECORD for the record that ``piece`` begins with, or None if the piece ends before the record."""
    head, blank, _ = piece.partition(BREAK + BREAK)
    if not blank:
        return None
    fields, at = _fields(head), len(head) + 4
    end = at + int(fields[b"content-length"])
    if end > len(piece):
        return None
    values = [fields.get(name, b"").decode("utf-8", "replace").strip("<>") or None for name in _HEADERS]
    return *values[:4], *(value and int(value) for value in values[4:6]), values[6], piece[at:end]


def _whole_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records from pieces ``(file, start, piece)`` in their order, each as long as its header says."""
    split, open_pieces, size, needed, made, made_size = None, [], 0, 0, [], 0

    def handed_on() -> pa.RecordBatch:
        columns = list(zip(*made, strict=True)) or [[] for _ in _KINDS]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _KINDS, strict=True)],
                                          [field.split()[0] for field in RECORD.split(", ")])

    def check_closed() -> None:
        if open_pieces:
            raise ValueError(f"record cut short in {split[0]}: {open_pieces[0][:200]!r}")

    for batch in batches:
        for row in zip(*batch.columns, strict=True):
            file, start, piece = (value.as_py() for value in row)
            if (file, start) != split:
                check_closed()
                split = file, start
                if start == 0:
                    if piece.strip():
                        raise ValueError(f"{file} does not begin with a record")
                    continue
            open_pieces.append(MARK + piece)
            size += len(MARK) + len(piece)
            # A long record that holds many marks is joined only when it can be whole.
            if size < needed:
                continue
            joined = b"".join(open_pieces)
            record = cut_record(joined)
            if record is None:
                open_pieces, needed = [joined], _needed(joined)
                continue
            made.append(record)
            made_size += len(joined)
            open_pieces, size, needed = [], 0, 0
            if made_size > BATCH_BYTES:
                yield handed_on()
                made, made_size = [], 0
    check_closed()
    yield handed_on()


def _needed(piece: bytes) -> int:
    """How long the record that begins with ``piece`` is, or 0 if its header is not whole yet."""
    head, blank, _ = piece.partition(BREAK + BREAK)
    return len(head) + 4 + int(_fields(head)[b"content-length"]) if blank else 0


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archives in ``path``: headers of interest and the ``block`` as bytes.

    Raises if a record is shorter than its stated length. In an archive that is
    not compressed, this can also mean that a split of the file falls within a
    record that holds the mark; compressed, such an archive can be read.
    """
    pieces = spark.read.option("lineSep", MARK.decode()).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.col("value").cast("binary").alias("piece"))
    return pieces.mapInArrow(_whole_records, RECORD)


def join_segments(records: DataFrame) -> DataFrame:
    """``records`` with each segmented response whole again.

    Continuation records are grouped with their origin, put in order, and
    their joint length is checked against the stated total. Only segmented
    records are shuffled.
    """
    kept = ["type", "record_id", "refers_to", "payload_digest", "block"]
    parts = records.where("segment is not null").groupBy(F.coalesce("origin_id", "record_id").alias("record_id")).agg(
        F.min("refers_to").alias("refers_to"), F.max("payload_digest").alias("payload_digest"),
        F.max("total_length").alias("total_length"), F.max("segment").alias("last"), F.count(F.lit(1)).alias("parts"),
        F.array_sort(F.collect_list(F.struct("segment", "block"))).alias("blocks"))
    block = F.aggregate("blocks.block", F.lit(b""), lambda a, b: F.concat(a, b))
    joined = parts.select(F.lit("response").alias("type"), "record_id", "refers_to", "payload_digest", "total_length",
                          "last", "parts", block.alias("block"))
    whole = (F.col("last") == F.col("parts")) & (F.octet_length("block") == F.col("total_length"))
    joined = joined.withColumn("block", F.when(F.coalesce(whole, F.lit(False)), F.col("block")).otherwise(
        F.raise_error(F.concat(F.lit("segments missing: "), "record_id"))))
    return records.where("segment is null").select(*kept).unionByName(joined.select(*kept))


def _payload(block: bytes, kind: str) -> tuple[int, str | None, bytes | None]:
    head, _, body = block.partition(b"\r\n\r\n")
    fields = _fields(head)
    if kind == "revisit":
        return int(fields.get(b"content-length", b"0")), None, None
    payload = from_chunks(body) if fields.get(b"transfer-encoding", b"").lower() == b"chunked" else body
    return len(payload), digest(payload), payload


def _payloads(with_payload: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds, names, refers, stated, blocks = batch.columns
            sizes, digests, payloads = [], [], []
            for kind, block, said in zip(kinds, blocks, stated, strict=True):
                size, found, payload = _payload(block.as_py(), kind.as_py())
                said = (said.as_py() or "").removeprefix("sha1:")
                if found and said and found != said:
                    raise ValueError(f"payload does not match its digest {said}")
                sizes.append(size)
                digests.append(found or said)
                payloads.append(payload if with_payload else None)
            yield pa.RecordBatch.from_arrays(
                [kinds, names, refers, pa.array(sizes, pa.int64()), pa.array(digests, pa.string()),
                 pa.array(payloads, pa.binary())],
                ["type", "record_id", "refers_to", "payload_bytes", "payload_digest", "payload"])
    return run


def read_archive(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per page in the archives of ``path``.

    ``record_id``, ``type`` (response or revisit), ``refers_to``,
    ``payload_bytes``, ``payload_digest`` and the ``payload`` itself, null for
    revisits or if not asked for. Payloads are checked against their digests.
    """
    records = join_segments(read_records(spark, path)).where(F.col("type").isin("response", "revisit"))
    return records.select("type", "record_id", "refers_to", "payload_digest", "block").mapInArrow(
        _payloads(with_payload), "type string, record_id string, refers_to string, payload_bytes long, "
        "payload_digest string, payload binary")
