"""WARC archives: writing pages, and reading records back from their segments."""

from __future__ import annotations

import io
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tillroll.config import new_run_folder
from tillroll.llm.common import stage

#: Bytes of a chunk of the HTTP body, and of a record before it continues in another.
CHUNK_BYTES = 8 << 10
SEGMENT_BYTES = 32 << 10
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
CRLF = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_TYPE = "record_id string, origin string, type string, segment int, total bigint, refers_to string, digest string, block binary"


def sha1_base32(payload: Column) -> Column:
    """Base32 of the SHA-1: twenty bits (five hex digits) make four letters."""

    def letters(digest: Column) -> Column:
        groups = [F.conv(F.substring(digest, 5 * i + 1, 5), 16, 10).cast("int") for i in range(8)]
        places = [F.shiftright(bits, s).bitwiseAND(31) + 1 for bits in groups for s in (15, 10, 5, 0)]
        return F.concat(*(F.substring(F.lit(BASE32), at, F.lit(1)) for at in places))

    # The array of one element names the digest, so that the payload is hashed once and not for every letter.
    return F.get(F.transform(F.array(F.sha1(payload)), letters), F.lit(0))


def _cut(block: Column, size: int) -> Column:
    """Pieces of ``size`` bytes of a binary column; none of an empty one."""
    starts = F.filter(F.sequence(F.lit(1), F.octet_length(block) + 1, F.lit(size)), lambda i: i <= F.octet_length(block))
    return F.transform(starts, lambda i: F.substring(block, i, F.lit(size)))


def _chunked(payload: Column) -> Column:
    """The payload in chunked transfer framing. Casting bytes to a string keeps them as they are."""
    chunk = lambda c: F.concat(F.lower(F.hex(F.octet_length(c))), F.lit(CRLF), c.cast("string"), F.lit(CRLF))
    return F.concat(F.array_join(F.transform(_cut(payload, CHUNK_BYTES), chunk), ""), F.lit(f"0{CRLF}{CRLF}"))


def _header(name: str, value: Column) -> Column:
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(CRLF)), F.lit(""))


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record per page (page_id, url, html) to gzipped WARC files under ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the
    one with the smallest id is a response and the others are revisits that
    refer to it without repeating the payload. Blocks longer than
    SEGMENT_BYTES continue in further records. Null html is an empty payload,
    a null url is left out, and rows repeated with one id and payload are one
    record. Only ids and digests are shuffled, as long as revisits are few.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    own = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("sha"))
    slim = stage(own.where(F.octet_length("payload") >= min_revisit_bytes).select("page_id", "sha"), "page_digests")
    first = slim.groupBy("sha").agg(F.min("page_id").alias("first_id"))
    revisits = stage(slim.join(first, "sha").where("page_id != first_id").distinct(), "revisits").toDF("_sha", "_id", "first_id")
    rows = own.join(revisits, (F.col("page_id") == F.col("_id")) & (F.col("sha") == F.col("_sha")), "left")

    name = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(":"), F.left("sha", F.lit(16)), F.lit(">"))
    revisit = F.col("first_id").isNotNull()
    http = F.concat(F.lit(CRLF.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", ""])), F.when(revisit, CRLF).otherwise(F.concat(F.lit(f"Transfer-Encoding: chunked{CRLF}{CRLF}"), _chunked(F.col("payload")))))
    records = rows.select(
        name(F.col("page_id")).alias("id"), name(F.col("first_id")).alias("first"), revisit.alias("revisit"),
        F.regexp_replace("url", r"[\r\n]", "").alias("url"), sha1_base32(F.col("payload")).alias("digest"), http.cast("binary").alias("block"),
    ).select("*", F.octet_length("block").alias("total"), F.posexplode(_cut(F.col("block"), SEGMENT_BYTES)).alias("at", "piece"))
    split, head = F.col("total") > SEGMENT_BYTES, F.col("at") == 0
    last = (F.col("at") + 1) * SEGMENT_BYTES >= F.col("total")
    lines = F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        _header("WARC-Type", F.when(~head, "continuation").when(F.col("revisit"), "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.when(head, F.col("id")).otherwise(F.concat(F.rtrim(F.col("id"), F.lit(">")), F.lit("/"), F.col("at") + 1, F.lit(">")))),
        _header("WARC-Date", F.lit(date)),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.when(head, F.concat(F.lit("sha1:"), F.col("digest")))),
        _header("WARC-Refers-To", F.when(F.col("revisit") & head, F.col("first"))),
        _header("WARC-Profile", F.when(F.col("revisit") & head, REVISIT_PROFILE)),
        _header("WARC-Segment-Number", F.when(split, F.col("at") + 1)),
        _header("WARC-Segment-Origin-ID", F.when(~head, F.col("id"))),
        _header("WARC-Segment-Total-Length", F.when(split & last, F.col("total"))),
        _header("Content-Type", F.when(head, "application/http; msgtype=response")),
        _header("Content-Length", F.octet_length("piece")),
    )
    # Two line breaks end a record, which is what the text writer puts after each row.
    records.select(F.concat(lines, F.lit(CRLF), F.col("piece").cast("string"))).write.text(path, compression="gzip", lineSep=CRLF * 2)


class _Unpacked(io.RawIOBase):
    """Reads on through all members of a gzip file, or a plain file as it is."""

    def __init__(self, content: bytes):
        self.left, self.zipped, self.unzip = memoryview(content), content[:2] == b"\x1f\x8b", zlib.decompressobj(31)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        out = b""
        while len(self.left) and not out:
            if not self.zipped:
                out, self.left = bytes(self.left[: len(buffer)]), self.left[len(buffer) :]
                break
            if self.unzip.eof:
                self.unzip = zlib.decompressobj(31)
            taken, self.left = self.left[: 1 << 16], self.left[1 << 16 :]
            out = self.unzip.decompress(taken, len(buffer))
            back = len(self.unzip.unconsumed_tail) + len(self.unzip.unused_data)
            if back:
                whole = self.left.obj
                self.left = memoryview(whole)[len(whole) - len(self.left) - back :]
        buffer[: len(out)] = out
        return len(out)


def records_of(content: bytes) -> Iterator[tuple]:
    """Records of one archive, in the fields of RECORD_TYPE; the length in its header ends a block."""
    file = io.BufferedReader(_Unpacked(content), 1 << 20)
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        head = {}
        while (line := file.readline().strip()):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            head[name.strip().lower()] = value.strip()
        block = file.read(int(head["content-length"]))
        own, total = head["warc-record-id"], head.get("warc-segment-total-length")
        yield (
            own, head.get("warc-segment-origin-id", own), head["warc-type"], int(head.get("warc-segment-number", 1)),
            total and int(total), head.get("warc-refers-to"), head.get("warc-payload-digest"), block,
        )


def payload_of(block: bytes) -> bytes:
    """Body of an HTTP message, taken out of its chunks if it has any."""
    head, _, body = block.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    out, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].partition(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size


@F.pandas_udf(BinaryType())
def _payload(blocks: pd.Series) -> pd.Series:
    return blocks.map(payload_of, na_action="ignore")


def read_archives(spark: SparkSession, path: str, batch_bytes: int = 16 << 20) -> DataFrame:
    """Whole records of the archives under ``path``: record_id, type, refers_to, digest, complete, payload.

    Continuation records are grouped by the record they continue, wherever
    they lie, and put in order of segment number; the same segment read twice
    counts once. ``complete`` tells whether the segments run from one without
    a gap and have the stated total length; the payload is null if not. A task
    holds one packed archive and unpacks it record by record.
    """

    def parse(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [f.split()[0] for f in RECORD_TYPE.split(", ")]
        for frame in files:
            for content in frame["content"]:
                rows, size = [], 0
                for row in records_of(content):
                    rows.append(row)
                    size += len(row[-1])
                    if size >= batch_bytes:
                        yield pd.DataFrame(rows, columns=names)
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=names)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("content")
    segment = F.struct("segment", "block")
    whole = files.mapInPandas(parse, RECORD_TYPE).groupBy("origin").agg(
        F.max(F.when(F.col("segment") == 1, F.struct("type", "refers_to", "digest"))).alias("head"),
        F.max("total").alias("total"), F.array_sort(F.collect_set(segment)).alias("parts"),
    )
    length = F.aggregate("parts", F.lit(0).cast("bigint"), lambda n, p: n + F.octet_length(p["block"]))
    in_order = F.forall(F.transform("parts", lambda p, i: p["segment"] == i + 1), lambda ok: ok)
    has_total = F.when(F.size("parts") > 1, F.coalesce(F.col("total") == length, F.lit(False))).otherwise(
        F.coalesce(F.col("total") == length, F.lit(True))
    )
    block = F.array_join(F.transform("parts", lambda p: p["block"].cast("string")), "").cast("binary")
    return (
        whole.select(F.col("origin").alias("record_id"), "head.*", (in_order & has_total).alias("complete"), block.alias("block"))
        .select("record_id", "type", "refers_to", "digest", "complete", _payload(F.when(F.col("complete"), F.col("block"))).alias("payload"))
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back and describe the record of each page."""
    path = new_run_folder(spark, "llm/archives")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)
    page = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d*):", 1).try_cast("bigint")
    records = stage(
        read_archives(spark, path).select(
            "record_id", "refers_to", F.col("type").alias("record_type"), F.octet_length("payload").cast("bigint").alias("own_bytes"),
            F.when(F.col("type") == "response", sha1_base32(F.col("payload"))).otherwise(F.replace("digest", F.lit("sha1:"), F.lit(""))).alias("payload_digest"),
        ),
        "archived_records",
    )
    first = records.where("record_type = 'response'").select(F.col("record_id").alias("_id"), F.col("own_bytes").alias("first_bytes"))
    revisit = F.col("record_type") == "revisit"
    return records.join(first, F.col("refers_to") == F.col("_id"), "left").select(
        page(F.col("record_id")).alias("page_id"), F.when(revisit, F.col("first_bytes")).otherwise(F.col("own_bytes")).alias("payload_bytes"),
        "payload_digest", "record_type", page(F.col("refers_to")).alias("refers_to"),
    )
