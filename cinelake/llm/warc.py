"""WARC archives as a Spark data source.

``spark.read.format("warc")`` plans one task for each archive file. A task parses a
record's header first; predicates on header fields are applied to it, and the payload of a
record that isn't wanted is skipped without being read.

Archives are written with Spark's text writer, so they can lie on any file system that
Spark writes to: a record ends in two line breaks, which is the separator between lines.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition

from cinelake.llm.rows import stored
from cinelake.session import scratch_path

#: Column -> header field. ``payload_length`` is an extension that also revisits carry.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "payload_length": "Payload-Length",
}
END = "\r\n\r\n"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Bytes of payloads and records that are passed on at a time.
_BATCH_BYTES, _BATCH_ROWS = 8 << 20, 2000


@dataclass
class ArchiveFile(InputPartition):
    path: str


def records(stream: io.BufferedReader, wanted=lambda header: True, payloads: bool = True) -> Iterator[tuple[dict, bytes]]:
    """Header fields (names in lower case) and payload of the wanted records.

    The payload is None when ``payloads`` is off; unread payloads are skipped by seeking.
    """
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record where one should begin: {line[:40]!r}")
        header = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8").partition(":")
            header[name.strip().lower()] = value.strip()
        length = int(header["content-length"])
        if not wanted(header):
            stream.seek(length, io.SEEK_CUR)
        elif payloads:
            yield header, stream.read(length)
        else:
            stream.seek(length, io.SEEK_CUR)
            yield header, None


def unpacked(stream: io.BufferedReader) -> io.BufferedReader:
    """The stream itself, or what it holds if it is gzipped, as most archives are: each record
    is a gzip member of its own, or all are one. Payloads that are skipped are unpacked but
    never held."""
    return io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 20) if stream.peek(2)[:2] == b"\x1f\x8b" else stream


class ArchiveReader(DataSourceReader):
    """Reads the files of one folder; option ``payloads`` set to false leaves payloads out."""

    def __init__(self, options: dict):
        self.path = options["path"]
        self.payloads = options.get("payloads", "true").lower() != "false"
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Keeps equalities on header fields; Spark applies the others."""
        for condition in filters:
            if isinstance(condition, EqualTo | In) and len(condition.attribute) == 1 and (
                name := condition.attribute[0]
            ) in FIELDS:
                values = condition.value if isinstance(condition, In) else [condition.value]
                values = {str(value) for value in values if value is not None}
                self.wanted[name] = self.wanted.get(name, values) & values
            else:
                yield condition

    def partitions(self) -> Sequence[InputPartition]:
        system, path = fs.FileSystem.from_uri(self.path)
        found = system.get_file_info(fs.FileSelector(path))
        names = sorted(f.path for f in found if f.is_file and f.size and not f.base_name.startswith(("_", ".")))
        return [ArchiveFile(name) for name in names] or [ArchiveFile("")]

    def _wants(self, header: dict) -> bool:
        return all(header.get(FIELDS[name].lower()) in values for name, values in self.wanted.items())

    def read(self, partition: ArchiveFile) -> Iterator[pa.RecordBatch]:
        if not partition.path:
            return
        system, _ = fs.FileSystem.from_uri(self.path)
        with io.BufferedReader(system.open_input_file(partition.path), 1 << 20) as stream:
            rows, held = [], 0
            for header, payload in records(unpacked(stream), self._wants, self.payloads):
                rows.append([*(header.get(field.lower()) for field in FIELDS.values()), payload])
                held += len(payload or b"")
                if held >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                    yield _batch(rows)
                    rows, held = [], 0
            if rows:
                yield _batch(rows)


def _batch(rows: list[list]) -> pa.RecordBatch:
    columns = dict(zip([*FIELDS, "payload"], zip(*rows, strict=True), strict=True))
    columns["payload_length"] = [None if n is None else int(n) for n in columns["payload_length"]]
    kinds = {"payload_length": pa.int64(), "payload": pa.binary()}
    return pa.RecordBatch.from_pydict({n: pa.array(v, kinds.get(n, pa.string())) for n, v in columns.items()})


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)``, after :func:`register`."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        strings = ", ".join(f"{name} string" for name in FIELDS if name != "payload_length")
        return f"{strings}, payload_length bigint, payload binary"

    def reader(self, schema) -> DataSourceReader:
        return ArchiveReader(self.options)


def register(spark: SparkSession) -> None:
    """Makes the format known to the session, with predicates pushed to the source."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base 32: each 40 bits of the hash are ten hexadecimal digits and
    eight digits to base 32."""
    digits = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
    parts = [F.lpad(F.conv(F.substring(F.sha1(payload), at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), digits, "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Writes a WARC record for every row of ``pages`` to the folder ``path``.

    Of rows with equal payloads the one with the smallest key is a response and the others
    are revisits that refer to it and carry no payload. A null payload counts as an empty
    one. Repeated rows with the smallest key are responses each; null keys are larger than
    all others.
    """
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.coalesce(html, F.lit("")).alias("html"))
    rows = rows.withColumn("same", F.sha2("html", 256))
    firsts = rows.groupBy("same").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("copies"))
    # Stored, so that Spark knows the size of this table when it plans the join: with few
    # repeated payloads, no page is shuffled.
    joined = rows.join(stored(firsts.where(F.col("copies") > 1).drop("copies"), "copies"), "same", "left")
    response = F.col("first").isNull() | F.col("key").eqNullSafe(F.col("first"))
    named = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(column.cast("string"), F.lit("")), F.lit(">"))
    line = lambda name, value: F.concat(F.lit(f"\r\n{name}: "), value)
    header = F.concat(
        F.lit("WARC/1.1"),
        line("WARC-Type", F.when(response, "response").otherwise("revisit")),
        line("WARC-Record-ID", named(F.col("key"))),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.coalesce(line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "%20")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32_sha1(F.col("html")))),
        line("Payload-Length", F.octet_length("html").cast("string")),
        F.when(response, "").otherwise(
            F.concat(line("WARC-Profile", F.lit(_REVISIT)), line("WARC-Refers-To", named(F.col("first"))))
        ),
        line("Content-Type", F.lit("text/html")),
        line("Content-Length", F.when(response, F.octet_length("html")).otherwise(0).cast("string")),
        F.lit(END),
    )
    joined.select(F.concat(header, F.when(response, F.col("html")).otherwise("")).alias("record")).write.option(
        "lineSep", END
    ).text(path)


def _key_of(record: Column, kind: str) -> Column:
    return F.nullif(F.regexp_extract(record, "^<urn:page:(.*)>$", 1), F.lit("")).cast(kind)


def archived_pages(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Archives ``pages`` in the shared checkpoint folder and reads the archives back.

    Returns for each row ``key``, ``payload_bytes`` and ``payload_digest`` (bare base 32
    SHA-1) of the full payload, ``record_type`` and, for revisits, ``refers_to``, the
    response's key. Of responses, size and digest are taken from the payload that was read
    back. Keys and payloads are treated as in :func:`write_archives`; other columns are
    left out.
    """
    spark = pages.sparkSession
    path = scratch_path(spark, "warc")
    write_archives(pages, path, key, url, html)
    register(spark)
    read = spark.read.format("warc").load(path)
    kind = pages.schema[key].dataType.simpleString()
    whole = F.col("record_type") == "response"
    return read.select(
        _key_of(F.col("record_id"), kind).alias(key),
        F.when(whole, F.octet_length("payload")).otherwise(F.col("payload_length")).cast("long").alias("payload_bytes"),
        F.when(whole, base32_sha1(F.col("payload"))).otherwise(F.substring("payload_digest", 6, 32)).alias("payload_digest"),
        "record_type",
        _key_of(F.col("refers_to"), kind).alias("refers_to"),
        "target_uri",
    )
