"""Web archives: writing pages as WARC files, and reading the records back.

Files are read in parallel, cut wherever the record magic occurs.  Magic may also
occur inside a payload, so each cut is only a candidate: it names the place where
its record would end.  From the start of each file, pointer jumping follows these
places; in round k a candidate points 2^k records ahead.  The candidates reached
are the records, and all others lie inside payloads.

Spark reads and writes the files, so they may be in any storage it knows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clusterwatch.llm.storage import stored

MAGIC = b"WARC/1.1\r\n"
BREAK = b"\r\n\r\n"
LEAST_REVISIT = 1000
_SHARE = 1 << 20  # bytes of a file whose pieces are matched with records together


def write_pages(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                html_col: str = "html", least_revisit: int = LEAST_REVISIT) -> None:
    """Write a record for every row of ``pages`` to the new folder ``path``; the payload is the html (null: empty).

    Of equal payloads of ``least_revisit`` bytes or more, the one with the
    largest id is a response; the others revisit it and don't repeat it.
    Repeated rows each give a record.  Other columns are ignored.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.regexp_replace(url_col, r"\s+", "%20").alias("url"), html.alias("html"),
                        F.sha1(html.cast("binary")).alias("digest"), F.octet_length(html).alias("bytes"))
    copies = stored(rows.where(F.col("bytes") >= least_revisit).groupBy("digest")
                    .agg(F.max("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "copies")
    revisit = F.col("first").isNotNull() & (F.col("id") != F.col("first"))
    page = lambda number: F.concat(F.lit("<urn:page:"), number.cast("string"), F.lit(">"))
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    header = F.concat_ws(
        "\r\n", field("WARC-Type", F.when(revisit, "revisit").otherwise("response")), field("WARC-Record-ID", page(F.col("id"))),
        field("WARC-Target-URI", F.col("url")), F.when(revisit, field("WARC-Refers-To", page(F.col("first")))),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))), F.lit("Content-Type: text/html; charset=utf-8"),
        field("Content-Length", F.when(revisit, 0).otherwise(F.col("bytes")).cast("string")))
    record = F.concat(F.lit(MAGIC.decode()), header, F.lit(BREAK.decode()), F.when(revisit, "").otherwise(F.col("html")))
    rows.join(copies, "digest", "left").select(record.alias("value")).write.option("lineSep", BREAK.decode()).text(path)


def _record(piece: bytes) -> tuple[dict[str, str], int, int] | None:
    """Header fields, payload start and payload length of what follows a magic; None if it is no header."""
    end = piece.find(BREAK)
    fields = dict(line.split(": ", 1) for line in piece[:max(end, 0)].decode("utf-8", "replace").split("\r\n") if ": " in line)
    length = fields.get("Content-Length", "")
    return (fields, end + len(BREAK), int(length)) if length.isascii() and length.isdigit() and len(length) < 19 else None


_PIECE = ("file long, block long, place long, size long, ends long, fields map<string,string>, body long, length long, "
          "digest string, piece binary")


def _pieces(spark: SparkSession, path: str, files: DataFrame | None = None) -> DataFrame:
    """Every stretch after a magic, with its place ``at`` in its ``file``; the bytes too if ``files`` names some to read."""
    text = spark.read.option("lineSep", MAGIC.decode()).text(path).select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.col("value").cast("binary").alias("value"))
    whole = files is not None
    if whole:
        text = text.join(F.broadcast(files) if files.count() < 100_000 else files, "file", "left_semi")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, place = None, 0
        for batch in batches:
            rows = []
            for file, block, piece in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if (file, block) != now:
                    now, place = (file, block), 0
                row = {"file": file, "block": block, "place": place, "size": len(piece) + len(MAGIC)}
                if found := _record(piece):
                    fields, body, length = found
                    row |= {"ends": place + body + length + len(BREAK), "fields": list(fields.items()), "body": body, "length": length}
                    if len(piece) - body in (length, length + len(BREAK)):
                        row["digest"] = hashlib.sha1(piece[body:body + length]).hexdigest()
                rows.append(row | ({"piece": piece} if whole else {}))
                place += row["size"]
            yield pa.RecordBatch.from_pylist(rows, kinds)

    kinds = pa.schema([*((name, pa.int64()) for name in ("file", "block", "place", "size", "ends")),
                       ("fields", pa.map_(pa.string(), pa.string())), ("body", pa.int64()), ("length", pa.int64()),
                       ("digest", pa.string()), ("piece", pa.binary())])
    pieces = stored(text.mapInArrow(scan, _PIECE), "pieces")
    before = F.sum("bytes").over(Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    blocks = (pieces.groupBy("file", "block").agg(F.sum("size").alias("bytes"))
              .select("file", "block", F.coalesce(before, F.lit(0)).alias("start")))
    # A file begins with a magic, before which there is an empty stretch; places count from its end.
    at = F.col("start") + F.col("place") - len(MAGIC)
    return (pieces.join(blocks, ["file", "block"]).where((at >= 0) | F.col("length").isNotNull())
            .select("*", at.alias("at"), (F.col("start") + F.col("ends")).alias("next")).drop("start", "place", "ends", "block"))


def _reached(candidates: DataFrame) -> DataFrame:
    """(``file``, ``at``) of the candidates that a file's start leads to."""
    jumps = stored(candidates.where("next is not null").select("file", "at", "next"), "jumps")
    reached = newest = stored(candidates.where("at = 0").select("file", "at"), "reached")
    while not newest.isEmpty():
        landed = reached.join(jumps, ["file", "at"]).select("file", F.col("next").alias("at"))
        newest = stored(landed.join(candidates.select("file", "at"), ["file", "at"], "left_semi"), "reached")
        reached = reached.unionByName(newest)
        onward = jumps.select("file", F.col("at").alias("next"), F.col("next").alias("after"))
        jumps = stored(jumps.join(onward, ["file", "next"]).select("file", "at", F.col("after").alias("next")), "jumps")
    return reached


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of the uncompressed archives in ``path``.

    ``file`` and ``at`` tell where a record is, ``fields`` is its header;
    ``length`` and ``digest`` (SHA-1, hex) are those of its payload, the digest
    null if the file ends too early.  Empty archives have no records.
    """
    candidates = stored(_pieces(spark, path).drop("piece", "size"), "candidates")
    records = stored(candidates.join(_reached(candidates), ["file", "at"]), "records")
    cut = records.where("digest is null and length is not null").select("file", "at", "next", "body", "length")
    if cut.isEmpty():
        return records.select("file", "at", "fields", "length", "digest")
    # Payloads with magic inside: their stretches are read again and put together.
    share = lambda place: F.floor(place / _SHARE)
    parts = _pieces(spark, path, cut.select("file").distinct()).select(
        "file", F.col("at").alias("piece_at"), "piece", share(F.col("at")).alias("share"))
    shares = cut.withColumn("share", F.explode(F.sequence(share(F.col("at")), share(F.col("next")))))
    inside = (F.col("piece_at") >= F.col("at")) & (F.col("piece_at") < F.col("next"))
    joined = (parts.join(shares, ["file", "share"]).where(inside).groupBy("file", "at", "body", "length")
              .agg(F.array_sort(F.collect_list(F.struct("piece_at", "piece"))).alias("pieces")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = []
            for body, length, pieces in zip(*(column.to_pylist() for column in batch.columns[2:]), strict=True):
                payload = MAGIC.join(part["piece"] for part in pieces)[body:body + length]
                sums.append(hashlib.sha1(payload).hexdigest() if len(payload) == length else None)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(sums, pa.string())], ["file", "at", "whole"])

    whole = stored(joined.mapInArrow(digest, "file long, at long, whole string"), "whole_payloads")
    return records.join(whole, ["file", "at"], "left").select(
        "file", "at", "fields", "length", F.coalesce("digest", "whole").alias("digest"))
