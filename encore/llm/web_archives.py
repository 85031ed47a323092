"""WARC archives: writing pages as records, and reading archives back by their boundary chains.

An archive is a gzip file of records, each with a header, its payload and two
line ends. Record length stands in the header, and the bytes that begin a record
may also occur in a payload, so a begin is only a candidate until it is reached
from the start of its file:

1. Tasks split files at every candidate and emit (offset, offset of the
   successor that the header's length gives).
2. Candidates that lead to one another in file order form runs. Pointer jumping
   from each file's start finds the runs that are reached; twice as many steps
   are covered in each round.
3. Pieces between two reached candidates go back to the record they belong to.

Offsets count uncompressed bytes, so they don't depend on how Spark deals out
the files. Payloads cross the network only where a record is in several pieces.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.steps import finished
from encore.sources.storage import run_folder

MAGIC = "WARC/1.1\r\n"
END = "\r\n\r\n"
#: Copies of shorter payloads are stored again; a revisit record would save nothing.
LEAST_REVISIT_BYTES = 100

#: A line of its own, so that no header holds it. Spark's reader misses a separator at the end of its
#: buffer if the separator's first bytes can repeat, as those of two line ends do.
_SPLIT = ("\n" + MAGIC).encode()
_LENGTH = re.compile(rb"^content-length:[ \t]*([0-9]{1,18})[ \t]*\r?$", re.I | re.M)
_FIELD = re.compile(r"^([^:\r\n]+):[ \t]*(.*?)[ \t]*$", re.M)


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
    date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write one record per page into gzip archives in ``folder``, a new folder.

    Of pages with equal payloads of at least 100 bytes, the one with the smallest
    id is a ``response``; the others are ``revisit`` records without a payload
    that refer to it. A null payload is empty, a null id counts as larger than
    all others, and rows that repeat both id and payload have the same type.
    """
    pages = pages.select(
        F.col(id_col).cast("long").alias("id"),
        F.regexp_replace(F.coalesce(F.col(url_col).cast("string"), F.lit("")), r"[\r\n]+", " ").alias("url"),
        F.coalesce(F.col(payload_col).cast("string"), F.lit("")).alias("payload"),
    )
    pages = pages.withColumn("digest", F.sha2(F.col("payload").cast("binary"), 256))
    # Written out, so that the next plan knows how few payloads repeat.
    copies = run_folder(pages.sparkSession, "archive-copies")
    (
        pages.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES)
        .groupBy("digest").agg(F.min("id").alias("low"), F.count(F.lit(1)).alias("n")).where("n > 1")
        .select("digest", "low").write.parquet(copies)
    )
    copied = pages.sparkSession.read.schema("digest string, low long").parquet(copies)
    marked = pages.join(copied, "digest", "left")
    revisit = F.col("low").isNotNull() & ~F.col("id").eqNullSafe(F.col("low"))

    def uri(c: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))

    lines = [
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), uri("id")),
        F.lit(f"WARC-Date: {date}"),
        F.when(F.col("url") != "", F.concat(F.lit("WARC-Target-URI: "), F.col("url"))),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), uri("low"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, 0).otherwise(F.octet_length("payload")).cast("string")),
    ]
    stored = F.when(revisit, F.lit("")).otherwise(F.col("payload"))
    record = F.concat(F.lit(MAGIC), F.concat_ws("\r\n", *lines), F.lit(END), stored)
    marked.select(record.alias("value")).write.option("lineSep", END).option("compression", "gzip").text(folder)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], list[int], list[int], list[bytes]]]:
    """Each piece's file, the offsets of its candidate and of its end, and its bytes after the magic, by batch."""
    at: dict[str, int] = {}
    for batch in batches:
        paths, offsets, ends, bodies = batch.column("path").to_pylist(), [], [], []
        for path, start, piece in zip(paths, batch.column("start").to_pylist(), batch.column("value").to_pylist(), strict=True):
            if start:
                raise ValueError(f"{path} was split; archives have to be compressed with gzip")
            if path not in at:
                at = {path: 0}
                offsets.append(0)
                ends.append(len(piece))
                piece = piece[len(MAGIC) :] if piece.startswith(MAGIC.encode()) else b""
            else:
                offsets.append(at[path])
                ends.append(at[path] + len(MAGIC) + len(piece))
            at[path] = ends[-1] + len(_SPLIT) - len(MAGIC)
            bodies.append(piece)
        yield paths, offsets, ends, bodies


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for paths, offsets, ends, bodies in _pieces(batches):
        following = []
        for offset, body in zip(offsets, bodies, strict=True):
            head = body.find(END.encode())
            length = _LENGTH.search(body[:head]) if head >= 0 else None
            following.append(offset + len(MAGIC) + head + 2 * len(END) + int(length[1]) if length else None)
        yield pa.RecordBatch.from_arrays(
            [pa.array(paths, pa.string()), *(pa.array(c, pa.int64()) for c in (offsets, following, ends))],
            ["path", "at", "next", "end"],
        )


def _bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for paths, offsets, _, bodies in _pieces(batches):
        yield pa.RecordBatch.from_arrays(
            [pa.array(paths, pa.string()), pa.array(offsets, pa.int64()), pa.array(bodies, pa.binary())],
            ["path", "at", "body"],
        )


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for path, at, parts in zip(*(batch.column(c).to_pylist() for c in ("path", "at", "parts")), strict=True):
            head, _, rest = _SPLIT.join(parts).partition(END.encode())
            length = _LENGTH.search(head)
            if length and int(length[1]) <= len(rest):
                fields = {k.strip().lower(): v for k, v in _FIELD.findall(head.decode("utf-8", "replace").replace("\r", ""))}
                rows.append((path, at, list(fields.items()), rest[: int(length[1])]))
        kinds = [pa.string(), pa.int64(), pa.map_(pa.string(), pa.string()), pa.binary()]
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["path", "at", "fields", "payload"]
        )


def reached_runs(runs: DataFrame) -> DataFrame:
    """The runs (path, start, next) that a chain from their file's start arrives at, by pointer jumping."""
    jumps = runs.select("path", "start", "next")
    reached = finished(runs.where("start = 0").select("path", "start"))
    known = reached.count()
    while True:
        further = reached.join(jumps, ["path", "start"]).select("path", F.col("next").alias("start"))
        wider = finished(reached.unionByName(further.join(runs, ["path", "start"], "left_semi")).distinct())
        count = wider.count()
        if count == known:
            return reached
        reached, known = wider, count
        ahead = jumps.select("path", F.col("start").alias("next"), F.col("next").alias("beyond"))
        jumps = finished(jumps.join(ahead, ["path", "next"]).select("path", "start", F.col("beyond").alias("next")))


def pieces_of_records(candidates: DataFrame) -> DataFrame:
    """Pieces (path, at) that don't make up one whole record, with the record they belong to.

    Fails if the chain from a file's start doesn't lead to the file's end; only the
    line ends after the last payload may be missing.
    """
    in_file = Window.partitionBy("path").orderBy("at")
    ordered = candidates.withColumn("after", F.lead("at").over(in_file)).withColumn("came", F.lag("next").over(in_file))
    targets = ordered.where("next != after").select("path", F.col("next").alias("at"), F.lit(True).alias("target")).distinct()
    begins = F.col("target").isNotNull() | F.col("came").isNull() | (F.col("came") != F.col("at"))
    numbered = finished(
        ordered.join(targets, ["path", "at"], "left")
        .withColumn("start", F.last(F.when(begins, F.col("at")), ignorenulls=True).over(in_file))
        .select("path", "at", "next", "end", "start")
    )
    runs = numbered.groupBy("path", "start").agg(F.max_by("next", "at").alias("next"))
    reached = reached_runs(finished(runs)).withColumn("reached", F.lit(True))
    owner = F.last(F.when(F.col("reached"), F.struct("at", "next")), ignorenulls=True).over(in_file)
    owned = numbered.join(reached, ["path", "start"], "left").withColumn("owner", owner)
    at_end = F.coalesce(F.col("owner.next").between(F.col("end"), F.col("end") + len(END)), F.lit(False))
    lost = F.col("after").isNull() & ~at_end
    error = F.concat("path", F.lit(" can't be read past its record at byte "), F.col("owner.at").cast("string"))
    return (
        owned.withColumn("after", F.lead("at").over(in_file))
        .where(F.col("reached").isNull() | (F.col("after") < F.col("next")) | lost)
        .select("path", "at", F.when(lost, F.raise_error(error)).otherwise(F.col("owner.at")).alias("record"))
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the gzip archives in ``folder``: path, at, fields (by lower-case name), payload.

    Fails on a file with a record whose length is missing, wrong or reaches past
    the end. An empty folder gives no rows.
    """
    pieces = spark.read.option("lineSep", _SPLIT.decode()).text(folder).select(
        F.col("value").cast("binary").alias("value"), F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("start"),
    )
    candidates = pieces.mapInArrow(_candidates, "path string, at long, next long, end long")
    # Written out, so that the next plan knows how few pieces need to be put together.
    split = run_folder(spark, "archive-pieces")
    pieces_of_records(candidates).write.parquet(split)
    partial = spark.read.schema("path string, at long, record long").parquet(split).withColumn("partial", F.lit(True))
    bodies = pieces.mapInArrow(_bodies, "path string, at long, body binary").join(partial, ["path", "at"], "left")
    whole = bodies.where("partial is null").select("path", "at", F.array("body").alias("parts"))
    joined = (
        bodies.where("record is not null")
        .groupBy("path", "record")
        .agg(F.array_sort(F.collect_list(F.struct("at", "body"))).alias("parts"))
        .select("path", F.col("record").alias("at"), F.col("parts.body").alias("parts"))
    )
    return whole.unionByName(joined).mapInArrow(_records, "path string, at long, fields map<string,string>, payload binary")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Each archived page with the size and digest of its full payload, revisits resolved.

    Columns: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to``.
    """

    def page(field: str) -> Column:
        return F.regexp_extract(F.col("fields")[field], "urn:page:([0-9-]+)", 1).try_cast("long")

    records = finished(
        read_archives(spark, folder).select(
            page("warc-record-id").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"), F.col("fields")["warc-type"].alias("record_type"),
            page("warc-refers-to").alias("refers_to"),
            F.regexp_extract(F.col("fields")["warc-payload-digest"], "sha256:(.*)", 1).alias("digest"),
        )
    )
    whole = records.where("record_type = 'response'").drop("digest")
    stored = whole.select(F.col("page_id").alias("refers_to"), F.col("payload_digest").alias("digest"), "payload_bytes")
    revisits = records.where("record_type = 'revisit'").select("page_id", "record_type", "refers_to", "digest")
    resolved = revisits.join(stored.distinct(), ["refers_to", "digest"]).withColumnRenamed("digest", "payload_digest")
    return whole.unionByName(resolved.select(whole.columns))
