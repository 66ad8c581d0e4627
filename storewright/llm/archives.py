"""Web pages as WARC archives, and archives as a chunked record table."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storewright.llm.storage import slices
from storewright.sources.files import stored

VERSION = "WARC/1.0\r\n"
END = "\r\n\r\n"
#: Payload bytes of one chunk, so no task ever holds more than a few chunks of a record.
CHUNK_BYTES = 65_536
#: Equal payloads from this size on are stored once.
REVISIT_BYTES = 1_000


def page_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """One record per page: ``(page_id, url, payload, payload_digest, refers_to)``.

    Of equal payloads of at least ``revisit_bytes`` bytes, the one with the
    largest id keeps its payload; the others refer to it. Groups of copies shrink
    to one row each before they are joined, so their size doesn't matter.
    """
    rows = pages.select(
        F.col(id_col).alias("page_id"), F.col(url_col).cast("string").alias("url"),
        F.coalesce(F.col(html_col).cast("string"), F.lit("")).cast("binary").alias("payload"),
    ).withColumn("payload_digest", F.sha1("payload"))
    large = rows.where(F.octet_length("payload") >= revisit_bytes)
    kept = large.groupBy("payload_digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("copies"))
    # Stored first, so that Spark knows its size: if it is small, payloads need no shuffle.
    kept = stored(kept.where("copies > 1 AND kept IS NOT NULL").select(F.col("payload_digest").alias("digest"), "kept"), "copies")
    joined = rows.join(kept, F.col("payload_digest") == F.col("digest"), "left")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("kept")), F.col("kept"))
    return joined.select("page_id", "url", "payload", "payload_digest", refers.alias("refers_to"))


def write_archives(records: DataFrame, path: str, chunk_bytes: int = CHUNK_BYTES) -> None:
    """Write records as WARC files, one per partition, by Spark's own writer.

    A payload over ``chunk_bytes`` becomes a segmented record: a first segment
    and ``continuation`` records that name it. A payload is also cut wherever it
    holds a record's first line itself, so that line starts a record and nothing
    else, and files can be read in splits.

    Every row becomes a record of its own, repeated rows and rows without an id
    included: a record's id is that of the page and a random part.
    """
    page = lambda column: F.coalesce(F.url_encode(F.col(column).cast("string")), F.lit(""))
    record = F.concat(F.lit("<urn:page:"), page("page_id"), F.lit("#"), "copy", F.lit(">"))
    quoted = F.col("payload").cast("string").contains(VERSION)
    pieces = F.when(quoted, F.split(F.col("payload").cast("string"), r"(?<=WARC)(?=/1\.0\r\n)")).otherwise(F.array(F.col("payload").cast("string")))
    stored = records.withColumn("copy", F.uuid()).withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b"")))
    last = F.greatest(F.lit(0), F.ceil(F.octet_length("piece") / chunk_bytes).cast("int") - 1)
    cut = (
        stored.withColumn("total", F.octet_length("payload"))
        .select("*", F.posexplode(pieces).alias("part", "piece"))
        .withColumn("parts", F.size(pieces))
        .select("*", F.explode(F.sequence(F.lit(0), last)).alias("k"), last.alias("last"))
    )
    number = F.col("part") * (F.floor(F.col("total") / chunk_bytes).cast("int") + 1) + F.col("k") + 1
    chunk = F.substring(F.col("piece").cast("binary"), F.col("k") * chunk_bytes + 1, F.lit(chunk_bytes))
    single = (F.col("parts") == 1) & (F.col("last") == 0)
    head = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    optional = lambda condition, *fields: F.when(condition, F.concat(*fields)).otherwise("")
    lines = F.concat(
        F.lit(VERSION),
        head("WARC-Type", F.when(F.col("refers_to").isNotNull(), "revisit").when(number > 1, "continuation").otherwise("response")),
        F.when(number == 1, head("WARC-Record-ID", record)).otherwise(
            head("WARC-Record-ID", F.concat(F.lit("<urn:segment:"), F.uuid(), F.lit(">")))
        ),
        head("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        head("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("urn:unknown")), r"\s", "%20")),
        head("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        optional(F.col("refers_to").isNotNull(), head("WARC-Refers-To", F.concat(F.lit("<urn:page:"), page("refers_to"), F.lit(">")))),
        optional(~single, head("WARC-Segment-Number", number.cast("string"))),
        optional(number > 1, head("WARC-Segment-Origin-ID", record)),
        optional(
            ~single & (F.col("part") == F.col("parts") - 1) & (F.col("k") == F.col("last")),
            head("WARC-Segment-Total-Length", F.col("total").cast("string")),
        ),
        head("Content-Type", F.lit("text/html; charset=utf-8")),
        F.lit("Content-Length: "), F.octet_length(chunk).cast("string"), F.lit(END),
    )
    cut.select(F.concat(lines, chunk.cast("string")).alias("value")).write.option("lineSep", END).text(path)


def page_of(record: str | Column) -> Column:
    """The page id in a record id; null for a page without one."""
    return F.url_decode(F.nullif(F.substring_index(record, "#", 1), F.lit("")))


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Archives as a table of chunks: ``(record_id, chunk, record_type, refers_to, payload_digest, data)``.

    ``chunk`` numbers the segments of a record in order and is null for a record
    in one piece. Large files are read in splits, and no row is longer than the
    chunks the archive was written with. Ids are texts; the page's id is what
    ``page_of`` finds in that of a record.
    """
    raw = spark.read.option("lineSep", END + VERSION).text(path)
    head = F.substring_index("value", END, 1)
    field = lambda name: F.nullif(F.regexp_extract(F.col("head"), rf"(?:^|\n){name}: ([^\r\n]*)", 1), F.lit(""))
    page = lambda name: F.regexp_extract(F.col("head"), rf"(?:^|\n){name}: <urn:page:([^>]*)>", 1)
    body = F.substring(F.col("value").cast("binary"), F.octet_length("head") + len(END) + 1, field("Content-Length").cast("int"))
    return raw.withColumn("head", head).where(field("WARC-Type").isNotNull()).select(
        F.when(field("WARC-Type") == "continuation", page("WARC-Segment-Origin-ID")).otherwise(page("WARC-Record-ID")).alias("record_id"),
        field("WARC-Segment-Number").cast("int").alias("chunk"),
        field("WARC-Type").alias("record_type"),
        F.when(field("WARC-Refers-To").isNotNull(), page_of(page("WARC-Refers-To"))).alias("refers_to"),
        F.regexp_replace(field("WARC-Payload-Digest"), "^sha1:", "").alias("payload_digest"),
        body.alias("data"),
    )


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Length and SHA-1 of each record, carried from chunk to chunk; chunks arrive in order."""
    names = ["record_id", "stated", "bytes", "digest"]
    types = [pa.string(), pa.string(), pa.int64(), pa.string()]
    record, state, size = None, None, 0
    for part in slices(batches, 64):
        done = []
        for key, stated, data in zip(*(part.column(i).to_pylist() for i in (0, 1, 2))):
            if record != (key, stated):
                if record:
                    done.append((*record, size, state.hexdigest()))
                record, state, size = (key, stated), hashlib.sha1(), 0
            state.update(data)
            size += len(data)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)
    if record:
        yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip((*record, size, state.hexdigest()), types)], names)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per archived page: ``(page_id, payload_bytes, payload_digest, record_type, refers_to)``.

    Sizes and digests are computed from the payloads read, not taken from the
    headers. A record in one piece is digested where it is scanned; the chunks of
    larger ones are sorted and digested one after the other. A revisit has the
    size and digest of the record it refers to. Ids are texts; a page archived
    without an id has none here either.
    """
    chunks = read_chunks(spark, path)
    whole = chunks.where("chunk IS NULL AND record_type = 'response'").select(
        "record_id", F.col("payload_digest").alias("stated"), F.octet_length("data").cast("long").alias("bytes"), F.sha1("data").alias("digest")
    )
    split = chunks.where("chunk IS NOT NULL").select("record_id", F.col("payload_digest").alias("stated"), "data", "chunk")
    split = split.repartition("record_id", "stated").sortWithinPartitions("record_id", "stated", "chunk").drop("chunk")
    responses = whole.unionByName(split.mapInArrow(_digested, "record_id string, stated string, bytes long, digest string"))
    revisits = chunks.where("record_type = 'revisit'").select("record_id", "refers_to", F.col("payload_digest").alias("wanted"))
    targets = responses.select(F.col("digest").alias("wanted"), "bytes").where(F.col("bytes") > 0).distinct()
    final = responses.select(
        page_of("record_id").alias("page_id"), F.col("bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
        F.lit("response").alias("record_type"), F.lit(None).cast("string").alias("refers_to"),
    )
    return final.unionByName(
        revisits.join(targets, "wanted", "left").select(
            page_of("record_id").alias("page_id"), F.col("bytes").alias("payload_bytes"), F.col("wanted").alias("payload_digest"),
            F.lit("revisit").alias("record_type"), "refers_to",
        )
    )
