"""Write web pages as WARC archives, and read archives of any size in parallel.

Archives are read in splits. A record begins with the line ``WARC/1.1``, so a task cuts its split there; but a
page may hold that line too. Each piece is therefore only a candidate. If its header states a length, the
record's successor must begin exactly that much further on. Tasks emit such (offset, successor) pairs, and
pointer jumping follows them from the start of each file: a candidate is real if the chain reaches it. Magic
inside a payload is never reached, and its bytes go back to the payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorebook.settings import checkpoint

MAGIC = "WARC/1.1\r\n"
BREAK, BLANK = "\r\n", "\r\n\r\n"
#: Digests of repeated pages that are sent to all tasks at most; more are joined by a shuffle.
BROADCAST_DIGESTS = 100_000
#: Pieces of torn records that are sent to all tasks at most.
BROADCAST_PIECES = 50_000
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base 32, 32 digits."""
    digits = []
    for part in range(4):  # 40 bits make eight digits
        bits = F.conv(F.substring(F.sha1(payload), 10 * part + 1, 10), 16, 10).cast("long")
        for place in range(7, -1, -1):
            digits.append(F.substring(F.lit(BASE32), F.shiftright(bits, 5 * place).bitwiseAND(31).cast("int") + 1, F.lit(1)))
    return F.concat(*digits)


def write_archives(pages: DataFrame, path: str, revisit_from: int = 0) -> None:
    """Write ``pages (page_id, url, html)`` into a new folder, one archive for each task.

    A payload is the html in UTF-8 (null: empty). Of equal payloads of ``revisit_from`` bytes or more, that with the
    smallest ``page_id`` is written as a response and the others as revisits without content. Rows that share that
    id are all responses; null ids come last. Control characters in a url are left out, and a null url or id
    has no header line.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), base32_sha1(html.cast("binary")).alias("digest"))
    repeated = checkpoint(
        pages.where(F.octet_length("html") >= revisit_from)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("times"))
        .where("times > 1 AND original IS NOT NULL")
        .select("digest", "original")
    )
    if repeated.count() <= BROADCAST_DIGESTS:
        repeated = F.broadcast(repeated)
    joined = pages.join(repeated, "digest", "left")
    revisit = F.coalesce(~F.col("original").eqNullSafe(F.col("page_id")) & F.col("original").isNotNull(), F.lit(False))
    http = F.lit("HTTP/1.1 200 OK" + BREAK + "Content-Type: text/html; charset=utf-8" + BLANK)
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value.cast("string"))
    header = F.concat_ws(
        BREAK,
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">"))),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7f]", "")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        line("X-Page-ID", F.col("page_id")),
        line("X-Payload-Length", F.octet_length("html")),
        F.when(revisit, line("X-Refers-To-Page", F.col("original"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        line("Content-Length", F.octet_length(block)),
    )
    # the line separator of the text writer is the end of a record
    joined.select(F.concat(F.lit(MAGIC), header, F.lit(BLANK), block)).write.option("lineSep", BLANK).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record in the archives of a folder: ``file, offset, record_type, page_id, url,
    payload_bytes, payload_digest, refers_to``.

    Digest and length of a response are computed from its payload; those of a revisit are of the page it
    refers to. A chain that breaks off, as in a cut file, ends with the last whole record.
    """
    pieces = _pieces(spark, path)
    candidates = checkpoint(_with_offsets(pieces.drop("piece")))
    records = _reached(candidates)
    whole = records.where("record_bytes = piece_bytes")
    torn = _mended(pieces, candidates, records.where("record_bytes > piece_bytes"))
    return whole.unionByName(torn, allowMissingColumns=True).select(
        "file", "offset", "record_type", F.col("page_id").cast("long").alias("page_id"), "url",
        F.when(F.col("record_type") == "revisit", F.col("stated_bytes")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(F.col("record_type") == "revisit", F.col("stated_digest")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """What lies between occurrences of the magic line, in order of ``file, split, place``, with what a header
    at its start says. Sizes are in bytes and count the magic line before a piece."""
    lines = spark.read.option("lineSep", MAGIC).text(path)
    header = F.substring_index("piece", BLANK, 1)
    field = lambda name: F.nullif(F.regexp_extract(F.concat(F.lit(BREAK), header), rf"\r\n{name}: ([^\r]*)", 1), F.lit(""))
    before_payload = F.octet_length(F.substring_index("piece", BLANK, 2)) + len(BLANK)
    header_bytes = F.octet_length(header) + len(BLANK)
    length = field("Content-Length").try_cast("long")
    payload_bytes = length - (before_payload - header_bytes)
    payload = F.substring(F.col("piece").cast("binary"), before_payload + 1, payload_bytes.cast("int"))
    return lines.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("piece"),
    ).select(
        "file", "split", "place", "piece",
        (F.octet_length("piece") + len(MAGIC)).cast("long").alias("piece_bytes"),
        (len(MAGIC) + header_bytes + length + len(BLANK)).alias("record_bytes"),
        before_payload.cast("long").alias("before_payload"),
        field("WARC-Type").alias("record_type"),
        field("WARC-Target-URI").alias("url"),
        field("X-Page-ID").alias("page_id"),
        field("X-Refers-To-Page").alias("refers_to"),
        field("X-Payload-Length").cast("long").alias("stated_bytes"),
        F.regexp_replace(field("WARC-Payload-Digest"), "^sha1:", "").alias("stated_digest"),
        payload_bytes.alias("payload_bytes"),
        base32_sha1(payload).alias("payload_digest"),
    )


def _with_offsets(pieces: DataFrame) -> DataFrame:
    """Add ``offset``, where a piece's magic line begins: the sizes of all earlier pieces of the file."""
    splits = pieces.groupBy("file", "split").agg(F.sum("piece_bytes").alias("bytes"))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    # the empty piece before a file's first magic line has no magic line of its own
    start = F.coalesce(F.sum("bytes").over(earlier), F.lit(0)) - len(MAGIC)
    before = Window.partitionBy("file", "split").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    within = F.coalesce(F.sum("piece_bytes").over(before), F.lit(0))
    return (
        pieces.withColumn("within", within)
        .join(splits.select("file", "split", start.alias("start")), ["file", "split"])
        .withColumn("offset", F.col("start") + F.col("within"))
        .drop("start", "within")
    )


def _reached(candidates: DataFrame) -> DataFrame:
    """The candidates on the chain from offset 0 of their file. Each round doubles the length of jumps, and the records
    reached so far jump to as many new ones."""
    candidates = candidates.where("record_bytes > 0")
    jumps = checkpoint(candidates.select("file", "offset", (F.col("offset") + F.col("record_bytes")).alias("next")))
    reached, partitions = jumps.where("offset = 0").select("file", "offset"), int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while True:
        ahead = checkpoint(reached.join(jumps, ["file", "offset"]).select("file", F.col("next").alias("offset")))
        if ahead.isEmpty():
            return candidates.join(reached, ["file", "offset"])
        reached = reached.union(ahead).coalesce(partitions)
        second = jumps.select("file", F.col("offset").alias("next"), F.col("next").alias("after"))
        jumps = checkpoint(jumps.join(second, ["file", "next"]).select("file", "offset", F.col("after").alias("next")))


def _mended(pieces: DataFrame, candidates: DataFrame, torn: DataFrame) -> DataFrame:
    """Records whose payload holds the magic line, with length and digest of the payload put together again."""
    torn = torn.drop("split", "place", "piece_bytes", "payload_digest")
    parts = candidates.select("file", F.col("offset").alias("part"))
    inside = checkpoint(torn.join(parts, "file").where("part >= offset AND part < offset + record_bytes"))
    files, count = inside.select("file").distinct(), inside.count()
    if not count:
        return torn.sparkSession.createDataFrame([], torn.schema)
    if count <= BROADCAST_PIECES:  # else all pages would be shuffled for the few that are torn
        inside, files = F.broadcast(inside), F.broadcast(files)
    # The archives are read again, perhaps in other splits: only offsets are the same.
    again = _with_offsets(pieces.join(files, "file", "left_semi"))
    texts = inside.join(again.select("file", F.col("offset").alias("part"), "piece"), ["file", "part"])
    whole = texts.groupBy(*torn.columns).agg(F.array_sort(F.collect_list(F.struct("part", "piece"))).alias("parts"))
    text = F.array_join("parts.piece", MAGIC).cast("binary")
    payload = F.substring(text, F.col("before_payload").cast("int") + 1, F.col("payload_bytes").cast("int"))
    return whole.withColumn("payload_digest", base32_sha1(payload)).drop("parts")
