"""Writing pages as WARC archives and reading archives back by verified record boundaries.

Writing: one record per page.  Pages with equal payloads are stored once; the
others become revisit records that name the stored one.

Reading: an archive is split wherever the magic line of a record stands, which
may also be inside a payload.  Each such place is a candidate whose header says
where the next record must start.  Candidates that follow each other without a
gap form chains, and pointer jumping from the start of the file finds the
chains, and the place in each, that are really reached.  Everything else is
payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.session import work_folder

MAGIC = "WARC/1.1\r\n"
GAP = "\r\n\r\n"
RESPONSE, REVISIT = "response", "revisit"
LEAST_BYTES = 100


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", compression: str = "gzip"
) -> None:
    """Write one record per row as WARC files below ``folder``, which must not exist.

    Of rows with equal payloads of at least 100 bytes, that with the smallest id
    is a response and the others are revisits of it, without a payload of their
    own.  A null payload counts as empty.  Rows without an id are responses and
    have no page id in the archive; rows that repeat the smallest id are all
    responses.  A null URL is left out; line breaks in URLs are dropped, as they
    would end the header.  Only the three named columns are read.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    rows = pages.select(F.col(id_col).cast("string").alias("id"), F.col(id_col).alias("order"), F.col(url_col).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256)).withColumn("size", F.octet_length("payload"))
    firsts = rows.where((F.col("size") >= LEAST_BYTES) & F.col("id").isNotNull()).groupBy("digest")
    firsts = firsts.agg(F.min("order").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    rows = rows.join(firsts, "digest", "left")
    revisits = F.coalesce(F.col("order") != F.col("first"), F.lit(False)) & (F.col("size") >= LEAST_BYTES)

    def line(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    record = F.concat(
        F.lit(MAGIC),
        line("WARC-Type", F.when(revisits, REVISIT).otherwise(RESPONSE)),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), "id", F.lit(">"))),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        line("WARC-Refers-To", F.when(revisits, F.concat(F.lit("<urn:page:"), F.col("first").cast("string"), F.lit(">")))),
        line("Content-Length", F.when(revisits, 0).otherwise(F.col("size")).cast("string")),
        F.lit("\r\n"),
        F.when(revisits, "").otherwise(F.col("payload")),
    )
    rows.select(record.alias("value")).write.option("lineSep", GAP).option("compression", compression).text(folder)


def _header(text: Column) -> Column:
    return F.substring_index(text, GAP, 1)


def _field(header: Column, name: str) -> Column:
    value = F.regexp_extract(header, rf"(?im)^{name}:[ \t]*(.*?)[ \t]*\r?$", 1)
    return F.when(value != "", value)


def _store_pieces(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """``file, block, row, bytes, span, text`` of what follows each magic line up to the next one.

    ``bytes`` is its length with a magic line, and ``span`` that of the record its
    header describes, if it is one.  What stands before a file's first magic line
    is a piece too.  Stored rows keep their numbers, so later steps can sort the
    small columns alone and find the texts again.
    """
    header = _header(F.col("text"))
    length = _field(header, "Content-Length").cast("long")
    pieces = spark.read.option("lineSep", MAGIC).text(folder).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("text"),
    )
    pieces.select(
        "file",
        "block",
        "row",
        (F.octet_length("text") + len(MAGIC)).cast("long").alias("bytes"),
        (len(MAGIC) + F.octet_length(header) + len(GAP) + length + len(GAP)).alias("span"),
        "text",
    ).write.option("compression", "zstd").parquet(target)
    return spark.read.parquet(target)


def _places(pieces: DataFrame) -> DataFrame:
    """``file, at, next, row``: where each magic line stands, and where its header says the next record starts.

    Lengths are summed within runs of some thousand pieces, then over the runs of a file.
    The piece before a file's first magic line has a negative place.
    """
    run = ["file", "block", "run"]
    rows = pieces.select("file", "block", F.shiftright("row", 12).alias("run"), "row", "bytes", "span")
    earlier = Window.partitionBy("file").orderBy("block", "run").rowsBetween(Window.unboundedPreceding, -1)
    runs = rows.groupBy(*run).agg(F.sum("bytes").alias("total"))
    runs = runs.select(*run, F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("start"))
    inside = Window.partitionBy(*run).orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("before", F.coalesce(F.sum("bytes").over(inside), F.lit(0))).join(runs, run)
    at = F.col("start") + F.col("before") - len(MAGIC)
    return rows.select("file", at.alias("at"), (at + F.col("span")).alias("next"), "row")


def reached_chains(candidates: DataFrame, folder: str) -> DataFrame:
    """The chains of records that are reached from the start of each file.

    ``candidates`` holds ``file, at, next``: a possible record and where its
    header says the next one starts.  Returns ``file, first, last``: the first
    and last record of each stretch that was reached.  Every round follows
    twice as many links as the one before; rounds are written to ``folder``.
    """
    spark = candidates.sparkSession
    in_file = Window.partitionBy("file").orderBy("at")
    breaks = F.coalesce(F.lag("next").over(in_file) != F.col("at"), F.lit(True)).cast("long")
    linked = candidates.withColumn("breaks", breaks).withColumn("chain", F.sum("breaks").over(in_file))
    linked.select("file", "at", "next", "chain").write.parquet(f"{folder}/candidates")
    linked = spark.read.parquet(f"{folder}/candidates")
    chains = linked.groupBy("file", "chain").agg(F.max("at").alias("last"), F.max_by("next", "at").alias("next"))
    entries = linked.select("file", F.col("at").alias("next"), F.col("chain").alias("to"))
    jumps = chains.join(entries, ["file", "next"]).select("file", "chain", "to", F.col("next").alias("first"))
    reached = linked.where("at = 0").select("file", "chain", F.col("at").alias("first"))
    turn, grown = 0, not jumps.isEmpty()
    while grown:
        landed = reached.join(jumps, ["file", "chain"]).select("file", F.col("to").alias("chain"), jumps["first"])
        reached.withColumn("new", F.lit(False)).union(landed.withColumn("new", F.lit(True))).write.parquet(f"{folder}/reached-{turn}")
        onward = jumps.select("file", F.col("chain").alias("to"), F.col("to").alias("beyond"), F.col("first").alias("entry"))
        jumps.join(onward, ["file", "to"]).select("file", "chain", F.col("beyond").alias("to"), F.col("entry").alias("first")).write.parquet(
            f"{folder}/jumps-{turn}"
        )
        stored = spark.read.parquet(f"{folder}/reached-{turn}")
        grown = not stored.where("new").isEmpty()
        reached, jumps = stored.drop("new"), spark.read.parquet(f"{folder}/jumps-{turn}")
        turn += 1
    return reached.join(chains, ["file", "chain"]).select("file", "first", "last")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read every record of the WARC files in ``folder``.

    Returns ``record_type, record_id, url, payload_digest, refers_to,
    payload`` with a row per record; header fields that a record lacks are
    null, and revisits have an empty payload.  Magic lines inside payloads start
    no record, and what follows a broken record is left out, as nothing vouches
    for it.  Payloads must be UTF-8 text.  A compressed file is read by one
    task, record by record.  The places of one file's records, a few numbers
    each, are sorted by one task; texts are never sorted by file.
    """
    work = work_folder(spark, "warc-reading")
    pieces = _store_pieces(spark, folder, f"{work}/pieces")
    _places(pieces).write.parquet(f"{work}/places")
    places = spark.read.parquet(f"{work}/places")
    chains = reached_chains(places.where("at >= 0").select("file", "at", "next"), f"{work}/boundaries")
    chains = chains.groupBy("file").agg(F.collect_list(F.struct("first", "last")).alias("chains"))

    starts = F.when(F.exists("chains", lambda c: F.col("at").between(c["first"], c["last"])), F.col("row"))
    so_far = Window.partitionBy("file").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    owned = places.join(chains, "file", "left").withColumn("start", starts)
    owned = owned.select("row", "at", F.last("start", ignorenulls=True).over(so_far).alias("record"))
    # Nearly every piece is a whole record.  The others, and what belongs inside payloads, are stored, so that
    # Spark knows their size and need not shuffle the texts to find them while they are few.
    owned.where("NOT row <=> record").write.parquet(f"{work}/others")
    others, texts = spark.read.parquet(f"{work}/others"), pieces.select("row", "text")
    inner = texts.join(others.where("record IS NOT NULL"), "row").groupBy(F.col("record").alias("row"))
    inner.agg(F.array_sort(F.collect_list(F.struct("at", "text"))).alias("inner")).write.parquet(f"{work}/inner")
    whole = texts.join(others, "row", "left_anti").join(spark.read.parquet(f"{work}/inner"), "row", "left")
    more = F.transform("inner", lambda p: F.concat(F.lit(MAGIC), p["text"]))
    whole = whole.select(F.when(F.col("inner").isNull(), F.col("text")).otherwise(F.concat("text", F.array_join(more, ""))).alias("text"))
    header = _header(F.col("text"))
    payload = F.substring(
        F.col("text").cast("binary"), F.octet_length(header) + len(GAP) + 1, _field(header, "Content-Length").cast("int")
    )
    return whole.select(
        _field(header, "WARC-Type").alias("record_type"),
        _field(header, "WARC-Record-ID").alias("record_id"),
        _field(header, "WARC-Target-URI").alias("url"),
        F.regexp_replace(_field(header, "WARC-Payload-Digest"), "^sha256:", "").alias("payload_digest"),
        _field(header, "WARC-Refers-To").alias("refers_to"),
        payload.cast("string").alias("payload"),
    )


def page_id(record_id: Column) -> Column:
    """The page id in a record id written by ``write_archives``, as text."""
    return F.regexp_extract(record_id, "^<urn:page:(.*)>$", 1)
