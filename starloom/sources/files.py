"""File scans: JSON trees, CSV folders and lines, Parquet.

All scans take an explicit schema where one is known.  Text that needs
lenient typing is read as strings under its exact names and cast once
afterwards, because a JSON reader silently nulls a quoted number or a field
in the wrong case.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.schemas import WEATHER_DAILY


@contextmanager
def many_files_per_task(spark: SparkSession, open_cost: str = "64k") -> Iterator[None]:
    """While this lasts, tasks that read files take some hundred small ones each.

    Spark counts every file as 4 MB at least, so a tree with a file for each
    record would be read by a task for every few records.
    """
    name = "spark.sql.files.openCostInBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, open_cost)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def scan_json_tree(spark: SparkSession, root: str, schema: T.StructType | None = None, file_column: str | None = None) -> DataFrame:
    """Read every ``*.json`` file below ``root`` as JSON lines.

    With ``file_column`` the source file path is kept, which ordered
    last-write-wins merges need.
    """
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.json")
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.json(root)
    if file_column:
        df = df.withColumn(file_column, F.col("_metadata.file_path"))
    return df


def scan_json_glob(spark: SparkSession, pattern: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a fixed-depth glob of JSON files; without a schema, it is inferred (one extra pass)."""
    return (spark.read if schema is None else spark.read.schema(schema)).json(pattern)


def stage_json_by_name(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Bulk-load JSON into typed columns matched by field name.

    Fields are read as text under their exact names, then cast leniently, so
    ``"7"`` and ``7`` both load as 7 and bad values become null.  Output
    columns are the schema's names in lower case.
    """
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = spark.read.schema(as_text).option("recursiveFileLookup", True).json(path)
    return raw.select(*[_lenient(F.col(f.name), f.dataType).alias(f.name.lower()) for f in schema.fields])


def stage_json_by_paths(spark: SparkSession, path: str, paths: Sequence[str], schema: T.StructType) -> DataFrame:
    """Bulk-load JSON where path ``i`` fills column ``i`` of ``schema``.

    Each line is parsed once into a variant; every column is then extracted
    by its JSON path (``$.a.b``) with a lenient typed get.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(path)
    v = F.try_parse_json(F.col("value"))
    cols = []
    for p, field in zip(paths, schema.fields):
        cols.append(_lenient(F.try_variant_get(v, p, "string"), field.dataType).alias(field.name))
    return lines.where(F.trim(F.col("value")) != "").select(*cols)


def _lenient(c: Column, dtype: T.DataType) -> Column:
    """Cast text to ``dtype``, returning null on bad values; integer columns also accept whole decimals."""
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        whole = c.try_cast(dtype)
        return F.coalesce(whole, F.when(c.try_cast("double") == F.floor(c.try_cast("double")), c.try_cast("double").try_cast(dtype)))
    return c.try_cast(dtype)


def scan_csv_dir(spark: SparkSession, root: str, schema: T.StructType, header: bool = True) -> DataFrame:
    """Read every CSV file below ``root``, skipping each file's header line."""
    return (
        spark.read.schema(schema)
        .options(header=header, escape='"', recursiveFileLookup=True, mode="PERMISSIVE",
                 ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(root)
    )


# A CSV field: quoted (inner quotes doubled) or unquoted without commas or quotes.
# Possessive repeats never back up, so fields of any length take constant stack space.
CSV_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
# One field together with the comma before it (the line gets a leading comma).
CSV_FIELD_AFTER_COMMA = r',("[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'


def csv_line_pattern(n_fields: int) -> str:
    """Regex matching a well-formed CSV line of exactly ``n_fields`` fields."""
    return rf"^{CSV_FIELD}(?:,{CSV_FIELD}){{{n_fields - 1}}}\z"


def _unquote(raw: Column) -> Column:
    """Strip a field's surrounding quotes and undouble inner quotes; an empty field is null."""
    quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
    inner = F.regexp_replace(raw.substr(F.lit(2), F.length(raw) - 2), '""', '"')
    return F.when(raw == "", F.lit(None)).when(quoted, inner).otherwise(raw)


def parse_csv_lines(lines: DataFrame, schema: T.StructType, line_col: str = "line", keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Split CSV text lines into typed rows and a quarantine of malformed lines.

    A line is well formed when it holds exactly ``len(schema)`` fields and no
    quote is left open.  Commas inside quotes do not split; a quoted field
    loses its quotes and doubled quotes become one; an empty field is null;
    numbers that do not parse in their type are null.  Each line is matched
    once against the line pattern and split once into an array of fields (a
    linear regex scan); all parsing runs as built-in expressions in the JVM.

    Returns ``(rows, malformed)``; both keep the ``keep`` columns (such as the
    file name and line number) for lineage.
    """
    line = F.col(line_col)
    ok = line.rlike(csv_line_pattern(len(schema.fields)))
    split = lines.where(ok).select(
        *[F.col(k) for k in keep],
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD_AFTER_COMMA), 1).alias("_fields"),
    )
    cols = []
    for i, field in enumerate(schema.fields):
        text = _unquote(F.get(F.col("_fields"), i))
        cols.append((text if isinstance(field.dataType, T.StringType) else text.try_cast(field.dataType)).alias(field.name))
    rows = split.select(*[F.col(k) for k in keep], *cols)
    malformed = lines.where(~ok | line.isNull()).select(*[F.col(k) for k in keep], line.alias(line_col))
    return rows, malformed


def weather_days(responses: DataFrame, daily: str = "daily") -> DataFrame:
    """One row per response and array position of a daily weather series.

    The parallel arrays under ``daily`` are zipped and unnested in one
    generator; ``time`` becomes the date ``cal_dt``.  Repeated responses keep
    their repeated days.
    """
    d = F.col(daily)
    zipped = F.arrays_zip(
        d["time"].alias("time"),
        d["temperature_2m_max"].alias("temperature_2m_max"),
        d["precipitation_sum"].alias("precipitation_sum"),
        d["precipitation_hours"].alias("precipitation_hours"),
    )
    return responses.select(F.inline(zipped)).select(
        F.col("time").try_cast("date").alias("cal_dt"),
        "temperature_2m_max",
        "precipitation_sum",
        "precipitation_hours",
    )


def scan_json_series(spark: SparkSession, path: str) -> DataFrame:
    """Read saved weather API responses (one JSON document per file) as day rows."""
    schema = T.StructType([T.StructField("daily", WEATHER_DAILY)])
    return weather_days(spark.read.schema(schema).option("multiLine", True).json(path))


def first_record_per_file(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Parse only the first JSON record of every file below ``root``.

    Each file is read whole (files are small song records), cut at its first
    newline and parsed; the file path is kept as ``file_name``.
    """
    files = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.json").text(root, wholetext=True)
    first = F.substring_index(F.col("value"), "\n", 1)
    return files.select(
        F.col("_metadata.file_path").alias("file_name"), F.from_json(first, schema).alias("r")
    ).select("file_name", "r.*")


def scan_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read Parquet (a folder or a glob), recovering partition columns."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def sql_over_views(spark: SparkSession, tables: Mapping[str, DataFrame], sql: str) -> DataFrame:
    """Register frames as temporary views and run SQL over them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
