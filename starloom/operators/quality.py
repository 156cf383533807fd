"""Declarative data-quality checks with one report format.

Every check yields rows of ``(table_name, check_name, observed, expected,
passed)``.  Checks on one table are fused into a single aggregate pass; a
suite unions the per-table reports.  Building a report never raises;
``raise_on_failure`` does, after the report has been produced, so a failed
load still leaves its evidence behind.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from starloom.functions.columns import is_missing_number, is_missing_text, octet_length_over
from starloom.session import path_exists, work_folder

REPORT_SCHEMA = "table_name string, check_name string, observed bigint, expected bigint, passed boolean"


class QualityCheckFailed(RuntimeError):
    """Raised after a report is built when at least one check did not pass."""

    def __init__(self, failures: list, report: DataFrame | None = None):
        self.failures = failures
        self.report = report
        names = ", ".join(f"{r['table_name']}.{r['check_name']}" for r in failures)
        super().__init__(f"{len(failures)} data-quality check(s) failed: {names}")


@dataclass(frozen=True)
class Metric:
    """One check: an aggregate ``observed`` value compared with ``expected``.

    ``compare`` is ``">="`` (at least) or ``"="`` (exactly).
    """

    check_name: str
    observed: Column
    expected: int | Column
    compare: str = "="


def _passed(observed: Column, expected: Column, compare: str) -> Column:
    """Whether ``observed`` meets ``expected`` under ``compare``; a null comparison fails."""
    if compare == ">=":
        return F.coalesce(observed >= expected, F.lit(False))
    if compare == "=":
        return F.coalesce(observed == expected, F.lit(False))
    raise ValueError(f"unknown comparison {compare!r}")


def table_report(df: DataFrame, table_name: str, metrics: Sequence[Metric]) -> DataFrame:
    """Evaluate all metrics of one table in one aggregate and unpivot them into report rows."""
    aggs = []
    for i, m in enumerate(metrics):
        aggs.append(m.observed.cast("bigint").alias(f"o{i}"))
        exp = m.expected if isinstance(m.expected, Column) else F.lit(m.expected)
        aggs.append(exp.cast("bigint").alias(f"e{i}"))
    row = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(m.check_name).alias("check_name"),
            F.col(f"o{i}").alias("observed"),
            F.col(f"e{i}").alias("expected"),
            _passed(F.col(f"o{i}"), F.col(f"e{i}"), m.compare).alias("passed"),
        )
        for i, m in enumerate(metrics)
    ]
    return row.select(F.inline(F.array(*structs)))


def literal_report(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Report rows decided on the driver, such as existence checks."""
    return spark.createDataFrame(list(rows), REPORT_SCHEMA)


def row_count(at_least: int = 1, name: str = "min_rows") -> Metric:
    """Row count is at least ``at_least``."""
    return Metric(name, F.count(F.lit(1)), at_least, ">=")


def unique_key(keys: Sequence[str], name: str = "unique_key") -> Metric:
    """Distinct key values equal the row count; a null key counts as one value."""
    return Metric(name, F.count_distinct(F.struct(*[F.col(k) for k in keys])), F.count(F.lit(1)), "=")


def not_null(c: str) -> Metric:
    """No null values in ``c``."""
    return Metric(f"{c}.not_null", F.count_if(F.col(c).isNull()), 0, "=")


def max_length(c: str, limit: int) -> Metric:
    """No value of ``c`` longer than ``limit`` bytes in UTF-8."""
    return Metric(f"{c}.max_length", F.count_if(octet_length_over(c, limit)), 0, "=")


def no_missing_number(c: str, name: str | None = None) -> Metric:
    """No null or NaN value in a floating-point column."""
    return Metric(name or f"missing.{c}", F.count_if(is_missing_number(c)), 0, "=")


def exact_distinct(c: str, n: int, name: str = "day_count") -> Metric:
    """Exactly ``n`` distinct non-null values of ``c``."""
    return Metric(name, F.count_distinct(F.col(c)), n, "=")


def no_missing_cells(df: DataFrame) -> list[Metric]:
    """One 'missing.<column>' metric per column: null everywhere, plus NaN for
    floating-point columns and empty or 'NaN' text for strings."""
    metrics = []
    for field in df.schema.fields:
        name = field.dataType.simpleString()
        if name == "string":
            missing = is_missing_text(F.col(f"`{field.name}`"))
        elif name in ("double", "float"):
            missing = is_missing_number(F.col(f"`{field.name}`"))
        else:
            missing = F.col(f"`{field.name}`").isNull()
        metrics.append(Metric(f"missing.{field.name}", F.count_if(missing), 0, "="))
    return metrics


def profile_basic(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum per numeric column, one row each.

    All columns are profiled in one aggregate pass on typed values (doubles),
    so minimum and maximum compare as numbers, not text.
    """
    aggs = []
    for c in cols:
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"{c}__count"), F.avg(v).alias(f"{c}__mean"), F.stddev_samp(v).alias(f"{c}__stddev"),
            F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max"),
        ]
    row = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            *[F.col(f"{c}__{m}").alias(m) for m in ("count", "mean", "stddev", "min", "max")],
        )
        for c in cols
    ]
    return row.select(F.inline(F.array(*structs)))


QUARTILES = (0.25, 0.5, 0.75)


def _value_histogram(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column and distinct non-null value: its count, the count at or below it, and n.

    All columns are stacked from one scan and counted with a partial aggregate.
    The histogram is then stored in ranges of values.  A running count starts
    anew in every range and adds the total of the earlier ranges, so no task
    sees all distinct values of a column, however many there are.
    """
    spark = df.sparkSession
    stacked = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols
    ]))).where(F.col("v").isNotNull())
    hist = stacked.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n_v"))
    path = f"{work_folder(spark, 'histogram')}/ranges"
    hist.repartitionByRange("column_name", "v").withColumn("range", F.spark_partition_id()).write.parquet(path)
    hist = spark.read.schema("column_name string, v double, n_v long, range int").parquet(path)

    ranges = hist.groupBy("column_name", "range").agg(F.sum("n_v").alias("n_range"))
    column = Window.partitionBy("column_name")
    earlier = column.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(
        "column_name", "range", F.coalesce(F.sum("n_range").over(earlier), F.lit(0)).alias("before"), F.sum("n_range").over(column).alias("n")
    )
    running = Window.partitionBy("column_name", "range").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    inside = hist.withColumn("inside", F.sum("n_v").over(running))
    return inside.join(ranges, ["column_name", "range"]).select("column_name", "v", (F.col("before") + F.col("inside")).alias("at_or_below"), "n")


def profile_quartiles(df: DataFrame, cols: Sequence[str], exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """Quartiles per numeric column, one row each (``q25``, ``q50``, ``q75``).

    ``exact`` interpolates between the values at ranks floor(h) and ceil(h),
    h = (n-1)p, read off the value histogram.  Otherwise a one-pass sketch
    gives ranks within about ``1/accuracy`` of the count.
    """
    if not exact:
        row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), list(QUARTILES), accuracy).alias(c) for c in cols])
        structs = [
            F.struct(
                F.lit(c).alias("column_name"),
                *[F.get(F.col(c), i).cast("double").alias(name) for i, name in enumerate(("q25", "q50", "q75"))],
            )
            for c in cols
        ]
        return row.select(F.inline(F.array(*structs)))
    cum = _value_histogram(df, cols)
    aggs, outs = [], []
    for p, name in zip(QUARTILES, ("q25", "q50", "q75")):
        h = (F.col("n") - 1) * F.lit(p)
        lo, hi = F.floor(h), F.ceil(h)
        # The value at 0-based rank r is the smallest value with more than r values at or below it.
        aggs += [
            F.min(F.when(F.col("at_or_below") > lo, F.col("v"))).alias(f"{name}_lo"),
            F.min(F.when(F.col("at_or_below") > hi, F.col("v"))).alias(f"{name}_hi"),
            F.max(h - lo).alias(f"{name}_frac"),
        ]
        outs.append(
            (F.col(f"{name}_lo") + F.col(f"{name}_frac") * (F.col(f"{name}_hi") - F.col(f"{name}_lo"))).alias(name)
        )
    picked = cum.groupBy("column_name").agg(*aggs).select("column_name", *outs)
    # Columns with no values still get a row, with null quartiles.
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(picked, "column_name", "left")


def rank_quartiles(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Quartile values whose rank is closest to p * n, from one scan of ``df``.

    For every p the observed value whose count of values at or below it is
    nearest p * n wins (the smaller on a tie).  Unlike a sketch, this stays
    within a rank tolerance when many values tie, as whole years do.
    """
    cum = _value_histogram(df, cols)
    picks = [
        F.min_by("v", F.struct(F.abs(F.col("at_or_below") - F.lit(p) * F.col("n")), F.col("v"))).alias(name)
        for p, name in zip(QUARTILES, ("q25", "q50", "q75"))
    ]
    picked = cum.groupBy("column_name").agg(*picks)
    # Columns with no values still get a row, with null quartiles.
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(picked, "column_name", "left")


def check_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """Return the table at ``path`` if it is readable, else None (a catalog name also works)."""
    if "/" not in path and ":" not in path:
        return spark.table(path) if spark.catalog.tableExists(path) else None
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.format(fmt).load(path)
    except AnalysisException:
        return None


def existence_and_rows(
    spark: SparkSession,
    table_name: str,
    path: str,
    min_rows: int = 1,
    keys: Sequence[str] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """'exists', 'min_rows' and optionally 'unique_key' rows for a stored table."""
    df = check_exists(spark, path, fmt)
    if df is None:
        rows = [(table_name, "exists", 0, 1, False), (table_name, "min_rows", 0, min_rows, min_rows <= 0)]
        if keys:
            rows.append((table_name, "unique_key", 0, 0, True))
        return literal_report(spark, rows)
    metrics = [Metric("exists", F.lit(1), 1, ">="), row_count(min_rows)]
    if keys:
        metrics.append(unique_key(keys))
    return table_report(df, table_name, metrics)


def check_key_type(df: DataFrame, table_name: str, key: str, dtype: str) -> tuple:
    """Report row stating whether ``key`` has the expected Spark type (schema only, no scan)."""
    actual = df.schema[key].dataType.simpleString()
    ok = actual == dtype
    return (table_name, f"{key}.type", 1 if ok else 0, 1, ok)


def check_foreign_key(child: DataFrame, parent: DataFrame, on: Mapping[str, str], table_name: str, name: str) -> DataFrame:
    """Count child rows whose non-null reference has no equal key in the parent.

    ``on`` maps child columns to parent columns.  Parent keys are reduced to
    distinct values before the anti join, so a parent with repeated keys does
    not multiply work, and the join is planned by size (broadcast or shuffle).
    """
    child_cols = list(on.keys())
    refs = child.select(*child_cols)
    for c in child_cols:
        refs = refs.where(F.col(c).isNotNull())
    keys = parent.select(*[F.col(p).alias(c) for c, p in on.items()]).distinct()
    orphans = refs.join(keys, child_cols, "left_anti")
    return table_report(orphans, table_name, [Metric(name, F.count(F.lit(1)), 0, "=")])


@dataclass(frozen=True)
class TableChecks:
    """Checks declared for one stored table.

    ``path`` is the table's folder (or catalog name); ``min_rows`` the
    least row count; ``key`` columns that must be unique; ``key_type`` the
    expected Spark type of a one-column key; ``not_null`` and
    ``max_bytes`` column limits.
    """

    path: str
    min_rows: int = 1
    key: Sequence[str] = ()
    key_type: str | None = None
    not_null: Sequence[str] = ()
    max_bytes: Mapping[str, int] | None = None


def check_suite(spark: SparkSession, tables: Mapping[str, TableChecks]) -> DataFrame:
    """One report over many tables: each table's checks run in one aggregate pass.

    A table that cannot be read reports ``exists`` = 0 and fails its other
    checks without reading anything.  The key type is read from the schema.
    """
    reports = []
    for name, spec in tables.items():
        df = check_exists(spark, spec.path)
        if df is None:
            rows = [(name, "exists", 0, 1, False), (name, "min_rows", 0, spec.min_rows, spec.min_rows <= 0)]
            reports.append(literal_report(spark, rows))
            continue
        metrics = [Metric("exists", F.lit(1), 1, ">="), row_count(spec.min_rows)]
        if spec.key:
            metrics.append(unique_key(spec.key))
        metrics += [not_null(c) for c in spec.not_null]
        metrics += [max_length(c, n) for c, n in (spec.max_bytes or {}).items()]
        reports.append(table_report(df, name, metrics))
        if spec.key_type and len(spec.key) == 1:
            reports.append(literal_report(spark, [check_key_type(df, name, spec.key[0], spec.key_type)]))
    return union_reports(reports)


def union_reports(reports: Sequence[DataFrame]) -> DataFrame:
    """Stack check reports into one."""
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def raise_on_failure(report: DataFrame) -> None:
    """Raise ``QualityCheckFailed`` if any report row did not pass (reports are small)."""
    failures = report.where(~F.col("passed")).collect()
    if failures:
        raise QualityCheckFailed(failures, report)
