"""Tables split into parts by a hash of their key, so that a merge rewrites only the parts it touches.

Each load adds a folder ``v=<n>`` with new content for some parts (``rows``) and
a list that names the newest load of every part (``parts``), written last.
Readers follow the newest complete list, so a load that fails changes nothing,
and no load deletes or overwrites files.  One writer per table is assumed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.loads import upsert_last_wins
from starloom.session import list_children, path_exists


class PartedTable:
    """A table with one row per key below ``root``.

    ``parts`` counts for a new table only; a stored one keeps its number.  A
    part is written by one task, so choose it large enough for the table's
    expected size: 64 parts suit up to some ten gigabytes.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], parts: int = 64):
        self.spark, self.root, self.keys, self.parts = spark, root.rstrip("/"), list(keys), parts

    def _loads(self) -> list[int]:
        """Numbers of all loads, complete or not, newest first."""
        return sorted((int(n[2:]) for n in list_children(self.spark, self.root) if n.startswith("v=") and n[2:].isdigit()), reverse=True)

    def current(self) -> dict[int, int]:
        """Each stored part and the load that wrote its current content; also takes over the stored number of parts."""
        for load in self._loads():
            if path_exists(self.spark, f"{self.root}/v={load}/parts/_SUCCESS"):
                rows = self.spark.read.parquet(f"{self.root}/v={load}/parts").collect()
                self.parts = rows[0]["parts"] if rows else self.parts
                return {r["part"]: r["load"] for r in rows}
        return {}

    def _read(self, current: dict[int, int]) -> DataFrame | None:
        paths = [f"{self.root}/v={load}/rows/part={part}" for part, load in sorted(current.items())]
        return self.spark.read.parquet(*paths) if paths else None

    def read(self) -> DataFrame | None:
        """All rows, or None before the first load that brought any."""
        return self._read(self.current())

    def merge(self, batch: DataFrame, order: Sequence[str], how: Callable[..., DataFrame] = upsert_last_wins) -> list[int]:
        """Merge a batch into the table by ``how(stored, batch, keys, order)``; returns the parts that were rewritten.

        Stored rows of other parts are not read.  The columns are those of the
        first load.  The batch is read twice, at first only its keys.
        """
        current = self.current()
        part = F.pmod(F.xxhash64(*[F.col(k).cast("string") for k in self.keys]), F.lit(self.parts)).cast("int")
        touched = sorted(r["part"] for r in batch.select(part.alias("part")).distinct().collect())
        if not touched:
            return []
        stored = self._read({p: current[p] for p in touched if p in current})
        if stored is None and current:
            stored = self.spark.createDataFrame([], self._read(current).schema)
        rows = how(stored, batch, self.keys, order)
        rows = rows.select(*stored.columns) if stored is not None else rows
        load = max(self._loads(), default=0) + 1
        rows.withColumn("part", part).repartition("part").write.partitionBy("part").parquet(f"{self.root}/v={load}/rows")
        listed = [(p, v, self.parts) for p, v in (current | dict.fromkeys(touched, load)).items()]
        self.spark.createDataFrame(listed, "part int, load int, parts int").coalesce(1).write.parquet(f"{self.root}/v={load}/parts")
        return touched
