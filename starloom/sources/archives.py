"""A Spark data source for zipped CSV archives: one partition per file in an archive, streamed in chunks.

Archives may be of any size, as nothing is read whole.  Files are opened with
pyarrow's file systems, so paths may be local, on HDFS or in an object store that
pyarrow supports.
"""

from __future__ import annotations

import csv
import io
import re
import zipfile
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

SPARE_FIELDS = 16  # fields that a line may have beyond the header's


def open_path(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path and the path within it."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))


@dataclass
class Member(InputPartition):
    """One file inside an archive."""

    archive: str
    name: str


class ZippedCsvReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType, chunk_rows: int):
        self.path, self.columns, self.chunk_rows = path, schema.names, chunk_rows

    def partitions(self) -> list[Member]:
        system, root = open_path(self.path)
        found = []
        for info in sorted(system.get_file_info(fs.FileSelector(root, recursive=True)), key=lambda info: info.path):
            if info.is_file and info.path.endswith(".zip"):
                with system.open_input_file(info.path) as file, zipfile.ZipFile(file) as archive:
                    found += [Member(info.path, m.filename) for m in archive.infolist() if not m.is_dir()]
        return found or [Member("", "")]

    def read(self, member: Member) -> Iterator[pa.RecordBatch]:
        if not member.archive:
            return
        system, _ = open_path(self.path)
        with system.open_input_file(member.archive) as file, zipfile.ZipFile(file) as archive, archive.open(member.name) as raw:
            text = io.TextIOWrapper(raw, encoding="utf-8", newline="")
            header = next(csv.reader(text), None)
            if header is None:
                return
            names = [name.strip().lower().replace(" ", "_") for name in header] + [f"_spare_{i}" for i in range(SPARE_FIELDS)]
            try:
                chunks = pd.read_csv(text, header=None, names=names, dtype=str, keep_default_na=False, chunksize=self.chunk_rows, index_col=False)
            except pd.errors.EmptyDataError:
                return
            source = member.archive.rsplit("/", 1)[-1]
            for chunk in chunks:
                columns = [chunk[c] if c in names else [source if c == "source_file" else None] * len(chunk) for c in self.columns]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.string(), from_pandas=True) for c in columns], self.columns)


class ZippedCsv(DataSource):
    """Format ``zipped_csv``: every column of the given schema is text, matched by header name in snake case."""

    @classmethod
    def name(cls) -> str:
        return "zipped_csv"

    def reader(self, schema: StructType) -> ZippedCsvReader:
        return ZippedCsvReader(self.options["path"], schema, int(self.options.get("chunk_rows", "50000")))


def scan_zipped_csv(spark: SparkSession, path: str, columns: Sequence[str], chunk_rows: int = 50_000) -> DataFrame:
    """Read zipped CSV archives below ``path`` as text rows plus their archive's name, ``source_file``.

    Header names are normalised to snake case and matched to ``columns``; a
    column that a file lacks is null, as are fields that a line lacks.  Every
    value stays text for a single later cast.
    """
    spark.dataSource.register(ZippedCsv)
    schema = ", ".join(f"`{c}` string" for c in [*columns, "source_file"])
    return spark.read.format("zipped_csv").schema(schema).option("chunk_rows", chunk_rows).load(path)
