"""Bounded samples of labelled documents for fitting classifiers on the driver."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.words import texts_of


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, rows: int, seed: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> tuple[list[np.ndarray], list]:
    """Texts and labels of at most ``rows`` documents for each value of ``label``.

    ``labels`` holds ids and labels; null labels are left out.  Which rows are
    taken depends on ``seed`` and their ids, so reruns agree.  The order is
    random and mixes the labels.
    """
    known = labels.where(F.col(label).isNotNull()).select(F.col(id_col).alias("id"), F.col(label).alias("label"))
    known = known.withColumn("rank", F.xxhash64(F.lit(seed), "id"))
    chosen = [
        known.where(F.col("label") == F.lit(value["label"])).orderBy("rank", "id").limit(rows)
        for value in known.select("label").distinct().collect()
    ]
    if not chosen:
        return [], []
    picked = chosen[0]
    for more in chosen[1:]:
        picked = picked.union(more)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    table = texts.join(picked, "id").select("text", "label", "rank").toArrow().sort_by("rank").combine_chunks()
    text = table["text"].combine_chunks()
    text = text if isinstance(text, pa.Array) else pa.concat_arrays(text.chunks)
    return [t.copy() for t in texts_of(text)], table["label"].to_pylist()
