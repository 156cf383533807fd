"""How document filters interact: what each order of applying them removes, and each filter's fair share.

A coalition is a set of filters, and its value is the number of documents that
at least one of them removes.  All values follow from one count of documents by
the set of filters they fail.  What a filter removes at any step of any order is
then the difference of two coalitions.

A filter's fair share, its Shapley value, is the weight it gets when a sum of
one weight per filter is fitted to all coalitions by least squares: coalitions
count by the Shapley kernel, and the weights must add up to what all filters
remove together.  The normal equations are the same for every table, so they are
solved once, in rationals, for any coalition values.
"""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.session import work_folder

WORD_BREAKS = r"[\x20\x09-\x0D]+"


def text_filters() -> dict[str, Column]:
    """When a text fails each of four filters: A short, B repetitive, C shouting, D with markup signs.

    A text has words between blanks.  It fails A below 50 words, B if under 65 %
    of its words are distinct, C if over 5 % of its characters are A to Z, and D
    if it holds any of ``# $ % & * |``.  All are false for a text without words
    but A.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.filter(F.split(text, WORD_BREAKS), lambda word: word != "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * capitals > 5 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def fair_shares(players: int) -> list[list[int]]:
    """For each player, the coefficient of every coalition in its Shapley value, times ``players`` factorial.

    A coalition is a number with one bit per player.  The coefficients solve the
    kernel-weighted least squares under the constraint that the shares add up to
    the value of the coalition of all.
    """
    full = (1 << players) - 1
    members = [[s >> i & 1 for i in range(players)] for s in range(full + 1)]

    def weight(s: int) -> Fraction:
        size = s.bit_count()
        return Fraction(players - 1, comb(players, size) * size * (players - size)) if 0 < size < players else Fraction(0)

    # One row per player and one for the constraint, whose multiplier is the last unknown;
    # the columns after the unknowns hold the right side for a value of 1 of each coalition.
    rows = [
        [sum((weight(s) * m[i] * m[j] for s, m in enumerate(members)), Fraction(0)) for j in range(players)]
        + [Fraction(1)]
        + [weight(s) * m[i] for s, m in enumerate(members)]
        for i in range(players)
    ]
    rows.append([Fraction(1)] * players + [Fraction(0)] + [Fraction(s == full) for s in range(full + 1)])
    for i in range(players + 1):
        pivot = next(r for r in range(i, players + 1) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(players + 1):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i], strict=True)]
    return [[int(x * factorial(players)) for x in row[players + 1 :]] for row in rows[:players]]


def _failure_counts(docs: DataFrame, labels: DataFrame, filters: Mapping[str, Column], part: str, id_col: str, text_col: str) -> DataFrame:
    """``part, failed, n, good, toxic``: documents by the set of filters they fail, the last filter being repetition."""
    spark = docs.sparkSession
    mask = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())), F.lit(0))
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        mask.alias("failed"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    path = f"{work_folder(spark, 'filter-audit')}/failures"
    marked = rows.join(marks, "id", "left").select(
        "id", "part", "failed", "digest", F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic")
    )
    marked.write.parquet(path)
    marked = spark.read.parquet(path)

    # Every document counts as a repeat, and then the first of each text moves to the ones that are none.
    repeats = 1 << len(filters)
    first = F.struct(F.col("id").isNull().alias("unnamed"), "id", "part", "failed", "good", "toxic")
    firsts = marked.groupBy("digest").agg(F.min(first).alias("first")).select("first.*").drop("unnamed")
    kinds = ["part", "failed", "good", "toxic"]
    every = marked.groupBy(*kinds).agg(F.count("*").alias("n"))
    firsts = firsts.groupBy(*kinds).agg(F.count("*").alias("n"))
    moved = firsts.union(firsts.withColumn("failed", F.col("failed") + repeats).withColumn("n", -F.col("n")))
    counts = every.withColumn("failed", F.col("failed") + repeats).union(moved)
    return counts.groupBy("part", "failed").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")
    )


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, Column],
    repeats: str = "E",
    part: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """What every filter removes at every step of every order, within each part of the documents.

    ``filters`` maps names to conditions that are true where a document fails;
    null counts as false.  One more filter, named ``repeats``, removes texts
    that equal the text of a document with a smaller id, whatever its part and
    whether or not it was removed.  With n filters there are n factorial orders,
    so keep n small.  ``labels`` has ``id_col, quality, toxic``; 1 marks good
    and toxic documents.

    Returns for each value of ``part``, order and step: ``part, filter_order,
    step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
    shapley``.  ``removed`` documents fail this step's filter and no earlier
    one, ``redundant`` ones fail it too but were removed earlier,
    ``unique_fails`` fail no other filter, and ``shapley`` is the sum of what
    the filter removes over all orders.

    A null part counts as the empty string and a null text as empty.  Of equal
    texts one document is no repeat: the one with the smallest id, null ids
    last, then the one that comes first by its other values.  Repeated labels of
    a document count once, as 1 if any is.  An empty table gives no rows.
    """
    names = [*filters, repeats]
    counts = _failure_counts(docs, labels, filters, part, id_col, text_col)
    full = (1 << len(names)) - 1

    # At most one row per set of filters and part; from here on, tables are small.
    grouped = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("sets"), F.sum("n").alias("total"))

    def values(column: str) -> Column:
        hit = f"aggregate(sets, 0L, (sum, x) -> sum + if(x.failed & s > 0, x.{column}, 0L))"
        return F.expr(f"transform(sequence(0, {full}), s -> {hit})")

    tabulated = grouped.select("part", "total", values("n").alias("n"), values("good").alias("good"), values("toxic").alias("toxic"))
    shares = [
        F.aggregate(F.zip_with("n", F.array(*map(F.lit, share)), lambda n, c: n * c), F.lit(0).cast("long"), lambda a, b: a + b)
        for share in fair_shares(len(names))
    ]
    tabulated = tabulated.withColumn("shares", F.array(*shares))

    orders = F.lit([list(order) for order in permutations(range(len(names)))])
    steps = tabulated.withColumn("order", F.explode(orders)).select("*", F.posexplode("order").alias("at", "filter"))
    before = F.expr("aggregate(slice(order, 1, at), 0, (set, f) -> set | shiftleft(1, f))")
    steps = steps.withColumn("before", before).withColumn("own", F.expr("shiftleft(1, filter)")).withColumn("after", F.expr("before | own"))
    name_of = F.lit(names)
    return steps.select(
        "part",
        F.array_join(F.transform("order", lambda f: name_of[f]), "").alias("filter_order"),
        F.expr("int(at + 1)").alias("step"),
        F.expr("total - n[after]").alias("kept"),
        F.expr("n[after] - n[before]").alias("removed"),
        F.expr("n[own] - n[after] + n[before]").alias("redundant"),
        F.expr(f"n[{full}] - n[{full} ^ own]").alias("unique_fails"),
        F.expr("good[after] - good[before]").alias("good_lost"),
        F.expr("toxic[after] - toxic[before]").alias("toxic_lost"),
        F.expr("shares[filter]").alias("shapley"),
    )
