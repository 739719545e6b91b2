"""Rules that a table's rows must keep, tested together, with the failing rows at hand."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlane.operators.signals import broadcast_if_small


@dataclass(frozen=True)
class Rule:
    """``holds`` must be true for every row of which ``applies`` is true (all rows without it)."""

    name: str
    holds: Column
    applies: Column | None = None

    def tested(self) -> Column:
        return F.lit(True) if self.applies is None else F.coalesce(self.applies, F.lit(False))

    def failed(self) -> Column:
        return self.tested() & ~F.coalesce(self.holds, F.lit(False))


def with_membership(rows: DataFrame, column: str, known: DataFrame, flag: str) -> DataFrame:
    """Add ``flag``: whether ``column`` occurs in the only column of ``known``."""
    keys = known.toDF(column).where(F.col(column).isNotNull()).distinct().withColumn(flag, F.lit(True))
    return rows.join(broadcast_if_small(keys), column, "left").withColumn(flag, F.coalesce(flag, F.lit(False)))


def tested_counts(rows: DataFrame, rules: list[Rule]) -> DataFrame:
    """test_name and ``checked``, the rows that each rule tests, in one pass over the columns that
    the rules' ``applies`` name."""
    counts = rows.agg(*[F.count_if(r.tested()).alias(r.name) for r in rules])
    return counts.unpivot([], [r.name for r in rules], "test_name", "checked")


def failing_rows(rows: DataFrame, rules: list[Rule], columns: list[str]) -> DataFrame:
    """test_name and ``row`` (these columns as JSON) for every rule that a row breaks, in one pass."""
    broken = F.array_compact(F.array(*[F.when(r.failed(), F.lit(r.name)) for r in rules]))
    return rows.withColumn("_broken", broken).where(F.size("_broken") > 0).select(
        F.explode("_broken").alias("test_name"), F.to_json(F.struct(*columns)).alias("row")
    )


def repeated_key_rows(rows: DataFrame, key: list[str], name: str, columns: list[str]) -> DataFrame:
    """test_name and ``row`` for all rows that share their key with another one. Keys are counted
    before the shuffle, so many copies of one need no task of their own."""
    repeated = rows.groupBy(*key).count().where("count > 1").select(*key)
    same = [F.col(f"r.{k}").eqNullSafe(F.col(f"k.{k}")) for k in key]
    found = rows.alias("r").join(repeated.alias("k"), same, "left_semi")
    return found.select(F.lit(name).alias("test_name"), F.to_json(F.struct(*columns)).alias("row"))
