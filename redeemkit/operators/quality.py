"""Data-quality and summary building blocks: null counts, rule counts, copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def null_counts(df: DataFrame, columns: list[str] | None = None,
                group: list[str] | None = None, nan_is_null: bool = False) -> DataFrame:
    """``rows`` and ``nulls`` per column (and per group), in one aggregate.

    All columns are counted in a single pass and then unpivoted to one row
    per column, so the table is scanned once whatever its width.
    """
    group = group or []
    columns = columns or [c for c in df.columns if c not in group]
    floating = {f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}

    def missing(c: str) -> Column:
        cond = F.col(c).isNull()
        if nan_is_null and c in floating:
            cond = cond | F.isnan(c)
        return cond

    agg = df.groupBy(*group).agg(F.count(F.lit(1)).alias("rows"),
                                 *[F.count_if(missing(c)).alias(f"_null_{c}") for c in columns])
    long = agg.unpivot([*group, "rows"], [f"_null_{c}" for c in columns], "column_name", "nulls")
    return long.select(*group, F.substr("column_name", F.lit(len("_null_") + 1)).alias("column_name"),
                       "rows", "nulls")


def rule_counts(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """One row per named rule with the number of rows it holds for (one pass)."""
    agg = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name)
                   for name, cond in rules.items()])
    return agg.unpivot([], list(rules), "rule", "rows")


def row_copies(df: DataFrame, name: str = "copies") -> DataFrame:
    """One row per distinct row (nulls equal) with how often it occurs.

    A partial aggregate pre-combines copies on the map side, so a row that
    is copied many times costs one shuffled record per task.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))


def duplicate_copies(df: DataFrame) -> DataFrame:
    """A one-row table: rows minus distinct rows."""
    return row_copies(df).agg(F.sum(F.col("copies") - 1).cast("long").alias("rows")) \
        .select(F.lit("duplicate_copies").alias("rule"), F.coalesce("rows", F.lit(0)).alias("rows"))


def side_by_side(*parts: DataFrame) -> DataFrame:
    """Put one-row tables with distinct columns beside each other as one row.

    The parts are stacked (each padded with typed nulls) and collapsed with
    ``first(ignorenulls)``, which needs no join between them.
    """
    fields = [f for part in parts for f in part.schema.fields]
    padded = []
    for part in parts:
        own = set(part.columns)
        padded.append(part.select(*[F.col(f.name) if f.name in own
                                    else F.lit(None).cast(f.dataType).alias(f.name)
                                    for f in fields]))
    stacked = padded[0]
    for part in padded[1:]:
        stacked = stacked.unionByName(part)
    return stacked.agg(*[F.first(f.name, ignorenulls=True).alias(f.name) for f in fields])
