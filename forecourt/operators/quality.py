"""Duplicate and orphan flags.

Both flags are computed from an aggregate that is joined back to the rows, never from a
window over the key: a hot key (a fleet customer's batch purchase, a much-serviced
vehicle) is partially aggregated map-side, and the join back can be split by adaptive
skew handling, whereas a window would put the whole group into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_N = "__group_rows"


def null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition on ``keys`` where null equals null."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def flag_duplicates(df: DataFrame, keys: Sequence[str], flag: str = "is_duplicate_flag",
                    collation: str | None = None) -> DataFrame:
    """Add ``flag`` = 1 to **every** row whose key group has two or more rows, else 0.

    Null keys group together and exact repeats count. With ``collation`` (for example
    ``"UNICODE_CI_AI"``) string keys compare under that collation, ignoring case and accents.
    Column order is kept and the flag is appended.
    """
    keys = list(keys)
    cols = df.columns
    key_exprs = {}
    for k in keys:
        c = F.col(k)
        if collation is not None and dict(df.dtypes)[k] == "string":
            c = F.collate(c, collation)
        key_exprs[f"__k_{k}"] = c
    keyed = df.withColumns(key_exprs)
    kcols = list(key_exprs)
    repeated = (keyed.groupBy(*kcols).agg(F.count(F.lit(1)).alias(_N))
                .where(F.col(_N) > 1).select(*kcols, F.lit(1).alias(flag)))
    joined = keyed.alias("l").join(repeated.alias("r"), null_safe_on(keyed, repeated, kcols), "left")
    return joined.select(*[keyed[c] for c in cols], F.coalesce(repeated[flag], F.lit(0)).alias(flag))


def sold_vin_counts(sales: DataFrame, vin: str = "vin", include_null: bool = False) -> DataFrame:
    """``(vin, sales_rows)``: how many sales rows carry each vin, exact text.

    This is the sold-vehicle reference set, pre-aggregated so that joins against it ship
    one row per vin instead of every sale.
    """
    s = sales.select(vin)
    if not include_null:
        s = s.where(F.col(vin).isNotNull())
    return s.groupBy(vin).agg(F.count(F.lit(1)).alias("sales_rows"))


def flag_orphans(child: DataFrame, parent: DataFrame, key: str = "vin", flag: str = "is_orphan_vin",
                 fan_out: bool = True, before: str | None = None, co_located: bool = False) -> DataFrame:
    """Flag child rows whose ``key`` matches no parent row (1 = orphan, 0 = matched).

    ``fan_out=True`` is the left-join rule: a child row with k matching parent rows appears
    k times, and a null key is always an orphan. ``fan_out=False`` is the set-membership
    rule: every child row appears once and a null key matches a null key in the parent.
    The flag goes before column ``before`` when given, else last. ``co_located`` tells that both tables are stored in as many
    buckets of ``key``: with ``fan_out`` they are then joined where they lie, without a shuffle.
    """
    cols = child.columns
    counts = sold_vin_counts(parent, key, include_null=not fan_out).withColumnRenamed(key, "__pk")
    # With null-safe keys, rows without a key spread like any other, and a hot key's rows can be split. Buckets need plain equality.
    same = child[key] == counts["__pk"] if co_located and fan_out else child[key].eqNullSafe(counts["__pk"])
    joined = child.join(counts, same, "left")
    flag_col = F.when(F.col("sales_rows").isNull(), F.lit(1)).otherwise(F.lit(0)).alias(flag)
    if before is None:
        out_cols = [child[c] for c in cols] + [flag_col]
    else:
        i = cols.index(before)
        out_cols = [child[c] for c in cols[:i]] + [flag_col] + [child[c] for c in cols[i:]]
    if fan_out:
        # A matched row is repeated once per matching parent row; an orphan appears once.
        joined = joined.withColumn(
            "__copy", F.explode(F.array_repeat(F.lit(True), F.coalesce(F.col("sales_rows"), F.lit(1)).cast("int"))))
    return joined.select(*out_cols)
