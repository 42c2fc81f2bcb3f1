"""Declared table constraints, checked before a table is stored.

Parquet accepts ``NOT NULL`` and length declarations but does not enforce them, so each
rule is an explicit predicate; one aggregation counts the violations of every rule.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A named predicate that is true for a row breaking the rule."""

    name: str
    broken: Column


def not_null(col: str) -> Rule:
    return Rule(f"{col}_null", F.col(col).isNull())


def max_length(col: str, n: int) -> Rule:
    """Text longer than ``n`` characters; null never breaks it."""
    return Rule(f"{col}_too_long", F.coalesce(F.char_length(col) > n, F.lit(False)))


def sales_summary_rules() -> list[Rule]:
    """Declared constraints of dm_sales_summary."""
    return [not_null("periode"), not_null("class"), not_null("model"), not_null("total"), max_length("model", 50)]


def aftersales_activity_rules() -> list[Rule]:
    """Declared constraints of dm_aftersales_activity."""
    return [not_null("periode"), not_null("vin"), max_length("vin", 20), max_length("customer_name", 100),
            max_length("address", 500), not_null("count_service"), not_null("priority")]


def raw_rules() -> dict[str, list[Rule]]:
    """Declared keys and column lengths of the raw tables."""
    return {
        "customers_raw": [not_null("id"), Rule("id_repeated", F.col("__id_rows") > 1), max_length("name", 100),
                          max_length("dob", 20)],
        "sales_raw": [max_length("vin", 20), max_length("model", 50), max_length("price", 20)],
        "after_sales_raw": [max_length("service_ticket", 20), max_length("vin", 20), max_length("model", 50),
                            max_length("service_type", 10)],
        "customer_addresses_raw": [max_length("address", 255), max_length("city", 100), max_length("province", 100),
                                   max_length("source_file", 100), not_null("ingested_at")],
    }


def count_violations(df: DataFrame, table_name: str, rules: Sequence[Rule]) -> DataFrame:
    """``table_name, rule, violations`` for every rule, zero counts included, in rule order."""
    counts = df.agg(*[F.count_if(r.broken).alias(f"__r{i}") for i, r in enumerate(rules)])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(table_name).alias("table_name"), F.lit(r.name).alias("rule"),
                 F.col(f"__r{i}").cast("bigint").alias("violations"))
        for i, r in enumerate(rules)])))


def split_violations(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)``: rows breaking no rule, and breaking rows with their first rule."""
    first = None
    for r in reversed(rules):
        first = F.when(r.broken, F.lit(r.name)) if first is None else F.when(r.broken, F.lit(r.name)).otherwise(first)
    tagged = df.withColumn("__rule", first)
    accepted = tagged.where(F.col("__rule").isNull()).drop("__rule")
    rejected = tagged.where(F.col("__rule").isNotNull()).withColumnRenamed("__rule", "rule")
    return accepted, rejected


def broken_rules(rules: Sequence[Rule]) -> Column:
    """The names of all rules that a row breaks."""
    return F.filter(F.array(*(F.when(r.broken, F.lit(r.name)) for r in rules)), lambda name: name.isNotNull())


def with_key_counts(df: DataFrame, key: str) -> DataFrame:
    """Add ``__<key>_rows``: rows sharing the key (via an aggregate joined back, skew-safe)."""
    counts = df.groupBy(F.col(key).alias("__k")).agg(F.count(F.lit(1)).alias(f"__{key}_rows"))
    return df.join(counts, df[key].eqNullSafe(counts["__k"]), "left").drop("__k")


def mart_constraint_check(summary: DataFrame, activity: DataFrame) -> DataFrame:
    """Violations per declared rule of both marts, zero counts included."""
    return count_violations(summary, "dm_sales_summary", sales_summary_rules()).unionByName(
        count_violations(activity, "dm_aftersales_activity", aftersales_activity_rules()))


def raw_constraint_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations per declared key and length rule of the four raw tables."""
    rules = raw_rules()
    parts = []
    for name in rules:
        df = tables[name]
        if name == "customers_raw":
            df = with_key_counts(df, "id")
        parts.append(count_violations(df, name, rules[name]))
    return reduce(DataFrame.unionByName, parts)
