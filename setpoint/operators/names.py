"""Team-name standardisation by ordered, per-pool alias rules.

A name is upper-cased and stripped of ASCII spaces; the first rule of its pool
(by ``rule_order``, then ``alias_id``) whose alias is a substring of that text
gives the standard code, else the cleaned text itself is the code.

Each distinct name is joined to the ordered rules of its pool as one array, and
takes the first rule whose alias it contains. No pair of name and rule is ever a
row, the time grows with the length of the name, and the size of the line tables
never enters this step.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from setpoint.functions.text import clean_name
from setpoint.sources.workspace import cut_lineage


def name_map(names: DataFrame, aliases: DataFrame) -> DataFrame:
    """Map distinct ``(pool_id, name)`` rows to ``team_std``.

    ``names`` must hold ``pool_id`` and ``name``; duplicates are removed here.
    A null name maps to ``''``.
    """
    cleaned = names.select("pool_id", "name").distinct().withColumn("cleaned", clean_name("name"))
    rules = aliases.groupBy("pool_id").agg(
        F.sort_array(F.collect_list(F.struct("rule_order", "alias_id", "alias", "team_std"))).alias("rules"))
    first = F.get(F.filter("rules", lambda r: F.contains(F.col("cleaned"), r["alias"])), F.lit(0))
    return cleaned.join(rules, "pool_id", "left").select(
        "pool_id", "name",
        F.when(F.col("name").isNull(), F.lit("")).otherwise(F.coalesce(first["team_std"], "cleaned")).alias("team_std"),
    )


def audit_names(names: DataFrame, aliases: DataFrame) -> DataFrame:
    """Cleaned names that no rule of their pool matches, or that rules of several teams match.

    ``names`` holds distinct ``pool_id`` and ``name``, cleaned. ``suggestion`` is the team
    of the first rule that matches an unmatched name after Unicode normalisation (NFKC) and
    without any white space.
    """
    rules = aliases.groupBy("pool_id").agg(
        F.sort_array(F.collect_list(F.struct("rule_order", "alias_id", "alias", "team_std"))).alias("rules"))

    def matching(text: str) -> Column:
        return F.transform(F.filter("rules", lambda r: F.contains(F.col(text), r["alias"])), lambda r: r["team_std"])

    matched = names.join(rules, "pool_id", "left").withColumn("found", F.coalesce(matching("name"), F.array().cast("array<string>")))
    teams = F.array_sort(F.array_distinct("found"))
    audited = matched.withColumn("teams", teams).where(F.size("teams") != 1)
    unmatched = F.size("teams") == 0
    return audited.withColumn("plain", F.when(unmatched, F.pandas_udf(plain_text, "string")("name"))).select(
        "pool_id", "name", F.when(unmatched, "unmatched").otherwise("ambiguous").alias("problem"), "teams",
        F.coalesce(F.get("found", F.lit(0)), "name").alias("team_std"),
        F.when(unmatched, F.get(matching("plain"), F.lit(0))).alias("suggestion"))


def plain_text(names: pd.Series) -> pd.Series:
    """Names in Unicode form NFKC, in upper case and without white space."""
    return names.map(lambda n: None if n is None else "".join(unicodedata.normalize("NFKC", n).upper().split()))


# Largest name map that is broadcast; beyond either bound the joins shuffle on the name key.
MAX_BROADCAST_NAMES = 2_000_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def bounded_broadcast(small: DataFrame, max_rows: int, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``small`` marked for broadcast only when one pass proves it small enough.

    The frame is checkpointed first, so the measuring pass and the joins that
    follow share one copy, and later jobs never see it. Its rows and the bytes of its text and number
    values are counted; over ``max_rows`` rows or ``max_bytes`` bytes (names
    can be very long) it is returned unmarked and joined by shuffle.
    """
    small = cut_lineage(small, small.sparkSession)
    sizes = []
    for field in small.schema.fields:
        if field.dataType.simpleString() == "string":
            sizes.append(F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)))
        else:
            sizes.append(F.lit(8))
    row_bytes = sizes[0]
    for size in sizes[1:]:
        row_bytes = row_bytes + size
    measured = small.agg(F.count("*").alias("rows"), F.sum(row_bytes).alias("bytes")).first()
    fits = measured["rows"] <= max_rows and (measured["bytes"] or 0) <= max_bytes
    return F.broadcast(small) if fits else small


def standardize_columns(df: DataFrame, aliases: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add a standardised code for each ``source -> target`` name column.

    The distinct names of all listed columns are mapped once. The map has one
    row per distinct name (a few per team), so it is broadcast behind a size
    check. ``df`` is read once for its names and once for the joins, so it should
    be materialised or cheap. A null name gets ``''``; a name that the map lacks,
    because ``df`` changed in between, fails the job.
    """
    names = None
    for src in columns:
        part = df.select("pool_id", F.col(src).alias("name")).distinct()
        names = part if names is None else names.unionByName(part)
    mapping = bounded_broadcast(name_map(names, aliases), MAX_BROADCAST_NAMES)
    out = df
    for src, target in columns.items():
        m = mapping.select(
            F.col("pool_id").alias("_m_pool"), F.col("name").alias("_m_name"),
            F.col("team_std").alias(target),
        )
        unmapped = F.when(F.col(src).isNull() | F.col("pool_id").isNull(), F.lit("")).otherwise(
            F.raise_error(F.lit("a team name is missing from the name map")).cast("string"))
        out = (
            out.join(m, (out["pool_id"] == m["_m_pool"]) & (out[src] == m["_m_name"]), "left")
            .drop("_m_pool", "_m_name")
            .withColumn(target, F.coalesce(F.col(target), unmapped))
        )
    return out


def alias_division(aliases: DataFrame) -> DataFrame:
    """One division per ``(pool_id, team_std)`` named by the rules."""
    return aliases.groupBy("pool_id", "team_std").agg(F.min("division").alias("division"))


def division_or_unknown(c: Column) -> Column:
    return F.coalesce(c, F.lit("Unknown"))
