"""What flagged records have in common, and when services began to be flagged more or less often."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterwatch.sources.tables import write_table

CATEGORIES = ("protocol_type", "service", "flag", "land", "logged_in", "is_host_login", "is_guest_login")


def flag_patterns(scored: DataFrame, out_dir: str, share: float = 0.05, categories: tuple[str, ...] = CATEGORIES) -> DataFrame:
    """Combinations of categories that at least a ``share`` of the flagged records hold, and how often records with them are flagged.

    ``scored`` has the ``categories`` as text and ``flagged``.  A null is no value.  Records are counted by
    all their categories first, in a table under ``out_dir``.  A combination can't be more common than its parts, so only common values are combined; there are at most
    ``1 / share`` of them in a category.
    """
    items = [F.concat(F.lit(f"{name}="), F.lower(F.trim(name))) for name in categories]
    counted = scored.select(F.array_compact(F.array(*items)).alias("items"), "flagged").groupBy("items").agg(
        F.count("*").alias("total"), F.count_if("flagged").alias("flagged"))
    kinds = scored.sparkSession.read.parquet(write_table(counted, f"{out_dir}/kinds.parquet"))
    flagged = kinds.agg(F.sum("flagged")).first()[0] or 0
    least = max(1, math.ceil(share * flagged - 1e-9))
    counts = kinds.select(F.explode("items").alias("item"), "flagged").groupBy("item").agg(F.sum("flagged").alias("n"))
    common = [row.item for row in counts.where(F.col("n") >= least).collect()]

    def and_with(patterns: Column, item: Column) -> Column:
        return F.concat(patterns, F.transform(patterns, lambda pattern: F.concat(pattern, F.array(item))))

    chosen = kinds.select(F.filter("items", lambda item: item.isin(common)).alias("items"), "total", "flagged").groupBy("items").agg(
        F.sum("total").alias("total"), F.sum("flagged").alias("flagged"))
    patterns = F.aggregate("items", F.array(F.array().cast("array<string>")), and_with)
    held = chosen.select(F.explode(patterns).alias("items"), "total", "flagged").where(F.size("items") > 0).groupBy("items").agg(
        F.sum("flagged").alias("flagged"), F.sum("total").alias("total")).where(F.col("flagged") >= least)
    return held.select(F.array_join("items", " & ").alias("pattern"), F.size("items").alias("n_items"), "flagged", "total",
                       (F.col("flagged") / F.col("total")).alias("flag_rate"))


def steady_stretches(records: np.ndarray, flagged: np.ndarray, limit: float) -> list[tuple[int, int]]:
    """First and last place of each stretch of hours in which the share of flagged records doesn't shift.

    A stretch is cut where the flagged records so far are furthest from their share of the whole, if that is more than
    chance explains, and its parts are treated likewise.
    """
    found, open_stretches = [], [(0, len(records))]
    while open_stretches:
        start, end = open_stretches.pop()
        n, g = np.cumsum(records[start:end]), np.cumsum(flagged[start:end])
        total, marked = int(n[-1]), int(g[-1])
        apart = np.abs(total * g[:-1] - marked * n[:-1])
        if len(apart) and apart.max() > limit * math.sqrt(total * marked * (total - marked)):
            cut = start + int(apart.argmax()) + 1
            open_stretches += [(start, cut), (cut, end)]
        else:
            found.append((start, end - 1))
    return sorted(found)


def change_points(scored: DataFrame, limit: float = 1.36) -> DataFrame:
    """The history of each service (trimmed, lower-cased) as stretches of hours with a steady share of flagged records.

    ``scored`` has ``service``, ``captured_at`` and ``flagged``.  Only the hourly counts of a service come together in
    one task.  Null is a service of its own.
    """
    hour = F.date_trunc("hour", "captured_at").cast("timestamp_ntz")
    hours = scored.groupBy(F.lower(F.trim("service")).alias("service"), hour.alias("hour")).agg(
        F.count("*").alias("records"), F.count_if("flagged").alias("flagged"))

    def cut(history: pd.DataFrame) -> pd.DataFrame:
        history = history.sort_values("hour", ignore_index=True)
        stretches = steady_stretches(history["records"].to_numpy(), history["flagged"].to_numpy(), limit)
        first, last = map(list, zip(*stretches, strict=True))
        sums = [history.loc[a:b, ["records", "flagged"]].sum() for a, b in stretches]
        return pd.DataFrame({"service": history["service"][0], "from_hour": history["hour"][first].array, "to_hour": history["hour"][last].array,
                             "records": [s["records"] for s in sums], "flagged": [s["flagged"] for s in sums]})

    found = hours.groupBy("service").applyInPandas(cut, "service string, from_hour timestamp_ntz, to_hour timestamp_ntz, records bigint, flagged bigint")
    return found.withColumn("flag_rate", F.col("flagged") / F.col("records"))
