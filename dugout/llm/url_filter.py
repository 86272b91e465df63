"""Judges page captures by the URL lists that were in force when they were fetched.

List entries are dated additions and removals of host names.  Each addition
opens a validity interval that the next entry for the same list and host
closes.  A capture is matched with the intervals of its host and of all
parent domains that hold its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)"


def host_of(url: Column) -> Column:
    """The lower-case host of a URL without a trailing dot; null when there is none."""
    return F.nullif(F.rtrim(F.lower(F.regexp_extract(url, HOST, 1)), F.lit(".")), F.lit(""))


def domains_of(host: Column) -> Column:
    """A host and all its parent domains."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Intervals (list_name, domain, valid_from, valid_to) from entries (list_name, domain, listed, dated).

    ``listed`` is true for an addition, false for a removal.  valid_to is
    exclusive and null while the entry is in force.  Entries with a null are
    ignored; of several at one moment a removal wins.
    """
    known = (entries.select("list_name", F.lower("domain").alias("domain"), "listed", "dated").dropna()
             .groupBy("list_name", "domain", "dated").agg(F.min("listed").alias("listed")))
    later = Window.partitionBy("list_name", "domain").orderBy("dated")
    return (known.withColumn("valid_to", F.lead("dated").over(later)).where("listed")
            .select("list_name", "domain", F.col("dated").alias("valid_from"), "valid_to"))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """One row per different capture (page_id, url, fetched_at) with host, blocked and lists.

    ``lists`` names the lists in force against it, in order.  A capture
    without a host or a fetch time is never blocked.
    """
    seen = captures.select("page_id", "url", "fetched_at", host_of(F.col("url")).alias("host"))
    names = seen.select("*", F.explode_outer(domains_of(F.col("host"))).alias("name"))
    rules = validity_intervals(entries)
    in_force = ((F.col("name") == F.col("domain")) & (F.col("fetched_at") >= F.col("valid_from"))
                & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))))
    return (names.join(rules, in_force, "left").groupBy("page_id", "url", "fetched_at", "host")
            .agg(F.sort_array(F.collect_set("list_name")).alias("lists"))
            .select("page_id", "url", "fetched_at", "host", (F.size("lists") > 0).alias("blocked"), "lists"))
