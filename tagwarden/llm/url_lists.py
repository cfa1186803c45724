"""Filter web captures by dated URL lists, as the lists stood when each page was fetched.

List entries are added and removed over time.  Their changes become validity intervals, and each
capture is joined, by every key an entry could name it by, with the intervals that hold its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tagwarden.llm.store import saved


def host_of(url: Column) -> Column:
    """Lower-case host of a URL without user, port and final dot; null where there is none."""
    host = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]/?#]*\]|[^/?#:]*)", 1)
    return F.nullif(F.lower(F.regexp_replace(host, r"\.$", "")), F.lit(""))


def url_keys(url: Column) -> Column:
    """Every key by which an entry can name a URL: ``host:`` its host and each parent domain, ``path:``
    the host with each leading part of its path, without query and fragment."""
    labels, host = F.split(host_of(url), r"\."), host_of(url)
    parts = F.array_remove(F.split(F.regexp_extract(url, r"^[^/]*//[^/?#]*/([^?#]*)", 1), "/"), "")
    domains = F.transform(labels, lambda _, k: F.concat(F.lit("host:"), F.array_join(F.slice(labels, k + 1, F.size(labels)), ".")))
    paths = F.transform(parts, lambda _, k: F.concat(F.lit("path:"), host, F.lit("/"), F.array_join(F.slice(parts, F.lit(1), k + 1), "/")))
    return F.when(host.isNotNull(), F.concat(domains, paths))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """(list, key, valid_from, valid_to) of ``changes`` (list, key, changed_at, listed boolean).

    An entry holds from the change that lists it until the next one that doesn't; valid_to is null
    while it still holds.  Of changes at one moment the one that lists wins; rows with a null are left out.
    """
    history = W.partitionBy("list", "key").orderBy("changed_at")
    states = changes.dropna(subset=["list", "key", "changed_at", "listed"]).groupBy("list", "key", "changed_at").agg(F.max("listed").alias("listed"))
    turns = states.withColumn("was", F.lag("listed", 1, False).over(history)).where("listed <> was")
    return (
        turns.withColumn("valid_to", F.lead("changed_at").over(history)).where("listed")
        .select("list", "key", F.col("changed_at").alias("valid_from"), "valid_to")
    )


def active_entries(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """(capture_id, list, key) of all entries that name a capture and were active when it was fetched.

    ``captures`` has capture_id, url and fetched_at.  A null or unreadable URL, or no fetch time,
    matches nothing.
    """
    intervals = saved(validity_intervals(changes), "intervals")
    keyed = captures.where("fetched_at is not null").select("capture_id", "fetched_at", F.explode(url_keys(F.col("url"))).alias("key"))
    held = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    return keyed.join(intervals, "key").where(held).select("capture_id", "list", "key").distinct()


def filter_captures(captures: DataFrame, changes: DataFrame, allow_lists: tuple[str, ...] = ("allow",)) -> DataFrame:
    """Every row of ``captures`` (capture_id, url, fetched_at) with ``lists``, the sorted names of the lists that
    name it, and ``blocked``: some list does, and none of ``allow_lists``."""
    found = active_entries(captures, changes).groupBy("capture_id").agg(F.sort_array(F.collect_set("list")).alias("lists"))
    lists = F.coalesce("lists", F.array().cast("array<string>"))
    allowed = F.arrays_overlap(lists, F.array(*map(F.lit, allow_lists)))
    return captures.join(found, "capture_id", "left").withColumn("lists", lists).withColumn("blocked", (F.size("lists") > 0) & ~allowed)
