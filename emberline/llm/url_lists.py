"""Filtering captured pages by URL lists as they stood when each page was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """The lower-case host of a URL without user, port and a leading ``www.``; empty if there is none."""
    return F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)", 1)


def normalised_pattern(pattern: Column) -> Column:
    """A list entry as captures are looked up: no scheme, ``www.``, port or outer slashes, and the host in lower case."""
    bare = F.regexp_replace(F.trim(pattern), r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[Ww]{3}\.)?", "")
    host = F.regexp_extract(bare, r"^([^/?#:]*)", 1)
    folders = F.filter(F.split(F.regexp_extract(bare, r"^[^/?#]*/([^?#]*)", 1), "/"), lambda part: part != "")
    return F.array_join(F.concat(F.array(F.lower(host)), folders), "/")


def validity(entries: DataFrame) -> DataFrame:
    """Dated entries ``(pattern, listed, dated)`` as intervals ``(pattern, since, until)`` in which a pattern is listed.

    An entry holds until the next one of its pattern. Of entries with one date
    the listing one counts. Entries with a null are ignored.
    """
    known = entries.select(normalised_pattern(F.col("pattern")).alias("pattern"), "listed", "dated").dropna().groupBy("pattern", "dated").agg(F.max("listed").alias("listed"))
    later = F.lead("dated").over(Window.partitionBy("pattern").orderBy("dated"))
    return known.withColumn("until", later).where("listed").select("pattern", F.col("dated").alias("since"), "until")


def judge_captures(captures: DataFrame, entries: DataFrame, id_col: str = "page_id", url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """One row per capture: ``id_col``, ``host``, ``time_col``, ``blocked``, ``pattern`` and ``since``.

    ``entries`` has ``pattern`` (a domain such as ``example.com``, which covers its
    subdomains, or a host with leading path folders such as ``example.com/ads``,
    however many), ``listed`` (true when added, false when taken off)
    and ``dated``. A capture is blocked when an entry that covers it was active at
    its fetch time, the moment of listing included; the longest such pattern is
    named. Captures with a null or malformed URL or no fetch time are not blocked.
    Repeated rows of captures each get a row; an id stands for one URL and time.
    """
    rows = captures.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(time_col).alias("at"), host_of(F.col(url_col)).alias("host")
    )
    labels = F.split("host", r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))),
        lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."),
    )
    path = F.regexp_extract("url", r"^[^:]+://[^/?#]*/([^?#]*)", 1)
    folders = F.filter(F.split(path, "/"), lambda part: part != "")
    deepest = entries.agg(F.max(F.regexp_count("pattern", F.lit("/")))).first()[0] or 0
    paths = F.transform(
        F.sequence(F.lit(0), F.least(F.size(folders), F.lit(deepest))),
        lambda k: F.concat_ws("/", "host", F.slice(folders, 1, k)),
    )
    asked = rows.where("host <> '' and at is not null and id is not null").select(
        "id", "at", F.explode(F.array_distinct(F.concat(domains, paths))).alias("pattern")
    )
    active = validity(entries)
    found = (
        asked.join(active, (asked["pattern"] == active["pattern"]) & (F.col("at") >= F.col("since")) & (F.col("until").isNull() | (F.col("at") < F.col("until"))))
        .groupBy("id")
        .agg(F.max(F.struct(F.length(active["pattern"]).alias("size"), active["pattern"].alias("pattern"), "since")).alias("entry"))
    )
    return rows.join(found, "id", "left").select(
        F.col("id").alias(id_col),
        "host",
        F.col("at").alias(time_col),
        F.col("entry").isNotNull().alias("blocked"),
        F.col("entry.pattern").alias("pattern"),
        F.col("entry.since").alias("since"),
    )
