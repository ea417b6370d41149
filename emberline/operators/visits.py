"""Visits: the requests of one host in the order of their times.

A host may send a large share of all requests, so its requests are never put
into one task: neighbours come from :func:`emberline.operators.ordering.following_rows`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.logs import REQUEST_PATTERN, request_url, stamp_time
from emberline.operators.ordering import following_rows

PAUSE_SECONDS = 30 * 60


def request_times(lines: DataFrame) -> DataFrame:
    """``source, line_no, host, url, status, at`` of every request line with a readable time, deliveries repeated as they come.

    ``lines`` has ``source``, ``line_no`` and ``value``. ``status`` keeps the digits
    as written, without leading zeros. Null lines and lines of another form are left out.
    """
    status = F.regexp_extract("value", REQUEST_PATTERN, 2)
    return (
        lines.select("source", "line_no", "value", status.alias("status"), stamp_time("value").alias("at"))
        .where((F.col("status") != "") & F.col("at").isNotNull())
        .select(
            "source",
            "line_no",
            F.substring_index("value", " ", 1).alias("host"),
            request_url("value").alias("url"),
            F.regexp_replace("status", "^0+(?=[0-9])", "").alias("status"),
            "at",
        )
    )


def timed_requests(lines: DataFrame) -> DataFrame:
    """:func:`request_times` with lines that were delivered more than once counted once."""
    return request_times(lines).dropDuplicates(["source", "line_no"])


def _steps(lines: DataFrame, pause: int) -> DataFrame:
    """Every request with the next one of its host, and whether that continues the visit."""
    requests = timed_requests(lines).select("host", "at", "source", "line_no", "url").checkpoint()
    steps = following_rows(requests, order=["at", "source", "line_no"], fields=["at", "url"], keys=["host"])
    gap = F.unix_seconds("at_next1") - F.unix_seconds("at")
    return steps.withColumn("continues", F.col("_has_next1") & (gap <= pause))


def sessions(lines: DataFrame, pause: int = PAUSE_SECONDS) -> DataFrame:
    """``host, started, ended, requests, entry_url, exit_url`` of every visit.

    A visit ends when the host sends nothing for more than ``pause`` seconds.
    Only the last request of each visit is windowed by host: they lie more than
    ``pause`` seconds apart, so the time span bounds their number.
    """
    steps = _steps(lines, pause)
    following = [F.col("at_next1").alias("next_at"), F.col("url_next1").alias("next_url")]
    last = steps.where(~F.col("continues")).select("host", "pos", "at", "url", *following)
    nothing = [F.lit(0).cast("long").alias("pos"), F.lit(None).cast("timestamp").alias("at"), F.lit(None).cast("string").alias("url")]
    before_first = steps.where("pos = 1").select("host", *nothing, F.col("at").alias("next_at"), F.col("url").alias("next_url"))
    visit = Window.partitionBy("host").orderBy("pos")
    return (
        last.unionByName(before_first)
        .select(
            "host",
            F.lag("next_at").over(visit).alias("started"),
            F.col("at").alias("ended"),
            (F.col("pos") - F.lag("pos").over(visit)).alias("requests"),
            F.lag("next_url").over(visit).alias("entry_url"),
            F.col("url").alias("exit_url"),
        )
        .where("ended is not null")
    )


def moves(lines: DataFrame, pause: int = PAUSE_SECONDS) -> DataFrame:
    """``src, dst``: one row for every step from one request of a visit to the next."""
    return _steps(lines, pause).where("continues").select(F.col("url").alias("src"), F.col("url_next1").alias("dst"))


def dead_links(links: DataFrame, lines: DataFrame) -> DataFrame:
    """``page, linking_pages, failed_requests`` of linked pages whose latest request was not found.

    The latest request has the greatest time, then source, then line number.
    """
    missing = F.col("status") == "404"
    latest = F.max(F.struct("at", "source", "line_no", missing.alias("missing")))["missing"]
    failed = (
        timed_requests(lines)
        .groupBy(F.concat(F.lit("/"), F.col("url")).alias("page"))
        .agg(latest.alias("dead"), F.count_if(missing).alias("failed_requests"))
        .where("dead")
    )
    linked = links.select("src", "dst").distinct().groupBy(F.col("dst").alias("page")).agg(F.count(F.lit(1)).alias("linking_pages"))
    return linked.join(failed, "page").select("page", "linking_pages", "failed_requests")


def host_sketches(lines: DataFrame, precision: int = 14) -> DataFrame:
    """``hour, hosts``: one sketch of the different hosts for each UTC hour, counted in hours since 1970.

    Sketches can be merged, so longer periods never need the log again. At 14
    bits of precision an estimate is off by about 0.8 %, and a sketch takes 8 kB at most.
    """
    hour = F.floor(F.unix_seconds("at") / 3600)
    return request_times(lines).groupBy(hour.alias("hour")).agg(F.hll_sketch_agg("host", F.lit(precision)).alias("hosts"))


def distinct_hosts(sketches: DataFrame) -> DataFrame:
    """``unit, start, hosts``: estimated different hosts of every UTC hour, day and month, from :func:`host_sketches`."""
    day = F.date_from_unix_date((F.floor(F.col("hour") / 24)).cast("int"))
    starts = {
        "hour": F.col("hour") * 3600,
        "day": F.unix_date(day).cast("long") * 86400,
        "month": F.unix_date(F.trunc(day, "month")).cast("long") * 86400,
    }
    periods = F.explode(F.array(*(F.struct(F.lit(unit).alias("unit"), F.timestamp_seconds(start).alias("start")) for unit, start in starts.items())))
    merged = sketches.select(periods.alias("period"), "hosts").groupBy("period").agg(F.hll_union_agg("hosts").alias("hosts"))
    return merged.select("period.unit", "period.start", F.hll_sketch_estimate("hosts").cast("double").alias("hosts"))
