"""Counts of security events in the access log, with an alert above a threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra.operators.access import found_markers, is_login_failure, unique_requests

MINUTE, HOUR, DAY = 60, 3600, 86400


def security_alerts(log: DataFrame) -> DataFrame:
    """Per event kind and UTC minute, hour or day: requests, whether they pass the threshold, and the busiest address.

    Requests are counted per address first, so that a flood from one address
    or within one window is reduced before it is shuffled.
    """
    status = F.col("status_code")
    # Event kind, which requests count, window in seconds, count above which an alert is raised.
    metrics = [
        ("rate_limit_rejections", status == 429, HOUR, 100),
        ("login_failures", is_login_failure(), HOUR, 50),
        ("content_blocks", F.size(found_markers()) > 0, DAY, 500),
        ("auth_errors", status.isin(401, 403), HOUR, 200),
        ("server_errors", status.between(500, 599), MINUTE, 10),
    ]
    events = F.array_compact(F.array(*[
        F.when(hit, F.struct(
            F.lit(name).alias("metric"), F.lit(threshold).alias("threshold"),
            F.timestamp_seconds(F.floor(F.unix_seconds("ts") / seconds) * seconds).alias("window_start")))
        for name, hit, seconds, threshold in metrics
    ]))
    window = ["metric", "window_start", "threshold"]
    per_address = unique_requests(log).select("client_ip", F.inline(events)).groupBy(*window, "client_ip").agg(F.count(F.lit(1)).alias("k"))
    counts = per_address.groupBy(*window).agg(
        F.sum("k").alias("n"), F.min_by("client_ip", F.struct(-F.col("k"), "client_ip")).alias("top_ip"))
    return counts.select("metric", "window_start", "n", "threshold", (F.col("n") > F.col("threshold")).alias("alert"), "top_ip")
