"""API usage metering: limits, sliding-window admission, daily quotas, totals.

Counting operators are plain aggregates.  Admission and upload quotas are
sequential rules (only admitted or accepted events count), so they are
folded in event order inside independent groups: requests of a client and
route more than 60 seconds apart cannot interact, so each (client, route)
is cut into runs at such idle gaps, day by day, so that a busy client's
requests are spread over many tasks.  Daily quotas only interact within one
client-day: its requests and analysis jobs are counted in order, and only
upload bytes need a fold.
"""

from __future__ import annotations

from collections import deque

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

from insightspark.functions.constants import REQUEST_KINDS, ROLE_DEFAULT_LIMITS
from insightspark.functions.ordering import rank_in_order, running_sums

WINDOW_MICROS = 60 * 1_000_000


def fold_buckets(df: DataFrame) -> int:
    """Number of groups for pandas folds: each group holds many independent runs."""
    return 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def is_success(status: str = "status") -> Column:
    return (F.col(status) >= 200) & (F.col(status) <= 299)


def effective_limits(clients: DataFrame) -> DataFrame:
    """Each client's limits: its own value when set, else its role's default."""
    role_used = F.when(F.col("role").isin("admin", "analyst"), F.col("role")).otherwise(F.lit("viewer"))
    out = clients.withColumn("role_used", role_used)

    def default(i: int) -> Column:
        expr = F.lit(ROLE_DEFAULT_LIMITS["viewer"][i])
        for role in ("analyst", "admin"):
            expr = F.when(F.col("role_used") == role, F.lit(ROLE_DEFAULT_LIMITS[role][i])).otherwise(expr)
        return expr

    return out.select(
        "client_id",
        "role_used",
        F.coalesce(F.col("requests_per_minute"), default(0)).cast("int").alias("requests_per_minute"),
        F.coalesce(F.col("daily_requests_limit"), default(1)).cast("long").alias("daily_requests_limit"),
        F.coalesce(F.col("daily_upload_bytes_limit"), default(2)).cast("long").alias("daily_upload_bytes_limit"),
        F.coalesce(F.col("daily_analysis_jobs_limit"), default(3)).cast("long").alias("daily_analysis_jobs_limit"),
    )


def with_usage_date(events: DataFrame) -> DataFrame:
    return events.withColumn("usage_date", F.to_date("ts"))


def daily_usage(events: DataFrame) -> DataFrame:
    """Requests, accepted upload bytes and analysis jobs per client and UTC day."""
    ok = is_success()
    return with_usage_date(events).groupBy("client_id", "usage_date").agg(
        F.count_if(F.col("kind").isin(*REQUEST_KINDS)).cast("long").alias("requests"),
        F.coalesce(
            F.sum(F.when((F.col("kind") == "upload") & ok, F.greatest(F.coalesce("bytes", F.lit(0)), F.lit(0)))),
            F.lit(0),
        ).cast("long").alias("upload_bytes"),
        F.count_if((F.col("kind") == "analysis_started") & ok).cast("long").alias("analysis_jobs"),
    )


def request_metrics(events: DataFrame, recent_cap: int = 50) -> DataFrame:
    """Service totals over all events in one row."""
    req = F.col("kind").isin(*REQUEST_KINDS)
    ok = is_success()
    upload_ok = (F.col("kind") == "upload") & ok
    agg = events.agg(
        F.count_if(req).cast("long").alias("requests_total"),
        F.count_if(req & (F.col("status") >= 400) & (F.col("status") <= 499)).cast("long").alias("requests_4xx"),
        F.count_if(req & (F.col("status") >= 500)).cast("long").alias("requests_5xx"),
        F.count_if(upload_ok).cast("long").alias("uploads_total"),
        F.coalesce(F.sum(F.when(upload_ok, F.greatest(F.coalesce("bytes", F.lit(0)), F.lit(0)))), F.lit(0))
        .cast("long")
        .alias("upload_bytes_total"),
        F.count_if((F.col("kind") == "analysis_started") & ok).cast("long").alias("jobs_started"),
        F.count_if(F.col("kind") == "analysis_completed").cast("long").alias("jobs_completed"),
        F.count_if(F.col("kind") == "analysis_failed").cast("long").alias("jobs_failed"),
    )
    return agg.withColumn("recent_errors_count", F.least(F.col("requests_5xx"), F.lit(recent_cap)).cast("int"))


def recent_errors(events: DataFrame, top: int = 50) -> DataFrame:
    """The most recent server errors, newest first (a top-k report)."""
    errs = events.where(F.col("kind").isin(*REQUEST_KINDS) & (F.col("status") >= 500))
    order = Window.orderBy(F.col("ts").desc(), F.col("event_id").desc())
    return (
        errs.orderBy(F.col("ts").desc(), F.col("event_id").desc())
        .limit(top)
        .withColumn("rank", F.row_number().over(order).cast("int"))
        .select("rank", "event_id", "ts", "client_id", "route", "status")
    )


def analysis_job_counts(events: DataFrame) -> DataFrame:
    """Analysis jobs started, completed and failed per dataset and UTC day."""
    started = (F.col("kind") == "analysis_started") & is_success()
    done = F.col("kind") == "analysis_completed"
    failed = F.col("kind") == "analysis_failed"
    jobs = with_usage_date(events).where(F.col("dataset_id").isNotNull() & (started | done | failed))
    return jobs.groupBy("dataset_id", "usage_date").agg(
        F.count_if(started).cast("long").alias("started"),
        F.count_if(done).cast("long").alias("completed"),
        F.count_if(failed).cast("long").alias("failed"),
    )


_ADMIT_SCHEMA = StructType(
    [
        StructField("event_id", LongType()),
        StructField("client_id", StringType()),
        StructField("route", StringType()),
        StructField("_t", LongType()),
        StructField("in_window", IntegerType()),
        StructField("admitted", BooleanType()),
    ]
)


def _with_runs(reqs: DataFrame) -> DataFrame:
    """Add ``_run``, the time ``_t`` at which a request's run of its client and route began.

    Runs are found within days.  A small table says in which run each day begins.
    """
    keys = ["client_id", "route"]
    day = [*keys, "_day"]
    order = Window.partitionBy(*day).orderBy("_t", "event_id")

    def with_starts(rows: DataFrame) -> DataFrame:
        gap = F.col("_t") - F.lag("_t").over(order)
        return rows.withColumn("_start", F.when(gap > WINDOW_MICROS, F.col("_t")))

    reqs = reqs.withColumn("_day", F.to_date("ts"))
    days = with_starts(reqs.select(*day, "_t", "event_id").repartition(*day)).groupBy(*day).agg(
        F.min("_t").alias("_first"), F.max("_t").alias("_last"), F.max("_start").alias("_start")
    )
    by_day = Window.partitionBy(*keys).orderBy("_day")
    gap = F.col("_first") - F.lag("_last").over(by_day)
    days = days.withColumn("_opens", F.when(gap.isNull() | (gap > WINDOW_MICROS), F.col("_first")))
    earlier = F.last(F.coalesce("_start", "_opens"), ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    days = days.select(*day, F.coalesce("_opens", earlier).alias("_begins_in"))
    so_far = F.max("_start").over(order.rowsBetween(Window.unboundedPreceding, 0))
    runs = with_starts(reqs.repartition(*day)).withColumn("_run", so_far).join(days.hint("shuffle_hash"), day)
    return runs.withColumn("_run", F.coalesce("_run", "_begins_in"))


def rate_limit(events: DataFrame, limits: DataFrame) -> DataFrame:
    """Sliding 60-second admission per client and route; only admitted requests count."""
    reqs = events.where(F.col("kind").isin(*REQUEST_KINDS)).select("event_id", "client_id", "route", "ts", F.unix_micros("ts").alias("_t"))
    lim = limits.select("client_id", F.col("requests_per_minute").alias("_limit"))

    def admit(pdf: pd.DataFrame) -> pd.DataFrame:
        run = pdf.groupby(["client_id", "route", "_run"], sort=False, dropna=False).ngroup().to_numpy()
        order = np.lexsort((pdf["event_id"].to_numpy(), pdf["_t"].to_numpy(), run))
        pdf = pdf.iloc[order]
        counts, ok = [], []
        admitted_ts: deque[int] = deque()
        current = None
        for key, t, limit in zip(run[order].tolist(), pdf["_t"].tolist(), pdf["_limit"].tolist(), strict=True):
            if key != current:
                current = key
                admitted_ts = deque()
            while admitted_ts and admitted_ts[0] < t - WINDOW_MICROS:
                admitted_ts.popleft()
            counts.append(len(admitted_ts))
            ok.append(limit <= 0 or len(admitted_ts) < limit)
            if ok[-1]:
                admitted_ts.append(t)
        return pdf[["event_id", "client_id", "route", "_t"]].assign(in_window=np.array(counts, dtype=np.int32), admitted=np.array(ok, dtype=bool))

    runs = _with_runs(reqs).join(lim, "client_id", "left")
    decided = (
        runs.select("client_id", "route", "_run", "_t", "event_id", F.coalesce("_limit", F.lit(ROLE_DEFAULT_LIMITS["viewer"][0])).alias("_limit"))
        .withColumn("_bucket", F.pmod(F.xxhash64("client_id", "route", "_run"), F.lit(fold_buckets(events))))
        .groupBy("_bucket")
        .applyInPandas(admit, _ADMIT_SCHEMA)
    )
    return decided.select("event_id", "client_id", "route", F.timestamp_micros("_t").alias("ts"), "in_window", "admitted")


_BYTES_SCHEMA = (
    "event_id long, client_id string, _day int, kind string, requests_used long, request_ok boolean, "
    "jobs_used long, bytes_used long, accepted boolean"
)


def quota_check(events: DataFrame, limits: DataFrame, admission: DataFrame) -> DataFrame:
    """Daily request, upload-byte and analysis-job quota decisions, in event order per client-day."""
    reqs = with_usage_date(events.where(F.col("kind").isin(*REQUEST_KINDS))).select(
        "event_id", "client_id", "usage_date", "kind", "ts", "bytes"
    )
    lim = limits.select("client_id", "daily_requests_limit", "daily_upload_bytes_limit", "daily_analysis_jobs_limit")
    defaults = ROLE_DEFAULT_LIMITS["viewer"]
    reqs = (
        reqs.join(lim, "client_id", "left")
        .withColumn("daily_requests_limit", F.coalesce("daily_requests_limit", F.lit(defaults[1])))
        .withColumn("daily_upload_bytes_limit", F.coalesce("daily_upload_bytes_limit", F.lit(defaults[2])))
        .withColumn("daily_analysis_jobs_limit", F.coalesce("daily_analysis_jobs_limit", F.lit(defaults[3])))
        .join(admission.select("event_id", "admitted"), "event_id")
    )
    # A client-day is counted in order by one task; the fold of its uploads needs no other shuffle.
    reqs = reqs.withColumn("_bucket", F.pmod(F.xxhash64("client_id", "usage_date"), F.lit(fold_buckets(events)))).repartition("_bucket")
    order = Window.partitionBy("_bucket", "client_id", "usage_date").orderBy("ts", "event_id")
    job = F.col("kind") == "analysis_started"
    counted = (
        reqs.withColumn("requests_used", (F.row_number().over(order) - 1).cast("long"))
        .withColumn("request_ok", F.col("requests_used") < F.col("daily_requests_limit"))
        .withColumn("_eligible", F.col("admitted") & F.col("request_ok"))
        .withColumn("_jobs_before", F.count_if(job & F.col("_eligible")).over(order.rowsBetween(Window.unboundedPreceding, -1)))
    )
    jobs_used = F.least(F.col("_jobs_before"), F.greatest(F.col("daily_analysis_jobs_limit"), F.lit(0)))

    def fold_bytes(pdf: pd.DataFrame) -> pd.DataFrame:
        """Accept uploads in order while their client-day has bytes left."""
        uploads = np.flatnonzero(pdf["kind"].to_numpy() == "upload")
        some = pdf.iloc[uploads]
        day = some.groupby(["client_id", "_day"], sort=False, dropna=False).ngroup().to_numpy()
        order = np.lexsort((some["requests_used"].to_numpy(), day))
        some = some.iloc[order]
        before, accepted = [], []
        used, current = 0, None
        for key, size, limit, eligible in zip(day[order].tolist(), some["_bytes"].tolist(), some["_limit"].tolist(), some["accepted"].tolist(), strict=True):
            if key != current:
                used, current = 0, key
            before.append(used)
            accepted.append(eligible and used + size <= limit)
            if accepted[-1]:
                used += max(size, 0)
        bytes_used, ok = np.zeros(len(pdf), dtype=np.int64), pdf["accepted"].to_numpy(dtype=bool, copy=True)
        bytes_used[uploads[order]], ok[uploads[order]] = before, accepted
        return pdf.drop(columns=["_bucket", "_bytes", "_limit"]).assign(bytes_used=bytes_used, accepted=ok)

    decided = (
        counted.select(
            "_bucket", "event_id", "client_id", F.unix_date("usage_date").alias("_day"), "kind", "requests_used", "request_ok",
            jobs_used.cast("long").alias("jobs_used"),
            F.coalesce("bytes", F.lit(0)).cast("long").alias("_bytes"),
            F.col("daily_upload_bytes_limit").cast("long").alias("_limit"),
            (F.col("_eligible") & (~job | (F.col("_jobs_before") < F.col("daily_analysis_jobs_limit")))).alias("accepted"),
        )
        .groupBy("_bucket")
        .applyInPandas(fold_bytes, _BYTES_SCHEMA)
    )
    return decided.select(
        "event_id",
        "client_id",
        F.date_from_unix_date("_day").alias("usage_date"),
        "kind",
        "requests_used",
        "request_ok",
        F.when(F.col("kind") == "upload", F.col("bytes_used")).alias("bytes_used"),
        F.when(job, F.col("jobs_used")).alias("jobs_used"),
        "accepted",
    )


__all__ = [
    "analysis_job_counts",
    "daily_usage",
    "effective_limits",
    "quota_check",
    "rate_limit",
    "recent_errors",
    "request_metrics",
]


def analysis_runs(events: DataFrame, datasets: DataFrame) -> DataFrame:
    """Every analysis run of every dataset, and one row for datasets that never had one.

    ``events`` must hold each event_id once.  A dataset has one active run at most, so between two
    ends all accepted starts belong to one run: the first opens it, others join it, and the next end
    closes it.  Counting the ends before each event therefore tells its run, and no event has to
    wait for the decision on an earlier one.
    """
    start = (F.col("kind") == "analysis_started") & F.col("status").between(200, 299)
    end = F.col("kind").isin("analysis_completed", "analysis_failed")
    events = events.where(F.col("dataset_id").isNotNull() & (start | end))
    events = events.select("dataset_id", "event_id", "ts", "client_id", "kind", F.when(end, 1).otherwise(0).alias("_end"))
    ordered = running_sums(rank_in_order(events, ["dataset_id"], ["ts", "event_id"], "_seq"), ["dataset_id"], "_seq", {"_end": "_ends"})
    opens = F.when(F.col("_end") == 0, F.col("_seq"))
    closes = F.when(F.col("_end") == 1, F.col("_seq"))
    runs = ordered.groupBy("dataset_id", "_ends").agg(
        F.min_by(F.struct("client_id", "ts"), opens).alias("_open"),
        F.min_by(F.struct("kind", "ts"), closes).alias("_close"),
        (F.count(opens) - 1).alias("joined_starts"),
    )
    numbered = rank_in_order(runs.where("_open is not null"), ["dataset_id"], ["_ends"], "_run")
    status = F.when(F.col("_close").isNull(), "running").when(F.col("_close.kind") == "analysis_completed", "completed").otherwise("failed")
    found = numbered.select(
        "dataset_id", (F.col("_run") + 1).alias("run"), status.alias("status"), F.col("_open.client_id").alias("client_id"),
        F.col("_open.ts").alias("started_at"), F.col("_close.ts").alias("ended_at"), "joined_starts",
    )
    never = datasets.select("dataset_id").distinct().join(found.select("dataset_id").distinct(), "dataset_id", "left_anti")
    return found.unionByName(
        never.select("dataset_id", F.lit(0).cast("long").alias("run"), F.lit("no_analysis").alias("status"), F.lit(0).cast("long").alias("joined_starts")),
        allowMissingColumns=True,
    )
