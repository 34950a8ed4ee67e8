"""Crawler and API health metrics: errors, retries and request rates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    make_dt_interval,
    pmod,
    when,
)

from tilltune.functions.dates import MICROS_PER_SECOND, epoch_micros
from tilltune.functions.numbers import float_ratio, null_to_zero
from tilltune.functions.strict_json import json_extract
from tilltune.operators.joins import semi_join
from tilltune.operators.keys import latest_per_key
from tilltune.operators.windows import SlicedWindow
from tilltune.plans.crawls.faults import MISSING_DATA_FAULTS
from tilltune.plans.crawls.pages import OK, REQUEST_KEY, THROTTLED, has_failed
from tilltune.sources.schemas import ERROR_BODY

# The crawler's client-side rate limit: 100 calls per 30 seconds on each endpoint.
CALL_LIMIT, LIMIT_SECONDS = 100, 30

_COUNT_COLUMNS = ("responses", "failures", "throttled")


def error_responses(responses: DataFrame) -> DataFrame:
    """Return the deduplicated failed responses, with the error `message` from the body if present."""
    message = json_extract(col("body"), ERROR_BODY, "error", "message").alias("message")
    return (
        _filter_failed_responses(responses)
        .select("response_id", *REQUEST_KEY, "status", "fetched_at", message)
        .distinct()
    )


def request_retry_outcomes(responses: DataFrame) -> DataFrame:
    """Summarize attempts, failures, recovery time and early retries for each request that failed at least once.

    A retry is early if it follows a throttled attempt before that attempt's `retry_after` has elapsed.
    """
    attempts = semi_join(
        responses, _filter_failed_responses(responses), REQUEST_KEY
    ).select(
        *REQUEST_KEY,
        "response_id",
        epoch_micros(col("fetched_at")).alias("at"),
        has_failed().alias("failed"),
        _retry_after_seconds(),
    )
    window = SlicedWindow(REQUEST_KEY, ["at", "response_id"])
    attempts = window.with_columns(
        window.cut(attempts.distinct()), previous=["at", "failed", "advised_wait"]
    )
    attempt_ts, failed = col("at"), col("failed")
    recovery_micros = F.min(when(col("previous.failed") & ~failed, attempt_ts)) - F.min(
        when(failed, attempt_ts)
    )
    is_early = (
        attempt_ts - col("previous.at")
        < col("previous.advised_wait") * MICROS_PER_SECOND
    )
    return attempts.groupBy(*REQUEST_KEY).agg(
        count("*").alias("attempts"),
        count_if(failed).alias("failures"),
        call_function("div", recovery_micros, lit(1000)).alias("recovery_ms"),
        count_if(is_early).alias("early_retries"),
    )


def retry_work_list(
    faults: DataFrame, responses: DataFrame, max_backoff: int = 3600
) -> DataFrame:
    """Return the requests for data that `faults.find_faults` reports missing, with their earliest retry times.

    An invalid cursor has no target, so the page containing it is refetched instead.
    Exponential backoff from the last attempt starts at one second and doubles with every attempt, up to
    `max_backoff` seconds. If the last attempt was throttled, the delay is at least its `retry_after`.
    `not_before` is null for requests that were never attempted.
    """
    missing = faults.filter(col("fault").isin(*MISSING_DATA_FAULTS))
    has_no_target = col("page_offset").isNull()
    bad_cursor_responses = semi_join(
        responses, missing.filter(has_no_target), ["response_id"]
    )
    retry_requests = (
        missing.filter(~has_no_target)
        .select(*REQUEST_KEY)
        .union(bad_cursor_responses.select(*REQUEST_KEY))
        .distinct()
    )
    attempts = semi_join(responses, retry_requests, REQUEST_KEY).select(
        *REQUEST_KEY, "fetched_at", "response_id", _retry_after_seconds()
    )
    last_attempts = latest_per_key(
        attempts.distinct(),
        REQUEST_KEY,
        ["fetched_at", "response_id"],
        count("*").alias("attempts"),
    )
    backoff = least(F.pow(lit(2), col("attempts") - 1), lit(max_backoff)).cast("long")
    not_before = col("fetched_at") + make_dt_interval(
        secs=greatest(backoff, "advised_wait")
    )
    return retry_requests.join(last_attempts, list(REQUEST_KEY), "left").select(
        *REQUEST_KEY,
        null_to_zero("attempts").alias("attempts"),
        not_before.alias("not_before"),
    )


def rolling_call_counts(
    responses: DataFrame, window_seconds: int = LIMIT_SECONDS
) -> DataFrame:
    """Count `calls` and `throttled` calls per crawl, endpoint and timestamp, with the rolling count as `load`.

    Timestamps are bucketed by `window_seconds`. The load is the current bucket's running total plus the
    previous bucket's calls at a later offset (`phase`), so no window partition covers more than two buckets.
    """
    window_micros = window_seconds * MICROS_PER_SECOND
    call_counts = (
        responses.select("response_id", "crawl_id", "endpoint", "fetched_at", "status")
        .distinct()
        .groupBy("crawl_id", "endpoint", epoch_micros(col("fetched_at")).alias("at"))
        .agg(
            count("*").alias("calls"),
            count_if(col("status") == THROTTLED).alias("throttled"),
        )
        .withColumn("phase", pmod("at", lit(window_micros)))
        .withColumn("delay", explode(lit([0, window_micros])))
        .withColumn("span", col("at") - col("phase") + col("delay"))
    )
    bucket_window = Window.partitionBy("crawl_id", "endpoint", "span")
    calls = col("calls")
    is_current_bucket = col("delay") == 0
    previous_total = F.sum(when(is_current_bucket, 0).otherwise(calls)).over(
        bucket_window
    )
    running_delta = F.sum(when(is_current_bucket, calls).otherwise(-calls)).over(
        bucket_window.orderBy("phase")
    )
    rolling_counts = call_counts.withColumn(
        "load", previous_total + running_delta
    ).filter(is_current_bucket)
    return rolling_counts.select("crawl_id", "endpoint", "calls", "throttled", "load")


def rate_limit_audit(
    responses: DataFrame, limit: int = CALL_LIMIT, window_seconds: int = LIMIT_SECONDS
) -> DataFrame:
    """Report total calls, peak rolling load, calls over the limit and throttled calls per crawl and endpoint."""
    return (
        rolling_call_counts(responses, window_seconds)
        .groupBy("crawl_id", "endpoint")
        .agg(
            F.sum("calls").alias("calls"),
            F.max("load").alias("peak_load"),
            F.sum(when(col("load") > limit, col("calls")).otherwise(0)).alias(
                "calls_over_limit"
            ),
            F.sum("throttled").alias("throttled"),
        )
    )


def throttling_by_load(
    responses: DataFrame, bucket_size: int = 10, window_seconds: int = LIMIT_SECONDS
) -> DataFrame:
    """Compute the throttle rate per endpoint and load bucket. A sharp rise indicates the API's actual rate limit."""
    return (
        rolling_call_counts(responses, window_seconds)
        .groupBy(
            "endpoint",
            (ceil(col("load") / bucket_size) * bucket_size).alias("load_up_to"),
        )
        .agg(F.sum("calls").alias("calls"), F.sum("throttled").alias("throttled"))
        .withColumn("throttle_rate", float_ratio("throttled", "calls"))
    )


def hourly_error_rates(responses: DataFrame) -> DataFrame:
    """Aggregate responses, failures and throttling per endpoint over one-hour windows that slide every 15 minutes.

    `responses` must be deduplicated. Counts are pre-aggregated into 15-minute buckets, so only the
    aggregates are exploded into the overlapping windows.
    """
    bucket_counts = responses.groupBy(
        F.window("fetched_at", "15 minutes").alias("quarter"), "endpoint"
    ).agg(
        count("*").alias("responses"),
        count_if(has_failed()).alias("failures"),
        count_if(col("status") == THROTTLED).alias("throttled"),
    )
    bucket_start = col("quarter.start")
    slide = expr("INTERVAL 15 MINUTES")
    partial_counts = bucket_counts.withColumn(
        "window_start", explode(array(*(bucket_start - slide * n for n in range(4))))
    )
    return add_error_rates(partial_counts)


def add_error_rates(parts: DataFrame) -> DataFrame:
    """Sum partial aggregates from `hourly_error_rates` and compute the failure rate."""
    totals = parts.groupBy("window_start", "endpoint").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    return totals.withColumn("failure_rate", float_ratio("failures", "responses"))


def _retry_after_seconds() -> Column:
    return when(col("status") == THROTTLED, col("retry_after").cast("long")).alias(
        "advised_wait"
    )


def _filter_failed_responses(responses: DataFrame) -> DataFrame:
    return responses.filter(col("status").isNull() | (col("status") != OK))
