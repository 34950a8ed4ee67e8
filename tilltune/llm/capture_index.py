"""Build a globally sorted web capture index with an external merge sort, and derive per-URL history.

Tasks sort their captures into runs and range-partition each run on shared, sampled boundary keys. Each
key range forms one shard, whose segments a single task merges with a loser tree. Sort keys include the
timestamp and record location, so even the captures of a single hot URL can span multiple shards.
"""

import itertools
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    when,
    xxhash64,
)

from tilltune.llm import ragged
from tilltune.llm.frames import repartition_for_compute, unnest_columns, nest_columns
from tilltune.llm.tasks import prepare_executors
from tilltune.operators.windows import SlicedWindow
from tilltune.sources.scratch import materialize, releases_scratch

_URL_PATTERN = r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#:]*)([^/?#]*)([^?#]*)\??([^#]*)"
_SAMPLES_PER_SHARD = 16
_MAX_RUN_BYTES = 32 << 20


def url_key(url: Column) -> Column:
    """Canonicalize the URL to a lowercase SURT-style key, such as `org,example)/a?x=1`, so that URLs sort by site.

    Drops the scheme, user info, `www`, default ports, fragment and trailing slash, and sorts query parameters.
    """
    normalized_url = regexp_replace(
        lower(coalesce(url, lit(""))), r"[\x00-\x20]", "%20"
    )
    host, port, path, query = (
        regexp_extract(normalized_url, _URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    return concat(
        array_join(reverse(split(host, r"\.")), ","),
        regexp_replace(port, "^:(80|443)$", ""),
        lit(")/"),
        regexp_replace(path, "^/|/$", ""),
        when(
            query != "",
            concat(lit("?"), array_join(sort_array(split(query, "&")), "&")),
        ).otherwise(""),
    )


@releases_scratch
def capture_index(
    records: DataFrame, captures_per_shard: int = 50_000, max_shards: int = 50_000
) -> DataFrame:
    """Index the response and revisit records from `read_warc`, adding `url_key`, `shard` and `slot`.

    Shard and slot order records by URL key, then timestamp (nulls first), record id and archive location.
    Duplicates are preserved, null URLs are treated as empty, and payloads are dropped.
    Shard size grows to stay within `max_shards`, which bounds the number of keys sampled and broadcast.
    """
    prepare_executors(records.sparkSession)
    captures = records.filter(col("record_type").isin("response", "revisit")).drop(
        "payload"
    )
    timestamp = coalesce(col("fetched_at").cast("string"), lit(""))
    sort_key = concat_ws(
        " ", "url_key", timestamp, "record_id", "archive", lpad("offset", 20, "0")
    )
    keyed_df = materialize(
        nest_columns(
            captures.withColumn("url_key", url_key(col("url"))),
            key=sort_key.cast("binary"),
        )
    )

    samples_per_shard = min(_SAMPLES_PER_SHARD, captures_per_shard)
    sample_modulus = (
        max(captures_per_shard, keyed_df.count() // max_shards) // samples_per_shard
    )
    sampled_df = keyed_df.select("key").filter(
        pmod(xxhash64("key"), lit(sample_modulus)) == 0
    )
    sampled_keys = sorted(bytes(row.key) for row in sampled_df.collect())
    boundaries = records.sparkSession.sparkContext.broadcast(
        sampled_keys[samples_per_shard::samples_per_shard]
    )

    shard = lit(None).cast("int").alias("shard")
    slot = lit(None).cast("long").alias("slot")
    segment_schema = keyed_df.select(
        shard, array("key").alias("keys"), array("row").alias("rows")
    ).schema
    segments = keyed_df.mapInArrow(
        lambda batches: (
            _partition_run(run, boundaries.value) for run in _build_sorted_runs(batches)
        ),
        segment_schema,
    )
    merged_df = (
        repartition_for_compute(segments, "shard")
        .groupBy("shard")
        .applyInArrow(_merge_shard_runs, keyed_df.select("row", shard, slot).schema)
    )
    return materialize(unnest_columns(merged_df, "shard", "slot"))


def add_capture_history(index: DataFrame) -> DataFrame:
    """Add a 1-based `visit` number per URL key and whether the payload `changed` since the previous capture."""
    window = SlicedWindow(["url_key"], ["slot"])
    entries = nest_columns(
        index,
        **{name: col(name) for name in ("url_key", "shard", "slot", "payload_digest")},
    )
    visits = window.with_columns(
        window.cut_at(entries, col("shard")), previous=["payload_digest"], visit=lit(1)
    )
    changed = col("payload_digest") != col("previous.payload_digest")
    return unnest_columns(visits.withColumn("changed", changed), "visit", "changed")


def merge_runs[Item](runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """K-way merge sorted runs with a loser tree, using one comparison per level for each item.

    Run r is leaf k + r of a binary tree whose internal nodes store the losing run of each comparison. When
    the winning run advances, only the comparisons on its path to the root are repeated.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    k = len(iterators)

    def compare_runs(left: int, right: int) -> tuple[int, int]:
        left_wins = heads[right] is None or (
            heads[left] is not None and heads[left] <= heads[right]
        )
        return (left, right) if left_wins else (right, left)

    winners = [0] * k + list(range(k))
    losers = [0] * k
    for node in range(k - 1, 0, -1):
        winners[node], losers[node] = compare_runs(
            winners[2 * node], winners[2 * node + 1]
        )
    winner = winners[1] if k else None
    while k and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = k + winner
        while node := node // 2:
            winner, losers[node] = compare_runs(winner, losers[node])


def _build_sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Buffer a task's captures and yield sorted runs of bounded size."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _MAX_RUN_BYTES:
            yield pa.Table.from_batches(buffer).sort_by("key")
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer).sort_by("key")


def _partition_run(run: pa.Table, boundaries: Sequence[bytes]) -> pa.RecordBatch:
    """Range-partition a sorted run into segments, returning one row per shard it overlaps."""
    shards, starts = np.unique(
        [bisect_left(boundaries, key) for key in run["key"].to_pylist()],
        return_index=True,
    )
    keys, rows = (
        ragged.to_list_array(run[name].combine_chunks(), np.append(starts, len(run)))
        for name in ("key", "row")
    )
    return pa.record_batch(
        {"shard": shards.astype(np.int32), "keys": keys, "rows": rows}
    )


def _merge_shard_runs(pieces: pa.Table) -> pa.Table:
    runs = pieces["keys"].to_pylist()
    rows = pieces["rows"].combine_chunks().flatten()
    starts = itertools.accumulate(map(len, runs), initial=0)
    indexed_runs = [
        zip(run, itertools.count(start))
        for run, start in zip(runs, starts, strict=False)
    ]
    sort_indices = [row_index for _, row_index in merge_runs(indexed_runs)]
    shard = pa.repeat(pieces["shard"][0], len(sort_indices))
    return pa.table(
        {
            "row": rows.take(sort_indices),
            "shard": shard,
            "slot": np.arange(len(sort_indices)),
        }
    )
