"""Profile the fields in raw response bodies to detect schema drift in the upstream API.

This runs Python on the executors because no built-in function traverses JSON of arbitrary depth.
Each task pre-aggregates its own bodies, emitting only one row per field for each batch.
"""

import json
import sys
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tilltune.plans.crawls.pages import OK

# Serialize the helpers below with the task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FIELD_KEY = ("endpoint", "path", "json_type")
_FIELD_COUNTS_SCHEMA = "endpoint STRING, path STRING, json_type STRING, members BIGINT, bodies BIGINT, seen_at TIMESTAMP_NTZ"
_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def profile_response_fields(responses: DataFrame) -> DataFrame:
    """Return the occurrence count, response count and first-seen time per endpoint, field path and JSON type.

    Only successful responses whose body is a single JSON object are counted. Paths have the form
    `tracks.items[].track.id`.
    """
    successful_responses = responses.filter(
        (col("status") == OK) & col("body").isNotNull()
    )
    return (
        successful_responses.select("response_id", "endpoint", "fetched_at", "body")
        .dropDuplicates(["response_id"])
        .mapInArrow(_count_fields, _FIELD_COUNTS_SCHEMA)
        .groupBy(*_FIELD_KEY)
        .agg(
            F.sum("members").alias("occurrences"),
            F.sum("bodies").alias("responses"),
            F.min("seen_at").alias("first_seen_at"),
        )
    )


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        field_stats = {}
        endpoints = batch["endpoint"].to_pylist()
        timestamps = batch["fetched_at"].to_pylist()
        for endpoint, fetched_at, body in zip(
            endpoints, timestamps, batch["body"], strict=True
        ):
            for (path, value_type), count in _count_members(body.as_py()).items():
                occurrences, response_count, first_seen_at = field_stats.get(
                    (endpoint, path, value_type), (0, 0, fetched_at)
                )
                field_stats[endpoint, path, value_type] = (
                    occurrences + count,
                    response_count + 1,
                    min(first_seen_at, fetched_at),
                )
        rows = [
            (
                endpoint,
                path.encode(errors="replace").decode(),
                _JSON_TYPES[value_type],
                *stats,
            )
            for (endpoint, path, value_type), stats in field_stats.items()
        ]
        if rows:
            yield pa.record_batch(
                [*map(list, zip(*rows, strict=True))],
                [*_FIELD_KEY, "members", "bodies", "seen_at"],
            )


def _parse_json(body: str) -> object:
    # `int` rejects NaN and Infinity, which Python accepts by default even though they are not valid JSON.
    decoder = json.JSONDecoder(parse_int=float, parse_constant=int)
    try:
        return decoder.decode(body)
    except RecursionError:
        # The C scanner is limited by the native stack; the Python scanner only by the recursion limit.
        decoder.scan_once, original_limit = (
            json.scanner.py_make_scanner(decoder),
            sys.getrecursionlimit(),
        )
    sys.setrecursionlimit(original_limit + 2 * (body.count("{") + body.count("[")))
    try:
        return decoder.decode(body)
    finally:
        sys.setrecursionlimit(original_limit)


def _count_members(body: str) -> Counter[tuple[str, type]]:
    """Count the body's object members by path and type. The result is empty unless the body is a JSON object."""
    try:
        root = _parse_json(body)
    except ValueError:
        return Counter()
    members = []
    stack = (
        [(name, value, True) for name, value in root.items()]
        if type(root) is dict
        else []
    )
    while stack:
        path, value, is_member = stack.pop()
        value_type = type(value)
        if is_member:
            members.append((path, value_type))
        if value_type is dict:
            stack += [(f"{path}.{name}", child, True) for name, child in value.items()]
        elif value_type is list:
            stack += [(f"{path}[]", element, False) for element in value]
    return Counter(members)
