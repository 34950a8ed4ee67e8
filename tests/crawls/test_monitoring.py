"""Test cursor traversal, rate limit auditing and field profiling on cases that random data rarely covers."""

from datetime import timedelta
from random import Random

from tests import builders as build
from tests.comparison import assert_rows_equal
from tilltune.plans.crawls import census, chains, health, pages
from tilltune.sources.scratch import materialize


def follow_cursors(next_offsets):
    """Follow one listing's cursors page by page, as the crawler does."""
    visited = [0]
    while (
        next_offset := next_offsets[visited[-1]]
    ) in next_offsets and next_offset not in visited:
        visited.append(next_offset)
    outcome = {None: "complete", "x": "bad_cursor"}.get(
        next_offset, "loop" if next_offset in visited else "missing"
    )
    return outcome, len(visited), 2 * len(visited), visited[-1]


def test_traversal_handles_cyclic_broken_and_long_page_chains(table):
    rng = Random(2)
    listings = [
        {
            offset: rng.choice([offset + 1] * 9 + [None, "x", *range(7)])
            for offset in range(6)
        }
        for _ in range(150)
    ]
    long_chain = [0, *rng.sample(range(1, 400), 150)]
    listings += [
        dict(zip(long_chain, [*long_chain[1:], end], strict=True))
        for end in (None, long_chain[40])
    ]
    requests = [
        (str(resource_id), *link)
        for resource_id, next_offsets in enumerate(listings)
        for link in next_offsets.items()
    ]
    responses = []
    for resource_id, offset, next_offset in requests:
        body = build.page_body(
            "category",
            [None, None],
            None if next_offset is None else build.cursor(next_offset),
        )
        responses.append(
            build.response(len(responses), "category", resource_id, offset, body)
        )
    traversals = chains.traverse_page_chains(
        materialize(pages.scan_page_metadata(table("api_responses", responses)))
    )
    assert_rows_equal(
        traversals,
        [
            (1, "category", str(resource_id), *follow_cursors(next_offsets))
            for resource_id, next_offsets in enumerate(listings)
        ],
    )


def test_rate_limit_audit_counts_bursts_across_window_boundaries(table):
    rng = Random(4)
    call_times = [
        timedelta(seconds=rng.randrange(100), microseconds=rng.randrange(2))
        for _ in range(400)
    ]
    calls = [
        build.response(
            response_id, "items", "L1", 0, None, fetched_at=build.CRAWL_START + time
        )
        for response_id, time in enumerate(call_times)
    ]
    window_counts = [
        sum(
            timedelta(0) <= time - other < timedelta(seconds=30) for other in call_times
        )
        for time in call_times
    ]
    over_limit = sum(count > 100 for count in window_counts)
    assert 0 < over_limit < 400
    audit = health.rate_limit_audit(table("api_responses", calls + calls[:50]))
    assert_rows_equal(audit, [(1, "items", 400, max(window_counts), over_limit, 0)])


def test_field_profiling_traverses_nested_arrays_and_skips_invalid_or_non_object_json(
    table,
):
    # All but the first two bodies are deliberately corrupted for the test.
    bodies = [
        '{"a": [[{"B": 1}, {"B": 2e400}], {"": null}, 3]}',
        '{"\\u0061": true, "big": ' + "9" * 5000 + "}",
        *('{"a": NaN}', '{"a": 1} x', '[{"a": 1}]', "[" * 100_000),
    ]
    responses = [
        build.response(response_id, "items", "L1", 0, body)
        for response_id, body in enumerate(bodies)
    ]
    fields = census.profile_response_fields(table("api_responses", responses * 2))
    assert_rows_equal(
        fields.select("path", "json_type", "occurrences", "responses"),
        [
            ("a", "array", 1, 1),
            ("a", "boolean", 1, 1),
            ("a[][].B", "number", 2, 1),
            ("a[].", "null", 1, 1),
            ("big", "number", 1, 1),
        ],
    )


def test_field_profiling_handles_deeply_nested_json(table):
    body = '{"a": ' + "[" * 20_000 + '{"b": 1}' + "]" * 20_000 + "}"
    fields = census.profile_response_fields(
        table("api_responses", [build.response(1, "items", "L1", 0, body)])
    )
    assert_rows_equal(
        fields.select("path", "json_type"),
        [("a", "array"), ("a" + "[]" * 20_000 + ".b", "number")],
    )
