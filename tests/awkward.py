"""Generate a small random dataset dense in the edge cases that the schemas allow.

Values are drawn from small pools, so ties and duplicates are common. All text and all corrupted
response bodies are synthetic.
"""

import json
from datetime import datetime, timedelta
from random import Random

from tests import builders as build

EDGE_CASE_TEXTS = (
    *(
        None,
        "",
        " ",
        "null",
        "plain",
        " padded ",
        "one\ntwo",
        "a\r\nb",
        "end\r",
        "\n",
        "tab\there",
    ),
    "e\N{COMBINING ACUTE ACCENT}",
    *(
        'say "hola", niño',
        '"',
        '""',
        "back\\slash\\",
        "\\n",
        "#1",
        "<b>&</b>",
        "é",
        "￮",
        "😀",
    ),
)
# Year, month and week boundaries, and times in daylight saving gaps or overlaps in some time zones.
PURCHASE_TIMES = (
    *(
        "2016-12-31 23:59:59.999999",
        "2017-01-01",
        "2017-01-02",
        "2017-01-31 23:59:59",
        "2017-02-01",
    ),
    *(
        "2017-02-18 23:30",
        "2017-03-12 02:30",
        "2017-10-15 00:30",
        "2017-11-01",
        "2017-11-30 23:59:59.999999",
    ),
    *(
        "2017-12-01",
        "2017-12-31 23:59:59.999999",
        "2018-01-01",
        "2016-10-03",
        "2018-04-01",
        None,
    ),
)
ADDED_TIMES = (
    *(
        "2023-01-31T08:00:00Z",
        "2023-02-01T23:59:59Z",
        "1970-01-01T00:00:00Z",
        "2024-02-29T00:00:00Z",
    ),
    *(
        "2023-02-29T00:00:00Z",
        "2023-01-31T24:00:00Z",
        "2023-01-31T08:00:60Z",
        "2023-1-31T08:00:00Z",
    ),
    *("2023-01-31T08:00:00Z\n", "0000-01-01T00:00:00Z", "2023-01-31", "", None),
)
STATUSES = (*["delivered"] * 12, "Delivered", "delivered ", "canceled", "", None)
SELLERS = (*["big"] * 8, *["mid"] * 3, *[None] * 3, "", "S", "s", "é", "😀", "￮")
PRICES = (
    "10.00",
    "10.00",
    "10.00",
    "0.00",
    "0.01",
    "-5.00",
    "99.90",
    "123456789.12",
    None,
)
PRODUCT_CATEGORIES = ("a", "a", "A", "a ", "b", "é", "😀", "￮", "", None, None)
CATEGORIES = (
    "latin",
    "latin",
    "latin",
    "Latin",
    "pop",
    "007",
    "a/b=c%",
    "",
    "música 😀",
)
PLAYLISTS = ("", "L", "l", "é", "😀", "￮", *(f"L{number}" for number in range(14)))
MALFORMED_CURSORS = (
    "",
    "?offset=2",
    "x?limit=2",
    "x?offset=&limit=2",
    "x?offset=1234567890&limit=2",
    "x#?offset=2",
)
CURSOR_TEMPLATES = (
    "https://api.example/x?offset={0}&limit=2",
    "not a url?limit=02&tz_offset=9&offset={0}&offset=0#limit=x",
    "?q=a?b&offset=00{0}&limit=0",
)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    return (
        _generate_marketplace_tables(rng)
        | _generate_archive_tables(rng)
        | _generate_crawl_tables(rng)
    )


def _generate_marketplace_tables(rng: Random) -> dict[str, list[dict]]:
    choice = rng.choice

    def random_purchase_time() -> str | None:
        if rng.random() < 0.25:
            return choice(PURCHASE_TIMES)
        return str(
            datetime(
                2017,
                choice((1, 2, 4, 8, 9, 10, 11, 11, 12)),
                rng.randint(1, 28),
                choice((0, 12)),
            )
        )

    def random_load_time() -> str:
        return str(
            datetime(2017, 10, 12, 0, 30)
            + timedelta(days=rng.randrange(6), microseconds=choice((0, 0, 1)))
        )

    order_ids = [f"o{number}" for number in range(640)]
    product_ids = [None, *"0123456789abcdefghijklm"]
    items = [
        build.order_item(
            choice(order_ids),
            rng.randint(1, 3),
            choice(product_ids),
            choice(SELLERS),
            choice(PRICES),
            random_load_time(),
        )
        for _ in range(1300)
    ]
    updates = [
        build.order_update(
            update_id,
            choice(order_ids[-60:] + order_ids[:1] * 30),
            choice(("insert", "update", "update", "delete", "Delete")),
            random_load_time(),
            random_purchase_time(),
            choice(STATUSES),
        )
        for update_id in range(-20, 200)
    ]
    return {
        "shop_orders": [
            build.order(
                order_id, random_purchase_time(), choice(STATUSES), random_load_time()
            )
            for order_id in order_ids[:-20]
        ],
        "order_items": items + rng.sample(items, 60),
        "products": [
            build.product(product_id, choice(PRODUCT_CATEGORIES))
            for product_id in "0123456789abcdefghijXY"
        ],
        "order_updates": updates + rng.sample(updates, 30),
    }


def _generate_item(rng: Random, corruption_rate: float) -> dict | None:
    """Generate a playlist item with track attributes seeded by track ID, corrupted with probability `corruption_rate`."""
    track_number = min(rng.randrange(30), rng.randrange(30))
    track_rng = Random(track_number)
    artist_ids = [
        f"a{track_number // 2 + track_rng.randrange(2)}"
        for _ in range(track_rng.randrange(4))
    ]
    row = build.item(
        f"t{track_number}" if track_number else "",
        *artist_ids,
        name=track_rng.choice(EDGE_CASE_TEXTS),
        popularity=track_number % 7,
    )
    row["added_at"] = rng.choice(ADDED_TIMES)
    if rng.random() < 0.1:
        edge_case_artist = rng.choice(
            [
                None,
                {
                    "id": rng.choice([None, "", "a0"]),
                    "name": rng.choice(EDGE_CASE_TEXTS),
                },
            ]
        )
        row["track"]["artists"] = rng.choice(
            [None, [], [edge_case_artist], [edge_case_artist, *row["track"]["artists"]]]
        )
    if rng.random() < corruption_rate:
        row["track"] |= {rng.choice(["id", "album", "popularity", "uri"]): None}
        row = rng.choice([row, row, None, row | {"track": None}])
    return row


def _generate_playlist_entry(rng: Random, playlist_id: str | None) -> dict:
    fields = {
        "name": rng.choice(EDGE_CASE_TEXTS),
        "description": rng.choice(EDGE_CASE_TEXTS),
        "snapshot_id": _generate_snapshot_id(rng),
    }
    row = build.playlist_entry(playlist_id, rng.choice([None, 0, 3, 8]), **fields)
    return row | {"tracks": None} if rng.random() < 0.1 else row


def _generate_snapshot_id(rng: Random) -> str | None:
    return rng.choice(["v1", "v1", "v1", "V1", "", None])


def _generate_followers(rng: Random) -> dict | None:
    return rng.choice(
        [None, *({"total": total} for total in (None, 0, 5, 5, 7, 2**40))]
    )


def _generate_archive_tables(rng: Random) -> dict[str, list[dict]]:
    templates = [
        [_generate_item(rng, 0) for _ in range(length)] for length in (3, 8, 8, 14, 14)
    ]
    listings, docs = [], []
    for entry_id in range(260):
        crawl_id = rng.randrange(40)
        fetched_at = datetime(2023, 5, 1) + timedelta(
            days=crawl_id // 3 * 4, microseconds=-rng.randrange(2)
        )
        metadata = {"crawl_id": crawl_id, "fetched_at": fetched_at}
        playlist_id = rng.choice(PLAYLISTS[: 5 + crawl_id])
        doc_id = (entry_id - 50) ** 7
        fields = (
            _generate_playlist_entry(rng, playlist_id if rng.random() < 0.95 else None)
            | metadata
        )
        listings.append(
            build.listing_row(
                entry_id, None, CATEGORIES[crawl_id % len(CATEGORIES)], **fields
            )
        )
        items = [
            row if rng.random() < 0.93 else _generate_item(rng, 0.2)
            for row in rng.choice(templates)
        ]
        tracks = rng.choice(
            [{"items": items}] * 17 + [None, {"items": None}, {"items": []}]
        )
        fields = {
            "tracks": tracks,
            "snapshot_id": _generate_snapshot_id(rng),
            "followers": _generate_followers(rng),
        }
        if rng.random() < 0.9:
            docs.append(
                build.playlist_document(doc_id, playlist_id, None, **fields, **metadata)
            )
    return {"playlist_listings": listings, "playlist_docs": docs}


def _generate_crawl_tables(rng: Random) -> dict[str, list[dict]]:
    runs, responses = [], []
    for crawl_id in range(36):
        category_id, corruption_rate = rng.choice(CATEGORIES), rng.choice(
            [0, 0, 0.03, 0.25]
        )
        runs.append(build.run(crawl_id, category_id, day=crawl_id % 5))
        listed_ids = rng.choices(PLAYLISTS, k=rng.randrange(6))
        entries = [
            (
                _generate_playlist_entry(rng, playlist_id)
                if rng.random() >= corruption_rate
                else None
            )
            for playlist_id in listed_ids
        ]
        requests = _generate_pages(
            rng, "category", category_id, entries, corruption_rate
        )
        for playlist_id in dict.fromkeys([*listed_ids, rng.choice(PLAYLISTS)]):
            items = [
                _generate_item(rng, corruption_rate / 4)
                for _ in range(rng.choice([0, 1, 3, 9, 20]))
            ]
            requests += _generate_pages(
                rng,
                "playlist",
                playlist_id,
                items + [None] * (rng.random() < 0.1),
                corruption_rate,
            )
        for endpoint, resource_id, offset, body in requests:
            for text, status in _generate_request_attempts(rng, endpoint, body):
                fetched_at = build.CRAWL_START + timedelta(
                    minutes=7 * crawl_id, seconds=rng.randrange(4) * 15
                )
                fields = {
                    "crawl_id": crawl_id,
                    "status": status,
                    "retry_after": rng.choice([None, 0, 15, 16]),
                }
                row = build.response(
                    len(responses), endpoint, resource_id, offset, text, **fields
                )
                responses.append(
                    row
                    | {
                        "fetched_at": fetched_at
                        + timedelta(microseconds=rng.randrange(2))
                    }
                )
    responses.append(
        build.response(-1, "search", "latin", 0, build.page_body("items", []))
    )
    return {
        "crawl_runs": [*runs[1:], build.run(99)],
        "api_responses": responses + rng.sample(responses, 40),
    }


def _generate_pages(
    rng: Random,
    first_endpoint: str,
    resource_id: str,
    elements: list,
    corruption_rate: float,
) -> list[tuple]:
    """Paginate a list with random page sizes, injecting missing pages, wrong offsets and bad cursors."""
    pages, offset, remaining = [], 0, elements
    while remaining or not offset:
        page_size = rng.choice([0, 1, 2, 2, 2, 5])
        endpoint = (
            "items" if offset and first_endpoint == "playlist" else first_endpoint
        )
        page_items = remaining[:page_size]
        remaining = remaining[page_size:]
        next_cursor = (
            rng.choice(CURSOR_TEMPLATES).format(offset + 50) if remaining else None
        )
        if rng.random() < corruption_rate:
            next_cursor = rng.choice(
                [
                    rng.choice(MALFORMED_CURSORS),
                    *[build.cursor(50 * rng.randrange(9))] * 4,
                ]
            )
        body = build.page_body(
            endpoint,
            page_items,
            next_cursor,
            snapshot_id=_generate_snapshot_id(rng),
            followers=_generate_followers(rng),
        )
        if rng.random() >= corruption_rate / 3:
            pages.append(
                (
                    endpoint,
                    resource_id,
                    offset,
                    body | {"extra": rng.choice([1.5, "1", [[{"a.b": {}}]]])},
                )
            )
        if rng.random() < corruption_rate / 3:
            extra_endpoint = rng.choice([first_endpoint, "items"])
            pages.append(
                (
                    extra_endpoint,
                    resource_id,
                    rng.choice([-50, 0, 25]),
                    build.page_body(extra_endpoint, page_items, next_cursor),
                )
            )
        offset += 50
    return pages


def _generate_request_attempts(
    rng: Random, endpoint: str, body: dict
) -> list[tuple[str | None, int | None]]:
    """Generate (text, status) responses for one request, where the last valid response contains `body`."""
    text = json.dumps(
        body, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )
    failures = [
        (
            json.dumps({"error": {"message": rng.choice(EDGE_CASE_TEXTS)}}),
            rng.choice([429, 429, 500]),
        ),
        *(
            (invalid_body, 200)
            for invalid_body in (
                text[:-1],
                text[:20],
                text + text,
                f"[{text}]",
                "{}",
                "null",
                "",
                None,
            )
        ),
        *(
            ("<html>", 502),
            ('{"error": {"message": "cut"}', 503),
            (None, None),
            (text, None),
            (text, 404),
        ),
        (json.dumps(build.page_body(endpoint, None)), 200),
    ]
    superseded = [
        (json.dumps(build.page_body(endpoint, [None] * rng.randrange(4), "stale")), 200)
    ]
    earlier_attempts = rng.choices(
        failures + failures[:1] * 5 + superseded * 4, k=rng.choice([0, 0, 0, 1, 4])
    )
    return [
        *earlier_attempts,
        (text, 200),
        *rng.choices(failures, k=rng.choice([0, 0, 0, 0, 1])),
    ]
