"""Helpers for building input rows and writing them as tables. All IDs, names and URLs are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tilltune.sources.schemas import TABLES

CRAWL_START = datetime(2023, 6, 26)


def at(text: str | None) -> datetime | None:
    return datetime.fromisoformat(text) if text else None


def order(
    order_id: str,
    purchased_at: str | None,
    status: str | None = "delivered",
    loaded: str = "2018-01-01",
) -> dict:
    return {
        "order_id": order_id,
        "order_purchase_timestamp": at(purchased_at),
        "order_status": status,
        "loaded_at": at(loaded),
    }


def order_item(
    order_id: str,
    order_item_id: int = 1,
    product: str | None = "pa",
    seller: str | None = "s1",
    price: int | str | None = 10,
    loaded: str = "2018-01-01",
) -> dict:
    return {
        "order_id": order_id,
        "order_item_id": order_item_id,
        "product_id": product,
        "seller_id": seller,
        "price": None if price is None else Decimal(price),
        "loaded_at": at(loaded),
    }


def product(product_id: str, category: str | None) -> dict:
    return {"product_id": product_id, "product_category_name": category}


def order_update(
    update_id: int,
    order_id: str,
    change_type: str,
    changed_at: str,
    purchased_at: str | None = None,
    status: str | None = None,
) -> dict:
    return {
        "update_id": update_id,
        "order_id": order_id,
        "change_type": change_type,
        "order_purchase_timestamp": at(purchased_at),
        "order_status": status,
        "changed_at": at(changed_at),
    }


def item(
    track_id: str | None, *artist_ids: str, added_at: str | None = None, **attributes
) -> dict:
    track = {
        "id": track_id,
        "name": f"Track {track_id}",
        "popularity": 50,
        "uri": f"track:{track_id}",
        "album": {"album_type": "album"},
        "artists": [
            {"id": artist_id, "name": f"Artist {artist_id}"} for artist_id in artist_ids
        ],
    }
    return {"added_at": added_at, "track": track | attributes}


def playlist_entry(playlist_id: str | None, total: int | None = 0, **fields) -> dict:
    tracks = {"href": f"https://api.example/{playlist_id}", "total": total}
    return {
        "id": playlist_id,
        "name": "List",
        "description": None,
        "snapshot_id": "v1",
        "tracks": tracks,
    } | fields


def playlist_document(
    doc_id: int, playlist_id: str, items: list | None, **fields
) -> dict:
    return {
        "doc_id": doc_id,
        "crawl_id": 1,
        "fetched_at": datetime(2023, 5, 1) + timedelta(minutes=doc_id % 10_000),
        "id": playlist_id,
        "snapshot_id": "v1",
        "followers": {"total": 0},
        "tracks": {"items": items},
    } | fields


def listing_row(
    entry_id: int, playlist_id: str | None, category_id: str = "latin", **fields
) -> dict:
    fetched_at = datetime(2023, 5, 1) + timedelta(minutes=entry_id % 10_000)
    metadata = {
        "entry_id": entry_id,
        "crawl_id": 1,
        "category_id": category_id,
        "fetched_at": fetched_at,
    }
    return metadata | playlist_entry(playlist_id) | fields


def run(crawl_id: int, category_id: str = "latin", day: int = 0) -> dict:
    started_at = CRAWL_START + timedelta(days=day, microseconds=crawl_id)
    return {
        "crawl_id": crawl_id,
        "category_id": category_id,
        "country": None,
        "started_at": started_at,
    }


def cursor(offset: int, limit: int = 2) -> str:
    return f"https://api.example/more?offset={offset}&limit={limit}"


def page_body(
    endpoint: str, elements: list | None, next_cursor: str | None = None, **fields
) -> dict:
    page = {"items": elements, "next": next_cursor}
    bodies_by_endpoint = {
        "category": {"playlists": page},
        "playlist": {"snapshot_id": "v1", "tracks": page},
        "items": page,
    }
    return bodies_by_endpoint[endpoint] | fields


def response(
    response_id: int,
    endpoint: str,
    resource_id: str,
    offset: int,
    body: dict | str | None,
    **fields,
) -> dict:
    return {
        "response_id": response_id,
        "crawl_id": 1,
        "endpoint": endpoint,
        "resource_id": resource_id,
        "page_offset": offset,
        "status": 200,
        "retry_after": None,
        "fetched_at": CRAWL_START + timedelta(seconds=response_id),
        "body": json.dumps(body) if isinstance(body, dict) else body,
    } | fields


def crawl_responses(
    crawl_id: int,
    entries: list[dict | None],
    playlists: Mapping[str, list],
    category_id: str = "latin",
    page_size: int = 2,
) -> list[dict]:
    """Build the API responses for a crawl with no failures. Each playlist has one follower per item."""
    resources = [("category", "category", category_id, entries)]
    resources += [
        ("playlist", "items", playlist_id, items)
        for playlist_id, items in playlists.items()
    ]
    responses = []
    for first_endpoint, next_endpoint, resource_id, elements in resources:
        for offset in range(0, len(elements) or 1, page_size):
            endpoint = next_endpoint if offset else first_endpoint
            end = offset + page_size
            next_cursor = cursor(end, page_size) if end < len(elements) else None
            body = page_body(
                endpoint,
                elements[offset:end],
                next_cursor,
                followers={"total": len(elements)},
            )
            response_id = crawl_id * 1000 + len(responses)
            responses.append(
                response(
                    response_id, endpoint, resource_id, offset, body, crawl_id=crawl_id
                )
            )
    return responses


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        to_arrow_table(name, rows), StructType.fromDDL(TABLES[name])
    )


def to_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(TABLES[name]))
    )


def write_input_tables(data_dir: Path, tables: Mapping[str, Iterable[dict]]) -> str:
    """Write every input table as Parquet; tables missing from `tables` are written empty."""
    for name in TABLES:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
