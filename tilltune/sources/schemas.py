"""DDL schemas for the input tables and the music service's API response bodies."""

ORDERS = """
    order_id STRING, order_purchase_timestamp TIMESTAMP_NTZ, order_status STRING, loaded_at TIMESTAMP_NTZ
"""
ORDER_ITEMS = """
    order_id STRING, order_item_id INT, product_id STRING, seller_id STRING, price DECIMAL(18,2),
    loaded_at TIMESTAMP_NTZ
"""
PRODUCTS = "product_id STRING, product_category_name STRING"
ORDER_UPDATES = """
    update_id BIGINT, order_id STRING, change_type STRING, order_purchase_timestamp TIMESTAMP_NTZ,
    order_status STRING, changed_at TIMESTAMP_NTZ
"""

ARTIST = "STRUCT<id: STRING, name: STRING>"
TRACK = f"""STRUCT<
    id: STRING, name: STRING, popularity: INT, uri: STRING, album: STRUCT<album_type: STRING>,
    artists: ARRAY<{ARTIST}>
>"""
ITEM = f"STRUCT<added_at: STRING, track: {TRACK}>"
FOLLOWERS = "STRUCT<total: BIGINT>"
TRACKS_LINK = "STRUCT<href: STRING, total: BIGINT>"
ENTRY = f"STRUCT<id: STRING, name: STRING, description: STRING, snapshot_id: STRING, tracks: {TRACKS_LINK}>"
ERROR_BODY = "STRUCT<error: STRUCT<message: STRING>>"

CRAWL_RUNS = (
    "crawl_id BIGINT, category_id STRING, country STRING, started_at TIMESTAMP_NTZ"
)
RESPONSES = """
    response_id BIGINT, crawl_id BIGINT, endpoint STRING, resource_id STRING, page_offset INT, status INT,
    retry_after INT, fetched_at TIMESTAMP_NTZ, body STRING
"""
LISTINGS = f"""
    entry_id BIGINT, crawl_id BIGINT, category_id STRING, fetched_at TIMESTAMP_NTZ, id STRING, name STRING,
    description STRING, snapshot_id STRING, tracks {TRACKS_LINK}
"""
DOCUMENTS = f"""
    doc_id BIGINT, crawl_id BIGINT, fetched_at TIMESTAMP_NTZ, id STRING, snapshot_id STRING,
    followers {FOLLOWERS}, tracks STRUCT<items: ARRAY<{ITEM}>>
"""

TABLES = {
    "shop_orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "products": PRODUCTS,
    "order_updates": ORDER_UPDATES,
    "crawl_runs": CRAWL_RUNS,
    "api_responses": RESPONSES,
    "playlist_listings": LISTINGS,
    "playlist_docs": DOCUMENTS,
}


def build_page_schema(element_schema: str) -> str:
    """Build the schema of a paginated response (items and next-page URL), as returned by the `items` endpoint."""
    return f"STRUCT<items: ARRAY<{element_schema}>, next: STRING>"


def build_category_schema(entry_schema: str) -> str:
    """Build the `category` endpoint's response schema: one page of the category's listing."""
    return f"STRUCT<playlists: {build_page_schema(entry_schema)}>"


def build_playlist_schema(item_schema: str) -> str:
    """Build the `playlist` endpoint's response schema: the playlist and its first page of items."""
    return f"STRUCT<snapshot_id: STRING, followers: {FOLLOWERS}, tracks: {build_page_schema(item_schema)}>"
