"""Convert valid raw crawls into new archive rows that all playlist jobs can read."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tilltune.functions.numbers import null_to_zero
from tilltune.operators.joins import anti_join
from tilltune.operators.windows import add_row_index
from tilltune.plans.crawls.assembly import (
    LISTING_ORDER,
    assemble_documents,
    concat_pages,
    join_playlist_details,
)
from tilltune.plans.crawls.etl import check_crawls
from tilltune.sources.tables import write_parquet


def write_archive_additions(
    runs: DataFrame,
    responses: DataFrame,
    listings: DataFrame,
    docs: DataFrame,
    out_dir: str,
) -> tuple[DataFrame, DataFrame]:
    """Write the entries and documents of valid crawls not yet in the archive, using the archive's schemas.

    An entry and its document share an id. Ids increase in listing order and start above the archive's
    maximum id, so the two returned tables can be appended to it directly.
    """
    crawls = check_crawls(anti_join(runs, listings, ["crawl_id"]), responses)
    max_id = (
        listings.select("entry_id")
        .union(docs.select("doc_id"))
        .agg(null_to_zero(F.max("entry_id")))
        .first()[0]
    )
    entries = concat_pages(crawls.pages).join(crawls.sound_runs, "crawl_id")
    entries = entries.select(
        "crawl_id", *LISTING_ORDER, "category_id", "fetched_at", "entry"
    )
    entries_with_ids = add_row_index(
        entries, ["crawl_id", *LISTING_ORDER], "place"
    ).select(
        (max_id + 1 + col("place")).alias("entry_id"),
        "crawl_id",
        "category_id",
        "fetched_at",
        "entry.*",
    )
    new_listings = write_parquet(entries_with_ids, f"{out_dir}/new_listings")

    doc_keys = new_listings.select(
        col("entry_id").alias("doc_id"), "crawl_id", col("id").alias("playlist_id")
    )
    new_docs = join_playlist_details(doc_keys, assemble_documents(crawls.pages)).select(
        "doc_id",
        "crawl_id",
        "fetched_at",
        col("playlist_id").alias("id"),
        "snapshot_id",
        struct(col("followers").alias("total")).alias("followers"),
        struct("items").alias("tracks"),
    )
    return new_listings, write_parquet(new_docs, f"{out_dir}/new_documents")
