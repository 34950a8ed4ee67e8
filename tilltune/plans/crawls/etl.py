"""Load raw crawls into the six playlist tables as gzip CSV.

Every load decodes the responses once and validates all crawls before writing anything. Invalid
crawls are excluded and reported in a seventh table, `crawl_faults`; valid crawls are still loaded.
"""

import hashlib
import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, explode, lit, when

from tilltune.functions.numbers import null_to_zero
from tilltune.operators.joins import anti_join
from tilltune.operators.reports import union_tables
from tilltune.plans.crawls.assembly import (
    DEFAULT_CATEGORY,
    FETCH_KEY,
    LISTING_ORDER,
    concat_pages,
    first_playlist_pages,
    join_playlist_details,
    page_order,
    select_item_pages,
)
from tilltune.plans.crawls.faults import find_faults
from tilltune.plans.crawls.pages import StoredPages, store_pages
from tilltune.plans.playlists.records import (
    PER_CRAWL,
    RECORD_SCHEMAS,
    build_record_tables,
)
from tilltune.sources.csv_tables import sink_csv_gzip, sink_csv_partitions
from tilltune.sources.scratch import materialize, release

log = logging.getLogger(__name__)

FAULT_REPORT = "crawl_faults"
# Broadcasting this many crawl ids takes about 100 MB.
BROADCAST_CRAWLS = 4_000_000


@dataclass(frozen=True)
class CheckedCrawls:
    """Crawl validation result. `pages` is the subset of `stored` in use and may include other crawls' pages."""

    runs: DataFrame
    stored: StoredPages
    pages: DataFrame
    faults: DataFrame
    _scratch: list[DataFrame] = field(default_factory=list)

    @property
    def sound_runs(self) -> DataFrame:
        """The runs that passed validation."""
        return anti_join(self.runs, self.faults, ["crawl_id"])

    def entries(self, run_cols: Sequence[str] = ()) -> DataFrame:
        """Return each listing `entry` of the valid crawls with its position, `playlist_id` and `run_cols`."""
        listing_entries = concat_pages(self.pages).join(self.sound_runs, "crawl_id")
        return listing_entries.select(
            "crawl_id",
            *run_cols,
            *LISTING_ORDER,
            "entry",
            col("entry.id").alias("playlist_id"),
        )

    def fetched_lists(
        self, run_cols: Sequence[str] = ()
    ) -> tuple[DataFrame, DataFrame]:
        """Return header rows with `followers` and page rows with `items` for `entries` whose playlist was fetched.

        Pages are matched to entries by id first, so the item arrays are joined only once and each table scans the result.
        """
        details = (
            select_item_pages(self.pages)
            .select(*FETCH_KEY, page_order(), "answer_id")
            .unionByName(
                first_playlist_pages(self.pages).select(*FETCH_KEY, "followers"),
                allowMissingColumns=True,
            )
        )
        is_header = col("answer_id").isNull()
        entry_pages = materialize(
            join_playlist_details(self.entries(run_cols), details).withColumn(
                "entry", when(is_header, col("entry"))
            )
        )
        item_lists = materialize(
            entry_pages.drop("entry").join(
                self.stored.answers.select("answer_id", "items"), "answer_id"
            )
        )
        self._scratch.extend((entry_pages, item_lists))
        return entry_pages.filter(is_header).select("*", "entry.*"), item_lists

    def tables(
        self, group_cols: Sequence[str] = PER_CRAWL, with_index: bool = False
    ) -> dict[str, DataFrame]:
        """Build the six tables from the valid crawls, plus the fault report. `group_cols` are columns of `runs`."""
        run_cols = [name for name in group_cols if name != "crawl_id"]
        headers, item_lists = self.fetched_lists(run_cols)
        tables = build_record_tables(
            headers,
            headers,
            item_lists,
            group_cols,
            (*LISTING_ORDER, "page_order") if with_index else (),
        )
        return {
            **tables,
            FAULT_REPORT: self.faults.join(
                self.runs.select("crawl_id", *run_cols), "crawl_id"
            ),
        }

    def __enter__(self) -> "CheckedCrawls":
        return self

    def __exit__(self, *error: object) -> None:
        """Release the scratch tables. Any DataFrames derived from them must already have been written."""
        release(self.stored.answers, self.stored.superseded, *self._scratch)


def filter_responses_by_runs(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Filter responses to the given crawls without a shuffle.

    If there are too many crawls to broadcast, filter only on their id range. Responses from other
    crawls in that range are dropped later, in joins that involve only ids.
    """
    run_count, min_id, max_id = runs.agg(
        count("*"), F.min("crawl_id"), F.max("crawl_id")
    ).first()
    in_range = responses.filter(col("crawl_id").between(min_id, max_id))
    if run_count > BROADCAST_CRAWLS:
        return in_range
    return in_range.join(broadcast(runs.select("crawl_id")), "crawl_id", "left_semi")


def check_crawls(runs: DataFrame, responses: DataFrame) -> CheckedCrawls:
    """Decode and validate the crawls in `runs`."""
    stored = store_pages(filter_responses_by_runs(runs, responses))
    return CheckedCrawls(
        runs, stored, stored.pages, report_faults(find_faults(runs, stored.pages))
    )


def report_faults(faults: DataFrame) -> DataFrame:
    """Materialize the faults and log a warning if there are any."""
    faults = materialize(faults)
    if fault_count := faults.count():
        log.warning(
            "found %d faults; their crawls are not loaded but listed in %s",
            fault_count,
            FAULT_REPORT,
        )
    return faults


def playlist_etl(
    runs: DataFrame,
    responses: DataFrame,
    out_dir: str,
    category_id: str = DEFAULT_CATEGORY,
    with_index: bool = False,
) -> dict[str, DataFrame]:
    """Load one category's crawls, overwriting existing output, and return the written tables.

    `with_index` adds each row's position in its crawl to the two bridge tables and the artists table.
    """
    with check_crawls(
        runs.filter(col("category_id") == category_id), responses
    ) as crawls:
        return sink_csv_gzip(crawls.tables(with_index=with_index), out_dir)


def load_categories(
    runs: DataFrame,
    responses: DataFrame,
    out_dir: str,
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """Load the given categories (all by default), merging the crawls within each category.

    Each table is partitioned by `category=<name>`, and other categories' partitions are left unchanged.
    Returns the number of `crawls` loaded and the `row_count` written per category and table.
    """
    if categories is None:
        categories = [
            run.category_id for run in runs.select("category_id").distinct().collect()
        ]
    partitions = {category: category_folder(category) for category in categories}
    runs = runs.filter(col("category_id").isin(list(partitions))).withColumn(
        "category", col("category_id")
    )
    group_cols = ["category_id", "category"]
    with check_crawls(runs.replace(partitions, subset="category"), responses) as crawls:
        written = sink_csv_partitions(
            crawls.tables(group_cols), out_dir, "category", partitions.values()
        )
    crawl_counts = crawls.sound_runs.groupBy(*group_cols).agg(
        count("*").alias("crawls")
    )
    loaded_tables = {
        name: table.filter(col("category").isin(*partitions.values()))
        for name, table in written.items()
    }
    return count_table_rows(loaded_tables, crawl_counts, "category").select(
        "category_id", "table_name", "crawls", "row_count"
    )


def category_folder(category_id: str) -> str:
    """Return the category id if it is a portable directory name, otherwise a name based on its hash."""
    if re.fullmatch(r"[a-z0-9_]{1,64}", category_id):
        return category_id
    return f"sha-{hashlib.sha256(category_id.encode()).hexdigest()[:24]}"


def count_table_rows(
    tables: Mapping[str, DataFrame], groups: DataFrame, key: str
) -> DataFrame:
    """Return the `row_count` per group and `table_name` for all six tables, including zero counts."""
    keys = union_tables(
        {name: tables[name].select(key) for name in RECORD_SCHEMAS}, "table_name"
    )
    counts = keys.groupBy(key, "table_name").count()
    all_pairs = groups.withColumn("table_name", explode(lit(list(RECORD_SCHEMAS))))
    return (
        all_pairs.join(counts, [key, "table_name"], "left")
        .withColumn("row_count", null_to_zero("count"))
        .drop("count")
    )
