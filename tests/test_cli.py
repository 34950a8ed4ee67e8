"""Test that the CLI forwards its options to the jobs."""

import json
from datetime import date

import pytest

from tests import builders as build
from tests.comparison import assert_rows_equal
from tests.marketplace.shop import SHOP_TABLES
from tilltune.cli import main

RESPONSES = build.crawl_responses(
    1, [build.playlist_entry("L1")], {"L1": [build.item("t1", "a1")]}, "pop"
)


@pytest.fixture
def sources(spark, tmp_path):
    tables = SHOP_TABLES | {
        "crawl_runs": [build.run(1, "pop"), build.run(2, "pop", day=1)]
    }
    input_dir = build.write_input_tables(tmp_path, tables)
    (tmp_path / "responses.jsonl").write_text(
        "\n".join(json.dumps(row, default=str) for row in RESPONSES)
    )
    return {
        "data": f"--data={input_dir}",
        "orders": f"--orders={input_dir}/shop_orders.parquet",
        "items": f"--items={input_dir}/order_items.parquet",
        "products": f"--products={input_dir}/products.parquet",
        "runs": f"--runs={input_dir}/crawl_runs.parquet",
        "responses": f"--responses={input_dir}/responses.jsonl",
        "delivery": f"--delivery={input_dir}/responses.jsonl",
        "out": f"--out={input_dir}/out",
    }


@pytest.fixture
def saved(spark, sources, tmp_path):
    def run(command):
        main([*command.format(**sources).split(), f"--save={tmp_path}/result"])
        return spark.read.parquet(f"{tmp_path}/result")

    return run


def test_active_sellers(saved):
    result_df = saved("active-sellers {orders} {items} --status=canceled --monthly=1")
    assert_rows_equal(result_df, [(date(2017, 11, 1), 1, 0.0, 1.0)])


def test_gmv_growth(saved):
    result_df = saved(
        "gmv-growth {orders} {items} {products} --year=2018 --month=2018-01-01 --top=1"
    )
    assert_rows_equal(result_df, [(date(2018, 1, 1), "a", 10, None)])


def test_playlist_etl_reads_json_lines_and_reports_faults(saved, tmp_path):
    faults_df = saved(
        "playlist-etl {runs} {responses} {out} --category=pop --with-index"
    )
    assert_rows_equal(faults_df.select("crawl_id", "fault"), [(2, "no_listing")])
    assert list(tmp_path.glob("out/artists_records/*.csv.gz"))


@pytest.mark.parametrize(
    "command",
    ["load-categories --categories pop rock", "load-dated --until=2023-06-26"],
)
def test_load_commands_report_row_counts(saved, command):
    assert_rows_equal(
        saved(command + " {runs} {responses} {out}").select("row_count"), [(1,)] * 6
    )


def test_load_raw(saved):
    assert_rows_equal(saved("load-raw {delivery} {out}"), [("ok", 2)])


def test_incremental_load_from_raw_table_passes_audit(saved, sources, tmp_path):
    main(["load-raw", sources["delivery"], f"--out={tmp_path}/raw"])
    documents_arg = f"--documents={tmp_path}/playlist_docs.parquet"
    main(
        [
            "load-incremental",
            sources["runs"],
            documents_arg,
            f"--warehouse={tmp_path}/raw",
            f"--out={tmp_path}/tables",
        ]
    )
    assert saved(f"audit --tables={tmp_path}/tables {{out}}").collect() == []


def test_marketplace_query_accepts_year_override(saved):
    result_df = saved("query gmv_growth_all_weeks {data} --year=2018")
    assert_rows_equal(
        result_df.filter("total_price > 0").select("placed_week", "gmv"),
        [(date(2018, 1, 1), 10)],
    )


def test_query_prints_its_result(sources, capsys):
    main(["query", "top_categories", sources["data"]])
    assert "|a               |4       |" in capsys.readouterr().out


def test_out_option_is_rejected_for_query_without_output_tables(sources):
    with pytest.raises(SystemExit):
        main(["query", "top_categories", sources["data"], sources["out"]])


def test_list_prints_available_queries(capsys):
    main(["list"])
    assert "stream_snapshot_store" in capsys.readouterr().out
