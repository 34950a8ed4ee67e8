import csv
import gzip

from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.awkward import EDGE_CASE_TEXTS
from tests.comparison import assert_rows_equal
from tilltune.sources.csv_tables import sink_csv_gzip, sink_csv_partitions

SPECIAL_CHARACTERS = (
    'a ,"\\\n\r\t#\0\N{BYTE ORDER MARK}\N{LINE SEPARATOR}\N{NEXT LINE}\N{GRINNING FACE}'
)
EDGE_CASE_TEXT = st.none() | st.text(st.sampled_from(SPECIAL_CHARACTERS), max_size=6)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@example(pairs=[(text, text) for text in (*EDGE_CASE_TEXTS, "x" * 100_000, "first")])
@given(
    pairs=st.lists(st.tuples(EDGE_CASE_TEXT, EDGE_CASE_TEXT), min_size=60, max_size=120)
)
def test_text_round_trips_through_spark_and_stdlib_csv_readers(
    spark, tmp_path_factory, pairs
):
    output_dir = tmp_path_factory.mktemp("csv")
    exported = sink_csv_gzip(
        {"texts": spark.createDataFrame(pairs, "first STRING, last STRING")},
        str(output_dir),
    )
    assert_rows_equal(
        exported["texts"], [(first or None, last or None) for first, last in pairs]
    )

    parsed_rows = []
    for part_file in output_dir.glob("texts/*.csv.gz"):
        with gzip.open(part_file, "rt", encoding="utf-8", newline="") as file:
            header, *rows = csv.reader(file, strict=True)
        assert header == ["first", "last"]
        parsed_rows += rows
    assert_rows_equal(parsed_rows, [(first or "", last or "") for first, last in pairs])


def test_rerun_overwrites_tables_and_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    sink_csv_gzip({"numbers": spark.range(10)}, str(tmp_path))
    assert_rows_equal(
        sink_csv_gzip({"numbers": spark.range(1)}, str(tmp_path))["numbers"], [(0,)]
    )
    assert (tmp_path / "notes.txt").exists()


def test_overwrites_or_clears_only_specified_partitions(spark, tmp_path):
    def write(rows, partitions):
        df = spark.createDataFrame(rows, "part STRING, value INT")
        return sink_csv_partitions({"table": df}, str(tmp_path), "part", partitions)[
            "table"
        ]

    write([("007", 1), ("b", 2), ("c", 3)], ["007", "b", "c"])
    assert_rows_equal(write([("b", 4)], ["b", "c", "d"]), [("007", 1), ("b", 4)])
