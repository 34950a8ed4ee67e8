"""Tests that operators return the same rows when every input task fails midway and is retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from tests.comparison import assert_rows_equal
from tests.llm.corpora import create_df, generate_text
from tilltune.llm.frames import text_digest
from tilltune.llm.jaccard import drop_near_duplicates
from tilltune.llm.mixing import assign_round_robin_weights, mix_sources
from tilltune.llm.piece_model import PieceModel
from tilltune.llm.sentence_pieces import tokenize_and_verify
from tilltune.llm.sharding import assign_shards, stored_size
from tilltune.llm.warc import read_warc, write_warc
from tilltune.sources.scratch import create_scratch_folder


def fail_first_attempt(df):
    """Make each task fail after half a batch on its first attempt, then reverse each batch on retry."""

    def inject_failure(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch[: len(batch) // 2]
                raise OSError("this failure is made up for the test")
            yield batch[::-1]

    return df.mapInArrow(inject_failure, df.schema)


def archived(docs):
    warc_dir = f"{create_scratch_folder(docs.sparkSession, 'output')}/warc"
    write_warc(docs.toDF("page_id", "html", "url"), warc_dir)
    return read_warc(docs.sparkSession, warc_dir).drop("archive", "offset")


OPERATORS = {
    "archives": archived,
    "near copies": drop_near_duplicates,
    "mixing": lambda docs: mix_sources(
        docs, assign_round_robin_weights(docs, (5, 2, 1))
    ),
    "tokens": lambda docs: tokenize_and_verify(docs, PieceModel.load()).withColumn(
        "ids", col("ids").cast("string")
    ),
    "shards": lambda docs: assign_shards(docs, text_digest(), stored_size(), shards=4),
}


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_task_retries_do_not_change_output(spark, operator):
    rows = [
        (n, generate_text(120, seed=n % 40) + " ther" * (n >= 50), "abc"[n % 3])
        for n in range(60)
    ]
    docs = create_df(spark, rows, "doc_id long, text string, source string")
    expected = operator(docs).collect()
    assert len(expected) >= 40
    assert_rows_equal(operator(fail_first_attempt(docs)), expected)
