"""Optimal subword segmentation in Spark SQL: build the lattice with a join, then run Viterbi with `aggregate`.

For a unigram model, a path's cost is the sum of its piece costs. BPE has no additive cost, but it is
still a shortest-path problem: merges are applied in order of rank and position, so the result is the
path with the lexicographically smallest sorted merge list. Both models therefore share one implementation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    get,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from tilltune.llm.piece_model import FIRST_STEP, PieceModel

# Sentinel that terminates each merge list, so that a longer list sorts before any of its prefixes.
_NO_MORE_MERGES = FIRST_STEP - 1


def find_best_paths(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add the best `path` for each normalized `word`, as the steps expected by `PieceModel.spell`.

    Input rows must be distinct. They are grouped by all columns, which needs no shuffle if they are
    already partitioned by one of them. A null word gets an empty path. The piece table is broadcast;
    its size is bounded by the model.
    """
    pieces = words.sparkSession.createDataFrame(model.piece_table)
    length, start = F.length("word"), col("start")
    max_end = greatest(
        least(start + model.longest_piece, coalesce(length, lit(0))), start + 2
    )
    is_first_span = col("end") == 2
    edge = when(
        col("moves").isNotNull(), struct("end", "start", *pieces.drop("piece").columns)
    )
    return (
        words.withColumn(
            "start", explode(sequence(lit(0), greatest(length - 2, lit(0))))
        )
        .withColumn("end", explode(sequence(start + 2, max_end)))
        .withColumn("piece", substring("word", start + 1, col("end") - start))
        .join(broadcast(pieces), "piece", "left")
        .filter(col("moves").isNotNull() | is_first_span)
        .groupBy(*words.columns)
        .agg(sort_array(collect_list(edge)).alias("edges"))
        .select(
            *words.columns,
            _viterbi(col("edges"), coalesce(length, lit(0)), model.is_bpe).alias("path")
        )
    )


def _viterbi(edges: Column, length: Column, is_bpe: bool) -> Column:
    """Run Viterbi over edges sorted by end position. The accumulator holds the best path so far for each prefix.

    A unigram path is a struct of cost and steps. Spark copies the accumulator at every edge, so a BPE
    path is stored as one flat sorted array: merges, then the sentinel, then steps.
    """
    empty_steps = array(lit(_NO_MORE_MERGES))

    def extend_path(path: Column, edge: Column) -> Column:
        moves = transform(edge["moves"], lambda move: move + edge["start"])
        if is_bpe:
            return sort_array(concat(path, moves))
        return struct(
            (path["cost"] + edge["cost"]).alias("cost"),
            concat(path["steps"], moves).alias("steps"),
        )

    def relax_edge(best_paths: Column, edge: Column) -> Column:
        candidate = extend_path(get(best_paths, edge["start"]), edge)
        end = edge["end"]
        # Single characters have zero cost, so the best path to `end` is also the best so far for all longer prefixes.
        return concat(
            F.slice(best_paths, 1, end),
            array_repeat(
                least(get(best_paths, end), candidate), size(best_paths) - end
            ),
        )

    empty_path = (
        empty_steps
        if is_bpe
        else struct(lit(0.0).alias("cost"), empty_steps.alias("steps"))
    )
    path = aggregate(
        edges,
        array_repeat(empty_path, length + 1),
        relax_edge,
        lambda best_paths: element_at(best_paths, -1),
    )
    return F.filter(path if is_bpe else path["steps"], lambda move: move >= FIRST_STEP)
