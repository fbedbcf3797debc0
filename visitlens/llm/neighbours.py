"""The vectors with the highest inner products, found exactly in three phases.

The components are cut into slices, and each slice scores all vectors for
itself. A vector whose total reaches some cutoff has at least one slice whose
score reaches an equal share of it, so low scores in every slice rule it out.

1. Each block of vectors sends the totals of those that lead its score lists.
2. The lowest of the best ``k`` totals gathered so is a safe cutoff: ``k``
   vectors reach it. Every block gets it.
3. Each block takes the entries of its lists that reach their share of the
   cutoff, adds up their totals and sends at most ``k`` that reach it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.llm.shared import partitions, saved

#: Most vectors and queries that meet in one task.
VECTORS, QUERIES = 1 << 14, 1 << 12
#: Queries scored at a time.
STEP = 256


def _matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row for each list of integers, padded with zeros."""
    lists = lists.combine_chunks()
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    values = np.zeros((len(lists), width), np.int64)
    values[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return values


def _slices(queries: np.ndarray, vectors: np.ndarray, slices: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """The slices of both, as floats where these hold every total exactly."""
    largest = [int(np.abs(x).max(initial=0)) for x in (queries, vectors)]
    if largest[0] * largest[1] * max(queries.shape[1], 1) < 1 << 53:
        queries, vectors = queries.astype(np.float64), vectors.astype(np.float64)
    return list(zip(np.array_split(queries, slices, axis=1), np.array_split(vectors, slices, axis=1)))


def _best(query: np.ndarray, vec_id: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of each query; the smaller id wins ties."""
    order = np.lexsort((vec_id, -score, query))
    query = query[order]
    starts = np.flatnonzero(np.diff(query, prepend=-1))
    rank = np.arange(len(query)) - np.repeat(starts, np.diff(starts, append=len(query)))
    return order[rank < k]


def top_k(vectors: DataFrame, is_query: str, k: int = 5, slices: int = 2) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query, best first.

    ``vectors`` has ``vec_id`` and ``vector``, an array of integers; ``is_query``
    is a condition that marks the queries among them. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``. Ties go to the smaller id. Vectors
    with the query's own id are no partners. Rows without an id, a vector or a
    component take no part, shorter vectors end in zeros. A row that is repeated
    counts each time, as query and as partner. Totals are 64-bit integers.

    Every query meets every vector, in blocks of fixed size: vectors are sent
    once for each block of queries and the reverse, scores stay where they are made.
    """
    whole = F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", F.isnull)
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "vector").where(whole)
    queries = saved(vectors.where(is_query).withColumn("query", F.monotonically_increasing_id()), "vector-queries")
    n_vectors, width = vectors.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    width = width or 0
    across = -(-queries.count() // QUERIES) or 1
    down = max(-(-n_vectors // VECTORS), -(-partitions(vectors) // across))
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    number = lambda key, n: F.pmod(F.xxhash64(key), F.lit(n)).cast("int")
    blocks = vectors.withColumn("row", number("vec_id", down)).withColumn("column", spread(across))

    def meet(asked: DataFrame, final: bool) -> DataFrame:
        """Entries (``query``, ``vec_id``, ``score``) that the blocks send in the first or the last phase."""

        def score(left: pa.Table, right: pa.Table) -> pa.Table:
            found = []
            if len(left) and len(right):
                ids = right["vec_id"].to_numpy()
                query_ids, keys = left["vec_id"].to_numpy(), left["query"].to_numpy()
                cutoffs = left["cutoff"].to_numpy()
                parts = _slices(_matrix(left["vector"], width), _matrix(right["vector"], width), slices)
                for at in range(0, len(left), STEP):
                    lists = [q[at : at + STEP] @ v.T for q, v in parts]
                    own = query_ids[at : at + STEP, None] == ids
                    chosen = np.zeros(own.shape, bool)
                    if final:
                        cutoff = cutoffs[at : at + STEP, None]
                        for scores in lists:
                            # In whole numbers: a slice of the sum is at least the cutoff's share.
                            chosen |= scores * slices >= cutoff
                    else:
                        for scores in lists:
                            leaders = min(k + 1, len(ids))
                            places = np.argpartition(scores, len(ids) - leaders, axis=1)[:, len(ids) - leaders :]
                            np.put_along_axis(chosen, places, True, axis=1)
                    rows, columns = np.nonzero(chosen & ~own)
                    totals = sum(scores[rows, columns] for scores in lists).astype(np.int64)
                    if final:
                        enough = totals >= cutoffs[at + rows]
                        rows, columns, totals = rows[enough], columns[enough], totals[enough]
                    best = _best(rows, ids[columns], totals, k)
                    found.append((keys[at + rows[best]], ids[columns[best]], totals[best]))
            columns = (np.concatenate(x) for x in zip(*found)) if found else [np.zeros(0, np.int64)] * 3
            return pa.table([pa.array(x) for x in columns], ["query", "vec_id", "score"])

        sent = asked.withColumn("column", number("query", across)).withColumn("row", spread(down))
        return (
            sent.groupBy("row", "column")
            .cogroup(blocks.groupBy("row", "column"))
            .applyInArrow(score, "query bigint, vec_id bigint, score bigint")
        )

    lowest = F.lit(-(1 << 63)).cast("long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    ranked = lambda entries: entries.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    leaders = ranked(meet(queries.withColumn("cutoff", lowest), final=False))
    # With fewer than k partners found, nothing is ruled out.
    cutoffs = leaders.where(F.col("rank") == k).select("query", F.col("score").alias("cutoff"))
    asked = saved(
        queries.join(cutoffs, "query", "left").withColumn("cutoff", F.coalesce("cutoff", lowest)), "vector-cutoffs"
    )
    return (
        ranked(meet(asked, final=True))
        .join(queries.select("query", F.col("vec_id").alias("query_id")), "query")
        .select("query_id", "rank", "vec_id", "score")
    )
