"""Exact top-k search by inner product.

Vectors are sorted by length, longest first, and cut into blocks. An inner
product is at most the product of the two lengths (Cauchy-Schwarz), so once a
query has k good matches among the longest vectors, it skips every block whose
vectors are too short to do better. Inside a block the vectors are rotated onto
their principal axes (from the singular value decomposition). The first few
axes give a partial sum, and the lengths of what is left bound the rest; only
vectors that can still enter the top k get their exact inner product. Both steps
are matrix products over a group of queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradegrid.llm.tables import saved
from tradegrid.operators.ordering import with_positions

#: Vectors in a block, and queries compared with a block at once.
BLOCK_ROWS = 4096
#: Principal axes in the partial sums.
AXES = 16
#: Queries whose products with a block are held at once.
QUERIES_AT_ONCE = 32


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Integer vectors as a matrix; shorter ones are filled up with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(column), width), np.int64)
    matrix[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return matrix


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k largest scores, equal ones by id."""
    places = np.arange(len(scores))
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return places[np.lexsort((ids[places], -scores[places]))[:k]]


def _search(ids, vectors, lengths, query_ids, queries, floors, axes, k):
    """For each query the k best of one block's vectors (sorted by length), none below its floor."""
    asked_lengths = np.linalg.norm(queries, axis=1)
    # No sum of products exceeds the two lengths' product. Below 2**53 doubles hold every whole number.
    if lengths[0] * asked_lengths.max(initial=0) < 2**52:
        vectors, queries = vectors.astype(float), queries.astype(float)
    rotated, asked = vectors @ axes[:, :AXES], queries @ axes[:, :AXES]
    rest = np.sqrt(np.maximum(0, lengths**2 - (rotated**2).sum(1)))
    asked_rest = np.sqrt(np.maximum(0, asked_lengths**2 - (asked**2).sum(1)))
    # Rounding errors stay far below this margin.
    floors = floors - 1e-6 * (1 + asked_lengths * lengths[0])
    for start in range(0, len(queries), QUERIES_AT_ONCE):
        some = slice(start, start + QUERIES_AT_ONCE)
        # Vectors other than zero have a length of 1 at least.
        shortest = (floors[some] / np.maximum(1, asked_lengths[some])).min()
        near = int(np.searchsorted(-lengths, -shortest, "right"))
        limits = asked[some] @ rotated[:near].T + asked_rest[some, None] * rest[:near]
        open_rows = np.flatnonzero((limits >= floors[some, None]).any(0))
        open_ids, products = ids[open_rows], queries[some] @ vectors[open_rows].T
        for query_id, floor, scores in zip(query_ids[some], floors[some], products, strict=True):
            high = np.flatnonzero((scores >= floor) & (open_ids != query_id))
            best = high[_best(open_ids[high], scores[high], k)]
            yield query_id, open_ids[best], scores[best].astype(np.int64)


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Both have ``id`` (long) and ``vector`` (array of longs whose inner products
    fit into 63 bits; shorter vectors count as filled up with zeros). A query
    does not find rows with its own id; ties go to the smaller id. Rows with a
    null id, a null vector or a null component take no part. Rows of
    ``vectors`` with equal ids all count; a repeated query is answered once, and
    different queries have different ids. Returns
    ``query_id, rank, id, score``, fewer than ``k`` where there are fewer rows.
    """
    spark = vectors.sparkSession
    whole = "id IS NOT NULL AND vector IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    # Filters on the result would compute the vectors again, so they come after writing. A null in a vector makes its length null.
    sized = saved(vectors.select("id", "vector", length.alias("length"), F.monotonically_increasing_id().alias("row")), "vectors")
    rows = sized.where("id IS NOT NULL AND length IS NOT NULL")
    # Only lengths are sorted; the vectors stay where they are until a search needs them.
    block = F.floor((F.col("position") - 1) / BLOCK_ROWS).cast("long").alias("block")
    places = saved(with_positions(rows.select("row", "length"), [-F.col("length"), F.col("row")]).select("row", "length", block), "vector-blocks")
    asked = saved(queries.where(whole).select("id", "vector").distinct(), "queries")
    row_width = rows.agg(F.max(F.size("vector"))).first()[0]
    asked_width, n_asked = asked.agg(F.max(F.size("vector")), F.count("id")).first()
    width = max(row_width or 0, asked_width or 0)
    if not width:
        return spark.createDataFrame([], "query_id long, rank int, id long, score long")

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            part = _matrix(batch.column("vector"), width).astype(float)
            total += part.T @ part
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], ["cell", "value"])

    cells = rows.select("vector").mapInArrow(products, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    gram = np.array([value for _, value in sorted(cells.collect())]).reshape(width, width)
    axes = np.linalg.eigh(gram)[1][:, ::-1]

    # One number per block and one block of vectors are sent to every task.
    longest = np.array([length for _, length in sorted(places.groupBy("block").agg(F.max("length")).collect())])
    head = rows.join(F.broadcast(places.where("block = 0").select("row")), "row").toArrow().sort_by([("length", "descending")])
    first = spark.sparkContext.broadcast((head["id"].to_numpy(), _matrix(head["vector"], width), head["length"].to_numpy(), longest))

    def choose_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, matrix, lengths, longest = first.value
        for batch in batches:
            asked = _matrix(batch.column("vector"), width)
            query_ids, floors = batch.column("id").to_numpy(), np.full(batch.num_rows, -np.inf)
            for i, (_, found, scores) in enumerate(_search(ids, matrix, lengths, query_ids, asked, floors, axes, k)):
                if len(found) == k:
                    floors[i] = scores[-1]
            reach = np.linalg.norm(asked, axis=1)[:, None] * longest * (1 + 1e-9) + 1e-6
            row, block = np.nonzero(reach >= floors[:, None])
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(row)), batch.column("vector").take(pa.array(row)), pa.array(floors[row]), pa.array(block)], ["id", "vector", "floor", "block"])

    parts = max(1, -(-n_asked // BLOCK_ROWS))
    part = F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part")
    wanted = saved(asked.mapInArrow(choose_blocks, "id long, vector array<long>, floor double, block long").select("*", part), "wanted-blocks")
    # A block goes only to the groups of queries that ask for it.
    blocks = rows.join(places.select("row", "block"), "row").join(wanted.select("block", F.col("part").alias("part")).distinct(), "block")

    def search(_, wanted: pa.Table, block: pa.Table) -> pa.Table:
        found = []
        if wanted.num_rows and block.num_rows:
            block = block.sort_by([("length", "descending")])
            found = list(_search(block["id"].to_numpy(), _matrix(block["vector"], width), block["length"].to_numpy(), wanted["id"].to_numpy(), _matrix(wanted["vector"], width), wanted["floor"].to_numpy(), axes, k))
        empty = np.zeros(0, np.int64)
        ids, scores = (np.concatenate([empty, *[x[i] for x in found]]) for i in (1, 2))
        return pa.table({"query_id": np.repeat(np.array([x[0] for x in found], np.int64), [len(x[1]) for x in found]), "id": ids, "score": scores})

    found = wanted.groupBy("block", "part").cogroup(blocks.groupBy("block", "part")).applyInArrow(search, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
