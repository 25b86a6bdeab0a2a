"""Mixing sources of text to target weights.

``source_targets`` shares a budget of words among the sources by weight, with a
ceiling for each source. ``mix_sources`` then takes whole rows so that each
source's words come as near to its target as whole rows allow.

Every row of a source starts with the same fractional number of copies. Pivotal
rounding settles the fractions, the largest texts first: a text exchanges words
with the smaller ones, at random but without changing their sum or any row's
expected copies, until it is whole. So each bucket of rows leaves one unsettled
row, a small one. These residuals meet in the next, smaller set of buckets, until
one row a source is left, which is rounded. All random choices are keyed by seed
and row id, so reruns agree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradegrid.llm.tables import saved
from tradegrid.llm.words import WORD_PATTERN
from tradegrid.operators.ordering import with_positions

#: Rows settled together; a reduction step divides the number of open rows by it.
BUCKET_ROWS = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: list[float], budget_share: float = 1.5, ceiling: float = 2.0
) -> DataFrame:
    """Add ``target`` to rows of ``source, source_size``, one row per source.

    Sources take the ``weights`` in turn, by code point with null last. They
    share ``budget_share`` of all words by weight. No target exceeds
    ``ceiling`` times its source's size: the excess is shared again by weight
    among the others until none is above. An empty source's target is 0.
    """
    order = [F.col("source").isNull(), F.coalesce("source", F.lit(""))]
    numbered = with_positions(sizes, order, "position")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("position") - 1) % len(weights) + 1).cast("int"))
    weighted = saved(numbered.select("source", "source_size", weight.alias("weight"), (ceiling * F.col("source_size")).alias("most")), "source-weights")
    budget = budget_share * (weighted.agg(F.sum("source_size")).first()[0] or 0)
    rate = 0.0
    while True:
        # Raising the rate fills more sources, which raises it again; it ends when no further source fills up.
        full = F.col("most") <= rate * F.col("weight")
        taken, open_weight = weighted.agg(
            F.sum(F.when(full, F.col("most")).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))
        ).first()
        higher = (budget - taken) / open_weight if open_weight else rate
        if higher <= rate * (1 + 1e-12):
            break
        rate = higher
    target = F.least("most", F.lit(rate) * F.col("weight"))
    return weighted.select("source", "source_size", F.when(F.col("source_size") > 0, target).otherwise(0.0).alias("target"))


def settle(rows: pd.DataFrame, last: bool) -> pd.DataFrame:
    """Pivotal rounding of one bucket: all fractions become 0 or 1 but one row's, and with ``last`` all.

    Each text in turn exchanges words with the next open one if that is of similar
    size, so that about as many texts of each size are taken as are due. If only
    much smaller ones are left, it exchanges words with all of them together, by
    how far each is from whole. Draws follow from the rows alone.
    """
    rows = rows.sort_values(["size", "draw"], ascending=[False, True], kind="stable")
    sizes, fractions = rows["size"].to_numpy(float), rows["fraction"].to_numpy(float).copy()
    drawn = np.random.default_rng((rows["draw"].to_numpy() * (1 << 52)).astype(np.int64))
    for i in range(len(rows)):
        while 0.0 < fractions[i] < 1.0:
            rest = i + 1 + np.flatnonzero((fractions[i + 1 :] > 0.0) & (fractions[i + 1 :] < 1.0))
            if not len(rest):
                if last:
                    fractions[i] = float(drawn.random() < fractions[i])
                break
            if 2 * sizes[rest[0]] >= sizes[i]:
                rest = rest[:1]
            own, others = fractions[i], fractions[rest]
            share = others * (1 - others)
            words = share @ sizes[rest] / sizes[i]  # that the others give for one unit of share, as a fraction of this text
            up = min(1 - own, words / (1 - others).max())
            down = min(own, words / others.max())
            change = up if drawn.random() * (up + down) < down else -down
            moved = np.append(own + change, others - change / words * share)
            moved[np.abs(moved) < 1e-9] = 0.0
            moved[np.abs(moved - 1) < 1e-9] = 1.0
            fractions[i], fractions[rest] = moved[0], moved[1:]
    return rows.assign(fraction=fractions)


def mix_sources(
    docs: DataFrame,
    weights: list[float],
    budget_share: float = 1.5,
    ceiling: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    seed: int = 17,
) -> DataFrame:
    """How often the mix takes each row of ``docs``, between 0 and ``ceiling`` times.

    Returns ``id_column``, ``source``, ``size`` (words), ``source_size``,
    ``target`` (see ``source_targets``) and ``copies``, one row per row of
    ``docs``. Null and empty texts have size 0 and weigh nothing; each is taken
    by a draw of its own. Rows with equal ids are rounded each by itself. Other
    columns are ignored.
    """
    draw = (F.pmod(F.xxhash64(F.lit(seed), F.col(id_column).cast("string")), F.lit(1 << 52)) / F.lit(float(1 << 52))).alias("draw")
    rows = saved(
        docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size"), draw),
        "document-sizes",
    )
    sizes = saved(rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n")), "source-sizes")
    targets = source_targets(sizes.select("source", "source_size"), weights, budget_share, ceiling)
    rates = saved(
        targets.withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0))
        .withColumn("whole", F.least(F.floor("rate"), F.lit(ceiling)).cast("int"))
        .withColumn("fraction", F.greatest(F.col("rate") - F.col("whole"), F.lit(0.0)))
        .withColumnRenamed("source", "of"),
        "source-rates",
    )
    started = saved(rows.join(rates, F.col("source").eqNullSafe(F.col("of")), "left").drop("of", "rate"), "mix-started")

    empty = F.when(F.col("draw") < F.col("fraction"), 1.0).otherwise(0.0)
    done = [started.where("size = 0").withColumn("fraction", empty), started.where("size > 0 AND fraction = 0")]
    open_rows, left, step = started.where("size > 0 AND fraction > 0"), (sizes.agg(F.max("n")).first()[0] or 0), 0
    schema = started.schema
    while left > 0:
        buckets, last = -(-left // BUCKET_ROWS), left <= BUCKET_ROWS
        bucket = F.pmod(F.xxhash64(F.lit(seed + step), "id", "draw"), F.lit(buckets))

        def settled(rows: pd.DataFrame) -> pd.DataFrame:
            return settle(rows, last)

        keyed = open_rows.groupBy("source", bucket.alias("bucket"))
        rounded = saved(keyed.applyInPandas(settled, schema), f"mix-step-{step}")
        done.append(rounded.where("fraction = 0 OR fraction = 1"))
        open_rows, left, step = rounded.where("fraction > 0 AND fraction < 1"), 0 if last else buckets, step + 1
    every = done[0]
    for part in done[1:]:
        every = every.unionByName(part)
    copies = (F.col("whole") + F.col("fraction")).cast("int").alias("copies")
    return every.select(F.col("id").alias(id_column), "source", "size", "source_size", "target", copies)
