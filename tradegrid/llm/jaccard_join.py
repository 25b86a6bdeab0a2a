"""Exact self-join of texts on the Jaccard similarity of their word shingles.

The join follows the token-group matrix: similar texts form groups, each group
has the union of its members' shingles, and a text is compared with a group's
members only if it shares enough shingles with that union: a text with n
shingles shares at least three quarters of them with any partner.

1. All other texts together are the first group. Each text asks for about 72 of
   its shingles, those with the smallest hashes, whether they occur in another
   text. A partner would have three quarters of them. Texts that find less than
   a quarter are done, without moving their whole sets. For a text of up to 72
   shingles this is certain; for longer ones the chance of missing a partner
   is below 1e-14, like that of equal hashes of different shingles.
2. The others rank their shingles from rare to frequent. Partners must share
   one among the first few, which keeps passages that many texts repeat out of
   the search.
3. Each of those shingles names a pivot, the text with the most widely shared
   shingles that has it. Texts similar to their pivot form a group. A family of
   near copies is found this way in as many comparisons as it has members.
4. Groups that still meet in a shingle are bounded by the matrix, and only
   qualifying pairs of text and group are opened.

Texts with equal sets are represented by the one with the smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradegrid.llm.components import components
from tradegrid.llm.tables import saved, sent_if_few
from tradegrid.llm.words import find_words, mix, pieces_of, shingles, text_bytes

BATCH_BYTES = 1 << 20
#: Shingles that a text shows in the first step, on average.
SHOWN = 96
#: Those among them that it asks for. Partners of 4/3 its size still show these.
ASKED = 72


def _sets(batches: Iterator[pa.RecordBatch], words: int):
    """Each text's distinct shingles as sorted 64-bit hashes, with its batch."""
    for batch in pieces_of(batches, "text", BATCH_BYTES):
        hashed, offsets = shingles(find_words(*text_bytes(batch.column("text"))), batch.num_rows, words)
        yield batch, [np.unique(hashed[low:high]) for low, high in zip(offsets[:-1], offsets[1:])]


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(x) for x in arrays]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.uint64), *arrays]).view(np.int64)))


def _below(hashes: np.ndarray, wanted: float) -> int:
    """How many sorted hashes lie in the lower part of the range that holds ``wanted`` of them on average."""
    if len(hashes) <= wanted:
        return len(hashes)
    return int(np.searchsorted(hashes, np.uint64((wanted << 64) // len(hashes))))


def _needed(size: Column, percent: int) -> Column:
    """Shingles that a text must share with any partner."""
    return F.ceil(size * percent / F.lit(100)).cast("long")


def _similar(a: Column, b: Column, n_a: Column, n_b: Column, percent: int) -> Column:
    common = F.size(F.array_intersect(a, b))
    return 100 * common >= percent * (n_a + n_b - common)


def similar_texts(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 75, show_all: bool = False
) -> DataFrame:
    """Groups of texts that chains of similar pairs connect.

    Two texts are similar when ``100 * common >= percent * union`` holds for
    their sets of ``words``-word shingles (``percent`` from 75 to 100). A text
    with fewer words has one shingle, its whole sequence. Null texts and texts
    without words have none and stay alone.

    Returns ``id_column``, ``n_shingles`` and ``component_id``, the smallest id
    that links reach, one row per row of ``docs``. Ids are numbers; rows with
    equal ids are one text to their partners. A null id gets a null component.
    Other columns are ignored.

    With ``show_all``, texts ask for all of their shingles in the first step. That
    moves whole sets, and finds the links of long texts with certainty too.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    most_shown, most_asked = (np.inf, np.inf) if show_all else (SHOWN, ASKED)

    def first_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in _sets(batches, words):
            with np.errstate(over="ignore"):
                marks = [int(mix(x).sum().view(np.int64)) if len(x) else 0 for x in sets]
            counts = pa.array([len(x) for x in sets], pa.int64())
            shown = _lists([x[: _below(x, most_shown)] for x in sets])
            asked = pa.array([_below(x, most_asked) for x in sets], pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("id"), counts, pa.array(marks, pa.int64()), shown, asked], ["id", "n", "mark", "shown", "asked"])

    prints = saved(docs.mapInArrow(first_pass, "id long, n long, mark long, shown array<long>, asked int"), "shingle-marks")
    heads = saved(prints.where("n > 0 AND id IS NOT NULL").groupBy("mark", "n").agg(F.min("id").alias("head")), "equal-sets")

    # Step 1: shingles that texts with different sets share.
    listed = prints.where("n > 0").select("id", "mark", F.explode("shown").alias("shingle"))
    shared = saved(
        listed.groupBy("shingle").agg(F.min("mark").alias("low"), F.max("mark").alias("high")).where("low <> high").select("shingle"),
        "shared-shingles",
    )
    candidates = prints.join(heads.select(F.col("head").alias("id"), "mark", "n"), ["id", "mark", "n"], "left_semi")
    met = candidates.select("id", F.explode(F.slice("shown", F.lit(1), F.col("asked"))).alias("shingle")).join(shared, "shingle").groupBy("id").agg(F.count(F.lit(1)).alias("met"))
    enough = 4 * F.coalesce("met", F.lit(0)) >= F.col("asked")
    open_ids = saved(candidates.join(met, "id", "left").where(enough).select("id").distinct(), "open-texts")

    # Step 2: the whole sets of the texts left, rare shingles first.
    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in _sets(batches, words):
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([len(x) for x in sets], pa.int64()), _lists(sets)], ["id", "n", "shingles"])

    open_docs = docs.join(sent_if_few(open_ids), "id", "left_semi")
    sets = saved(open_docs.mapInArrow(whole_sets, "id long, n long, shingles array<long>").dropDuplicates(["id"]), "shingle-sets")
    rows = sets.select("id", "n", F.explode("shingles").alias("shingle"))
    frequency = saved(rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1"), "shingle-frequency")
    ranked = rows.join(frequency, "shingle").groupBy("id", "n").agg(
        F.sort_array(F.collect_list(F.struct("texts", "shingle"))).alias("ranked"), (F.sum("texts") / F.col("n")).alias("centre")
    )
    # Shingles of one text only would rank first; they use up part of what a partner may lack.
    spare = F.size("ranked") - _needed(F.col("n"), percent)
    texts = saved(
        ranked.where(spare >= 0).select("id", "n", "centre", F.col("ranked.shingle").alias("shingles"), (spare + 1).cast("int").alias("first")),
        "ranked-sets",
    )

    # Step 3: groups around pivots.
    # A pair whose first common shingle is here has at most the rest of either text in common. So a partner
    # can't have more shingles than the reach.
    ranks = texts.select("*", F.posexplode(F.slice("shingles", F.lit(1), F.col("first"))).alias("rank", "shingle"))
    reach = (F.size("shingles") - F.col("rank")) * (100 + percent) / percent - F.col("n")
    probes = saved(ranks.select("id", "n", "centre", "shingle", reach.alias("reach")), "rare-shingles")
    pivots = saved(probes.groupBy("shingle").agg(F.max(F.struct("centre", (-F.col("id")).alias("minus"))).alias("top")).select("shingle", (-F.col("top.minus")).alias("b")), "pivots")
    pairs = probes.select(F.col("id").alias("a"), "shingle").join(pivots, "shingle").where("a <> b").select("a", "b").distinct()
    links = saved(_verified(pairs, texts, percent), "pivot-links")
    groups = components(links)

    # Step 4: texts and groups that still meet, if sizes allow a link.
    own = groups.withColumnRenamed("node", "id")
    grouped = saved(probes.join(own, "id", "left").select("id", "n", "reach", "shingle", F.coalesce("component", "id").alias("group")), "grouped-shingles")
    cells = grouped.groupBy("shingle", "group").agg(F.min("n").alias("least_n"), F.max("reach").alias("most_reach"))
    cells = saved(cells, "token-groups")
    # The smallest size in any other group is the smallest of all or, in that group itself, the second.
    smallest = cells.groupBy("shingle").agg(F.min(F.struct("least_n", "group")).alias("first"), F.count(F.lit(1)).alias("groups"))
    second = cells.join(smallest.where("groups > 1"), "shingle").where("group <> first.group").groupBy("shingle", "first").agg(F.min("least_n").alias("second_n"))
    facing_n = F.when(F.col("group") == F.col("first.group"), F.col("second_n")).otherwise(F.col("first.least_n"))
    places = saved(grouped.join(saved(second, "facing-sizes"), "shingle").where(F.col("reach") >= facing_n).select("id", "n", "reach", "shingle", "group"), "meeting-texts")
    if not places.isEmpty():
        other = cells.select("shingle", F.col("group").alias("other"), "least_n", "most_reach")
        feasible = (F.col("group") != F.col("other")) & (F.col("reach") >= F.col("least_n")) & (F.col("n") <= F.col("most_reach"))
        asked = saved(places.join(other, (places["shingle"] == other["shingle"]) & feasible).select("id", "other").distinct(), "asked-groups")
        members = texts.join(own, "id", "left").select("shingles", F.coalesce("component", "id").alias("other"))
        matrix = members.join(asked.select("other").distinct(), "other", "left_semi").select("other", F.explode("shingles").alias("shingle")).distinct()
        overlap = asked.join(texts.select("id", "n", F.explode("shingles").alias("shingle")), "id").join(matrix, ["other", "shingle"]).groupBy("id", "n", "other").agg(F.count(F.lit(1)).alias("common"))
        qualified = saved(overlap.where(F.col("common") >= _needed(F.col("n"), percent)).select("id", "other"), "qualified-groups")
        opened = places.join(qualified, "id").select(F.col("id").alias("a"), "other", "shingle", F.col("n").alias("n_a"), F.col("reach").alias("reach_a"))
        facing = grouped.select(F.col("id").alias("b"), F.col("group").alias("other"), "shingle", "n", "reach")
        met = opened.join(facing, ["other", "shingle"]).where("n <= reach_a AND n_a <= reach")
        more = _verified(met.select("a", "b").distinct(), texts, percent)
        links = saved(links.unionByName(more), "all-links")
        groups = components(links)

    heads = saved(heads.join(groups.withColumnRenamed("node", "head"), "head", "left").select("mark", "n", F.coalesce("component", "head").alias("component")), "components")
    return prints.join(heads, ["mark", "n"], "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id")
    )


def _verified(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose whole sets are similar."""
    sized = texts.select("id", "n")
    a, b = (sized.select(F.col("id").alias(x), F.col("n").alias(f"n_{x}")) for x in "ab")
    near = pairs.join(a, "a").join(b, "b").where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
    a, b = (texts.select(F.col("id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    both = near.join(a, "a").join(b, "b")
    return both.where(_similar(F.col("set_a"), F.col("set_b"), F.col("n_a"), F.col("n_b"), percent)).select("a", "b")
