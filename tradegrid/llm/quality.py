"""Quality classifier: logistic regression on hashed word n-grams.

A text's features are its words and pairs of neighbouring words, hashed into a
fixed number of columns; runs of punctuation count as words, since junk often
shows in them. The weights are learned with follow-the-regularised-leader
updates from a bounded sample of labelled texts. Their size is fixed, so they
can be sent to every task, which scores texts as sparse dot products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradegrid.llm.words import find_words, mix, pieces_of, text_bytes

COLUMNS = 1 << 20
BATCH_BYTES = 1 << 20
#: Labelled texts that the weights are learned from, at most.
SAMPLE_ROWS = 16_000


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed columns of all words and word pairs, and the text of each."""
    words = find_words(*text_bytes(column), marks_apart=True)
    pair = words.texts[1:] == words.texts[:-1]
    with np.errstate(over="ignore"):
        pairs = mix(words.hashes[:-1] * np.uint64(3) + words.hashes[1:])[pair]
    hashed = np.concatenate((words.hashes, pairs)) & np.uint64(COLUMNS - 1)
    return hashed.astype(np.int64), np.concatenate((words.texts, words.texts[1:][pair]))


def learn(texts: list[np.ndarray], labels: np.ndarray, epochs: int = 2, rate: float = 0.3, l1: float = 0.02, l2: float = 1.0) -> np.ndarray:
    """Weights (the last one is the intercept) by FTRL-proximal updates.

    Each text is given as its columns and then their counts, in one array.
    """
    z, n = np.zeros(COLUMNS + 1), np.zeros(COLUMNS + 1)

    def weights(at):
        own = z[at]
        return np.where(np.abs(own) <= l1, 0.0, (np.sign(own) * l1 - own) / ((1.0 + np.sqrt(n[at])) / rate + l2))

    for _ in range(epochs):
        for packed, label in zip(texts, labels):
            at, counts = packed.reshape(2, -1)
            at, values = np.append(at, COLUMNS), np.append(counts / np.sqrt(max(1, counts.sum())), 1.0)
            own = weights(at)
            error = 1.0 / (1.0 + np.exp(-np.clip(own @ values, -35, 35))) - label
            gradient = error * values
            grown = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / rate * own
            n[at] = grown
    return weights(np.arange(COLUMNS + 1))


def train_quality(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Learn weights from rows of ``id, text, label`` (0 or 1), of which at most ``sample_rows`` are used.

    The sample is the same in every run: the rows whose hashed id is smallest.
    Rows with a null label are left out. Without any row all scores are 0.5.
    """
    spark = labelled.sparkSession
    labelled = labelled.where("label IS NOT NULL")
    drawn = labelled.select("id").orderBy(F.xxhash64(F.lit(5), "id"), "id").limit(sample_rows)
    # The sample has sample_rows ids at most, so it can be sent to every task.
    sample = labelled.join(F.broadcast(drawn.distinct()), "id", "left_semi").select("id", "text", F.col("label").cast("double").alias("label"))

    def as_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces_of(batches, "text", BATCH_BYTES):
            hashed, texts = features(batch.column("text"))
            order = np.argsort(texts, kind="stable")
            bounds = np.searchsorted(texts[order], np.arange(batch.num_rows + 1))
            packed = []
            for low, high in zip(bounds[:-1], bounds[1:]):
                at, counts = np.unique(hashed[order[low:high]], return_counts=True)
                packed.append(at.astype(np.int32).tobytes() + counts.astype(np.int32).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(packed, pa.binary())], ["id", "label", "features"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, labels = [], []
        for batch in batches:
            labels += batch.column("label").to_pylist()
            # Views of the Arrow data; copies would double the task's memory.
            texts += [np.frombuffer(x.as_buffer(), np.int32) for x in batch.column("features")]
        weights = learn(texts, np.array(labels)).astype(np.float32)
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(weights[used])], ["at", "weight"])

    id_type = labelled.schema["id"].dataType.simpleString()
    packed = sample.mapInArrow(as_features, f"id {id_type}, label double, features binary")
    ordered = packed.repartition(1).sortWithinPartitions(F.xxhash64(F.lit(6), "id"), "id")
    weights = np.zeros(COLUMNS + 1, np.float32)
    learned = ordered.mapInArrow(fit, "at int, weight float").toArrow()
    weights[learned["at"].to_numpy()] = learned["weight"].to_numpy()
    return weights


def _scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    hashed, own = features(texts)
    sums = np.bincount(own, weights[hashed], len(texts))
    sizes = np.maximum(1, np.bincount(own, minlength=len(texts)))
    return 1.0 / (1.0 + np.exp(-np.clip(sums / np.sqrt(sizes) + weights[COLUMNS], -35, 35)))


def quality_scores(docs: DataFrame, weights: np.ndarray, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column`` and ``score`` of every row: the chance, from 0 to 1, that the text's label is 1.

    Null and empty texts get the score that the intercept alone gives. Repeated
    rows get equal scores; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces_of(batches, "text", BATCH_BYTES):
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(_scores(batch.column("text"), shared.value), pa.float64())], ["id", "score"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = docs.schema[id_column].dataType.simpleString()
    return rows.mapInArrow(score, f"id {id_type}, score double").withColumnRenamed("id", id_column)


def texts_of_quality(docs: DataFrame, weights: np.ndarray, least: float, text_column: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores ``least`` or more (see ``quality_scores``)."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces_of(batches, text_column, BATCH_BYTES):
            yield batch.filter(pa.array(_scores(batch.column(text_column), shared.value) >= least))

    return docs.mapInArrow(select, docs.schema)
