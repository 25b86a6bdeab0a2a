"""Hidden Markov language model over word classes.

A text is a sequence of tokens: its words, with A-Z lower-cased, and an end.
Each token belongs to a class given by its last letters. Hidden states follow
each other and emit classes, and a class emits its words as often as the corpus
has them. Baum-Welch learns the states: every task adds up expected counts over
its texts, and their sums give the next parameters, until the likelihood of the
texts, smoothing included, stops rising. That is done first for one sixteenth of
the training texts, taken from all parts of the corpus, and then, from where it
ended, for all of them. Texts are scored by the scaled forward recursion, which
gives their exact probability.

States and classes are few, so parameters have a fixed size and can be sent to
every task. Word counts grow with the corpus and are never brought together.
Texts are packed in batches of numbered words, and each batch asks for the
counts of its own words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradegrid.llm.tables import saved
from tradegrid.llm.words import find_words, mix, pieces_of, text_bytes

STATES = 8
CLASSES = 4096
#: The end of a text has a class of its own.
END_CLASS = CLASSES
END_HASH = np.uint64(1)
BATCH_BYTES = 8 << 20
#: Word counts that are added up together.
SLOT_WORDS = 500_000
#: Longer texts are trained in pieces of so many tokens. Later pieces start from the states' long-run shares.
PIECE = 512
#: Tokens handled at once, which bounds a task's memory.
TOKENS = 500_000
#: A pass gives a task so many tokens at least. Each task's sums have the size of the parameters, however little it read.
TASK_TOKENS = 2_000_000
#: Training begins with one piece of so many.
FIRST_SHARE = 16
SMOOTHING = 0.1
#: The likelihood has stopped rising when a pass adds less than this share of its logarithm.
LEAST_RISE = 1e-6


class Parameters(NamedTuple):
    start: np.ndarray  # of the first state
    step: np.ndarray  # from state to state
    emit: np.ndarray  # for each class a row with its chance in each state


class Expected(NamedTuple):
    """Expected counts in the shapes of the parameters, and the log-likelihood under the model that gave them."""

    start: np.ndarray
    step: np.ndarray
    emit: np.ndarray
    likelihood: np.ndarray


def _classes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The class of each word, from its last three bytes."""
    code = np.zeros(len(starts), np.uint64)
    for back in (1, 2, 3):
        byte = np.where(ends - back >= starts, data[np.maximum(ends - back, 0)], 0)
        byte = np.where((byte >= 65) & (byte <= 90), byte + 32, byte)
        code = code * np.uint64(256) + byte.astype(np.uint64)
    return (mix(code) % np.uint64(CLASSES)).astype(np.int32)


def pack_texts(batch: pa.RecordBatch) -> dict:
    """Texts as numbered tokens, with the hashes, classes and training counts of the distinct ones."""
    rows = batch.num_rows
    data, offsets = text_bytes(batch.column("text"))
    words = find_words(data, offsets)
    lengths = np.bincount(words.texts, minlength=rows) + 1
    ends = np.cumsum(lengths) - 1
    hashes, classes = np.full(lengths.sum(), END_HASH), np.full(lengths.sum(), END_CLASS, np.int32)
    inner = np.ones(len(hashes), bool)
    inner[ends] = False
    hashes[inner], classes[inner] = words.hashes, _classes(data, words.starts, words.ends)
    known, first, tokens = np.unique(hashes, return_index=True, return_inverse=True)
    # Frequent words get small numbers, which compress well.
    order = np.argsort(-np.bincount(tokens), kind="stable")
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order))
    tokens, train = place[tokens], batch.column("train").to_numpy(zero_copy_only=False)
    counts = np.bincount(tokens[np.repeat(train, lengths)], minlength=len(known))
    return {
        "ids": batch.column("id").to_pylist(),
        "train": train.tobytes(),
        "lengths": lengths.astype(np.int32).tobytes(),
        "tokens": tokens.astype(np.int32).tobytes(),
        "words": known[order].tobytes(),
        "classes": classes[first[order]].astype(np.int16).tobytes(),
        "counts": counts.astype(np.int32).tobytes(),
    }


class Sequences(NamedTuple):
    """Training pieces side by side, the longest first: the classes of all first tokens, then of all second ones, and so on."""

    classes: np.ndarray
    active: np.ndarray  # how many pieces have a first token, a second one, ...
    opening: np.ndarray  # for each piece, whether it begins a text


def side_by_side(classes: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[bool, Sequences]]:
    """The texts' class sequences cut into pieces, in groups of bounded size; True for the group that training begins with."""
    parts = -(-lengths // PIECE)
    text, first = np.repeat(np.arange(len(lengths)), parts), np.cumsum(parts) - parts
    place = (np.arange(len(text)) - first[text]) * PIECE
    starts, sizes = (np.cumsum(lengths) - lengths)[text] + place, np.minimum(PIECE, lengths[text] - place)
    early = np.arange(len(text)) % FIRST_SHARE == 0
    for begins in (True, False):
        own = np.flatnonzero(early == begins)
        for group in np.split(own, np.flatnonzero(np.diff(np.cumsum(sizes[own]) // TOKENS)) + 1):
            group = group[np.argsort(-sizes[group], kind="stable")]
            if len(group):
                active = np.searchsorted(-sizes[group], -np.arange(1, sizes[group[0]] + 1), "right")
                step = np.repeat(np.arange(len(active)), active)
                piece = np.arange(len(step)) - np.repeat(np.cumsum(active) - active, active)
                yield begins, Sequences(classes[starts[group][piece] + step], active, place[group] == 0)


def training_rows(row: dict) -> list[dict]:
    """The row's training texts as packed ``Sequences``."""
    lengths, train = np.frombuffer(row["lengths"], np.int32), np.frombuffer(row["train"], bool)
    classes = np.frombuffer(row["classes"], np.int16)[np.frombuffer(row["tokens"], np.int32)]
    groups = side_by_side(classes[np.repeat(train, lengths)], lengths[train].astype(np.int64))
    return [{"early": early, "sequence": x.classes.tobytes(), "active": x.active.astype(np.int32).tobytes(), "opening": x.opening.tobytes()} for early, x in groups]


def long_run(step: np.ndarray) -> np.ndarray:
    """How often each state occurs in the long run."""
    return np.linalg.matrix_power(step, 1 << 20)[0]


def expected_counts(pieces: Sequences, model: Parameters) -> Expected:
    """Baum-Welch sums: how often states start texts, follow each other and emit each class."""
    start, step, emit = (x.astype(np.float32) for x in model)
    states, bounds = len(start), np.concatenate(([0], np.cumsum(pieces.active))).tolist()
    chances = emit[pieces.classes]
    forward, scale = np.empty_like(chances), np.empty((len(chances), 1), np.float32)
    now, ones = np.where(pieces.opening[:, None], start, long_run(model.step).astype(np.float32)), np.ones((states, 1), np.float32)
    for low, high in zip(bounds, bounds[1:]):
        now = now[: high - low] * chances[low:high]
        scale[low:high] = now @ ones
        forward[low:high] = now / scale[low:high]
        now = forward[low:high] @ step
    chances /= scale
    # Going back, the forward chances turn into each state's share of its place.
    steps, back, shares = np.zeros((states, states)), np.ones((pieces.active[0], states), np.float32), forward
    for t in range(len(bounds) - 2, 0, -1):
        before, low, high = bounds[t - 1], bounds[t], bounds[t + 1]
        ahead = chances[low:high] * back[: high - low]
        steps += forward[before : before + high - low].T @ ahead
        back[: high - low] = ahead @ step.T
        shares[before : before + high - low] *= back[: high - low]
    emitted = np.column_stack([np.bincount(pieces.classes, shares[:, k], CLASSES + 1) for k in range(states)])
    return Expected(shares[: pieces.active[0]][pieces.opening].sum(0, dtype=float), steps * model.step, emitted, np.log(scale, dtype=float).sum())


def improved(counts: Parameters | Expected) -> Parameters:
    """Parameters from expected counts; everything keeps a small chance."""

    def shares(x: np.ndarray, axis: int) -> np.ndarray:
        return (x + SMOOTHING) / (x + SMOOTHING).sum(axis, keepdims=True)

    return Parameters(shares(counts.start, 0), shares(counts.step, 1), shares(counts.emit, 0))


def first_guess(class_tokens: np.ndarray, states: int = STATES) -> Parameters:
    """Random parameters around the frequencies of the classes, the same for the same counts."""
    share = class_tokens[:, None] * np.random.default_rng(7).uniform(0.5, 1.5, (CLASSES + 1, states))
    return improved(Parameters(np.ones(states), np.eye(states) * 20 + 1, share))


def log_chances(classes: np.ndarray, lengths: np.ndarray, model: Parameters) -> np.ndarray:
    """log10 of the chance of each class sequence, by the scaled forward recursion over its whole length."""
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    active = np.searchsorted(-lengths[order], -np.arange(1, lengths.max(initial=0) + 1), "right")
    total, now = np.zeros(len(lengths)), None
    for t, n in enumerate(active.tolist()):
        now = (now[:n] @ model.step if t else model.start) * model.emit[classes[starts[:n] + t]]
        scale = now.sum(1)
        now /= scale[:, None]
        total[:n] += np.log10(scale)
    out = np.empty(len(lengths))
    out[order] = total
    return out


def _by_slot(words: np.ndarray, slots: int) -> dict[int, np.ndarray]:
    """The places of a batch's words in each slot that has any, so that work grows with the words alone."""
    slot = ((words >> np.uint64(20)) % np.uint64(slots)).astype(np.int64)
    order = np.argsort(slot, kind="stable")
    found, first = np.unique(slot[order], return_index=True)
    return dict(zip(found.tolist(), np.split(order, first[1:])))


def _sums(cells: DataFrame, *columns: str) -> np.ndarray:
    """Sums of ``columns`` for cells 0 to n-1, a bounded number of rows."""
    rows = cells.groupBy("cell").agg(*[F.sum(c).alias(c) for c in columns]).toArrow()
    order = np.argsort(rows["cell"].to_numpy())
    return np.stack([rows[c].to_numpy()[order] for c in columns])


def text_chances(docs: DataFrame, train: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """log10 probabilities of all texts under models of the rows where ``train`` is true.

    Returns ``id_column``, ``n_tokens``, ``n_known`` (tokens that occur in
    training texts), ``train_tokens``, ``base_score`` (each token by its
    frequency alone, 0.1 added to all counts) and ``score`` (the hidden Markov
    model). A null or empty text is only an end. Ids are numbers; repeated rows
    each count and are scored alike. A null ``train`` counts as false. Without
    training rows all words are unknown. Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    kinds = [("ids", pa.list_(pa.int64())), *[(x, pa.binary()) for x in ("train", "lengths", "tokens", "words", "classes", "counts")]]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces_of(batches, "text", BATCH_BYTES):
            yield pa.RecordBatch.from_pylist([pack_texts(batch)], pa.schema(kinds))

    packed = rows.mapInArrow(pack, "ids array<long>, " + ", ".join(f"{x} binary" for x, _ in kinds[1:]))
    packed = saved(packed.withColumn("batch", F.monotonically_increasing_id()), "packed-texts")

    # Counts of all words: each slot of the hash range adds up the batches' counts and answers them.
    slots = max(1, -(-(packed.agg(F.sum(F.length("words"))).first()[0] or 0) // 8 // SLOT_WORDS))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words, counts, classes = (np.frombuffer(row[x], k) for x, k in (("words", np.uint64), ("counts", np.int32), ("classes", np.int16)))
                parts = _by_slot(words, slots)
                out = [{"slot": s, "batch": row["batch"], "words": words[own].tobytes(), "counts": counts[own].tobytes(), "classes": classes[own].tobytes()} for s, own in parts.items()]
                yield pa.RecordBatch.from_pylist(out, pa.schema([("slot", pa.int64()), ("batch", pa.int64()), ("words", pa.binary()), ("counts", pa.binary()), ("classes", pa.binary())]))

    def add_up(table: pa.Table) -> pa.Table:
        words, counts, classes = (np.frombuffer(b"".join(table[x].to_pylist()), k) for x, k in (("words", np.uint64), ("counts", np.int32), ("classes", np.int16)))
        known, first, where = np.unique(words, return_index=True, return_inverse=True)
        totals = np.bincount(where, counts, len(known)).astype(np.int64)
        answers, ends = totals[where], np.cumsum([len(x) // 8 for x in table["words"].to_pylist()])
        answers = [x.tobytes() for x in np.split(answers, ends[:-1])]
        own, n = classes[first], CLASSES + 1
        in_class = np.bincount(own, totals, n).astype(np.int64), np.bincount(own, totals > 0, n).astype(np.int64)
        empty = [None] * table.num_rows
        return pa.table({"slot": [*table["slot"].to_pylist(), table["slot"][0].as_py()], "batch": [*table["batch"].to_pylist(), None], "totals": pa.array([*answers, None], pa.binary()), "class_tokens": pa.array([*empty, in_class[0]], pa.list_(pa.int64())), "class_words": pa.array([*empty, in_class[1]], pa.list_(pa.int64()))})

    dealt = packed.select("batch", "words", "counts", "classes").mapInArrow(deal, "slot long, batch long, words binary, counts binary, classes binary")
    totals = saved(dealt.groupBy("slot").applyInArrow(add_up, "slot long, batch long, totals binary, class_tokens array<long>, class_words array<long>"), "word-totals")
    by_class = totals.where("batch IS NULL").select(F.posexplode(F.arrays_zip("class_tokens", "class_words")).alias("cell", "x")).select("cell", "x.*")
    class_tokens, class_words = _sums(by_class, "class_tokens", "class_words") if slots and not packed.isEmpty() else np.zeros((2, CLASSES + 1))

    # States: passes over the first share of the training texts, then over all of them.
    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                for found in training_rows(row):
                    yield pa.RecordBatch.from_pylist([found], pa.schema([("early", pa.bool_()), ("sequence", pa.binary()), ("active", pa.binary()), ("opening", pa.binary())]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for row in batch.to_pylist():
                pieces = Sequences(*(np.frombuffer(row[x], k) for x, k in (("sequence", np.int16), ("active", np.int32), ("opening", bool))))
                part = expected_counts(pieces, model)
                total = Expected(*map(np.add, total, part)) if total else part
        if total:
            yield _cells(total)

    laid_out = packed.select("train", "lengths", "tokens", "classes").mapInArrow(lay_out, "early boolean, sequence binary, active binary, opening binary")
    sequences, model = saved(laid_out, "training-sequences"), first_guess(class_tokens)
    tasks = [max(1, int(class_tokens.sum()) // x // TASK_TOKENS) for x in (FIRST_SHARE, 1)]
    first = saved(sequences.where("early").coalesce(tasks[0]), "first-sequences")
    for share in (first.coalesce(tasks[0]), sequences.coalesce(tasks[1])):
        likelihood, rising = -np.inf, class_tokens.sum() > 0
        while rising:
            *counts, reached = _sums(share.mapInArrow(count, "cell int, value double"), "value")[0]
            # With smoothing, this sum rises in every pass; the likelihood alone may fall on the way.
            reached += SMOOTHING * sum(np.log(x).sum() for x in model)
            rising = reached - likelihood > LEAST_RISE * abs(reached)
            if rising:
                model, likelihood = improved(_parameters(np.array(counts))), reached

    all_tokens, all_words = int(class_tokens.sum()), int(class_words.sum())

    def score(packed: pa.Table, totals: pa.Table) -> pa.Table:
        parts = []
        for row in packed.to_pylist():
            words, lengths = np.frombuffer(row["words"], np.uint64), np.frombuffer(row["lengths"], np.int32).astype(np.int64)
            tokens, classes = np.frombuffer(row["tokens"], np.int32), np.frombuffer(row["classes"], np.int16).astype(np.int32)
            places, known = _by_slot(words, slots), np.zeros(len(words), np.int64)
            for s, answer in zip(totals["slot"].to_pylist(), totals["totals"].to_pylist()):
                known[places[s]] = np.frombuffer(answer, np.int64)
            text = np.repeat(np.arange(len(lengths)), lengths)
            base = np.log10((known + 0.1) / (all_tokens + 0.1 * (all_words + 1)))
            in_class = np.log10((known + 0.1) / (class_tokens[classes] + 0.1 * (class_words[classes] + 1)))
            parts.append(pa.table({
                "id": pa.array(row["ids"], pa.int64()),
                "n_tokens": lengths,
                "n_known": np.bincount(text, known[tokens] > 0, len(lengths)).astype(np.int64),
                "base_score": np.bincount(text, base[tokens], len(lengths)),
                "score": np.bincount(text, in_class[tokens], len(lengths)) + log_chances(classes[tokens], lengths, model),
            }))
        return pa.concat_tables(parts) if parts else pa.table({"id": pa.array([], pa.int64()), "n_tokens": pa.array([], pa.int64()), "n_known": pa.array([], pa.int64()), "base_score": pa.array([], pa.float64()), "score": pa.array([], pa.float64())})

    texts = packed.select("batch", "ids", "lengths", "tokens", "words", "classes").groupBy("batch")
    answers = totals.where("batch IS NOT NULL").select("batch", "slot", "totals").groupBy("batch")
    scored = texts.cogroup(answers).applyInArrow(score, "id long, n_tokens long, n_known long, base_score double, score double")
    return scored.select(F.col("id").cast(docs.schema[id_column].dataType).alias(id_column), "n_tokens", "n_known", F.lit(all_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def _cells(counts: Expected) -> pa.RecordBatch:
    """Expected counts as rows of cell and value, the likelihood last."""
    values = np.concatenate([np.ravel(x) for x in counts]).astype(float)
    return pa.RecordBatch.from_arrays([pa.array(np.arange(len(values), dtype=np.int32)), pa.array(values)], ["cell", "value"])


def _parameters(values: np.ndarray) -> Parameters:
    k = STATES
    return Parameters(values[:k], values[k : k + k * k].reshape(k, k), values[k + k * k :].reshape(CLASSES + 1, k))
