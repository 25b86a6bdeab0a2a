"""Finding personal data in texts.

Some forms are certain: e-mail addresses, IP addresses, card numbers with a
valid check digit and international phone numbers. Others only may be personal
data, such as a national phone number, an identity number, a written-out
address or an access key. Several labelers vote on every candidate: its form,
telling words before it in four languages, a list of values that belong to no
one, its surroundings and its inner structure. Expectation-
maximisation estimates from their agreement alone how reliable each labeler is.
The resulting chances train a classifier on the candidates' features, which
decides on the uncertain spans.

Votes and features take few values, so what training needs is one count for
each combination, gathered over all texts.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradegrid.llm.tables import saved
from tradegrid.llm.words import pieces_of

BATCH_BYTES = 4 << 20
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "identity", "key")
LABELERS = 5
TRUST = 10.0
RIDGE = 0.1
SPAN = "struct<kind:string,start:int,end:int,certain:boolean>"

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Forms that may be personal data, with their kind.
CANDIDATES = (
    ("phone", re.compile(r"[0-9](?<![0-9+][0-9])[0-9]{2}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])")),
    ("identity", re.compile(r"[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])")),
)
KEY = re.compile(r"[=:] ?[\"']?([A-Za-z0-9+/_-]{16,})")
WRITTEN_EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64} ?[\[(]at[\])] ?[A-Za-z0-9-]+(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]+)+")
#: Beginnings of English, German, French and Spanish words that tell of each kind when they stand shortly before a span.
CUES = {
    "email": ("mail", "email", "contact", "write to", "reach", "kontakt", "schreib", "courriel", "écri", "adresse", "correo", "contacto", "escrib"),
    "ip": ("ip", "host", "server", "address", "client", "rechner", "adresse", "serveur", "hôte", "servidor", "dirección"),
    "card": ("card", "visa", "credit", "debit", "payment", "karte", "kreditkarte", "zahlung", "carte", "paiement", "tarjeta", "pago"),
    "phone": ("phone", "call", "tel", "mobile", "cell", "fax", "dial", "anruf", "ruf", "handy", "mobil", "tél", "appel", "portable", "llam", "llám", "móvil"),
    "identity": ("ssn", "social security", "identity", "passport", "insured", "ausweis", "versicher", "sozialversicherung", "identité", "sécurité sociale", "passeport", "identidad", "dni", "seguridad social", "pasaporte"),
    "key": ("token", "key", "apikey", "secret", "password", "passwd", "credential", "passwort", "kennwort", "schlüssel", "geheim", "clé", "jeton", "mot de passe", "clave", "contraseña", "secreto"),
}
CUE_FORMS = {kind: re.compile(rf"(?<![^\W\d_])(?:{'|'.join(words)})") for kind, words in CUES.items()}
#: Values set aside for examples, tests and private networks, and numbers that are never given out.
RESERVED = {
    "email": re.compile(r".*@(?:.*\.)?(?:example(?:\.(?:com|org|net))?|test|invalid|localhost)", re.I | re.S),
    "ip": re.compile(r"(?:0|10|127|192\.168|169\.254|172\.(?:1[6-9]|2[0-9]|3[01])|192\.0\.2|198\.51\.100|203\.0\.113)\..*"),
    "phone": re.compile(r"[01].*|.{3}\)?[ .-](?:[01].*|555[ .-]01..)"),
    "identity": re.compile(r"(?:000|666|9..)-.*|.*-00-.*|.*-0000"),
    "key": re.compile(r"(?:your|my|example|sample|dummy|test|xxx).*", re.I),
}


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def certain_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the four certain kinds, leftmost first within each kind."""
    spans = [("email", *x) for x in _emails(text)] if "@" in text else []
    if text.count(".") >= 3:
        spans += [("ip", m.start(), m.end()) for m in IP.finditer(text) if all(len(x.lstrip("0")) < 4 and int(x[-3:]) <= 255 for x in m.group().split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = re.sub("[^0-9]", "", m.group())
            if 16 <= len(digits) <= 19 and luhn(digits):
                spans.append(("card", m.start(), m.end()))
    if "+" in text:
        spans += [("phone", m.start(), m.end()) for m in PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m.group())) <= 15]
    return spans


def possible_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [(kind, m.start(), m.end()) for kind, form in CANDIDATES for m in form.finditer(text)]
    if "=" in text or ":" in text:
        spans += [("key", m.start(1), m.end(1)) for m in KEY.finditer(text)]
    if "at]" in text or "at)" in text:
        spans += [("email", m.start(), m.end()) for m in WRITTEN_EMAIL.finditer(text)]
    return spans


def votes(text: str, kind: str, start: int, end: int, certain: bool) -> tuple[int, ...]:
    """Each labeler's vote: 2 for personal data, 1 for none, 0 for no opinion."""
    span, before = text[start:end], text[max(0, start - 40) : start].lower()
    form = 2 if certain or kind == "identity" else 0
    cue = 2 if CUE_FORMS[kind].search(before) else 0
    reserved = 1 if kind in RESERVED and RESERVED[kind].fullmatch(span) else 0
    # A number inside a longer number, an amount or a formula is no one's.
    context = 1 if re.search(r"[$€£#*/^]$", before) or re.match(r"[0-9%*/^]|[.,][0-9]", text[end : end + 2]) else 2
    if kind == "key":
        structure = 2 if re.search("[0-9]", span) and re.search("[A-Za-z]", span) and len(set(span)) >= 8 else 1
    else:
        structure = 1 if len(set(re.sub("[^0-9A-Za-z]", "", span))) < 3 else 2
    return form, cue, reserved, context, structure


def free_of(spans: list[tuple[int, int]]):
    """A test that takes ``(start, end)`` if no span and nothing taken before overlaps it.

    Spans are merged into sorted stretches, so that a look-up meets only the last
    stretch before the end.
    """
    starts, ends = [], []
    for start, end in sorted(spans):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)

    def take(start: int, end: int) -> bool:
        at = bisect_left(starts, end)
        if at and ends[at - 1] > start:
            return False
        starts.insert(at, start)
        ends.insert(at, end)
        return True

    return take


def _pattern(kind: str, certain: bool, length: int, vote: tuple[int, ...]) -> int:
    """One number for the features of a candidate."""
    number = (KINDS.index(kind) * 2 + certain) * 4 + min(3, length // 12)
    for v in vote:
        number = number * 3 + v
    return number


def _features(patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Votes and indicator features of patterns."""
    rest, vote = patterns.copy(), np.zeros((len(patterns), LABELERS), int)
    for i in reversed(range(LABELERS)):
        rest, vote[:, i] = rest // 3, rest % 3
    columns = [rest // 8 == k for k in range(len(KINDS))] + [rest % 4 == k for k in range(4)]
    columns += [vote[:, i] == v for i in range(LABELERS) for v in range(3)]
    return vote, np.column_stack([*columns, np.ones(len(patterns))]).astype(float)


def estimate(vote: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The chance that candidates with these votes are personal data, by expectation-maximisation.

    Labelers are taken to err independently. Each is trusted a little at first,
    as if it had been right on most of ``TRUST`` candidates of either kind; no
    labeled example is used.
    """
    chance = np.clip(0.5 + 0.15 * ((vote == 2).sum(1) - (vote == 1).sum(1)), 0.05, 0.95)
    # How votes 0, 1 and 2 are spread over a labeler's first candidates.
    for_yes, for_no = TRUST * np.array([0.4, 0.1, 0.5]), TRUST * np.array([0.4, 0.5, 0.1])
    for _ in range(rounds):
        yes, no = counts * chance, counts * (1 - chance)
        odds = np.full(len(counts), np.log((yes.sum() + TRUST) / (no.sum() + TRUST)))
        for i in range(vote.shape[1]):
            for v in range(3):
                here = vote[:, i] == v
                odds[here] += np.log((yes[here].sum() + for_yes[v]) / (yes.sum() + TRUST))
                odds[here] -= np.log((no[here].sum() + for_no[v]) / (no.sum() + TRUST))
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return chance


def train_classifier(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Logistic regression from the features to the estimated chances, by Newton steps."""
    vote, x = _features(patterns)
    weights = np.zeros(x.shape[1])
    if not len(patterns):
        return weights
    # Rare combinations keep a say beside common ones.
    target, share = estimate(vote, counts), 1 + np.log(counts)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (share * (p - target)) + RIDGE * weights
        weights -= np.linalg.solve((x.T * (share * p * (1 - p))) @ x + RIDGE * np.eye(len(weights)), slope)
    return weights


def personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", bar: float = 0.5) -> DataFrame:
    """``id_column`` and ``spans`` of every row, in code points with the end exclusive.

    Certain spans always stay. An uncertain one is added if the classifier gives
    it a chance of ``bar`` or more and no span before it in the list overlaps
    it. Spans are sorted by kind (email, ip, card, phone, identity, key) and
    start. Null and empty texts have none. Repeated rows have equal spans; other
    columns are ignored.
    """
    id_type = docs.schema[id_column].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces_of(batches, "text", BATCH_BYTES):
            found = []
            for text in batch.column("text").to_pylist():
                spans = [(*x, True) for x in certain_spans(text)]
                spans += [(*x, False) for x in possible_spans(text)]
                found.append([{"kind": k, "start": a, "end": b, "certain": c, "pattern": _pattern(k, c, b - a, votes(text, k, a, b, c))} for k, a, b, c in spans])
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("certain", pa.bool_()), ("pattern", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, kind)], ["id", "found"])

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = []
            for found in batch.column("found").to_pylist():
                kept = [x for x in found if x["certain"]]
                take = free_of([(x["start"], x["end"]) for x in kept])
                kept += [x for x in found if not x["certain"] and chances[x["pattern"]] >= bar and take(x["start"], x["end"])]
                kept.sort(key=lambda x: (KINDS.index(x["kind"]), x["start"]))
                every.append([{k: x[k] for k in ("kind", "start", "end", "certain")} for x in kept])
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("certain", pa.bool_())]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(every, kind)], ["id", "spans"])

    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    found = saved(rows.mapInArrow(find, f"id {id_type}, found array<struct<kind:string,start:int,end:int,certain:boolean,pattern:int>>"), "personal-data")
    # At most one row for each combination of features.
    seen = found.select(F.explode("found.pattern").alias("pattern")).groupBy("pattern").count().orderBy("pattern").collect()
    patterns = np.array([r["pattern"] for r in seen], int)
    weights = train_classifier(patterns, np.array([r["count"] for r in seen], float))
    chances = dict(zip(patterns.tolist(), (1 / (1 + np.exp(-_features(patterns)[1] @ weights))).tolist()))
    return found.mapInArrow(decide, f"id {id_type}, spans array<{SPAN}>").withColumnRenamed("id", id_column)
