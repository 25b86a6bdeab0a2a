"""Finding secrets in texts, told apart by how many owners have them.

Some forms are certain: a value assigned to a name such as ``password``, an
access key id and a long hexadecimal string. Others only may be secrets: bearer
and web tokens, tokens with an issuer's prefix, passwords inside addresses and
private key blocks. Who has the same value decides on those. An example from a
manual is found with many owners, while a live credential stays with its own.

All work is done by SQL expressions. Values are compared by their hashes, and
each hash is first reduced to its distinct owners and repositories, so that a
value found in a third of all texts is no larger a group than any other.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradegrid.llm.tables import saved


class Form(NamedTuple):
    """How a kind of secret looks: ``group`` of the pattern is the secret, of ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


CERTAIN = (
    Form("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Form("access", r"AKIA[A-Z0-9]{14,}"),
    Form("hex", r"[0-9a-f]{16,}"),
)
POSSIBLE = (
    Form("bearer", r"[Bb]earer\x20+([A-Za-z0-9._~+/=-]+)", 1, 20),
    Form("webtoken", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{16,}"),
    Form("issued", r"(?:gh[opsur]_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[A-Za-z0-9_-]{16,}"),
    Form("login", r"://[^\x00-\x20:/@]{1,64}:([^\x00-\x20:/@]{6,128})@", 1),
    Form("private", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s+([A-Za-z0-9+/=\s]+)", 1, 64),
)
FORMS = CERTAIN + POSSIBLE
#: Values with this many owners are copied examples.
WIDELY_COPIED = 3
PLACEHOLDER = r"(?i)example|sample|dummy|placeholder|changeme|your[_-]|xxxx|\*{3}|12345678|abcdefgh"
#: Matches gathered in one array before they are put aside, which keeps long lists from being copied for every match.
BLOCK = 256
MATCH = "struct<start:int,form:int,end:int,hash:binary,live:boolean>"


def _looks_live(value: Column) -> Column:
    """Whether a value has the variety of a generated one and isn't a placeholder."""
    return (F.size(F.array_distinct(F.split(F.substring(value, 1, 200), ""))) >= 8) & ~value.rlike(PLACEHOLDER)


def _matches(text: Column, number: int) -> Column:
    """The leftmost non-overlapping matches of a form, with code-point positions.

    A text is split at the matches, so the lengths of gaps and matches add up to
    the positions.
    """
    form = FORMS[number]
    pattern = F.lit(form.pattern)
    parts = F.arrays_zip(
        F.split(text, form.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(form.group)).alias("value"),
    )

    def add(done: Column, part: Column) -> Column:
        gap, match, value = part["gap"], part["match"], part["value"]
        start = done["at"] + F.char_length(gap)
        end = start + F.coalesce(F.char_length(match), F.lit(0))
        found = F.struct(
            start.alias("start"), F.lit(number).alias("form"), end.alias("end"), F.unhex(F.md5(value)).alias("hash"), _looks_live(value).alias("live")
        ).cast(MATCH)
        now = F.when(F.char_length(value) >= form.least, F.concat(done["now"], F.array(found))).otherwise(done["now"])
        full = F.size(done["now"]) >= BLOCK
        return F.struct(
            end.alias("at"),
            F.when(full, F.when(F.char_length(value) >= form.least, F.array(found)).otherwise(none)).otherwise(now).alias("now"),
            F.when(full, F.concat(done["blocks"], F.array(done["now"]))).otherwise(done["blocks"]).alias("blocks"),
        ).cast(state)

    none = F.array().cast(f"array<{MATCH}>")
    state = f"struct<at:int,now:array<{MATCH}>,blocks:array<array<{MATCH}>>>"
    start = F.struct(F.lit(0).alias("at"), none.alias("now"), F.array().cast(f"array<array<{MATCH}>>").alias("blocks")).cast(state)
    found = F.aggregate(parts, start, add, lambda done: F.flatten(F.concat(done["blocks"], F.array(done["now"]))))
    return F.when(text.rlike(form.pattern), found).otherwise(none)


def secrets(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    owner_column: str = "source",
    repository_column: str = "doc_id",
) -> DataFrame:
    """``id_column`` and ``spans`` of every row, in code points with the end exclusive.

    A span has ``start``, ``end``, ``kind``, ``certain``, ``owners`` and
    ``repositories`` (how many have the same value) and ``live``: it looks
    generated and fewer than three owners have it. Certain spans always stay;
    possible ones stay if they are live. Spans are sorted by start, then by kind
    in the order of ``FORMS``. Null and empty texts have none. A null owner is an
    owner like any other. Repeated rows have equal spans; other columns are
    ignored.
    """
    rows = docs.select(
        F.col(id_column).alias("id"),
        F.col(owner_column).alias("owner"),
        F.col(repository_column).alias("repository"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )
    matches = F.concat(*(_matches(F.col("text"), i) for i in range(len(FORMS))))
    found = saved(rows.select(F.monotonically_increasing_id().alias("row"), "id", "owner", "repository", matches.alias("found")), "secrets")
    single = saved(found.where(F.size("found") > 0).select("row", "owner", "repository", F.explode("found").alias("x")).select("row", "owner", "repository", "x.*"), "secret-values")

    owned = single.select("hash", "owner", "repository").distinct().groupBy("hash", "owner").agg(F.count(F.lit(1)).alias("repositories"))
    spread = owned.groupBy("hash").agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories"))
    certain = F.col("form") < len(CERTAIN)
    live = F.col("live") & (F.col("owners") < WIDELY_COPIED)
    judged = single.select("row", "hash", "start", "form", "end", "live").join(spread, "hash").where(certain | live)
    kinds = F.array(*(F.lit(x.kind) for x in FORMS))
    span = F.struct("start", "form", "end", kinds[F.col("form")].alias("kind"), certain.alias("certain"), "owners", "repositories", live.alias("live"))
    spans = judged.groupBy("row").agg(F.sort_array(F.collect_list(span)).alias("spans"))
    plain = F.transform("spans", lambda x: x.dropFields("form"))
    nothing = F.array().cast("array<struct<start:int,end:int,kind:string,certain:boolean,owners:bigint,repositories:bigint,live:boolean>>")
    return found.select("row", "id").join(spans, "row", "left").select(F.col("id").alias(id_column), F.coalesce(plain, nothing).alias("spans"))
