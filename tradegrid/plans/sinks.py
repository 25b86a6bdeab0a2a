"""Sinks: text result folders, the key-value table and document collections.

Text folders hold one tuple per line and are written once: a write fails if
the folder already exists. The key-value table and the collections are
versioned Parquet/JSON tables: each publish writes a complete new version
and then a small commit marker, so a reader sees either the old or the new
state and never a half-written one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradegrid.functions import columns as C
from tradegrid.plans import storage
from tradegrid.sources.kv import KV_SCHEMA


def write_text_folder(
    lines: DataFrame, folder: str, run_id: str | None = None, replace_unfinished: bool = False
) -> None:
    """Write a one-column DataFrame of text lines as a result folder.

    See ``write_folder``.
    """
    write_folder(lines, folder, "text", run_id, replace_unfinished)


def write_folder(df: DataFrame, folder: str, fmt: str, run_id: str | None = None, replace_unfinished: bool = False) -> None:
    """Write a result folder under a staging name, rename it into place and mark it with its run.

    The marker ``_run-<id>`` comes last and alone makes the folder a finished
    result of that run: where a rename copies file by file, a stop part way
    leaves a folder without it. Fails if the folder already exists, unless
    ``replace_unfinished`` is set: then the existing (unfinished) folder is
    moved aside to ``<folder>.stopped-<id>`` once the new result is complete.
    """
    spark = df.sparkSession
    existing = storage.exists(spark, folder)
    if existing and not replace_unfinished:
        raise FileExistsError(f"result folder exists: {folder}")
    stage = storage.staging_name(folder)
    df.write.mode("errorifexists").format(fmt).save(stage)
    if existing:
        storage.rename(spark, folder, f"{folder.rstrip('/')}.stopped-{stage.rsplit('-', 1)[1]}")
    storage.rename(spark, stage, folder)
    if run_id:
        storage.touch(spark, f"{folder.rstrip('/')}/{storage.run_marker(run_id)}")


def measure_tuple_lines(df: DataFrame, key: str, a: str, b: str) -> DataFrame:
    """'(key,(a,b))' lines."""
    return df.select(C.measure_tuple_line(key, a, b).alias("value"))


def partner_tuple_lines(df: DataFrame, key: str = "product_code", partners: str = "partners") -> DataFrame:
    """'(key,[A, A, B])' lines from (country, n) pairs.

    The format puts all partners of a key on one line, which has to fit in 2 GB.
    """
    return df.select(C.partner_tuple_line(key, partners).alias("value"))


# A saved '(key,(a,b))' line split exactly: the key may hold commas, the
# measures never do.
_MEASURE_LINE = r"^\((.*),\(([^,()]*),([^,()]*)\)\)$"


def read_back_measure_folder(
    spark: SparkSession, folder: str, key: str, a: str, b: str, line: str | None = None
) -> DataFrame:
    """Rows of a folder written by ``write_text_folder(measure_tuple_lines(...))``.

    With ``line`` set, the text line itself is kept under that name.
    """
    raw = spark.read.option("pathGlobFilter", "part-*").text(folder)
    cols = [
        F.regexp_extract("value", _MEASURE_LINE, 1).alias(key),
        F.regexp_extract("value", _MEASURE_LINE, 2).cast("double").alias(a),
        F.regexp_extract("value", _MEASURE_LINE, 3).cast("double").alias(b),
    ]
    if line:
        cols.append(F.col("value").alias(line))
    return raw.select(*cols)


def kv_upsert(kv: DataFrame, entries: DataFrame) -> DataFrame:
    """Set fields of named hashes: matching fields replaced, new ones added, all others kept.

    ``entries`` must be unique on (namespace, field). A hash holds a field
    once, so copied rows of the old table collapse to one (the greatest
    value if copies ever differ); that grouping shares the anti-join's hash
    partitioning on (namespace, field). An anti-join plus a union, so
    applying the same entries twice gives the same table.
    """
    new = entries.select("namespace", "field", "value")
    old = kv.groupBy("namespace", "field").agg(F.max("value").alias("value"))
    return old.join(new, ["namespace", "field"], "left_anti").unionByName(new)


# ---------------------------------------------------------------- versions

def _versions_root(root: str) -> str:
    return f"{root.rstrip('/')}/_versions"


def latest_version(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """(number, data folder) of the newest committed version, or None."""
    names = [n for n in storage.list_names(spark, _versions_root(root)) if n.startswith("v-")]
    if not names:
        return None
    best = max(names, key=lambda n: int(n.split("-")[1]))
    number = int(best.split("-")[1])
    folder = best.split("-", 2)[2]
    return number, f"{root.rstrip('/')}/{folder}"


def write_version(df: DataFrame, root: str, fmt: str = "parquet", partition_by: str | None = None) -> str:
    """Write ``df`` as the next complete version of a table and commit it.

    The data goes to a fresh folder; the commit is an empty marker file
    ``_versions/v-<n>-<folder>`` created after the write finished. A crash
    before the marker leaves an unreferenced folder and the previous version
    current. A table written this way has one writer; the store that several
    jobs publish into is in ``plans.store``.
    """
    spark = df.sparkSession
    last = latest_version(spark, root)
    number = 1 if last is None else last[0] + 1
    folder = f"data-{number:06d}-{storage.staging_name('x').rsplit('-', 1)[1]}"
    path = f"{root.rstrip('/')}/{folder}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.format(fmt).save(path)
    storage.mkdirs(spark, _versions_root(root))
    storage.touch(spark, f"{_versions_root(root)}/v-{number:06d}-{folder}")
    return path


def read_kv_version(spark: SparkSession, root: str) -> DataFrame:
    """The current version of a key-value table written by ``publish_kv``."""
    last = latest_version(spark, root)
    if last is None:
        return spark.createDataFrame([], KV_SCHEMA)
    return spark.read.schema(KV_SCHEMA).parquet(last[1]).select("namespace", "field", "value")


def publish_kv(kv: DataFrame, root: str) -> str:
    """Write a key-value table as a new committed version, partitioned by namespace."""
    return write_version(kv.select("namespace", "field", "value"), root, "parquet", partition_by="namespace")


def append_documents(docs: DataFrame, collection_dir: str) -> None:
    """Append documents to a collection folder as JSON Lines (no key check)."""
    docs.write.mode("append").json(collection_dir)
