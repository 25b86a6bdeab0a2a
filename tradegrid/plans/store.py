"""The live key-value store, into which several jobs publish.

A committed version is a small file that lists layers. A layer is a Parquet
folder partitioned by hash name, with the names that later layers replace. A
publish writes only the hashes it touches, as a new layer; all others stay where
they are.

To commit, a publisher creates the claim file of the next version number, which
only one can, and renames it to the version's name. A claim that nobody renames
for a while is renamed by the next publisher instead. The first one, should it
still run, then can't commit and starts again from the latest version. So no
result is lost, and a reader sees whole versions only.
"""

from __future__ import annotations

import json
import time
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradegrid.plans import storage
from tradegrid.plans.sinks import kv_upsert
from tradegrid.sources.kv import KV_SCHEMA

#: Seconds after which a claim without a commit counts as given up.
CLAIM_SECONDS = 30


class VersionTaken(Exception):
    """Another publisher committed the version number, or took over the claim."""


def _versions(root: str) -> str:
    return f"{root.rstrip('/')}/_versions"


def _committed(spark: SparkSession, root: str) -> dict[int, str]:
    """File names of the committed versions by number."""
    return {int(n.split("-", 2)[1]): n for n in storage.list_names(spark, _versions(root)) if n.startswith("v-")}


def published_runs(spark: SparkSession, root: str) -> set[str]:
    """Ids of the runs that have published."""
    return {n.split("-", 2)[2] for n in _committed(spark, root).values()}


def _latest(spark: SparkSession, root: str) -> tuple[int, list[dict]]:
    found = _committed(spark, root)
    if not found:
        return 0, []
    number = max(found)
    return number, json.loads(storage.read_text(spark, f"{_versions(root)}/{found[number]}"))


def _read(spark: SparkSession, root: str, layers: list[dict]) -> DataFrame:
    def rows(layer: dict) -> DataFrame:
        df = spark.read.schema(KV_SCHEMA).parquet(f"{root.rstrip('/')}/{layer['folder']}").select("namespace", "field", "value")
        return df.where(~F.col("namespace").isin(layer["replaced"])) if layer["replaced"] else df

    return reduce(DataFrame.unionByName, map(rows, layers)) if layers else spark.createDataFrame([], KV_SCHEMA)


def read_store(spark: SparkSession, root: str) -> DataFrame:
    """All entries of the latest version; none if nothing was published yet."""
    return _read(spark, root, _latest(spark, root)[1])


def _claim(spark: SparkSession, root: str, number: int, text: str) -> str:
    """Create the claim file of a version number; a claim left by a stopped publisher is put aside."""
    claim = f"{_versions(root)}/claim-{number:06d}"
    seen, since = None, 0.0
    while True:
        if number in _committed(spark, root):
            raise VersionTaken(number)
        try:
            storage.write_text(spark, claim, text)
            return claim
        except Py4JJavaError:
            made = storage.modified(spark, claim)
        if made is None or made != seen:
            seen, since = made, time.monotonic()
        elif time.monotonic() - since >= CLAIM_SECONDS:
            storage.try_rename(spark, claim, storage.staging_name(f"{_versions(root)}/given-up"))
        time.sleep(min(1, CLAIM_SECONDS))


def commit(spark: SparkSession, root: str, number: int, layers: list[dict], run_id: str) -> None:
    """Make ``layers`` version ``number``, or raise ``VersionTaken``."""
    claim = _claim(spark, root, number, json.dumps(layers))
    # Between the look at the versions and the claim, another publisher may have committed.
    if number in _committed(spark, root):
        storage.try_rename(spark, claim, storage.staging_name(f"{_versions(root)}/given-up"))
        raise VersionTaken(number)
    if not storage.try_rename(spark, claim, f"{_versions(root)}/v-{number:06d}-{run_id}"):
        raise VersionTaken(number)


def publish(entries: DataFrame, first: DataFrame, root: str, run_id: str) -> None:
    """Set the ``entries`` in the store under ``root``: equal fields are replaced, all others stay.

    ``first`` is the table that an empty store starts from. ``entries`` must be
    unique by hash and field, and name few hashes: their names are listed in the
    version. A publisher that finds its version number taken starts again from
    the winner's version.
    """
    spark = entries.sparkSession
    names = sorted(r[0] for r in entries.select("namespace").distinct().collect())
    storage.mkdirs(spark, _versions(root))
    while True:
        number, layers = _latest(spark, root)
        base = _read(spark, root, layers).where(F.col("namespace").isin(names)) if layers else first
        folder = storage.staging_name("data").replace(".attempt", "")
        kv_upsert(base, entries).write.partitionBy("namespace").parquet(f"{root.rstrip('/')}/{folder}")
        kept = [x | {"replaced": sorted({*x["replaced"], *names})} for x in layers]
        kept = [x for x in kept if x["names"] is None or not {*x["names"]} <= {*x["replaced"]}]
        try:
            return commit(spark, root, number + 1, [*kept, {"folder": folder, "names": names if layers else None, "replaced": []}], run_id)
        except VersionTaken:
            continue
