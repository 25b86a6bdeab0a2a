"""End-to-end jobs: energy totals, trade results, publishing and migration.

Each job reads its inputs once. Valid lines are combined map-side into
small keyed tables (grouping sets for the trade job's three results);
rejected lines ride through the same aggregate keyed by their line_id, so
the quarantine needs no second scan. The aggregated table is checkpointed
into the shared checkpoint folder, which both cuts the lineage (a lost
executor does not send the job back to the raw files) and lets every
output read it without recomputation.

Result folders are written under a staging name and renamed into place,
then get a ``_run-<id>`` marker, so a restart can tell its own finished
folders, a stopped attempt's partial folder and another run's result apart.
A partial folder is replaced only once the new result is complete: it is
moved aside (never deleted) and the staged folder renamed in its place.
"""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradegrid.functions import columns as C
from tradegrid.operators.reports import chart_points
from tradegrid.operators.trade_totals import partner_counts
from tradegrid.plans import sinks, storage, store
from tradegrid.sources import energy as E
from tradegrid.sources import kv as K
from tradegrid.sources import saved as SV
from tradegrid.sources import trade as T

# Name of the energy result folder; the trade results are named in sources.kv.
ENERGY_RESULT = "totalConsumptionAndProduction"
PRODUCT_RESULT = K.PRODUCT_TOTALS
PARTNER_RESULT = K.PRODUCT_PARTNERS
MONTHLY_RESULT = K.MONTHLY_TOTALS


def _finished_by_run(spark: SparkSession, folder: str, run_id: str, resume: bool) -> bool:
    """Decide what to do with a result folder before writing it.

    Returns True when the folder is already the finished result of this
    run (nothing to write) and False when it is absent or — when resuming —
    the unfinished folder of a stopped attempt (without any run's marker),
    which the new write replaces. Raises when the folder is a finished result
    of another run, or exists at all on a fresh run.
    """
    if not storage.exists(spark, folder):
        return False
    names = storage.list_names(spark, folder)
    if storage.run_marker(run_id) in names:
        return True
    if not resume or any(n.startswith(storage.RUN_PREFIX) for n in names):
        raise FileExistsError(f"result folder exists: {folder}")
    return False


def _split_keyed(parsed: DataFrame, keys: list[str], sums: list[str]) -> DataFrame:
    """One aggregate for valid lines (by ``keys``) and rejected lines (by line_id)."""
    ok = F.col("_ok")
    return parsed.groupBy(
        "_ok",
        *[F.when(ok, F.col(k)).alias(k) for k in keys],
        F.when(~ok, F.col("line_id")).alias("line_id"),
        F.when(~ok, F.col("file_name")).alias("file_name"),
        F.when(~ok, F.col("line_no")).alias("line_no"),
        F.when(~ok, F.col("reason")).alias("reason"),
    ).agg(*[F.sum(F.when(ok, F.col(s))).alias(s) for s in sums], F.count(F.lit(1)).alias("lines"))


# ------------------------------------------------------------------ energy

def energy_keyed(lines: DataFrame) -> DataFrame:
    """Per-timestamp partial totals plus rejected lines, from one scan."""
    f = C.split_raw("line", E.SEPARATOR, 5)
    p = lines.where(~F.col("line").startswith(E.HEADER_PREFIX)).select(
        "line_id", "file_name", "line_no", "line", f.alias("f")
    )
    ok = E.valid_condition()
    reason = T.reject_reason(F.col("line"), E.SEPARATOR, E.MIN_FIELDS, (E.CONSUMPTION_FIELD, E.PRODUCTION_FIELD))
    parsed = p.select(
        ok.alias("_ok"),
        F.get(F.col("f"), 0).alias("date_time"),
        C.trim_spaces(F.get(F.col("f"), E.CONSUMPTION_FIELD)).try_cast("double").alias("consumption"),
        C.trim_spaces(F.get(F.col("f"), E.PRODUCTION_FIELD)).try_cast("double").alias("production"),
        "line_id",
        "file_name",
        "line_no",
        F.when(~ok, reason).alias("reason"),
    )
    return _split_keyed(parsed, ["date_time"], ["consumption", "production"])


def energy_job(
    spark: SparkSession,
    lines: DataFrame,
    out_folder: str,
    quarantine_folder: str | None = None,
    run_id: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Total consumption and production per exact timestamp text, written as '(t,(c,p))' lines.

    Fails without writing if the result folder exists, unless ``resume`` is
    set for the same ``run_id``: then a partial folder of the stopped
    attempt is replaced and the finished result of this run is kept.
    Returns the rows read back from the written folder.
    """
    run_id = run_id or uuid.uuid4().hex
    if not resume:
        existing = [p for p in (out_folder, quarantine_folder) if p and storage.exists(spark, p)]
        if existing:
            raise FileExistsError(f"folders exist: {existing}")
    quarantine_due = bool(quarantine_folder) and not _finished_by_run(spark, quarantine_folder, run_id, resume)
    result_due = not _finished_by_run(spark, out_folder, run_id, resume)
    if result_due or quarantine_due:
        storage.checkpoint_root(spark)
        keyed = energy_keyed(lines).checkpoint()
        totals = keyed.where("_ok").select("date_time", "consumption", "production")
        if result_due:
            text = sinks.measure_tuple_lines(totals, "date_time", "consumption", "production")
            sinks.write_text_folder(text, out_folder, run_id, replace_unfinished=resume)
        if quarantine_due:
            rejects = keyed.where(~F.col("_ok")).select("line_id", "file_name", "line_no", "reason")
            sinks.write_folder(rejects, quarantine_folder, "parquet", run_id, replace_unfinished=resume)
    return sinks.read_back_measure_folder(spark, out_folder, "date_time", "consumption", "production")


# ------------------------------------------------------------------- trade

# The grouping sets of the trade job's single pass, over these columns.
TRADE_GROUP_COLUMNS = ("product_code", "month_key", "country", "line_id", "file_name", "line_no", "reason")
TRADE_SETS = {
    "product": ("product_code",),
    "month": ("month_key",),
    "product_partner": ("product_code", "country"),
    "reject": ("line_id", "file_name", "line_no", "reason"),
}


def _grouping_id(members: tuple[str, ...]) -> int:
    n = len(TRADE_GROUP_COLUMNS)
    return sum(1 << (n - 1 - i) for i, c in enumerate(TRADE_GROUP_COLUMNS) if c not in members)


def trade_keyed(lines: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """All three trade results and the rejected lines from one scan, as grouping sets.

    Every non-header line is counted in four grouping sets: per product, per
    month key, per (product, partner) and — for rejected lines only — per
    line. Keys of the other kind are NULL, so a valid line adds nothing to
    the reject set but a single NULL group, and a rejected line nothing to
    the totals. Each set is combined map-side on its own key, so the
    shuffle carries about as many rows per task as there are distinct
    products, months and product-partner pairs in it, plus the rejects —
    far fewer than the (product, month, partner) combinations.
    Column ``kind`` names the set of each row. With ``by``, everything is
    computed for each combination of those columns of ``lines``.
    """
    ok, f = F.col("ok"), F.col("f")
    reason = T.reject_reason(F.col("line"), T.SEPARATOR, T.MIN_FIELDS, (T.QUANTITY_FIELD, T.VALUE_FIELD))
    # Validity and fields in a step of their own: each line is matched and split once.
    split = lines.where(~F.col("line").startswith(T.HEADER_PREFIX)).select(
        *by, "line_id", "file_name", "line_no", "line", T.valid_condition().alias("ok"), C.split_raw("line", T.SEPARATOR, 10).alias("f")
    )
    parsed = split.select(
        *by,
        F.when(ok, F.get(f, 5)).alias("product_code"),
        F.when(ok, C.month_key(F.get(f, 2), F.get(f, 1))).alias("month_key"),
        F.when(ok, F.get(f, 6)).alias("country"),
        F.when(ok, C.trim_spaces(F.get(f, T.QUANTITY_FIELD)).try_cast("double")).alias("quantity"),
        F.when(ok, C.trim_spaces(F.get(f, T.VALUE_FIELD)).try_cast("double")).alias("value"),
        F.when(~ok, F.col("line_id")).alias("line_id"),
        F.when(~ok, F.col("file_name")).alias("file_name"),
        F.when(~ok, F.col("line_no")).alias("line_no"),
        F.when(~ok, reason).alias("reason"),
    )
    grouped = parsed.groupingSets([[*by, *m] for m in TRADE_SETS.values()], *by, *TRADE_GROUP_COLUMNS).agg(
        F.grouping_id().alias("_gid"),
        F.sum("quantity").alias("quantity"),
        F.sum("value").alias("value"),
        F.count(F.lit(1)).alias("lines"),
    )
    kind = F.lit(None).cast("string")
    for name, members in TRADE_SETS.items():
        kind = F.when(F.col("_gid") == _grouping_id(members), F.lit(name)).otherwise(kind)
    lead = {"product": "product_code", "month": "month_key", "product_partner": "product_code", "reject": "line_id"}
    present = F.lit(False)
    for name, col in lead.items():
        present = present | ((kind == name) & F.col(col).isNotNull())
    return grouped.withColumn("kind", kind).where(present).drop("_gid")


def trade_results(keyed: DataFrame) -> dict[str, DataFrame]:
    """The three trade results from the grouped rows of ``trade_keyed``; partners as (country, n) pairs."""
    product = keyed.where(F.col("kind") == "product").select("product_code", "quantity", "value")
    monthly = keyed.where(F.col("kind") == "month").select("month_key", "quantity", "value")
    pairs = keyed.where(F.col("kind") == "product_partner").select("product_code", "country", F.col("lines").alias("n"))
    return {PRODUCT_RESULT: product, PARTNER_RESULT: partner_counts(pairs), MONTHLY_RESULT: monthly}


def trade_rejects(keyed: DataFrame) -> DataFrame:
    """The rejected lines of ``trade_keyed``: line_id, file_name, line_no, reason."""
    return keyed.where(F.col("kind") == "reject").select("line_id", "file_name", "line_no", "reason")


def kv_entries_of(results: dict[str, DataFrame]) -> DataFrame:
    """The packed key-value entries of the three trade results."""
    product = results[PRODUCT_RESULT].select(
        F.lit(PRODUCT_RESULT).alias("namespace"), F.col("product_code").alias("field"),
        C.pack_measures("quantity", "value").alias("value"),
    )
    partners = results[PARTNER_RESULT].select(
        F.lit(PARTNER_RESULT).alias("namespace"), F.col("product_code").alias("field"),
        C.pack_partners("partners").alias("value"),
    )
    monthly = results[MONTHLY_RESULT].select(
        F.lit(MONTHLY_RESULT).alias("namespace"), F.col("month_key").alias("field"),
        C.pack_measures("quantity", "value").alias("value"),
    )
    return product.unionByName(partners).unionByName(monthly)


TRADE_RESULTS = (PRODUCT_RESULT, PARTNER_RESULT, MONTHLY_RESULT)


def _write_trade_results(results: dict[str, DataFrame], folders: dict[str, str], run_id: str, resume: bool) -> None:
    """Write the named trade results as text folders."""
    for name, folder in folders.items():
        if name == PARTNER_RESULT:
            text = sinks.partner_tuple_lines(results[name])
        else:
            key = "product_code" if name == PRODUCT_RESULT else "month_key"
            text = sinks.measure_tuple_lines(results[name], key, "quantity", "value")
        sinks.write_text_folder(text, folder, run_id, replace_unfinished=resume)


def trade_job(
    spark: SparkSession,
    lines: DataFrame,
    previous_kv: DataFrame,
    out_root: str,
    kv_root: str,
    quarantine_folder: str | None = None,
    run_id: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Product totals, partner lists and monthly totals as text folders and published entries.

    Writes ``<out_root>/totalTradeVolumeAndValue`` ('(code,(q,v))'),
    ``<out_root>/mainTradePartners`` ('(code,[A, B, A])') and
    ``<out_root>/monthlyTradeTrends`` ('(yyyy-M,(q,v))'), then publishes the
    three hashes in one version of the store under ``kv_root``, over its
    latest version or, in an empty store, over ``previous_kv``. A fresh run
    writes nothing if any result folder exists. A resumed run (same
    ``run_id``) keeps what the stopped attempt finished, replaces partial
    folders and publishes only if this run has not. Returns the store's entries.
    """
    run_id = run_id or uuid.uuid4().hex
    folders = {name: f"{out_root.rstrip('/')}/{name}" for name in TRADE_RESULTS}
    if not resume:
        existing = [f for f in (*folders.values(), quarantine_folder) if f and storage.exists(spark, f)]
        if existing:
            raise FileExistsError(f"result folders exist: {existing}")
    publish_due = run_id not in store.published_runs(spark, kv_root)
    todo = {n: f for n, f in folders.items() if not _finished_by_run(spark, f, run_id, resume)}
    quarantine_due = bool(quarantine_folder) and not _finished_by_run(spark, quarantine_folder, run_id, resume)
    if todo or publish_due or quarantine_due:
        storage.checkpoint_root(spark)
        keyed = trade_keyed(lines).checkpoint()
        results = trade_results(keyed)
        _write_trade_results(results, todo, run_id, resume)
        if quarantine_due:
            sinks.write_folder(trade_rejects(keyed), quarantine_folder, "parquet", run_id, replace_unfinished=resume)
        if publish_due:
            store.publish(kv_entries_of(results), previous_kv, kv_root, run_id)
    return store.read_store(spark, kv_root)


def delivery_name(folder: str) -> str:
    """A delivery folder's path, or address, as a name for files: readable, and different for different folders."""
    return f"{re.sub('[^A-Za-z0-9]+', '-', folder).strip('-')}-{hashlib.sha256(folder.encode()).hexdigest()[:8]}"


def trade_documents_job(
    spark: SparkSession,
    lines: DataFrame,
    previous_kv: DataFrame,
    existing_docs: DataFrame,
    work_root: str,
    run_id: str,
) -> DataFrame:
    """One trade run per delivery folder into one live store, then the store's migration into documents.

    A delivery folder is ``file_name`` up to its last '/'. Its run writes three
    text folders under ``<work_root>/output/<delivery_name>`` and publishes over what
    the runs before it left in ``<work_root>/kv``. Folders follow each other in
    code point order. Rejected lines go to ``<work_root>/quarantine``, documents
    to ``<work_root>/documents``.

    The lines are read once: results of all folders come from one aggregate,
    written by folder. The store's versions record which runs have finished, so
    a restart with the same ``run_id`` goes on with the first unfinished one, and
    restarting a finished job changes nothing. Only the names of the delivery
    folders are listed on the driver.
    """
    root = work_root.rstrip("/")
    folder = F.regexp_extract("file_name", "^(.*)/[^/]*$", 1)
    names = sorted(r[0] for r in lines.select(folder.alias("delivery")).distinct().collect())
    runs = {name: f"{run_id}-{delivery_name(name)}" for name in names}
    published = store.published_runs(spark, f"{root}/kv")
    due = [name for name in names if runs[name] not in published]
    quarantine_due = not _finished_by_run(spark, f"{root}/quarantine", run_id, resume=True)
    if due or quarantine_due:
        keyed_folder = storage.work_folder(spark, "delivery-results")
        keyed = trade_keyed(lines.withColumn("delivery", folder), by=("delivery",)).withColumn("run", F.concat("delivery", F.lit("/")))
        keyed.write.partitionBy("run").parquet(keyed_folder)
        keyed = spark.read.schema(keyed.schema).parquet(keyed_folder)
        if quarantine_due:
            sinks.write_folder(trade_rejects(keyed), f"{root}/quarantine", "parquet", run_id, replace_unfinished=True)
    for name in due:
        results = trade_results(keyed.where(F.col("run") == f"{name}/"))
        folders = {x: f"{root}/output/{delivery_name(name)}/{x}" for x in TRADE_RESULTS}
        todo = {x: f for x, f in folders.items() if not _finished_by_run(spark, f, runs[name], resume=True)}
        _write_trade_results(results, todo, runs[name], resume=True)
        store.publish(kv_entries_of(results), previous_kv, f"{root}/kv", runs[name])
    kv = store.read_store(spark, f"{root}/kv") if names else previous_kv
    return migration_job(spark, kv, existing_docs, f"{root}/documents", run_id)


def chart_data_job(spark: SparkSession, energy_lines: DataFrame, trade_lines: DataFrame, out_root: str, quarantine_root: str) -> DataFrame:
    """The data behind all four charts, built from result folders that this job writes.

    Writes the energy totals and the three trade results as text folders under
    ``out_root`` and the rejected lines under ``quarantine_root``; nothing is
    published. Fails without writing if one of these folders exists. The charts
    then read the written folders only.
    """
    folders = {name: f"{out_root.rstrip('/')}/{name}" for name in (ENERGY_RESULT, *TRADE_RESULTS)}
    quarantine = [f"{quarantine_root.rstrip('/')}/{name}" for name in ("energy", "trade")]
    existing = [f for f in (*folders.values(), *quarantine) if storage.exists(spark, f)]
    if existing:
        raise FileExistsError(f"result folders exist: {existing}")
    run_id = uuid.uuid4().hex
    energy_job(spark, energy_lines, folders[ENERGY_RESULT], quarantine[0], run_id)
    keyed = trade_keyed(trade_lines).checkpoint()
    _write_trade_results(trade_results(keyed), {x: folders[x] for x in TRADE_RESULTS}, run_id, resume=False)
    sinks.write_folder(trade_rejects(keyed), quarantine[1], "parquet", run_id)
    read = {name: SV.read_part_files(spark, folder) for name, folder in folders.items()}
    return chart_points(read[PARTNER_RESULT], read[MONTHLY_RESULT], read[ENERGY_RESULT], read[PRODUCT_RESULT])


def monthly_publish_replay(lines: DataFrame) -> DataFrame:
    """The product totals left in the store after one trade run per delivered file.

    Each run overwrites the totals of the products its file holds, so the
    final value of a product is its totals within the last file (arrival =
    the file's smallest line_id over all its lines) that has valid lines of
    it. This is computed directly rather than by replaying runs one after
    another, from one scan of the lines: totals and smallest line_id per
    (file, product) — invalid lines kept under a NULL product so they still
    count for the file's arrival — then the file's arrival as a window over
    its few aggregated rows, then ``max_by`` over arrival per product.
    """
    valid = T.valid_condition()
    f = C.split_raw("line", T.SEPARATOR, 10)
    per_file = (
        lines.select(
            "file_name",
            "line_id",
            F.when(valid, F.get(f, 5)).alias("product_code"),
            F.when(valid, C.trim_spaces(F.get(f, T.QUANTITY_FIELD)).try_cast("double")).alias("quantity"),
            F.when(valid, C.trim_spaces(F.get(f, T.VALUE_FIELD)).try_cast("double")).alias("value"),
        )
        .groupBy("file_name", "product_code")
        .agg(F.sum("quantity").alias("quantity"), F.sum("value").alias("value"), F.min("line_id").alias("_first"))
        .withColumn("arrival", F.min("_first").over(Window.partitionBy("file_name")))
    )
    return (
        per_file.where(F.col("product_code").isNotNull())
        .groupBy("product_code")
        .agg(F.max_by(F.struct("file_name", "quantity", "value"), "arrival").alias("p"))
        .select("product_code", "p.file_name", "p.quantity", "p.value")
    )


# -------------------------------------------------------------- key-value

def monthly_entries_from_saved(lines: DataFrame) -> DataFrame:
    """Monthly key-value entries from a saved monthly folder, last line per key winning.

    field = token 0 as written, value = token 1 + ',' + token 2 as written.
    A line with fewer than 3 tokens fails the job.
    """
    t = C.split_fields(C.strip_chars("line", "()"), ",")
    checked = F.when(F.size(t) < 3, F.raise_error(F.concat(F.lit("short saved line: "), F.col("line")))).otherwise(t)
    rows = lines.select("file_name", "line_no", checked.alias("_t"))
    return rows.groupBy(F.get(F.col("_t"), 0).alias("field")).agg(
        F.max_by(F.concat(F.get(F.col("_t"), 1), F.lit(","), F.get(F.col("_t"), 2)), F.struct("file_name", "line_no")).alias("value")
    ).select(F.lit(MONTHLY_RESULT).alias("namespace"), "field", "value")


def kv_restore_monthly(kv: DataFrame, saved_monthly_lines: DataFrame) -> DataFrame:
    """The key-value table with the monthly hash upserted from a saved monthly folder."""
    return sinks.kv_upsert(kv, monthly_entries_from_saved(saved_monthly_lines))


# --------------------------------------------------------------- migration

MIGRATION_ORDER = (PRODUCT_RESULT, PARTNER_RESULT, MONTHLY_RESULT)


def migration_rows(kv: DataFrame, run_id: str) -> DataFrame:
    """Every entry of the three trade hashes, unpacked once: a document or a reject.

    Columns: the document layout (``doc_id``, ``collection``, ``productCode``,
    ``date``, ``quantity``, ``value``, ``partners``) and ``field``,
    ``raw_value`` and ``reason`` (NULL for entries that make a document).
    The doc_id is the first 24 hex digits of a SHA-256 of (run, collection,
    field), so a restart of the same run computes the same ids and can skip
    documents already appended. Partner lists always unpack.
    """
    ns, t = F.col("namespace"), F.col("_t")
    measures = ns != PARTNER_RESULT
    numbers = C.is_decimal(F.get(t, 0)) & C.is_decimal(F.get(t, 1))
    reason = F.when(measures & (F.size(t) < 2), F.lit("short")).when(measures & ~numbers, F.lit("bad_number"))
    doc_id = F.substring(F.sha2(F.concat_ws("\u0001", F.lit(run_id), ns, F.col("field")), 256), 1, 24)
    return (
        kv.where(ns.isin(*MIGRATION_ORDER))
        .select("namespace", "field", F.col("value").alias("raw_value"), K.unpack_partners("value").alias("_t"))
        .select(
            doc_id.alias("doc_id"),
            ns.alias("collection"),
            F.when(ns != MONTHLY_RESULT, F.col("field")).alias("productCode"),
            F.when(ns == MONTHLY_RESULT, F.col("field")).alias("date"),
            F.when(measures, C.parse_measure(F.get(t, 0))).alias("quantity"),
            F.when(measures, C.parse_measure(F.get(t, 1))).alias("value"),
            F.when(~measures, t).alias("partners"),
            "field",
            "raw_value",
            reason.alias("reason"),
        )
    )


def read_appended(spark: SparkSession, store: str, collection: str, run_id: str | None = None) -> DataFrame:
    """Documents appended to one collection of a store: all runs, or one run's folder only."""
    folder = f"{store.rstrip('/')}/{collection}"
    if run_id is not None:
        folder = f"{folder}/run_id={run_id}"
    if not storage.exists(spark, folder):
        return spark.createDataFrame([], K.DOC_SCHEMA)
    return (
        spark.read.schema(K.DOC_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.json")
        .json(folder)
        .select(*[f.name for f in K.DOC_SCHEMA.fields])
    )


def migration_job(
    spark: SparkSession,
    kv: DataFrame,
    existing_docs: DataFrame,
    store: str,
    run_id: str,
    collections: tuple[str, ...] = MIGRATION_ORDER,
) -> DataFrame:
    """Migrate product totals, then partner lists, then monthly totals into the collections.

    New documents are appended under ``<store>/<collection>/run_id=<run_id>``;
    entries that cannot be unpacked go to ``<store>/_quarantine/<run_id>``. Only
    the hashes of the wanted ``collections`` are read.
    Appending never replaces. Progress is the appended documents
    themselves: a restart with the same ``run_id`` reads only its own run's
    folder and appends the ids not yet there, so a stop after any number of
    documents leaves no duplicate and a second restart adds nothing, and
    the check does not grow with the collection. The key-value table is
    read once: its three hashes are unpacked into documents and rejects,
    checkpointed, and each collection appended from that table in order.
    Returns every document after the run.
    """
    storage.checkpoint_root(spark)
    rows = migration_rows(kv.where(F.col("namespace").isin(*collections)), run_id).checkpoint()
    docs = rows.where(F.col("reason").isNull()).select(*[f.name for f in K.DOC_SCHEMA.fields])
    rejects = rows.where(F.col("reason").isNotNull())
    for collection in collections:
        new = docs.where(F.col("collection") == collection)
        present = read_appended(spark, store, collection, run_id).select("doc_id")
        missing = new.join(present, "doc_id", "left_anti")
        sinks.append_documents(missing, f"{store.rstrip('/')}/{collection}/run_id={run_id}")
        quarantine = f"{store.rstrip('/')}/_quarantine/{run_id}/collection={collection}"
        # Partner lists always unpack.
        if collection != PARTNER_RESULT and not _finished_by_run(spark, quarantine, run_id, resume=True):
            own = rejects.where(F.col("collection") == collection)
            own = own.select(F.col("collection").alias("namespace"), "field", F.col("raw_value").alias("value"), "reason")
            sinks.write_folder(own, quarantine, "parquet", run_id, replace_unfinished=True)
    appended = [read_appended(spark, store, c) for c in MIGRATION_ORDER]
    out = existing_docs.select(*[f.name for f in K.DOC_SCHEMA.fields])
    for a in appended:
        out = out.unionByName(a)
    return out


def migration_audit(kv: DataFrame, docs: DataFrame) -> DataFrame:
    """How the documents of each store entry compare with what a migration would make of it.

    One row per collection and item (product code or month key) on either
    side, with its ``documents``, those ``matching`` the entry and a status:
    no_entry, unreadable, missing, stale, repeated or ok. Equal documents are
    counted before they meet their entry, so reruns that left many copies
    don't grow the join.
    """
    fields = ["quantity", "value", "partners"]
    item = F.when(F.col("collection") == MONTHLY_RESULT, F.col("date")).otherwise(F.col("productCode")).alias("item")
    made = migration_rows(kv.dropDuplicates(["namespace", "field"]), "").select(
        "collection", F.col("field").alias("item"), F.struct(*fields).alias("made"), F.coalesce("reason", F.lit("")).alias("reason")
    )
    found = docs.where(F.col("collection").isin(*MIGRATION_ORDER)).select("collection", item, *fields)
    found = found.groupBy("collection", "item", *fields).agg(F.count(F.lit(1)).alias("n"))
    both = found.join(made, ["collection", "item"], "full_outer")
    measures = (F.col("quantity") == F.col("made.quantity")) & (F.col("value") == F.col("made.value"))
    equal = F.when(F.col("collection") == PARTNER_RESULT, F.col("partners") == F.col("made.partners")).otherwise(measures)
    counted = both.groupBy("collection", "item").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("documents"),
        F.coalesce(F.sum(F.when(equal & (F.col("reason") == ""), F.col("n"))), F.lit(0)).alias("matching"),
        F.max("reason").alias("reason"),
    )
    status = (
        F.when(F.col("reason").isNull(), "no_entry")
        .when(F.col("reason") != "", "unreadable")
        .when(F.col("documents") == 0, "missing")
        .when(F.col("matching") < F.col("documents"), "stale")
        .when(F.col("documents") > 1, "repeated")
        .otherwise("ok")
    )
    return counted.select("collection", "item", "documents", "matching", status.alias("status"))


# Final stored product totals after one run per file, in DuckDB SQL.
MONTHLY_PUBLISH_REPLAY_SQL = (
    "WITH " + T.VALID_TRADE_LINES_SQL
    + ", arrival AS (SELECT file_name, min(line_id) AS arrival FROM trade_lines GROUP BY 1), "
    'pf AS (SELECT product_code, file_name, sum(quantity) AS quantity, sum("value") AS "value" '
    "FROM valid_trade GROUP BY 1, 2), r AS (SELECT pf.*, row_number() OVER (PARTITION BY product_code "
    "ORDER BY arrival DESC) AS rn FROM pf JOIN arrival USING (file_name)) "
    'SELECT product_code, file_name, quantity, "value" FROM r WHERE rn = 1'
)
