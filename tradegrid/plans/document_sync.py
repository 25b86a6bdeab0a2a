"""Document collections brought in line with the key-value store.

The migration only appends. This job also corrects stale documents and removes
repeats, so that each entry of the store has exactly one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradegrid.plans import sinks
from tradegrid.plans.jobs import MIGRATION_ORDER, migration_rows
from tradegrid.plans.storage import checkpoint_root
from tradegrid.sources import kv as K

COLUMNS = [f.name for f in K.DOC_SCHEMA.fields]
CONTENT = ["productCode", "date", "quantity", "value", "partners"]


def with_item(docs: DataFrame) -> DataFrame:
    """Add ``item``, what a document is about: its month in the monthly collection, else its product."""
    return docs.withColumn("item", F.when(F.col("collection") == K.MONTHLY_TOTALS, F.col("date")).otherwise(F.col("productCode")))


def wanted_documents(entries: DataFrame, docs: DataFrame) -> DataFrame:
    """The document of each readable entry, under the smallest doc_id that its item has in ``docs``.

    ``entries`` are rows of ``migration_rows``; an item without a document gets
    the new id from there. Ids are combined before the join, so an item with very
    many documents doesn't grow it.
    """
    old = with_item(docs).where("item IS NOT NULL").groupBy("collection", "item").agg(F.min("doc_id").alias("old_id"))
    made = entries.where("reason IS NULL").withColumnRenamed("field", "item")
    return made.join(old, ["collection", "item"], "left").withColumn("doc_id", F.coalesce("old_id", "doc_id")).select("item", *COLUMNS)


def replaced_documents(wanted: DataFrame, docs: DataFrame) -> DataFrame:
    """Documents that the wanted ones replace, equal ones as one row with their number in ``copies``.

    ``change`` is ``overwritten`` where the document's id goes on with other
    content, else ``removed``.
    """
    equal = with_item(docs).groupBy("item", *COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    new = wanted.select("collection", "item", F.col("doc_id").alias("kept_id"), F.struct(*CONTENT).alias("new"))
    both = equal.join(new, ["collection", "item"])
    kept = F.col("doc_id").eqNullSafe(F.col("kept_id"))
    same = kept & F.struct(*CONTENT).eqNullSafe(F.col("new"))
    change = F.when(kept & ~same, "overwritten").otherwise("removed").alias("change")
    return both.withColumn("copies", F.col("copies") - same.cast("int")).where("copies > 0").select(*COLUMNS, "copies", change)


def documents_sync_job(spark: SparkSession, kv: DataFrame, docs: DataFrame, out_root: str, run_id: str) -> DataFrame:
    """Write the collections with one right document for each readable entry, and return them.

    Documents without an item, without an entry or with an unreadable one stay
    as they are. Removed and overwritten documents go to ``<out_root>/replaced``,
    unreadable entries to ``<out_root>/quarantine``. ``<out_root>/documents`` is
    committed last: until then its last version, like ``docs``, stays as it was.
    Run on its own result, the job changes nothing.
    """
    checkpoint_root(spark)
    entries = migration_rows(kv.dropDuplicates(["namespace", "field"]), run_id)
    wanted = wanted_documents(entries, docs).checkpoint()
    rejects = entries.where("reason IS NOT NULL").select(F.col("collection").alias("namespace"), "field", F.col("raw_value").alias("value"), "reason")
    sinks.write_version(rejects, f"{out_root}/quarantine")
    sinks.write_version(replaced_documents(wanted, docs.where(F.col("collection").isin(*MIGRATION_ORDER))), f"{out_root}/replaced")
    others = with_item(docs).join(wanted.select("collection", "item"), ["collection", "item"], "left_anti")
    synced = wanted.select(*COLUMNS).unionByName(others.select(*COLUMNS))
    return spark.read.schema(K.DOC_SCHEMA).parquet(sinks.write_version(synced, f"{out_root}/documents"))
