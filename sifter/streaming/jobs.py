"""Streaming jobs: basket state, campaign KPIs, retained customers and search landing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sifter.operators.relational import latest_per_key
from sifter.plans.baskets import counted_events
from sifter.plans.retention import campaign_figures
from sifter.session import output_path
from sifter.sources import responses as rs
from sifter.sources.tables import stream_table


def _batch_writer(target: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch sink writing each micro-batch to ``target/batch_id=N`` (overwrite)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")
    return write


def _run(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
         output_mode: str) -> None:
    """Process everything available now, in as many micro-batches as the source needs."""
    query = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
             .foreachBatch(sink).trigger(availableNow=True).start())
    query.awaitTermination()


def _changes(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """All rows written by the batch sink, with the ``batch_id`` they came from."""
    return _stored(spark, target, f"{schema}, batch_id int")


def _stored(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """The table at ``target``, empty and with ``schema`` when nothing has been written yet."""
    try:
        return spark.read.option("basePath", target).parquet(target)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


BUCKETS = 64  # a current table is kept in so many parts


def _fold(spark: SparkSession, target: str, schema: str, keys: list[str], columns: list[str]) -> DataFrame:
    """Fold the batches written since the last run into the stored current table, and read that.

    The table lies in hash buckets, and only those that the new batches touch are written. A bucket has two
    sides that take turns, so its previous rows are whole until the new ones are in place; the side with the
    larger ``batch_id`` is the current one. How far the table has come is noted last: after a run that
    broke off, the same batches are folded in again, which changes nothing.
    """
    path = f"{target}/current"
    stored = _stored(spark, path, f"{schema}, batch_id int, bucket int, side int")
    sides = [0] * BUCKETS
    for row in stored.groupBy("bucket").agg(F.max_by("side", "batch_id").alias("side")).collect():  # a row per bucket
        sides[row["bucket"]] = row["side"]
    current = stored.where(F.col("side") == F.get(F.lit(sides), F.col("bucket")))
    progress = _stored(spark, f"{target}/progress", "reached int").agg(F.max("reached")).first()[0]
    news = (_changes(spark, f"{target}/changes", schema).where(F.col("batch_id") > (-1 if progress is None else progress))
            .withColumn("bucket", F.pmod(F.hash(*keys), F.lit(BUCKETS))))
    touched = news.groupBy("bucket").agg(F.max("batch_id").alias("reached")).collect()  # a row per bucket
    if not touched:
        return current.select(*keys, *columns)
    before = current.where(F.col("bucket").isin([row["bucket"] for row in touched])).select(*news.columns)
    merged = latest_per_key(before.unionByName(news), [*keys, "bucket"], ["batch_id"], [*columns, "batch_id"])
    (merged.withColumn("side", 1 - F.get(F.lit(sides), F.col("bucket"))).repartition("bucket")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket", "side").parquet(path))
    spark.createDataFrame([(max(row["reached"] for row in touched),)], "reached int").write.mode("overwrite").parquet(f"{target}/progress")
    return _fold(spark, target, schema, keys, columns)


# ---------------------------------------------------------------- basket state

def stream_basket_state(spark: SparkSession, root: str, out: str | None = None,
                        max_files: int = 1000) -> DataFrame:
    """Keep every user's basket current from the basket event stream.

    State per (user, item) is the latest counted event by (ts, event_id), so
    late and redelivered events never override newer ones. Updated keys are
    emitted each batch; nothing is ever expired.
    """
    target = out or output_path(spark, "stream_basket_state", root)
    events = counted_events(stream_table(spark, root, "basket_events", max_files))
    state = (events.groupBy("user_id", "name")
             .agg(F.max_by(F.struct("op", "ts"), F.struct("ts", "event_id")).alias("_last"))
             .select("user_id", "name", (F.col("_last.op") == "add").alias("present"),
                     F.col("_last.ts").alias("last_ts")))
    _run(state, _batch_writer(f"{target}/changes"), f"{target}/checkpoint", "update")
    return _fold(spark, target, "user_id bigint, name string, present boolean, last_ts timestamp",
                 ["user_id", "name"], ["present", "last_ts"])


# ---------------------------------------------------------------- campaign KPIs

def stream_campaign_kpis(spark: SparkSession, root: str, out: str | None = None,
                         max_files: int = 1000) -> DataFrame:
    """Per-agent campaign indicators kept current from the CRM action stream.

    Events are de-duplicated by (agent, event) in state, so a redelivered
    event counts once even when its copies land in different batches.
    """
    target = out or output_path(spark, "stream_campaign_kpis", root)
    actions = stream_table(spark, root, "crm_actions", max_files).select("agent_id", "event_id")
    counts = (actions.dropDuplicates(["agent_id", "event_id"])
              .groupBy("agent_id").agg(F.count(F.lit(1)).alias("actions")))
    _run(counts, _batch_writer(f"{target}/changes"), f"{target}/checkpoint", "update")
    current = _fold(spark, target, "agent_id bigint, actions bigint", ["agent_id"], ["actions"])
    campaign_figures(current).write.mode("overwrite").parquet(f"{target}/indicators")
    return spark.read.parquet(f"{target}/indicators")


# ---------------------------------------------------------------- retained customers

def stream_retained_customers(spark: SparkSession, root: str, out: str | None = None,
                              max_files: int = 1000) -> DataFrame:
    """The grow-only set of retained customers, with first mark time and mark count."""
    target = out or output_path(spark, "stream_retained_customers", root)
    marks = stream_table(spark, root, "retention_marks", max_files)
    retained = marks.groupBy("customer_id").agg(F.min("marked_at").alias("first_marked_at"),
                                                F.count(F.lit(1)).alias("marks"))
    _run(retained, _batch_writer(f"{target}/changes"), f"{target}/checkpoint", "update")
    return _fold(spark, target, "customer_id string, first_marked_at timestamp, marks bigint",
                 ["customer_id"], ["first_marked_at", "marks"])


# ---------------------------------------------------------------- search landing

def stream_search_landing(spark: SparkSession, root: str, out: str | None = None,
                          max_files: int = 1000) -> DataFrame:
    """Land search responses continuously: hits and quarantine, as in the batch landing.

    A response that arrives again, in whatever file or batch, is landed once.
    """
    target = out or output_path(spark, "stream_search_landing", root)
    responses = stream_table(spark, root, "search_responses", max_files).dropDuplicates(["response_id"])

    def land(batch: DataFrame, batch_id: int) -> None:
        # Stored first, so that the two writes below don't repeat the stateful step.
        arrived = f"{target}/responses/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(arrived)
        stored = spark.read.schema(batch.schema).parquet(arrived)
        rs.search_hits(stored).write.mode("overwrite").parquet(f"{target}/hits/batch_id={batch_id}")
        rs.search_rejects(stored).write.mode("overwrite").parquet(f"{target}/quarantine/batch_id={batch_id}")

    _run(responses, land, f"{target}/checkpoint", "append")
    hits = _changes(spark, f"{target}/hits",
                    "response_id bigint, position int, kind string, keyword string, fetched_at timestamp, "
                    + ", ".join(f"{c} string" for c in rs.HIT_COLUMNS[5:]))
    return hits.select(*rs.HIT_COLUMNS)


def landed_quarantine(spark: SparkSession, target: str) -> DataFrame:
    """Rejected responses written by ``stream_search_landing`` under ``target``."""
    return _changes(spark, f"{target}/quarantine",
                    "response_id bigint, fetched_at timestamp, kind string, keyword string, "
                    "error string, body string, reason string")
