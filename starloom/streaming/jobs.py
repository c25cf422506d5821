"""Structured Streaming jobs over arriving order, line-item and contact rows.

Every job keeps its progress in a checkpoint folder under the session's shared
work root and writes exactly once:

* append-only outputs use Spark's file sink, whose metadata log commits each
  micro-batch once, even when a batch is re-run after a failure;
* keyed results (per-day totals, latest contact per customer) come from
  checkpointed streaming aggregations in update mode, and each micro-batch
  upserts the rows it changed into a partitioned table, replacing only the
  partitions those keys live in;
* de-duplication against everything already delivered is an anti-join with
  the target, so a re-run batch finds its rows present and adds nothing.

Jobs start with ``availableNow`` triggers by default: they process what has
arrived, then stop, and the next start resumes from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.prices import discounted_price
from ..operators.joins import REPEATS_BROADCAST, bounded_broadcast
from ..operators.versions import latest_version
from ..plans.facts import ORDER_FACT_COLUMNS, fct_orders_transform
from ..session import session_for_many_files
from ..sinks.tables import append_rows, create_empty_table, ensure_namespace, table_exists, write_incremental, write_partitioned
from ..sources.feeds import GOOD_COLUMNS, QUARANTINE_COLUMNS, files_to_lines, parse_order_lines
from ..sources.specs import ORDER_LINES, TableSpec


def table_stream(spark: SparkSession, landing: str, spec: TableSpec, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``landing`` as a stream under the declared schema."""
    r = spark.readStream.schema(spec.schema(with_comments=False))
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(landing)


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "10 seconds")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


# ---------------------------------------------------------------- orders fact


def start_orders_fact(
    orders: DataFrame,
    calendar: DataFrame,
    table: str,
    checkpoint: str,
    calendar_rows: int | None = None,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Enrich arriving orders with the calendar and append them to ``table``, partitioned by order day."""
    ensure_namespace(orders.sparkSession, table)
    fact = fct_orders_transform(orders.where(F.col("o_orderdate").isNotNull()), calendar, calendar_rows)
    # Cluster each micro-batch by day: one file per day per batch instead of one per task.
    fact = fact.repartition("o_orderdate")
    w = (
        fact.writeStream.format("parquet")
        .partitionBy("o_orderdate")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _trigger(w, available_now, interval).toTable(table)


def read_orders_fact(spark: SparkSession, table: str) -> DataFrame:
    """The rows of all committed batches; files of a batch that failed midway are not in the sink's log."""
    spark.catalog.refreshTable(table)
    return spark.table(table).select(*ORDER_FACT_COLUMNS)


# --------------------------------------------------------- keyed upserts


def upsert_partitioned(batch: DataFrame, table: str, keys: Sequence[str], partition_col: str) -> None:
    """Replace rows of ``table`` by key with the rows of ``batch``, rewriting only touched partitions."""
    spark = batch.sparkSession
    if not table_exists(spark, table):
        write_partitioned(batch, table, [partition_col])
        return
    # A batch touches at most one value per partition it updates (a few months
    # or buckets), so the broadcast side is bounded by the table's partition count.
    touched = batch.select(partition_col).distinct()
    stored = spark.table(table).join(F.broadcast(touched), partition_col, "left_semi")
    newer = batch.select(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)])
    cond = None
    for i, k in enumerate(keys):
        c = stored[k].eqNullSafe(newer[f"__k{i}"])
        cond = c if cond is None else cond & c
    kept = stored.join(newer, cond, "left_anti")
    merged = kept.unionByName(batch.select(*stored.columns)).checkpoint(eager=True)
    write_incremental(merged, table, [partition_col])


def _upsert_each_batch(table: str, keys: Sequence[str], partition_col: str) -> Callable[[DataFrame, int], None]:
    def handle(df: DataFrame, epoch_id: int) -> None:
        df = df.persist()
        try:
            if df.limit(1).count():
                upsert_partitioned(df, table, keys, partition_col)
        finally:
            df.unpersist()

    return handle


def start_daily_line_revenue(
    lines: DataFrame, table: str, checkpoint: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Per ship day: lines, quantity and revenue, updated in place as late rows arrive."""
    agg = (
        lines.where(F.col("l_shipdate").isNotNull())
        .groupBy(F.col("l_shipdate").alias("ship_date"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("l_quantity").cast("decimal(25,2)").alias("quantity"),
            F.sum(discounted_price()).cast("decimal(38,4)").alias("revenue"),
        )
        .withColumn("ship_month", F.trunc("ship_date", "month"))
    )
    w = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_upsert_each_batch(table, ["ship_date"], "ship_month"))
    )
    return _trigger(w, available_now, interval).start()


def start_profile_upsert(
    versions: DataFrame, table: str, checkpoint: str, buckets: int = 64, available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep the latest contact version per customer id; older late versions change nothing.

    Each micro-batch reduces its versions to the newest per id, then merges
    them with the stored rows of the same id buckets, keeping the newer of the
    two (the same total order as ``latest_version``), so replays and late
    arrivals converge to the same table.
    """
    bucket = F.pmod(F.xxhash64("customer_id"), F.lit(buckets)).cast("int")
    cols = ["customer_id", "name", "email", "created_at", "updated_at"]

    def handle(df: DataFrame, epoch_id: int) -> None:
        spark = df.sparkSession
        latest = latest_version(df.select(*cols), ["customer_id"], "updated_at").withColumn("id_bucket", bucket)
        if not table_exists(spark, table):
            write_partitioned(latest, table, ["id_bucket"])
            return
        touched = latest.select("id_bucket").distinct()
        stored = spark.table(table).join(F.broadcast(touched), "id_bucket", "left_semi").select(*cols)
        merged = latest_version(stored.unionByName(latest.select(*cols)), ["customer_id"], "updated_at")
        write_incremental(merged.withColumn("id_bucket", bucket).checkpoint(eager=True), table, ["id_bucket"])

    w = versions.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    return _trigger(w, available_now, interval).start()


# ------------------------------------------------------------- de-duplication


def start_line_dedup(
    lines: DataFrame, table: str, checkpoint: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Pass each distinct line-item row once, however late its repeat arrives."""
    cols = ORDER_LINES.column_names
    fp = F.xxhash64(*[F.col(c) for c in cols]).alias("row_fp")

    def handle(df: DataFrame, epoch_id: int) -> None:
        spark = df.sparkSession
        rows = df.select(*cols, fp)
        if not table_exists(spark, table):
            create_empty_table(spark, table, rows.schema)
        stored = spark.table(table)
        # Only rows whose fingerprint occurs again, in the batch or in the table, can be repeats.  They are few,
        # and only they are compared as a whole; all others pass without a shuffle.
        seen = rows.select("row_fp", F.lit(1).alias("arrived")).unionAll(stored.select("row_fp", F.lit(0)))
        again = seen.groupBy("row_fp").agg(F.count(F.lit(1)).alias("n"), F.max("arrived").alias("arrived"))
        again = bounded_broadcast(again.where("n > 1 and arrived = 1").select("row_fp").checkpoint(), REPEATS_BROADCAST)
        doubtful = rows.join(again, "row_fp", "left_semi").distinct()
        candidates = stored.join(again, "row_fp", "left_semi")
        cond = candidates["row_fp"] == doubtful["row_fp"]
        for c in cols:
            cond = cond & candidates[c].eqNullSafe(doubtful[c])
        new = rows.join(again, "row_fp", "left_anti").unionByName(doubtful.join(candidates, cond, "left_anti"))
        append_rows(new, table)

    w = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    return _trigger(w, available_now, interval).start()


# ----------------------------------------------------------------- feed files


def start_feed_ingest(
    spark: SparkSession,
    landing_glob: str,
    landing_root: str,
    good_table: str,
    quarantine_table: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Type order CSV files as they land; quarantine bad lines; each file exactly once.

    Each micro-batch writes its rows into its own ``ingest_batch`` partition
    with a dynamic overwrite, so re-running a batch after a failure replaces
    its output instead of adding to it.
    """
    files = (
        session_for_many_files(spark).readStream.format("text").option("wholetext", "true").load(landing_glob)
        .select(F.col("_metadata.file_path").alias("path"), "value")
    )
    root = landing_root.rstrip("/") + "/"

    def handle(df: DataFrame, epoch_id: int) -> None:
        good, bad = parse_order_lines(files_to_lines(df, root))
        for out, table in ((good, good_table), (bad, quarantine_table)):
            write_incremental(out.withColumn("ingest_batch", F.lit(epoch_id).cast("bigint")), table, ["ingest_batch"])

    w = files.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    return _trigger(w, available_now, interval).start()


def read_ingested(spark: SparkSession, good_table: str) -> DataFrame:
    return spark.table(good_table).select(*GOOD_COLUMNS)


def read_quarantine(spark: SparkSession, quarantine_table: str) -> DataFrame:
    return spark.table(quarantine_table).select(*QUARANTINE_COLUMNS)


# ----------------------------------------------------------- watermarked counts


def start_shipday_counts(
    lines: DataFrame, output_path: str, checkpoint: str, watermark: str = "30 days", available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Final per-ship-day line counts: a day is emitted once the watermark passes it.

    Rows whose ship day is older than the watermark when they arrive are
    dropped; state for closed days is released, so memory stays bounded.
    """
    timed = lines.where(F.col("l_shipdate").isNotNull()).withColumn("event_time", F.col("l_shipdate").cast("timestamp"))
    counts = (
        timed.withWatermark("event_time", watermark)
        .groupBy("event_time")
        .agg(F.count(F.lit(1)).alias("lines"))
        .select(F.to_date("event_time").alias("ship_date"), "lines")
    )
    w = counts.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, interval).start(output_path)
