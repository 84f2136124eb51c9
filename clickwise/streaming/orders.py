"""Live order metrics with Structured Streaming.

Order messages arrive as rows ``(msg_id, partition_no, offset_no,
arrived_at, line)``.  Each micro-batch adds one folder to the metric store.  It
holds the batch's ten-second slices, and what all batches so far add up to: the
totals of every hour and each topic partition's next offset.  Totals are read
from the newest folder alone, however many batches there are.

Spark's success marker commits metrics and offsets together.  Folders without
it are ignored, and a batch that is replayed after its commit changes nothing.
A late message counts from its own arrival time.  One reader at a time may
write to a store.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.functions.orders import order_cost, order_is_valid
from clickwise.sources.versions import finished_folders

FEED_SCHEMA = "msg_id bigint, partition_no int, offset_no bigint, arrived_at timestamp, line string"
SLICE_SECONDS = 10
STORE_SCHEMA = ("key timestamp, orders bigint, valid_orders bigint, revenue double, latest timestamp, "
                "partition_no int, next_offset bigint, kind string")


def read_order_feed(spark: SparkSession, folder: str, file_glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Order messages as a stream of Parquet files (a topic reader such as
    Kafka slots in here with the same columns).

    ``file_glob`` names what to read in the folder: files, or tables that are
    folders of files themselves.
    """
    r = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    # Braces make any name a pattern; Spark streams from a single file only by a pattern.
    return r.parquet(f"{folder.rstrip('/')}/{{{file_glob}}}" if file_glob else folder)


def read_order_topic(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest",
                     max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Order messages from a Kafka topic, shaped like the file feed
    (needs the Kafka connector on the classpath)."""
    r = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
         .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        r = r.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    raw = r.load()
    msg_id = F.xxhash64("topic", "partition", "offset")
    return raw.select(msg_id.alias("msg_id"), F.col("partition").alias("partition_no"), F.col("offset").alias("offset_no"),
                      F.col("timestamp").alias("arrived_at"), F.col("value").cast("string").alias("line"))


def parse_orders(messages: DataFrame) -> DataFrame:
    """Per message: whether the order is valid and what it costs."""
    return messages.select("msg_id", "partition_no", "offset_no", "arrived_at",
                           order_is_valid("line").alias("valid"), order_cost("line").alias("cost"))


MERGED = "merged"
MERGE_BATCHES = 20  # a run joins its finished batches whenever there are so many


def _commits(spark: SparkSession, store: str) -> list[str]:
    """The names of a store's finished batches, oldest first: number, reader and batch id.

    Batches that were merged count once: the folder that holds them all has
    the number of the last one, "merged" and the number of the first one.
    """
    found = [(name.split("-"), name) for name in finished_folders(spark, store)]
    merged = [(int(parts[2]), int(parts[0]), name) for parts, name in found if parts[1] == MERGED]

    def replaced(parts: list[str], name: str) -> bool:
        first, last = int(parts[2] if parts[1] == MERGED else parts[0]), int(parts[0])
        return any(a <= first and last <= b and name != other and (parts[1] != MERGED or (a, b) != (first, last) or name < other)
                   for a, b, other in merged)

    return [name for parts, name in found if not replaced(parts, name)]


def merge_batches(spark: SparkSession, store: str, names: list[str]) -> str:
    """Write the slices of successive batches as one folder, which from then on counts instead of them."""
    first = names[0].split("-")
    first = first[2] if first[1] == MERGED else first[0]
    merged = f"{names[-1].split('-')[0]}-{MERGED}-{first}-{uuid.uuid4().hex[:8]}"
    slices = _added(_slices(spark, store, names)).withColumn("kind", F.lit("slice"))
    slices.coalesce(1).write.partitionBy("kind").parquet(f"{store}/{merged}")
    return merged


def _delete(spark: SparkSession, store: str, names: list[str]) -> None:
    for name in names:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{store}/{name}")
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def _added(rows: DataFrame) -> DataFrame:
    return rows.groupBy("key").agg(F.sum("orders").alias("orders"), F.sum("valid_orders").alias("valid_orders"),
                                   F.sum("revenue").alias("revenue"), F.max("latest").alias("latest"))


def _read(spark: SparkSession, store: str, commit: list[str]) -> DataFrame:
    """The rows of one batch, or none."""
    return spark.read.schema(STORE_SCHEMA).parquet(f"{store}/{commit[0]}") if commit else spark.createDataFrame([], STORE_SCHEMA)


def _slices(spark: SparkSession, store: str, commits: list[str]) -> DataFrame:
    """The slices of any number of batches."""
    some = [f"{store}/{name}/kind=slice" for name in finished_folders(spark, store, "kind=slice") if name in set(commits)]
    return spark.read.schema(STORE_SCHEMA).parquet(*some) if some else spark.createDataFrame([], STORE_SCHEMA)


def read_state(spark: SparkSession, store: str) -> DataFrame:
    """The newest batch's rows, by kind: hour and offset (over all batches), start (where its reader began) and slice
    (its own)."""
    return _read(spark, store, _commits(spark, store)[-1:])


def batch_slices(parsed: DataFrame, start: DataFrame) -> DataFrame:
    """A batch's metrics per slice and topic partition, from the offsets ``start`` (partition_no, next_offset) on."""
    # One row per topic partition: a bounded broadcast.
    begin = F.broadcast(start.select("partition_no", F.col("next_offset").alias("_from")))
    unseen = F.coalesce(F.col("offset_no") >= F.col("_from"), F.lit(True))
    slice_start = F.timestamp_seconds(F.floor(F.unix_seconds("arrived_at") / SLICE_SECONDS) * SLICE_SECONDS)
    return parsed.join(begin, "partition_no", "left").where(unseen).groupBy(slice_start.alias("key"), "partition_no").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if("valid").alias("valid_orders"),
        F.coalesce(F.sum(F.when(F.col("valid"), F.col("cost"))), F.lit(0.0)).alias("revenue"),
        F.max("arrived_at").alias("latest"), (F.max("offset_no") + 1).alias("next_offset"))


def next_state(batch: DataFrame, before: DataFrame, start: DataFrame) -> DataFrame:
    """What the store holds after a batch of slices, given its state before and where the batch's reader began."""

    def past(kind: str) -> DataFrame:
        return before.where(F.col("kind") == kind).drop("kind")

    kinds = {
        "slice": _added(batch),
        "hour": _added(batch.withColumn("key", F.date_trunc("hour", "key")).unionByName(past("hour"))),
        "offset": batch.unionByName(past("offset")).groupBy("partition_no").agg(F.max("next_offset").alias("next_offset")),
        "start": start,
    }
    state = before.limit(0)
    for kind, rows in kinds.items():
        state = state.unionByName(rows.withColumn("kind", F.lit(kind)), allowMissingColumns=True)
    return state


def run_order_metrics(spark: SparkSession, folder: str, store: str, checkpoint: str, file_glob: str | None = None,
                      max_files_per_trigger: int | None = None, timeout_s: float | None = None) -> None:
    """Drain the available messages into the metric store and stop.

    Progress lives in the checkpoint.  A reader whose checkpoint is new to the
    store counts only messages from the stored offsets on (all, if there are
    none).  The store keeps where it began, so that this also holds after a
    crash in any batch.

    A run merges its older batches as it goes on, and deletes what it has
    merged one merge later, so that readers of the old folders can finish.
    Folders of earlier runs are never deleted.
    """
    parsed = parse_orders(read_order_feed(spark, folder, file_glob, max_files_per_trigger))
    # Batch ids restart with a new checkpoint, so a batch's name has both.
    reader = hashlib.sha1(checkpoint.encode()).hexdigest()[:16]
    own: list[str] = []      # folders that this run wrote and that still count
    merged: list[str] = []   # those that the latest merge replaced

    def commit(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        last = _commits(session, store)[-1:]
        number, writer, written_id = last[0].split("-")[:3] if last else ("0", "", "")
        if (writer, written_id) == (reader, str(batch_id)):
            return  # replayed after its commit
        before = _read(session, store, last)
        start = before.where(F.col("kind") == ("start" if writer == reader else "offset")).select("partition_no", "next_offset")
        name = f"{int(number) + 1:012d}-{reader}-{batch_id}-{uuid.uuid4().hex[:8]}"
        slices = batch_slices(batch, start).persist()
        next_state(slices, before, start).write.partitionBy("kind").parquet(f"{store}/{name}")
        slices.unpersist()
        own.append(name)
        if len(own) > MERGE_BATCHES:
            older = own[:-1]
            own[:-1] = [merge_batches(session, store, older)]
            _delete(session, store, merged)
            merged[:] = older

    q = (parsed.writeStream.foreachBatch(commit).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination(timeout_s) if timeout_s else q.awaitTermination()


def run_order_parse(spark: SparkSession, folder: str, sink: str, checkpoint: str, file_glob: str | None = None) -> None:
    """Write every parsed message to a Parquet file sink (exactly once)."""
    parsed = parse_orders(read_order_feed(spark, folder, file_glob)).select("msg_id", "valid", "cost")
    q = (parsed.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()


# The fields of an order line, in order.
ORDER_FIELDS = ("phone_no", "owner_name", "optdate", "prodname", "sm_name", "offerid", "offername", "business_name",
                "owner_code", "prodprcid", "prodprcname", "effdate", "expdate", "orderdate", "cost", "mode_time",
                "prodstatus", "run_name", "orderno", "offertype")
ORDER_TIMES = ("optdate", "effdate", "expdate", "orderdate")


def is_order_line(line: str = "line") -> Column:
    return F.coalesce(F.size(F.split(line, ";", -1)) == len(ORDER_FIELDS), F.lit(False))


def typed_orders(lines: DataFrame) -> DataFrame:
    """Order lines as typed columns; what is empty or can't be read is NULL, and so is an invalid order's cost."""
    fields = F.split("line", ";", -1)

    def typed(i: int, name: str) -> Column:
        text = F.nullif(fields[i], F.lit(""))
        if name in ORDER_TIMES:
            return F.try_to_timestamp(F.concat(text, F.lit(" +00:00")), F.lit("yyyy-MM-dd HH:mm:ss XXX"))
        return {"cost": order_cost("line"), "offertype": text.try_cast("int")}.get(name, text)

    return lines.select(*(typed(i, name).alias(name) for i, name in enumerate(ORDER_FIELDS)))


def land_orders(spark: SparkSession, folder: str, table: str, rejects: str, checkpoint: str,
                file_glob: str | None = None) -> None:
    """Append the available messages' orders to a table, each distinct line once, and set other lines aside.

    A run with the same checkpoint goes on where the last one stopped.  Its
    state holds one digest per distinct line, spread over the shuffle
    partitions, since a line may be sent again at any time.
    """
    feed = read_order_feed(spark, folder, file_glob)
    once = feed.where(is_order_line()).withColumn("digest", F.sha2("line", 256)).dropDuplicates(["digest"])
    unreadable = feed.where(~is_order_line()).select("msg_id", "line")
    for name, rows, path in (("orders", typed_orders(once), table), ("rejects", unreadable, rejects)):
        (rows.writeStream.format("parquet").option("path", path).option("checkpointLocation", f"{checkpoint}/{name}")
         .outputMode("append").trigger(availableNow=True).start().awaitTermination())


def slice_metrics(spark: SparkSession, store: str) -> DataFrame:
    """Orders, valid orders and revenue per ten-second arrival slice."""
    slices = _slices(spark, store, _commits(spark, store)).where("key IS NOT NULL")
    return slices.groupBy(F.col("key").alias("window_start")).agg(
        F.sum("orders").alias("orders"), F.sum("valid_orders").alias("valid_orders"), F.sum("revenue").alias("revenue"))


def running_totals(spark: SparkSession, store: str) -> DataFrame:
    """All-time orders, valid orders and revenue."""
    return read_state(spark, store).where("kind = 'hour'").agg(
        F.coalesce(F.sum("orders"), F.lit(0)).alias("total_orders"),
        F.coalesce(F.sum("valid_orders"), F.lit(0)).alias("total_valid_orders"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("total_cost"))


def hourly_snapshots(spark: SparkSession, store: str) -> DataFrame:
    """Cumulative totals before each whole hour H, from the first boundary
    after the earliest message to the first boundary at or after the latest.
    Rows are bounded by the number of hours spanned."""
    hours = read_state(spark, store).where("kind = 'hour' AND key IS NOT NULL")
    span = hours.agg(F.min("key").alias("_lo"), F.max("latest").alias("_hi")).where(F.col("_lo").isNotNull())
    one_hour = F.expr("INTERVAL 1 HOUR")
    first = F.col("_lo") + one_hour
    last = F.when(F.date_trunc("hour", "_hi") == F.col("_hi"), F.col("_hi")).otherwise(F.date_trunc("hour", "_hi") + one_hour)
    grid = span.select(F.explode(F.sequence(first, F.greatest(first, last), one_hour)).alias("H"))
    # The bucket [H - 1 hour, H) joins snapshot H; a running sum adds all earlier buckets.
    joined = grid.select((F.col("H") - one_hour).alias("key"), "H").join(hours, "key", "left")
    w = Window.orderBy("H").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.select(
        F.date_format("H", "yyyyMMddHH").alias("hour_key"),
        F.sum(F.coalesce("orders", F.lit(0))).over(w).cast("bigint").alias("total_orders"),
        F.sum(F.coalesce("valid_orders", F.lit(0))).over(w).cast("bigint").alias("valid_orders"),
        F.sum(F.coalesce("revenue", F.lit(0.0))).over(w).cast("double").alias("total_cost"))


def metric_cells(spark: SparkSession, store: str) -> DataFrame:
    """The store's latest totals and hourly snapshots as (key, value) rows."""
    t = running_totals(spark, store)
    totals = t.select(F.explode(F.array(
        F.struct(F.lit("totalcost").alias("key"), F.col("total_cost").cast("double").alias("value")),
        F.struct(F.lit("totalOrders").alias("key"), F.col("total_orders").cast("double").alias("value")),
        F.struct(F.lit("totalValidOrders").alias("key"), F.col("total_valid_orders").cast("double").alias("value")),
    )).alias("c")).select("c.*")
    h = hourly_snapshots(spark, store)
    hourly = h.select(F.explode(F.array(
        F.struct(F.concat("hour_key", F.lit("_totalcost")).alias("key"), F.col("total_cost").cast("double").alias("value")),
        F.struct(F.concat("hour_key", F.lit("_totalorders")).alias("key"), F.col("total_orders").cast("double").alias("value")),
        F.struct(F.concat("hour_key", F.lit("_validorders")).alias("key"), F.col("valid_orders").cast("double").alias("value")),
    )).alias("c")).select("c.*")
    return totals.unionByName(hourly)


def batch_cells(spark: SparkSession, store: str) -> DataFrame:
    """What the newest batch added, as (key, value) rows."""
    new = read_state(spark, store).where("kind = 'slice'")
    return new.agg(F.sum("revenue").alias("increase_cost"), F.sum("orders").cast("double").alias("increase_order"),
                   F.sum("valid_orders").cast("double").alias("increase_valid_order")).unpivot(
        [], ["increase_cost", "increase_order", "increase_valid_order"], "key", "value")


def order_board(spark: SparkSession, store: str) -> DataFrame:
    """The dashboard's current figures as (key, value) rows: totals, what the newest batch added, and the next offset
    of every topic partition."""
    totals = running_totals(spark, store).select(
        F.col("total_orders").cast("double").alias("totalOrders"),
        F.col("total_valid_orders").cast("double").alias("totalValidOrders"), F.col("total_cost").alias("totalcost"))
    offsets = read_state(spark, store).where("kind = 'offset'").select(
        F.concat(F.lit("orders_"), "partition_no").alias("key"), F.col("next_offset").cast("double").alias("value"))
    cells = totals.unpivot([], totals.columns, "key", "value").unionByName(batch_cells(spark, store))
    return cells.withColumn("value", F.coalesce("value", F.lit(0.0))).unionByName(offsets)
