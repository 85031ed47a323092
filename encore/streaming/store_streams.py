"""Structured Streaming jobs over the store's invoice and line files.

Each job reads a folder of Parquet files as a stream (files are taken in
arrival order), keeps its progress and operator state in a checkpoint
folder, and writes tables that a restart continues without loss or double
counting:

* The line ingest appends to a file sink, whose commit log makes each
  micro-batch land exactly once.
* State tables hold changes and snapshots. Every micro-batch writes full values
  (the aggregate so far, never an increment) of the keys it touches to a folder
  of its own, so a batch that stops half-way harms no earlier one and its replay
  rewrites its own folder alone. Now and then the changes are compacted into a
  snapshot with one row per key. It counts from the moment its last file is in
  place; until then readers use the snapshot before it and the changes since.
  Folders that a snapshot replaces are left for the store's own retention rules.

No job uses a watermark: a row that arrives late still updates its own key
or day, so de-duplication state is kept for every key seen. For large streams,
run with the RocksDB state store provider. Lines meet their invoices in stored
tables instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions import columns as C
from encore.sources.schemas import STORE_SCHEMAS
from encore.sources.storage import complete_folders

#: Micro-batches between two snapshots of a state table.
SNAPSHOT_EVERY = 20
# Spark doesn't list folders that begin with an underscore, so reading the changes skips the snapshots.
_SNAPSHOTS = "_snapshots"


def read_stream(
    spark: SparkSession, folder: str, table: str, *, file_glob: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files of ``table`` from ``folder`` with the declared schema.

    ``file_glob`` picks the table's files when the folder holds other files
    too; ``max_files`` caps the files per micro-batch.
    """
    reader = spark.readStream.schema(STORE_SCHEMAS[table])
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def write_state(updates: DataFrame, table: str, batch_id: int) -> None:
    """Store the new rows of the keys that a micro-batch touched, in the batch's own folder."""
    updates.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")


def _state_rows(spark: SparkSession, table: str) -> tuple[DataFrame, int]:
    """The latest snapshot with all changes since, each row with its ``batch``, and the snapshot's batch (or -1)."""
    snapshots = complete_folders(spark, f"{table}/{_SNAPSHOTS}")
    last = max((int(name.removeprefix("upto=")) for name in snapshots), default=-1)
    rows = spark.read.parquet(table)
    if last >= 0:
        snapshot = spark.read.parquet(f"{table}/{_SNAPSHOTS}/upto={last}").withColumn("batch", F.lit(last))
        rows = rows.where(F.col("batch") > last).unionByName(snapshot)
    return rows, last


def compact_state(spark: SparkSession, table: str, keys: list[str], upto: int | None = None) -> None:
    """Store one row per key, its latest up to batch ``upto`` (by default the last), as a new snapshot."""
    rows, last = _state_rows(spark, table)
    if upto is None:
        upto = spark.read.parquet(table).agg(F.max("batch")).first()[0]
    if upto is None or upto <= last:
        return
    values = [c for c in rows.columns if c not in (*keys, "batch")]
    latest = _latest(rows.where(F.col("batch") <= upto), keys, values)
    latest.write.mode("overwrite").parquet(f"{table}/{_SNAPSHOTS}/upto={upto}")


def _store_changes(table: str, keys: list[str]):
    """Write each micro-batch of changed rows, and a snapshot after every ``SNAPSHOT_EVERY`` of them."""

    def store(batch: DataFrame, batch_id: int) -> None:
        write_state(batch, table, batch_id)
        if (batch_id + 1) % SNAPSHOT_EVERY == 0:
            compact_state(batch.sparkSession, table, keys, batch_id)

    return store


def ingest_invoice_lines(lines: DataFrame, table: str, checkpoint: str) -> None:
    """Append each invoice line once to ``table``; copies are dropped even across micro-batches."""
    _run(
        lines.dropDuplicates(["invoice_line_id"])
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", table)
        .outputMode("append")
    )


def customer_last_purchase(invoices: DataFrame, table: str, checkpoint: str) -> None:
    """Keep one row per customer id: invoices, spend and first and last purchase."""
    state = invoices.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("total").cast(C.MONEY).alias("total_spent"),
        F.min("invoice_date").alias("first_purchase"),
        F.max("invoice_date").alias("last_purchase"),
    )
    _run(
        state.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_store_changes(table, ["customer_id"]))
    )


def genre_units(lines: DataFrame, track: DataFrame, genre: DataFrame, table: str, checkpoint: str) -> None:
    """Keep running units and revenue per genre id from a stream of lines and the static catalogue."""
    catalogue = track.select("track_id", "genre_id").join(
        genre.select("genre_id", F.col("name").alias("genre")), "genre_id"
    )
    state = (
        lines.dropDuplicates(["invoice_line_id"])
        .join(catalogue, "track_id")
        .groupBy("genre_id", "genre")
        .agg(
            F.sum("quantity").cast("bigint").alias("units"),
            F.sum(C.amount()).cast(C.MONEY).alias("revenue"),
        )
    )
    _run(
        state.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_store_changes(table, ["genre_id", "genre"]))
    )


def country_daily_revenue(invoices: DataFrame, lines: DataFrame, out: str, checkpoint: str) -> None:
    """Keep daily revenue per billing country from streams of invoices and lines.

    What arrives is stored per micro-batch in the checkpoint folder, and lines meet
    their invoices there by a plain join: a pair belongs to the micro-batch in which
    the later of the two arrived first. So no row waits in the memory of a state
    store; each micro-batch reads the few columns stored of those before it.

    Matched lines are stored per (month, micro-batch) under ``out/matched``;
    after each micro-batch the days it touched are recomputed from all their
    matched lines, of which only the touched months are read, and stored in
    ``out/daily``. A replayed micro-batch overwrites its own folders, so
    nothing counts twice.
    """
    both = lines.select("invoice_id", "invoice_line_id", C.amount().alias("amount"), F.lit(False).alias("is_invoice")).unionByName(
        invoices.select("invoice_id", "billing_country", "invoice_date", F.lit(True).alias("is_invoice")), allowMissingColumns=True
    )
    arrived_path = f"{checkpoint}/arrived"
    matched_path = f"{out}/matched"
    store = _store_changes(f"{out}/daily", ["billing_country", "day"])

    def newly_matched(batch: DataFrame, batch_id: int) -> DataFrame:
        batch.write.mode("overwrite").parquet(f"{arrived_path}/batch={batch_id}")
        arrived = batch.sparkSession.read.schema(batch.schema).parquet(arrived_path).where(F.col("batch") <= batch_id)
        once = arrived.where("not is_invoice").groupBy("invoice_line_id", "invoice_id").agg(
            F.min("batch").alias("line_batch"), F.min("amount").alias("amount")
        )
        known = arrived.where("is_invoice").select("invoice_id", "billing_country", "invoice_date", "batch")
        return once.join(known, "invoice_id").where(F.greatest("line_batch", "batch") == batch_id)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        per_invoice = newly_matched(batch, batch_id).groupBy(
            C.country_key("billing_country").alias("billing_country"),
            F.to_date("invoice_date").alias("day"),
            "invoice_id",
        ).agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("revenue"))
        month = F.coalesce(F.date_format("day", "'m'yyyyMM"), F.lit("undated"))
        own = f"{matched_path}/batch={batch_id}"
        per_invoice.withColumn("month", month).write.mode("overwrite").partitionBy("month").parquet(own)
        written = spark.read.schema(per_invoice.withColumn("month", month).schema).parquet(own)
        months = [row.month for row in written.select("month").distinct().collect()]
        days = written.select(F.col("day").alias("touched")).distinct()
        daily = (
            spark.read.schema(written.schema).parquet(matched_path)
            .where(F.col("month").isin(months))
            .join(days, F.col("day").eqNullSafe(F.col("touched")), "left_semi")
            .groupBy("billing_country", "day")
            .agg(
                F.count_distinct("invoice_id").alias("invoices"),
                F.sum("lines").cast("bigint").alias("lines"),
                F.sum("revenue").cast(C.MONEY).alias("revenue"),
            )
        )
        store(daily, batch_id)

    _run(both.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write))


def _latest(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("latest")).select(*keys, "latest.*")


def read_state(spark: SparkSession, table: str, keys: list[str], values: list[str]) -> DataFrame:
    """The latest row of each key in a state table written by these jobs."""
    return _latest(_state_rows(spark, table)[0], keys, values)
