"""Streaming ingest and merge jobs.

Every ``start_*`` function returns the started ``StreamingQuery``. ``trigger`` is passed
to ``DataStreamWriter.trigger`` (default: process what is available, then stop), and
``max_files_per_trigger`` bounds each micro-batch (1000 files by default). Progress lives in ``checkpoint``
(default: a folder under ``spark.checkpoint.dir`` named after the job and environment).

* bronze trips: each micro-batch stored in bronze partitions of its own, which a restart replaces.
* silver trip summary: a stateful streaming aggregate (update mode, no watermark) whose
  changed date pairs replace theirs in the small silver table after each micro-batch.
* hourly windows: per pickup zone and hour; changed windows replace theirs after each
  micro-batch, and trips behind the watermark are stored apart. Trips dated later than they can
  have happened are kept apart by a job of their own.
* latest forecast, order mart, customer mart: the incremental merges run per micro-batch;
  several inputs are read as one union of tagged streams.
* unpaid orders: the first dates of orders and payments, merged per micro-batch.
* payment checks: a stateful count per check key; violations kept in a small table.
* CSV seed files: new files' lines numbered and parsed per micro-batch into raw tables,
  quarantine and report.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakestrata.config import stream_checkpoint
from lakestrata.names import Environment
from lakestrata.operators.shop import PAYMENT_METHODS
from lakestrata.operators.trips import trip_daily_totals
from lakestrata.plans import incremental as inc
from lakestrata.plans.erasure import without_erased_names
from lakestrata.plans.latest import KeyedRows, forecast_latest
from lakestrata.plans.layers import BRONZE_TRIPS, QUALITY_SCHEMA, SILVER_TRIP_SUMMARY
from lakestrata.plans.seeds import seed_tables
from lakestrata.plans.unpaid_orders import merge_orders_and_payments, order_payments
from lakestrata.sinks.tables import Table, null_safe_semi, restrict_partitions, session_settings
from lakestrata.sources.csv_seeds import load_report, number_lines, parse_seed_lines, rejected_lines, typed_rows

DEFAULT_TRIGGER: Mapping[str, object] = {"availableNow": True}
# Keeps a first run over a large backlog from being one micro-batch.
DEFAULT_MAX_FILES = 1000


def file_stream(
    spark: SparkSession, path: str, schema: T.StructType | str, fmt: str = "parquet", max_files_per_trigger: int | None = None, **options
) -> DataFrame:
    reader = spark.readStream.format(fmt).schema(schema).options(**options)
    return reader.option("maxFilesPerTrigger", max_files_per_trigger or DEFAULT_MAX_FILES).load(path)


def _start(
    spark: SparkSession,
    stream: DataFrame,
    name: str,
    env: Environment,
    handler: Callable[[DataFrame, int, str], None],
    checkpoint: str | None,
    trigger: Mapping[str, object] | None,
    output_mode: str = "append",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that passes ``handler`` each micro-batch, its number and the query's id.

    The id is kept in the checkpoint. With it a batch is told from one of the same number that
    another checkpoint counted.
    """
    query_id: Future[str] = Future()

    def run(batch: DataFrame, batch_id: int) -> None:
        source = query_id.result()
        batch.persist()
        try:
            handler(batch, batch_id, source)
        finally:
            batch.unpersist()

    location = checkpoint or stream_checkpoint(spark, f"{name}-{env.tag or 'default'}")
    writer = (
        stream.writeStream.queryName(f"{name}_{env.tag or 'default'}")
        .outputMode(output_mode)
        .foreachBatch(run)
        .option("checkpointLocation", location)
        .trigger(**dict(trigger or DEFAULT_TRIGGER))
    )
    # the number of state partitions is fixed when a query first starts and then kept
    # in its checkpoint; size it to the state, not to the input
    settings = {"spark.sql.shuffle.partitions": str(state_partitions)} if state_partitions else {}
    with session_settings(spark, settings):
        query = writer.start()
    query_id.set_result(query.id)
    return query


# -- trips -------------------------------------------------------------------------------


def bronze_trips_stream_table(spark: SparkSession, env: Environment) -> Table:
    return Table(spark, env.table(BRONZE_TRIPS[0], "trips_stream"))


def start_bronze_trips(
    spark: SparkSession, landing: str, schema, env: Environment, checkpoint: str | None = None, trigger=None, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Store each micro-batch of trip records in bronze exactly once."""
    table = bronze_trips_stream_table(spark, env)
    stream = file_stream(spark, landing, schema, max_files_per_trigger=max_files_per_trigger)
    return _start(spark, stream, "bronze_trips", env, lambda b, i, s: inc.store_batch(table, b, i, s), checkpoint, trigger)


def silver_summary_stream_table(spark: SparkSession, env: Environment) -> Table:
    return Table(spark, env.table(SILVER_TRIP_SUMMARY[0], "nyctaxi_aggregate_stream"))


def start_silver_trip_summary(
    spark: SparkSession,
    landing: str,
    schema,
    env: Environment,
    checkpoint: str | None = None,
    trigger=None,
    max_files_per_trigger: int | None = None,
    state_partitions: int = 8,
) -> StreamingQuery:
    """Running daily totals per date pair; changed pairs merged after every micro-batch.

    The state holds one row per pair of dates, whatever the trip volume, so a few state
    partitions suffice.
    """
    table = silver_summary_stream_table(spark, env)
    trips = file_stream(spark, landing, schema, max_files_per_trigger=max_files_per_trigger)
    totals = trip_daily_totals(trips)

    def merge(batch: DataFrame, batch_id: int, source: str) -> None:
        key = ["pickup_date", "dropoff_date"]
        inc.replace_small_by_key(table, batch, batch.select(*key), key)

    return _start(
        spark, totals, "silver_trip_summary", env, merge, checkpoint, trigger, output_mode="update", state_partitions=state_partitions
    )


def hourly_windows_table(spark: SparkSession, env: Environment) -> Table:
    return Table(spark, env.table(SILVER_TRIP_SUMMARY[0], "trip_hourly_zone"))


def future_trips_table(spark: SparkSession, env: Environment) -> Table:
    return Table(spark, env.table(BRONZE_TRIPS[0], "trips_after_arrival"))


def _dated_trips(trips: DataFrame, latest: dt.datetime | None) -> DataFrame:
    """Trips with ``event_time`` and ``plausible``, whether it is known and not after ``latest``.

    To compare it with the time of a file, the local pickup time is read as if it were UTC. Without ``latest`` the bound is a day after the trip's file was written,
    the same on every run; the day covers local clocks ahead of UTC.
    """
    t = F.col("tpep_pickup_datetime")
    seconds = F.expr("extract(SECOND FROM tpep_pickup_datetime)")
    event_time = F.make_timestamp(F.year(t), F.month(t), F.day(t), F.hour(t), F.minute(t), seconds, F.lit("UTC"))
    if latest is None:
        in_time = event_time <= F.col("_metadata.file_modification_time") + F.expr("INTERVAL 24 HOURS")
    else:
        in_time = t <= F.lit(latest).cast("timestamp_ntz")
    return trips.withColumns({"event_time": event_time, "plausible": F.coalesce(in_time, F.lit(False))})


def start_future_trips(
    spark: SparkSession,
    landing: str,
    schema,
    env: Environment,
    latest: dt.datetime | None = None,
    checkpoint: str | None = None,
    trigger=None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Store the trips that the hourly windows leave out: pickup time unknown or after ``latest``."""
    table = future_trips_table(spark, env)
    trips = _dated_trips(file_stream(spark, landing, schema, max_files_per_trigger=max_files_per_trigger), latest)
    apart = trips.where(~F.col("plausible")).drop("event_time", "plausible")
    return _start(spark, apart, "future_trips", env, lambda b, i, s: inc.store_batch(table, b, i, s), checkpoint, trigger)


def late_trips_table(spark: SparkSession, env: Environment) -> Table:
    return Table(spark, env.table(BRONZE_TRIPS[0], "trips_after_watermark"))


WINDOW_KEY = ("window_start", "pickup_zip")
#: What a window adds up, and how values of two batches combine.
WINDOW_SUMS = {"trips": F.sum, "total_fare": F.sum, "fares": F.sum, "latest": F.max}


def hourly_windows(table: Table) -> DataFrame:
    """The windows as readers want them."""
    return table.df.select(
        "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "pickup_zip",
        "trips", "total_fare", F.try_divide("total_fare", "fares").alias("avg_fare"),
    )


def start_trip_hourly_windows(
    spark: SparkSession,
    landing: str,
    schema,
    env: Environment,
    watermark: str = "2 hours",
    latest: dt.datetime | None = None,
    checkpoint: str | None = None,
    trigger=None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Trips and fares per pickup zone and hour; trips behind the watermark are stored apart.

    The watermark is the latest pickup of earlier micro-batches less the given delay. A trip whose
    hour ended before it changes no window and goes to ``late_trips_table``. A trip dated after
    ``latest`` (by default a day after its file was written) would end all earlier windows, so it
    is left to ``start_future_trips``. So every trip ends up in one place.

    Each window remembers its values before the batch that changed it last, so a batch that runs
    again after a stop counts once. Only days with changed windows are rewritten.
    """
    table, late_table = hourly_windows_table(spark, env), late_trips_table(spark, env)
    trips = _dated_trips(file_stream(spark, landing, schema, max_files_per_trigger=max_files_per_trigger), latest)
    hour = F.date_trunc("hour", "tpep_pickup_datetime").cast("timestamp_ntz")

    def before(stored: DataFrame, run: str) -> DataFrame:
        """Windows as they were before this run of a batch; those it created are left out."""
        again = F.col("changed_by") == run
        old = {name: F.when(again, F.col(f"old_{name}")).otherwise(F.col(name)) for name in WINDOW_SUMS}
        return stored.select(*WINDOW_KEY, *[value.alias(name) for name, value in old.items()]).where("trips is not null")

    def replace_windows(new: DataFrame, run: str) -> None:
        """Add the windows of a batch to the stored ones."""
        day = F.to_date("window_start").alias("window_date")
        touched = new.select(*WINDOW_KEY, day)
        rows = new.select("*", *[F.lit(None).cast(new.schema[name].dataType).alias(f"old_{name}") for name in WINDOW_SUMS])
        if table.exists():
            stored = restrict_partitions(table.df, "window_date", touched)
            old = before(null_safe_semi(stored, touched, WINDOW_KEY), run)
            rows = rows.unionByName(old.select("*", *[F.col(name).alias(f"old_{name}") for name in WINDOW_SUMS]))
        sums = [add(kind + name).alias(kind + name) for kind in ("", "old_") for name, add in WINDOW_SUMS.items()]
        result = rows.groupBy(*WINDOW_KEY).agg(*sums).select("*", F.lit(run).alias("changed_by"), day)
        if not table.exists():
            table.create_if_not_exists(result.schema, partition_by=["window_date"])
        inc.merge_by_key(table, result, WINDOW_KEY, touched, partition="window_date")

    def merge(batch: DataFrame, batch_id: int, source: str) -> None:
        run = f"{source}-{batch_id}"
        ended = F.lit(None).cast("timestamp_ntz")
        if table.exists():
            seen = before(table.df, run).agg(F.max("latest")).first()[0]
            ended = F.lit(seen).cast("timestamp_ntz") - F.expr(f"INTERVAL {watermark}")
        late = F.coalesce(hour + F.expr("INTERVAL 1 HOUR") <= ended, F.lit(False))
        inc.store_batch(late_table, batch.where(late), batch_id, source)
        new = batch.where(~late).groupBy(hour.alias("window_start"), "pickup_zip").agg(
            F.count("*").alias("trips"), F.sum("fare_amount").alias("total_fare"),
            F.count("fare_amount").alias("fares"), F.max("tpep_pickup_datetime").alias("latest"),
        ).persist()  # every step below reads these few rows instead of the batch
        try:
            replace_windows(new, run)
        finally:
            new.unpersist()

    stream = trips.where("plausible").drop("event_time", "plausible")
    return _start(spark, stream, "trip_hourly_windows", env, merge, checkpoint, trigger)


# -- forecast ------------------------------------------------------------------------------


def start_forecast_latest(
    spark: SparkSession, landing: str, schema, env: Environment, checkpoint: str | None = None, trigger=None, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Merge every micro-batch of forecast versions into the latest-version table."""
    latest = forecast_latest(spark, env)
    stream = file_stream(spark, landing, schema, max_files_per_trigger=max_files_per_trigger)
    return _start(spark, stream, "forecast_latest", env, lambda b, i, s: latest.merge(b), checkpoint, trigger)


# -- shop marts ------------------------------------------------------------------------------


def tagged_union(streams: Mapping[str, DataFrame]) -> DataFrame:
    """One stream of ``(kind, <kind> struct ...)`` rows from several differently shaped streams."""
    names = list(streams)
    parts = []
    for name, df in streams.items():
        cols = [F.lit(name).alias("kind")]
        for other in names:
            if other == name:
                cols.append(F.struct(*[F.col(c) for c in df.columns]).alias(other))
            else:
                cols.append(F.lit(None).cast(T.StructType(streams[other].schema.fields)).alias(other))
        parts.append(df.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _part(batch: DataFrame, kind: str) -> DataFrame:
    return batch.where(F.col("kind") == kind).select(f"{kind}.*")


def start_order_mart(
    spark: SparkSession, orders_landing: str, payments_landing: str, schemas: Mapping[str, object], env: Environment, checkpoint: str | None = None, trigger=None, max_files_per_trigger: int | None = None, buckets: int = inc.DEFAULT_BUCKETS
) -> StreamingQuery:
    """Order mart kept current from an order stream and a payment stream."""
    tables = inc.order_mart_tables(spark, env)
    stream = tagged_union(
        {
            "orders": file_stream(spark, orders_landing, schemas["orders"], max_files_per_trigger=max_files_per_trigger),
            "payments": file_stream(spark, payments_landing, schemas["payments"], max_files_per_trigger=max_files_per_trigger),
        }
    )

    def merge(batch: DataFrame, batch_id: int, source: str) -> None:
        inc.merge_order_batch(
            spark, tables, batch_id, orders=_part(batch, "orders"), payments=_part(batch, "payments"), buckets=buckets, source=source
        )

    return _start(spark, stream, "order_mart", env, merge, checkpoint, trigger)


def start_unpaid_orders(
    spark: SparkSession, orders_landing: str, payments_landing: str, schemas: Mapping[str, object], env: Environment, checkpoint: str | None = None, trigger=None, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Dates of orders and first payments kept current, for ``unpaid_orders`` to read."""
    state = order_payments(spark, env)
    landings = {"orders": orders_landing, "payments": payments_landing}
    stream = tagged_union(
        {k: file_stream(spark, path, schemas[k], max_files_per_trigger=max_files_per_trigger) for k, path in landings.items()}
    )

    def merge(batch: DataFrame, batch_id: int, source: str) -> None:
        merge_orders_and_payments(state, _part(batch, "orders"), _part(batch, "payments"))

    return _start(spark, stream, "unpaid_orders", env, merge, checkpoint, trigger)


def start_customer_mart(
    spark: SparkSession, landings: Mapping[str, str], schemas: Mapping[str, object], env: Environment, checkpoint: str | None = None, trigger=None, max_files_per_trigger: int | None = None, buckets: int = inc.DEFAULT_BUCKETS
) -> StreamingQuery:
    """Customer mart kept current from customer, order and payment streams."""
    tables = inc.customer_mart_tables(spark, env)
    stream = tagged_union(
        {k: file_stream(spark, landings[k], schemas[k], max_files_per_trigger=max_files_per_trigger) for k in ("customers", "orders", "payments")}
    )

    def merge(batch: DataFrame, batch_id: int, source: str) -> None:
        inc.merge_customer_batch(
            spark,
            tables,
            batch_id,
            customers=_part(batch, "customers"),
            orders=_part(batch, "orders"),
            payments=_part(batch, "payments"),
            buckets=buckets,
            source=source,
        )

    return _start(spark, stream, "customer_mart", env, merge, checkpoint, trigger)


# -- payment checks ----------------------------------------------------------------------------


def payment_violations_table(spark: SparkSession, env: Environment) -> Table:
    return Table(spark, env.table(QUALITY_SCHEMA, "payment_check_keys"))


def _highest_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("check_key", "value").agg(F.max("n").alias("n"))


def start_payment_checks(
    spark: SparkSession, landing: str, schema, env: Environment, checkpoint: str | None = None, trigger=None, max_files_per_trigger: int | None = None, methods=PAYMENT_METHODS
) -> StreamingQuery:
    """Running counts per check key (payment id, payment method) in streaming state.

    After each micro-batch the keys that violate a check (ids seen more than once, the
    NULL id, methods outside the accepted list) are merged into a table with their latest
    counts; counts only grow, so keeping the larger count is idempotent.
    """
    table = payment_violations_table(spark, env)
    violations = KeyedRows(table, ["check_key", "value"], _highest_counts)
    payments = file_stream(spark, landing, schema, max_files_per_trigger=max_files_per_trigger)
    keys = payments.select(
        F.explode(
            F.array(
                F.struct(F.lit("id").alias("check_key"), F.col("id").cast("string").alias("value")),
                F.struct(F.lit("payment_method").alias("check_key"), F.col("payment_method").alias("value")),
            )
        ).alias("k")
    ).select("k.*")
    counts = keys.groupBy("check_key", "value").agg(F.count(F.lit(1)).alias("n"))
    accepted = list(methods)

    def merge(batch: DataFrame, batch_id: int, source: str) -> None:
        bad = batch.where(
            ((F.col("check_key") == "id") & (F.col("value").isNull() | (F.col("n") > 1)))
            | ((F.col("check_key") == "payment_method") & F.col("value").isNotNull() & ~F.col("value").isin(accepted))
        )
        violations.merge(bad)

    return _start(spark, counts, "payment_checks", env, merge, checkpoint, trigger, output_mode="update")


def payment_check_report(table: Table) -> DataFrame:
    """``(check_name, column_name, failures)`` from the violation keys."""
    v = table.df
    return v.agg(
        F.count_if((F.col("check_key") == "id") & F.col("value").isNotNull()).alias("u"),
        F.coalesce(F.sum(F.when((F.col("check_key") == "id") & F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nn"),
        F.count_if(F.col("check_key") == "payment_method").alias("av"),
    ).select(
        F.inline(
            F.array(
                F.struct(F.lit("unique").alias("check_name"), F.lit("id").alias("column_name"), F.col("u").alias("failures")),
                F.struct(F.lit("not_null").alias("check_name"), F.lit("id").alias("column_name"), F.col("nn").alias("failures")),
                F.struct(
                    F.lit("accepted_values").alias("check_name"),
                    F.lit("payment_method").alias("column_name"),
                    F.col("av").alias("failures"),
                ),
            )
        )
    )


# -- CSV seed files ------------------------------------------------------------------------------


def start_csv_load(
    spark: SparkSession, landing: str, env: Environment, checkpoint: str | None = None, trigger=None, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Load CSV seed files as they land: each file once, appended to raw tables, quarantine and report.

    Lines are read split-parallel and numbered per file inside the micro-batch; a file is
    always taken whole into one micro-batch, so its header comes with its lines.
    """
    tables = seed_tables(spark, env)
    lines = file_stream(
        spark, landing, "value string", fmt="text", max_files_per_trigger=max_files_per_trigger, lineSep="\n", recursiveFileLookup="true"
    ).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"),
    )
    base = landing

    def load(batch: DataFrame, batch_id: int, source: str) -> None:
        parsed = parse_seed_lines(number_lines(batch, base)).persist()
        try:
            for kind, table in tables.raw.items():
                rows = typed_rows(parsed, kind)
                if kind == "raw_customers":
                    rows = without_erased_names(rows, table)
                inc.store_batch(table, rows, batch_id, source)
            inc.store_batch(tables.quarantine, rejected_lines(parsed), batch_id, source)
            inc.store_batch(tables.report, load_report(parsed), batch_id, source)
        finally:
            parsed.unpersist()

    return _start(spark, lines, "csv_load", env, load, checkpoint, trigger)
