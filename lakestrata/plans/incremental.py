"""Incremental jobs: merge arriving batches, rewriting only what they touch.

Each batch is first stored in a bronze table, in partitions of its own: ``ingest_source`` names
the feed that numbers the batches and ``ingest_batch`` is its number there. Running a batch
again replaces these partitions, so a batch that was stored in part becomes whole and none is
counted twice. Results are then recomputed for the keys the batch touches, from everything
received so far, and merged into the target by dynamic partition overwrite of only the
partitions holding those keys:

* trip summary: bronze partitioned by pickup date; a batch restates the date pairs of
  its pickup dates from the bronze partitions of those dates (pruned at planning) and
  replaces them in the silver table, whose partitions are the months of the pickup dates;
* shop marts: bronze and target partitioned by a hash bucket of their key
  (``key_bucket``, count stored with each table); touched keys are recomputed from the
  touched bronze buckets and replace their old rows in the touched target buckets.

Recomputing from bronze makes every merge independent of how input is split into
batches and of the order batches arrive in (a payment may come before its order).

Each shop mart has bronze tables of its own, so both may be merged in one environment, from the
same or from different batches. Where the daily build has stored its raw tables, the first merge
after it starts from them and stores its mart whole, in buckets.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata.names import Environment
from lakestrata.operators.shop import CUSTOMER_MART_COLUMNS, ORDER_MART_COLUMNS, customer_mart, order_mart
from lakestrata.operators.staging import stage_customers, stage_orders, stage_payments
from lakestrata.operators.trips import SUMMARY_COLUMNS, trip_daily_totals
from lakestrata.plans.erasure import without_erased_names
from lakestrata.plans.layers import BRONZE_TRIPS, MART_SCHEMA, SEED_SCHEMA, SILVER_TRIP_SUMMARY
from lakestrata.sinks.tables import (
    GeneratedColumn,
    Table,
    materialize_table,
    null_safe_semi,
    restrict_partitions,
)

SOURCE = "ingest_source"
BATCH = "ingest_batch"
INGEST_COLUMNS = (SOURCE, BATCH)
# Number of the batch that takes the rows of closed ones, and the property that says which those are.
CLOSED = -1
PROP_CLOSED = "lakestrata.closedBatches"
BUCKET = "key_bucket"
# Hash buckets for key-partitioned merge tables; size it to the data (rows per bucket) when
# creating a table: the count is stored with the table and kept by every later merge.
DEFAULT_BUCKETS = 16


def key_bucket(key: Column, buckets: int = DEFAULT_BUCKETS) -> Column:
    """Stable hash bucket of a key (NULL keys share one bucket)."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def store_batch(
    table: Table,
    batch: DataFrame,
    batch_id: int,
    source: str,
    partition_by: Sequence[str] = (),
    generated=(),
    properties: dict[str, str] | None = None,
) -> None:
    """Store ``batch`` as number ``batch_id`` of ``source``, replacing what an earlier run stored of it.

    A rerun must bring the same rows, as a restarted stream or a repeated load does. A batch that
    ``close_batches`` has closed is refused.
    """
    if batch_id <= _closed_until(table).get(source, CLOSED):
        raise ValueError(f"batch {batch_id} of {source} is closed in {table.name.dotted}")
    tagged = batch.withColumns({SOURCE: F.lit(source), BATCH: F.lit(batch_id).cast("bigint")})
    if not table.exists():
        table.create_if_not_exists(
            tagged.schema,
            partition_by=[*INGEST_COLUMNS, *partition_by],
            generated_columns=list(generated) or None,
            properties=properties,
        )
    merge_partitions(table, tagged)


def _closed_until(table: Table) -> dict[str, int]:
    """The last closed batch of every feed that has one."""
    return json.loads(table.properties().get(PROP_CLOSED, "{}")) if table.exists() else {}


def close_batches(table: Table) -> None:
    """Put the rows of all but the newest batch of every feed together, in one batch that stays.

    Without it the partitions, and so the time to plan a merge, grow with every batch. The newest
    batch stays open, since a stopped load or stream runs it again. The table is written anew, so
    close batches when hundreds have come together rather than after each.
    """
    batches = table.df.where(F.col(BATCH) > CLOSED).groupBy(SOURCE)
    found = batches.agg(F.max(BATCH).alias("newest"), F.min(BATCH).alias("oldest")).collect()  # one row a feed
    newest = {r[SOURCE]: r["newest"] for r in found if r["oldest"] < r["newest"]}
    if not newest:
        return
    old = reduce(lambda a, b: a | b, [(F.col(SOURCE) == s) & (F.col(BATCH) < n) for s, n in newest.items()])
    closed = {**_closed_until(table), **{s: n - 1 for s, n in newest.items()}}
    rows = table.df.withColumn(BATCH, F.when(old, CLOSED).otherwise(F.col(BATCH)))
    table.revise(rows, {PROP_CLOSED: json.dumps(closed)})


def _stored(table: Table) -> DataFrame:
    return table.df.drop(*INGEST_COLUMNS, BUCKET)


def merge_partitions(target: Table, rows: DataFrame) -> None:
    """Replace the target partitions present in ``rows`` with ``rows`` (dynamic overwrite)."""
    target.write(rows, "overwrite", {"partitionOverwriteMode": "dynamic"})


def merge_by_key(
    target: Table, rows: DataFrame, key: Sequence[str], touched: DataFrame, partition: str = BUCKET
) -> None:
    """Replace all target rows of the ``touched`` keys by ``rows``, rewriting only their partitions.

    ``rows`` and ``touched`` carry the partition column, which depends on the key alone. Other
    keys of a touched partition are carried over unchanged.
    """
    existing = restrict_partitions(target.spark.table(target.sql_name), partition, touched)
    keep = null_safe_semi(existing, touched, key, "left_anti")
    merge_partitions(target, keep.unionByName(rows))


# -- trips: daily summary restated per pickup date ---------------------------------------

PICKUP_DATE = GeneratedColumn("pickup_date", "date", "CAST(tpep_pickup_datetime AS DATE)")
# A month holds at most 31 pickup dates with few pairs each, so its partition is one small file.
MONTH = "pickup_month"


@dataclass(frozen=True)
class TripSummaryTables:
    bronze: Table
    silver: Table

    @property
    def summary(self) -> DataFrame:
        """The daily totals, one row per pair of dates."""
        return self.silver.df.select(*SUMMARY_COLUMNS)


def trip_summary_tables(spark: SparkSession, env: Environment) -> TripSummaryTables:
    return TripSummaryTables(
        Table(spark, env.table(BRONZE_TRIPS[0], "trips_by_batch")),
        Table(spark, env.table(SILVER_TRIP_SUMMARY[0], f"{SILVER_TRIP_SUMMARY[1]}_by_month")),
    )


def apply_trip_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, tables: TripSummaryTables, source: str = "trips"
) -> None:
    """Store a trip batch in bronze, then restate the summary of its pickup dates."""
    store_batch(tables.bronze, batch, batch_id, source, partition_by=["pickup_date"], generated=[PICKUP_DATE])
    month = F.date_format("pickup_date", "yyyy-MM")
    dates = batch.select(F.to_date("tpep_pickup_datetime").alias("pickup_date")).distinct().withColumn(MONTH, month)
    rows = restrict_partitions(_stored(tables.bronze), "pickup_date", dates)
    summary = trip_daily_totals(rows).withColumn(MONTH, month)
    if not tables.silver.exists():
        tables.silver.create_if_not_exists(summary.schema, partition_by=[MONTH])
    merge_by_key(tables.silver, summary, ["pickup_date"], dates, MONTH)


def replace_small_by_key(target: Table, rows: DataFrame, keys: DataFrame, key: Sequence[str]) -> None:
    """Replace the rows of ``keys`` in a small table by ``rows``; the table is rewritten whole.

    For tables whose size is bounded by their key domain rather than by the data (the
    summary has one row per pair of dates), one staged rewrite beats partition files.
    """
    if not target.exists():
        target.create_if_not_exists(rows.schema)
    keep = null_safe_semi(target.df, keys, key, "left_anti")
    target.overwrite(keep.unionByName(rows))


# -- shop marts: touched keys recomputed from bronze ---------------------------------------


@dataclass(frozen=True)
class OrderMartTables:
    """The order mart and its bronze rows, both bucketed by order id."""

    orders: Table
    payments: Table
    mart: Table
    raw: dict[str, Table]


@dataclass(frozen=True)
class CustomerMartTables:
    """The customer mart and its bronze rows.

    Customers and orders are bucketed by customer id and payments by order id. ``order_owners``
    repeats the two ids of each order, bucketed by order id, to find who a payment concerns.
    """

    customers: Table
    orders: Table
    order_owners: Table
    payments: Table
    mart: Table
    raw: dict[str, Table]


def _raw_tables(spark: SparkSession, env: Environment) -> dict[str, Table]:
    return {k: Table(spark, env.table(SEED_SCHEMA, f"raw_{k}")) for k in ("customers", "orders", "payments")}


def order_mart_tables(spark: SparkSession, env: Environment) -> OrderMartTables:
    bronze = [Table(spark, env.table(SEED_SCHEMA, f"order_mart_{n}")) for n in ("orders", "payments")]
    return OrderMartTables(*bronze, Table(spark, env.table(MART_SCHEMA, "orders")), _raw_tables(spark, env))


def customer_mart_tables(spark: SparkSession, env: Environment) -> CustomerMartTables:
    names = ("customers", "orders", "order_owners", "payments")
    bronze = [Table(spark, env.table(SEED_SCHEMA, f"customer_mart_{n}")) for n in names]
    return CustomerMartTables(*bronze, Table(spark, env.table(MART_SCHEMA, "customers")), _raw_tables(spark, env))


PROP_BUCKETS = "lakestrata.buckets"
PROP_START = "lakestrata.startVersion"
RAW_SOURCE = "raw tables"

EMPTY_CUSTOMERS = "id bigint, first_name string, last_name string"
EMPTY_ORDERS = "id bigint, user_id bigint, order_date date, status string"
EMPTY_PAYMENTS = "id bigint, order_id bigint, payment_method string, amount bigint"


def table_buckets(table: Table, default: int) -> int:
    """The bucket count a key-bucketed table was created with (``default`` for a new table).

    The count is stored with the table so that every later merge hashes keys into the
    same buckets.
    """
    if not table.exists():
        return default
    raw = table.properties().get(PROP_BUCKETS)
    return int(raw) if raw else default


def _store_bucketed(
    table: Table, rows: DataFrame | None, key: str, batch_id: int, source: str, default: int
) -> None:
    """Store a batch in a bronze table partitioned by the hash bucket of ``key``."""
    if rows is None:
        return
    n = table_buckets(table, default)
    store_batch(
        table,
        rows.withColumn(BUCKET, key_bucket(F.col(key), n)),
        batch_id,
        source,
        partition_by=[BUCKET],
        properties={PROP_BUCKETS: str(n)},
    )


def _raw_version(*raw: Table) -> str:
    """Names the daily build's raw tables as they are now; empty where there are none.

    Raw tables that are themselves filled batch by batch do not count.
    """
    return " ".join(t.version() for t in raw if t.exists() and BATCH not in t.partition_columns())


def _start_from_raw(table: Table, raw: Table, columns: Sequence[str], key: str, default: int) -> None:
    """Begin a bronze table with the daily build's raw rows, anew after each build."""
    version = _raw_version(raw)
    if not version:
        return
    if table.exists() and table.properties().get(PROP_START) == version:
        return
    rows = raw.df.select(
        *columns,
        F.lit(RAW_SOURCE).alias(SOURCE),
        F.lit(0).cast("bigint").alias(BATCH),
        key_bucket(F.col(key), default).alias(BUCKET),
    )
    materialize_table(
        table,
        rows,
        partition_by=[*INGEST_COLUMNS, BUCKET],
        properties={PROP_BUCKETS: str(default), PROP_START: version},
    )


def _all_rows(table: Table, empty: str) -> DataFrame:
    return _stored(table) if table.exists() else table.spark.createDataFrame([], empty)


def _bronze_rows(table: Table, keys: DataFrame, key: str, empty: str) -> DataFrame:
    """Stored rows whose ``key`` is in the one column of ``keys``, reading only their buckets."""
    if not table.exists():
        return table.spark.createDataFrame([], empty)
    wanted = keys.select(F.col(keys.columns[0]).alias("__key"))
    touched = wanted.withColumn(BUCKET, key_bucket(F.col("__key"), table_buckets(table, DEFAULT_BUCKETS)))
    rows = restrict_partitions(table.df, BUCKET, touched).drop(*INGEST_COLUMNS, BUCKET)
    return rows.join(wanted, rows[key].eqNullSafe(wanted["__key"]), "left_semi")


def _is_current(mart: Table, start: str) -> bool:
    """Whether a mart is in buckets and began with the raw tables that ``start`` names."""
    return mart.exists() and BUCKET in mart.partition_columns() and mart.properties().get(PROP_START) == start


def _build_mart(mart: Table, rows: DataFrame, key: str, buckets: int, start: str) -> None:
    """Store a mart whole, in buckets that later merges can replace."""
    materialize_table(
        mart,
        rows.withColumn(BUCKET, key_bucket(F.col(key), buckets)),
        partition_by=[BUCKET],
        properties={PROP_BUCKETS: str(buckets), PROP_START: start},
    )


def _merge_mart(mart: Table, rows: DataFrame, key: str, touched: DataFrame) -> None:
    """Replace the mart rows of the touched keys."""
    bucket = key_bucket(F.col(key), table_buckets(mart, DEFAULT_BUCKETS))
    merge_by_key(mart, rows.withColumn(BUCKET, bucket), [key], touched.withColumn(BUCKET, bucket))


def _union_keys(parts: list[DataFrame], name: str) -> DataFrame:
    return reduce(DataFrame.unionByName, [p.select(F.col(p.columns[0]).alias(name)) for p in parts]).distinct()


def merge_order_batch(
    spark: SparkSession,
    tables: OrderMartTables,
    batch_id: int,
    orders: DataFrame | None = None,
    payments: DataFrame | None = None,
    buckets: int = DEFAULT_BUCKETS,
    source: str = "batches",
) -> None:
    """Merge new raw order and payment rows into the order mart.

    ``buckets`` counts for tables that this merge creates; size it so that a bucket of the mart
    is a file or two. ``source`` names the feed that numbers the batches.
    """
    order_columns, payment_columns = _columns(EMPTY_ORDERS), _columns(EMPTY_PAYMENTS)
    _start_from_raw(tables.orders, tables.raw["orders"], order_columns, "id", buckets)
    _start_from_raw(tables.payments, tables.raw["payments"], payment_columns, "order_id", buckets)
    _store_bucketed(tables.orders, orders, "id", batch_id, source, buckets)
    _store_bucketed(tables.payments, payments, "order_id", batch_id, source, buckets)
    if not tables.orders.exists():
        return
    start = _raw_version(tables.raw["orders"], tables.raw["payments"])
    if not _is_current(tables.mart, start):
        o, p = _all_rows(tables.orders, EMPTY_ORDERS), _all_rows(tables.payments, EMPTY_PAYMENTS)
        _build_mart(tables.mart, order_mart(stage_orders(o), stage_payments(p)), "order_id", buckets, start)
        return
    parts = [d.select("id") for d in (orders,) if d is not None]
    parts += [d.select("order_id") for d in (payments,) if d is not None]
    if not parts:
        return
    touched = _union_keys(parts, "order_id")
    o = stage_orders(_bronze_rows(tables.orders, touched, "id", EMPTY_ORDERS))
    p = stage_payments(_bronze_rows(tables.payments, touched, "order_id", EMPTY_PAYMENTS))
    _merge_mart(tables.mart, order_mart(o, p), "order_id", touched)


def merge_customer_batch(
    spark: SparkSession,
    tables: CustomerMartTables,
    batch_id: int,
    customers: DataFrame | None = None,
    orders: DataFrame | None = None,
    payments: DataFrame | None = None,
    buckets: int = DEFAULT_BUCKETS,
    source: str = "batches",
) -> None:
    """Merge new customer, order and payment rows into the customer mart.

    Touched customers: new customer ids, customers of new order rows, and customers of
    every stored order row a new payment refers to. All their rows are read by bucket.
    ``buckets`` and ``source`` are as for the order mart.
    """
    raw = tables.raw
    if customers is not None:
        customers = without_erased_names(customers, raw["customers"])
    _start_from_raw(tables.customers, raw["customers"], _columns(EMPTY_CUSTOMERS), "id", buckets)
    _start_from_raw(tables.orders, raw["orders"], _columns(EMPTY_ORDERS), "user_id", buckets)
    _start_from_raw(tables.order_owners, raw["orders"], ["id", "user_id"], "id", buckets)
    _start_from_raw(tables.payments, raw["payments"], _columns(EMPTY_PAYMENTS), "order_id", buckets)
    _store_bucketed(tables.customers, customers, "id", batch_id, source, buckets)
    _store_bucketed(tables.orders, orders, "user_id", batch_id, source, buckets)
    owners = orders.select("id", "user_id") if orders is not None else None
    _store_bucketed(tables.order_owners, owners, "id", batch_id, source, buckets)
    _store_bucketed(tables.payments, payments, "order_id", batch_id, source, buckets)
    if not tables.customers.exists():
        return
    start = _raw_version(*raw.values())
    if not _is_current(tables.mart, start):
        c, o = _all_rows(tables.customers, EMPTY_CUSTOMERS), _all_rows(tables.orders, EMPTY_ORDERS)
        p = _all_rows(tables.payments, EMPTY_PAYMENTS)
        rows = customer_mart(stage_customers(c), stage_orders(o), stage_payments(p))
        _build_mart(tables.mart, rows, "customer_id", buckets, start)
        return
    parts = []
    if customers is not None:
        parts.append(customers.select("id"))
    if orders is not None:
        parts.append(orders.select("user_id"))
    if payments is not None:
        paid = payments.select("order_id").where("order_id IS NOT NULL").distinct()
        parts.append(_bronze_rows(tables.order_owners, paid, "id", "id bigint, user_id bigint").select("user_id"))
    if not parts:
        return
    touched = _union_keys(parts, "customer_id").where(F.col("customer_id").isNotNull())
    c = stage_customers(_bronze_rows(tables.customers, touched, "id", EMPTY_CUSTOMERS))
    o = stage_orders(_bronze_rows(tables.orders, touched, "user_id", EMPTY_ORDERS))
    p = stage_payments(_bronze_rows(tables.payments, o.select("order_id").distinct(), "order_id", EMPTY_PAYMENTS))
    _merge_mart(tables.mart, customer_mart(c, o, p), "customer_id", touched)


def _columns(ddl: str) -> list[str]:
    return [field.split()[0] for field in ddl.split(", ")]


def mart_rows(table: Table, columns: Sequence[str]) -> DataFrame:
    """A merged mart without its bucket column."""
    return table.df.select(*columns)


__all__ = [
    "CUSTOMER_MART_COLUMNS",
    "ORDER_MART_COLUMNS",
    "apply_trip_batch",
    "close_batches",
    "customer_mart_tables",
    "mart_rows",
    "merge_by_key",
    "merge_customer_batch",
    "merge_order_batch",
    "replace_small_by_key",
    "order_mart_tables",
    "restrict_partitions",
    "store_batch",
    "table_buckets",
    "trip_summary_tables",
]
