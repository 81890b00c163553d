"""Match streaming orders to the user's last click, updating matches when clicks arrive late.

A stream-stream join would put all clicks of a high-volume user in one task and pair each with all
of that user's orders. Instead, clicks and orders are stored in buckets by user ID hash. Each
micro-batch reads only its own users' buckets and runs an as-of join for the orders it can affect.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from touchledger.functions.clock import CONVERSION_WINDOW
from touchledger.layers.silver import is_billed
from touchledger.operators.asof import with_nearest_event
from touchledger.operators.joins import semi_join
from touchledger.schemas import (
    CONVERSION_ORDERS_SCHEMA,
    IMPRESSIONS_SCHEMA,
    TOUCH_ORDER,
)
from touchledger.sources import filesystem
from touchledger.sources.revised import UpsertTable
from touchledger.sources.scratch import materialize
from touchledger.sources.sinks import COMPRESSION, read_json_report, write_json_report
from touchledger.streaming.runtime import Destination, StreamingTable, upsert_batch

TABLE_NAME = "matched_orders"

BUCKETS_PER_TASK = 4

_CLICK_COLUMNS = ("uid", *TOUCH_ORDER, "campaign")
_MATCHED_ORDERS_SCHEMA = StructType(
    [
        *CONVERSION_ORDERS_SCHEMA,
        IMPRESSIONS_SCHEMA["impression_id"],
        IMPRESSIONS_SCHEMA["campaign"],
        StructField("delay_seconds", LongType()),
    ]
)


@dataclass(frozen=True)
class BucketedUserStore:
    """An append-only Parquet store, hash-partitioned by `uid` into `buckets` folders."""

    path: str
    buckets: int

    def append(self, df: DataFrame) -> None:
        """Append rows, writing one file per bucket, or several if a hot user skews the bucket."""
        bucketed_df = df.withColumn("bucket", self._bucket()).hint(
            "rebalance", "bucket"
        )
        bucketed_df.write.parquet(self.path, "append", "bucket", COMPRESSION)

    def read(self, users_df: DataFrame, schema: StructType) -> DataFrame:
        """Read all rows from the buckets that the `uid`s in a materialized DataFrame hash to."""
        spark = users_df.sparkSession
        required_partitions = {
            f"bucket={bucket}"
            for (bucket,) in users_df.select(self._bucket()).distinct().collect()
        }
        partitions = sorted(
            required_partitions.intersection(
                filesystem.glob_names(spark, self.path, "bucket=*")
            )
        )
        folders = [
            filesystem.escape_glob(filesystem.join(self.path, name))
            for name in partitions
        ]
        return spark.read.schema(schema).parquet(*folders)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("uid"), F.lit(self.buckets))


def filter_billed_clicks(bronze_df: DataFrame) -> DataFrame:
    """Return the clicks eligible for attribution: billed and with a non-null `uid`."""
    is_eligible = is_billed() & (F.col("click") == 1) & F.col("uid").isNotNull()
    return bronze_df.where(is_eligible).select(*_CLICK_COLUMNS)


def with_last_click(orders_df: DataFrame, clicks_df: DataFrame) -> DataFrame:
    """Join each order to the user's last click in the prior 30 days, with nulls if unmatched."""
    matched_df = with_nearest_event(
        orders_df,
        clicks_df,
        key="uid",
        row_id="conversion_id",
        row_time="order_timestamp",
        event_time="timestamp",
        direction="before",
        max_distance=CONVERSION_WINDOW,
    )
    delay = (F.col("order_timestamp") - F.col("match.timestamp")).alias("delay_seconds")
    return matched_df.select(
        *orders_df.columns, "match.impression_id", "match.campaign", delay
    )


def maintain_matched_orders(
    bronze_df: DataFrame, orders_df: DataFrame, destination: Destination
) -> StreamingTable:
    """Maintain a table of `with_last_click` results from impression and order streams."""
    events_df = orders_df.unionByName(
        filter_billed_clicks(bronze_df), allowMissingColumns=True
    )
    table = destination.table(
        bronze_df.sparkSession, TABLE_NAME, _MATCHED_ORDERS_SCHEMA, ["conversion_id"]
    )
    num_buckets = _bucket_count(bronze_df.sparkSession, destination.path("layout.json"))
    stores = (
        BucketedUserStore(destination.path(name), num_buckets)
        for name in ("clicks", "orders")
    )
    process_batch = partial(_match_batch, table, *stores)
    query = destination.start(
        events_df.writeStream.foreachBatch(process_batch), TABLE_NAME
    )
    return StreamingTable([query], table.read)


def _bucket_count(spark: SparkSession, layout_path: str) -> int:
    """Return the bucket count. Like state store partitioning, it is fixed on the first run."""
    if not filesystem.exists(spark, layout_path):
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        write_json_report(
            spark, layout_path, {"buckets": BUCKETS_PER_TASK * shuffle_partitions}
        )
    return read_json_report(spark, layout_path)["buckets"]


def _match_batch(
    table: UpsertTable,
    click_store: BucketedUserStore,
    order_store: BucketedUserStore,
    arrivals: DataFrame,
    batch_id: int,
) -> None:
    """Upsert matches for new orders and for stored orders that new clicks may affect.

    A replayed batch appends duplicate clicks and orders, which does not change any match.
    """
    is_order = F.col("conversion_id").isNotNull()
    new_clicks_df = arrivals.where(~is_order).select(*_CLICK_COLUMNS)
    new_orders_df = arrivals.where(is_order).select(*CONVERSION_ORDERS_SCHEMA.names)
    click_store.append(new_clicks_df)

    # Materialize the user lists, since AQE does not split skewed keys in a join with an aggregate.
    click_users_df = materialize(
        new_clicks_df.groupBy("uid").agg(F.min("timestamp").alias("since"))
    )
    stored_orders_df = order_store.read(click_users_df, CONVERSION_ORDERS_SCHEMA).join(
        click_users_df, "uid"
    )
    affected_orders_df = stored_orders_df.where(
        F.col("order_timestamp") > F.col("since")
    ).drop("since")
    orders_df = materialize(new_orders_df.unionByName(affected_orders_df).distinct())
    order_store.append(new_orders_df.where(F.col("uid").isNotNull()))
    min_order_ts, max_order_ts = orders_df.agg(
        F.min("order_timestamp"), F.max("order_timestamp")
    ).first()
    if min_order_ts is None:
        return

    # Clicks are stored roughly in time order, so this filter skips files from earlier months.
    in_lookback_window = F.col("timestamp").between(
        min_order_ts - CONVERSION_WINDOW, max_order_ts
    )
    order_users_df = materialize(orders_df.select("uid").distinct())
    clicks_df = click_store.read(order_users_df, new_clicks_df.schema).where(
        in_lookback_window
    )
    candidate_clicks_df = materialize(semi_join(clicks_df, order_users_df, ["uid"]))
    upsert_batch(table, with_last_click(orders_df, candidate_clicks_df), batch_id)
