"""Streaming jobs that incrementally update sales metrics from purchase records."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    collect_set,
    count,
    date_add,
    desc,
    lit,
    struct,
    to_date,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillroll.functions.dates import explode_date_range, from_day_number
from tillroll.functions.labels import SEGMENT_BOUNDARIES, Boundaries, value_segment
from tillroll.functions.money import (
    sum_or_zero,
    to_currency,
    decimal_amount_cents,
    decimal_quantity,
)
from tillroll.operators.ranking import top_per_group
from tillroll.reports.dashboard import KPI_SCHEMA, kpis_from_totals
from tillroll.reports.feed import parse_valid_records
from tillroll.reports.products import unit_cost_cents
from tillroll.reports.transactions import filter_valid_dates
from tillroll.sources import files
from tillroll.sources.formats import (
    read_json_fields,
    read_json_object,
    write_json_object,
    write_parquet,
)
from tillroll.sources.tables import schema_of
from tillroll.sources.versioned import CARRIED
from tillroll.sources.workspace import cached, checkpoint
from tillroll.streaming.distinct import group_updates, running_totals
from tillroll.streaming.runner import StreamJob

KPI_FILE = "kpis.json"
DAILY_SALES_SCHEMA = schema_of(
    day="date",
    category="string",
    total_sales="double",
    num_transactions="long",
    unique_customers="long",
)
PROFIT_SCHEMA_DDL = f"""
    product string, units_sold long, revenue double, profit double,
    {CARRIED} struct<units: decimal(38), cost: decimal(38)>
"""
RANKING_SCHEMA = schema_of(
    last_day="date", position="integer", product="string", revenue="double"
)


def _previous_value(column: str) -> Column:
    """Return the column's value before the current batch, or 0 for a new key."""
    return coalesce(col(f"earlier.{column}"), lit(0))


def start_kpis(feed: DataFrame, job: StreamJob) -> StreamingQuery:
    """Start a stream that writes the dashboard KPIs to a JSON file.

    New customers are added to the previous batch's count, so replaying a batch is
    idempotent. Even and odd batches store their counts in separate files.
    """
    kpis_path = job.path(KPI_FILE)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_path, current_path = (
            job.path(f"customers-{n % 2}.json") for n in (batch_id - 1, batch_id)
        )
        previous_count = (
            read_json_fields(job.spark, previous_path)["customers"] if batch_id else 0
        )
        customer_count = previous_count + sum_or_zero(
            col("new_customers") + col("new_anonymous")
        )
        kpis = kpis_from_totals(group_updates(batch_df, []), customer_count).first()
        write_json_object(job.spark, {"customers": kpis.unique_customers}, current_path)
        # An empty batch has no totals, so leave the saved KPIs unchanged.
        if kpis.total_transactions:
            write_json_object(job.spark, kpis.asDict(), kpis_path)

    if not files.exists(job.spark, kpis_path):
        write_json_object(
            job.spark, dict.fromkeys(KPI_SCHEMA.fieldNames(), 0), kpis_path
        )
    return job.on_update(running_totals(parse_valid_records(feed), []), write_batch)


def read_kpis(job: StreamJob) -> DataFrame:
    """Read the latest KPIs written by :func:`start_kpis`."""
    return read_json_object(job.spark, job.path(KPI_FILE), KPI_SCHEMA)


def start_daily_category_sales(feed: DataFrame, job: StreamJob) -> StreamingQuery:
    """Start a stream that aggregates sales by purchase date and category, including all late data."""
    key_columns = ["day", "category"]
    table = job.table(DAILY_SALES_SCHEMA, key_columns)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = table.with_earlier(
            group_updates(batch_df, key_columns), batch_id
        ).select(
            *key_columns,
            to_currency("cents").alias("total_sales"),
            col("transactions").alias("num_transactions"),
            (_previous_value("unique_customers") + col("new_customers")).alias(
                "unique_customers"
            ),
        )
        table.upsert(updates_df, batch_id)

    return job.on_update(
        running_totals(filter_valid_dates(parse_valid_records(feed)), key_columns),
        upsert_batch,
    )


def start_customer_segments(
    feed: DataFrame,
    history_df: DataFrame,
    job: StreamJob,
    boundaries: Boundaries = SEGMENT_BOUNDARIES,
) -> StreamingQuery:
    """Start a stream that updates each customer's lifetime spend and segment.

    ``history_df`` is aggregated once and seeds the first batch with opening balances. Later
    batches update only the customers they contain and never read the history or the output table.
    """
    balances_df = history_df.groupBy("customer_id").agg(
        F.sum(decimal_amount_cents()).alias("cents"),
        count("transaction_id").alias("transactions"),
    )
    balances_path = job.path("opening_balances")
    if not files.is_write_complete(job.spark, balances_path):
        write_parquet(balances_df, balances_path)

    has_transaction_id = col("transaction_id").isNotNull().cast("long")
    segments_df = (
        job.spark.readStream.schema(balances_df.schema)
        .parquet(balances_path)
        .union(
            parse_valid_records(feed).select(
                "customer_id", decimal_amount_cents(), has_transaction_id
            )
        )
        .groupBy("customer_id")
        .agg(
            to_currency(F.sum("cents")).alias("total_spend"),
            F.sum("transactions").alias("num_purchases"),
            value_segment(F.sum("cents"), boundaries).alias("segment"),
        )
    )
    return job.keep_current(segments_df, ["customer_id"])


def start_product_profit(
    feed: DataFrame, costs_df: DataFrame, job: StreamJob
) -> StreamingQuery:
    """Start a stream that updates profit per product, costing new sales from a startup snapshot.

    Sales are aggregated by product before the join to ``costs_df``. Exact unit and cost totals
    are persisted across batches; ``units_sold`` is null while the unit total overflows 64 bits.
    """
    table, costs_df = job.table(
        StructType.fromDDL(PROFIT_SCHEMA_DDL), ["product"]
    ), checkpoint(costs_df)
    units = col("units").cast("decimal(38)")
    total_cost = (
        _previous_value(f"{CARRIED}.cost")
        + (units - _previous_value(f"{CARRIED}.units")) * unit_cost_cents()
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = table.with_earlier(
            batch_df.join(costs_df, "product", "left"), batch_id
        ).select(
            "product",
            units.try_cast("long").alias("units_sold"),
            to_currency("cents").alias("revenue"),
            to_currency(col("cents") - total_cost).alias("profit"),
            struct(units.alias("units"), total_cost.alias("cost")).alias(CARRIED),
        )
        table.upsert(updates_df, batch_id)

    product_sales_df = (
        parse_valid_records(feed)
        .dropna(subset=["price", "quantity"])
        .groupBy("product")
        .agg(
            F.sum(decimal_quantity()).alias("units"),
            F.sum(decimal_amount_cents()).alias("cents"),
        )
    )
    return job.on_update(product_sales_df, upsert_batch)


def _in_date_ranges(
    column: str, sorted_days: list[int], days_before: int, days_after: int
) -> Column:
    """Build a scan predicate from merged date ranges around ``sorted_days`` (ascending order)."""
    ranges = []
    for day in sorted_days:
        if ranges and day - days_before <= ranges[-1][1] + 1:
            ranges[-1][1] = day + days_after
        else:
            ranges.append([day - days_before, day + days_after])
    predicates = (
        col(column).between(*map(from_day_number, bounds)) for bounds in ranges
    )
    return reduce(or_, predicates, lit(False))


def start_top_products(
    feed: DataFrame, job: StreamJob, window_days: int = 7, k: int = 5
) -> StreamingQuery:
    """Start a stream that ranks the top ``k`` products by revenue in each sliding window.

    Records are aggregated once by arrival date rather than once per overlapping window. Each
    batch re-ranks only the windows containing an updated day and reads only their daily totals.
    """
    daily_revenue_df = (
        parse_valid_records(feed)
        .filter(col("product").isNotNull())
        .groupBy(to_date("received_at").alias("day"), "product")
        .agg(sum_or_zero(decimal_amount_cents()).alias("cents"))
    )
    window_end = explode_date_range("day", date_add("day", window_days - 1)).alias(
        "last_day"
    )
    daily_table = job.table(
        daily_revenue_df.schema, ["day", "product"], "daily_revenue"
    )
    ranking_table = job.table(RANKING_SCHEMA, ["last_day", "position"])

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            daily_table.upsert(batch_df, batch_id)
            updated_days = sorted(
                batch_df.agg(collect_set(unix_date("day"))).first()[0]
            )
            in_range_df = daily_table.read().filter(
                _in_date_ranges("day", updated_days, window_days - 1, window_days - 1)
            )
            windowed_df = in_range_df.select("*", window_end).filter(
                _in_date_ranges("last_day", updated_days, 0, window_days - 1)
            )
            totals_df = windowed_df.groupBy("last_day", "product").agg(
                F.sum("cents").alias("cents")
            )
            top_k_df = top_per_group(
                totals_df, ["last_day"], [desc("cents"), asc("product")], k
            )
            revenue = to_currency("cents").alias("revenue")
            ranking_table.upsert(
                top_k_df.select("last_day", "position", "product", revenue), batch_id
            )

    return job.on_update(daily_revenue_df, upsert_batch)
