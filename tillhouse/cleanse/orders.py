"""Deduplicate order extracts and marketplace documents, and conform them to common order and line schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    from_json,
    lit,
    max_by,
    sha2,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tillhouse.cleanse.customers import get_latest_accounts
from tillhouse.cleanse.products import build_product_name_lookup
from tillhouse.functions.jsontext import TIMESTAMP_OPTIONS, row_to_json
from tillhouse.functions.numbers import MONEY_TYPE
from tillhouse.functions.rows import quoted
from tillhouse.functions.text import clean_email, clean_phone, normalize_text, tidy
from tillhouse.operators.evolution import union_all
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import latest_by_key
from tillhouse.sources.schemas import ERASED_MASTER, LOAD_METADATA_COLUMNS

# Recognized sales channels in an order's source column.
CHANNELS = ("web", "pos", "marketplace")
MARKETPLACE_PREFIX = "mp:"
# Sentinel item_id for a line that represents an entire order.
WHOLE_ORDER_ITEM_ID = -1

ORDER_COLUMNS = (
    "store_id",
    "order_timestamp",
    "total_amount",
    "source_channel",
    "shipping_address",
)
LINE_KEY = ("order_id", "item_id")
LINE_COLUMNS = (
    *LINE_KEY,
    "master_user_id",
    "product_id",
    "store_id",
    "order_timestamp",
    "total_amount",
    "quantity",
    "source_channel",
    "raw_payload",
)


def latest_orders(extracts: DataFrame) -> DataFrame:
    """Return the latest record per order by extraction time, as source update times can be null or backdated."""
    return latest_by_key(extracts, ["order_id"], ["extracted_at"])


def with_extract_counts(extracts: DataFrame) -> DataFrame:
    """Return the latest record per order with its extract count and first extraction time."""
    return (
        extracts.distinct()
        .groupBy("order_id")
        .agg(
            max_by(struct("*"), "extracted_at").alias("latest"),
            count("*").alias("extract_count"),
            F.min("extracted_at").alias("first_extracted_at"),
        )
        .select("latest.*", "extract_count", "first_extracted_at")
    )


def source_channel(source: Column | str) -> Column:
    """Map a relational order's source to one of ``CHANNELS``, or to ``unknown``."""
    channel = normalize_text(source)
    return when(channel.isin(*CHANNELS), channel).otherwise("unknown")


def platform_channel(platform: Column | str) -> Column:
    """Map a platform to the channel ``marketplace_<platform>``, or to ``marketplace`` if it is missing."""
    return concat_ws("_", lit("marketplace"), normalize_text(platform))


def conform_orders(extracts: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the latest record per order across all channels, in a common schema.

    In addition to ``ORDER_COLUMNS``, each row has buyer identifiers (``user_id``, or ``email`` and
    ``phone_number``), its arrival time and its source row as JSON. Documents without an order ID are excluded.
    """
    relational_orders = latest_orders(extracts).select(
        col("order_id").cast("string").alias("order_id"),
        "user_id",
        "store_id",
        col("created_at").alias("order_timestamp"),
        "total_amount",
        source_channel("source").alias("source_channel"),
        tidy("shipping_address").alias("shipping_address"),
        col("extracted_at").alias("received_at"),
        _raw_payload(extracts),
    )
    valid_documents = documents.filter(col("mp_order_id").isNotNull())
    marketplace_orders = latest_by_key(
        valid_documents, ["mp_order_id"], ["inserted_at", "doc_id"]
    ).select(
        concat(lit(MARKETPLACE_PREFIX), "mp_order_id").alias("order_id"),
        "doc_id",
        clean_email("user_email").alias("email"),
        clean_phone("buyer_phone").alias("phone_number"),
        normalize_text("product_name").alias("listing_name"),
        col("order_time").alias("order_timestamp"),
        col("amount").alias("total_amount"),
        platform_channel("platform").alias("source_channel"),
        tidy("shipping_address").alias("shipping_address"),
        col("inserted_at").alias("received_at"),
        _raw_payload(documents),
    )
    return union_all([relational_orders, marketplace_orders])


def _raw_payload(df: DataFrame) -> Column:
    """Serialize all source columns, including undeclared ones, to JSON. The payload is null for erased customers."""
    payload = row_to_json(
        *(quoted(name) for name in df.columns if name not in LOAD_METADATA_COLUMNS)
    )
    if ERASED_MASTER in df.columns:
        payload = when(col(ERASED_MASTER).isNull(), payload)
    return payload.alias("raw_payload")


def extract_adopted_columns(schema: StructType) -> dict[str, Column]:
    """Return expressions that extract additional relational source columns from a conformed order's payload."""
    source_row = from_json(
        when(col("doc_id").isNull(), col("raw_payload")), schema, TIMESTAMP_OPTIONS
    )
    return {name: source_row[name] for name in schema.names}


def get_rejected_orders(orders: DataFrame, documents: DataFrame) -> DataFrame:
    """Return rejected records: conformed orders without a timestamp and documents without an order ID."""
    orders_missing_timestamp = orders.filter(col("order_timestamp").isNull()).select(
        lit("time_missing").alias("problem"),
        col("order_id").alias("record_id"),
        "user_id",
        "doc_id",
        "raw_payload",
    )
    documents_missing_order_id = documents.filter(col("mp_order_id").isNull()).select(
        lit("order_number_missing").alias("problem"),
        col("doc_id").alias("record_id"),
        "doc_id",
        _raw_payload(documents),
    )
    return union_all([orders_missing_timestamp, documents_missing_order_id.distinct()])


def build_order_lines(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Build lines for all conformed orders that have a timestamp, retaining the order-level columns.

    An order without items becomes a single line with the order total. So does a marketplace order, whose product
    is resolved by an exact match on the normalized listing name.
    """
    valid_orders = orders.filter(col("order_timestamp").isNotNull()).withColumnRenamed(
        "total_amount", "_order_total"
    )
    product_lookup = build_product_name_lookup(products).select(
        "listing_name", col("product_id").alias("_listed_product")
    )
    # An order has either items or a listing, so its payload passes through only one of these joins.
    relational_lines = valid_orders.filter(col("doc_id").isNull()).join(
        _compute_item_totals(items), "order_id", "left"
    )
    lines = union_all(
        [
            relational_lines,
            lookup(
                valid_orders.filter(col("doc_id").isNotNull()),
                product_lookup,
                "listing_name",
            ),
        ]
    )
    whole_order_defaults = {
        "item_id": lit(WHOLE_ORDER_ITEM_ID),
        "product_id": col("_listed_product"),
        "quantity": when(col("doc_id").isNotNull(), 1),
        "total_amount": col("_order_total"),
    }
    filled_columns = {
        name: when(col("item_id").isNull(), value).otherwise(col(name))
        for name, value in whole_order_defaults.items()
    }
    return lines.withColumns(filled_columns).drop("_order_total", "_listed_product")


def build_item_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return one row per item of the conformed orders, with ``total_amount`` set to quantity times price."""
    return lookup(
        _compute_item_totals(items), orders.drop("total_amount"), "order_id", "inner"
    )


def _compute_item_totals(items: DataFrame) -> DataFrame:
    return items.select(
        col("order_id").cast("string").alias("order_id"),
        "item_id",
        "product_id",
        "quantity",
        (col("quantity") * col("price")).try_cast(MONEY_TYPE).alias("total_amount"),
    )


def derive_candidate_keys(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Derive a customer key for each web order without identity resolution, as the SHA-256 of the account email."""
    candidate_keys = get_latest_accounts(users).select(
        "user_id", sha2("email", 256).alias("master_user_id_candidate")
    )
    web_orders = orders.filter(normalize_text("source") == "web")
    return lookup(web_orders, candidate_keys, "user_id").select(
        "order_id", "user_id", "master_user_id_candidate"
    )
