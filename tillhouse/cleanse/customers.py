"""Customer record standardization, profile survivorship and SCD Type 2 account history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from tillhouse.functions.text import clean_email, clean_loyalty_id, clean_phone, tidy
from tillhouse.operators.evolution import union_all
from tillhouse.operators.history import number_versions, build_scd2_versions
from tillhouse.operators.ranking import latest_by_key
from tillhouse.operators.timeline import Timeline

ACCOUNT, MARKETPLACE = "account", "marketplace"
PROFILE_ATTRIBUTES = ("name", "email", "phone_number", "loyalty_id", "address")
RECORD_KEY = ("record_type", "record_id", "received_at")


def cleanse_account_records(users: DataFrame) -> DataFrame:
    """Return a cleansed customer record for each user extract row."""
    return users.select(
        lit(ACCOUNT).alias("record_type"),
        col("user_id").cast("string").alias("record_id"),
        col("extracted_at").alias("received_at"),
        _account_changed_at().alias("changed_at"),
        "user_id",
        tidy("name").alias("name"),
        clean_email("email").alias("email"),
        clean_phone("phone_number").alias("phone_number"),
        clean_loyalty_id("loyalty_id").alias("loyalty_id"),
        tidy("address").alias("address"),
        "created_date",
    )


def _account_changed_at() -> Column:
    return coalesce("last_updated_at", "extracted_at")


def cleanse_buyer_records(marketplace_orders: DataFrame) -> DataFrame:
    """Return a cleansed customer record for the buyer in each marketplace order document."""
    return marketplace_orders.select(
        lit(MARKETPLACE).alias("record_type"),
        col("doc_id").alias("record_id"),
        col("inserted_at").alias("received_at"),
        coalesce("order_time", "inserted_at").alias("changed_at"),
        tidy("buyer_name").alias("name"),
        clean_email("user_email").alias("email"),
        clean_phone("buyer_phone").alias("phone_number"),
        tidy("shipping_address").alias("address"),
    )


def customer_records(users: DataFrame, marketplace_orders: DataFrame) -> DataFrame:
    """Union cleansed account and marketplace buyer records into one schema and drop exact duplicates."""
    return union_all(
        [cleanse_account_records(users), cleanse_buyer_records(marketplace_orders)]
    ).distinct()


def get_latest_accounts(users: DataFrame) -> DataFrame:
    """Return the most recently received record for each account."""
    return cleanse_account_records(latest_by_key(users, ["user_id"], ["extracted_at"]))


def survivorship_candidate(attribute: str) -> Column:
    """Build a sortable survivorship struct for ``attribute``. The maximum struct holds the surviving ``value``.

    Accounts rank above marketplace buyers, then newer records above older ones. Returns null if the attribute is null.
    """
    is_trusted = (col("record_type") == ACCOUNT).alias("trusted")
    candidate = struct(
        is_trusted,
        "changed_at",
        "received_at",
        "record_id",
        col(attribute).alias("value"),
    )
    return when(col(attribute).isNotNull(), candidate)


def build_customer_profiles(records: DataFrame) -> DataFrame:
    """Build one profile per ``master_user_id``, using the highest-priority non-null value of each attribute."""
    # Pre-aggregate by account to avoid a distinct count and to spread skewed customers across tasks.
    per_account = records.groupBy("master_user_id", "user_id").agg(
        *(
            F.max(survivorship_candidate(name)).alias(name)
            for name in PROFILE_ATTRIBUTES
        ),
        F.min("created_date").alias("created_date"),
        count_if(col("record_type") == MARKETPLACE).alias("marketplace_records"),
    )
    return per_account.groupBy("master_user_id").agg(
        *(F.max(name).value.alias(name) for name in PROFILE_ATTRIBUTES),
        F.min("created_date").alias("created_date"),
        count("user_id").alias("account_count"),
        F.sum("marketplace_records").alias("marketplace_records"),
    )


def account_history(users: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each account, ordered by change time rather than arrival time."""
    timeline = Timeline.of(["user_id"], users)
    with_changed_at = users.withColumn("changed_at", _account_changed_at())
    states = cleanse_account_records(
        latest_by_key(with_changed_at, ["user_id", "changed_at"], ["extracted_at"])
    )
    history = number_versions(
        build_scd2_versions(states, timeline, "changed_at", PROFILE_ATTRIBUTES),
        timeline,
    )
    return history.select(
        "user_id",
        "version_no",
        *PROFILE_ATTRIBUTES,
        "effective_date",
        "end_date",
        "is_current",
    )
