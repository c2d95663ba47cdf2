"""Inventory of the lakehouse tables and columns that contain personal data (PII)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit

from tillhouse.identity.graph import MASTER_ID_COLUMN

REDACTED = "REDACTED"


@dataclass(frozen=True)
class PersonalDataSpec:
    """Defines how a table's rows map to customers and which PII columns are set to ``REDACTED`` or to null."""

    table: str
    # The type of ID that links a row to a customer; matches ``kind`` in the erasure register.
    owner: str
    # The column name or SQL expression for this ID.
    column: str
    redacted: tuple[str, ...] = ()
    nulled: tuple[str, ...] = ()

    def replacements(self) -> dict[str, Column]:
        return dict.fromkeys(self.redacted, lit(REDACTED)) | dict.fromkeys(
            self.nulled, lit(None)
        )


CONTACT_COLUMNS = ("name", "email", "phone_number", "address")
BUYER_CONTACT_COLUMNS = ("buyer_name", "user_email", "buyer_phone", "shipping_address")

CUSTOMER_DIMENSION = PersonalDataSpec(
    "gold.dim_users", "master", MASTER_ID_COLUMN, CONTACT_COLUMNS
)

BRONZE_TABLES = (
    PersonalDataSpec("bronze.user_extracts", "account", "user_id", CONTACT_COLUMNS),
    PersonalDataSpec(
        "bronze.order_extracts", "order", "order_id", ("shipping_address",)
    ),
    PersonalDataSpec("bronze.events", "account", "user_id", nulled=("metadata",)),
    PersonalDataSpec(
        "bronze.marketplace_orders", "document", "doc_id", BUYER_CONTACT_COLUMNS
    ),
)

# The remaining tables with PII: ingested files and everything downstream of Bronze.
ADDITIONAL_TABLES = (
    PersonalDataSpec(
        "bronze.users_files", "account", "user_id", ("name", "email", "phone_number")
    ),
    PersonalDataSpec("bronze.events_files", "account", "user_id", nulled=("metadata",)),
    # Use nulls, because a placeholder shared by all erased customers would be treated as an identifier.
    PersonalDataSpec(
        "silver.customer_records", "account", "user_id", nulled=CONTACT_COLUMNS
    ),
    PersonalDataSpec(
        "silver.customer_records",
        "document",
        "if(user_id IS NULL, record_id, NULL)",
        nulled=CONTACT_COLUMNS,
    ),
    PersonalDataSpec("silver.account_history", "account", "user_id", CONTACT_COLUMNS),
    PersonalDataSpec(
        "silver.users_cleansed", "master", MASTER_ID_COLUMN, CONTACT_COLUMNS
    ),
    PersonalDataSpec(
        "silver.orders",
        "master",
        MASTER_ID_COLUMN,
        ("shipping_address",),
        ("raw_payload",),
    ),
    PersonalDataSpec(
        "silver.orders", "order", "order_id", ("shipping_address",), ("raw_payload",)
    ),
    PersonalDataSpec("silver.order_states", "order", "order_id", ("shipping_address",)),
    PersonalDataSpec(
        "silver.orders_unified", "master", MASTER_ID_COLUMN, nulled=("raw_payload",)
    ),
    PersonalDataSpec(
        "silver.orders_unified", "order", "order_id", nulled=("raw_payload",)
    ),
    PersonalDataSpec("silver.events", "account", "user_id", nulled=("metadata", "ip")),
    PersonalDataSpec(
        "quarantine.orders",
        "order",
        "if(doc_id IS NULL, record_id, NULL)",
        nulled=("raw_payload",),
    ),
    PersonalDataSpec(
        "quarantine.orders", "document", "doc_id", nulled=("raw_payload",)
    ),
    PersonalDataSpec("quarantine.events", "account", "user_id", nulled=("metadata",)),
    PersonalDataSpec(
        "quarantine.events_records", "account", "user_id", nulled=("metadata",)
    ),
    PersonalDataSpec(
        "live.customer_activity", "master", MASTER_ID_COLUMN, nulled=("ip",)
    ),
    PersonalDataSpec(
        "live.customer_orders", "master", MASTER_ID_COLUMN, ("shipping_address",)
    ),
    PersonalDataSpec("live.events", "account", "user_id", nulled=("metadata",)),
    CUSTOMER_DIMENSION,
    PersonalDataSpec(
        "gold.fact_events", "account", "user_id", nulled=("metadata", "ip")
    ),
    PersonalDataSpec(
        "gold.customer_360", "master", MASTER_ID_COLUMN, ("name", "email")
    ),
)
