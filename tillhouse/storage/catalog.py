"""Register lakehouse tables in the session catalog so they can be queried by name from SQL.

Each table is registered as an external Parquet table, partitioned by its layout fields and by write ID.
Publishing compacts pending merge revisions and syncs the catalog to the latest commit.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

from tillhouse.functions.rows import quoted
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.table import Table

LAYERS = ("bronze", "silver", "gold")

DECLARED_TABLES = {
    "bronze.events": """
        event_id string, user_id string, event_timestamp timestamp, event_type string, metadata string,
        kafka_offset bigint, kafka_partition int, ingestion_timestamp timestamp""",
    "silver.orders_unified": """
        order_id string, item_id bigint, master_user_id string, product_id string, store_id string,
        order_timestamp timestamp, total_amount decimal(18,2), quantity int, source_channel string,
        raw_payload string""",
    "gold.dim_users": """
        user_key bigint, master_user_id string, name string, email string, phone_number string,
        loyalty_id string, address string, created_date timestamp, is_current boolean,
        effective_date timestamp, end_date timestamp, last_updated timestamp""",
    "gold.fact_orders": """
        order_id string, item_id bigint, user_key bigint, product_key bigint, store_key bigint,
        order_date_key int, order_timestamp timestamp, total_amount decimal(18,2), quantity int,
        source_channel string, ingestion_timestamp timestamp""",
}


def create_layers(lake: Lakehouse, prefix: str = "") -> None:
    """Create the layer databases and declared tables if they do not exist. Existing data is preserved."""
    for layer in LAYERS:
        _create_database(lake, layer, prefix)
    for table_name, schema_ddl in DECLARED_TABLES.items():
        lake[table_name].create(StructType.fromDDL(schema_ddl))
        publish(lake, table_name, prefix)


def publish(lake: Lakehouse, table_name: str, prefix: str = "") -> str:
    """Sync the catalog to a table's latest commit and return its qualified SQL name.

    ``prefix`` is prepended to the database name so that several lakehouses can share a catalog.
    """
    spark, table = lake.spark, lake[table_name]
    table.fold()
    if not table.folder.exists(marker_file := f"published/as_{prefix}"):
        table.folder.publish_text(marker_file, prefix)
    layer, short_name = table_name.split(".")
    qualified_name = f"{_create_database(lake, layer, prefix)}.{quoted(short_name)}"
    partition_columns = [*(field.name for field in table.layout), "write_id"]
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified_name} ({table.schema.toDDL()}) USING parquet"
        f" PARTITIONED BY ({', '.join(f'{column} string' for column in partition_columns)})"
        f" LOCATION {_sql_string_literal(table.folder.root)}"
    )
    catalog_columns = {column.lower() for column in spark.table(qualified_name).columns}
    new_columns = StructType(
        [field for field in table.schema if field.name.lower() not in catalog_columns]
    )
    if new_columns.fields:
        spark.sql(f"ALTER TABLE {qualified_name} ADD COLUMNS ({new_columns.toDDL()})")
    _sync_partitions(table, qualified_name)
    spark.catalog.refreshTable(qualified_name)
    return qualified_name


def refresh_catalog_entries(lake: Lakehouse, table_name: str) -> None:
    """Sync every existing catalog entry for a table to its latest commit."""
    folder = lake[table_name].folder
    for prefix in map(folder.read_text, folder.names("published/as_*")):
        if lake.spark.catalog.tableExists(
            ".".join(map(quoted, (prefix + table_name).rsplit(".", 1)))
        ):
            publish(lake, table_name, prefix)


def _create_database(lake: Lakehouse, layer: str, prefix: str) -> str:
    database = quoted(prefix + layer)
    lake.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_sql_string_literal(lake.folder.locate(layer))}"
    )
    return database


def _sync_partitions(table: Table, qualified_name: str) -> None:
    locations = {}
    for folder, partition in table.head.folders.items():
        write_id = folder.split("/")[1] if folder.startswith("data/") else "attached"
        locations[f"{partition}/write_id={write_id}".lstrip("/")] = table.folder.locate(
            folder
        )
    registered = {
        row[0] for row in table.spark.sql(f"SHOW PARTITIONS {qualified_name}").collect()
    }
    if stale := registered - locations.keys():
        table.spark.sql(
            f"ALTER TABLE {qualified_name} DROP {', '.join(map(_partition_clause, stale))}"
        )
    if missing := locations.keys() - registered:
        clauses = (
            f"{_partition_clause(path)} LOCATION {_sql_string_literal(locations[path])}"
            for path in missing
        )
        table.spark.sql(f"ALTER TABLE {qualified_name} ADD {' '.join(clauses)}")


def _partition_clause(path: str) -> str:
    pairs = (segment.split("=") for segment in path.split("/"))
    return f"PARTITION ({', '.join(f'{name} = {_sql_string_literal(value)}' for name, value in pairs)})"


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
