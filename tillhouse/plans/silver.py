"""Silver jobs. Each processes new Bronze data incrementally; the initial load is just the first increment."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from tillhouse.cleanse.customers import (
    RECORD_KEY,
    account_history,
    build_customer_profiles,
    customer_records,
)
from tillhouse.cleanse.events import cleanse_stored_events, get_rejected_events
from tillhouse.cleanse.orders import (
    LINE_COLUMNS,
    LINE_KEY,
    extract_adopted_columns,
    conform_orders,
    build_order_lines,
    get_rejected_orders,
)
from tillhouse.cleanse.products import (
    current_products,
    current_stores,
    build_product_name_lookup,
)
from tillhouse.functions.rows import any_of, quoted
from tillhouse.identity import upkeep
from tillhouse.identity.graph import GRAPH_KEY, MASTER_ID_COLUMN, assign_master_ids
from tillhouse.identity.trust import build_trusted_graph
from tillhouse.inventory.stock import (
    STOCK_COUNT_KEY,
    get_rejected_counts,
    get_valid_counts,
)
from tillhouse.maintenance.accounts import close_deleted, merge_account_changes
from tillhouse.maintenance.change_feed import (
    REPLICA_COLUMNS,
    apply_changes,
    changes_to_extracts,
)
from tillhouse.maintenance.orders import current_items, orders_with_changed_items
from tillhouse.operators.evolution import union_all
from tillhouse.operators.joins import among, apart_from, build_key_set, lookup
from tillhouse.operators.ranking import latest_by_key
from tillhouse.operators.sieve import KeyFilter
from tillhouse.plans.run import IncrementalInputs, Run
from tillhouse.privacy import register
from tillhouse.storage.lakehouse import Lakehouse
from tillhouse.storage.merge import insert_new, merge, when_newer
from tillhouse.storage.scratch import materialize
from tillhouse.storage.table import Table


def cleanse_records(lake: Lakehouse, run: Run) -> None:
    """Cleanse new user rows and marketplace buyers, and append them to the customer records."""
    target = lake["silver.customer_records"]
    sources = lake["bronze.user_extracts"], lake["bronze.marketplace_orders"]
    inputs = IncrementalInputs(target, *sources)
    if inputs.pending:
        records = customer_records(
            *(
                register.nullify_redacted(table.name, inputs.changes(table))
                for table in sources
            )
        )
        insert_new(target, records, RECORD_KEY, inputs.marks)


def resolve_identities(lake: Lakehouse, run: Run) -> None:
    """Add new records to the identity graph, or rebuild it from all records when resolution is trust-based."""
    graph = lake["silver.identity_graph"]
    merges = lake["silver.master_merges"]
    records = lake["silver.customer_records"]
    trust_based = upkeep.is_trusted(graph)
    inputs = IncrementalInputs(graph, records)
    if not (trust_based or run.by_trust):
        if inputs.pending:
            upkeep.update_graph(graph, merges, inputs.changes(records), inputs.marks)
    elif inputs.pending or not trust_based:
        graph_rows, contested_identifiers = build_trusted_graph(
            records.read(), run.sharing_limit
        )
        lake["silver.contested_identifiers"].overwrite(contested_identifiers)
        merges.create(StructType.fromDDL(upkeep.MERGE_LOG_SCHEMA))
        upkeep.regroup_by_trust(
            graph, graph_rows, register.read_erased_graph(lake), inputs.marks
        )


def get_customer_inputs(lake: Lakehouse, target: Table) -> IncrementalInputs:
    """Return the incremental inputs for a table built from each customer's full set of records."""
    table_names = (
        "silver.customer_records",
        "silver.identity_graph",
        "silver.master_merges",
    )
    return IncrementalInputs(target, *(lake[name] for name in table_names))


def get_affected_customers(
    lake: Lakehouse, inputs: IncrementalInputs, target: Table
) -> tuple[DataFrame, DataFrame | None]:
    """Return all records and master IDs (including retired IDs) of customers that have new records or were regrouped.

    The first run covers all customers and returns None for the IDs. Stored rows of erased customers are never rebuilt.
    """
    records = lake["silver.customer_records"]
    graph = lake["silver.identity_graph"].read()
    trust_based = upkeep.is_trusted(lake["silver.identity_graph"])
    master_ids = None
    if not inputs.first:
        merges = inputs.changes(lake["silver.master_merges"])
        if trust_based:
            affected_ids = graph.select(MASTER_ID_COLUMN).union(
                target.read().select(MASTER_ID_COLUMN)
            )
        else:
            affected_ids = assign_master_ids(
                inputs.changes(records), graph, "inner"
            ).select(MASTER_ID_COLUMN)
        affected_ids = register.drop_erased(
            lake, affected_ids.union(merges.select("surviving_master_id"))
        )
        master_ids = build_key_set(
            affected_ids.union(merges.select("retired_master_id")), MASTER_ID_COLUMN
        )
        graph = KeyFilter.of(master_ids).among(graph)
    return assign_master_ids(records.read(), graph, "inner", trust_based), master_ids


def get_reassigned_rows(
    lake: Lakehouse, inputs: IncrementalInputs, target: Table
) -> list[DataFrame]:
    """Return the stored rows whose master ID has changed.

    Unless resolution is trust-based, the target is read only if there are merges or new accounts.
    """
    graph = lake["silver.identity_graph"]
    if inputs.first or not inputs.moved(graph):
        return []
    if upkeep.is_trusted(graph):
        return [upkeep.find_reassigned_rows(target.read(), graph.read())]
    merges = inputs.changes(lake["silver.master_merges"])
    changed_accounts = build_key_set(
        inputs.changes(graph).filter(col("identifier_type") == "user_id"),
        *GRAPH_KEY,
        MASTER_ID_COLUMN,
    )
    existing_accounts = among(
        inputs.earlier(graph), changed_accounts.select(*GRAPH_KEY)
    ).select(*GRAPH_KEY)
    changes_by_handler = {
        upkeep.repointed: merges,
        upkeep.adopted: build_key_set(
            apart_from(changed_accounts, existing_accounts), *changed_accounts.columns
        ),
    }
    return [
        handler(target.read(), changes)
        for handler, changes in changes_by_handler.items()
        if not changes.isEmpty()
    ]


def refresh_profiles(lake: Lakehouse, run: Run) -> None:
    """Rebuild the profiles of customers with new records, and delete the profiles of retired master IDs."""
    target = lake["silver.users_cleansed"]
    inputs = get_customer_inputs(lake, target)
    if inputs.pending:
        records, master_ids = get_affected_customers(lake, inputs, target)
        merge(
            target,
            build_customer_profiles(records),
            [MASTER_ID_COLUMN],
            scope=master_ids,
            marks=inputs.marks,
        )


def track_accounts(lake: Lakehouse, run: Run) -> None:
    """Update the SCD Type 2 history for accounts with new extracts, and optionally close it for deleted accounts."""
    target = lake["silver.account_history"]
    users = lake["bronze.user_extracts"]
    inputs = IncrementalInputs(target, users)
    if inputs.first:
        target.overwrite(account_history(inputs.changes(users)), inputs.marks)
    elif inputs.pending:
        merge_account_changes(
            target,
            users.read(),
            register.filter_unredacted(inputs.changes(users)),
            inputs.marks,
        )
    if run.close_deleted:
        close_deleted(target, users.read())


def refresh_products(lake: Lakehouse, run: Run) -> None:
    """Upsert the latest version of each product."""
    _upsert_latest(
        lake["silver.products"], lake["bronze.product_catalog"], current_products
    )


def refresh_stores(lake: Lakehouse, run: Run) -> None:
    """Upsert the latest version of each store."""
    _upsert_latest(
        lake["silver.stores"], lake["bronze.store_directory"], current_stores
    )


def _upsert_latest(
    target: Table, bronze: Table, get_latest: Callable[[DataFrame], DataFrame]
) -> None:
    inputs = IncrementalInputs(target, bronze)
    if inputs.pending:
        batch = get_latest(inputs.changes(bronze))
        key, *attributes = batch.drop("updated_at").columns
        merge(
            target,
            batch,
            [key],
            update=when_newer("updated_at", *attributes),
            marks=inputs.marks,
        )


def follow_order_changes(lake: Lakehouse, run: Run) -> None:
    """Apply each order's latest CDC event, including deletes, to the replica and quarantine invalid messages."""
    target = lake["silver.order_replica"]
    messages = lake["bronze.order_changes"]
    target.create(StructType.fromDDL(REPLICA_COLUMNS))
    inputs = IncrementalInputs(target, messages)
    if messages.partitions and inputs.pending:
        apply_changes(
            target,
            lake["quarantine.order_changes"],
            inputs.changes(messages),
            inputs.marks,
        )


def conform_new_orders(lake: Lakehouse, run: Run) -> None:
    """Merge new, updated and deleted orders from all channels, and reassign stored orders whose master ID changed."""
    target = lake["silver.orders"]
    replica = lake["silver.order_replica"]
    graph = lake["silver.identity_graph"]
    extracts = lake["bronze.order_extracts"]
    documents = lake["bronze.marketplace_orders"]
    inputs = IncrementalInputs(
        target, extracts, documents, replica, graph, lake["silver.master_merges"]
    )
    if not inputs.pending:
        return
    new_extracts = inputs.changes(extracts)
    new_documents = inputs.changes(documents)
    trust_based = upkeep.is_trusted(graph)

    def conform_with_master_ids(
        relational: DataFrame, marketplace: DataFrame
    ) -> DataFrame:
        orders = assign_master_ids(
            conform_orders(relational, marketplace),
            graph.read(),
            by_document=trust_based,
        )
        return register.with_erased_masters(orders, marketplace).drop(
            "email", "phone_number"
        )

    if replica.partitions:
        # CDC events take precedence over extracts, so a deleted order stays deleted even if it is re-extracted.
        affected_ids = build_key_set(
            new_extracts.select("order_id").union(
                inputs.changes(replica).select("order_id")
            ),
            "order_id",
        )
        changes = materialize(
            among(replica.read(), affected_ids).filter(col("last_lsn").isNotNull())
        )
        cdc_order_ids = build_key_set(changes, "order_id")
        order_states = register.admitted(
            lake,
            extracts.name,
            changes_to_extracts(changes, among(extracts.read(), cdc_order_ids)),
        )
        scope = cdc_order_ids.select(col("order_id").cast("string"))
        merge(
            target,
            conform_with_master_ids(order_states, new_documents.limit(0)),
            ["order_id"],
            scope=scope,
        )
        new_extracts = apart_from(new_extracts, cdc_order_ids).select(
            *map(quoted, new_extracts.columns)
        )

    batch = conform_with_master_ids(new_extracts, new_documents)
    arrival_columns = ("received_at", "doc_id")
    if reassigned := get_reassigned_rows(lake, inputs, target):
        batch = latest_by_key(
            union_all([batch, *reassigned]), ["order_id"], arrival_columns
        )

    def is_newer_or_reassigned(stored: Column) -> Column:
        same_version = struct(*arrival_columns) == struct(
            *(stored[name].alias(name) for name in arrival_columns)
        )
        master_changed = (col(MASTER_ID_COLUMN).isNotNull() | trust_based) & ~col(
            MASTER_ID_COLUMN
        ).eqNullSafe(stored[MASTER_ID_COLUMN])
        return when_newer(*arrival_columns)(stored) | (same_version & master_changed)

    merge(
        target, batch, ["order_id"], update=is_newer_or_reassigned, marks=inputs.marks
    )


def unify_orders(lake: Lakehouse, run: Run) -> None:
    """Rebuild the lines of orders with changed headers, items or product mappings, or newly promoted columns.

    Orders without a timestamp and documents without an order number are quarantined.
    """
    target = lake["silver.orders_unified"]
    documents = lake["bronze.marketplace_orders"]
    orders = lake["silver.orders"]
    items = lake["bronze.order_items"]
    products = lake["silver.products"]
    inputs = IncrementalInputs(target, orders, items, products, documents)
    promoted_columns = _get_promoted_columns(lake, run)
    new_columns = [
        column
        for name, column in promoted_columns.items()
        if name not in target.schema.names
    ]
    if not (inputs.pending or new_columns):
        return
    headers = orders.read()
    line_items = current_items(items)
    order_ids = None
    if not inputs.first:
        affected_orders = [
            inputs.changes(orders),
            headers.filter(any_of(column.isNotNull() for column in new_columns)),
        ]
        if inputs.moved(items):
            affected_orders.append(orders_with_changed_items(items, inputs.seen(items)))
        if inputs.moved(products) and not inputs.changes(products).isEmpty():
            affected_orders.append(
                _find_remapped_orders(target.read(), headers, products.read())
            )
        affected_ids = union_all(
            df.select(col("order_id").cast("string")) for df in affected_orders
        )
        order_filter = KeyFilter.of_distinct(affected_ids, "order_id")
        headers = order_filter.among(headers)
        order_ids = order_filter.keys
        line_items = order_filter.candidates(
            line_items.withColumn("order_id", col("order_id").cast("string"))
        )
    insert_new(
        lake["quarantine.orders"],
        get_rejected_orders(headers, inputs.changes(documents)),
        ["problem", "record_id"],
    )
    lines = build_order_lines(
        headers.withColumns(promoted_columns), line_items, products.read()
    )
    merge(
        target,
        lines.select(*LINE_COLUMNS, *map(quoted, promoted_columns)),
        LINE_KEY,
        scope=order_ids,
        marks=inputs.marks,
    )


def _get_promoted_columns(lake: Lakehouse, run: Run) -> dict[str, Column]:
    """Return the source columns already promoted to the order lines, plus those added by this run."""
    source_schema = lake["bronze.order_extracts"].schema
    promoted_names = [
        name
        for name in lake["silver.orders_unified"].schema.names
        if name not in LINE_COLUMNS
    ]
    available = set(source_schema.names) - {
        *LINE_COLUMNS,
        *lake["silver.orders"].schema.names,
    }
    if unavailable := set(run.adopt) - available:
        raise ValueError(
            f"not among the further columns of the order source: {', '.join(sorted(unavailable))}"
        )
    return extract_adopted_columns(
        StructType(
            [
                source_schema[name]
                for name in dict.fromkeys([*promoted_names, *run.adopt])
            ]
        )
    )


def _find_remapped_orders(
    lines: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Return marketplace orders whose listing now maps to a different product than their stored line."""
    mapped_orders = lookup(
        orders.select("order_id", "listing_name").dropna(),
        build_product_name_lookup(products),
        "listing_name",
    )
    return mapped_orders.select("order_id", "product_id").subtract(
        lines.select("order_id", "product_id")
    )


def cleanse_new_events(lake: Lakehouse, run: Run) -> None:
    """Cleanse and append events that are not yet in Silver, and quarantine invalid ones."""
    target = lake["silver.events"]
    quarantine = lake["quarantine.events"]
    bronze = lake["bronze.events"]
    inputs = IncrementalInputs(target, bronze)
    if inputs.pending:
        insert_new(
            target,
            cleanse_stored_events(inputs.changes(bronze)),
            ["event_id"],
            inputs.marks,
        )
    quarantine_inputs = IncrementalInputs(quarantine, bronze, target)
    if quarantine_inputs.pending:
        rejected = get_rejected_events(
            quarantine_inputs.changes(bronze), quarantine_inputs.changes(target)
        )
        insert_new(
            quarantine,
            rejected,
            ["kafka_partition", "kafka_offset"],
            quarantine_inputs.marks,
        )


def validate_stock_counts(lake: Lakehouse, run: Run) -> None:
    """Upsert stock counts that have new Bronze records, and quarantine invalid ones."""
    target = lake["silver.inventory_snapshots"]
    quarantine = lake["quarantine.inventory_snapshots"]
    bronze = lake["bronze.inventory_snapshots"]
    quarantine_inputs = IncrementalInputs(quarantine, bronze)
    quarantine.append(
        get_rejected_counts(quarantine_inputs.changes(bronze)), quarantine_inputs.marks
    )
    inputs = IncrementalInputs(target, bronze)
    if inputs.pending:
        raw_counts = bronze.read()
        if not inputs.first:
            raw_counts = among(
                raw_counts, build_key_set(inputs.changes(bronze), *STOCK_COUNT_KEY)
            )
        merge(target, get_valid_counts(raw_counts), STOCK_COUNT_KEY, marks=inputs.marks)
