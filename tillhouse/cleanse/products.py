"""Cleanse the product catalog and store directory, and match marketplace listings to products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode_outer,
    lit,
    posexplode_outer,
    size,
    when,
)

from tillhouse.functions.jsontext import (
    as_string,
    as_text_map,
    mark_numbers,
    parse_objects,
    unmark_numbers,
    is_marked_number,
)
from tillhouse.functions.numbers import MONEY_TYPE, coalesce_zero
from tillhouse.functions.text import normalize_text, tidy
from tillhouse.operators.edit_join import edit_distance_join
from tillhouse.operators.joins import lookup
from tillhouse.operators.ranking import first_by_key, latest_by_key
from tillhouse.storage.scratch import materialize

MAX_LISTING_EDIT_DISTANCE = 2
VARIANT_SCHEMA = "sku variant, extra_price variant, options variant"


def current_products(catalog: DataFrame) -> DataFrame:
    """Return the latest record for each product, with whitespace normalized."""
    return _get_latest_states(catalog, "product_id", ["product_name", "category"])


def current_stores(directory: DataFrame) -> DataFrame:
    """Return the latest record for each store, with whitespace normalized."""
    return _get_latest_states(directory, "store_id", ["store_name", "city"])


def _get_latest_states(df: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    cleaned = df.select(
        key, *(tidy(name).alias(name) for name in attributes), "updated_at"
    )
    return latest_by_key(cleaned, [key], ["updated_at", *attributes])


def build_product_name_lookup(products: DataFrame) -> DataFrame:
    """Map each normalized product name to its lowest ``product_id`` and its product count (``tied_products``)."""
    products_by_name = products.groupBy(
        normalize_text("product_name").alias("listing_name")
    )
    return products_by_name.agg(
        F.min("product_id").alias("product_id"), count("*").alias("tied_products")
    ).dropna()


def map_listings(
    documents: DataFrame,
    products: DataFrame,
    max_distance: int = MAX_LISTING_EDIT_DISTANCE,
) -> DataFrame:
    """Match each distinct listing title to the closest product name within ``max_distance`` edits."""
    documents_by_title = documents.groupBy(
        normalize_text("product_name").alias("listing_name")
    )
    listings = materialize(
        documents_by_title.agg(count("*").alias("document_count")).dropna()
    )
    product_lookup = materialize(build_product_name_lookup(products))

    unmatched_listings = listings.join(product_lookup, "listing_name", "left_anti")
    candidates = edit_distance_join(
        unmatched_listings, product_lookup, {"listing_name": max_distance}
    ).select(
        col("left.listing_name").alias("title"),
        "right.listing_name",
        col("listing_name_distance").alias("edit_distance"),
    )
    candidates_by_distance = (
        lookup(candidates, product_lookup, "listing_name", "inner")
        .groupBy(col("title").alias("listing_name"), "edit_distance")
        .agg(
            F.min("product_id").alias("product_id"),
            F.sum("tied_products").alias("tied_products"),
        )
    )
    fuzzy_matches = first_by_key(
        candidates_by_distance, ["listing_name"], ["edit_distance"]
    )
    matches = fuzzy_matches.unionByName(
        product_lookup.withColumn("edit_distance", lit(0))
    )

    distance = col("edit_distance")
    return listings.join(matches, "listing_name", "left").select(
        "listing_name",
        "document_count",
        "product_id",
        distance,
        coalesce_zero("tied_products").alias("tied_products"),
        when(distance == 0, "exact")
        .when(distance > 0, "fuzzy")
        .otherwise("none")
        .alias("match_kind"),
    )


def flatten_variants(documents: DataFrame) -> DataFrame:
    """Explode documents into one row per variant and option. Documents with no parsable variants keep one row."""
    variants = col("parsed")
    status = (
        when(col("variants").isNull(), "none")
        .when(variants.isNull(), "bad")
        .when(size(variants) == 0, "none")
        .otherwise("ok")
    )
    parsed = documents.withColumn(
        "parsed", parse_objects(mark_numbers("variants"), VARIANT_SCHEMA)
    )
    exploded_variants = posexplode_outer(variants).alias("position", "variant")
    variant_rows = parsed.select("doc_id", status.alias("status"), exploded_variants)
    sku = as_string(col("variant.sku"))
    price = as_string(col("variant.extra_price"))
    return variant_rows.select(
        "doc_id",
        "status",
        (col("position") + 1).alias("variant_no"),
        when(~is_marked_number(sku), sku).alias("sku"),
        when(is_marked_number(price), unmark_numbers(price).try_cast(MONEY_TYPE)).alias(
            "extra_price"
        ),
        explode_outer(as_text_map(col("variant.options"))).alias(
            "option_name", "option_value"
        ),
    ).withColumn("option_value", unmark_numbers("option_value"))
