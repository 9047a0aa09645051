"""Backfill dimension rows for orphaned game and streamer keys, using names from the raw layer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from castmart.functions.text import is_non_empty
from castmart.operators.skew import salted_join
from castmart.operators.upsert import last_known_values
from castmart.plans.load import Dimension
from castmart.plans.transform import recency
from castmart.session import materialize
from castmart.sources.warehouse import Warehouse

_RAW_KEYS = {"games": "id", "streams": "user_id"}


def fill_missing_keys(warehouse: Warehouse, dimension: Dimension) -> DataFrame:
    """Insert and return a row for each non-empty foreign key that is missing from the dimension.

    Each column takes the key's latest non-null raw value, whether or not that day was loaded.
    ``last_updated_date`` is the key's latest day in the fact table. Existing rows are unchanged.
    """
    table = warehouse.table(dimension.table)
    key = dimension.key
    existing_df = table.read()
    fact_keys = warehouse.read("streams_fct").filter(is_non_empty(key)).groupBy(key)
    fact_keys = fact_keys.agg(
        F.max("snapshot_date").cast("string").alias("last_updated_date")
    )
    missing_keys = materialize(
        fact_keys.join(existing_df.select(key), key, "left_anti")
    )

    attribute_cols = existing_df.drop(key, "last_updated_date").columns
    raw = warehouse.read(f"raw_{dimension.entity}").select(
        col(_RAW_KEYS[dimension.entity]).alias(key),
        *attribute_cols,
        recency().alias("recency"),
    )
    matched_raw = salted_join(
        raw, missing_keys.select(key), [key], ["recency"], "left_semi"
    )
    inserts = missing_keys.join(
        last_known_values(matched_raw, key, "recency"), key, "left"
    )
    inserts = materialize(inserts.select(*existing_df.columns))
    if not inserts.isEmpty():
        table.replace(existing_df.union(inserts))
    return inserts
