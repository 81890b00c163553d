"""Incrementally apply late-arriving impressions and corrections to a warehouse.

Each update is the complete new version of an impression. The highest `update_id` wins regardless of
batch arrival order, so every step here is idempotent and can be retried after a failure.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchledger.functions.clock import Bucketing
from touchledger.layers.silver import is_billed, standardize
from touchledger.operators.joins import anti_join
from touchledger.operators.screening import bloom_semi_join
from touchledger.plans.warehouse import GOLD_LAYERS, DEFAULT_GOLD_LAYERS, Warehouse
from touchledger.schemas import CONTEXT_FEATURES
from touchledger.sources.revised import TOMBSTONE_COLUMN, UpsertTable
from touchledger.sources.sinks import stage


def correct(
    warehouse: Warehouse,
    updates: DataFrame,
    gold_layers: Sequence[str] = DEFAULT_GOLD_LAYERS,
    compact: bool = True,
) -> None:
    """Upsert updates into silver using its existing time bucketing, then sync `gold_layers`.

    A gold layer that was in sync with silver is refreshed for the affected users only. A stale one,
    such as after an interrupted correction, is rebuilt. Compaction rewrites the tables, so only the
    last of a series of corrections needs it; until then, other Parquet readers see the old rows.
    """
    old_recipe = warehouse.gold_recipe()
    synced_layers = [
        layer for layer in gold_layers if warehouse.is_made_by(layer, old_recipe)
    ]
    merge_updates(warehouse.table("silver"), updates, warehouse.bucketing())
    refresh_gold(warehouse, updates, synced_layers)
    new_recipe = warehouse.gold_recipe()
    for layer in synced_layers:
        warehouse.reseal(layer, new_recipe)
    warehouse.build_gold(gold_layers)
    if compact:
        warehouse.compact(gold_layers)


def merge_updates(
    silver: UpsertTable, updates: DataFrame, bucketing: Bucketing = "nearest"
) -> None:
    """Upsert one batch into silver. An update that is not billed deletes its impression."""
    changes = standardize(updates, bucketing, keep=["update_id"])
    silver.merge(changes.withColumn(TOMBSTONE_COLUMN, ~is_billed().eqNullSafe(True)))


def merge_updates_by_batch(
    silver: UpsertTable, updates: DataFrame, bucketing: Bucketing = "nearest"
) -> None:
    """Merge updates in `batch_no` order, committing each batch before the next."""
    for (batch_no,) in sorted(updates.select("batch_no").distinct().collect()):
        merge_updates(silver, updates.where(F.col("batch_no") == batch_no), bucketing)


def refresh_gold(
    warehouse: Warehouse,
    updates: DataFrame,
    gold_layers: Sequence[str] = DEFAULT_GOLD_LAYERS,
) -> None:
    """Recompute gold rows for the users affected by `updates`, which must already be in silver.

    A user is affected if they appear in any version of an updated impression, old or new. Silver
    retains old versions only until compaction, so refresh before compacting.
    """
    silver = warehouse.table("silver")
    updated_ids = updates.select("impression_id").distinct()
    versions = bloom_semi_join(silver.history(), updated_ids, ["impression_id"])
    affected_users = stage(versions.select("uid").distinct(), "affected_users")
    touches = bloom_semi_join(
        silver.read().drop(*CONTEXT_FEATURES), affected_users, ["uid"]
    )
    touches = stage(touches, "affected_touches")

    for layer in gold_layers:
        table = warehouse.table(layer)
        rebuilt = stage(GOLD_LAYERS[layer].build(touches), layer)
        existing_keys = bloom_semi_join(table.read(), affected_users, ["uid"]).select(
            *table.keys
        )
        tombstones = anti_join(existing_keys, rebuilt, table.keys).withColumn(
            TOMBSTONE_COLUMN, F.lit(True)
        )
        changes = rebuilt.unionByName(tombstones, allowMissingColumns=True)
        table.append(changes.withColumn(table.revision, F.lit(table.next_revision())))
