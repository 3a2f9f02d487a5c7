"""Change data capture (CDC) feeds.

Each change contains a full row image. The latest change per key by event time applies, regardless of arrival order.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.changes.merging import append_new_rows, replace_by_key
from tillbook.model.mart import LINE_KEY
from tillbook.model.staging import stage_customers, stage_sales
from tillbook.operators.key_sets import KeySet
from tillbook.operators.relations import any_null, latest_per_key
from tillbook.session import run_concurrently
from tillbook.storage.scratch import materialize
from tillbook.storage.warehouse import Transaction, Warehouse

IS_LATE = "received_at > changed_at + INTERVAL 24 HOURS"
"""SQL predicate that identifies late-arriving sales corrections."""


@dataclass(frozen=True)
class ChangeFeed:
    """A CDC feed definition. ``stage`` returns cleaned rows with ``id_column``, ``changed_at`` and ``is_deleted``."""

    key: tuple[str, ...]
    id_column: str
    stage: Callable[[DataFrame], DataFrame]

    @property
    def order(self) -> tuple[str, str]:
        """The sort columns that determine the order of changes."""
        return "changed_at", self.id_column

    def winners(self, batch_df: DataFrame) -> DataFrame:
        """Return the latest staged change per key. Changes with a null key column identify no row and are excluded."""
        return latest_per_key(
            self.stage(batch_df).filter(~any_null(self.key)), self.key, self.order
        )

    def unusable(self, batch_df: DataFrame) -> DataFrame:
        """Return the distinct staged changes that have a null key column."""
        return self.stage(batch_df).filter(any_null(self.key)).distinct()


def _stage_corrections(raw: DataFrame) -> DataFrame:
    return stage_sales(raw, keep=("change_id", "changed_at", "is_deleted"))


def _stage_updates(raw: DataFrame) -> DataFrame:
    return stage_customers(raw, keep=("update_id", "changed_at")).withColumn(
        "is_deleted", F.lit(False)
    )


SALES_CORRECTIONS = ChangeFeed(LINE_KEY, "change_id", _stage_corrections)
CUSTOMER_UPDATES = ChangeFeed(("customer_id",), "update_id", _stage_updates)


def rejected_table_name(target: str) -> str:
    """Return the name of the side table that stores rejected changes for ``target``."""
    return f"{target}.rejected_changes"


def apply_changes(
    df: DataFrame, feed: ChangeFeed, latest_changes: DataFrame
) -> DataFrame:
    """Apply changes to ``df``: remove all rows with a changed key, then add the changes that are not deletes."""
    latest_changes = materialize(latest_changes)
    upserts = latest_changes.filter("NOT is_deleted").select(df.columns)
    return KeySet(latest_changes.select(*feed.key)).others(df).unionByName(upserts)


def ingest_changes(
    txn: Transaction, target: str, feed: ChangeFeed, batch_df: DataFrame
) -> DataFrame:
    """Record a batch for ``target`` and return the latest change per key, if newer than any already applied.

    A side table tracks the latest change for every key, including deletes. As a result, a replayed batch returns no
    rows, and an older change that arrives late cannot restore a deleted row.
    """
    change_log_table = f"{target}.applied_changes"

    def record_latest_changes() -> DataFrame:
        latest_changes = feed.winners(batch_df)
        if change_log_table in txn:
            latest_changes = materialize(latest_changes)
            previous_changes = KeySet(latest_changes.select(*feed.key)).matching(
                txn[change_log_table].select(*feed.key, *feed.order)
            )
            last_applied = previous_changes.groupBy(*feed.key).agg(
                F.max(F.struct(*feed.order)).alias("applied")
            )
            is_newer = F.isnull("applied") | (F.struct(*feed.order) > F.col("applied"))
            latest_changes = (
                latest_changes.join(last_applied, list(feed.key), "left")
                .filter(is_newer)
                .select(latest_changes.columns)
            )
        return txn.append(change_log_table, latest_changes)

    def record_rejected_changes() -> None:
        append_new_rows(
            txn, rejected_table_name(target), feed.unusable(batch_df), feed.id_column
        )

    return run_concurrently(txn.spark, record_latest_changes, record_rejected_changes)[
        0
    ]


def merge_into(
    txn: Transaction, target: str, feed: ChangeFeed, batch_df: DataFrame
) -> None:
    """Apply a raw batch of inserts, updates and deletes to ``target``. Each upserted row retains its change ID."""
    latest_changes = ingest_changes(txn, target, feed, batch_df)
    upserts = latest_changes.filter("NOT is_deleted").drop("changed_at", "is_deleted")
    replace_by_key(txn, target, KeySet(latest_changes.select(*feed.key)), upserts)


def merge(
    warehouse: Warehouse, target: str, feed: ChangeFeed, batch_df: DataFrame
) -> DataFrame:
    """Run ``merge_into`` in its own transaction and return the updated table. A failure leaves the table unchanged."""
    with warehouse.transaction() as txn:
        merge_into(txn, target, feed, batch_df)
    return warehouse[target]
