"""Copy-on-write merges for stored tables. Only the affected folders are rewritten."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillbook.operators.key_sets import KeySet
from tillbook.storage.scratch import materialize
from tillbook.storage.warehouse import FOLDER_COLUMN, Transaction


def distinct_folders(df: DataFrame) -> list[str]:
    """Return the distinct source folders of rows read with ``Snapshot.located``."""
    return sorted(
        row[FOLDER_COLUMN]
        for row in df.select(FOLDER_COLUMN).distinct().collect()
        if row[FOLDER_COLUMN]
    )


def replace_by_key(
    txn: Transaction, table_name: str, keys: KeySet, df: DataFrame
) -> None:
    """Delete the stored rows matching ``keys`` and insert ``df``, creating the table if it does not exist.

    Columns present only in ``df`` are added to the schema and are null for existing rows.
    """
    if table_name not in txn:
        txn.append(table_name, df)
        return
    table = txn.tables[table_name]
    has_new_columns = not set(df.columns) <= set(table.columns.names)
    if not keys and not has_new_columns:
        return
    folders = table.folders
    if len(folders) > 1 and not has_new_columns:
        folders = distinct_folders(
            keys.matching(txn.located(table_name).select(*keys.columns, FOLDER_COLUMN))
        )
    txn.rewrite(table_name, folders, keys.others(txn.read(table_name, folders)), df)


def upsert(
    txn: Transaction, table_name: str, df: DataFrame, key_columns: Sequence[str]
) -> None:
    """Upsert ``df`` into the table, matching on ``key_columns`` with null-safe equality."""
    if table_name not in txn:
        txn.append(table_name, df)
        return
    df = materialize(df)
    replace_by_key(txn, table_name, KeySet(df.select(*key_columns)), df)


def append_new_rows(
    txn: Transaction, table_name: str, df: DataFrame, id_column: str
) -> DataFrame:
    """Deduplicate, append and return the rows whose ID is not in the table. Rows sharing an ID must be identical."""
    deduplicated_df = df.distinct()
    if table_name in txn:
        deduplicated_df = materialize(deduplicated_df)
        existing_ids = KeySet(deduplicated_df.select(id_column)).matching(
            txn[table_name].select(id_column)
        )
        deduplicated_df = deduplicated_df.join(
            existing_ids, id_column, "left_anti"
        ).select(df.columns)
    return txn.append(table_name, deduplicated_df)
