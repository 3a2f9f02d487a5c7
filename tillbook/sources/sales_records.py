"""Parsing and validation of raw sales files, which arrive as one row per record. Loading a file is all-or-nothing.

Each record is validated independently against the grammar in ``records``, regardless of file size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.key_sets import KeySet
from tillbook.sources.records import is_malformed, split_fields, typed_values
from tillbook.sources.schemas import SOURCES

_SALES_SCHEMA = SOURCES["online_sales"]


def parse_records(records: DataFrame) -> DataFrame:
    """Parse records into ``is_header``, ``is_bad`` and ten typed columns that are valid only if neither flag is set."""
    fields_expr = f"{split_fields('record_text', _SALES_SCHEMA)} AS fields"
    return records.selectExpr(
        "* EXCEPT (record_text)", "record_no = 1 AS is_header", fields_expr
    ).selectExpr(
        "* EXCEPT (fields)",
        f"NOT is_header AND {is_malformed('fields', _SALES_SCHEMA)} AS is_bad",
        *typed_values("fields", _SALES_SCHEMA),
    )


def audit_files(records: DataFrame) -> DataFrame:
    """Return one row per file with its data and malformed record counts, first malformed record and load status."""
    return (
        parse_records(records)
        .groupBy("file_name")
        .agg(
            F.expr("count_if(NOT is_header) AS data_records"),
            F.expr("count_if(is_bad) AS bad_records"),
            F.expr("min(record_no) FILTER (WHERE is_bad) AS first_bad_record"),
        )
        .selectExpr("*", "IF(bad_records = 0, 'LOADED', 'REFUSED') AS load_status")
    )


def accepted_lines(records: DataFrame, rejected_files: DataFrame) -> DataFrame:
    """Return typed sales lines with their record id and file name, excluding those from ``rejected_files``."""
    accepted = KeySet(rejected_files.select("file_name")).others(records)
    return (
        parse_records(accepted)
        .filter("NOT is_header")
        .select("record_id", "file_name", *_SALES_SCHEMA.names)
    )
