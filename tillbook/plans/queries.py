"""Build steps exposed as queries over a data directory. Each runs in a temporary warehouse and returns its report."""

from __future__ import annotations

import logging
import uuid
from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession

from tillbook.kpis.definitions import FACTS
from tillbook.model.tables import MART, MODEL, STAGING, Shop, Tables
from tillbook.operators.relations import create_small_df
from tillbook.plans import census, updating
from tillbook.quality.checks import run_validation_suite
from tillbook.storage.scratch import create_scratch_folder
from tillbook.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

_QUALITY_GATE_REPORT_SCHEMA = (
    "candidate string, table_name string, row_count bigint, null_key_rows bigint, duplicate_keys bigint,"
    " published boolean"
)
