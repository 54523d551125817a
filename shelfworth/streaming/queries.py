"""Queries that run each stream from an empty table until it has processed all files in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfworth.defaults import SEASON
from shelfworth.period import Period
from shelfworth.sources.dataset import RetailData
from shelfworth.sources.schemas import MOVEMENTS, PRICES, STOCK, SourceTable
from shelfworth.sources.scratch import create_scratch_database, new_scratch_path
from shelfworth.streaming import movements, prices, stock
