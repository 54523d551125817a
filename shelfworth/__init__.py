"""Stock holding and valuation analytics for a retail chain, on Apache Spark."""

from shelfworth.period import Period
from shelfworth.sources.dataset import RetailData

__all__ = ["Period", "RetailData"]
