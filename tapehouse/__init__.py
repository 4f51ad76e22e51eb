"""A warehouse of daily market prices and company filings, built from Spark jobs."""

from tapehouse.sources.landing import Landing
from tapehouse.sources.warehouse import Warehouse

__all__ = ["Landing", "Warehouse"]
__version__ = "0.1.0"
