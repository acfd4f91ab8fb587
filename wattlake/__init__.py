"""Hourly electricity spot prices on Spark: ingest, store, monitor, analyse and forecast."""

from wattlake.selection import Selection
from wattlake.session import session_builder
from wattlake.sources.lake import Lake
from wattlake.sources.store import PriceStore

__all__ = ["Lake", "PriceStore", "Selection", "session_builder"]
__version__ = "0.1.0"
