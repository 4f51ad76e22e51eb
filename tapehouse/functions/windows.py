"""Window specs and frames over per-ticker and per-filer history.

These are used only on rows that are unique by partition key and date. Each window partition
therefore has at most one row per calendar day, regardless of table size or skew.
"""

from pyspark.sql import Window, WindowSpec


def ticker_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by date."""
    return Window.partitionBy("ticker").orderBy("date")


def filer_window() -> WindowSpec:
    """Return a window partitioned by CIK and ordered by filing date."""
    return Window.partitionBy("cik").orderBy("date_filed")


def so_far(window: WindowSpec) -> WindowSpec:
    """Return a cumulative frame from the start of the partition through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before(window: WindowSpec) -> WindowSpec:
    """Return a frame of all preceding rows, excluding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Return a full-partition frame. Keeping the ordering lets Spark share one sort across frames."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def trailing_frame(window: WindowSpec, num_rows: int) -> WindowSpec:
    """Return a rolling frame of ``num_rows`` rows ending at the current row."""
    return window.rowsBetween(1 - num_rows, Window.currentRow)
