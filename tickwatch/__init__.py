"""tickwatch: market-surveillance jobs on Spark.

Detects suspicious trade executions from quote and execution feeds (price
deviation from the prevailing quote, trades with no recent quote, bursts of
executions), and triages the resulting alert topic into notifications.  Every
operator is a DataFrame -> DataFrame function so the same code serves batch
tables and Structured Streaming inputs.
"""

from tickwatch.config import DetectionConfig, TriageConfig

__all__ = ["DetectionConfig", "TriageConfig"]
