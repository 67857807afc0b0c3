"""eddyline: keyed event processing on Spark.

Parameterised DataFrame operators for sensor readings, orders and text lines:
parsing and quarantine, rolling and windowed aggregates, watermarks and late
data, per-key state and timers, changelogs, SQL views, user functions and
connectors. Every operator is a plain function from DataFrames to a DataFrame,
so Catalyst plans the whole job and the same code runs on tables and streams.
"""

__version__ = "0.1.0"
