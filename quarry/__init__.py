"""quarry: a PySpark library for retail, event and weather warehouse work.

Operators take and return DataFrames. Jobs in :mod:`quarry.plans` read the raw
tables of a warehouse folder, compose operators into one logical plan and let
Catalyst and adaptive execution choose the physical strategy.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
