"""Structured Streaming forms of the operators.

Stateless and windowed operators are the batch functions applied to a
streaming DataFrame after ``withWatermark``. Ordered per-key state (previous
value, running count) runs in ``transformWithStateInPandas`` processors whose
transition logic is shared with the batch operators. Sinks that must be exact
across restarts write each micro-batch idempotently by batch id.
"""
