"""Structured Streaming jobs that process an input table as its files arrive.

No job drops late data, so results are independent of micro-batch boundaries
and arrival order.
"""
