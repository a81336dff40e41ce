"""Metrics for the dashboard pages: sales, logistics, satisfaction, sellers and customers.

Unpartitioned windows are used only on aggregated report rows: days, months, states, categories or
classes. Product- and customer-level rankings use ``operators.windows``.
"""
