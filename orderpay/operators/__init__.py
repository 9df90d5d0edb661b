"""DataFrame-to-DataFrame operators over typed orders and payments.

Each operator is a plain function that takes DataFrames and returns a lazy
DataFrame, so they compose with ``DataFrame.transform`` and leave physical
planning (pushdown, join strategy, partial aggregation) to Catalyst.
"""
