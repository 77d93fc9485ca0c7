"""Scalar expressions that use only built-in Spark SQL functions, with no Python UDFs.

The modules that cast payload fields build SQL strings, so a forty-column view can be sent to Spark
in a single call. `money` provides the measures that reports aggregate, as Column expressions.
"""
