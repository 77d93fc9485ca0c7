"""Generic Spark utilities, including skew-resistant joins and windows, and scratch storage."""
