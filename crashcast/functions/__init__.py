"""Column functions: each takes and returns ``pyspark.sql.Column`` expressions.

They compile to Spark SQL expressions, so they run inside whole-stage code
generation and work the same in batch and streaming plans.
"""
