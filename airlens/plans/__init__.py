"""Jobs: each reads the stored tables under a folder and returns one result.

Every job takes ``(spark, tables_dir, ...)`` with its parameters as keyword
arguments, reads whole tables, and composes operators into one plan.
"""
