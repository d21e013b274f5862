"""Jobs over the community tables.

Each module holds pure DataFrame builders (tables in, DataFrame out) and the
runnable jobs that bind them to a folder of tables: ``job(spark, root)``.
"""
