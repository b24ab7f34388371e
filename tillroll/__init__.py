"""tillroll: retail batch analytics as composable Spark DataFrame operators.

The library ingests flat sales extracts, transaction logs, web-shop tables and
scraped catalogs; profiles and cleans them; splits flat files into a star
schema; checks keys and constraints; answers sales and customer questions with
joins, aggregates and rankings; and applies incremental upserts with
reconciliation and a load history. Every operator is a function from
DataFrames to a DataFrame built from Spark's own operators, so Catalyst plans
it and the work is spread over the cluster.
"""

__version__ = "0.1.0"
