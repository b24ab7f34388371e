"""Readers and writers: CSV and Parquet files, catalog tables, versioned
table folders with a load history, and the retail tables' declared schemas."""
