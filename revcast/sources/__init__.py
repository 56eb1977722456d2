"""Readers and writers: Parquet tables, CSV exports, JDBC, ad-hoc SQL, reports."""
