"""Registered reports: each function takes (spark, folder) and returns a DataFrame.

``folder`` holds the source tables as ``<table>.parquet``.  Reports that
write (snapshots, exports, published tables) write under the lake folder
named by :func:`callrecon.sources.lake.lake_root`.
"""
