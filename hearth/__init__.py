"""hearth: Spark jobs for a self-service data platform.

Ingest topics, change feeds and uploaded files; run workbench SQL with stored
and cached results; evaluate alerts and data-quality rules; profile tables into
a searchable catalog; and search documents by keyword, vector or both.  Every
job is a function from DataFrames (or a table folder) to a DataFrame.
"""

__all__ = ["session"]
