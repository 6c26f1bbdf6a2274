"""Text normalisation as Column expressions (JVM-side regular expressions)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A single-quoted SQL string literal; '' inside it is an escaped quote.
SQL_STRING_LITERAL = r"'(?:[^']++|'')*+'"
# A -- comment up to the end of its line.
SQL_LINE_COMMENT = r"--[^\r\n]*"
# A maximal run of digits not touching a letter, digit or underscore.
BARE_NUMBER = r"(?<![\p{L}\p{N}_])[0-9]+(?![\p{L}\p{N}_])"
# A table reference: FROM or JOIN, white space, then db.table.
TABLE_REFERENCE = r"(?i)(?<![\p{L}\p{N}_])(?:from|join)\s+([\p{L}\p{N}_]+)\.([\p{L}\p{N}_]+)"
# A token: a maximal run of Unicode letters and digits.
TOKEN = r"[\p{L}\p{N}]+"


def sql_fingerprint(sql: Column) -> Column:
    """SQL text with literals, comments, case and spacing normalised away."""
    out = F.regexp_replace(sql, SQL_STRING_LITERAL, "?")
    out = F.regexp_replace(out, SQL_LINE_COMMENT, "")
    out = F.regexp_replace(out, BARE_NUMBER, "?")
    out = F.regexp_replace(out, r"(?U)\s+", " ")
    return F.lower(F.trim(out))


def table_references(sql: Column) -> Column:
    """Array of structs (database_name, table_name), lower-cased, one per FROM/JOIN db.table."""
    dbs = F.regexp_extract_all(sql, F.lit(TABLE_REFERENCE), 1)
    tables = F.regexp_extract_all(sql, F.lit(TABLE_REFERENCE), 2)
    return F.transform(
        F.arrays_zip(dbs.alias("d"), tables.alias("t")),
        lambda r: F.struct(F.lower(r["d"]).alias("database_name"), F.lower(r["t"]).alias("table_name")),
    )


def tokens(text: Column) -> Column:
    """Lower-cased maximal runs of Unicode letters and digits, in order."""
    return F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN), 0), F.lower)


def normalised(col: Column) -> Column:
    """Trimmed, lower-cased text, for comparing free-form status values."""
    return F.lower(F.trim(col))
