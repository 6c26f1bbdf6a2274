"""Jobs over the SQL workbench's query log: projections, summaries, statistics,
saved and cached results, and the round trip through a relational database."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.functions.text import normalised, sql_fingerprint, table_references
from hearth.functions.times import millis_between, seconds_between, utc_instant, whole_millis_between
from hearth.operators.aggregates import exact_percentiles
from hearth.operators.profile import top_values
from hearth.operators.windows import neighbours_in_order
from hearth.session import use_utc, work_dir
from hearth.sources.ingest import ingest_incremental
from hearth.sources.jdbc import key_bounds, read_jdbc, write_jdbc
from hearth.sources.results import cached_query, create_table_as, fetch_result, store_result
from hearth.sources.tables import read_table

UTC = dt.timezone.utc


def query_log(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "query_history")


def _status():
    return normalised(F.col("status"))


def _duration_ms():
    return millis_between(F.col("started_at"), F.col("ended_at"))


def sql_text_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Each query's SQL reduced to a fingerprint that ignores literals, comments, case and spacing."""
    fp = sql_fingerprint(F.col("sql_text"))
    return query_log(spark, folder).select("query_id", fp.alias("fingerprint")).withColumn(
        "n_chars", F.char_length("fingerprint").cast("int")
    )


def table_popularity_from_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Per referenced db.table: distinct queries and users, and when it was last used."""
    refs = query_log(spark, folder).select(
        "query_id", "user_name", "submitted_at", F.explode(table_references(F.col("sql_text"))).alias("r")
    )
    return refs.groupBy(F.col("r.database_name").alias("database_name"), F.col("r.table_name").alias("table_name")).agg(
        F.count_distinct("query_id").alias("n_queries"),
        F.count_distinct("user_name").alias("n_users"),
        F.max("submitted_at").alias("last_used"),
    )


def query_log_incremental_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the log into a target by its increasing query_id twice; the second run adds nothing."""
    source = query_log(spark, folder)
    target = work_dir(spark, "query_log_copy")
    ingest_incremental(source, target, "query_id")
    ingest_incremental(source, target, "query_id")
    return spark.read.parquet(target)


# Duration bands: name, lower bound in ms (inclusive), upper bound in ms (exclusive, null = unbounded).
DURATION_BANDS = [
    ("instant", 0, 1000),
    ("fast", 1000, 10000),
    ("slow", 10000, 60000),
    ("very_slow", 60000, None),
]


def query_duration_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Finished queries per duration band, joined to the band table on a range condition."""
    bands = spark.createDataFrame(DURATION_BANDS, "band string, low_ms bigint, high_ms bigint")
    d = query_log(spark, folder).where(F.col("started_at").isNotNull() & F.col("ended_at").isNotNull())
    d = d.select(_duration_ms().alias("ms"))
    cond = (d["ms"] >= bands["low_ms"]) & (bands["high_ms"].isNull() | (d["ms"] < bands["high_ms"]))
    per_band = d.join(F.broadcast(bands), cond).groupBy("band").agg(
        F.count(F.lit(1)).alias("n_queries"), F.avg("ms").alias("avg_ms")
    )
    return bands.join(per_band, "band", "left").select(
        "band", F.coalesce("n_queries", F.lit(0)).alias("n_queries"), "avg_ms"
    )


def user_query_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per user with at least ten queries: counts, failures, rows, mean duration, last activity."""
    q = query_log(spark, folder)
    return (
        q.groupBy("user_name")
        .agg(
            F.count(F.lit(1)).alias("n_queries"),
            F.count_if(_status() == "failed").alias("n_failed"),
            F.sum("rows_returned").alias("total_rows"),
            F.avg(_duration_ms()).alias("avg_duration_ms"),
            F.max("submitted_at").alias("last_submitted"),
        )
        .where(F.col("n_queries") >= 10)
    )


def failed_query_error_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Failed queries grouped by error message with digits masked."""
    q = query_log(spark, folder).where((_status() == "failed") & F.col("error_message").isNotNull())
    cls = F.regexp_replace(F.lower(F.trim("error_message")), "[0-9]+", "#")
    return q.groupBy(cls.alias("error_class")).agg(
        F.count(F.lit(1)).alias("n_queries"),
        F.count_distinct("user_name").alias("n_users"),
        F.min("submitted_at").alias("first_at"),
        F.max("submitted_at").alias("last_at"),
    )


def column_top_values(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The k commonest values of the log's categorical columns, ties by value."""
    return top_values(query_log(spark, folder), ["user_name", "role", "database_name", "status"], k)


SAVED_FAILED_QUERIES_SQL = (
    "SELECT query_id, user_name, database_name, submitted_at, error_message "
    "FROM query_history WHERE status = 'failed'"
)


def saved_query_ctas(spark: SparkSession, folder: str) -> DataFrame:
    """Save the failed-queries statement as a table; a preview limit of 100 does not apply to it."""
    query_log(spark, folder).createOrReplaceTempView("query_history")
    location = work_dir(spark, "saved_failed_queries")
    return create_table_as(spark, "saved_failed_queries", SAVED_FAILED_QUERIES_SQL, location)


QUERIES_PER_STATUS_SQL = (
    "SELECT database_name, status, count(*) AS n FROM query_history "
    "WHERE database_name = :db GROUP BY database_name, status"
)


def cached_query_result(spark: SparkSession, folder: str, db: str = "analytics", role: str = "analyst") -> DataFrame:
    """Serve the per-status count twice, the second time from the stored result (100 s later)."""
    query_log(spark, folder).createOrReplaceTempView("query_history")
    root = work_dir(spark, "result_cache")
    now = dt.datetime(2026, 4, 1, tzinfo=UTC)
    cached_query(spark, QUERIES_PER_STATUS_SQL, {"db": db}, role, root, now)
    return cached_query(spark, QUERIES_PER_STATUS_SQL, {"db": db}, role, root, now + dt.timedelta(seconds=100))


def jdbc_query_log_roundtrip(spark: SparkSession, folder: str, partitions: int = 4) -> DataFrame:
    """Write the log to an in-process database, read failed queries back in key ranges.

    The database is embedded Derby in memory, so only this JVM sees it.  The
    filtered and never-null text columns are VARCHAR so that the pushed filter
    compares correctly; the nullable message stays a CLOB, Spark's default.
    """
    cols = ["query_id", "user_name", "status", "submitted_at", "rows_returned", "error_message"]
    q = query_log(spark, folder).select(*cols)
    url = f"jdbc:derby:memory:querylog{work_dir(spark, 'db').rsplit('-', 1)[-1]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    write_jdbc(
        q,
        url,
        "QUERY_LOG",
        column_types="user_name VARCHAR(1000), status VARCHAR(100)",
        properties=props,
    )
    bounds = key_bounds(spark, url, "QUERY_LOG", "query_id", props)
    back = read_jdbc(spark, url, "QUERY_LOG", "query_id", bounds, partitions, props)
    return back.where(F.col("status") == "failed").select(*cols)


def stored_result_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Store per-user query counts under a result id, then fetch them by that id."""
    q = query_log(spark, folder)
    result = q.groupBy("user_name").agg(F.count(F.lit(1)).alias("n_queries"), F.max("submitted_at").alias("last_submitted"))
    root = work_dir(spark, "results")
    store_result(result, root, "user_query_counts")
    return fetch_result(spark, root, "user_query_counts")


PREVIEW_SQL = (
    "SELECT query_id, user_name, submitted_at FROM query_history "
    "WHERE database_name = :db AND submitted_at >= :since "
    "ORDER BY submitted_at DESC, query_id DESC"
)


def sql_query(spark: SparkSession, sql: str, args: dict | None = None, limit: int | None = None) -> DataFrame:
    """Run workbench SQL with bound parameter markers; `limit` is the preview row limit."""
    df = spark.sql(sql, args=args or {})
    return df.limit(limit) if limit is not None else df


def workbench_preview_query(spark: SparkSession, folder: str) -> DataFrame:
    """Recent analytics queries with bound parameters and a 100-row preview limit."""
    query_log(spark, folder).createOrReplaceTempView("query_history")
    since = dt.datetime(2026, 3, 15, tzinfo=UTC)
    return sql_query(spark, PREVIEW_SQL, {"db": "analytics", "since": since}, limit=100)


def query_duration_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Per query: normalised status, durations, outcome and whether the row limit was hit."""
    q = query_log(spark, folder)
    st = _status()
    return q.select(
        "query_id",
        st.alias("status_norm"),
        whole_millis_between(F.col("started_at"), F.col("ended_at")).alias("duration_ms"),
        whole_millis_between(F.col("submitted_at"), F.col("started_at")).alias("queue_ms"),
        F.when(st == "success", "ok").when(st == "running", "open").otherwise("not_ok").alias("outcome"),
        F.coalesce("rows_returned", F.lit(0)).alias("rows"),
        (F.col("rows_returned") >= F.col("row_limit")).alias("limit_hit"),
    )


def failed_query_filter(spark: SparkSession, folder: str) -> DataFrame:
    """One week's started queries with permission errors or that timed out or were stopped."""
    q = query_log(spark, folder)
    week = F.col("submitted_at").between(utc_instant("2026-03-08T00:00:00Z"), utc_instant("2026-03-14T23:59:59.999999Z"))
    trouble = F.lower("error_message").contains("permission") | F.col("status").isin("timed_out", "stopped")
    return q.where(week & F.col("started_at").isNotNull() & trouble).select("query_id", "user_name", "status", "error_message")


def users_above_role_average(spark: SparkSession, folder: str) -> DataFrame:
    """Users with more successful queries than the mean user of their role."""
    per_user = query_log(spark, folder).groupBy("role", "user_name").agg(
        F.count_if(_status() == "success").alias("n_success")
    )
    per_role = per_user.groupBy("role").agg(F.avg("n_success").alias("role_avg"))
    return per_user.join(per_role, "role").where(F.col("n_success") > F.col("role_avg")).select(
        "role", "user_name", "n_success", "role_avg"
    )


def _durations(spark: SparkSession, folder: str) -> DataFrame:
    q = query_log(spark, folder).where(F.col("started_at").isNotNull() & F.col("ended_at").isNotNull())
    return q.select("role", _duration_ms().alias("d"), "rows_returned")


def query_latency_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Per role: mean, sample deviation and variance, exact percentiles, correlation with rows."""
    d = _durations(spark, folder)
    rows = F.col("rows_returned").cast("double")
    both = F.when(rows.isNotNull(), F.col("d"))  # durations with a row count
    moments = d.groupBy("role").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("d").alias("mean_ms"),
        F.stddev_samp("d").alias("stddev_ms"),
        F.var_samp("d").alias("var_ms"),
        F.try_divide(F.covar_pop(both, rows), F.stddev_pop(both) * F.stddev_pop(rows)).alias("corr_rows"),
    )
    pct = exact_percentiles(d, ["role"], "d", [0.5, 0.9, 0.99], ["p50_ms", "p90_ms", "p99_ms"])
    return moments.join(pct, "role").select(
        "role", "n", "mean_ms", "stddev_ms", "var_ms", "p50_ms", "p90_ms", "p99_ms", "corr_rows"
    )


def query_latency_approx_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per role: exact count and approximate (rank error below 0.01%) duration percentiles."""
    d = _durations(spark, folder)
    q = d.groupBy("role").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("d", [0.5, 0.9, 0.99], 10000).alias("p")
    )
    return q.select("role", "n", *[F.col("p")[i].alias(n) for i, n in enumerate(["p50_ms", "p90_ms", "p99_ms"])])


def user_database_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: the sorted distinct databases queried, as array and comma-joined string."""
    q = query_log(spark, folder).select("user_name", "database_name").distinct()
    per_user = q.groupBy("user_name").agg(F.array_sort(F.collect_list("database_name")).alias("databases"))
    return per_user.select(
        "user_name",
        "databases",
        F.array_join("databases", ",").alias("database_list"),
        F.size("databases").cast("int").alias("n_databases"),
    )


def query_gap_previous(spark: SparkSession, folder: str) -> DataFrame:
    """Per query: the user's previous and next query, the idle gap before it, and the user's first two.

    Neighbours are found per (user, hour) with a small per-hour link table, so a
    very active user is spread over many tasks.
    """
    q = query_log(spark, folder).select("query_id", "user_name", "submitted_at")
    linked = neighbours_in_order(
        q, ["user_name"], ["submitted_at", "query_id"], F.date_trunc("hour", "submitted_at"), ["query_id", "submitted_at"], heads=2
    )
    return linked.select(
        "query_id",
        "user_name",
        F.col("_prev.query_id").alias("prev_query_id"),
        F.col("_next.query_id").alias("next_query_id"),
        seconds_between(F.col("_prev.submitted_at"), F.col("submitted_at")).alias("gap_s"),
        F.col("_heads")[0]["query_id"].alias("first_query_id"),
        F.try_element_at("_heads", F.lit(2))["query_id"].alias("second_query_id"),
    )


def query_history_page(spark: SparkSession, folder: str, offset: int = 200, limit: int = 50) -> DataFrame:
    """Positions offset+1 .. offset+limit of the log ordered by ended_at (nulls last), then query_id."""
    q = query_log(spark, folder)
    page = q.orderBy(F.desc_nulls_last("ended_at"), F.asc("query_id")).offset(offset).limit(limit)
    w = Window.orderBy(F.desc_nulls_last("ended_at"), F.asc("query_id"))
    return page.select(
        (F.row_number().over(w) + offset).cast("int").alias("pos"), "query_id", "user_name", "ended_at", "status"
    )


# DuckDB SQL stating the same results over the stored tables, used as independent checks.
_DUR = "(epoch_us(ended_at) - epoch_us(started_at)) / 1000.0"

USER_QUERY_SUMMARY_DUCKDB = f"""
SELECT user_name, count(*) AS n_queries, count(*) FILTER (WHERE lower(trim(status)) = 'failed') AS n_failed,
       CAST(sum(rows_returned) AS BIGINT) AS total_rows, avg({_DUR}) AS avg_duration_ms, max(submitted_at) AS last_submitted
FROM query_history GROUP BY user_name HAVING count(*) >= 10
"""

FAILED_QUERY_ERROR_CLASSES_DUCKDB = """
SELECT regexp_replace(lower(trim(error_message)), '[0-9]+', '#', 'g') AS error_class, count(*) AS n_queries,
       count(DISTINCT user_name) AS n_users, min(submitted_at) AS first_at, max(submitted_at) AS last_at
FROM query_history WHERE lower(trim(status)) = 'failed' AND error_message IS NOT NULL GROUP BY 1
"""

QUERY_DURATION_BANDS_DUCKDB = f"""
WITH bands(band, lo, hi) AS (VALUES ('instant', 0, 1000), ('fast', 1000, 10000), ('slow', 10000, 60000), ('very_slow', 60000, NULL)),
d AS (SELECT {_DUR} AS ms FROM query_history WHERE started_at IS NOT NULL AND ended_at IS NOT NULL)
SELECT band, count(ms) AS n_queries, avg(ms) AS avg_ms
FROM bands LEFT JOIN d ON d.ms >= bands.lo AND (bands.hi IS NULL OR d.ms < bands.hi) GROUP BY band
"""

QUERY_DURATION_PROJECTION_DUCKDB = """
SELECT query_id, lower(trim(status)) AS status_norm,
       CAST(floor((epoch_us(ended_at) - epoch_us(started_at)) / 1000) AS BIGINT) AS duration_ms,
       CAST(floor((epoch_us(started_at) - epoch_us(submitted_at)) / 1000) AS BIGINT) AS queue_ms,
       CASE lower(trim(status)) WHEN 'success' THEN 'ok' WHEN 'running' THEN 'open' ELSE 'not_ok' END AS outcome,
       coalesce(rows_returned, 0) AS rows, rows_returned >= row_limit AS limit_hit
FROM query_history
"""

FAILED_QUERY_FILTER_DUCKDB = """
SELECT query_id, user_name, status, error_message FROM query_history
WHERE submitted_at BETWEEN TIMESTAMPTZ '2026-03-08 00:00:00+00' AND TIMESTAMPTZ '2026-03-14 23:59:59.999999+00'
  AND started_at IS NOT NULL
  AND (lower(error_message) LIKE '%permission%' OR status IN ('timed_out', 'stopped'))
"""

USERS_ABOVE_ROLE_AVERAGE_DUCKDB = """
WITH u AS (SELECT role, user_name, count(*) FILTER (WHERE lower(trim(status)) = 'success') AS n_success
           FROM query_history GROUP BY 1, 2)
SELECT role, user_name, n_success, role_avg FROM (SELECT *, avg(n_success) OVER (PARTITION BY role) AS role_avg FROM u)
WHERE n_success > role_avg
"""

QUERY_LATENCY_STATISTICS_DUCKDB = f"""
WITH d AS (SELECT role, {_DUR} AS d, rows_returned FROM query_history WHERE started_at IS NOT NULL AND ended_at IS NOT NULL)
SELECT role, count(*) AS n, avg(d) AS mean_ms, stddev_samp(d) AS stddev_ms, var_samp(d) AS var_ms,
       quantile_cont(d, 0.5) AS p50_ms, quantile_cont(d, 0.9) AS p90_ms, quantile_cont(d, 0.99) AS p99_ms,
       corr(d, rows_returned) AS corr_rows
FROM d GROUP BY role
"""

USER_DATABASE_LISTS_DUCKDB = """
SELECT user_name, list_sort(list(DISTINCT database_name)) AS databases,
       array_to_string(list_sort(list(DISTINCT database_name)), ',') AS database_list,
       CAST(count(DISTINCT database_name) AS INTEGER) AS n_databases
FROM query_history GROUP BY user_name
"""

QUERY_GAP_PREVIOUS_DUCKDB = """
SELECT query_id, user_name, lag(query_id) OVER w AS prev_query_id, lead(query_id) OVER w AS next_query_id,
       (epoch_us(submitted_at) - epoch_us(lag(submitted_at) OVER w)) / 1000000.0 AS gap_s,
       first_value(query_id) OVER wall AS first_query_id, nth_value(query_id, 2) OVER wall AS second_query_id
FROM query_history
WINDOW w AS (PARTITION BY user_name ORDER BY submitted_at, query_id),
       wall AS (PARTITION BY user_name ORDER BY submitted_at, query_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
"""

QUERY_HISTORY_PAGE_DUCKDB = """
SELECT CAST(200 + row_number() OVER (ORDER BY ended_at DESC NULLS LAST, query_id) AS INTEGER) AS pos, query_id, user_name, ended_at, status
FROM (SELECT * FROM query_history ORDER BY ended_at DESC NULLS LAST, query_id LIMIT 50 OFFSET 200)
"""

COLUMN_TOP_VALUES_DUCKDB = """
WITH long AS (UNPIVOT (SELECT user_name, role, database_name, status FROM query_history)
              ON user_name, role, database_name, status INTO NAME column_name VALUE value),
c AS (SELECT column_name, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT column_name, CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS INTEGER) AS pos, value, n
FROM c QUALIFY pos <= 5
"""

WORKBENCH_PREVIEW_QUERY_DUCKDB = """
SELECT query_id, user_name, submitted_at FROM query_history
WHERE database_name = 'analytics' AND submitted_at >= TIMESTAMPTZ '2026-03-15 00:00:00+00'
ORDER BY submitted_at DESC, query_id DESC LIMIT 100
"""

SAVED_FAILED_QUERIES_DUCKDB = """
SELECT query_id, user_name, database_name, submitted_at, error_message FROM query_history WHERE status = 'failed'
"""

TABLE_POPULARITY_DUCKDB = """
WITH refs AS (
  SELECT query_id, user_name, submitted_at,
         unnest(regexp_extract_all(sql_text, '(?i)(?:^|[^[:alnum:]_])(?:from|join)\\s+([[:alnum:]_]+)\\.([[:alnum:]_]+)', 1)) AS db,
         unnest(regexp_extract_all(sql_text, '(?i)(?:^|[^[:alnum:]_])(?:from|join)\\s+([[:alnum:]_]+)\\.([[:alnum:]_]+)', 2)) AS tbl
  FROM query_history)
SELECT lower(db) AS database_name, lower(tbl) AS table_name, count(DISTINCT query_id) AS n_queries,
       count(DISTINCT user_name) AS n_users, max(submitted_at) AS last_used
FROM refs GROUP BY 1, 2
"""

JDBC_FAILED_QUERIES_DUCKDB = """
SELECT query_id, user_name, status, submitted_at, rows_returned, error_message FROM query_history WHERE status = 'failed'
"""

QUERY_LOG_COPY_DUCKDB = "SELECT * FROM query_history"

STORED_USER_COUNTS_DUCKDB = "SELECT user_name, count(*) AS n_queries, max(submitted_at) AS last_submitted FROM query_history GROUP BY 1"

QUERIES_PER_STATUS_DUCKDB = """
SELECT database_name, status, count(*) AS n FROM query_history WHERE database_name = 'analytics' GROUP BY 1, 2
"""

# RE2 has no look-around, so the bare-number rule runs twice with its boundary characters
# captured and put back (a match consumes at most one boundary shared with the next number).
_BARE = r"(^|[^\p{L}\p{N}_])[0-9]+($|[^\p{L}\p{N}_])"
SQL_TEXT_FINGERPRINT_DUCKDB = rf"""
WITH a AS (SELECT query_id, regexp_replace(sql_text, '''(?:[^'']|'''')*''', '?', 'g') AS s FROM query_history),
b AS (SELECT query_id, regexp_replace(s, '--[^\r\n]*', '', 'g') AS s FROM a),
c AS (SELECT query_id, regexp_replace(regexp_replace(s, '{_BARE}', '\1?\2', 'g'), '{_BARE}', '\1?\2', 'g') AS s FROM b),
d AS (SELECT query_id, lower(trim(regexp_replace(s, '\s+', ' ', 'g'))) AS fingerprint FROM c)
SELECT query_id, fingerprint, CAST(length(fingerprint) AS INTEGER) AS n_chars FROM d
"""
