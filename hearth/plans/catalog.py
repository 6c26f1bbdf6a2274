"""Data catalog jobs: table documents, the metadata graph, load-to-load changes,
bookmarks and the column definitions of the two extractions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators.search import build_postings
from hearth.operators.stored_index import open_index, update_index
from hearth.session import use_utc, work_dir
from hearth.sources.tables import read_table

DEFINITION = ["cluster", "schema_name", "table_name", "column_name", "data_type"]


def asset_key(cluster: Column, schema: Column, table: Column) -> Column:
    """Stable key of a table asset: ``warehouse://<cluster>.<schema>/<table>``."""
    return F.concat(F.lit("warehouse://"), cluster, F.lit("."), schema, F.lit("/"), table)


def blank_to_null(c: Column) -> Column:
    t = F.trim(c)
    return F.when(t != "", t)


def catalog_rows(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "catalog_columns")


def latest_load(columns: DataFrame) -> DataFrame:
    """Rows of the highest load_id, with their asset_key."""
    newest = columns.agg(F.max("load_id").alias("load_id"))
    return columns.join(F.broadcast(newest), "load_id").withColumn(
        "asset_key", asset_key(F.col("cluster"), F.col("schema_name"), F.col("table_name"))
    )


def catalog_documents(columns: DataFrame, lineage: DataFrame) -> DataFrame:
    """One document per table asset of the latest load, with its columns, tags and neighbours."""
    latest = latest_load(columns)
    tables = latest.groupBy("asset_key").agg(
        F.min("table_name").alias("table_name"),
        F.max(blank_to_null(F.col("table_description"))).alias("table_description"),
        F.max(blank_to_null(F.col("owner"))).alias("owner"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("tags")))).alias("tags"),
    )
    per_column = latest.groupBy("asset_key", F.trim("column_name").alias("name")).agg(F.min("ordinal").alias("ordinal"))
    cols = per_column.groupBy("asset_key").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("ordinal", "name"))), lambda s: s["name"]).alias("columns")
    )
    edges = lineage.select("src_key", "dst_key").where(F.col("src_key") != F.col("dst_key")).distinct()
    upstream = edges.groupBy(F.col("dst_key").alias("asset_key")).agg(F.array_sort(F.collect_list("src_key")).alias("upstream"))
    downstream = edges.groupBy(F.col("src_key").alias("asset_key")).agg(F.array_sort(F.collect_list("dst_key")).alias("downstream"))
    empty = F.array().cast("array<string>")
    return (
        tables.join(cols, "asset_key", "left")
        .join(upstream, "asset_key", "left")
        .join(downstream, "asset_key", "left")
        .select(
            "asset_key",
            "table_name",
            "table_description",
            "owner",
            F.coalesce("columns", empty).alias("columns"),
            F.coalesce("tags", empty).alias("tags"),
            F.coalesce("upstream", empty).alias("upstream"),
            F.coalesce("downstream", empty).alias("downstream"),
        )
    )


def document_text(docs: DataFrame) -> Column:
    """Searchable text of a document: table name, description, columns and tags."""
    return F.concat_ws(
        " ",
        F.col("table_name"),
        F.coalesce(F.col("table_description"), F.lit("")),
        F.array_join("columns", " "),
        F.array_join("tags", " "),
    )


def load_documents(rows: DataFrame) -> DataFrame:
    """(asset_key, text) of each table in one extraction: its distinct names, descriptions, columns and tags, a line each."""
    key = asset_key(F.col("cluster"), F.col("schema_name"), F.col("table_name"))
    fields = [F.collect_set(F.trim(c)).alias(c) for c in ("table_name", "table_description", "column_name")]
    tags = F.array_distinct(F.transform(F.flatten(F.collect_set("tags")), F.trim)).alias("tags")
    tables = rows.groupBy(key.alias("asset_key")).agg(*fields, tags)
    values = F.concat(*[F.array_sort(F.array_compact(c)) for c in ("table_name", "table_description", "column_name", "tags")])
    return tables.select("asset_key", F.array_join(values, "\n").alias("text"))


def catalog_index_update(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the stored search index up to date with one extraction after the other; return its postings."""
    rows, store = catalog_rows(spark, folder), work_dir(spark, "catalog_index")
    for load in sorted(r[0] for r in rows.select("load_id").distinct().collect()):
        update_index(load_documents(rows.where(F.col("load_id") == load)), store, load, ["asset_key"])
    return open_index(spark, store, ["asset_key"]).postings.select("term", "asset_key", "tf", "doc_len")


def graph_nodes(columns: DataFrame, lineage: DataFrame) -> DataFrame:
    """Distinct (node_key, label, name) of schemas, tables, columns, owners, tags and lineage assets."""
    latest = latest_load(columns)
    schema_key = F.concat(F.lit("warehouse://"), F.col("cluster"), F.lit("."), F.col("schema_name"))
    owner = F.trim("owner")
    parts = [
        latest.select(schema_key.alias("node_key"), F.lit("schema").alias("label"), F.col("schema_name").alias("name"), F.lit(0).alias("p")),
        latest.select(F.col("asset_key").alias("node_key"), F.lit("table").alias("label"), F.col("table_name").alias("name"), F.lit(1).alias("p")),
        latest.select(
            F.concat(F.col("asset_key"), F.lit("/"), F.trim("column_name")).alias("node_key"),
            F.lit("column").alias("label"),
            F.trim("column_name").alias("name"),
            F.lit(2).alias("p"),
        ),
        latest.where(owner != "").select(
            F.concat(F.lit("owner://"), owner).alias("node_key"), F.lit("owner").alias("label"), owner.alias("name"), F.lit(3).alias("p")
        ),
        latest.select(F.explode("tags").alias("tag")).select(
            F.concat(F.lit("tag://"), F.col("tag")).alias("node_key"), F.lit("tag").alias("label"), F.col("tag").alias("name"), F.lit(4).alias("p")
        ),
    ]
    known = union_all(parts)
    lineage_keys = lineage.select(F.col("src_key").alias("node_key")).union(lineage.select(F.col("dst_key").alias("node_key"))).distinct()
    tables = latest.select(F.col("asset_key").alias("node_key")).distinct()
    extra = lineage_keys.join(tables, "node_key", "left_anti").select(
        "node_key", F.lit("table").alias("label"), F.regexp_extract("node_key", r"([^/]*)$", 1).alias("name"), F.lit(5).alias("p")
    )
    allnodes = known.unionByName(extra)
    picked = allnodes.groupBy("node_key").agg(F.min_by(F.struct("label", "name"), F.struct("p", "name")).alias("n"))
    return picked.select("node_key", F.col("n.label").alias("label"), F.col("n.name").alias("name"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def graph_edges(columns: DataFrame, lineage: DataFrame) -> DataFrame:
    """Distinct (src, dst, rel): has_table, has_column, owns, tagged and the lineage edges."""
    latest = latest_load(columns)
    schema_key = F.concat(F.lit("warehouse://"), F.col("cluster"), F.lit("."), F.col("schema_name"))
    owner = F.trim("owner")
    parts = [
        latest.select(schema_key.alias("src"), F.col("asset_key").alias("dst"), F.lit("has_table").alias("rel")),
        latest.select(
            F.col("asset_key").alias("src"),
            F.concat(F.col("asset_key"), F.lit("/"), F.trim("column_name")).alias("dst"),
            F.lit("has_column").alias("rel"),
        ),
        latest.where(owner != "").select(
            F.concat(F.lit("owner://"), owner).alias("src"), F.col("asset_key").alias("dst"), F.lit("owns").alias("rel")
        ),
        latest.select(F.col("asset_key").alias("src"), F.explode("tags").alias("tag")).select(
            "src", F.concat(F.lit("tag://"), F.col("tag")).alias("dst"), F.lit("tagged").alias("rel")
        ),
        lineage.select(F.col("src_key").alias("src"), F.col("dst_key").alias("dst"), "rel"),
    ]
    return union_all(parts).distinct()


def catalog_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the catalog: documents, graph nodes and edges, and search postings, all written out."""
    columns = catalog_rows(spark, folder)
    lineage = read_table(spark, folder, "lineage_edges")
    out = work_dir(spark, "catalog")
    docs = catalog_documents(columns, lineage)
    docs.write.parquet(f"{out}/documents")
    stored = spark.read.parquet(f"{out}/documents")
    graph_nodes(columns, lineage).write.parquet(f"{out}/nodes")
    graph_edges(columns, lineage).write.parquet(f"{out}/edges")
    build_postings(stored.select(F.col("asset_key").alias("doc_id"), document_text(stored).alias("text"))).write.parquet(
        f"{out}/postings"
    )
    return stored


def catalog_graph_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the metadata-graph nodes."""
    nodes = graph_nodes(catalog_rows(spark, folder), read_table(spark, folder, "lineage_edges"))
    path = work_dir(spark, "graph_nodes")
    nodes.write.parquet(path)
    return spark.read.parquet(path)


def catalog_graph_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the metadata-graph edges."""
    edges = graph_edges(catalog_rows(spark, folder), read_table(spark, folder, "lineage_edges"))
    path = work_dir(spark, "graph_edges")
    edges.write.parquet(path)
    return spark.read.parquet(path)


def catalog_changes(previous: DataFrame, current: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Entries added, removed or changed (null-safe) between two loads, one row per key."""
    prev = previous.groupBy(*keys).agg(F.min(F.struct(*values)).alias("old"))
    cur = current.groupBy(*keys).agg(F.min(F.struct(*values)).alias("new"))
    both = prev.join(cur, keys, "full")
    same = F.lit(True)
    for v in values:
        same = same & F.col(f"old.{v}").eqNullSafe(F.col(f"new.{v}"))
    change = (
        F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(~same, "changed")
    )
    return both.withColumn("change", change).where(F.col("change").isNotNull())


def catalog_load_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Column entries added, removed or changed between extraction 1 and extraction 2."""
    rows = catalog_rows(spark, folder).withColumn("asset_key", asset_key(F.col("cluster"), F.col("schema_name"), F.col("table_name")))
    values = ["data_type", "ordinal", "is_nullable", "column_description"]
    keys = ["asset_key", "column_name"]
    changes = catalog_changes(rows.where("load_id = 1"), rows.where("load_id = 2"), keys, values)
    return changes.select(
        "asset_key", "column_name", "change", F.col("old.data_type").alias("old_type"), F.col("new.data_type").alias("new_type")
    )


def _definitions(spark: SparkSession, folder: str, load_id: int) -> DataFrame:
    return catalog_rows(spark, folder).where(F.col("load_id") == load_id).select(*DEFINITION)


def columns_in_either_load(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct column definitions found in extraction 1 or 2."""
    return _definitions(spark, folder, 1).union(_definitions(spark, folder, 2)).distinct()


def columns_in_both_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct column definitions present in both extractions (nulls compare equal)."""
    return _definitions(spark, folder, 1).intersect(_definitions(spark, folder, 2))


def columns_dropped_since_first_load(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct definitions of extraction 1 that extraction 2 no longer has."""
    return _definitions(spark, folder, 1).subtract(_definitions(spark, folder, 2))


def lineage_assets_missing_from_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Assets named in lineage that the latest load does not know, with their edge counts."""
    lineage = read_table(spark, folder, "lineage_edges")
    named = lineage.select(F.explode(F.array_distinct(F.array("src_key", "dst_key"))).alias("asset_key"))
    counts = named.groupBy("asset_key").agg(F.count(F.lit(1)).alias("n_edges"))
    known = latest_load(catalog_rows(spark, folder)).select("asset_key").distinct()
    return counts.join(known, "asset_key", "left_anti")


def asset_bookmark_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per asset: users whose latest action leaves it bookmarked, and distinct actions."""
    use_utc(spark)
    actions = read_table(spark, folder, "bookmark_actions").dropDuplicates(["action_id"])
    latest = actions.groupBy("user_id", "asset_key").agg(
        F.max_by("action", F.struct("action_ts", "action_id")).alias("last_action"), F.count(F.lit(1)).alias("n")
    )
    return latest.groupBy("asset_key").agg(
        F.count_if(F.col("last_action") == "add").alias("n_users"), F.sum("n").alias("n_actions")
    )


def bookmarked_table_owners(spark: SparkSession, folder: str) -> DataFrame:
    """Each add-bookmark on a known table asset, with the table's owner and schema."""
    use_utc(spark)
    actions = read_table(spark, folder, "bookmark_actions").dropDuplicates(["action_id"]).where(F.col("action") == "add")
    latest = latest_load(catalog_rows(spark, folder))
    tables = latest.groupBy("asset_key").agg(F.max("owner").alias("owner"), F.min("schema_name").alias("schema_name"))
    return actions.join(tables, "asset_key").select("action_id", "user_id", "asset_key", "owner", "schema_name")


QUEUE_BODY = "op string, asset string, status string, elapsed_ms bigint"


def queue_body_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level fields of catalog queue message bodies; null where the body is not a JSON object."""
    use_utc(spark)
    msgs = read_table(spark, folder, "queue_messages")
    keys = F.json_object_keys("body")
    parsed = msgs.select("message_id", "queue", keys.alias("_keys"), F.from_json("body", QUEUE_BODY).alias("b"))
    is_obj = F.col("_keys").isNotNull()
    return parsed.select(
        "message_id",
        "queue",
        *[F.when(is_obj, F.col(f"b.{c}")).alias(c) for c in ("op", "asset", "status", "elapsed_ms")],
        F.when(is_obj, F.size("_keys")).cast("int").alias("n_keys"),
    )


# DuckDB SQL stating the same results over the stored tables, used as independent checks.
_LATEST_DUCKDB = """
WITH latest AS (
  SELECT *, 'warehouse://' || cluster || '.' || schema_name || '/' || table_name AS asset_key
  FROM catalog_columns WHERE load_id = (SELECT max(load_id) FROM catalog_columns))
"""

COLUMNS_IN_EITHER_LOAD_DUCKDB = """
SELECT DISTINCT cluster, schema_name, table_name, column_name, data_type FROM catalog_columns WHERE load_id IN (1, 2)
"""

COLUMNS_IN_BOTH_LOADS_DUCKDB = """
SELECT cluster, schema_name, table_name, column_name, data_type FROM catalog_columns WHERE load_id = 1
INTERSECT
SELECT cluster, schema_name, table_name, column_name, data_type FROM catalog_columns WHERE load_id = 2
"""

COLUMNS_DROPPED_SINCE_FIRST_LOAD_DUCKDB = """
SELECT cluster, schema_name, table_name, column_name, data_type FROM catalog_columns WHERE load_id = 1
EXCEPT
SELECT cluster, schema_name, table_name, column_name, data_type FROM catalog_columns WHERE load_id = 2
"""

LINEAGE_ASSETS_MISSING_DUCKDB = _LATEST_DUCKDB + """
, named AS (SELECT src_key AS asset_key FROM lineage_edges
            UNION ALL SELECT dst_key FROM lineage_edges WHERE dst_key <> src_key)
SELECT asset_key, count(*) AS n_edges FROM named
WHERE asset_key NOT IN (SELECT asset_key FROM latest) GROUP BY asset_key
"""

ASSET_BOOKMARK_COUNTS_DUCKDB = """
WITH a AS (SELECT DISTINCT ON (action_id) * FROM bookmark_actions ORDER BY action_id),
last AS (SELECT DISTINCT ON (user_id, asset_key) user_id, asset_key, action FROM a
         ORDER BY user_id, asset_key, action_ts DESC, action_id DESC)
SELECT asset_key, (SELECT count(*) FROM last l WHERE l.asset_key = x.asset_key AND l.action = 'add') AS n_users, n_actions
FROM (SELECT asset_key, count(*) AS n_actions FROM a GROUP BY asset_key) x
"""

BOOKMARKED_TABLE_OWNERS_DUCKDB = _LATEST_DUCKDB + """
, t AS (SELECT asset_key, max(owner) AS owner, min(schema_name) AS schema_name FROM latest GROUP BY asset_key)
SELECT DISTINCT ON (b.action_id) b.action_id, b.user_id, b.asset_key, t.owner, t.schema_name
FROM bookmark_actions b JOIN t ON b.asset_key = t.asset_key WHERE b.action = 'add'
ORDER BY b.action_id
"""

CATALOG_LOAD_CHANGES_DUCKDB = """
WITH e AS (SELECT DISTINCT load_id, 'warehouse://' || cluster || '.' || schema_name || '/' || table_name AS asset_key,
                  column_name, data_type, ordinal, is_nullable, column_description FROM catalog_columns),
o AS (SELECT * FROM e WHERE load_id = 1), n AS (SELECT * FROM e WHERE load_id = 2)
SELECT coalesce(o.asset_key, n.asset_key) AS asset_key, coalesce(o.column_name, n.column_name) AS column_name,
       CASE WHEN o.asset_key IS NULL THEN 'added' WHEN n.asset_key IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.data_type AS old_type, n.data_type AS new_type
FROM o FULL JOIN n ON o.asset_key = n.asset_key AND o.column_name = n.column_name
WHERE o.asset_key IS NULL OR n.asset_key IS NULL
   OR o.data_type IS DISTINCT FROM n.data_type OR o.ordinal IS DISTINCT FROM n.ordinal
   OR o.is_nullable IS DISTINCT FROM n.is_nullable OR o.column_description IS DISTINCT FROM n.column_description
"""

QUEUE_BODY_FIELDS_DUCKDB = """
SELECT message_id, queue,
       CASE WHEN ok THEN json_extract_string(body, '$.op') END AS op,
       CASE WHEN ok THEN json_extract_string(body, '$.asset') END AS asset,
       CASE WHEN ok THEN json_extract_string(body, '$.status') END AS status,
       CASE WHEN ok THEN TRY_CAST(json_extract_string(body, '$.elapsed_ms') AS BIGINT) END AS elapsed_ms,
       CASE WHEN ok THEN CAST(len(json_keys(body)) AS INTEGER) END AS n_keys
FROM (SELECT *, json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT' AS ok FROM queue_messages)
"""

CATALOG_REFRESH_DUCKDB = _LATEST_DUCKDB + """
, cols AS (SELECT asset_key, trim(column_name) AS name, min(ordinal) AS ordinal FROM latest GROUP BY 1, 2),
e AS (SELECT DISTINCT src_key, dst_key FROM lineage_edges WHERE src_key <> dst_key),
up AS (SELECT dst_key AS asset_key, list_sort(list(src_key)) AS upstream FROM e GROUP BY 1),
down AS (SELECT src_key AS asset_key, list_sort(list(dst_key)) AS downstream FROM e GROUP BY 1),
t AS (SELECT asset_key, min(table_name) AS table_name,
             max(CASE WHEN trim(table_description) <> '' THEN trim(table_description) END) AS table_description,
             max(CASE WHEN trim(owner) <> '' THEN trim(owner) END) AS owner,
             list_sort(list_distinct(flatten(list(tags)))) AS tags
      FROM latest GROUP BY 1)
SELECT t.asset_key, t.table_name, t.table_description, t.owner,
       (SELECT list(name ORDER BY ordinal, name) FROM cols c WHERE c.asset_key = t.asset_key) AS columns,
       t.tags, coalesce(up.upstream, []) AS upstream, coalesce(down.downstream, []) AS downstream
FROM t LEFT JOIN up ON up.asset_key = t.asset_key LEFT JOIN down ON down.asset_key = t.asset_key
"""

CATALOG_GRAPH_EDGES_DUCKDB = _LATEST_DUCKDB + """
SELECT DISTINCT * FROM (
  SELECT 'warehouse://' || cluster || '.' || schema_name AS src, asset_key AS dst, 'has_table' AS rel FROM latest
  UNION ALL SELECT asset_key, asset_key || '/' || trim(column_name), 'has_column' FROM latest
  UNION ALL SELECT 'owner://' || trim(owner), asset_key, 'owns' FROM latest WHERE trim(owner) <> ''
  UNION ALL SELECT asset_key, 'tag://' || unnest(tags), 'tagged' FROM latest
  UNION ALL SELECT src_key, dst_key, rel FROM lineage_edges)
"""

CATALOG_GRAPH_NODES_DUCKDB = _LATEST_DUCKDB + """
, n AS (
  SELECT 'warehouse://' || cluster || '.' || schema_name AS node_key, 'schema' AS label, schema_name AS name, 0 AS p FROM latest
  UNION ALL SELECT asset_key, 'table', table_name, 1 FROM latest
  UNION ALL SELECT asset_key || '/' || trim(column_name), 'column', trim(column_name), 2 FROM latest
  UNION ALL SELECT 'owner://' || trim(owner), 'owner', trim(owner), 3 FROM latest WHERE trim(owner) <> ''
  UNION ALL SELECT 'tag://' || t, 'tag', t, 4 FROM (SELECT unnest(tags) AS t FROM latest)),
lk AS (SELECT src_key AS k FROM lineage_edges UNION SELECT dst_key FROM lineage_edges),
allnodes AS (SELECT * FROM n UNION ALL
             SELECT k, 'table', regexp_extract(k, '([^/]*)$', 1), 5 FROM lk WHERE k NOT IN (SELECT asset_key FROM latest))
SELECT DISTINCT ON (node_key) node_key, label, name FROM allnodes ORDER BY node_key, p, name
"""


# Families of column types across source spellings, tried in order on the trimmed,
# lower-cased type: (family, regular expression).
TYPE_FAMILIES = [
    ("integer", r"^(bigint|int8|integer|int|int4|smallint|int2|tinyint|long)$"),
    ("decimal", r"^(numeric|decimal)(\s*\(.*\))?$"),
    ("float", r"^(double precision|double|float8|float4|float|real)$"),
    ("text", r"^(text|string|varchar|character varying|char|character|nvarchar|bpchar)(\s*\(.*\))?$"),
    ("timestamp", r"^(timestamp|timestamptz|datetime)(\s*\(\d+\))?(\s+with(out)?\s+time\s+zone)?$"),
    ("date", r"^date$"),
    ("boolean", r"^(boolean|bool)$"),
    ("json", r"^(json|jsonb)$"),
]


def type_family(data_type: Column) -> Column:
    """The normalised family of a raw column type spelling; 'other' when none applies."""
    t = F.lower(F.trim(data_type))
    out = F.lit("other")
    for family, pattern in reversed(TYPE_FAMILIES):
        out = F.when(t.rlike(pattern), F.lit(family)).otherwise(out)
    return F.when(data_type.isNotNull(), out)


def catalog_type_families(spark: SparkSession, folder: str) -> DataFrame:
    """Per extraction and type family: the raw spellings seen and the column entries using them."""
    rows = catalog_rows(spark, folder).where(F.col("data_type").isNotNull())
    rows = rows.select("load_id", "data_type", type_family(F.col("data_type")).alias("family"))
    return rows.groupBy("load_id", "family").agg(
        F.array_sort(F.collect_set("data_type")).alias("spellings"), F.count(F.lit(1)).alias("n_columns")
    )


CATALOG_TYPE_FAMILIES_DUCKDB = (
    "WITH t AS (SELECT load_id, data_type, CASE "
    + " ".join(
        "WHEN regexp_matches(lower(trim(data_type)), '{}') THEN '{}'".format(pattern.replace("'", "''"), family)
        for family, pattern in TYPE_FAMILIES
    )
    + " ELSE 'other' END AS family FROM catalog_columns WHERE data_type IS NOT NULL) "
    + "SELECT load_id, family, list_sort(list(DISTINCT data_type)) AS spellings, count(*) AS n_columns FROM t GROUP BY 1, 2"
)

CATALOG_INDEX_DUCKDB = r"""
WITH latest AS (
  SELECT 'warehouse://' || cluster || '.' || schema_name || '/' || table_name AS asset_key, *
  FROM catalog_columns WHERE load_id = (SELECT max(load_id) FROM catalog_columns)),
parts AS (
  SELECT asset_key, 'n' AS part, trim(table_name) AS v FROM latest UNION SELECT asset_key, 'd', trim(table_description) FROM latest
  UNION SELECT asset_key, 'c', trim(column_name) FROM latest UNION SELECT asset_key, 't', trim(unnest(tags)) FROM latest),
terms AS (SELECT asset_key, lower(unnest(regexp_extract_all(v, '[\p{L}\p{N}]+'))) AS term FROM parts)
SELECT term, asset_key, count(*), sum(count(*)) OVER (PARTITION BY asset_key) FROM terms GROUP BY 1, 2
"""
