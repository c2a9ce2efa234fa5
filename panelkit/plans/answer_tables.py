"""Jobs over the answer records and the taxonomy: parsing, catalog and tables.

Each job takes a session and a data folder holding the Parquet tables
``answer_records`` and ``answer_taxonomy`` and returns a DataFrame. The
``*_SQL`` constants state the same results in DuckDB SQL over views of those
tables; the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators import attributes as A
from panelkit.plans.sqlparts import KEYS_EXPR, RECORD_CTES, TAXONOMY_CTES
from panelkit.session import scratch_path
from panelkit.sources import sinks
from panelkit.sources.tables import read_answer_records, read_answer_taxonomy, read_taxonomy, table_path


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_answer_records(spark, data_dir), read_answer_taxonomy(spark, data_dir)


# ---------------------------------------------------------------- parsing

SPLIT_ANSWER_KEYS_SQL = f"SELECT ID, delivery_id, line_no, {KEYS_EXPR} AS keys FROM answer_records"


def split_answer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record row (headers included) with its parsed, ordered key list."""
    return A.split_answer_keys(read_answer_records(spark, data_dir))


EXPLODE_ANSWER_KEYS_SQL = f"WITH {RECORD_CTES} SELECT ID, delivery_id, line_no, position, survey_value_key FROM occ"


def explode_answer_keys(spark: SparkSession, data_dir: str, keep_empty: bool = False) -> DataFrame:
    """One row per key occurrence in non-header records, with its list position."""
    return A.explode_keys(read_answer_records(spark, data_dir), keep_empty=keep_empty)


DISTINCT_ANSWER_KEYS_SQL = f"WITH {RECORD_CTES} SELECT DISTINCT survey_value_key FROM occ"


def distinct_answer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct key found in the records, known to the taxonomy or not."""
    return A.distinct_keys(read_answer_records(spark, data_dir))


DROP_HEADER_ROWS_SQL = (
    "SELECT ID, delivery_id, line_no, answered_at, received_at, ATTRIBUTES FROM answer_records "
    "WHERE ID IS DISTINCT FROM 'ID'"
)


def drop_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records without header lines loaded as data."""
    return A.drop_header_rows(read_answer_records(spark, data_dir)).select(
        "ID", "delivery_id", "line_no", "answered_at", "received_at", "ATTRIBUTES"
    )


READ_TAXONOMY_SQL = "SELECT survey_value_key, AttributeKey, attribute_type FROM answer_taxonomy"


def read_answer_taxonomy_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The taxonomy as three text columns, values unchanged."""
    return read_taxonomy(spark, table_path(data_dir, "answer_taxonomy"), "parquet")


# ---------------------------------------------------------------- taxonomy views

OBSERVED_TAXONOMY_SQL = f"""WITH {RECORD_CTES}
SELECT survey_value_key, AttributeKey, attribute_type, AttributeKey || '_' || survey_value_key AS attribute_column
FROM answer_taxonomy WHERE survey_value_key IN (SELECT survey_value_key FROM occ)"""


def observed_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxonomy rows whose key occurs in some record, with their column name."""
    records, taxonomy = _inputs(spark, data_dir)
    return A.observed_taxonomy(taxonomy, records)


FILTER_ATTRIBUTE_TYPE_SQL = (
    "SELECT survey_value_key, AttributeKey, attribute_type FROM answer_taxonomy WHERE attribute_type = 'Multi Select'"
)


def filter_attribute_type(spark: SparkSession, data_dir: str, kind: str = A.MULTI_SELECT) -> DataFrame:
    """Taxonomy rows of one attribute type, matched exactly."""
    return A.filter_attribute_type(read_answer_taxonomy(spark, data_dir), kind)


ATTACH_TAXONOMY_SQL = f"""WITH {RECORD_CTES}, {TAXONOMY_CTES}
SELECT ID, delivery_id, line_no, position, survey_value_key, AttributeKey, attribute_type, attribute_column FROM hit"""


def attach_taxonomy(spark: SparkSession, data_dir: str, how: str = "inner") -> DataFrame:
    """Attribute, type and column name attached to every key occurrence."""
    records, taxonomy = _inputs(spark, data_dir)
    return A.attach_taxonomy(records, taxonomy, how)


SINGLE_SELECT_LOOKUP_SQL = f"""WITH {RECORD_CTES}
SELECT survey_value_key, max(AttributeKey) AS AttributeKey FROM answer_taxonomy
WHERE attribute_type = 'Single Select' AND AttributeKey IS NOT NULL
  AND survey_value_key IN (SELECT survey_value_key FROM occ)
GROUP BY survey_value_key"""


def single_select_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One single-select attribute for each observed single-select key."""
    records, taxonomy = _inputs(spark, data_dir)
    return A.single_select_lookup(taxonomy, records)


ATTRIBUTE_CATALOG_SQL = f"""WITH {RECORD_CTES}, {TAXONOMY_CTES},
obs AS (SELECT * FROM tax WHERE survey_value_key IN (SELECT survey_value_key FROM occ)),
lk AS (SELECT survey_value_key, max(AttributeKey) AS AttributeKey FROM obs
       WHERE attribute_type = 'Single Select' GROUP BY survey_value_key)
SELECT DISTINCT 'single_select' AS output, AttributeKey AS column_name, AttributeKey, CAST(NULL AS VARCHAR) AS survey_value_key FROM lk
UNION ALL
SELECT 'multi_select', attribute_column, max(AttributeKey), arg_max(survey_value_key, AttributeKey)
FROM obs WHERE attribute_type = 'Multi Select' GROUP BY attribute_column
UNION ALL
SELECT 'all_attributes', attribute_column, max(AttributeKey), arg_max(survey_value_key, AttributeKey)
FROM obs GROUP BY attribute_column"""


def attribute_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The generated column list of each of the three attribute tables."""
    records, taxonomy = _inputs(spark, data_dir)
    return A.attribute_catalog(taxonomy, records)


# ---------------------------------------------------------------- tables, cell by cell

SINGLE_SELECT_TABLE_SQL = f"""WITH {RECORD_CTES},
lk AS (SELECT survey_value_key, max(AttributeKey) AS AttributeKey FROM answer_taxonomy
       WHERE attribute_type = 'Single Select' AND AttributeKey IS NOT NULL GROUP BY survey_value_key),
attrs AS (SELECT DISTINCT AttributeKey FROM lk WHERE survey_value_key IN (SELECT survey_value_key FROM occ)),
pick AS (SELECT delivery_id, line_no, AttributeKey, arg_min(survey_value_key, position) AS value
         FROM occ JOIN lk USING (survey_value_key) GROUP BY delivery_id, line_no, AttributeKey)
SELECT r.ID, r.delivery_id, r.line_no, r.answered_at, r.received_at, a.AttributeKey, p.value
FROM rec r CROSS JOIN attrs a
LEFT JOIN pick p ON p.delivery_id = r.delivery_id AND p.line_no = r.line_no AND p.AttributeKey = a.AttributeKey"""


def single_select_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record row and observed single-select attribute, the chosen key."""
    records, taxonomy = _inputs(spark, data_dir)
    return A.single_select_cells(records, taxonomy)


def _count_cells_sql(type_filter: str, value: str) -> str:
    return f"""WITH {RECORD_CTES}, {TAXONOMY_CTES},
ids AS (SELECT DISTINCT ID FROM hit WHERE ID IS NOT NULL),
names AS (SELECT DISTINCT attribute_column FROM hit WHERE {type_filter}),
cnt AS (SELECT ID, attribute_column, count(*) AS n FROM hit WHERE ID IS NOT NULL GROUP BY ID, attribute_column)
SELECT i.ID, n.attribute_column AS column_name, {value}
FROM ids i CROSS JOIN names n LEFT JOIN cnt c ON c.ID = i.ID AND c.attribute_column = n.attribute_column"""


MULTI_SELECT_TABLE_SQL = _count_cells_sql("attribute_type = 'Multi Select'", "coalesce(c.n, 0) AS answer_count")
ALL_ATTRIBUTES_TABLE_SQL = _count_cells_sql("TRUE", "coalesce(c.n, 0) AS answer_count")
MULTI_SELECT_FLAGS_SQL = _count_cells_sql(
    "attribute_type = 'Multi Select'", "CAST(least(coalesce(c.n, 0), 1) AS INTEGER) AS flag"
)


def multi_select_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ID, the count of each observed multi-select answer (zeros included)."""
    records, taxonomy = _inputs(spark, data_dir)
    return A.multi_select_cells(records, taxonomy)


def all_attributes_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ID, the count of each observed answer of any attribute type."""
    records, taxonomy = _inputs(spark, data_dir)
    return A.all_attributes_cells(records, taxonomy)


def multi_select_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ID, 0/1 for each observed multi-select answer."""
    records, taxonomy = _inputs(spark, data_dir)
    return A.multi_select_flags(records, taxonomy)


ATTRIBUTE_LONG_COUNTS_SQL = f"""WITH {RECORD_CTES}, {TAXONOMY_CTES}
SELECT ID, AttributeKey, survey_value_key, max(attribute_type) AS attribute_type, count(*) AS answer_count
FROM hit WHERE ID IS NOT NULL GROUP BY ID, AttributeKey, survey_value_key"""


def attribute_long_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero counts per (ID, AttributeKey, survey_value_key), any type."""
    records, taxonomy = _inputs(spark, data_dir)
    return A.attribute_long_counts(records, taxonomy)


ATTRIBUTE_TABLE_CHANGES_SQL = f"""WITH {RECORD_CTES}, {TAXONOMY_CTES},
pair AS (SELECT delivery_id, lag(delivery_id) OVER (ORDER BY m, delivery_id) AS prev
         FROM (SELECT delivery_id, max(received_at) AS m FROM answer_records GROUP BY delivery_id)),
cnt AS (SELECT delivery_id AS d, ID, attribute_column AS c, count(*) AS n FROM hit WHERE ID IS NOT NULL GROUP BY ALL),
both_ AS (SELECT delivery_id, prev, ID, c, 0 AS o, n FROM pair JOIN cnt ON d = delivery_id WHERE prev IS NOT NULL
          UNION ALL SELECT delivery_id, prev, ID, c, n, 0 FROM pair JOIN cnt ON d = prev)
SELECT delivery_id, prev AS previous_delivery_id, ID, c AS column_name, CAST(sum(o) AS BIGINT) AS old_count,
       CAST(sum(n) AS BIGINT) AS new_count, CAST(sum(n) - sum(o) AS BIGINT) AS change
FROM both_ GROUP BY delivery_id, prev, ID, c HAVING sum(n) <> sum(o)"""


def attribute_table_changes(spark: SparkSession, data_dir: str, pair: tuple[int, int] | None = None) -> DataFrame:
    """What a delivery changes against the one before it, to review it before it is published."""
    records, taxonomy = _inputs(spark, data_dir)
    return A.delivery_changes(records, A.answer_index(taxonomy), pair)


# ---------------------------------------------------------------- the whole ETL

BUILD_ATTRIBUTE_TABLES_SQL = f"""WITH {RECORD_CTES}, {TAXONOMY_CTES},
lk AS (SELECT survey_value_key, max(AttributeKey) AS AttributeKey FROM answer_taxonomy
       WHERE attribute_type = 'Single Select' AND AttributeKey IS NOT NULL GROUP BY survey_value_key),
n_single AS (SELECT count(DISTINCT AttributeKey) AS n FROM lk WHERE survey_value_key IN (SELECT survey_value_key FROM occ)),
n_ids AS (SELECT count(DISTINCT ID) AS n FROM hit WHERE ID IS NOT NULL)
SELECT 'single_select' AS table_name, (SELECT count(*) FROM rec) AS row_count,
       CAST(5 + (SELECT n FROM n_single) AS INTEGER) AS column_count
UNION ALL
SELECT 'multi_select', (SELECT n FROM n_ids),
       CAST(1 + (SELECT count(DISTINCT attribute_column) FROM hit WHERE attribute_type = 'Multi Select') AS INTEGER)
UNION ALL
SELECT 'all_attributes', (SELECT n FROM n_ids), CAST(1 + (SELECT count(DISTINCT attribute_column) FROM hit) AS INTEGER)"""


def build_tables(records: DataFrame, taxonomy: DataFrame, out_dir: str, binary: bool = False) -> DataFrame:
    """Write ``<out_dir>/single_select``, ``multi_select`` and ``all_attributes``.

    ``records`` need only ``ID`` and ``ATTRIBUTES``; other columns stay in the single-select table.
    They are parsed once, into a stored table from which all three tables are projected. Returns one row per
    table: name, rows and columns written, and the cells outside ID that are neither null nor 0.
    """
    spark = records.sparkSession
    index = A.answer_index(taxonomy)
    folder = scratch_path(spark, "parsed_answers")
    sinks.write_parquet(A.parse_answers(records, index), f"{folder}/rows")
    parsed = spark.read.parquet(f"{folder}/rows")
    sinks.write_parquet(A.counts_per_id(parsed), f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")

    seen = lambda numbers: sorted(r[0] for r in parsed.select(F.explode(numbers)).distinct().collect())
    attributes, columns = seen(F.map_keys("answers")), seen(F.array_distinct("hits"))
    sinks.write_parquet(A.single_select_wide(parsed, index, attributes), f"{out_dir}/single_select")
    sinks.write_parquet(A.count_wide(counts, index, columns, binary), f"{out_dir}/all_attributes")
    written = spark.read.parquet(f"{out_dir}/all_attributes")
    multi = [name for i, name in zip(columns, written.columns[1:]) if i in index.multi_select]
    sinks.write_parquet(A.align_columns(written, multi), f"{out_dir}/multi_select")

    is_multi = A.constant(sorted(index.multi_select), "array<int>")
    of_multi = F.filter("counts", lambda e: F.array_contains(is_multi, e["idx"]))
    filled = {
        "single_select": parsed.agg(F.sum(F.size("answers"))),
        "multi_select": counts.agg(F.sum(F.size(of_multi))),
        "all_attributes": counts.agg(F.sum(F.size("counts"))),
    }
    rows = []
    for name, total in filled.items():
        table = spark.read.parquet(f"{out_dir}/{name}")
        rows.append((name, table.count(), len(table.columns), total.first()[0] or 0))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, column_count int, filled_cells bigint")


def build_attribute_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole append ETL: the three attribute tables written as Parquet."""
    records, taxonomy = _inputs(spark, data_dir)
    return build_tables(records, taxonomy, out_dir or scratch_path(spark, "attribute_tables")).drop("filled_cells")
