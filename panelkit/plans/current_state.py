"""Batch jobs that parse raw lines and keep current-state tables.

Each job takes a session and a data folder and returns a DataFrame; state and
quarantine tables go to a fresh folder under the checkpoint root unless an
output folder is given. The ``*_SQL`` constants state the results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.operators import current as C
from panelkit.operators.lines import parse_and_quarantine
from panelkit.plans.answer_tables import ATTRIBUTE_LONG_COUNTS_SQL, build_tables
from panelkit.plans.sqlparts import RECORD_CTES, TAXONOMY_CTES
from panelkit.session import scratch_path
from panelkit.sources.tables import read_answer_records, read_answer_taxonomy, read_append_lines

# A good line in RE2 syntax: two CSV fields, quoted (doubled quotes inside) or bare.
_RE2_FIELD = '(?:"((?:[^"]|"")*)"|([^",]*))'
_RE2_LINE = f"^{_RE2_FIELD},{_RE2_FIELD}$"

PARSE_APPEND_LINES_SQL = f"""WITH c AS (
  SELECT file_name, line_no,
    CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\\r$', ''), '^' || chr(65279), '')
         ELSE regexp_replace(line, '\\r$', '') END AS t
  FROM append_lines),
g AS (SELECT * FROM c WHERE t <> '' AND t <> 'ID,ATTRIBUTES' AND regexp_matches(t, '{_RE2_LINE}'))
SELECT file_name, line_no,
  nullif(replace(regexp_extract(t, '{_RE2_LINE}', 1), '""', '"') || regexp_extract(t, '{_RE2_LINE}', 2), '') AS ID,
  nullif(replace(regexp_extract(t, '{_RE2_LINE}', 3), '""', '"') || regexp_extract(t, '{_RE2_LINE}', 4), '') AS ATTRIBUTES
FROM g"""


def parse_append_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse delivered CSV lines into records; bad lines go to a quarantine table."""
    out = out_dir or scratch_path(spark, "parsed_lines")
    return parse_and_quarantine(read_append_lines(spark, data_dir), quarantine_path=f"{out}/quarantine")


BUILD_TABLES_FROM_APPEND_FILES_SQL = f"""WITH answer_records AS (
  SELECT ID, ATTRIBUTES, 0 AS delivery_id, row_number() OVER () AS line_no FROM ({PARSE_APPEND_LINES_SQL})),
{RECORD_CTES}, {TAXONOMY_CTES},
lk AS (SELECT survey_value_key, max(AttributeKey) AS a FROM tax WHERE attribute_type = 'Single Select' GROUP BY survey_value_key),
single AS (SELECT DISTINCT line_no, a FROM occ JOIN lk USING (survey_value_key)),
cells AS (SELECT DISTINCT ID, attribute_column AS c FROM hit WHERE ID IS NOT NULL),
multi AS (SELECT DISTINCT attribute_column AS c FROM hit WHERE attribute_type = 'Multi Select'),
ids AS (SELECT count(DISTINCT ID) AS n FROM cells)
SELECT 'single_select' AS table_name, (SELECT count(*) FROM rec) AS row_count,
       CAST(1 + (SELECT count(DISTINCT a) FROM single) AS INTEGER) AS column_count, (SELECT count(*) FROM single) AS filled_cells
UNION ALL SELECT 'multi_select', (SELECT n FROM ids), CAST(1 + (SELECT count(*) FROM multi) AS INTEGER),
       (SELECT count(*) FROM cells WHERE c IN (SELECT c FROM multi))
UNION ALL SELECT 'all_attributes', (SELECT n FROM ids), CAST(1 + (SELECT count(DISTINCT attribute_column) FROM hit) AS INTEGER),
       (SELECT count(*) FROM cells)"""


def build_tables_from_append_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole append ETL from delivered files: parse their lines, then write the three attribute tables.

    Records have two columns, as delivered. Bad lines go to ``<out_dir>/quarantine``.
    """
    out = out_dir or scratch_path(spark, "tables_from_files")
    records = parse_and_quarantine(read_append_lines(spark, data_dir), quarantine_path=f"{out}/quarantine")
    return build_tables(records.select("ID", "ATTRIBUTES"), read_answer_taxonomy(spark, data_dir), out)


LATEST_RECORD_PER_ID_SQL = """SELECT ID, ATTRIBUTES, delivery_id, line_no, answered_at, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY ID ORDER BY received_at DESC, delivery_id DESC, line_no DESC) AS rn
  FROM answer_records WHERE ID IS NOT NULL AND ID <> 'ID') WHERE rn = 1"""


def latest_record_per_id(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge every record line into a current-state table keyed by ID."""
    table = C.VersionedTable(spark, out_dir or scratch_path(spark, "current_records"))
    updates = C.latest_records(read_answer_records(spark, data_dir))
    return C.merge_into_table(table, updates, ["ID"], C.RECORD_ORDER)


LATEST_SINGLE_SELECT_ANSWERS_SQL = f"""WITH {RECORD_CTES},
lk AS (SELECT survey_value_key, max(AttributeKey) AS AttributeKey FROM answer_taxonomy
       WHERE attribute_type = 'Single Select' AND AttributeKey IS NOT NULL GROUP BY survey_value_key),
pick AS (SELECT delivery_id, line_no, AttributeKey, arg_min(survey_value_key, position) AS value
         FROM occ JOIN lk USING (survey_value_key) WHERE ID IS NOT NULL GROUP BY delivery_id, line_no, AttributeKey),
l AS (SELECT DISTINCT delivery_id, line_no, ID, received_at FROM rec WHERE ID IS NOT NULL)
SELECT ID, AttributeKey, value, received_at FROM (
  SELECT l.ID, p.AttributeKey, p.value, l.received_at,
         row_number() OVER (PARTITION BY l.ID, p.AttributeKey ORDER BY l.received_at DESC, l.delivery_id DESC, l.line_no DESC) AS rn
  FROM pick p JOIN l USING (delivery_id, line_no)) WHERE rn = 1"""


def latest_single_select_answers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge each line's single-select answers into a profile table keyed by (ID, AttributeKey)."""
    table = C.VersionedTable(spark, out_dir or scratch_path(spark, "answer_profile"))
    records, taxonomy = read_answer_records(spark, data_dir), read_answer_taxonomy(spark, data_dir)
    updates = C.latest_single_select_answers(records, taxonomy)
    return C.merge_into_table(table, updates, ["ID", "AttributeKey"], C.RECORD_ORDER).select(
        "ID", "AttributeKey", "value", "received_at"
    )


INCREMENTAL_ATTRIBUTE_COUNTS_SQL = ATTRIBUTE_LONG_COUNTS_SQL


def incremental_attribute_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply each delivery once, in received order, to the sparse count state."""
    records, taxonomy = read_answer_records(spark, data_dir), read_answer_taxonomy(spark, data_dir)
    return C.incremental_attribute_counts(records, taxonomy, out_dir or scratch_path(spark, "attribute_counts"))
