"""Shared fragments of the DuckDB reference SQL that tests compare jobs with.

Each job module keeps its own full SQL text as a top-level constant; these are
the parts they share, written once so every reference parses keys the same way.
"""

# Unicode White_Space characters, as an RE2 character class (RE2's \s is ASCII only).
WS = r"[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

# Parsed key list of an ATTRIBUTES text: strip the ends, split at commas with blanks.
KEYS_EXPR = (
    "CASE WHEN ATTRIBUTES IS NULL THEN []::VARCHAR[] ELSE regexp_split_to_array("
    f"regexp_replace(ATTRIBUTES, '^{WS}+|{WS}+$', '', 'g'), '{WS}*,{WS}*') END"
)

# Non-header records with their key lists, and one row per key occurrence.
RECORD_CTES = f"""
rec AS (
  SELECT *, {KEYS_EXPR} AS keys FROM answer_records WHERE ID IS DISTINCT FROM 'ID'
),
occ AS (
  SELECT ID, delivery_id, line_no, CAST(p AS INTEGER) AS position, keys[p] AS survey_value_key
  FROM rec, generate_series(1, len(keys)) t(p)
)"""

# Usable taxonomy rows and the occurrences matched to them.
TAXONOMY_CTES = """
tax AS (
  SELECT survey_value_key, AttributeKey, attribute_type, AttributeKey || '_' || survey_value_key AS attribute_column
  FROM answer_taxonomy WHERE AttributeKey IS NOT NULL
),
hit AS (
  SELECT o.*, t.AttributeKey, t.attribute_type, t.attribute_column FROM occ o JOIN tax t USING (survey_value_key)
)"""
