"""Small cases with answers worked out by hand, one for each rule the jobs follow."""

import datetime as dt
import gzip
import os

import pytest
from pyspark.sql import functions as F

from panelkit.functions.keys import normal_id, split_keys
from panelkit.operators import attributes as A
from panelkit.operators import lines as Li
from panelkit.plans.answer_tables import build_tables
from panelkit.sources.tables import read_records, read_task_labels, read_taxonomy

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)
RECORD_SCHEMA = "ID string, ATTRIBUTES string, delivery_id bigint, line_no bigint, answered_at timestamp, received_at timestamp"


def records(spark, rows):
    """(ID, ATTRIBUTES) pairs as answer records of one delivery, lines from 2."""
    data = [(i, a, 1, n + 2, T0, T0) for n, (i, a) in enumerate(rows)]
    return spark.createDataFrame(data, RECORD_SCHEMA)


def taxonomy(spark, rows):
    return spark.createDataFrame(rows, "survey_value_key string, AttributeKey string, attribute_type string")


BASE_RECORDS = [("u1", "12, 11,21"), ("u2", "21,21 ,22,"), ("u3", "11"), ("u4", "99"), ("u5", None), ("007", "31,22"), ("u1", "11")]
BASE_TAXONOMY = [
    ("11", "AGE", "Single Select"), ("12", "AGE", "Single Select"),
    ("21", "PET", "Multi Select"), ("22", "PET", "Multi Select"), ("23", "PET", "Multi Select"),
    ("31", "MOOD", "Scale"), ("41", "CAR", "Single Select"),
]


def wide(df, key_cols, name_col, value_col):
    out = {}
    for r in df.collect():
        out.setdefault(tuple(r[c] for c in key_cols), {})[r[name_col]] = r[value_col]
    return out


def test_single_select_first_key_in_list_order(spark):
    cells = A.single_select_cells(records(spark, BASE_RECORDS), taxonomy(spark, BASE_TAXONOMY))
    got = sorted((r["ID"], r["line_no"], r["AttributeKey"], r["value"]) for r in cells.collect())
    assert got == sorted([
        ("u1", 2, "AGE", "12"), ("u2", 3, "AGE", None), ("u3", 4, "AGE", "11"), ("u4", 5, "AGE", None),
        ("u5", 6, "AGE", None), ("007", 7, "AGE", None), ("u1", 8, "AGE", "11"),
    ])


def test_multi_select_counts_and_all_zero_ids(spark):
    cells = A.multi_select_cells(records(spark, BASE_RECORDS), taxonomy(spark, BASE_TAXONOMY))
    assert wide(cells, ["ID"], "column_name", "answer_count") == {
        ("007",): {"PET_21": 0, "PET_22": 1},
        ("u1",): {"PET_21": 1, "PET_22": 0},
        ("u2",): {"PET_21": 2, "PET_22": 1},
        ("u3",): {"PET_21": 0, "PET_22": 0},
    }


def test_all_attributes_merges_ids_and_keeps_other_types(spark):
    cells = A.all_attributes_cells(records(spark, BASE_RECORDS), taxonomy(spark, BASE_TAXONOMY))

    def row(*counts):
        return dict(zip(["AGE_11", "AGE_12", "MOOD_31", "PET_21", "PET_22"], counts))

    assert wide(cells, ["ID"], "column_name", "answer_count") == {
        ("007",): row(0, 0, 1, 0, 1), ("u1",): row(2, 1, 0, 1, 0), ("u2",): row(0, 0, 0, 2, 1), ("u3",): row(1, 0, 0, 0, 0),
    }


def test_written_tables_from_gzip_csv(spark, scratch):
    path = os.path.join(scratch, "records.csv.gz")
    with gzip.open(path, "wt", encoding="utf-8") as fh:
        fh.write('ID,ATTRIBUTES\nu1,"12, 11,21"\nu2,"21,21 ,22,"\nu3,11\nu4,99\nu5,\n007,"31,22"\nu1,11\n')
    tax_path = os.path.join(scratch, "taxonomy.csv")
    with open(tax_path, "w", encoding="utf-8") as fh:
        fh.write("survey_value_key,AttributeKey,Attribute Type\n")
        fh.writelines(f"{k},{a},{t}\n" for k, a, t in BASE_TAXONOMY)
    raw = read_records(spark, path)
    assert raw.columns == ["ID", "ATTRIBUTES"]
    assert sorted(r["ID"] for r in raw.collect()) == sorted(["u1", "u2", "u3", "u4", "u5", "007", "u1"])
    tax = read_taxonomy(spark, tax_path)
    assert tax.columns == ["survey_value_key", "AttributeKey", "attribute_type"]
    out = os.path.join(scratch, "tables")
    counts = {r["table_name"]: (r["row_count"], r["column_count"]) for r in build_tables(raw, tax, out).collect()}
    assert counts == {"single_select": (7, 2), "multi_select": (4, 3), "all_attributes": (4, 6)}
    single = spark.read.parquet(f"{out}/single_select")
    assert sorted((r["ID"], r["AGE"] or "") for r in single.collect()) == [
        ("007", ""), ("u1", "11"), ("u1", "12"), ("u2", ""), ("u3", "11"), ("u4", ""), ("u5", "")
    ]
    multi = spark.read.parquet(f"{out}/multi_select")
    assert multi.columns == ["ID", "PET_21", "PET_22"]
    assert {r["ID"]: (r["PET_21"], r["PET_22"]) for r in multi.collect()} == {
        "007": (0, 1), "u1": (1, 0), "u2": (2, 1), "u3": (0, 0)
    }
    build_tables(raw, tax, out)
    assert spark.read.parquet(f"{out}/multi_select").count() == 4


def test_single_select_answers_need_no_shuffle(spark):
    index = A.answer_index(taxonomy(spark, BASE_TAXONOMY))
    plan = A.parse_answers(records(spark, BASE_RECORDS), index)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "from_json" not in plan


def test_tables_take_over_the_columns_of_an_earlier_one(spark):
    wide = spark.createDataFrame([("u1", 2, None)], "ID string, PET_21 bigint, pet_22 bigint")
    aligned = A.align_columns(wide, ["PET_20", "PET_21", "PET_22"])
    assert aligned.columns == ["ID", "PET_20", "PET_21", "PET_22"] and tuple(aligned.first()) == ("u1", 0, 2, 0)


def test_headerless_files_drop_header_lines(spark, scratch):
    path = os.path.join(scratch, "noheader.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('u1,"11,12"\nID,ATTRIBUTES\nu2,21\n')
    df = read_records(spark, path, header=False)
    assert sorted(r["ID"] for r in df.collect()) == ["u1", "u2"]


def test_split_keys_strips_unicode_blanks_and_keeps_empties(spark):
    # A tab and a no-break space around keys; trailing comma; leading zeros.
    df = spark.createDataFrame([("\t007 ,7 , x12,",), ("",), (None,), ("12, 11,21",)], "a string")
    got = [r["k"] for r in df.select(split_keys("a").alias("k")).collect()]
    assert got == [["007", "7", "x12", ""], [""], [], ["12", "11", "21"]]


def test_repeated_taxonomy_rows_double_counts_and_greatest_attribute_wins(spark):
    tax = taxonomy(spark, BASE_TAXONOMY + [("21", "PET", "Multi Select"), ("11", "AGE2", "Single Select")])
    recs = records(spark, [("a", "21,11")])
    counts = wide(A.all_attributes_cells(recs, tax), ["ID"], "column_name", "answer_count")
    assert counts[("a",)]["PET_21"] == 2
    lookup = {r["survey_value_key"]: r["AttributeKey"] for r in A.single_select_lookup(tax).collect()}
    assert lookup["11"] == "AGE2"


def test_null_ids_leave_the_pivots_but_not_the_single_select_table(spark):
    recs = records(spark, [(None, "21,11"), ("b", "22")])
    tax = taxonomy(spark, BASE_TAXONOMY)
    multi = A.multi_select_cells(recs, tax)
    assert {r["ID"] for r in multi.collect()} == {"b"}
    single = A.single_select_cells(recs, tax)
    assert sorted((r["ID"] or "", r["value"] or "") for r in single.collect()) == [("", "11"), ("b", "")]


def test_name_collisions_get_distinct_output_names():
    assert A.dedupe_column_names(["AGE", "ID", "age", "a.b"], ["ID"]) == ["AGE", "ID_2", "age_2", "a.b"]


def test_headers_only_and_no_records(spark):
    recs = records(spark, [("ID", "ATTRIBUTES")])
    tax = taxonomy(spark, BASE_TAXONOMY)
    assert A.multi_select_cells(recs, tax).count() == 0
    assert A.single_select_cells(recs, tax).count() == 0


def test_normal_id(spark):
    df = spark.createDataFrame([("000123456",), ("ABC",), ("0000",), ("",)], "ID string")
    assert [r["n"] for r in df.select(normal_id("ID").alias("n")).collect()] == ["123456", "abc", "0", ""]


def test_csv_line_rules(spark):
    # Made-up delivered lines covering every parsing rule.
    lines = [
        ("f", 1, "\ufeffID,ATTRIBUTES\r"),
        ("f", 2, 'u1,"11, 12"\r'),
        ("f", 3, ""),
        ("f", 4, "ID,ATTRIBUTES"),
        ("f", 5, 'u2,"say ""hi"""'),
        ("f", 6, 'u3,"open'),
        ("f", 7, 'u4,"a"b'),
        ("f", 8, "u5,1,2"),
        ("f", 9, 'u"6,1'),
        ("f", 10, "007,"),
        ("f", 11, ",21"),
        ("f", 12, "u7,13\r\r"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    good, bad = Li.parse_lines(df)
    assert sorted((r["line_no"], r["ID"], r["ATTRIBUTES"]) for r in good.collect()) == [
        (2, "u1", "11, 12"), (5, "u2", 'say "hi"'), (10, "007", None), (11, None, "21"), (12, "u7", "13\r")
    ]
    assert sorted(r["line_no"] for r in bad.collect()) == [6, 7, 8, 9]


def _preds(spark, labels, preds, scores=None):
    scores = scores or [float(p) for p in preds]
    return spark.createDataFrame(list(zip(labels, preds, scores)), "label int, prediction int, score double")


def test_task_without_label_rows_gives_none(spark, scratch):
    rows = [(1, "E 1/a", 0), (2, "007", 1)]
    labels = spark.createDataFrame(rows, "rid bigint, evkey string, label int")
    labels.withColumn("evkey2", F.col("evkey")).write.partitionBy("evkey2").parquet(f"{scratch}/labels")
    read = lambda evkey: [tuple(r) for r in read_task_labels(spark, f"{scratch}/labels", evkey).collect()]
    assert [read("E 1/a"), read("007"), read("7"), read("E2")] == [[rows[0]], [rows[1]], [], []]


def test_normal_id_lowers_each_letter_for_itself(spark):
    df = spark.createDataFrame([("ΑΣ",), ("ασ",), ("0İ",)], "ID string")
    assert [r[0] for r in df.select(normal_id("ID")).collect()] == ["ασ", "ασ", "i"]
