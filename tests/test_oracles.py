"""Every job with reference SQL returns exactly the SQL's rows (as a multiset).

Run on the smallest scale and on the table copy with nulls, repeated rows and
repeated keys.
"""

import os

import pytest

from oracle import assert_same_rows
from panelkit.plans import answer_tables, model_inputs


def test_read_task_labels_reads_one_partition(spark, sf0001):
    df = model_inputs.read_task_labels_job(spark, sf0001)
    assert_same_rows(df, sf0001, model_inputs.READ_TASK_LABELS_SQL)
    files = df.inputFiles()
    assert files and len({f.split("evkey2=")[1].split("/")[0] for f in files}) == 1


def test_read_taxonomy_keeps_text_exactly(spark, odd):
    df = answer_tables.read_answer_taxonomy_table(spark, odd)
    assert df.columns == ["survey_value_key", "AttributeKey", "attribute_type"]
    assert_same_rows(df, odd, answer_tables.READ_TAXONOMY_SQL)
