"""Shape of the physical plans: native code in the ETL, broadcast taxonomy, pushed-down scans."""

import pytest

from panelkit.plans import answer_tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_single_select_answers_are_found_inside_the_row(spark, sf0001):
    text = plan_text(answer_tables.single_select_table(spark, sf0001))
    assert "EvalPython" not in text and "PythonUDF" not in text
    assert "Exchange" not in text and "Join" not in text


def test_scan_prunes_columns_and_pushes_the_header_filter(spark, sf0001):
    text = plan_text(answer_tables.attribute_long_counts(spark, sf0001))
    assert "ReadSchema: struct<ID:string,ATTRIBUTES:string>" in text
    assert "EqualNullSafe(ID,ID)" in text


COUNT_TABLES = [
    answer_tables.all_attributes_table,
    answer_tables.multi_select_table,
    answer_tables.multi_select_flags,
]


@pytest.mark.parametrize("job", COUNT_TABLES, ids=[j.__name__ for j in COUNT_TABLES])
def test_count_cells_need_no_list_per_respondent(spark, sf0001, job):
    assert "collect_list" not in plan_text(job(spark, sf0001))
