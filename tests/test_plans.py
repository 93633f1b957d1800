"""Physical plans: built-in expressions only, pruned scans, and no full-data single partition."""

import re

from lineorder.plans import records, sorting


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_sort_plan_is_range_partitioned_without_python(spark, small):
    plan = _plan(sorting.sort_all_records(spark, small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Only the per-partition counts (one row per range partition) meet in one task.
            assert "HashAggregate(keys=[_part" in lines[i + 1]


def test_aggregations_read_only_needed_columns(spark, small):
    plan = _plan(records.quarantine_report(spark, small))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    raw = [s for s in schemas if "data" in s]
    assert raw and all("landed_at" not in s for s in raw)


def test_parse_is_not_duplicated_into_filters(spark, small):
    plan = _plan(records.format_lines(spark, small))
    assert plan.count("ISO-8859-1") <= 2
