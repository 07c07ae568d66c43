"""Plan shape: pushed-down scans, no Python outside workbook decoding, no pair explosions."""

from __future__ import annotations

import os
import re

from relform.crash import queries as q
from relform.crash_model import SOURCE_ORDER
from relform.plans import deliveries, history, reports


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    text = plan(q.parse_speed_limit(spark, folder))
    assert "ReadSchema: struct<speed_limit:string,src_file:string,src_row:int>" in text
    text = plan(q.lookup_area_key(spark, folder))
    assert "crash_type" not in text
    text = plan(q.crash_areas(q.staging(spark, folder)))  # the plan behind the written areas
    assert "lga_name" in text and "crash_type" not in text
    assert not any(name in text for name in ("EvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"))


def test_keep_first_prunes_before_the_shuffle(spark, data_dir):
    text = plan(q.first_row_per_crash(spark, os.path.join(data_dir, "sf0.001")))
    assert "WindowGroupLimit" in text


def operators_in_scan_tasks(text: str) -> set[str]:
    """Names of the operators between each scan and the exchange above it."""
    names, within = set(), False
    for line in reversed(text.splitlines()):
        name = re.match(r"[\s:+*-]*(?:\(\d+\) )?(\w*)", line)[1]
        within = name.startswith("FileScan") or (within and name != "Exchange")
        if within:
            names.add(name)
    return names


def test_no_task_sorts_all_the_rows_it_reads(spark, data_dir):
    staged = q.staging(spark, os.path.join(data_dir, "sf0.001"))
    for rows in [q.first_crash_rows(staged), history.crash_versions(staged)]:
        found = operators_in_scan_tasks(plan(rows))
        assert "FileScan" in found and "Sort" not in found


def test_resent_rows_cross_the_network_once(spark, data_dir):
    staged = q.staging(spark, os.path.join(data_dir, "sf0.001"))
    assert plan(reports.without_resent(staged, SOURCE_ORDER)).count("Exchange hashpartitioning") == 1
    text = plan(reports.resent_rows(staged, SOURCE_ORDER))
    assert text.count("Exchange hashpartitioning") == 2  # staged rows, then the counts of each delivery


def test_conflicts_hold_each_row_once(spark, data_dir):
    assert "Expand" not in plan(q.crash_attribute_conflicts(spark, os.path.join(data_dir, "sf0.001")))


def test_resent_rows_are_sent_without_their_values(spark, data_dir):
    staged = q.staging(spark, os.path.join(data_dir, "sf0.001"))
    sort = re.findall(r"Sort \[.*", plan(reports.resent_rows(staged, SOURCE_ORDER)))
    assert sort and not any("lga_name" in keys for keys in sort)


def test_staged_labels_are_cleaned_once_to_judge_them(spark, data_dir):
    judged = deliveries.with_reasons(q.staging(spark, os.path.join(data_dir, "sf0.001")))
    assert judged._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") == 1
