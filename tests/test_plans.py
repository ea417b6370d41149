"""Plan checks: no all-pairs joins, no row-at-a-time Python, pruned scans."""

import re

import pytest

from emberline.plans import graph, logs, series, text


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "fn",
    [
        logs.hourly_visits,
        logs.top_urls_per_status,
        logs.ingest_access_log,
        graph.transition_probabilities,
        graph.property_graph_edges,
        series.slopes_global,
        series.plateau_starts,
        text.tfidf,
        text.document_vectors,
    ],
)
def test_no_cartesian_product_or_python_rows(spark, data_dir, fn):
    plan = _plan(fn(spark, f"{data_dir}/sf0.001"))
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_log_scan_reads_only_the_line(spark, data_dir):
    plan = _plan(logs.hourly_visits(spark, f"{data_dir}/sf0.001"))
    assert re.search(r"ReadSchema: struct<value:string>", plan) or "FileScan parquet [value" in plan


def test_global_series_is_not_windowed_in_one_partition(spark, data_dir):
    plan = _plan(series.slopes_global(spark, f"{data_dir}/sf0.001"))
    # Neighbours are found per position block, and rows are hashed by block.
    assert "windowspecdefinition(_block" in plan
    assert re.search(r"Exchange hashpartitioning\(_block", plan)
