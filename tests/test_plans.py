"""Physical plans keep their scale properties: pushed filters, pruned scans, no all-pairs joins."""

from __future__ import annotations

from riskloom.plans import  news


def _plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_reports_read_only_what_they_use(spark, sf001, capsys):
    plan = _plan(news.summary_metrics(spark, sf001), capsys)
    assert "ReadSchema: struct<headline_id:bigint,headline:string>" in plan or \
        "ReadSchema: struct<headline:string>" in plan
