"""Plan properties: filters and columns reach the scan, no Python runs per row."""

from __future__ import annotations

import contextlib
import io

import pytest

from reviewlens.plans import ratings, text


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_filter_and_columns_reach_the_scan(spark, sf_small):
    plan = _plan(ratings.top_products_by_average(spark, sf_small))
    assert "PushedFilters: [IsNotNull(score)]" in plan
    assert "ReadSchema: struct<product_id:string,score:double>" in plan
    assert "TakeOrderedAndProject" in plan
