"""Jobs without an exact SQL statement: k-means segments and approximate distinct counts."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from caskline import jobs
from caskline.operators.segments import kmeans_segments


def _check_converged(rows, points):
    centers = {}
    members = {}
    for r in rows:
        centers[r["cluster"]] = (r["center_revenue"], r["center_volume"])
        members.setdefault(r["cluster"], []).append(points[r["store_id"]])
    for label, pts in members.items():
        mx = sum(p[0] for p in pts) / len(pts)
        my = sum(p[1] for p in pts) / len(pts)
        assert centers[label] == pytest.approx((mx, my), rel=1e-9, abs=1e-6)
    for r in rows:
        px, py = points[r["store_id"]]
        own = math.dist((px, py), centers[r["cluster"]])
        assert all(own <= math.dist((px, py), c) + 1e-6 for c in centers.values())
    revenue_order = sorted(centers, key=lambda k: centers[k][0])
    assert revenue_order == sorted(centers)
    return centers


def test_kmeans_recovers_separated_groups(spark):
    # Three tight groups far apart, plus a store with NULL metrics read as (0, 0).
    rows = [(f"s{i}", 1000.0 + i, 10.0 + i) for i in range(5)]
    rows += [(f"m{i}", 50000.0 + i, 500.0) for i in range(5)]
    rows += [(f"l{i}", 900000.0 + i, 9000.0) for i in range(5)]
    rows += [("idle", None, None)]
    df = spark.createDataFrame(rows, "store_id string, total_revenue double, total_volume_liters double")
    out = kmeans_segments(df, "store_id", "total_revenue", "total_volume_liters").collect()
    points = {r[0]: (r[1] or 0.0, r[2] or 0.0) for r in rows}
    _check_converged(out, points)
    label = {r["store_id"]: r["cluster"] for r in out}
    assert {label[f"s{i}"] for i in range(5)} | {label["idle"]} == {"0"}
    assert {label[f"m{i}"] for i in range(5)} == {"1"}
    assert {label[f"l{i}"] for i in range(5)} == {"2"}


def test_kmeans_with_fewer_distinct_points_than_clusters(spark):
    df = spark.createDataFrame([("a", 1.0, 1.0), ("b", 1.0, 1.0), ("c", 5.0, 5.0)],
                               "store_id string, total_revenue double, total_volume_liters double")
    out = kmeans_segments(df, "store_id", "total_revenue", "total_volume_liters").collect()
    assert len({r["cluster"] for r in out}) == 2
    assert len(out) == 3


def test_segment_stores_job_is_converged(spark, data_root):
    source = str(data_root / "sf0.001")
    stores = jobs.store_mart(spark, source).collect()
    points = {r["store_id"]: (r["total_revenue"] or 0.0, r["total_volume_liters"] or 0.0)
              for r in stores}
    out = jobs.segment_stores(spark, source).collect()
    assert len(out) == len(stores)
    centers = _check_converged(out, points)
    assert len(centers) == min(3, len(set(points.values())))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_active_stores_error_bound(spark, data_root, folder):
    source = str(data_root / folder)
    approx = jobs.approx_active_stores(spark, source)
    exact = jobs.county_mart(spark, source).select("county", "sales_month", "active_stores")
    joined = exact.join(approx, ["county", "sales_month"], "full_outer").collect()
    assert len(joined) == exact.count()
    for r in joined:
        bound = max(2, 0.05 * r["active_stores"])
        assert abs(r["approx_active_stores"] - r["active_stores"]) <= bound
        assert (r["approx_active_stores"] == 0) == (r["active_stores"] == 0)


def test_correlation_matrix_matches_pairwise_formula(spark, data_root):
    source = str(data_root / "odd")
    cells = {(r["col_a"], r["col_b"]): r["corr"]
             for r in jobs.correlation_matrix(spark, source).collect()}
    raw = spark.read.parquet(f"{source}/invoice_lines.parquet").toPandas()
    import pandas as pd
    nums = raw[["state_bottle_cost", "state_bottle_retail", "sale_bottles", "sale_dollars",
                "sale_liters"]].apply(lambda s: pd.to_numeric(
                    s.where(s.str.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", na=False)),
                    errors="coerce"))
    expected = nums.corr(method="pearson", min_periods=2)
    assert len(cells) == 25
    for (a, b), value in cells.items():
        want = expected.loc[a, b]
        if math.isnan(want):
            assert value is None
        else:
            assert value == pytest.approx(want, rel=1e-9, abs=1e-9)
    assert cells[("sale_dollars", "sale_liters")] == cells[("sale_liters", "sale_dollars")]
