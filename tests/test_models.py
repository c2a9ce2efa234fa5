"""Laws of the fitted and approximate jobs: optimality, exactness, bounds, determinism."""

import json
import pickle
import random
import threading
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import numpy as np
import pytest
from panelkit.functions.vectors import as_doubles
from panelkit.plans import classifiers, model_inputs
from panelkit.session import ship_package


def _xy(rows):
    pdf = rows.select("x", "label").toPandas()
    return np.vstack(pdf["x"].to_numpy()), pdf["label"].to_numpy(np.float64)


def _brute(train, queries, k, p):
    out = {}
    for qid, q in queries:
        d = [((np.abs(q - x).sum() if p == 1 else np.sqrt(((q - x) ** 2).sum())), rid, lab) for rid, lab, x in train]
        out[qid] = sorted(d)[:k]
    return out


def test_segments_are_a_fixed_point(spark, sf0001):
    seg = classifiers.vector_segments(spark, sf0001)
    latest = model_inputs.latest_vector_per_rid(spark, sf0001).select("rid", as_doubles("bottleneck").alias("x"))
    pdf = latest.join(seg, "rid").toPandas()
    x, s = np.vstack(pdf["x"].to_numpy()), pdf["segment"].to_numpy()
    assert sorted(set(s)) == list(range(10))
    centres = np.vstack([x[s == j].mean(0) for j in range(10)])
    d = ((x[:, None, :] - centres[None]) ** 2).sum(-1)
    assert np.all(d[np.arange(len(s)), s] <= d.min(1) * (1 + 1e-6))


def test_feature_quantiles_within_rank_error(spark, sf0001):
    q = model_inputs.approx_feature_quantiles(spark, sf0001).toPandas()
    latest = model_inputs.latest_vector_per_rid(spark, sf0001).select(as_doubles("bottleneck").alias("x")).toPandas()
    x = np.vstack(latest["x"].to_numpy())
    n = len(x)
    assert len(q) == 512 * 9
    for _, r in q.sample(200, random_state=1).iterrows():
        col = x[:, int(r["feature"])]
        assert (col < r["value"]).sum() <= (r["quantile"] + 0.005) * n
        assert (col <= r["value"]).sum() >= (r["quantile"] - 0.005) * n


KINDS = {"first order": dict(first_order=True), "second order": {}, "forest": dict(forest=True)}


@pytest.mark.parametrize("job", ["fit_random_forest", "fit_gradient_boosting", "fit_regularized_boosting"])
def test_fits_from_the_raw_tables_repeat(spark, sf001, job):
    """Neither another layout of the tables' rows nor another number of partitions changes a probability."""
    first = sorted(map(tuple, getattr(classifiers, job)(spark, sf001).collect()))
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert sorted(map(tuple, getattr(classifiers, job)(spark, sf001).collect())) == first
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)


def test_fits_that_start_together_ship_the_package_once():
    shipped, start = [], threading.Barrier(8)
    context = SimpleNamespace(applicationId="started-together", addPyFile=shipped.append)

    def fit(_):
        start.wait()
        ship_package(SimpleNamespace(sparkContext=context))

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(fit, range(8)))
    assert len(shipped) == 1
