"""Distances to the k-th nearest training record against a comparison with all of them."""

from __future__ import annotations

import numpy as np
import pytest

from clusterwatch import jobs


def test_scores_of_held_out_records(spark, sf0001):
    got = jobs.density_scores(spark, sf0001).collect()
    prepared = jobs.prepare_training_set(spark, sf0001).collect()
    train = np.array([r.features for r in prepared if r.split == "train"])
    held_out = {r.conn_id: r for r in prepared if r.split != "train"}
    assert len(got) == len(held_out) and {r.conn_id for r in got} == held_out.keys()
    for r in got:
        features = np.array(held_out[r.conn_id].features)
        if np.isnan(features).any():
            assert r.distance is None and not r.flagged
        elif np.isinf(features).any():
            assert r.distance == np.inf and r.flagged
        else:
            assert r.distance == pytest.approx(np.sort(np.sqrt(((train - features) ** 2).sum(1)))[4])
            assert r.flagged == (r.distance > r.threshold)
    calm = [r.distance for r in got if r.split == "eval" and r.is_normal and r.distance is not None and r.distance < np.inf]
    assert len({r.threshold for r in got}) == 1 and got[0].threshold == pytest.approx(np.percentile(calm, 97, method="weibull"))
