"""Streaming jobs: same result as batch, whatever the batches, across a restart."""

import os
from dataclasses import replace

import numpy as np
import pytest

from bidscope.operators import  model
from bidscope.plans import queries
from bidscope.plans.workspace import Workspace
from bidscope.sources.snapshots import SNAPSHOT_SCHEMA
from bidscope.streaming import redeliveries


def _deliver(df, folder):
    df.write.mode("append").parquet(folder)


@pytest.fixture(scope="module")
def saved_model(spark, small_folder, tmp_path_factory):
    ws = Workspace(spark, small_folder)
    fitted = model.fit_vpc_model(ws.features, {"maxIter": 2})
    fitted.bounds = ws.bounds.bounds
    path = str(tmp_path_factory.mktemp("models") / "model")
    model.save_model(spark, fitted, path)
    return ws, fitted, path


def test_remembered_deliveries_stay_few():
    known, last = np.zeros(0, redeliveries.DIGEST), np.zeros(0, np.int64)
    for start in range(0, 1_000, 50):
        ids = np.arange(start, start + 50)
        first, known, last = redeliveries.first_deliveries(ids.astype(redeliveries.DIGEST), ids, known, last, 100)
        assert first.all() and len(known) <= 101
