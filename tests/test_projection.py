"""Principal components from sums against those of the full feature vectors, on made-up bookings."""

import numpy as np

from roomcast.operators import features as feat
from roomcast.plans import models


def test_projection_equals_that_of_the_feature_vectors(spark):
    rng = np.random.default_rng(4)
    rows = [(i, "abcd"[rng.integers(0, 4)], float(rng.integers(1, 9)), ["Morning", "Night", None][rng.integers(0, 3)],
             int(rng.integers(10, 300))) for i in range(120)]
    df = spark.createDataFrame(rows, "row_id long, department string, duration_hours double, event_period string, seats int")
    encoder = feat.FeatureEncoder.fit(df.where("department <> 'd'"))  # d is unseen
    found = models.project(df, encoder, *models.principal_components(df, encoder)).withColumn("v", encoder.vector())
    found = found.orderBy("row_id").collect()
    x = np.array([r.v for r in found])
    for r, vector in zip(found, x):
        wanted = [float(c == r.department) for c in "abc"] + [float(p == r.event_period) for p in ("Morning", "Night")]
        assert list(vector[2:]) == wanted
    x = x - x.mean(0)
    vectors = np.linalg.eigh(x.T @ x)[1][:, ::-1]
    for j, got in enumerate(([r.pc1 for r in found], [r.pc2 for r in found])):
        wanted = x @ vectors[:, j]
        assert np.allclose(got, wanted * np.sign(wanted @ got), atol=1e-9)
