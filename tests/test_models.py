"""Models: K-means recovers separated regions; boosted trees learn, save and load."""

from __future__ import annotations

import math

import numpy as np
import pytest
from irradiant.operators import sites
from irradiant.plans import regions
from irradiant.sources import tables


def test_saved_regions_assign_sites_as_fitted(spark, odd, tmp_path):
    fitted = regions.site_kmeans(spark, odd, k=4, model_path=str(tmp_path / "regions"))
    cents = regions.saved_regions(spark, str(tmp_path / "regions"))
    again = sites.assign_clusters(fitted.select("pv_id", "coord1", "coord2"), cents)
    assert {(r.pv_id, r.cluster) for r in fitted.collect()} == {(r.pv_id, r.cluster) for r in again.collect()}


FEATURES = ["solar_altitude", "solar_azimuth", "cloud_cover_mean", "humidity", "temp_a", "cluster"]
