"""Test approximate quantiles and distinct counts against exact results."""

from __future__ import annotations

import json

import numpy as np
import pytest

from delaylake.operators.ports import DELAY_QUANTILES
from delaylake.queries.ports import port_delay_quantiles_approx
from delaylake.queries.vessels import sea_area_vessels_approx
from tests.awkward import write_awkward_archive
from tests.support import ts, collect_sorted_rows, run_reference_sql, write_archive

DUE_AT = ts("2025-03-09")


def write_crowded_archive(folder) -> str:
    """Write synthetic traffic for one port and one sea area, far more than a sketch can represent exactly."""
    rng = np.random.default_rng(3)
    arrivals = (
        np.datetime64(DUE_AT, "h") + rng.lognormal(6, 1.5, 60_000).astype(int) - 50
    )
    base_voyage = {
        "destination_port": "HUB",
        "estimated_arrival": DUE_AT,
        "loaded_at": DUE_AT,
    }
    position = {"latitude": -0.1, "longitude": 180}
    reports = (
        position
        | {"vessel_mmsi": str(i % 25_001), "position_ts": f"2025-03-0{1 + i % 3}"}
        for i in range(60_000)
    )
    return write_archive(
        folder,
        vessel_schedules=[
            base_voyage | {"voyage_id": str(i), "actual_arrival": arrival}
            for i, arrival in enumerate(arrivals.tolist())
        ],
        ais_positions=[(json.dumps(report), DUE_AT) for report in reports],
    )


@pytest.fixture(scope="module", params=[write_awkward_archive, write_crowded_archive])
def archive(request, tmp_path_factory):
    return request.param(tmp_path_factory.mktemp("archive"))


def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark, archive):
    voyages_pdf = (
        run_reference_sql("schedules_upsert_current", archive)
        .to_pandas()
        .dropna(subset="delay_hours")
    )
    delays_by_port = dict(list(voyages_pdf.groupby("destination_port").delay_hours))
    estimates = collect_sorted_rows(port_delay_quantiles_approx(spark, archive))
    assert [row[:2] for row in estimates] == [
        (port, len(hours)) for port, hours in delays_by_port.items()
    ]
    for port, _, *quantiles in estimates:
        for probability, hours in zip(DELAY_QUANTILES.values(), quantiles, strict=True):
            assert (delays_by_port[port] == hours).any()
            assert (
                (delays_by_port[port] < hours).mean() - 0.005
                <= probability
                <= (delays_by_port[port] <= hours).mean() + 0.005
            )


def test_merged_daily_sketches_estimate_monthly_distinct_vessels(spark, archive):
    estimates = collect_sorted_rows(sea_area_vessels_approx(spark, archive))
    exact = collect_sorted_rows(run_reference_sql("sea_area_vessels", archive))
    assert [row[:-1] for row in estimates] == [row[:-1] for row in exact]
    assert [row[-1] for row in estimates] == pytest.approx(
        [row[-1] for row in exact], rel=0.03
    )
