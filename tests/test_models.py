"""Evaluate the models on held-out data."""

import math
from bisect import bisect_left, bisect_right
from datetime import datetime
from statistics import fmean

import numpy as np
import pytest

from tests.brute_force.common import (
    distance_km,
    group_by,
    is_located,
    is_valid,
    select_fields,
)
from tests.brute_force.database import get_first_reports
from tests.support.sessions import get_sample_dir
from tests.support.tables import (
    assert_same_rows,
    create_df,
    read_tables,
    collect_rows,
    write_tables,
)
from tremorbook.models.first_reports import retraction_risk
from tremorbook.plans import predictions
from tremorbook.schemas import CHANGELOG_SCHEMA


def get_reports_after_cutoff(data_dir: str) -> list[dict]:
    return [
        r
        for r in get_first_reports(read_tables(data_dir))
        if r["at"] >= predictions.REPORTS_CUTOFF
    ]


def test_retraction_risk_scores_every_report_after_cutoff(spark, data_dir):
    rows = collect_rows(predictions.retraction_risk(spark, data_dir))
    columns = ["unid", "retracted"]
    assert_same_rows(
        [select_fields(r, columns) for r in rows],
        [select_fields(r, columns) for r in get_reports_after_cutoff(data_dir)],
    )
    assert all(0 <= row["risk"] <= 1 for row in rows)


def test_retraction_risk_meets_auc_and_calibration_thresholds(spark):
    rows = collect_rows(predictions.retraction_risk(spark, get_sample_dir("sf0.1")))
    negative_scores = sorted(row["risk"] for row in rows if not row["retracted"])
    doubled_ranks = [
        bisect_left(negative_scores, r["risk"])
        + bisect_right(negative_scores, r["risk"])
        for r in rows
        if r["retracted"]
    ]
    assert fmean(doubled_ranks) / 2 / len(negative_scores) >= 0.68
    assert fmean(r["risk"] for r in rows) == pytest.approx(
        fmean(r["retracted"] for r in rows), abs=0.04
    )


def test_final_magnitude_is_predicted_for_every_revised_report_after_cutoff(
    spark, data_dir
):
    rows = collect_rows(predictions.final_magnitude(spark, data_dir))
    columns = ["unid", "first_mag", "final_mag"]
    valid_reports = [
        r
        for r in get_reports_after_cutoff(data_dir)
        if is_valid(r["first_mag"]) and is_valid(r["final_mag"])
    ]
    assert_same_rows(
        [select_fields(row, columns) for row in rows],
        [select_fields(report, columns) for report in valid_reports],
    )
    assert all(math.isfinite(row["predicted_mag"]) for row in rows)


def test_predicted_magnitude_has_lower_mae_than_first_report(spark):
    rows = collect_rows(predictions.final_magnitude(spark, get_sample_dir("sf0.1")))
    mae = {
        column: fmean(abs(r[column] - r["final_mag"]) for r in rows)
        for column in ("predicted_mag", "first_mag")
    }
    assert mae["predicted_mag"] <= 0.7 * mae["first_mag"]


@pytest.mark.parametrize("earlier_reports", [0, 1])
def test_report_models_handle_minimal_training_data(spark, tmp_path, earlier_reports):
    entries = []
    training_reports = [("old", datetime(2024, 8, 1))] * earlier_reports
    for unid, committed_at in [*training_reports, ("new", datetime(2024, 9, 1))]:
        for operation, mag in (("insert", 3.0), ("update", 3.5)):
            entry = {
                "lsn": len(entries),
                "committed_at": committed_at,
                "verb": operation,
                "new_row": {"unid": unid, "mag": mag},
            }
            entries.append(
                {**entry, "schema_name": "public", "table_name": "earthquakes"}
            )
    data_dir = write_tables(tmp_path, row_changes=entries)
    assert 0 <= predictions.retraction_risk(spark, data_dir).first().risk <= 1
    predicted = predictions.final_magnitude(spark, data_dir).first().predicted_mag
    assert predicted == 3 + earlier_reports / 2


def test_region_predictions_use_only_coordinates_and_training_labels(spark, data_dir):
    located_quakes = {
        q["unid"]: q for q in read_tables(data_dir)["earthquakes"] if is_located(q)
    }
    labelled_ids = {
        unid
        for unid, quake in located_quakes.items()
        if quake["flynn_region"] not in (None, "", "N/A")
    }
    training_ids = {
        u
        for u in labelled_ids
        if (located_quakes[u]["time"] or datetime.min) < predictions.REGIONS_CUTOFF
    }
    rows = collect_rows(predictions.region_fill(spark, data_dir))
    expected = [
        {
            "unid": unid,
            "role": "check" if unid in labelled_ids else "fill",
            "flynn_region": quake["flynn_region"],
        }
        for unid, quake in located_quakes.items()
        if unid not in training_ids
    ]
    assert_same_rows(
        [select_fields(row, ["unid", "role", "flynn_region"]) for row in rows], expected
    )
    assert {row["predicted_region"] for row in rows} <= {
        located_quakes[u]["flynn_region"] for u in training_ids
    }
    rows_by_location = group_by(
        rows,
        lambda row: (
            located_quakes[row["unid"]]["lat"],
            located_quakes[row["unid"]]["lon"],
        ),
    )
    for location_rows in rows_by_location.values():
        assert len({row["predicted_region"] for row in location_rows}) == 1


def test_region_predictions_meet_holdout_accuracy_threshold(spark):
    rows = collect_rows(
        predictions.region_fill(spark, get_sample_dir("sf0.1")).filter("role = 'check'")
    )
    assert fmean(row["predicted_region"] == row["flynn_region"] for row in rows) >= 0.8


@pytest.mark.parametrize("max_zones", [1, 50])
def test_each_quake_is_assigned_to_nearest_zone_centroid(spark, data_dir, max_zones):
    located_quakes = {
        q["unid"]: q for q in read_tables(data_dir)["earthquakes"] if is_located(q)
    }
    rows = collect_rows(predictions.seismic_zones(spark, data_dir, max_zones))
    centroids = {
        row["zone_id"]: {"lat": row["centre_lat"], "lon": row["centre_lon"]}
        for row in rows
    }
    assert sorted(row["unid"] for row in rows) == sorted(located_quakes)
    assert set(centroids) <= set(range(max_zones))
    for row in rows:
        distances = {
            zone_id: distance_km(located_quakes[row["unid"]], centroid)
            for zone_id, centroid in centroids.items()
        }
        assert distances[row["zone_id"]] <= min(distances.values()) + 0.001


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_zones_explain_most_spatial_variance(spark, scale):
    def to_unit_vectors(coordinates: list[tuple]) -> np.ndarray:
        lat, lon = np.radians(coordinates).T
        return np.stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1
        )

    quakes = {
        quake["unid"]: quake
        for quake in read_tables(get_sample_dir(scale))["earthquakes"]
    }
    rows = collect_rows(predictions.seismic_zones(spark, get_sample_dir(scale)))
    points = to_unit_vectors(
        [(quakes[row["unid"]]["lat"], quakes[row["unid"]]["lon"]) for row in rows]
    )
    centroids = to_unit_vectors(
        [(row["centre_lat"], row["centre_lon"]) for row in rows]
    )
    assert ((points - centroids) ** 2).sum() <= 0.04 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize(
    "plan", ["retraction_risk", "final_magnitude", "region_fill", "seismic_zones"]
)
def test_models_return_no_rows_for_empty_tables(spark, tmp_path, plan):
    assert getattr(predictions, plan)(spark, write_tables(tmp_path)).collect() == []


def test_rare_agency_affects_retraction_risk_despite_high_cardinality(spark):
    def make_entry(operation: str, unid: str, agency: str, year: int) -> dict:
        report = {"new_row": {"unid": unid, "auth": agency}}
        row = report if operation == "insert" else {"old_unid": unid}
        return {"verb": operation, "committed_at": datetime(year, 1, 1), **row}

    entries = [
        make_entry("insert", f"old{n}", f"agency{n % 600}", 2020) for n in range(2400)
    ]
    entries += [
        make_entry(operation, f"bad{n}", "rare", 2020)
        for n in range(3)
        for operation in ("insert", "delete")
    ]
    entries += [
        make_entry("insert", agency, agency, 2022) for agency in ("rare", "unseen")
    ]
    changelog_df = create_df(
        spark, ({**row, "lsn": n} for n, row in enumerate(entries)), CHANGELOG_SCHEMA
    )
    risk_by_unid = dict(
        retraction_risk(changelog_df, datetime(2021, 1, 1))
        .select("unid", "risk")
        .collect()
    )
    assert risk_by_unid["rare"] > 1.2 * risk_by_unid["unseen"]
