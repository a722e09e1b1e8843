"""Validate the models against brute-force results, exact solutions and held-out data."""

from __future__ import annotations

import itertools
import math
import time

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from loadlens.crosscheck import get_sql, prepend_dependencies
from loadlens.domain import CONFIGURATION_KEY
from loadlens.models import job_latency, queries, scale_up
from loadlens.models.bootstrap import count_draws_below, mean_confidence_intervals
from loadlens.models.change_points import find_change_points
from loadlens.models.profiles import SHARE_COLUMNS
from loadlens.models.saturation import fit_saturation_curves
from loadlens.models.testbeds import fit_two_way_effects
from tests.comparing import (
    assert_matches_sql,
    assert_rows,
    collect_sorted_rows,
    run_sql,
)
from tests.recordings import (
    at,
    make_client_pod,
    job,
    log,
    phase,
    make_plan,
    poll,
    reply,
    make_report_log,
    make_run,
    servers,
)

FILE_KEY = ["namespace", "run_name", "sequence", "repetition"]


def performance(spark, jobs):
    """Build a DataFrame of fixed-fleet jobs from (namespace, n_clients, latency_ms) tuples."""
    rows = [
        (n, namespace, "bare", n_clients, 1, float(ms))
        for n, (namespace, n_clients, ms) in enumerate(jobs)
    ]
    base_schema = (
        "job_id bigint, namespace string, mode string, n_clients int, n_servers int"
    )
    return spark.createDataFrame(rows, f"{base_schema}, latency_ms double")


@pytest.mark.parametrize("jobs_per_shard", [1000, 2])
def test_bootstrap_bounds_match_exact_resampling_distribution(spark, jobs_per_shard):
    groups = {
        1: [7.0],
        2: [1, 9],
        3: [0.1] * 3,
        4: [1, 50, 60, 70],
        6: [1, 2, 3, 5, 8, 400],
    }
    jobs_df = performance(
        spark, [("bed", n, ms) for n, values in groups.items() for ms in values]
    )
    intervals = collect_sorted_rows(
        mean_confidence_intervals(jobs_df, jobs_per_shard=jobs_per_shard)
    )
    assert [row[3] for row in intervals] == [2, 3, 4, 6]
    for _, _, _, size, mean, low, high in intervals:
        means = np.array(list(itertools.product(groups[size], repeat=size))).mean(
            axis=1
        )
        bounds = np.quantile(means, [0.005, 0.06, 0.94, 0.995], method="inverted_cdf")
        assert bounds[0] - 1e-9 <= low <= bounds[1] + 1e-9
        assert bounds[2] - 1e-9 <= high <= bounds[3] + 1e-9
        assert mean == pytest.approx(np.mean(groups[size]))
    assert intervals[1][4:] == (0.1, 0.1, 0.1)

    repartitioned_df = mean_confidence_intervals(
        jobs_df.repartition(3), jobs_per_shard=jobs_per_shard
    )
    assert collect_sorted_rows(repartitioned_df) == intervals


def test_shard_draw_counts_sum_to_sample_size():
    cumulative_draws = np.array(
        [count_draws_below(position, 100, 5, 4000) for position in (0, 7, 50, 93, 100)]
    )
    assert (cumulative_draws[0] == 0).all() and (cumulative_draws[-1] == 100).all()
    assert (np.diff(cumulative_draws, axis=0) >= 0).all()
    assert cumulative_draws[1].mean() == pytest.approx(7, rel=0.03)
    assert cumulative_draws[1].var() == pytest.approx(7 * 0.93, rel=0.1)


def test_saturation_fit_recovers_exact_curve(spark):
    jobs = [("bed", load, max(10, 4 * load)) for load in (1, 2, 3, 8)]
    jobs += [("few", 1, 1), ("few", 2, 2)]
    assert_rows(
        fit_saturation_curves(performance(spark, jobs)), "", [("bed", 4, 10, 4, 2.5, 0)]
    )


def test_saturation_fit_is_no_worse_than_grid_search(spark, either):
    jobs_pdf = run_sql(either, get_sql("job_performance")).to_pandas()
    jobs_pdf = jobs_pdf[
        (jobs_pdf["mode"] == "bare")
        & (jobs_pdf.n_clients > 0)
        & (jobs_pdf.n_servers > 0)
    ]
    jobs_pdf = jobs_pdf.assign(load=jobs_pdf.n_clients / jobs_pdf.n_servers)
    jobs_by_namespace = {
        name: group
        for name, group in jobs_pdf.groupby("namespace")
        if group.load.nunique() >= 3
    }
    curves = queries.fit_saturation_curve(spark, either).collect()
    assert {
        curve.namespace for curve in curves
    } == jobs_by_namespace.keys() and jobs_by_namespace
    for curve in curves:
        x, y = jobs_by_namespace[curve.namespace][["load", "latency_ms"]].to_numpy().T
        squared_error = (
            (y - np.maximum(curve.floor_ms, curve.slope_ms * x)) ** 2
        ).sum()
        basis = np.maximum(np.geomspace(0.01, 100, 20_000)[:, None], x)
        grid_fits = basis * (basis @ y / (basis * basis).sum(axis=1))[:, None]
        assert curve.squared_error == pytest.approx(squared_error)
        assert squared_error <= ((grid_fits - y) ** 2).sum(axis=1).min() + 1e-9


def test_testbed_effects_are_centred_per_connected_component(spark):
    connected_jobs = [("a", 1, 1), ("b", 1, 2), ("b", 2, 6), ("c", 2, 12)]
    isolated_jobs = [("d", 3, 5), ("d", 3, 20), ("d", 4, 7)]
    assert_rows(
        fit_two_way_effects(performance(spark, connected_jobs + isolated_jobs)),
        "namespace n_clients observed_ms testbed_factor typical_ms",
        [
            *[
                ("a", 1, 1, 0.5, 2),
                ("b", 1, 2, 1, 2),
                ("b", 2, 6, 1, 6),
                ("c", 2, 12, 2, 6),
            ],
            *[("d", 3, 10, 1, 10), ("d", 4, 7, 1, 7)],
        ],
    )


def test_testbed_effects_raise_on_non_convergence(spark):
    connected_jobs = [
        ("a", 1, 1),
        ("b", 1, 2),
        ("b", 2, 6),
        ("c", 2, 12),
        ("c", 3, 1),
        ("c", 3, 2),
    ]
    with pytest.raises(ArithmeticError, match="converge"):
        fit_two_way_effects(performance(spark, connected_jobs), most_steps=1)


def test_testbed_effects_match_dense_least_squares(spark, recorded):
    jobs_pdf = run_sql(recorded, get_sql("job_performance")).to_pandas()
    configuration = jobs_pdf[list(CONFIGURATION_KEY)].astype(str).agg("/".join, axis=1)
    design_matrix = (
        np.hstack([pd.get_dummies(jobs_pdf.namespace), pd.get_dummies(configuration)])
        * 1.0
    )
    jobs_pdf["exact_ms"] = np.exp(
        design_matrix @ np.linalg.lstsq(design_matrix, np.log(jobs_pdf.latency_ms))[0]
    )

    effects_pdf = queries.separate_testbed_effects(spark, recorded).toPandas()
    fitted_pdf = jobs_pdf.merge(
        effects_pdf, on=["namespace", *CONFIGURATION_KEY], validate="many_to_one"
    )
    assert len(fitted_pdf) == len(jobs_pdf) == effects_pdf.jobs.sum()
    assert fitted_pdf.fitted_ms.to_numpy() == pytest.approx(
        fitted_pdf.exact_ms, rel=1e-9
    )
    assert np.log(fitted_pdf.testbed_factor).mean() == pytest.approx(0, abs=1e-9)


def compute_segmentation_cost(values, segment_ends, penalty=0.25):
    return sum(
        penalty + len(segment) * segment.var()
        for segment in np.split(values, segment_ends[:-1])
    )


def compute_min_segmentation_cost(values, penalty=0.25):
    min_costs = [0.0]
    for end in range(1, len(values) + 1):
        costs = (
            min_costs[start] + (end - start) * values[start:end].var()
            for start in range(end)
        )
        min_costs.append(penalty + min(costs))
    return min_costs[-1]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.floats(-1, 1) | st.sampled_from([0.0, 0.5, 700.0]), min_size=1, max_size=25
    )
)
def test_pruning_preserves_optimal_segmentation(numbers):
    values = np.array(numbers)
    segment_ends = find_change_points(values, 0.25)
    assert segment_ends == sorted(set(segment_ends)) and segment_ends[-1] == len(values)
    assert compute_segmentation_cost(values, segment_ends) == pytest.approx(
        compute_min_segmentation_cost(values)
    )


def test_segmentation_scales_to_long_piecewise_constant_series():
    values = np.random.default_rng(0).normal(np.repeat([0.0, 1.0], 25_000), 0.03)
    start_time = time.process_time()
    assert find_change_points(values, 0.25) == [25_000, 50_000]
    assert find_change_points(np.ones(50_000), 0.25) == [50_000]
    assert time.process_time() - start_time < 30


@pytest.mark.parametrize("noise", [0, 0.01, 0.1, 0.5])
def test_segmentation_cost_is_near_optimal_for_longer_series(noise):
    rng = np.random.default_rng(0)
    for drift in (
        np.linspace(0, 1, 400),
        np.cumsum(rng.normal(0, 0.02, 400)),
        np.zeros(400),
    ):
        values = rng.normal(drift, noise)
        assert compute_segmentation_cost(
            values, find_change_points(values, 0.25)
        ) <= 1.005 * compute_min_segmentation_cost(values)


@pytest.mark.parametrize("noise", [0, 0.002])
def test_segmentation_scales_to_long_series_with_gradual_trend(noise):
    values = np.random.default_rng(0).normal(
        np.log(np.linspace(10, 10.1, 100_000)), noise
    )
    start_time = time.process_time()
    segment_ends = find_change_points(values, 0.25)
    assert time.process_time() - start_time < 30
    assert segment_ends[-1] == 100_000
    assert compute_segmentation_cost(
        values, segment_ends
    ) <= 1.005 * compute_segmentation_cost(values, [50_000, 100_000])


def test_segments_cover_each_file_at_minimum_cost(spark, either):
    lines_pdf = (
        run_sql(either, get_sql("scan_live_rows")).to_pandas().sort_values("line_no")
    )
    lines_by_file = dict(list(lines_pdf[lines_pdf.total_latency > 0].groupby(FILE_KEY)))
    segments_pdf = (
        queries.latency_change_points(spark, either)
        .toPandas()
        .sort_values("first_line")
    )
    assert segments_pdf.groupby(FILE_KEY).ngroups == len(lines_by_file) > 0
    for key, file_segments in segments_pdf.groupby(FILE_KEY):
        line_numbers, latencies = (
            lines_by_file[key][["line_no", "total_latency"]].to_numpy().T
        )
        segment_ends = file_segments.points.cumsum().to_numpy()
        assert segment_ends[-1] == len(line_numbers)
        assert list(file_segments.last_line) == list(line_numbers[segment_ends - 1])
        assert list(file_segments.first_line) == list(
            line_numbers[segment_ends - file_segments.points]
        )
        means = [segment.mean() for segment in np.split(latencies, segment_ends[:-1])]
        assert list(file_segments.latency_ms) == pytest.approx(means)
        assert compute_segmentation_cost(
            np.log(latencies), segment_ends
        ) == pytest.approx(compute_min_segmentation_cost(np.log(latencies)))


def test_latency_model_beats_median_baseline_and_scores_unseen_plans(
    spark, recorded, output
):
    jobs_pdf = queries.predict_job_latency(spark, recorded, output.root.path).toPandas()
    assert (jobs_pdf.predicted_ms > 0).all()
    log_mae = np.log(jobs_pdf.predicted_ms / jobs_pdf.actual_ms).abs().mean()
    assert (
        log_mae
        <= 0.7 * np.log(jobs_pdf.actual_ms.median() / jobs_pdf.actual_ms).abs().mean()
    )

    unseen_df = performance(spark, [("new", 0, 0), ("new", 40, 0), ("new", 400, 0)])
    no_load, medium_load, high_load = collect_sorted_rows(
        job_latency.score_phases(unseen_df, output)
    )
    assert 0 < no_load[-1] < medium_load[-1] < high_load[-1] < math.inf


def test_each_run_is_held_out_from_its_own_predictions(spark, source):
    def predict_by_run():
        rows = queries.predict_job_latency(spark, source.path).collect()
        return {row.run_id: row.predicted_ms for row in rows}

    source.add(
        client_jobs=[job(n, run_id=n) for n in range(20)],
        pod_logs=[make_report_log("a", 8000, 3)],
    )
    assert predict_by_run() == {
        n: None if n == 3 else pytest.approx(8.0) for n in range(20)
    }
    source.add(pod_logs=[make_report_log("a", 900_000, 7)])
    predictions = predict_by_run()
    assert (predictions[3], predictions[7]) == pytest.approx((900.0, 8.0))


def test_phases_without_results_get_a_forecast(spark, source):
    path = source.add(
        load_runs=[make_run(repetitions=2)],
        run_plans=[make_plan(phase(), phase("typo"))],
        client_jobs=[job()],
        job_polls=[poll(1, 5, succeeded=1)],
        pod_logs=[make_report_log("a", 8000)],
    )
    forecast_df = queries.forecast_missing_phases(spark, path)
    assert_rows(forecast_df, "repetition phase_no predicted_ms", [(1, 0, 8.0)])


def test_scale_up_model_ranks_positives_above_negatives(spark, recorded, output):
    polls_pdf = queries.predict_scale_up(spark, recorded, output.root.path).toPandas()
    assert polls_pdf.probability.between(0, 1).all()
    positives, negatives = (
        polls_pdf.probability[polls_pdf.scaled_up == label].to_numpy()
        for label in (True, False)
    )
    assert (np.sign(positives[:, None] - negatives).mean() + 1) / 2 >= 0.9

    counts_schema = (
        "n_clients int, running_clients int, running_servers int, starting_servers int"
    )
    unseen_df = spark.createDataFrame(
        [(1, 1, 1, 0, at(0), at(20)), (10, 10, 1, 2, at(0), at(20))],
        f"{counts_schema}, created_at timestamp_ntz, ts timestamp_ntz",
    )
    low_load, high_load = collect_sorted_rows(
        scale_up.score_listings(unseen_df, output)
    )
    assert low_load[-1] < 0.2 and high_load[-1] > 0.8


def test_scale_up_labels_match_brute_force(spark, untidy):
    brute_force_sql = """
        SELECT poll_id, job_id, EXISTS (
            FROM running_counts AS later
            WHERE later.job_id = now.job_id AND later.running_servers > now.running_servers
                AND later.ts > now.ts AND later.ts <= now.ts + INTERVAL 30 SECOND
        ) AS scaled_up
        FROM running_counts AS now JOIN client_jobs USING (job_id) WHERE mode = 'autoscaled'
    """
    labels_df = queries.predict_scale_up(spark, untidy).drop("probability")
    assert_matches_sql(labels_df, untidy, prepend_dependencies(brute_force_sql))


def test_profile_clusters_are_compact_and_converged(spark, recorded, output):
    profiles_pdf = queries.cluster_latency_profiles(
        spark, recorded, output.root.path
    ).toPandas()
    shares = profiles_pdf[list(SHARE_COLUMNS)].to_numpy()
    centroids = profiles_pdf.groupby("cluster")[list(SHARE_COLUMNS)].mean().to_numpy()
    distances = ((shares[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(shares)), profiles_pdf.cluster]
    assert (
        len(centroids) == 4
        and (assigned_distances <= distances.min(axis=1)).mean() >= 0.98
    )
    assert (
        assigned_distances.sum() <= 0.15 * ((shares - shares.mean(axis=0)) ** 2).sum()
    )
    stored_centroids = np.array(collect_sorted_rows(output.read("profile_centres")))
    assert stored_centroids[:, 1:] == pytest.approx(centroids, abs=0.01)


@pytest.mark.parametrize("rare_queues", [[1], [1, 2, 3, 900]])
def test_rare_profiles_get_their_own_clusters(spark, source, rare_queues):
    stages = "overhead 1 usec compute input 1 usec compute infer 9 usec compute output 1 usec"
    queue_times = [0] * 300 + rare_queues
    logs = [
        log(f"pod-{n}", f"{stages} queue {queue_us} usec")
        for n, queue_us in enumerate(queue_times)
    ]
    profiles_df = queries.cluster_latency_profiles(spark, source.add(pod_logs=logs))
    assignments = collect_sorted_rows(
        profiles_df.select("queue_share", "cluster").distinct()
    )
    assert len(assignments) == 1 + len(rare_queues)
    assert {cluster for _, cluster in assignments} == set(
        range(min(4, len(assignments)))
    )


def test_anomaly_baseline_depends_on_load_testbed_and_job_age(spark, source):
    def generate_readings(job_id, n_clients, latencies, start_s=30):
        for n, latency in enumerate(latencies):
            poll_id = 1000 * job_id + n
            pods = [make_client_pod(poll_id, f"c{k}", job_id) for k in range(n_clients)]
            response = reply(poll_id, "total_latency", str(latency), job_id=job_id)
            yield poll(poll_id, start_s + n / 2, job_id), pods, response

    baseline_latencies = np.linspace(9, 11, 40)
    polls, snapshots, responses = zip(
        *generate_readings(1, 1, [50, "+Inf", *np.tile(baseline_latencies, 10)]),
        *generate_readings(2, 2, [10, *baseline_latencies * 5]),
        *generate_readings(3, 1, baseline_latencies * 5),
        *generate_readings(4, 1, [50, 10]),
        *generate_readings(5, 1, baseline_latencies * 5, start_s=0),
    )
    path = source.add(
        client_jobs=[
            job(1),
            job(2),
            job(3, namespace="slow"),
            job(4, namespace="new"),
            job(5),
        ],
        job_polls=polls,
        pod_snapshots=itertools.chain(*snapshots),
        metric_responses=responses,
    )
    assert_rows(
        queries.latency_anomalies(spark, path).withColumn("is_high", col("score") > 0),
        "poll_id baseline is_high",
        [
            (1000, "namespace", True),
            (1001, "namespace", True),
            (2000, "namespace", False),
            (4000, "fleet", True),
        ],
    )


def test_fallback_baselines_flag_rare_load_spike_and_score_all_values(spark, source):
    readings = [(2, latency) for latency in np.linspace(9, 11, 40)]
    readings += [(3, 10)] * 4 + [(3, 90), (9, 10)]
    path = source.add(
        client_jobs=[job()],
        job_polls=[poll(n, 30 + n) for n in range(len(readings))],
        pod_snapshots=[
            snapshot
            for n, (n_clients, _) in enumerate(readings)
            for snapshot in [
                *(make_client_pod(n, f"c{k}") for k in range(n_clients)),
                *servers(n, min(n_clients, 3)),
            ]
        ],
        metric_responses=[
            *(
                reply(n, "total_latency", str(latency))
                for n, (_, latency) in enumerate(readings)
            ),
            reply(0, "gpu_util", "0.5"),
        ],
    )
    assert_rows(
        queries.latency_anomalies(spark, path), "value baseline", [(90, "crowding")]
    )
    assert_rows(
        queries.latency_anomalies(spark, path, threshold=-1)
        .groupBy("baseline")
        .count(),
        "baseline count",
        [("namespace", 40), ("crowding", 5), ("mode", 1), ("measure", 1)],
    )
