"""Tests for parsing metrics server responses, using synthetic and deliberately malformed bodies."""

from __future__ import annotations

import json
from math import inf
from random import Random

from loadlens.measures import queries
from loadlens.measures.replies import decode_replies
from loadlens.sources.tables import read_table
from tests.comparing import assert_rows
from tests.recordings import job, reply, vector


def test_idle_markers_are_filtered_by_string_match(spark, source):
    raw_values = ["NaN", "0", "0.0", "-0", "n/a", "+Inf", "-1e2", "Infinity", "-1e2"]
    path = source.add(metric_responses=[reply(1, "total_latency", *raw_values)] * 2)
    assert_rows(
        queries.decode_instant_vector(spark, path),
        "entry_no pod value",
        [
            (2, "p2", 0.0),
            (3, "p3", 0.0),
            (5, "p5", inf),
            (6, "p6", -100.0),
            (8, "p8", -100.0),
        ],
    )


def test_invalid_responses_are_rejected_with_reason(spark, source, output):
    invalid_cases = [
        {"http_status": None},
        {"http_status": 400},
        {"body": None},
        {"body": vector("1")[:-1]},
        {"body": vector("1") * 2},
        {"body": '{"status": "success"}'},
    ]
    responses = [
        reply(n, "gpu_util", "1", **overrides)
        for n, overrides in enumerate(invalid_cases)
    ]
    path = source.add(metric_responses=responses)
    assert queries.decode_instant_vector(spark, path, output.root.path).isEmpty()
    assert_rows(
        output.read("rejected/metric_responses"),
        "poll_id reason",
        enumerate(
            ["no_reply", "http_error", "no_body", "malformed_json", "malformed_json"]
        ),
    )


def test_json_envelope_injection_is_rejected(spark, source):
    suffixes = [
        '],"x":[1',
        '],"sealed":true}',
        "]}",
        ",{}",
        ",{}]}",
        '],"bodies":[{},{}',
    ]
    bodies = [vector("1") + suffix for suffix in [" \n", *suffixes]]
    responses = [reply(n, "gpu_util", body=body) for n, body in enumerate(bodies)]
    decoded_df = queries.decode_instant_vector(
        spark, source.add(metric_responses=responses)
    )
    assert_rows(decoded_df, "poll_id value", [(0, 1.0)])


def test_compact_body_decoding_matches_json_parser(spark, source):
    rng = Random(3)
    label_sets = [
        {},
        {"pod": "p"},
        {"gpu": "0", "pod": "é"},
        {"metric": "", "pod": '[1,"7"]}'},
    ]

    def make_fuzzed_body() -> str:
        entries = [
            {
                "metric": rng.choice(label_sets),
                "value": [10.5, rng.choice(["0", "2e1", ""])],
            }
            for _ in range(rng.randint(0, 3))
        ]
        payload = {
            "status": "success",
            "data": {"resultType": "vector", "result": entries},
        }
        text = json.dumps(payload, separators=(",", ":"), ensure_ascii=False)
        offset = rng.randrange(len(text))
        mutation = rng.choice(["", "", "", *'",:0.\\{}[]\n'])
        return text[:offset] + mutation + text[offset + rng.randint(0, 1) :]

    repeated_entries = ",".join(
        ['{"metric":{"pod":"a","pod":"b"},"value":[1,"1"]}'] * 20_000
    )
    bodies = [make_fuzzed_body() for _ in range(3000)]
    bodies.append(
        '{"status":"success","data":{"resultType":"vector","result":['
        + repeated_entries
        + "]}}"
    )
    # A trailing space leaves the JSON equivalent but bypasses the fast path for compact bodies.
    responses = [
        reply(n, measure, body=text + suffix)
        for n, text in enumerate(bodies)
        for measure, suffix in (("as_sent", ""), ("padded", " "))
    ]
    responses_df = read_table(
        spark, source.add(metric_responses=responses), "metric_responses"
    )
    decoded_df = decode_replies(responses_df).orderBy("measure", "poll_id")
    rows = decoded_df.select("reason", "labels", "values").collect()
    assert rows[: len(bodies)] == rows[len(bodies) :]
    assert {row.reason for row in rows} == {None, "malformed_json"}


def test_poll_measures_sums_latency_and_averages_utilisation(spark, source):
    responses = [
        *[reply(1, "envoy_overhead", "3", "-1")] * 2,
        reply(1, "gpu_util", "0.5", "0", "0.0"),
        reply(1, "total_latency", "+Inf", "-Inf"),
        reply(2, "gpu_util", "0"),
    ]
    assert_rows(
        queries.poll_measures(spark, source.add(metric_responses=responses)),
        "poll_id envoy_overhead gpu_util total_latency",
        [(1, 2.0, 0.25, None), (2, None, None, None)],
    )


def test_job_stats_exclude_zeros_and_handle_infinities(spark, source):
    samples = {
        1: ["1", "3", "0.0"],
        2: ["4"],
        3: ["+Inf"],
        4: ["+Inf", "1"],
        5: ["+Inf", "-Inf"],
    }
    path = source.add(
        client_jobs=[job(job_id) for job_id in range(1, 7)],
        metric_responses=[
            reply(10 * job_id + n, "envoy_overhead", raw_value, job_id=job_id)
            for job_id, raw_values in samples.items()
            for n, raw_value in enumerate(raw_values)
        ],
    )
    assert_rows(
        queries.job_sample_stats(spark, path),
        "job_id envoy_overhead_n envoy_overhead_avg envoy_overhead_std",
        [
            (1, 2, 2.0, 1.0),
            (2, 1, 4.0, 0.0),
            (3, 1, inf, None),
            (4, 2, inf, None),
            (5, 2, None, None),
            (6, 0, None, None),
        ],
    )
