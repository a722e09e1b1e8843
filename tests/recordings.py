"""Builders for small source tables. All names, logs and responses are synthetic test data."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadlens.sources.schemas import SCHEMAS

# Ten minutes before midnight, so that longer tests cross both a day and a time bucket boundary.
START = datetime(2025, 3, 8, 23, 50)

RUN_FOLDER = "bed/multiseq_20250101_000000"


class SourceBuilder:
    """Build a directory of source tables. Each :meth:`add` call appends one file per given table."""

    def __init__(self, root: Path) -> None:
        self.root, self.path = root, str(root)
        self.add(**dict.fromkeys(SCHEMAS, ()))

    def add(self, **tables: Iterable[dict]) -> str:
        for name, rows in tables.items():
            table_dir = self.root / f"{name}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
            file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
            pq.write_table(pa.Table.from_pylist(list(rows), schema), file)
        return self.path


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_run(run_id=1, **fields) -> dict:
    return {"run_id": run_id, "namespace": "bed", "started_at": START, **fields}


def phase(mode="bare", n_clients=1, n_servers=1, **fields) -> dict:
    return {"mode": mode, "n_clients": n_clients, "n_servers": n_servers, **fields}


def make_plan(*phases, run_id=1, sequence="seq", sequence_no=0) -> dict:
    return {
        "run_id": run_id,
        "sequence": sequence,
        "sequence_no": sequence_no,
        "phases": phases,
    }


def job(job_id=1, created=0.0, **fields) -> dict:
    return {
        "job_id": job_id,
        "job_name": f"job-{job_id}",
        "namespace": "bed",
        "run_id": 1,
        "sequence": "seq",
        "repetition": 0,
        "phase_no": 0,
        "created_at": at(created),
        **phase(),
        **fields,
    }


def poll(poll_id, second, job_id=1, succeeded=None, failed=None) -> dict:
    counts = {"succeeded": succeeded, "failed": failed}
    return {"poll_id": poll_id, "job_id": job_id, "ts": at(second), **counts}


def pod(poll_id, name, labels=None, phase="Running", second=0.0) -> dict:
    snapshot_fields = {"poll_id": poll_id, "ts": at(second), "namespace": "bed"}
    return {**snapshot_fields, "pod_name": name, "labels": labels, "phase": phase}


def make_client_pod(poll_id, name, job_id=1, **fields) -> dict:
    return pod(poll_id, name, {"job-name": f"job-{job_id}"}, **fields)


def servers(poll_id, count, **fields) -> list[dict]:
    """Build a pod snapshot with ``count`` server pods and one unrelated pod."""
    labels = {"app.kubernetes.io/component": "triton"}
    server_pods = [pod(poll_id, f"server-{n}", labels, **fields) for n in range(count)]
    return [*server_pods, pod(poll_id, "bystander", {}, **fields)]


def vector(*texts: str) -> str:
    entries = [
        {"metric": {"pod": f"p{n}"}, "value": [1.5, text]}
        for n, text in enumerate(texts)
    ]
    return json.dumps({"status": "success", "data": {"result": entries}})


def reply(poll_id, measure, *texts, job_id=1, **fields) -> dict:
    key = {"poll_id": poll_id, "job_id": job_id, "measure": measure}
    return {**key, "ts": START, "http_status": 200, "body": vector(*texts), **fields}


def log(pod_name, text, job_id=1, second=0.0) -> dict:
    return {
        "job_id": job_id,
        "pod_name": pod_name,
        "fetched_at": at(second),
        "log_text": text,
    }


def make_report_log(pod_name, latency_us, job_id=1, more="") -> dict:
    return log(pod_name, f"Avg latency: {latency_us} usec\n{more}", job_id)


def sample(metric, second, value, delay=1.0, namespace="bed", **labels) -> dict:
    timestamps = {"ts": at(second), "received_at": at(second + delay)}
    return {
        "namespace": namespace,
        "metric": metric,
        "labels": labels,
        "value": value,
        **timestamps,
    }


def make_gauge_sample(second, value, **labels) -> dict:
    return sample("nv_gpu_utilization", second, value, **labels)


def make_proxy_counter_samples(side, second, time_ms, requests, **labels) -> list[dict]:
    """Build one scrape of a proxy's sum and count counters; ``side`` is ``down`` or ``up``."""
    labels = {"release": "serving", "pod": "proxy", **labels}
    metric_prefix = "envoy_cluster_upstream_rq_time"
    if side == "down":
        metric_prefix = "envoy_http_downstream_rq_time"
        labels = {"envoy_http_conn_manager_prefix": "ingress_grpc", **labels}
    return [
        sample(f"{metric_prefix}_sum", second, time_ms, **labels),
        sample(f"{metric_prefix}_count", second, requests, **labels),
    ]


def make_file_copy(path, content, second=0.0) -> dict:
    return {"path": path, "copied_at": at(second), "content": content}


def results_file(
    repetition, *latencies_us, folder=f"{RUN_FOLDER}/seq", second=0.0
) -> dict:
    """Build a results CSV record with one line per latency and a median of half that latency."""
    lines = "".join(f"1,client,100,9.5,{us},{us // 2}\n" for us in latencies_us)
    return make_file_copy(
        f"{folder}/results_rep{repetition}.csv", f"header\n{lines}", second
    )


def live_file(repetition, *gpu_utils, folder=f"{RUN_FOLDER}/seq", second=0.0) -> dict:
    """Build a live metrics CSV record with lines at five-second intervals."""
    lines = "".join(
        f"{at(5 * n).isoformat()},1,1,0.5,{util},10\r\n"
        for n, util in enumerate(gpu_utils)
    )
    return make_file_copy(
        f"{folder}/live_metrics_rep{repetition}.csv", f"header\r\n{lines}", second
    )
