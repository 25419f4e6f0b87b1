"""Delivering requests as HTTP POSTs from the executors.

``deliver`` turns a DataFrame of requests into a DataFrame of receipts with
``mapInArrow``: each task posts its own rows through a bounded thread pool,
waits for every response with a time limit, and drains the pool before it
finishes.  Bodies never pass through the Spark driver.

A receipts DataFrame posts again on every action that computes it, so write
it once (see :func:`write_receipts`) and read the written table back.

Transports are small objects with a ``post`` method, so tests and replays can
swap the network for a recorder or a scripted endpoint.
"""

from __future__ import annotations

import http.client
import urllib.error
import urllib.request
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tickroute.schema import REQUEST_COLUMNS

CONTENT_TYPE = "application/json"
NO_ANSWER = "no answer within the time limit"


@dataclass(frozen=True)
class Response:
    status: int | None
    error: str | None


class _NoRedirect(urllib.request.HTTPRedirectHandler):
    """A redirect is an answer like any other: following it would drop the body."""

    def redirect_request(self, *args, **kwargs):
        return None


class HttpTransport:
    """POST over the network with ``urllib``; every fault of a host gives a failed receipt."""

    concurrent = True  # posts wait on the network, so a task keeps several in flight

    def post(self, url: str, body: bytes, content_type: str, timeout_s: float, row: dict) -> Response:
        req = urllib.request.Request(
            url, data=body, method="POST", headers={"Content-Type": content_type}
        )
        try:
            with urllib.request.build_opener(_NoRedirect).open(req, timeout=timeout_s) as resp:
                resp.read()
                status = int(resp.status)
        except urllib.error.HTTPError as e:
            return Response(int(e.code), f"HTTP {e.code}")
        except (OSError, http.client.HTTPException) as e:
            return Response(None, f"{NO_ANSWER}: {e}")
        return Response(status, None if status == 200 else f"HTTP {status}")


class RecordingTransport:
    """An endpoint that accepts everything; the receipt carries what it received."""

    records_wire = True

    def post(self, url: str, body: bytes, content_type: str, timeout_s: float, row: dict) -> Response:
        return Response(200, None)


class ScriptedTransport:
    """An endpoint whose answer per request is given in a column of the request.

    ``status_col`` holds the status the host answers with, or a list of them,
    one for each attempt; null means no answer.  Used to replay delivery against
    a known history of host faults.
    """

    def __init__(self, status_col: str):
        self.status_col = status_col

    def post(self, url: str, body: bytes, content_type: str, timeout_s: float, row: dict) -> Response:
        status = row.get(self.status_col)
        if isinstance(status, list):
            status = status.pop(0)
        if status is None:
            return Response(None, NO_ANSWER)
        status = int(status)
        return Response(status, None if status == 200 else f"HTTP {status}")


RECEIPT_FIELDS = [
    T.StructField("status", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("attempts", T.IntegerType()),
]
WIRE_FIELDS = [
    T.StructField("method", T.StringType()),
    T.StructField("content_type", T.StringType()),
]


def _ensure_shippable():
    """Let executors run this package's functions without installing it."""
    import tickroute
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(tickroute)


def deliver(
    requests: DataFrame,
    transport,
    timeout_s: float = 10.0,
    max_in_flight: int = 16,
    max_attempts: int | str = 1,
    keep_columns: list[str] | None = None,
) -> DataFrame:
    """Post every request once (retrying up to ``max_attempts`` on failure, a
    number or the name of a column that holds one).

    Returns the request columns (plus ``keep_columns``) with ``status``,
    ``error`` and ``attempts``; with a recording transport also ``method``
    and ``content_type`` as the endpoint saw them.  A failed post never
    fails the task.
    """
    _ensure_shippable()
    keep = list(REQUEST_COLUMNS) + [c for c in (keep_columns or []) if c not in REQUEST_COLUMNS]
    extra = [c for c in requests.columns if c not in keep]
    needed = keep + [c for c in extra if isinstance(transport, ScriptedTransport) and c == transport.status_col]
    own_limit = isinstance(max_attempts, str)
    needed += [max_attempts] * (own_limit and max_attempts not in needed)
    src = requests.select(*needed)
    in_fields = [f for f in src.schema.fields if f.name in keep]
    wire = bool(getattr(transport, "records_wire", False))
    out_schema = T.StructType(in_fields + RECEIPT_FIELDS + (WIRE_FIELDS if wire else []))

    concurrent = bool(getattr(transport, "concurrent", False))
    row_cols = ["url", "body"] + [c for c in needed if c not in keep or c == max_attempts]
    arrow_schema = _arrow_schema(out_schema)

    def post_all(batches):
        pool = ThreadPoolExecutor(max_workers=max(1, int(max_in_flight))) if concurrent else None
        try:
            for batch in batches:
                cols = {c: batch.column(c).to_pylist() for c in row_cols}
                rows = [dict(zip(row_cols, vals)) for vals in zip(*(cols[c] for c in row_cols))]

                def send(row):
                    body = (row["body"] or "").encode("utf-8")
                    attempts = 0
                    resp = Response(None, NO_ANSWER)
                    limit = row[max_attempts] if own_limit else max_attempts
                    while attempts < limit:
                        attempts += 1
                        resp = transport.post(row["url"], body, CONTENT_TYPE, timeout_s, row)
                        if resp.status == 200:
                            break
                    return resp, attempts

                results = list(pool.map(send, rows)) if pool else [send(r) for r in rows]
                # request columns pass through as Arrow arrays; only receipts are built here
                arrays = [batch.column(name) for name in keep]
                arrays += [
                    pa.array([resp.status for resp, _ in results], pa.int32()),
                    pa.array([resp.error for resp, _ in results], pa.string()),
                    pa.array([n for _, n in results], pa.int32()),
                ]
                if wire:
                    arrays += [pa.array(["POST"] * len(rows), pa.string()),
                               pa.array([CONTENT_TYPE] * len(rows), pa.string())]
                arrays = [a.cast(f.type) if a.type != f.type else a for a, f in zip(arrays, arrow_schema)]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
        finally:
            if pool:
                pool.shutdown(wait=True)

    return src.mapInArrow(post_all, out_schema)


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


def write_receipts(receipts: DataFrame, path: str, mode: str = "append") -> None:
    """Write receipts once; read the written table instead of recomputing."""
    receipts.write.mode(mode).parquet(path)
