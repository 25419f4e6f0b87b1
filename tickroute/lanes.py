"""Lane settings.

A lane is one independent route from broker topics to an HTTP endpoint: which
topics it reads, how many space-separated fields a message carries, how long a
batch interval is, and how the endpoint URL is built from the routing key.
The two standard lanes are ``predict`` (five fields, 1 s batches) and ``tune``
(six fields, 4 s windows, reading each predict topic with a ``_tune`` suffix).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

PREDICT = "predict"
TUNE = "tune"

# Defaults of the standard lanes: port, paths, intervals, field counts, the
# separator and the suffix that turns a predict topic into its tune topic.
DEFAULT_PORT = 5000
PREDICT_PATH = "/predict"
TUNE_PATH = "/tune"
PREDICT_INTERVAL_MS = 1000
TUNE_INTERVAL_MS = 4000
PREDICT_FIELDS = 5
TUNE_FIELDS = 6
DEFAULT_SEPARATOR = " "
TUNE_SUFFIX = "_tune"


@dataclass(frozen=True)
class Lane:
    """Settings of one lane.

    ``n_fields`` is 5 for a bar of ``date open high low close`` and 6 when a
    trailing ``quantity`` follows; the quantity is moved to second place in
    the typed bar.
    """

    name: str
    topics: tuple[str, ...]
    host_prefix: str
    port: int = DEFAULT_PORT
    path: str = PREDICT_PATH
    interval_ms: int = PREDICT_INTERVAL_MS
    n_fields: int = PREDICT_FIELDS
    separator: str = DEFAULT_SEPARATOR
    options: dict = field(default_factory=dict, compare=False, hash=False)

    def __post_init__(self):
        if self.n_fields not in (PREDICT_FIELDS, TUNE_FIELDS):
            raise ValueError(f"lane {self.name}: n_fields must be 5 or 6, got {self.n_fields}")
        if self.interval_ms <= 0:
            raise ValueError(f"lane {self.name}: interval_ms must be positive")
        if not self.topics:
            raise ValueError(f"lane {self.name}: no topics")

    @property
    def has_quantity(self) -> bool:
        return self.n_fields == TUNE_FIELDS

    def url(self, key: int) -> str:
        """Endpoint of one routing key: prefix and key joined directly."""
        return f"http://{self.host_prefix}{key}:{self.port}{self.path}"


def standard_lanes(predict_topics, predict_prefix: str, tune_prefix: str) -> list[Lane]:
    """The predict lane on ``predict_topics`` and the tune lane on their ``_tune`` twins."""
    topics = tuple(predict_topics)
    return [
        Lane(PREDICT, topics, predict_prefix, path=PREDICT_PATH,
             interval_ms=PREDICT_INTERVAL_MS, n_fields=PREDICT_FIELDS),
        Lane(TUNE, tuple(t + TUNE_SUFFIX for t in topics), tune_prefix, path=TUNE_PATH,
             interval_ms=TUNE_INTERVAL_MS, n_fields=TUNE_FIELDS),
    ]


def lanes_from_table(df: DataFrame) -> list[Lane]:
    """Read lane settings from a ``lanes`` table.

    The table is configuration (one row per lane), so it is small by
    construction; it is checked to stay that way before it is collected.
    """
    rows = df.limit(1001).collect()
    if len(rows) > 1000:
        raise ValueError("lanes table has more than 1000 rows; it should hold one row per lane")
    lanes = [
        Lane(
            name=r["lane"],
            topics=tuple(r["topics"]),
            host_prefix=r["host_prefix"],
            port=int(r["port"]),
            path=r["path"],
            interval_ms=int(r["interval_ms"]),
            n_fields=int(r["n_fields"]),
            separator=r["separator"],
        )
        for r in rows
    ]
    names = [lane.name for lane in lanes]
    if len(set(names)) != len(names):
        raise ValueError(f"lane names repeat: {names}")
    seen: dict[str, str] = {}
    for lane in lanes:
        for t in lane.topics:
            if t in seen and seen[t] != lane.name:
                raise ValueError(f"topic {t} belongs to lanes {seen[t]} and {lane.name}")
            seen[t] = lane.name
    return sorted(lanes, key=lambda lane: lane.name)


def lane_by_name(lanes: list[Lane], name: str) -> Lane:
    for lane in lanes:
        if lane.name == name:
            return lane
    raise KeyError(f"no lane named {name}; have {[lane.name for lane in lanes]}")
