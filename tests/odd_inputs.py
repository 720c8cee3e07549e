"""Small input tables covering edge cases the schemas allow. All rows, including corrupt ones, are synthetic."""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daytally.sources.inputs import INPUT_SCHEMAS
from tests.line_rules import EDGE_CASE_CSV_LINES, EDGE_CASE_JSON_LINES

_SCHEMAS = {
    **INPUT_SCHEMAS,
    "events": "event_id bigint, value double, ts timestamp_ntz",
    "orders": "o_orderkey bigint, o_totalprice double, o_orderdate timestamp_ntz",
    "lineitem": "l_orderkey bigint, l_extendedprice double, l_shipdate timestamp_ntz",
}

_IDS = [None, 0, -1, 2**63 - 1, -(2**63), 2**53 + 1, *range(1, 12), *[7] * 8]
_NAMES = [
    *(None, "", " ", "mug", "Mug", "mug ", "x" * 3000),
    *("caf\u00e9", "cafe\u0301", 'a,"b"\\\t\n', "\uff5e", "\U0001f33f"),
]
_VALUES = [None, 0.0, -0.0, 0.25, 1.5, -3.0, 12.125, 1024.0, 2.0**30]
_NON_FINITE_DAYS = {
    "2025-03-30": [math.nan],
    "2025-04-02": [math.inf],
    "2025-05-16": [math.inf, -math.inf],
}
_VALID_DATES = [
    *(
        "0001-01-01",
        "1582-10-10",
        "2024-02-29",
        "2024-12-31",
        "2025-03-09",
        "2025-03-31",
        "2025-04-01",
    ),
    *(
        "2025-04-28",
        "2025-04-29",
        "2025-04-30",
        "2025-05-02",
        "2025-05-15",
        "2025-05-31",
        "2025-06-01",
        "9999-12-31",
    ),
    *["2025-05-01"] * 6,
    *_NON_FINITE_DAYS,
]
_OTHER_DATES = [
    *(
        None,
        "",
        "2025-5-1",
        "2025-5-2",
        "2025-05-1",
        "2025-02-29",
        "1900-02-29",
        "2025-13-01",
        "0000-01-01",
    ),
    *(" 2025-05-01", "2025-05-01 ", "2025-05-01\n", "2025-05-1T"),
    *("2025/05/01", "20250501", "\uff12025-05-01", "a=b/c%"),
]
_TIMES = [
    None,
    datetime(1969, 12, 31, 23, 59, 59),
    datetime(1970, 1, 1),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 4, 30, 17, 59, 59, 999999),
    datetime(2025, 4, 30, 18),
    datetime(2025, 5, 1),
    datetime(2025, 5, 7, 23, 59, 59, 999999),
    datetime(2025, 5, 8),
    datetime(2025, 11, 2, 1, 30),
]
_ARRIVAL_TIMES = [
    datetime(2025, month, day) + timedelta(minutes=minutes)
    for month, day in ((3, 9), (4, 1), (4, 30), (5, 1), (5, 2), (5, 15), (6, 1))
    for minutes in (-1, 0, 150)
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Return edge-case rows for every input table, keyed by table name."""
    choice = random.Random(seed).choice

    def make_feed_row() -> tuple:
        day = choice(_VALID_DATES + _OTHER_DATES)
        return (
            choice(_IDS),
            choice(_NAMES),
            choice(_VALUES + _NON_FINITE_DAYS.get(day, []) * 2),
            day,
            choice(_ARRIVAL_TIMES),
        )

    feed = [make_feed_row() for _ in range(900)]
    feed += [
        (3, "mug", None, "2025-03-19", _ARRIVAL_TIMES[0]),
        (None, "mug", 1.5, "2025-03-27", _ARRIVAL_TIMES[0]),
    ]
    timed_records = [
        (
            choice(_IDS + list(range(20, 40))),
            choice(_NAMES),
            choice(_VALUES),
            choice(_TIMES),
        )
        for _ in range(200)
    ]
    timed_records += [(99, None, math.nan, _TIMES[2]), (None, None, None, None)] * 4
    operations = ["insert", "update", "update", "delete", "heartbeat", "DELETE"]
    changes = [
        (
            i,
            choice([*_IDS, 50, 51]),
            choice(operations),
            choice(_NAMES),
            choice(_VALUES),
            choice(_TIMES),
            choice(_TIMES[1:5]),
        )
        for i in range(90)
    ]
    jobs = ["extract", "analyze", "Extract"]
    dates = _VALID_DATES + _OTHER_DATES
    requests = [
        (i, choice(jobs), choice(dates), "manual", 1, choice(_ARRIVAL_TIMES))
        for i in range(150)
    ]
    scheduled_dates = [
        date(2025, 3, 1) + timedelta(days) for days in range(88) if days % 30
    ]
    requests += [
        (
            day.toordinal(),
            "extract",
            day.isoformat(),
            "scheduled",
            1,
            choice(_ARRIVAL_TIMES),
        )
        for day in scheduled_dates
    ]
    files = {
        "a b.csv": ["id,name,value,date", *EDGE_CASE_CSV_LINES],
        "a.jsonl": EDGE_CASE_JSON_LINES,
        "a.csv.bak": ["x", "y"],
    }
    return {
        "product_feed": feed + feed[:60] + feed[:1] * 40,
        "product_names": [(choice(_IDS[:12]), choice(_NAMES)) for _ in range(24)],
        "timed_records": timed_records + timed_records[:31],
        "record_changes": changes + changes[:20],
        "feed_lines": [
            (name, *line)
            for name, lines in files.items()
            for line in enumerate(lines, start=1)
        ],
        "run_requests": requests,
        **generate_edge_case_metadata(seed),
        **{
            source: [(i // 2, choice(_VALUES), choice(_TIMES)) for i in range(40)]
            for source in ("events", "orders", "lineitem")
        },
    }


def generate_edge_case_metadata(seed: int, size: int = 300) -> dict[str, list[tuple]]:
    """Generate snapshot lineages with long chains, high fan-out, missing or cross-table parents, and out-of-order commit times."""
    rng = random.Random(seed)
    choice = rng.choice
    tables = ["big"] * 5 + ["Big", "small", "unlogged"]
    commit_times = [
        datetime(2025, 5, 27) - timedelta(days=days) for days in range(-1, 20)
    ]
    ids = rng.sample(range(2**61, 2**62), size)
    snapshots = []
    for snapshot_id in ids:
        table = choice(tables)
        prior_ids = [row[0] for row in snapshots if row[1] == table] or [None]
        parent_id = choice(
            [prior_ids[-1]] * 40
            + [choice(prior_ids)] * 4
            + [prior_ids[0]] * 3
            + [None, 404, ids[0] if snapshots else None]
        )
        snapshots.append(
            (
                snapshot_id,
                table,
                parent_id,
                choice(commit_times),
                choice(["append", "overwrite", "delete", "replace"]),
            )
        )
    logged_snapshots = [choice(snapshots) for _ in range(size)]
    log = [
        (i, row[1], row[0], choice(commit_times))
        for i, row in enumerate(logged_snapshots)
        if row[1] != "unlogged"
    ]
    log += [
        (size, "ghost", ids[0], commit_times[0]),
        (size + 1, "small", 404, commit_times[0]),
    ]
    paths = [f"data/{i}.parquet" for i in range(size)] + ["data/busy.parquet"] * 30
    file_sizes = [0, 1, 384 * 2**20 - 1, 384 * 2**20, 2**32]
    statuses = ["added", "added", "existing", "deleted", "Added", None]
    entries = [
        (
            path,
            snapshot_id,
            choice(statuses),
            choice([None, "2025-05-01"]),
            rng.randrange(1000),
            choice(file_sizes),
        )
        for path, snapshot_id in sorted(
            {(choice(paths), choice([*ids, 404])) for _ in range(size * 5)}
        )
    ]
    write_times = [datetime(2025, 5, 29), datetime(2025, 5, 28, 23, 59)]
    stored_files = [
        (f"data/{i}.parquet", choice(file_sizes), choice(write_times))
        for i in range(20, size + 20)
    ]
    return {
        "table_snapshots": snapshots,
        "snapshot_log": log,
        "file_entries": entries,
        "stored_files": stored_files,
    }


def write_inputs(directory: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(_SCHEMAS[name]))
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
        pq.write_table(table, directory / f"{name}.parquet")
    return str(directory)
