"""Small tables covering the edge cases missing from the shared datasets.

All rows, including the malformed CSV content, are synthetic.
"""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from depthline.plans.common_sql import RAW_NUMERIC_COLUMNS
from depthline.schema import BAR_COLUMNS, PROBABILITY_COLUMNS, REQUIRED_COLUMNS

START_TIME = datetime(2024, 2, 28, 23, 40, tzinfo=UTC)
SYMBOLS = ("abc", "ABC", "µ/€ 100%+", "_x_7", "")
NULL_AND_NON_FINITE = (None, float("nan"), float("inf"), float("-inf"))
TIMESTAMP_TYPE = pa.timestamp("us", "UTC")

KEY_FIELDS = {"symbol": pa.string(), "system_time": TIMESTAMP_TYPE}
SNAPSHOT_FIELDS = {
    "seq": pa.int64(),
    **KEY_FIELDS,
    **dict.fromkeys(RAW_NUMERIC_COLUMNS, pa.float64()),
    "feed_note": pa.string(),
}
BAR_FIELDS = {**KEY_FIELDS, **dict.fromkeys(BAR_COLUMNS, pa.float32())}


def write_edge_case_tables(folder: Path, seed: int = 1) -> str:
    """Write all eight tables to `folder` as Parquet and return its path."""
    rng = random.Random(seed)
    history = _generate_snapshots(
        rng, 500, seconds=(0, 1e-6, 7, 20, 60, 400), outage=110_000
    )
    ticks = _generate_snapshots(rng, 500, seconds=(0, 1e-6, 0.3, 1, 1, 6), outage=4_500)
    bars = _bars(rng)
    tables = {
        "book_snapshots": _table(rng, history, SNAPSHOT_FIELDS),
        "late_snapshots": _table(
            rng, _generate_late_delivery(rng, history), SNAPSHOT_FIELDS
        ),
        "book_ticks": _table(rng, ticks, SNAPSHOT_FIELDS).select(range(9)),
        "snapshot_files": pa.Table.from_pylist(_generate_files()),
        "feature_bars": _table(rng, bars, BAR_FIELDS),
        "bar_feed": _table(
            rng,
            _generate_feed(rng),
            {"seq": pa.int64(), **BAR_FIELDS, "received_at": TIMESTAMP_TYPE},
        ),
        "prediction_log": pa.Table.from_pylist(_generate_scores(rng, bars)),
        "ml_configs": _settings(),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def _table(rng, rows, schema):
    return pa.Table.from_pylist(rng.sample(rows, len(rows)), pa.schema(schema))


def _maybe_replace(rng, default, *replacements, rate=0.06):
    return rng.choice(replacements) if rng.random() < rate else default


def _generate_book(rng):
    half_spread = rng.choice((1e-4, 2e-4, 3e-4, 1e-9))
    base_values = (
        _maybe_replace(
            rng, 56_000 + rng.choice((0, 0, 0.01, 9, -30)), 0.0, -5.0, 1e300
        ),
        0.5,
        -half_spread,
        _maybe_replace(rng, half_spread, -half_spread, -1e-3),
        *(
            _maybe_replace(rng, rng.choice((0.0, 3.0, 10.5, 700.0)), 1e300, -3.0)
            for _ in range(6)
        ),
    )
    values = [_maybe_replace(rng, value, *NULL_AND_NON_FINITE) for value in base_values]
    note = _maybe_replace(rng, None, "", " padded ", "再接続", "x" * 3000, rate=0.1)
    return {**dict(zip(RAW_NUMERIC_COLUMNS, values)), "feed_note": note}


def _generate_snapshots(rng, n_rows, seconds, outage):
    time_by_symbol = dict.fromkeys(SYMBOLS, START_TIME)
    rows = []
    for index in range(n_rows):
        symbol = rng.choices(SYMBOLS, weights=(10, 4, 3, 2, 1))[0]
        time_by_symbol[symbol] += timedelta(
            seconds=outage if index == 300 else rng.choice(seconds)
        )
        lateness = timedelta(
            seconds=_maybe_replace(rng, 0, 30, 30.000001, 60, 600, 601, rate=0.15)
        )
        event_time = _maybe_replace(
            rng, time_by_symbol[symbol] - lateness, None, rate=0.02
        )
        row = {
            "seq": 3 * index - 50,
            "symbol": symbol,
            "system_time": event_time,
            **_generate_book(rng),
        }
        rows += [row] * _maybe_replace(rng, 1, 2, 5)
    rows.append({**rows[0], "seq": 9_000, "symbol": "untimed", "system_time": None})
    rows.append({**rows[0], "seq": 9_001, "symbol": "priceless", "midpoint": None})
    return rows


def _generate_late_delivery(rng, history):
    existing_rows = [
        row for row in history if row["symbol"] in SYMBOLS[1:3] and row["system_time"]
    ]
    rows = rng.sample(existing_rows, 10) + [
        {**row, **_generate_book(rng)} for row in existing_rows[20:21]
    ]
    rows = list({row["seq"]: row for row in rows}.values())
    for index, row in enumerate(rng.sample(existing_rows, 30)):
        event_time = row["system_time"] + timedelta(minutes=rng.choice((0, 0, 3, -200)))
        symbol = _maybe_replace(rng, row["symbol"], "newcomer", rate=0.2)
        rows.append(
            {
                "seq": 10_000 + index,
                "symbol": symbol,
                "system_time": event_time,
                **_generate_book(rng),
            }
        )
    latest_rows = sorted(existing_rows, key=lambda row: row["system_time"])[-12:]
    crossed_quotes = {"bids_distance_0": 1e-3, "asks_distance_0": -1e-3}
    return rows + [
        {**row, **crossed_quotes, "seq": 20_000 + i}
        for i, row in enumerate(latest_rows)
    ]


def _bars(rng):
    """Generate series with single-bar days, missing days and times not aligned to the minute."""
    rows = []
    for symbol, n_bars in zip(
        (*SYMBOLS, "flat", "blank"), (330, 90, 40, 10, 9, 30, 14)
    ):
        event_time, mid, z_score = START_TIME, 100.0, 0.0
        for _ in range(n_bars):
            event_time += timedelta(
                seconds=_maybe_replace(rng, 60, 0.25, 86_400, 86_400, 300_000, rate=0.2)
            )
            mid += rng.choice((0, 0, 0.01, -0.01, 0.05, -0.05))
            z_score = _maybe_replace(
                rng, z_score, 0.0, 1.0, 2.0, -2.0, 2.5, 3.0, -2.5, rate=0.4
            )
            imbalance = _maybe_replace(
                rng, round(rng.uniform(-0.6, 1), 2), 0.0, -0.0, *NULL_AND_NON_FINITE
            )
            values = (
                _maybe_replace(rng, mid, 0.0, *NULL_AND_NON_FINITE[1:], rate=0.03),
                _maybe_replace(
                    rng,
                    rng.choice((0.01, 0.02, rng.random())),
                    *NULL_AND_NON_FINITE[1:],
                ),
                {"flat": 0.1, "blank": None}.get(symbol, imbalance),
                _maybe_replace(rng, z_score, *NULL_AND_NON_FINITE[1:], rate=0.02),
            )
            rows.append(
                {
                    "symbol": symbol,
                    "system_time": event_time,
                    **dict(zip(BAR_COLUMNS, values)),
                }
            )
    return rows


def _generate_feed(rng):
    versions = []
    for bar in _bars(rng):
        for _ in range(_maybe_replace(rng, 1, 0, 2, 3, rate=0.25)):
            delay = _maybe_replace(rng, 61, -30, 300, 600, 600.000001, 7_000, rate=0.3)
            received_at = bar["system_time"] + timedelta(seconds=delay)
            z_score = _maybe_replace(rng, bar["z_score"], None, 2.25, rate=0.2)
            versions.append({**bar, "z_score": z_score, "received_at": received_at})
    seq_numbers = rng.sample(range(len(versions)), len(versions))
    rows = [{**version, "seq": seq} for version, seq in zip(versions, seq_numbers)]
    return rows + rng.sample(rows, 20)


def _generate_scores(rng, bars):
    rows = []
    probabilities = [
        (0.6, 0.3, 0.1),
        (0.4, 0.2, 0.4),
        (0.1, 0.35, 0.55),
        (0, 0, 1.0),
        (0.1, 0.8, 0.1),
    ]
    for score_id in rng.sample(range(5_000), 900):
        bar = rng.choice(bars)
        scores = [
            _maybe_replace(rng, float(p), *NULL_AND_NON_FINITE, rate=0.25)
            for p in rng.choice(probabilities)
        ]
        row = {
            "score_id": score_id,
            "model_name": rng.choice(("m", "m", "M", "é", "🙂", "￡")),
            "symbol": _maybe_replace(rng, bar["symbol"], "unknown"),
            "system_time": bar["system_time"],
            **dict(zip(PROBABILITY_COLUMNS, scores)),
        }
        rows += [row] * _maybe_replace(rng, 1, 2)
    return rows


def _settings():
    columns = {
        "config_id": [7, 1, 2, 3, 4, 5, 6],
        "target_horizon_min": pa.array([5, 5, 0, 1, 45, 3, 2], pa.int32()),
        "return_threshold_bps": [2.0, 2.0, 2.0, 0.0, 5.0, -1.0, 1.0],
        "lags": pa.array(
            [[1, 2, 3], [1, 2, 3], [4], [], [12, 1, 12, 0, -2, None], [2], [1]],
            pa.list_(pa.int32()),
        ),
        "test_size": [0.2, 0.2, 0.2, 0.3, 0.25, 0.1, 1.0],
        "confidence_threshold": [0.6] * 7,
        "n_estimators": pa.array([4] * 7, pa.int32()),
        "learning_rate": [0.3] * 7,
        "max_depth": pa.array([2] * 7, pa.int32()),
    }
    return pa.table(columns)


def _generate_files():
    header = "," + ",".join(REQUIRED_COLUMNS)
    quoted_header = ",".join(f'"{name}"' for name in header.split(","))
    book_fields = "0.5,-1e-4,1E-4,30,10"
    valid_csv = f"{header}\n0,2024-03-01 23:58:10,100,{book_fields}\n1,2024-03-02T00:03:00.5Z,101,{book_fields}\n"
    contents = {
        "raw/plain.csv": valid_csv,
        "raw/again.csv": valid_csv.replace(",101,", ",102,"),
        "../../outside.csv": valid_csv,
        "_hidden/[1] *.csv": (
            f"\r\n\r\n{quoted_header}\r\n\r\n"
            f'"0","2024-03-02 05:30:00+05:30","99.5",{book_fields}\r\n'
            f"1,2024-03-02 00:00:00.000000-00:00,98,{book_fields}\r\n  \r\n"
            "2,2024-03-02 00:07:00,97,0.5,-1e-4,1e-"
        ),
        "raw/reordered.csv": (
            ",asks_notional_0,feed_note,bids_notional_0,asks_distance_0,bids_distance_0,spread,"
            "midpoint,a.b,system_time,bids_notional_1\n"
            '0,1,"said ""no"", twice",2,1e-4,-1e-4,0.5,100,7,2024-03-01 10:00:00,5\n'
            "1,, Padded ,NaN,1e-4,-1e-4,inf,101,8,2024-03-01 10:02:00,n/a\n"
            f'2,1f,"{"再," * 3000}",0x10,1e-4,-1e-4,1e999,102,9,2024-03-01 10:03:00,\n'
            '3,1,"",2,1e-4,-1e-4,0.5,103,,2024-03-01,1\n'
            "4,1,,2,1e-4,-1e-4,0.5,104,,2024-02-30 10:00:00,1,surplus\n"
            '5,1,"cut, sho'
        ),
        "raw/upper.CSV": valid_csv,
        "raw/partial.csv.tmp": valid_csv,
        "raw/no_suffix": valid_csv,
        "raw/case.csv": valid_csv.replace("midpoint", "Midpoint"),
        "raw/headless.csv": valid_csv.partition("\n")[2],
        "raw/header_only.csv": f"{header}\n\n",
        "raw/blank.csv": "\n\r\n",
        "raw/empty.csv": "",
    }
    symbols = ("abc", "abc", *SYMBOLS[2:], *["ABC"] * len(contents))
    return [
        {"file_id": 11 * index - 2, "path": path, "symbol": symbol, "content": content}
        for index, ((path, content), symbol) in enumerate(
            zip(contents.items(), symbols)
        )
    ]
