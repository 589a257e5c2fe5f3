"""Small test tables that cover edge cases.

All payments, files and log lines are synthetic, and the malformed ones are intentional.
"""

import json
import math
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from driftgauge.config import FEATURES, SIGNAL_COLUMNS
from driftgauge.sources import schemas

NAN, INF = math.nan, math.inf
NON_FINITE_VALUES = [None, NAN, INF, -INF]
MONDAY = datetime(2024, 1, 1)
WEEKS = [-1, 1, 2, 3, 5, 6, 7, 8, 9]

TREE_SCHEMA = """tree_id bigint, nodes array<struct<feature: string, threshold: double, left_node: int,
    right_node: int, missing_left: boolean, gain: double, leaf_value: double>>"""


def make_arrow_table(rows, schema):
    """Build an Arrow table from dicts or tuples and a Spark DDL schema string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, rows, schema):
    """Build a DataFrame from dicts or tuples."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_edge_case_tables(output_dir):
    """Write one Parquet file per table."""
    rng = random.Random(7)
    payments = _payments(rng)
    tables = {
        "card_txns": (_make_raw_payments(rng), schemas.RAW_PAYMENT_SCHEMA),
        "baseline_rows": (_make_baseline(rng), schemas.PAYMENT_SCHEMA),
        "batch_rows": (payments, schemas.PAYMENT_SCHEMA),
        "label_events": (_label_events(rng, payments), schemas.LABEL_EVENT_SCHEMA),
        "shadow_scores": (
            _make_shadow_scores(rng),
            "txn_id bigint, model_id bigint, score double",
        ),
        "model_registry": (
            [
                (1, list(FEATURES), None, NAN, INF),
                (2, ["v1", "v1", "V4", "basket_size"], 0.5, 3.0, 0.3),
                (3, [], 0.1, 0.2, 0.8),
                (4, ["v1"], 0.1, 0.2, 0.8),
            ],
            """model_id bigint, features array<string>, psi_warning double, psi_critical double,
               f1_floor double""",
        ),
        "model_trees": (_trees(rng), TREE_SCHEMA),
        "run_history": (_make_runs(rng), schemas.RUN_SCHEMA),
        "alert_lines": (
            _make_alert_lines(),
            "line_id bigint, monitor_id bigint, line_text string",
        ),
        "batch_files": (_make_deliveries(), schemas.DELIVERY_SCHEMA),
        "seasons": (
            [
                (date(2024, 1, 14), date(2024, 1, 15)),
                (date(2024, 1, 15), date(2024, 1, 15)),
                (date(2024, 2, 1), None),
                (date(2024, 2, 8), date(2024, 2, 6)),
            ],
            "first_day date, final_day date",
        ),
    }
    for name, (rows, schema) in tables.items():
        pq.write_table(make_arrow_table(rows, schema), output_dir / f"{name}.parquet")


def _maybe_replace(rng, value, replacements, rate=0.1):
    return rng.choice(replacements) if rng.random() < rate else value


def _make_row(rng, txn_id, shift=0.0):
    row = {
        name: _maybe_replace(rng, round(rng.gauss(shift, 1), 1), NON_FINITE_VALUES)
        for name in FEATURES
    }
    return row | {
        "txn_id": txn_id,
        "v1": _maybe_replace(rng, rng.gauss(shift, 1), NON_FINITE_VALUES),
        "v3": 7.0 if shift < 0.5 else rng.choice([6.0, 7.0, 8.0]),
        "v5": 1e6 + rng.random(),
        "v7": rng.choice([-0.0, 0.0, 0.0, 1.0, -1.0]),
        "v8": 3.0,
        "v27": _maybe_replace(rng, float(rng.random() < 0.1 + shift / 2), [None, NAN]),
        "merchant_id": rng.choice([1, 1, 1, 1, 2, 3, None, rng.randrange(4, 40)]),
        "channel": rng.choice(
            ["web", " WEB ", "pos", "", None, "app" if shift else "atm"]
        ),
        "issuer_region": rng.choice(["north", "south", "south"]),
        "device": "phone",
        "card_present": rng.choice([True, False, None]),
        "target": int(rng.random() < 0.3),
    }


def _make_baseline(rng):
    """Generate baseline rows where v2 is always null and v9 has exactly one non-NaN value."""
    return [
        _make_row(rng, n) | {"v2": None, "v9": NAN if n else 0.5} for n in range(151)
    ]


def _payments(rng):
    """Generate skewed payments where duplicates of one row make up a third of the table.

    Week 2 has null v6 and device values, week 3 has no labels and week 5 has no fraud.
    """
    rows = []
    for txn_id in range(1000, 1360):
        week = WEEKS[txn_id % len(WEEKS)]
        offset = rng.choice(
            [0, -1, 7 * 86400 - 1, rng.uniform(-20, 9) * 86400, rng.uniform(0, 6e5)]
        )
        row = _make_row(rng, txn_id, max(0, week - 2) / 4)
        row |= {
            "week": week,
            "event_ts": MONDAY + timedelta(weeks=week - 1, seconds=offset),
            "score": _maybe_replace(
                rng,
                round(rng.betavariate(1 + 3 * row["target"], 2), 1),
                NON_FINITE_VALUES,
            ),
            "target": _maybe_replace(rng, row["target"], [None, 2, -1]),
        }
        overrides_by_week = {
            2: {"v6": None, "device": None},
            3: {"target": None},
            5: {"target": 0},
        }
        row |= overrides_by_week.get(week, {})
        rows.append(row)
    hot_row = next(
        r for r in rows if r["week"] == 9 and r["target"] == 1 and r["score"] == 0.7
    )
    rows += rng.sample(rows, 20) + [hot_row] * 190
    rng.shuffle(rows)
    return rows


def _make_raw_payments(rng):
    rows = []
    for txn_id in range(240):
        is_fraud = int(txn_id % 4 == 0)
        row = {
            name: _maybe_replace(rng, rng.gauss(2 * is_fraud, 1), NON_FINITE_VALUES)
            for name in SIGNAL_COLUMNS
        }
        edge_case_times = [*NON_FINITE_VALUES, -1.0, 0.0, 604800.0, 104 * 604800.0]
        rows.append(
            row
            | {
                "txn_id": txn_id,
                "v2": None,
                "time_s": _maybe_replace(
                    rng, rng.uniform(0, 2e6), edge_case_times, 0.3
                ),
                "amount": _maybe_replace(
                    rng,
                    rng.uniform(0, 900),
                    [*NON_FINITE_VALUES, -1.0, -5.0, -0.5, 0.0],
                    0.3,
                ),
                "class_label": _maybe_replace(rng, is_fraud, [None, 2], 0.05),
            }
        )
    return rows


def _label_events(rng, payments):
    delays = [0, -1e-6, 30 * 86400, 30 * 86400 + 1e-6, 0.999, 86400, 86400, 9e6]
    events = [
        (
            event_id,
            payment["txn_id"],
            payment["event_ts"] + timedelta(seconds=rng.choice(delays)),
            rng.choice([0, 1, 1, None, 3]),
        )
        for event_id, payment in enumerate(rng.choices(payments, k=250))
    ]
    return events + events[:30] + [(900, 5, MONDAY, 1)]


def _make_shadow_scores(rng):
    """Generate shadow scores that omit registered model 4 and include unregistered model 9."""
    scores = [
        (
            txn_id,
            model_id,
            _maybe_replace(rng, round(rng.random(), 1), NON_FINITE_VALUES),
        )
        for txn_id in range(990, 1360)
        for model_id in (1, 2, 3, 9)
        if rng.random() < 0.7
    ]
    return scores + scores[::7]


def _trees(rng):
    def build_subtree(nodes, depth):
        node_index = len(nodes)
        nodes.append({"leaf_value": rng.uniform(-1, 1)})
        if depth and rng.random() < 0.85:
            nodes[node_index] = {
                "feature": rng.choice(["v1", "v2", "v4", "v7", "v10", "amount_log"]),
                "threshold": rng.choice([0.0, 0.5, -1.0]),
                "missing_left": rng.random() < 0.5,
                "gain": rng.random(),
            }
            nodes[node_index] |= {
                side: build_subtree(nodes, depth - 1)
                for side in ("left_node", "right_node")
            }
        return node_index

    trees = [[] for _ in range(7)]
    for depth, nodes in enumerate(trees):
        build_subtree(nodes, depth)
    return list(enumerate(trees))


def _make_runs(rng):
    runs = [
        (
            rng.choice([1, 1, 2, 3, 4]),
            rng.choice([*range(1, 12), 105, 0]),
            run_id,
            MONDAY + timedelta(hours=rng.randrange(3), microseconds=123456),
            _maybe_replace(
                rng, rng.choice([0.9, 0.8, 0.7999, 0.95]), NON_FINITE_VALUES
            ),
            _maybe_replace(rng, rng.random(), NON_FINITE_VALUES),
            _maybe_replace(
                rng, rng.choice([0.0, 0.0999, 0.1, 0.15, 0.2, 0.25]), NON_FINITE_VALUES
            ),
            rng.choice([0, 4, None]),
        )
        for run_id in rng.sample(range(1000), 110)
    ]
    return [*runs, (5, 4, 1001, MONDAY, None, None, NAN, None)]


def _make_alert_lines():
    def make_line(message="Week 1: moved", **overrides):
        fields = {
            "severity": "WARNING",
            "type": "data_drift",
            "message": message,
            "action": "Look",
        }
        return json.dumps(fields | {"timestamp": "2024-01-08T09:00:00.25"} | overrides)

    lines = [
        *(
            make_line(f"Week {week}: moved")
            for week in (1, 2, "003", 4, 5, 6, 77, 1234567890, -1)
        ),
        *(
            make_line(
                f"Week {week}: F1", type="performance_degradation", severity="CRITICAL"
            )
            for week in range(9)
        ),
        *(
            make_line(timestamp=t)
            for t in ("2024-02-30T00:00:00", "2024-01-08 09:00:00", "", None)
        ),
        *(
            make_line(timestamp=f"2024-01-09T{time}")
            for time in ("01:02:03", "01:02:03.1234567", "01:02:03Z", "24:00:00")
        ),
        make_line('Week 2: "quoted" \\ → nächtlich\n', severity=None),
        make_line(" Week 2: padded"),
        make_line("week 2: lower case"),
        make_line(type=None),
        make_line(type="Data_Drift", extra={"type": "nested", "list": [1, 2]}),
        f" \t{make_line()} ",
        *(
            make_line() + suffix
            for suffix in (
                " trailing",
                make_line(),
                f",{make_line()}",
                "]",
                f",{make_line()}]",
            )
        ),
        make_line()[:-1],
        f"[{make_line()}]",
        make_line().replace('"', "'"),
        *("{}", "null", "12", '"text"', "", " \t ", "writer restarted"),
    ]
    return [
        (2 * i + monitor_id, monitor_id, line)
        for i, line in enumerate(lines)
        for monitor_id in (1, 2)
    ]


def _make_deliveries():
    valid_csv = (
        ",".join([*FEATURES, "target", "week"])
        + "\n"
        + ",".join(["0.5"] * 30 + ["1", "1"])
    )
    numeric_cases = "1|-1.|+.5|1e3|2E-2| 3 |nAn||inf|1d|0x10|1 2|.|-nan|٣".split("|")
    files = [
        ("a/week_01.csv", 1, valid_csv),
        ("a/week_01.csv", 3, "v1,target\n1,0\n"),
        ("a/week_01.csv", 3, "v1,target\n2,1\n2,1\n"),
        ("a/week_01.csv", 2, "v1,target\n3,0\n"),
        ("b/week_1.csv", 1, valid_csv + "\n\n"),
        (
            "week_0105.csv",
            1,
            "\ufeff TARGET ,V4,v4,,Note\r\n1,0.5,x,,y\r\n  \r\n2,1,1,1,1\r\n1,2\r\n,,,,",
        ),
        (
            "c/week_02.csv",
            1,
            "v1,target\n" + "\n".join(f"{value},0" for value in numeric_cases),
        ),
        ("c/week_03.csv", 1, ""),
        ("c/week_04.csv", 1, "v1,target"),
        ("c/week_05.csv", 1, "\nv1\n1,2"),
        ("c/week_06.csv", 1, "v1,target\nx,1.0\n1,1.0\n1,0,\n1, 1"),
        ("c/week_02.csv.tmp", 1, valid_csv),
        ("c/old_week_02.csv", 1, "b,a,b,week"),
        ("c/week_12345.csv", 1, valid_csv),
    ]
    return [
        (n, path, MONDAY + timedelta(days=day), body)
        for n, (path, day, body) in enumerate(files)
    ]
