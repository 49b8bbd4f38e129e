"""Small synthetic input tables for testing edge cases.

IDs are negative or exceed 32 bits, a hot key covers a third of a table, timestamps include ties and
values around midnight and the Unix epoch, and every nullable column contains nulls, NaN, infinities
or unusual strings.
"""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta

from pergola.domain import flowers, wines
from tests.support import INF, NAN

_EDGE_CASE_STRINGS = (
    None,
    "",
    " red",
    "Red",
    "rosé",
    "rosé",
    "～",
    "\U0001f347",
    "x" * 3000,
)
_INVALID_TIMESTAMPS = (
    "",
    "02/30/2025, 10:00:00",
    "1/2/2025, 03:04:05",
    "01/02/2025, 24:00:00",
    "01/02/2025, 03:04:60",
    "01/02/2025, 03:04:05 ",
    "01/02/2025, 03:04:05\n",
    "2025-01-02T03:04:05",
)
_BASE_TIMESTAMP = datetime(2025, 1, 1, tzinfo=UTC)
_HEADER = ",".join(wines.CSV_HEADERS)
_VALID_LINE = "red,7.5,0.3,0.2,3.2,0.06,13,33,0.99,3.2,0.8,10.6,7"

# Deliberately malformed CSV, one list of lines per file.
CSV_FILES = (
    [
        _HEADER,
        _VALID_LINE,
        _VALID_LINE,
        "",
        _HEADER,
        _VALID_LINE + ",",
        "red,7.5",
        '"' + _VALID_LINE,
        " ",
    ],
    [
        'quality,"pH",remarks,type,pH',
        '+5,.5,"a, ""b"", c","white, dry",9',
        '-0,4.5e-2,,"",x',
        'NA,"NaN",' + "long " * 4000 + ",NA,",
        '5,1.,"' + 'said ""so"", ' * 3000 + '", red ,1',
        '5,-1E+2,5" cork,"ro"se,1',
        '5,"3,1",,red,1',
        "5.0,3.1,,red,1",
        "1234567890123456789,3.1,,red,1",
        "5, 3.1,,red,1",
        "5,Infinity,,red,1",
        "5,3.1d,,red,1",
        "5,٣,,red,1",
        "5,.,,red,1",
        '5,3.1,"open"",red,1',
        '5,3.1,back\\,"$1\\",1',
    ],
    [_HEADER],
    ["Type,ph", "red,3.1"],
    ["", "7", "1,2"],
    ['"type,pH', "red,3.1"],
)


def make_edge_case_rows(seed: int = 5) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def make_ids(n: int) -> list[int]:
        return [i * 2**31 for i in rng.sample(range(-n, 4 * n), n)]

    def maybe_corrupt(value, edge_cases=(None,), probability=0.08):
        return rng.choice(edge_cases) if rng.random() < probability else value

    def maybe_corrupt_float(value: float) -> float | None:
        return maybe_corrupt(value, (None, NAN, INF, -INF, -1.0, value * 1000), 0.02)

    def make_timestamp() -> datetime:
        return _BASE_TIMESTAMP + timedelta(
            days=rng.randint(-2, 2), seconds=rng.choice((-1, 0, 1, 40_000))
        )

    def make_created_at() -> datetime | None:
        return maybe_corrupt(
            make_timestamp(),
            (None, datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC)),
        )

    def make_logged_at() -> str:
        return maybe_corrupt(
            f"{make_timestamp():%m/%d/%Y, %H:%M:%S}", _INVALID_TIMESTAMPS, 0.15
        )

    def make_wine() -> dict:
        measures = {
            name: maybe_corrupt_float(round(rng.gauss(10, 1), rng.choice((1, 1, 9))))
            for name in wines.MEASURES
        }
        measures["citric_acid"] = maybe_corrupt_float(
            rng.choice((0.0, -0.0, 0.1, 0.2, 0.3))
        )
        measures["density"] = maybe_corrupt_float(1e4 + rng.random())
        return {
            "wine_type": maybe_corrupt(
                rng.choice(("red", "white")), _EDGE_CASE_STRINGS, 0.2
            ),
            **measures,
        }

    def make_flower() -> dict:
        measures = {
            name: maybe_corrupt_float(
                rng.choice((low, high, round((low + high) / 2, 1)))
            )
            for name, (low, high) in flowers.VALID_RANGES.items()
        }
        return {**measures, "variety": make_variety()}

    def make_variety() -> str | None:
        return maybe_corrupt(
            rng.choice(list(flowers.VARIETY_BOUNDS)), _EDGE_CASE_STRINGS, 0.2
        )

    def make_quality() -> int | None:
        return maybe_corrupt(rng.choice((5, 6, 6, 7)), (None, -1, 10, 2**40))

    def sample_skewed_key(hot_key: int, keys: list[int]) -> int:
        return hot_key if rng.random() < 1 / 3 else rng.choice(keys)

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 2)
        return rng.sample(rows, len(rows))

    rated_wines = [{**make_wine(), "quality": make_quality()} for _ in range(250)]
    keys = make_ids(120)
    winery_ids = make_ids(12)
    model_ids = make_ids(30)
    column_spec = {"column_name": "ph", "column_type": "bigint"}
    bounds = (None, NAN, -INF, INF, 0.0, 9.0, 10.0, 11.5)
    lines = [
        (file_index - 2, text)
        for file_index, texts in enumerate(CSV_FILES)
        for text in texts
    ]
    return {
        "wine_assays": [
            {
                "row_id": row_id,
                "winery_id": maybe_corrupt(sample_skewed_key(7, winery_ids)),
                **rated_wines[sample_skewed_key(0, range(250))],
            }
            for row_id in make_ids(600)
        ],
        "wine_csv_lines": [
            {"line_id": line_number * 2**31, "file_id": file_id, "line_text": text}
            for line_number, (file_id, text) in rng.sample(
                list(enumerate(lines, start=-3)), len(lines)
            )
        ],
        "wine_arrivals": add_duplicates(
            [
                {
                    "arrival_id": arrival_id,
                    "winery_id": maybe_corrupt(7),
                    "created_at": make_created_at(),
                    **make_wine(),
                }
                for arrival_id in make_ids(80)
            ]
        ),
        "wine_feature_writes": [
            {
                "write_id": write_id,
                "wine_key": sample_skewed_key(keys[0], keys),
                "written_at": make_timestamp(),
                **{
                    name: maybe_corrupt(
                        rng.choice((1, 1, 1, 1, 2)), (None, 0, 9, -(10**6)), 0.02
                    )
                    for name in wines.FEATURE_COLUMNS
                },
                "quality": maybe_corrupt(make_quality(), probability=0.2),
                "label_source": maybe_corrupt(
                    rng.choice(("panel", "model")), _EDGE_CASE_STRINGS
                ),
            }
            for write_id in make_ids(400)
        ],
        "wine_prediction_log": add_duplicates(
            [
                {
                    "entry_id": entry_id,
                    "wine_key": maybe_corrupt(
                        sample_skewed_key(keys[0], keys[:80]), (None, 1)
                    ),
                    "model_id": (
                        logged_model_id := maybe_corrupt(
                            rng.choice(model_ids[:4]), (None, 1)
                        )
                    ),
                    "prediction": (
                        5 if logged_model_id == model_ids[0] else make_quality()
                    ),
                    "true_label": (
                        None if logged_model_id == model_ids[1] else make_quality()
                    ),
                    "logged_at": make_logged_at(),
                }
                for entry_id in make_ids(200)
            ]
        ),
        "flower_history": [
            {"row_id": row_id, **make_flower()} for row_id in make_ids(150)
        ],
        "flower_arrivals": add_duplicates(
            [
                {
                    "arrival_id": arrival_id,
                    "batch_id": sample_skewed_key(1, keys[:30]),
                    "created_at": make_created_at(),
                    **make_flower(),
                }
                for arrival_id in make_ids(90)
            ]
        ),
        "flower_prediction_log": add_duplicates(
            [
                {
                    "entry_id": entry_id,
                    "prediction": maybe_corrupt(
                        rng.choice(list(flowers.VARIETY_BOUNDS))
                    ),
                    "true_label": make_variety(),
                    "logged_at": make_logged_at(),
                }
                for entry_id in make_ids(60)
            ]
            + [
                {
                    "entry_id": 1,
                    "prediction": "setosa",
                    "true_label": "Setosa",
                    "logged_at": "01/03/2025, 00:00:00",
                }
            ]
        ),
        "training_snapshots": [
            {
                "snapshot_id": snapshot_id,
                "view_name": rng.choice(
                    ("wine_samples", "flowers", "Flowers", "flowers ", "../flowers", "")
                ),
                "view_version": rng.choice((1, 1, 2, -1)),
                "created_at": make_timestamp(),
                "n_rows": maybe_corrupt(10),
                "n_bytes": maybe_corrupt(2**40, probability=0.3),
            }
            for snapshot_id in make_ids(160)
        ],
        "model_entries": [
            {
                "model_id": model_id,
                "model_name": rng.choice(("a", "A", "b", "c", "")),
                "model_version": rng.randint(1, 3),
                "created_at": make_timestamp(),
                "accuracy": rng.choice((0.3, 0.3, 0.9, None, NAN, INF)),
                "input_schema": rng.choice(
                    (
                        None,
                        [],
                        [None, column_spec],
                        [column_spec, {"column_type": "double"}],
                    )
                ),
            }
            for model_id in model_ids
        ],
        "range_rules": [
            {
                "rule_id": rule_id,
                "suite_name": rng.choice(("intake", "Intake", "other", str(rule_id))),
                "column_name": rng.choice(
                    (
                        "ph",
                        " ph ",
                        "pH",
                        "\tph",
                        "alcohol",
                        "citric_acid",
                        "quality",
                        "`",
                    )
                ),
                "min_value": rng.choice(bounds),
                "max_value": rng.choice(bounds),
            }
            for rule_id in make_ids(40)
        ],
    }
