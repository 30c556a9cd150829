"""Generate edge-case input tables. All data, including the malformed text, is synthetic."""

import random
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

from tests.helpers import GILLNET, SEINE, TRAWL, make_track, write_table
from wakeline.functions.gear import GEAR_CLASSES
from wakeline.operators.feature_sets import SPECTRAL

HOT_KEY_SHIP = 77_777_777

INVALID_TIMES = (
    None,
    "",
    "0229 11:58:19",
    "0931 10:00:00",
    "1301 10:00:00",
    "0000 00:00:00",
    "0919 24:00:00",
    "0919 23:60:00",
    "0919 23:59:60",
    "919 10:00:00",
    "0919 1:00:00",
    "0919 10:35",
    " 0919 10:00:00",
    "0919 10:00:00 ",
    "0919 10:00:00\n",
    "0919T10:00:00",
    "０９１９ １０:４５:３２",
    "2022-09-30 10:46:02",
)

EDGE_CASE_TYPES = (
    None,
    "",
    " 围网",
    "拖网 ",
    'a,"b"',
    "two\r\nlines",
    "back\\slash",
    "NULL",
    "🐟",
)

_START = datetime(2022, 10, 1)


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    test_points = [row[:-1] for row in _points(rng, range(55, 75), hot_rows=130)]
    tables = {
        "train_points": _points(rng, range(60), hot_rows=409),
        "test_points": test_points,
        "track_files": _random_track_files(rng),
        "report_feed": _random_feed(rng, test_points),
        "scored_vessels": [
            (s, s % 5, rng.choice([0, 1, 2, 2, 2, None, 7])) for s in range(90)
        ]
        + [(90, 8, 1)],
        "oof_scores": _random_scores(
            rng, [(s, m) for s in range(95) for m in range(4)]
        ),
        "test_scores": _random_scores(
            rng,
            [
                (s, m, f)
                for s in range(85, 120)
                for m in range(4 - s % 3)
                for f in range(6)
            ],
        ),
        "raw_scores": [
            (
                s,
                rng.choices(
                    [-2000.0, -1.5, -0.0, 0.0, 1e-4, 1.5, 50.0, 2000.0, inf], k=3
                ),
            )
            for s in range(120)
        ],
        "fold_importances": _random_importances(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        for part in range(3):
            write_table(data_dir, name, rows[part::3], str(part))


def _random_time(rng: random.Random) -> str:
    return f"{datetime(1900, 9, 25) + timedelta(seconds=rng.randrange(900_000)):%m%d %H:%M:%S}"


def _random_track(rng: random.Random, ship: int, n: int, faulty: bool) -> list[tuple]:
    def inject_faults(values: list, faults: tuple) -> list:
        return [
            rng.choice(faults) if faulty and rng.random() < 0.2 else v for v in values
        ]

    label = ship % 3
    edge_values = (None, nan, inf, -inf, 0.0, -0.0)
    speeds = [
        rng.choice([0.0, 0.5, -1.0, 2 * label + rng.randrange(20) / 10])
        for _ in range(n)
    ]
    headings = [
        rng.choice([0, 90, 270, 511, rng.randrange(360)]) + 0.0 for _ in range(n)
    ]
    return make_track(
        ship,
        seq=sorted(rng.sample(range(-5, rng.choice([3 * n, 10**15])), n)),
        x=inject_faults(
            [6e6 + 900 * label + 37.5 * rng.randrange(40) for _ in range(n)],
            edge_values,
        ),
        y=inject_faults(
            [5e6 + 12.25 * rng.randrange(40) for _ in range(n)], edge_values
        ),
        v=inject_faults(speeds, edge_values),
        d=inject_faults(headings, edge_values),
        time=inject_faults([_random_time(rng) for _ in range(n)], INVALID_TIMES),
        type=inject_faults([GEAR_CLASSES[label]] * n, (*EDGE_CASE_TYPES, SEINE)),
    )


def _points(rng: random.Random, ships: range, hot_rows: int) -> list[tuple]:
    hot_key_track = _random_track(rng, HOT_KEY_SHIP, hot_rows, faulty=False)
    hot_key_track[7] = (*hot_key_track[7][:4], nan, *hot_key_track[7][5:])
    tracks = [
        hot_key_track,
        _random_track(rng, 2**62, 64, faulty=True),
        make_track(-3, x=[6e6 + 0.1] * 70, v=[None] * 70),
        make_track(100, x=[6e6]),
        make_track(101, x=[6e6, 6e6 + 1], type=[GILLNET, TRAWL]),
        make_track(102, **dict.fromkeys(["x", "y", "v", "d", "time"], [None] * 3)),
        make_track(103, time=INVALID_TIMES),
        make_track(104, x=[0.0, -0.0, 0.0, -0.0], y=[0.0] * 4, v=[-0.0, 0.0, 0.5, 0.5]),
        *(
            make_track(110 + i, type=[name, TRAWL])
            for i, name in enumerate(EDGE_CASE_TYPES)
        ),
        *(
            _random_track(rng, ship, rng.randrange(5, 25), faulty=ship % 4 == 0)
            for ship in ships
        ),
    ]
    return [row for track in tracks for row in track]


def _random_track_files(rng: random.Random) -> list[tuple]:
    def to_csv_line(row: tuple, labelled: bool) -> str:
        fields = [
            row[0],
            *row[2:6],
            _random_time(rng),
            *([GEAR_CLASSES[row[0] % 3]] if labelled else []),
        ]
        return ",".join(
            {None: ""}.get(field, str(field).replace("nan", "NaN")) for field in fields
        )

    valid_line = "5,1.5,-2,0.5,90,1001 10:00:00"
    malformed_lines = [
        "ship,x,y,v,d,time",
        "5,1,2",
        valid_line + ",a,b",
        "\t",
        *(
            f"{ship},1,2,3,4,t"
            for ship in ("", "-5", " 5", "５", "5.0", "1" * 19, "005")
        ),
        *(f"5,1,2,{n},4,t" for n in ("1e3", "+1", ".5", "5.", " 1", "-0")),
        *(f"5,1,2,3,{n},t" for n in ("nan", "Infinity", '"1"')),
        "6,,NaN,,,",
    ]
    contents = [
        (None, True),
        ("", False),
        ("only,a,header", True),
        ("\n  \r\nheader\n\n" + valid_line + "\n   \n" + valid_line, False),
        ("\ufeffheader\r" + valid_line + "\r" + valid_line + "\r", False),
        ("\ufeff\nheader\n" + valid_line, False),
        (valid_line + "\n" + valid_line + "\n", False),
        ("\n".join(["header", *malformed_lines, valid_line]), False),
        (
            "\r\n".join(
                [
                    "header",
                    *(f"{line},拖网 " for line in malformed_lines),
                    valid_line + ",",
                    valid_line,
                ]
            ),
            True,
        ),
    ]
    files = [("5.csv", labelled, content) for content, labelled in contents]
    for ship in [*range(50, 80), *range(58, 66), HOT_KEY_SHIP, HOT_KEY_SHIP]:
        labelled = ship == HOT_KEY_SHIP or rng.random() < 0.75
        rows = _random_track(
            rng, ship, 150 if ship == HOT_KEY_SHIP else 9, faulty=ship % 4 == 0
        )
        content = "\n".join(["a,b,c", *(to_csv_line(row, labelled) for row in rows)])
        name = rng.choice([f"{ship}.csv"] * 4 + [f"0{ship}.csv", "../x"])
        files.append((name, labelled, content))
    return [
        (file_id, name, labelled, _START + timedelta(hours=rng.randrange(3)), content)
        for file_id, (name, labelled, content) in enumerate(files, -2)
    ]


def _random_feed(rng: random.Random, existing_points: list[tuple]) -> list[tuple]:
    existing_keys = [row[:2] for row in rng.sample(existing_points, 40)]
    new_keys = [
        (rng.choice([HOT_KEY_SHIP, HOT_KEY_SHIP, 56, 900, 901]), 10**16 + n)
        for n in range(70)
    ]
    messages = []
    for msg_id, key in enumerate(rng.choices(existing_keys + new_keys, k=220)):
        values = _random_track(rng, key[0], 1, faulty=True)[0][2:7]
        messages.append(
            (msg_id, _START + timedelta(hours=rng.randrange(3)), *key, *values)
        )
    return messages + rng.sample(messages, 20)


def _random_scores(rng: random.Random, keys: list[tuple]) -> list[tuple]:
    invalid_probs = [
        None,
        [],
        [0.5, 0.5],
        [0.25] * 4,
        *([0.5, value, 0.5] for value in (None, nan, inf)),
    ]
    rows = []
    for key in keys:
        low, high = sorted(rng.choices(range(9), k=2))
        probs = [low / 8, (high - low) / 8 + rng.choice([0, 0, 2**-15]), 1 - high / 8]
        row = (*key, rng.choice(invalid_probs) if rng.random() < 0.07 else probs)
        rows += [row] * rng.choice([0, *[1] * 12, 2, 3])
    return rows


def _random_importances(rng: random.Random) -> list[tuple]:
    names = [
        *SPECTRAL.columns[::3],
        "x_max ",
        "V_MEAN",
        'speed, "old"',
        "",
        "é",
        "two\nlines",
    ]
    values = [None, nan, inf, 0.0, 100.0, 100.0, 150.0, 300.0]
    rows = [
        (n, m, f, rng.choice(values))
        for n in names
        for m in (0, 1, 5)
        for f in range(3)
    ]
    return rows + rng.sample(rows, 30) + [(name, 2, 0, 0.0) for name in names[:5]]
