"""Synthetic input tables for tests. All names are fictional and malformed text is intentional."""

import csv
import hashlib
import io
import itertools
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from courtlab.sources.schemas import ATTEMPT_SCHEMA, TABLE_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

HEADER = ",".join(ATTEMPT_SCHEMA).upper()

_PLAYERS = ["Ada Vex"] * 6 + [
    "Bo Quill",
    "Zoë Ilv",
    "Zoe\u0308 Ilv",
    "Cy Orl, Jr.",
    'Di "Ace" Pel',
    "ada vex",
    "Bo Quill ",
    "Émi 🏀",
    "Flo Tov",
    "",
    None,
]
_CHOICES = {
    "player_name": _PLAYERS,
    "shot_type": ["2PT Field Goal"] * 8
    + ["3PT Field Goal"] * 5
    + ["3pt field goal", None],
    "action_type": (
        ["Jumper"] * 9
        + ["Layup"] * 5
        + ["Dunk", "Hook, Left"] * 2
        + ["jumper", "", None]
    ),
    "basic_zone": ["Rim", "Arc", "Paint", None],
    "zone_name": ["Center"] * 8
    + ["Left", "Right"] * 4
    + ["Center ", "Ｗing", "🏀", None],
    "zone_range": ["Under 8 ft."] * 8
    + ["8-16 ft.", "24+ ft."] * 5
    + ["it's \\ far", None],
    "loc_x": [-25.0, -0.1, -0.0, 0.0, 1.9, 2.0, 25.0, 25.1, -999.0, float("nan"), None],
    "loc_y": [0.0, 5.25, 23.5, 94.0, 94.1, -0.1, None],
    "shot_distance": [0, 1, 2, 9, 15, 23, 24, 27, 94, 95, -1, None],
}


def hash_bucket(shot_id, salt, n_buckets):
    return (
        int(hashlib.md5(f"{salt}:{shot_id}".encode()).hexdigest()[:8], 16) % n_buckets
    )


def ids_in_split(is_train):
    """Generate the positive IDs in the train or test split, in ascending order."""
    return (i for i in itertools.count(1) if (hash_bucket(i, 42, 100) < 80) == is_train)


def make_arrow_table(name, rows):
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in TABLE_SCHEMAS[name].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_tables(data_dir, **tables):
    """Write all input tables to `data_dir` and return its path. Omitted tables are empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            Path(data_dir) / f"{name}.parquet",
        )
    return str(data_dir)


def make_shot(shot_id, **overrides):
    """Build a shot record, defaulting to a made two-pointer."""
    return {
        "shot_id": shot_id,
        "season": 2021,
        "game_id": 1,
        "player_name": "Bo Quill",
        "event_type": "Made Shot",
        "shot_type": "2PT Field Goal",
        "action_type": "Jumper",
        "basic_zone": "Paint",
        "zone_name": "Center",
        "zone_range": "8-16 ft.",
        "loc_x": 0.0,
        "loc_y": 14.0,
        "shot_distance": 9,
    } | overrides


def make_delivery(delivery_id, shot_id, **overrides):
    """Build a feed record, defaulting to the first revision of a made two-pointer."""
    shot_at = datetime(2024, 10, 20, 23, 30)
    metadata = {
        "received_at": shot_at,
        "shot_at": shot_at,
        "revision": 1,
        "voided": False,
    }
    return make_shot(shot_id) | metadata | {"delivery_id": delivery_id} | overrides


def roster(*selections):
    return [{"player": player, "selection_year": year} for player, year in selections]


def season_lines(lines_by_file):
    """Build rows from a mapping of file name to lines. A None entry skips that line number."""
    line_ids = itertools.count(1)
    return [
        {
            "line_id": next(line_ids),
            "file_name": name,
            "line_no": line_no,
            "line_text": text,
        }
        for name, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, 1)
        if text is not None
    ]


def roster_files(*texts):
    return [
        {"file_id": file_id, "file_name": f"roster_{file_id}.csv", "csv_text": text}
        for file_id, text in enumerate(texts)
    ]


def csv_line(values):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(values)
    return buffer.getvalue()


def _random_shot(rng, shot_id):
    values = {column: rng.choice(choices) for column, choices in _CHOICES.items()}
    if rng.random() < 0.03:
        values |= {"zone_name": "Far Half", "zone_range": "Past Midcourt"}
    make_probability = {"Dunk": 0.85, "Layup": 0.6}.get(values["action_type"], 0.38)
    miss_event_type = rng.choice(
        ["Missed Shot"] * 9 + ["Blocked Shot", "made shot", "Made Shot ", None]
    )
    return make_shot(
        shot_id,
        season=rng.choice([2020, 2021, 2023]),
        game_id=rng.choice([None, *range(2**33, 2**33 + 9)]),
        event_type="Made Shot" if rng.random() < make_probability else miss_event_type,
        **values,
    )


def _make_edge_case_shots(rng):
    shots = [_random_shot(rng, rng.randrange(-20, 4000)) for _ in range(2500)]
    return [
        *shots,
        *shots[:40],
        make_shot(5000, season=2022, player_name="One Shot"),
        make_shot(
            5001,
            season=2024,
            player_name="Ada Vex",
            action_type="Heave " + "far " * 500,
        ),
        make_shot(
            5002,
            player_name="Never Scores",
            event_type="Missed Shot",
            action_type="Tip",
        ),
        make_shot(
            5003,
            player_name="Never Scores",
            event_type="Missed Shot",
            action_type="Bank",
        ),
        make_shot(5004, action_type="Only Without Zone", zone_name=None),
    ]


def _make_edge_case_feed(rng):
    feed = []
    for _ in range(300):
        shot_at = datetime(2024, 10, 20, 22) + timedelta(minutes=rng.randrange(240))
        record = _random_shot(rng, rng.randrange(3900, 4100)) | {
            "season": rng.choice([2025, 2025, 2021, None]),
            "revision": rng.choice([1, 1, 1, 2, 3]),
            "voided": rng.random() < 0.2,
            "shot_at": rng.choice([shot_at] * 9 + [None]),
        }
        if rng.random() < 0.1:
            record["action_type"] = rng.choice(["Scoop", "Only Without Zone", "Center"])
        if rng.random() < 0.05:
            record["zone_name"] = "Logo"
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            feed.append(
                record
                | {"received_at": shot_at + timedelta(hours=rng.randrange(-1, 72))}
            )
    rng.shuffle(feed)
    ids = rng.sample(range(10_000), len(feed))
    return [
        record | {"delivery_id": delivery_id}
        for delivery_id, record in zip(ids, feed, strict=True)
    ]


def _make_edge_case_season_lines(rng):
    def generate_lines(columns, count):
        shots = (_random_shot(rng, 0) for _ in range(count))
        return [
            csv_line([values.get(column, "7") for column in columns])
            for values in shots
        ]

    default_columns = list(ATTEMPT_SCHEMA)
    reordered_columns = ["period", *reversed(default_columns)]
    subset_columns = [column for column in default_columns if column != "basic_zone"]
    line_template = (
        "1,Bo Quill,Made Shot,2PT Field Goal,Layup,Rim,Center,Under 8 ft.,{},2.5,{}"
    )
    edge_case_lines = [
        "",
        HEADER,
        " ",
        ",,,,,,,,,,",
        '1,"Cy Orl, J',
        line_template.format(1, 1) + ",9",
        line_template.format('"3,5"', 1),
        line_template.format(1, "n/a"),
        line_template.format(1, 2**31),
        line_template.format("-.5", '"+3"'),
        line_template.format(1, 1).replace("Bo Quill", 'Bo "Q" Quill'),
    ]
    return season_lines(
        {
            "shots_2020_00001.csv": [
                HEADER,
                *generate_lines(default_columns, 400),
                *edge_case_lines,
            ],
            "shots_20215.csv": [
                "\ufeff" + ",".join(reordered_columns),
                *generate_lines(reordered_columns, 400),
            ],
            "shots_2022.csv": [
                ",".join(f'"{name}"' for name in subset_columns),
                *generate_lines(subset_columns, 100),
            ],
            "undated_123.csv": [
                "LOC_X,loc_x,Player_Name",
                "1,oops,Ada Vex",
                "2.5,,",
                "3",
            ],
            "headless_2023.csv": [None, *generate_lines(default_columns, 3), ""],
            "shots_2024_only_header.csv": [HEADER],
            "shots_2024_only_blank.csv": [None, ""],
            "shots_2024_torn_header.csv": ['GAME_ID,"PLAYER', "1,Bo Quill"],
        }
    )


def make_edge_case_tables():
    rng = random.Random(7)
    return {
        "shots": _make_edge_case_shots(rng),
        "shot_feed": _make_edge_case_feed(rng),
        "season_lines": _make_edge_case_season_lines(rng),
        "all_stars": roster(
            ("Ada Vex", 2021),
            ("Ada Vex", 2021),
            ("Ada Vex", 2023),
            ("Ada Vexx", 2020),
            ("Cy Orl, Jr.", None),
            ("Zo? Ilv", 2020),
            ("Zoe? Ilv", 2020),
            (" ZOË ILV", 2020),
            ("?mi ?", 2022),
            ("Bo Quill ", 2020),
            ("Nobody Atall", 2024),
            (None, 2021),
        ),
        "roster_files": roster_files(
            "Player,Year\rAda Vex,2021\rAda Vex,2024\rFlo Tov,tbd\rFlo Tov,\r\n",
            '\r\n\nPlayer,Year\r\n"Cy Orl, Jr.",\r\n\r\n"Di ""Ace"" Pel",2022,extra\r\n,2020',
            'Player,Year\n"Bo Quill,2020\nZo? Ilv\n"",99999999999\nNew Comer,2021.5\n',
            "Player,Year\r\n",
            "",
        ),
    }


def make_imbalanced_tables():
    train_ids = ids_in_split(True)
    test_ids = ids_in_split(False)
    return {
        "shots": [
            *(
                make_shot(next(train_ids), action_type=a)
                for a in ["Jumper", "Layup", "Dunk"] * 3
            ),
            make_shot(
                next(train_ids),
                event_type="Missed Shot",
                zone_range="24+ ft.",
                season=2022,
            ),
            make_shot(
                next(test_ids), player_name="Ada Vex", action_type="Hook", season=2023
            ),
        ],
        "all_stars": roster(("Ada Vex", 2021)),
        "shot_feed": [
            make_delivery(1, 900),
            make_delivery(2, 901, player_name="Ada Vex"),
        ],
        "season_lines": season_lines(
            {"2020.csv": [HEADER, "1,A,Made Shot,,Dunk,,Left,Near,,,"]}
        ),
    }
