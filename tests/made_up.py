"""Synthetic input tables for the tests, including deliberately corrupted values."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from formbook.models.linear import WEIGHTS_SCHEMA
from formbook.schema import FEATURES, FEED_SCHEMAS, GAME_STATE_SCHEMA

SCHEMAS = {
    "games": f"{GAME_STATE_SCHEMA}, stadium string, notes string, updated_at timestamp_ntz",
    "betting_lines": (
        "game_id string, season int, spread_open double, spread_close double, total_line double, "
        "team_favorite_id string"
    ),
    "teams": (
        "team_abbr string, team_name string, team_conf string, team_division string, team_lat double, team_lng double"
    ),
    "team_directory": "abbr string, team_short string, conf string, lat string, lon string",
    "saved_model": WEIGHTS_SCHEMA,
    "schedule_files": "file_id bigint, csv_text string",
    **FEED_SCHEMAS,
}
_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}
DOWNLOADED_AT = datetime(2025, 9, 20)


def create_arrow_table(table_name: str, rows: list) -> pa.Table:
    """Build an Arrow table from dicts (missing columns become null) or tuples in column order."""
    schema = pa.schema(
        (column, _TYPES[dtype])
        for column, dtype in map(str.split, SCHEMAS[table_name].split(","))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(data_dir: Path, **tables: list) -> str:
    """Write all input tables as Parquet. Omitted tables are empty, except the model, which is generated."""
    data_dir.mkdir(parents=True, exist_ok=True)
    tables.setdefault("saved_model", generate_model_rows())
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def generate_model_rows(seed: int = 1) -> list[tuple]:
    rng = random.Random(seed)
    scales = {
        name: 5000 if "km" in name else 100 if "rest" in name else 8
        for name in FEATURES
    }
    rows = [
        (name, rng.uniform(-1, 1), scales[name], rng.uniform(-0.6, 0.6))
        for name in FEATURES
    ]
    return rng.sample([*rows, ("intercept", 0, 1, 0.1)], len(rows) + 1)


def make_game(
    game_id,
    season,
    week,
    gameday,
    home,
    away,
    home_score=None,
    away_score=None,
    game_type="REG",
) -> dict:
    return {
        "game_id": game_id,
        "season": season,
        "week": week,
        "game_type": game_type,
        "gameday": gameday,
        "home_team": home,
        "away_team": away,
        "home_score": home_score,
        "away_score": away_score,
        "updated_at": DOWNLOADED_AT,
    }


def update(
    update_id: int,
    game_state: dict,
    offset_hours: float,
    removed: bool = False,
    **overrides,
) -> dict:
    """Build a change feed record with `updated_at` and `received_at` set `offset_hours` after the schedule download."""
    timestamp = DOWNLOADED_AT + timedelta(hours=offset_hours)
    timestamps = {"updated_at": timestamp, "received_at": timestamp}
    return {
        **game_state,
        "update_id": update_id,
        "removed": removed,
        **timestamps,
        **overrides,
    }


def generate_skewed_league(seed: int, num_games: int = 700) -> dict[str, list]:
    """Generate league tables with a third of the rows on one hot key, plus many ties, duplicates and invalid values."""
    rng = random.Random(seed)
    choice = rng.choice
    team_codes = [
        "A",
        "a",
        " A",
        "",
        'Q"t',
        "x,y",
        "two\nlines",
        "É",
        "😀",
        "～",
        "B",
        "C",
        "D",
        "null",
    ]
    # 02:30 on this date falls in the DST gap of the test session's time zone.
    dst_gap_time = datetime(2025, 3, 9, 2, 30)
    invalid_dates = [
        None,
        "",
        "TBD",
        "13:30",
        "2025-11-31",
        "2025-9-7",
        "2025-09-07\n",
        "2025-09-07T13:00:00",
    ]
    edge_case_dates = [*invalid_dates, str(dst_gap_time), "2025-03-02 03:00:00"]

    def maybe_replace(default, *alternatives):
        return choice(alternatives) if rng.random() < 0.12 else default

    def add_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 8) + [rows[0]] * (len(rows) // 3)
        return rng.sample(rows, len(rows))

    def random_timestamp():
        start = choice([dst_gap_time, datetime(2025, 9, 7), datetime(2025, 11, 5, 12)])
        offset = timedelta(
            days=choice([-14, 0, 0, 7, 14]), minutes=15 * rng.randint(-4, 4)
        )
        return start + offset + timedelta(microseconds=maybe_replace(0, 1, -1))

    def random_game(index):
        season = choice([2009, 2010, 2012, 2022, 2023, 2024, 2025, 2025])
        week = rng.randint(1, 10)
        game_time = datetime(season, 9, 7) + timedelta(
            days=7 * week - 7, hours=choice([0, 0, 13, 20])
        )
        gameday = (
            None
            if season == 2012
            else maybe_replace(
                str(game_time).removesuffix(" 00:00:00"), *edge_case_dates
            )
        )
        home, away = rng.sample(team_codes, 2)
        if rng.random() < 1 / 3:
            home, away = maybe_replace((choice(["B", home]), "TOUR"), ("TOUR", "B"))
        scores = [
            maybe_replace(7 * rng.randint(0, 4), None, math.nan) for _ in range(2)
        ]
        game_type = maybe_replace("REG", "PRE", "POST", "reg", "REG ", None)
        return make_game(
            f"g{index}",
            season,
            maybe_replace(week, None),
            gameday,
            home,
            away,
            *scores,
            game_type,
        )

    def random_game_id():
        return (
            "g1"
            if rng.random() < 1 / 3
            else maybe_replace(f"g{rng.randrange(60)}", "G1", "g1 ", f"g{num_games}")
        )

    def random_spread():
        return maybe_replace(rng.randint(-6, 6) / 2, None, math.nan, -0.0)

    def random_line(game):
        favorite = choice([game["home_team"], game["away_team"], None, "EVEN"])
        return (
            game["game_id"],
            maybe_replace(game["season"], 2023),
            random_spread(),
            random_spread(),
            choice([40, 41]),
            favorite,
        )

    def random_team(code):
        coordinates = [
            maybe_replace(rng.uniform(-limit, limit), None, math.nan)
            for limit in (90, 180)
        ]
        return (
            code,
            "name",
            maybe_replace(choice("XY"), None),
            maybe_replace(choice("nN"), None),
            *coordinates,
        )

    def random_update(update_id):
        game = (
            games[int(random_game_id().strip("gG ")) % num_games]
            if rng.random() < 0.6
            else random_game(rng.randrange(num_games + 20))
        )
        game_state = maybe_replace(
            game,
            {**random_game(0), "game_id": game["game_id"]},
            {**game, "home_score": 21},
        )
        removed = maybe_replace(False, True)
        return update(
            update_id,
            game_state,
            0,
            removed,
            updated_at=maybe_replace(random_timestamp(), DOWNLOADED_AT),
            received_at=random_timestamp(),
        )

    def random_probability():
        return maybe_replace(
            rng.randint(0, 400) / 400, None, math.nan, 0, 0.5, 1, 55, -1
        )

    games = [random_game(index) for index in range(num_games)]
    games[1] = make_game("g1", 2025, 4, "2025-09-14", "A", "TOUR", 7, 0)
    raw_coords = [
        "1.5",
        " -2 ",
        "+.5e1",
        "3.",
        "\t4\n",
        "1e999",
        "NaN",
        "n/a",
        "3,43",
        "12°",
        "",
        "1d",
        "0x10",
        None,
    ]
    event_ids = rng.sample(range(num_games), num_games)
    tables = {
        "games": games,
        "betting_lines": [
            random_line(game) for game in rng.choices(games, k=num_games)
        ],
        "teams": [
            random_team(code) for code in [*team_codes[:-1], "TOUR", "D", "never plays"]
        ],
        "team_directory": [
            (choice([*team_codes, None]), "town", choice("XY"), lat, choice(raw_coords))
            for lat in raw_coords
        ],
        "game_updates": [random_update(event_id) for event_id in event_ids],
        "line_quotes": [
            (
                event_id,
                random_game_id(),
                choice("bbBc"),
                random_spread(),
                random_timestamp(),
                random_timestamp(),
            )
            for event_id in event_ids
        ],
        "forecasts": [
            (
                event_id,
                random_game_id(),
                choice(["f", "f", "F", "é/ ", ""]),
                random_probability(),
                random_timestamp(),
                random_timestamp(),
            )
            for event_id in event_ids
        ],
    }
    return {name: add_duplicates(rows) for name, rows in tables.items()}
