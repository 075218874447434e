"""Small edge-case input tables with many ties, duplicates, nulls and unusual strings.

All names, API responses and malformed files here are synthetic.
"""

import json
import math
import random
from datetime import date, datetime, timedelta

NAMES = [
    "Northwick United",
    "Northwick City",
    "northwick city",
    "AFC Southby",
    "Southby",
    "Southby ",
    "FC United",
    "Velocity FC",
    "Eastmoor & Hove Albion",
    "Atlético Žarn",
    "Atle\u0301tico Žarn",
    '"Quoted", Athletic',
    "West End Athletic",
    "🦊🦊 Foxes",
    "Ａ Wide Rovers",
    "Ab",
    "",
]
PROVIDER_NAMES = [
    *NAMES,
    "FC Southby FC Town",
    "AFC FC Eastmoor",
    "& Hove",
    "Northwick",
    "Velo Rovers",
    "End Athletic West",
    "🦊🦊 Fox",
    "Nowhere",
    *(f"Sponsor {i}" for i in range(12)),
]
DATE_STRINGS = [
    "2021-03-14 02:30:00",
    "2021-03-14T03:00:00Z",
    "2021-03-14T05:00:00+02:00",
    "2021-03-13T22:00:00.000-05:00",
    "2023-10-29 02:30:00.000001",
    "2023-10-29 02:30:00",
    "2024-02-29",
    "2024-08-10",
    "2024-08-10 00:00:00",
    "2024-09-01 15:00:00",
    "2024-11-03 01:30:00",
    "2025-01-10 23:59:59.9999999",
    "2025-01-11",
    "2025-03-20 19:45:00",
    "2025-04-02",
]
INVALID_DATE_STRINGS = [
    None,
    "",
    "TBD",
    "N/A",
    "2023-02-30",
    "2024",
    "now",
    "2024-08-10\n",
    " 2024-08-10",
]
EDGE_CASE_STRINGS = [
    None,
    "",
    "N/A",
    " padded ",
    'say "hi", \\',
    "two\r\nlines\n",
    "Пётр",
    "#1",
    "No Club",
]
LEAGUES = [
    "Top/Flight",
    "top/flight",
    "Coast, Open",
    "007",
    "Ünïcode 100%",
    "",
    "L" * 300,
]
MARKET_VALUES = [None, 0, 25_000, 25_000, 100_001, 1_000_000, 1_000_000, 180_000_000]
FEES = [None, math.nan, 0.0, 0.0, 999.99, 2.5e6, 2.5e6, 4e7, 1.8e8, 7e5, 3e5]
DATES = [
    None,
    date(2019, 12, 31),
    date(2021, 1, 1),
    date(2022, 6, 30),
    date(2022, 7, 1),
]
FILE_CONTENTS = [
    "",
    "\ufeff",
    "\n\r\n",
    "player_id,date",
    '\ufeff"player_id",date,market_value_in_eur\r\n\r\n1,2022-07-01,"5"\r\n01,2022-07-01,N/A',
    'date,note,player_id\n2025-02-01,"a,\r\n\n""b""",2\n2025-02-01,5" tall,3\n2025-02-30,x\ry,4\n',
    "player_id,date\nplayer_id,date\n5\n5,2025-01-01,extra\n,2025-01-01\n 5,2025-01-01\n,\n",
    "player_id,date\n1234567890123456789,2025-01-01\n-6,2025-01-01\n6,2025-1-1\n+6,2025-01-01\n",
    'Player_ID,date\n7,2025-01-01\n""\n',
    'player_id\n""\n"8"\n"8\n"\n',
    "a,b,c,d,e,f\n1,1.5e3,2024-02-29,2024-02-29 23:59:59,true,1.\n-2,3,,2024-03-01,false,TRUE\n",
]


def _value_or_none(rng: random.Random, value, keep_prob: float = 0.9):
    return value if rng.random() < keep_prob else None


def _random_timestamp(rng: random.Random, start: datetime, days: int) -> datetime:
    return start + timedelta(
        days=rng.randrange(days), microseconds=rng.choice([0, 0, 1])
    )


def _generate_matches(rng: random.Random) -> list[tuple]:
    team_ids = [1] * 12 + list(range(2, 22))
    return [
        (
            match_id,
            rng.choice([1, 1, 2, 3]),
            rng.choice(["2023/2024", "2024/2025", "2024/2025"]),
            _value_or_none(rng, rng.choice([1, 2, 5]), 0.8),
            rng.choice(DATE_STRINGS if rng.random() < 0.93 else INVALID_DATE_STRINGS),
            _value_or_none(rng, rng.choice(team_ids), 0.97),
            _value_or_none(rng, rng.choice([2] * 6 + team_ids[9:]), 0.97),
            _value_or_none(rng, rng.choice([-1, 0, 0, 1, 1, 2, 5])),
            _value_or_none(rng, rng.choice([0, 0, 1, 1, 2])),
            _random_timestamp(rng, datetime(2024, 12, 20), 5)
            + timedelta(days=24 * rng.randrange(5)),
        )
        for match_id in rng.sample(range(-50, 5000), 400)
    ]


def _generate_aliases(rng: random.Random) -> list[tuple]:
    chain = [(f"Sponsor {i}", f"Sponsor {i + 1}") for i in range(9)]
    cycle = [
        ("Sponsor 10", "Sponsor 11"),
        ("Sponsor 11", "Sponsor 10"),
        ("Lost", "Sponsor 10"),
    ]
    random_edges = [
        (rng.choice(NAMES[:9]), rng.choice([*NAMES, "Gone"])) for _ in range(7)
    ]
    edges = [
        *chain,
        ("Sponsor 9", "Ab"),
        *cycle,
        *random_edges,
        ("Ab", "Ab"),
        *random_edges[:2],
    ]
    return [(alias_id, *edge) for alias_id, edge in enumerate(edges)]


def _generate_standings_entry(rng: random.Random) -> dict:
    wins, draws, losses = (rng.randrange(2) for _ in range(3))
    entry = {
        "rank": _value_or_none(rng, rng.choice([1, 2, 20, 90])),
        "team": _value_or_none(
            rng, {"name": _value_or_none(rng, rng.choice(PROVIDER_NAMES[:7]))}
        ),
        "points": _value_or_none(rng, 3 * wins + draws),
        "goalsDiff": rng.randrange(-1, 2),
        "form": rng.choice([None, "", "WDLLW"]),
        "all": _value_or_none(
            rng, dict(played=wins + draws + losses, win=wins, draw=draws, lose=losses)
        ),
        "update": rng.choice(DATE_STRINGS + INVALID_DATE_STRINGS),
    }
    return {field: value for field, value in entry.items() if rng.random() < 0.95}


def build_response_body(*entries: dict) -> str:
    """Build a valid API response body, with a second standings group that must be ignored."""
    league = {"name": "Another Name", "standings": [list(entries), [{"rank": 99}]]}
    return json.dumps({"errors": [], "response": [{"league": league}]})


def _pulls(rng: random.Random) -> list[tuple]:
    pulls = []
    for pull_id in range(70):
        body = build_response_body(
            *(_generate_standings_entry(rng) for _ in range(rng.randrange(1, 6)))
        )
        invalid_bodies = [
            None,
            "",
            "<html>",
            "[]",
            "null",
            '{"response":[]}',
            build_response_body(),
            body[:-1],
        ]
        invalid_bodies += [
            body + "}",
            f"{body},{body}",
            body.replace('"errors"', "'errors'"),
            f"[{body}]",
        ]
        league_id = rng.randrange(5)
        pulls.append(
            (
                pull_id,
                pull_id // 4,
                _random_timestamp(
                    rng, datetime(2025, 3, 30 if league_id == 4 else 8, 2, 30), 4
                ),
                league_id,
                f"key_{league_id}",
                [*LEAGUES[:3], "New League", LEAGUES[0]][league_id],
                200 if rng.random() < 0.85 else 503,
                (
                    invalid_bodies[pull_id // 3 % len(invalid_bodies)]
                    if pull_id % 3 == 0
                    else body
                ),
            )
        )
    failed_pull = (70, 99, datetime(2025, 3, 1), 9, "key_9", LEAGUES[3], 429, None)
    return [*pulls, failed_pull, *pulls[::7]]


def _players(rng: random.Random) -> list[dict]:
    string_columns = (
        "name first_name position current_club_name country_of_citizenship url".split()
    )
    players = [
        {
            "player_id": player_id,
            "current_club_id": _value_or_none(rng, rng.randrange(4)),
            "date_of_birth": rng.choice(
                [*DATE_STRINGS, *INVALID_DATE_STRINGS, "2022-10-01 21:00:00"]
            ),
            "contract_expiration_date": rng.choice(DATE_STRINGS + INVALID_DATE_STRINGS),
            "sub_position": rng.choice(
                [*EDGE_CASE_STRINGS[:4], "Keeper", "Keeper", "Winger", "Winger"]
            ),
            "height_in_cm": rng.choice([None, math.nan, 18.0, 175.0, 191.5]),
            "market_value_in_eur": rng.choice(MARKET_VALUES),
            **{column: rng.choice(EDGE_CASE_STRINGS) for column in string_columns},
        }
        for player_id in range(1, 60)
    ]
    return [*players, *players[::5], *players[:1] * 6]


def _random_player_id(rng: random.Random) -> int | None:
    return _value_or_none(rng, rng.choice([2] * 20 + list(range(70))), 0.97)


def _generate_landed_files(rng: random.Random) -> list[tuple]:
    def generate_valuations_csv() -> str:
        records = (
            f"{rng.randrange(9)},{rng.choice(DATES[1:])},{rng.randrange(3) or ''},{rng.random()}"
            for _ in range(6)
        )
        header = "player_id,date,current_club_id,player_club_domestic_competition_id"
        return "\n".join([header, *records])

    contents = [*FILE_CONTENTS, *(generate_valuations_csv() for _ in range(8))]
    files = [(content, "player_valuations.csv") for content in contents]
    files += [
        (generate_valuations_csv(), name)
        for name in ("old_player_valuations.csv", "A.CSV", "a.csv.bak")
    ]
    return [
        (
            file_id,
            f"drop/{file_id}/{name}",
            _random_timestamp(rng, datetime(2025, 3, 8, 2, 30), 3),
            content,
        )
        for file_id, (content, name) in zip(rng.sample(range(99), len(files)), files)
    ]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Generate edge-case rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    league_rows = [
        (
            rng.choice(LEAGUES[:2] + LEAGUES),
            _value_or_none(rng, rng.choice([1, 2, 2, 20, 90, 200])),
            _value_or_none(rng, rng.choice(PROVIDER_NAMES)),
            *(_value_or_none(rng, rng.randrange(4)) for _ in range(6)),
            rng.choice(
                [None, "", "W", "WWWWWWW", "WDLLW", "DDLWW", "LLLLL", "wdl", "WD\n"]
            ),
            rng.choice(DATE_STRINGS + INVALID_DATE_STRINGS),
        )
        for _ in range(110)
    ]
    valuations = [
        (
            _random_player_id(rng),
            rng.choice(DATES),
            rng.choice(MARKET_VALUES),
            _value_or_none(rng, rng.randrange(3)),
            rng.choice([None, "", "N/A", "A1", "A1", "B1"]),
        )
        for _ in range(260)
    ]
    transfers = [
        (
            _random_player_id(rng),
            rng.choice(DATES),
            rng.choice([None, "", "21/22", "22/23"]),
            *(_value_or_none(rng, rng.randrange(3)) for _ in range(2)),
            *(rng.choice(EDGE_CASE_STRINGS) for _ in range(2)),
            *(rng.choice(FEES) for _ in range(2)),
            rng.choice(EDGE_CASE_STRINGS),
        )
        for _ in range(150)
    ]
    return {
        "match_history": _generate_matches(rng),
        "teams": [
            (team_id, name, _value_or_none(rng, rng.randrange(3)))
            for team_id, name in enumerate([*NAMES, NAMES[0], NAMES[1], None], start=1)
        ],
        "team_attributes": [
            (
                attr_id,
                _value_or_none(rng, rng.choice([1] * 6 + list(range(2, 12)))),
                rng.choice(DATE_STRINGS + INVALID_DATE_STRINGS[:2]),
                *(
                    _value_or_none(rng, rng.randrange(20, 80), keep_prob)
                    for keep_prob in (1, 0.8, 0.5, 0.1, 0)
                ),
            )
            for attr_id in rng.sample(range(500), 90)
        ],
        "team_aliases": _generate_aliases(rng),
        "fixtures": [
            (
                fixture_id,
                _value_or_none(rng, rng.choice(LEAGUES[:3])),
                *(
                    _value_or_none(rng, rng.choice(NAMES[:3] * 5 + PROVIDER_NAMES))
                    for _ in range(2)
                ),
                _random_timestamp(rng, datetime(2025, 3, 8, 2, 30), 3),
            )
            for fixture_id in range(150)
        ],
        "league_tables": [
            *league_rows,
            *league_rows[::9],
            ("Lone", 1, "Ab", 0, 0, 0, 0, 0, 0, ""),
        ],
        "standings_pulls": _pulls(rng),
        "players": _players(rng),
        "player_valuations": valuations + valuations[::6],
        "transfers": transfers + transfers[::6],
        "landed_files": _generate_landed_files(rng),
        "competitions": [{"competition_id": "A1", "country_name": "Aland"}, ("B1",)],
    }
