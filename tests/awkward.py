"""Small synthetic tables covering the edge cases that the schema allows.

The data includes orphan rows, nulls, ties, boundary values, near-identical keys, a hot key (one player with a third
of all rows), a long chain of teammates, oversized teams, and deliberately malformed JSON.
"""

import json
import random
from datetime import date, datetime, timedelta
from functools import cache

from matchloom.game import BAN_SLOTS, METRICS, POSITION_ALIASES, ROLES, SLOTS
from matchloom.schema import MATCH_TIMELINE
from tests.support import (
    NOON,
    NOON_MS,
    make_delivery,
    make_lineup,
    match,
    make_source_row,
)

MAX_INT32 = 2**31 - 1
MAX_TIMESTAMP_MS = 253_402_300_799_999
HOUR_MS = 3_600_000

CHAMPIONS = [*range(1, 14), 2**40]
HOT_PLAYER = "hidden"
PLAYERS = [
    *(f"p{i}" for i in range(60)),
    "P1",
    "p1 ",
    "",
    "é",
    "é",
    "～",
    "\U0001f600",
]
VERSIONS = ["15.2.1", "15.9", "15.10.3", "015.010.", "15.24.7", "16.1.1", "16.2"] * 4
MALFORMED_VERSIONS = [
    None,
    "",
    "15",
    "15.x",
    " 15.3.1",
    "15.3b",
    "1500.1",
    "15.3\n",
    "١٥.٣",
]
MATCH_IDS = [
    "m1 ",
    " m1",
    "M1",
    "",
    'a,"b"\\',
    "#x",
    "\\N",
    *(f"m{i}" for i in range(330)),
]

# A local time that does not exist in America/New_York because of the daylight saving transition.
DST_GAP_TIME = datetime(2025, 3, 9, 2, 30)


@cache
def awkward_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    matches = [_random_match(rng, match_id) for match_id in MATCH_IDS] + [
        match("bare"),
        match("brief", game_duration=9),
    ]
    players = [
        row
        for match_id in [*MATCH_IDS[:-3], "orphan"]
        for row in _random_players(rng, match_id)
    ]
    chain_matches, chain_players = _make_chain_and_oversized_teams()
    progress = [
        {"puuid": puuid, "processed_at": _random_timestamp(rng)}
        for puuid in ["p1", "p2", "link0", "gone", None, None]
    ]
    return {
        "match_info": matches + chain_matches,
        "team_stats": [
            row
            for match_id in [*MATCH_IDS, "orphan"]
            for row in _random_teams(rng, match_id)
        ],
        "player_stats": rng.sample(
            players + chain_players, len(players + chain_players)
        ),
        "match_timeline": [
            row
            for match_id in [*MATCH_IDS[:60], "orphan"]
            for row in _random_timeline(rng, match_id)
        ],
        "match_events": [
            row
            for match_id in [*MATCH_IDS[:40], "orphan"]
            for row in _random_events(rng, match_id)
        ],
        "collection_progress": progress,
        "patches": [
            {"patch": "15.2", "release_date": date(2025, 7, 1)},
            {"patch": "15.9"},
            {"patch": "15.02"},
        ],
        "mastery_updates": _add_duplicates(
            rng, [_random_mastery(rng) for _ in range(700)]
        ),
        "rank_observations": _add_duplicates(
            rng, [_random_rank_observation(rng) for _ in range(500)]
        ),
        "site_stats": [_random_site_stats(rng) for _ in range(500)],
        "match_feed": _add_duplicates(rng, _random_feed(rng)),
        "source_rows": _random_source_rows(rng, matches, players),
        "archive_rows": [],
    }


def _maybe_edge_case(rng: random.Random, default, *edge_cases, chance: float = 0.1):
    return rng.choice(edge_cases) if rng.random() < chance else default


def _random_timestamp(rng: random.Random) -> datetime | None:
    timestamp = NOON + timedelta(
        hours=rng.randrange(150), microseconds=rng.choice([0, 0, -1, 1, 1500])
    )
    return _maybe_edge_case(rng, timestamp, None, DST_GAP_TIME, NOON, chance=0.3)


def _random_puuid(rng: random.Random) -> str:
    return _maybe_edge_case(rng, rng.choice(PLAYERS), HOT_PLAYER, chance=0.33)


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows_with_ids = [{**row, "id": 3 * index} for index, row in enumerate(rows)]
    with_duplicates = rows_with_ids + rng.sample(rows_with_ids, len(rows) // 5)
    return rng.sample(with_duplicates, len(with_duplicates))


def _random_match(rng: random.Random, match_id: str) -> dict:
    return match(
        match_id,
        game_creation=_maybe_edge_case(
            rng,
            NOON_MS + rng.randrange(150) * HOUR_MS,
            None,
            0,
            -5,
            1,
            MAX_TIMESTAMP_MS,
            MAX_TIMESTAMP_MS + 1,
        ),
        game_duration=_maybe_edge_case(
            rng,
            rng.randrange(300, 3000),
            None,
            0,
            -1,
            299,
            300,
            20_000,
            20_001,
            MAX_INT32,
        ),
        game_version=rng.choice(VERSIONS + MALFORMED_VERSIONS),
        queue_id=_maybe_edge_case(rng, 420, None, 440, chance=0.04),
        team_100_win=_maybe_edge_case(rng, rng.randrange(2), None, 2, -1, chance=0.06),
        team_100_early_surrendered=_maybe_edge_case(rng, 0, None, 1, 2),
        team_200_early_surrendered=_maybe_edge_case(rng, 0, None, 1, 2),
        region=_maybe_edge_case(
            rng,
            rng.choice(["kr", "euw"]),
            None,
            "",
            "  ",
            "KR",
            "kr ",
            "\tkr",
            "ÉUW",
            chance=0.3,
        ),
        source_elo=rng.choice(["gold", "master", None, ""]),
        collected_at=NOON + timedelta(days=9),
    )


def _random_players(rng: random.Random, match_id: str) -> list[dict]:
    rows = make_lineup(
        match_id, rng.choices(CHAMPIONS, k=len(SLOTS)), rng.sample(PLAYERS, len(SLOTS))
    )
    role_aliases = dict(zip(ROLES, POSITION_ALIASES)) if rng.random() < 0.03 else {}
    for row in rows:
        for metric in (
            "kills",
            "deaths",
            "assists",
            "total_damage_to_champions",
            "total_damage_taken",
        ):
            row[metric] = _maybe_edge_case(
                rng, rng.choice([0, 0, 1, 7]), None, MAX_INT32, chance=0.05
            )
        for metric in ("gold_earned", "total_minions_killed", "vision_score"):
            row[metric] = _maybe_edge_case(
                rng, rng.randrange(300), None, -MAX_INT32, chance=0.03
            )
        for spell in (1, 2):
            row[f"summoner_{spell}_id"] = _maybe_edge_case(rng, rng.randrange(4), None)
            row[f"summoner_{spell}_name"] = rng.choice(["Blink", "blink", None])
        row["champion_name"] = (
            _maybe_edge_case(rng, f"C{row['champion_id']}", None, "")
            if row["champion_id"] > 1
            else None
        )
        row["player_name"], row["player_tagline"] = rng.choices(
            ["Ana", "이름", "", None], k=2
        )
        row["puuid"] = _maybe_edge_case(
            rng, row["puuid"], *[HOT_PLAYER] * 9, None, chance=0.42
        )
        row["position"] = role_aliases.get(row["position"], row["position"])
    invalid_overrides = [{"team_id": 0}, {"position": ""}, {"position": " mid"}]
    invalid_rows = [
        {**rows[0], "puuid": None, **override} for override in invalid_overrides
    ]
    return _maybe_edge_case(rng, rows, rows[1:], rows[5:], rows + invalid_rows)


def _make_chain_and_oversized_teams() -> tuple[list[dict], list[dict]]:
    """Return match and player rows for a teammate chain (three games per adjacent pair) and for oversized teams."""
    order = [0, 5, 2, 7, 1, 6, 3, 4]
    teams = [
        [f"link{order[i]}", f"link{order[i + 1]}"]
        for i in range(len(order) - 1)
        for _ in range(3)
    ]
    teams += [[f"crowd{i}" for i in range(size)] for size in (2, 7, 9, 30)] + [
        ["crowd7", "crowd8"]
    ]
    players = [
        {
            "match_id": f"team{team_index}",
            "team_id": 200,
            "position": f"seat{slot}",
            "champion_id": 1,
            "puuid": puuid,
        }
        for team_index, team in enumerate(teams)
        for slot, puuid in enumerate(team)
    ]
    return [
        match(f"team{team_index}", team_100_win=team_index % 2)
        for team_index in range(len(teams))
    ], players


def _random_teams(rng: random.Random, match_id: str) -> list[dict]:
    return [
        {"match_id": match_id, "team_id": team_id}
        | {
            f"ban_{slot}_champion_id": rng.choice([*CHAMPIONS, 99, None, None, 0, -1])
            for slot in BAN_SLOTS
        }
        | {
            f"ban_{slot}_name": rng.choice(["Banned", "banned", None])
            for slot in BAN_SLOTS
        }
        for team_id in _maybe_edge_case(rng, [100, 200], [], [200], [0, 100, 200])
    ]


def _random_timeline(rng: random.Random, match_id: str) -> list[dict]:
    def random_metrics() -> dict:
        upper_bound = rng.choice([1, 900, 900, 9000])
        metric_columns = MATCH_TIMELINE.columns[3:]
        return {
            name: _maybe_edge_case(
                rng, rng.randrange(upper_bound), None, MAX_INT32, chance=0.01
            )
            for name in metric_columns
        }

    minutes = rng.choice(
        [range(9, 16), [10], [-1, 0, 10, 15, 4095, 4096, 4097, 9000, MAX_INT32]]
    )
    return [
        {"match_id": match_id, "minute": minute, **random_metrics()}
        for minute in minutes
    ]


def _random_events(rng: random.Random, match_id: str) -> list[dict]:
    events = [
        {
            "match_id": match_id,
            "event_type": rng.choice(
                ["CHAMPION_KILL"] * 3
                + ["MONSTER_KILL", "BUILDING_KILL"] * 2
                + ["monster_kill"]
            ),
            "timestamp_ms": _maybe_edge_case(
                rng,
                15_000 * rng.randrange(-2, 12) + rng.randrange(2),
                MAX_INT32,
                -(2**31),
            ),
            "killer_id": rng.choice([1, 2, None]),
            "killer_team_id": rng.choice([100, 100, 200, 200, 300, None]),
            "monster_type": rng.choice(["DRAGON", "BARON", "HERALD", "dragon", None]),
            "building_type": rng.choice(["TOWER", "INHIBITOR", None]),
            "team_id": rng.choice([100, 200, 0, None]),
        }
        for _ in range(rng.choice([1, 30, 60]))
    ]
    return events * rng.choice([1, 1, 3])


def _random_mastery(rng: random.Random) -> dict:
    return {
        "puuid": _random_puuid(rng),
        "champion_id": rng.choice(CHAMPIONS),
        "champion_level": rng.choice([1, 7, None]),
        "champion_points": rng.choice([None, -(2**31), 9_999, 10_000, 99_999, 100_000]),
        "last_play_time": rng.choice(
            [None, 0, 1, NOON_MS + 7, MAX_TIMESTAMP_MS, MAX_TIMESTAMP_MS + 1, 2**63 - 1]
        ),
        "updated_at": _random_timestamp(rng),
    }


def _random_rank_observation(rng: random.Random) -> dict:
    return {
        "puuid": _random_puuid(rng),
        "patch": rng.choice(["15.2", "15.10", "15.1", "015.010", "16.1"]),
        "tier": rng.choice(["gold", "GOLD", "master", None]),
        "rank": rng.choice(["I", "IV", None]),
        "lp": _maybe_edge_case(rng, rng.randrange(100), None),
        "recorded_at": _random_timestamp(rng),
    }


def _random_site_stats(rng: random.Random) -> dict:
    string_fields = {
        "champion_name": "A",
        "other_champion_name": "B",
        "role": "top",
        "other_role": "mid",
        "site_grade": "S",
    }
    string_fields |= {
        "region": "kr",
        "tier": "diamond_plus",
        "patch": rng.choice(["15.2", "15.10", "17.1"]),
    }
    return {
        name: _maybe_edge_case(rng, text, None, text.upper(), f"{text} ")
        for name, text in string_fields.items()
    } | {
        "kind": rng.choice(["champion", "synergy", "matchup", "matchup", "Matchup"]),
        "champion_id": rng.choice([1, 2, 99]),
        "other_champion_id": rng.choice([1, 2, 3, None]),
        "games_played": rng.choice([0, 10, 40, None]),
        "wins": rng.choice([0, 7, None]),
        "site_winrate": rng.choice([0.1, 0.52, None]),
        "updated_at": _random_timestamp(rng),
    }


def _corrupt_json_variants(text: str) -> list[str | None]:
    return [
        None,
        "",
        "null",
        "[]",
        text[:-1],
        f"[{text}]",
        f"{text} x",
        text + text,
        text.replace('"', "'"),
        "{}",
    ]


def _random_feed(rng: random.Random) -> list[dict]:
    def corrupt_fields(entry: dict, chance: float) -> dict:
        invalid_values = [None, "100", 7, 1.5, True, [1], {"a": 1}, 2**70]
        return {
            name: _maybe_edge_case(rng, value, *invalid_values, chance=chance)
            for name, value in entry.items()
        }

    def make_payload(match_id: str) -> dict:
        frames = [
            {"minute": minute, "team_id": team_id, "position": role}
            | {name: rng.randrange(99) for name in METRICS}
            for minute in (0, 3, 3)
            for team_id, role in rng.sample([*SLOTS, (0, "top"), (100, "TOP")], 8)
        ]
        arrays = {
            "teams": _random_teams(rng, match_id) * 2,
            "players": _random_players(rng, match_id)
            + _random_players(rng, match_id)[:4],
            "events": _random_events(rng, match_id)[:9] * 2,
            "frames": frames,
        }
        corruption_rate = rng.choice([0, 0.04])
        arrays = {
            name: [corrupt_fields(entry, corruption_rate) for entry in entries]
            for name, entries in arrays.items()
        }
        arrays = {
            name: _maybe_edge_case(rng, items, None, "none", {}, [3, None, [], *items])
            for name, items in arrays.items()
        }
        return (
            corrupt_fields(
                {**_random_match(rng, match_id), "collected_at": "ignored"}, 0.05
            )
            | arrays
        )

    match_ids = ["m1", "m2", "orphan", "new ", *(f"new{i}" for i in range(25))]
    payloads = [
        make_payload(match_id) for match_id in match_ids * 2
    ] + _corrupt_json_variants(json.dumps(make_payload("damaged")))
    payloads += [
        {"match_id": match_id, "game_creation": 1} for match_id in (None, 7, "ancient")
    ]
    return [
        make_delivery(
            0,
            payload,
            received_at=_random_timestamp(rng) or NOON,
            found_via=rng.choice(["p1", "p9", "p10", None]),
        )
        for payload in rng.sample(payloads, len(payloads))
    ]


def _random_source_rows(
    rng: random.Random, matches: list[dict], players: list[dict]
) -> list[dict]:
    numeric_cases = [
        None,
        "12",
        " +12 ",
        "1 2",
        "12.0",
        "",
        "n/a",
        "١٢",
        2.5,
        -2.5,
        1e3,
        1e300,
        40_000,
        2**31,
        True,
        [1],
        {},
    ]
    string_cases = [None, 12, 15.5, "12", "true", "[1]", False, [1], {"a": 1}]
    timestamp_cases = [
        None,
        5,
        "2025-03-09T02:30:00.5",
        "2025-02-30 00:00:00",
        "2025-01-01",
        "2025-01-01 00:00:00Z",
    ]

    def corrupt_row(row: dict) -> dict:
        corrupted = {}
        for name, value in row.items():
            edge_cases = (
                timestamp_cases
                if isinstance(value, datetime)
                else string_cases if isinstance(value, str) else numeric_cases
            )
            if rng.random() > 0.04:
                serialized = str(value) if isinstance(value, date) else value
                corrupted[name] = _maybe_edge_case(
                    rng, serialized, *edge_cases, chance=0.4 / len(row)
                )
        return corrupted | _maybe_edge_case(
            rng, {}, {"id": "anything"}, {"id": 7}, {"Match_id": "x", "zeta": None}
        )

    match_ids = [*MATCH_IDS[:8], "orphan", *(f"old{i}" for i in range(12))]
    referenced_ids = [*match_ids, "unknown"]
    tables = {
        "match_info": matches[:20]
        + [_random_match(rng, match_id) for match_id in match_ids * 2],
        "team_stats": [
            row
            for match_id in referenced_ids * 2
            for row in _random_teams(rng, match_id)
        ],
        "player_stats": players[:30]
        + [
            row
            for match_id in referenced_ids * 2
            for row in _random_players(rng, match_id)
        ],
        "match_timeline": [
            row
            for match_id in referenced_ids
            for row in _random_timeline(rng, match_id)[:2] * 2
        ],
        "match_events": [
            row
            for match_id in referenced_ids
            for row in _random_events(rng, match_id)[:3] * 2
        ],
        "collection_progress": [
            {"puuid": puuid, "processed_at": NOON}
            for puuid in [None, *PLAYERS[:20]] * 2
        ],
        "patches": [
            {"patch": patch, "release_date": day}
            for patch in ("15.2", "9.9")
            for day in ("2025-02-29", None)
        ],
        "summoners": [
            {"puuid": puuid, "player_tagline": "R1", "last_updated_at": NOON}
            for puuid in PLAYERS[20:] * 2
        ],
        "summoner_elo_history": [_random_rank_observation(rng) for _ in range(150)],
        "collector_log": [{"line": "started"}],
    }
    source_rows = [
        make_source_row(name, corrupt_row(row))
        for name, table in tables.items()
        for row in table
    ]
    source_rows += [
        make_source_row(name, text)
        for name in tables
        for text in _corrupt_json_variants('{"match_id":"m1"}')
    ]
    source_rows.append(
        make_source_row(
            "summoner_elo_history", '{"puuid": "p30", "patch" : 17.10, "lp": 1.5e1}'
        )
    )
    return [
        {**row, "row_no": index**3}
        for index, row in enumerate(rng.sample(source_rows, len(source_rows)))
    ]
