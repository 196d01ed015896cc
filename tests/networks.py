"""A small test network covering every edge case the table schemas allow. All data is synthetic."""

import random
from datetime import date, datetime, timedelta
from itertools import combinations, pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from kithgraph.sources.tables import SCHEMAS

FEBRUARY = datetime(2019, 2, 1)
LARGEST_ID, SMALLEST_ID = 2**63 - 1, -(2**63)

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}
_STATES = [
    "North",
    "North",
    "North",
    "South",
    "South",
    "north",
    " North",
    "Öst",
    "",
    None,
]
_BIRTH_DATES = [
    date(2000, 2, 29),
    date(1990, 2, 28),
    date(1990, 3, 1),
    date(1985, 3, 6),
    date(1985, 3, 7),
]


def arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    fields = [field.split() for field in schema.split(",")]
    return pa.table(
        {
            name: pa.array([row[index] for row in rows], _ARROW_TYPES[sql_type])
            for index, (name, sql_type) in enumerate(fields)
        }
    )


def make_df(spark, schema: str, rows: list[tuple]):
    """Create a DataFrame from flat rows, treating naive timestamps as UTC."""
    return spark.createDataFrame(arrow_table(schema, rows))


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table to the data directory as Parquet; omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def bidirectional_links(edges) -> list[tuple[int, int]]:
    return [link for a, b in edges for link in ((a, b), (b, a))]


def edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    links = _links(rng)
    users = sorted({user for link in links for user in link if user is not None})
    profiles = [
        (user, *_random_profile(rng)) for user in [*users, 900, 901] if user % 11 != 7
    ]
    profiles += [
        (user, name, "x", " 1  Elm St", "Ash", "North", "1", "x", "x", date(1970, 1, 1))
        for user, name in ((7, "Émile"), (18, "éMILE "), (902, "ÉMILE"), (29, "Emile"))
    ]
    requested_users = [*users, 0, 0, 0, 999, None]
    requests = [(0, 1)] * 20 + [
        (1, 0),
        (5, 5),
        (None, None),
        (100, 111),
        (200, 205),
        (111, 200),
    ]
    requests += rng.sample(links, 40) + [
        (rng.choice(requested_users), rng.choice(requested_users)) for _ in range(120)
    ]
    return {
        "adjacency_lines": list(enumerate(_adjacency_lines(rng, links))),
        "profile_lines": list(enumerate(_profile_lines(rng, profiles)))[::-1],
        "friend_links": [(*link, _random_listing_time(rng)) for link in links],
        "user_profiles": profiles,
        "friend_events": _random_events(rng, users, links),
        "profile_changes": _random_changes(rng, users),
        "pair_requests": [
            (request_id, *pair) for request_id, pair in enumerate(requests)
        ],
        "account_reviews": [
            (user, rng.choice([True, False, False, None]))
            for user in [*users[::3], 950]
        ],
        "known_groups": [
            (1, "interest"),
            (2, "club"),
            (3, None),
            (4, "Club"),
            (LARGEST_ID, "household"),
        ],
        "group_members": _make_memberships(users),
    }


def _make_memberships(users: list[int]) -> list[tuple]:
    members_by_group = {
        1: [*users[::2], 0, 0, None],
        2: [300, 301, 302, 6, 999],
        3: [8],
        9: [0, 1],
        None: [0, 1],
    }
    members_by_group[LARGEST_ID] = [100, 101, 102]
    return [
        (group, user, None)
        for group, members in members_by_group.items()
        for user in members
    ]


def _links(rng: random.Random) -> list[tuple]:
    non_hub_users = [*range(6, 60), -4, LARGEST_ID, SMALLEST_ID]
    edges = [
        (hub, user)
        for hub in range(6)
        for user in non_hub_users
        if rng.random() < 0.8 / (1 + hub / 2)
    ]
    edges += [(0, 1), (0, 2), (1, 2), (3, 4)]
    edges += [tuple(rng.sample(non_hub_users, 2)) for _ in range(70)]
    edges += [pair for pair in combinations(range(50, 59), 2) if rng.random() < 0.85]
    edges += pairwise([59, *range(100, 112)])
    edges += pairwise([*range(200, 209), 200])
    edges += combinations(range(300, 305), 2)
    edges += [
        (clone, user) for clone in (400, 401, 402) for user in (0, 8, 9, 10, 11, 12)
    ]
    edges += [(spoke, hub) for spoke in range(500, 530) for hub in (0, 1)] + [
        (500, 501),
        (500, 502),
    ]

    directed_links = [tuple(rng.sample(non_hub_users, 2)) for _ in range(40)] + [
        (529, 500),
        (503, 529),
    ]
    directed_links += pairwise([*range(600, 607), 600])
    directed_links += [
        (606, 610),
        (610, 611),
        (611, 612),
        (612, 610),
        (612, 613),
        (0, 200),
        (204, 300),
        (301, 6),
    ]
    links = (
        bidirectional_links(edges)
        + directed_links
        + [(user, user) for user in (0, 8, 9, 700)]
    )
    links += (
        rng.sample(links, 60)
        + [(20, 0)] * 40
        + [(None, 3), (3, None), (None, None), (701, None)]
    )
    rng.shuffle(links)
    return links


def _random_listing_time(rng: random.Random) -> datetime | None:
    if rng.random() < 0.05:
        return None
    month_start = datetime(rng.randint(2017, 2018), rng.choice([1, 6, 12]), 1)
    return month_start + timedelta(microseconds=rng.choice([-1, 0, 0, 1, 1_500_000]))


def _random_profile(rng: random.Random) -> tuple:
    birth_date = date(rng.randint(1930, 2005), rng.randint(1, 12), rng.randint(1, 28))
    return (
        rng.choice(["Ann", "Bo", "Cy:d", "Дина", "", None]),
        "x",
        rng.choice(["1 Elm St", "2 Oak\tSt", "Unit:4", None]),
        rng.choice(["Ash", "Bay", None]),
        rng.choice(_STATES),
        "1",
        "x",
        "x",
        rng.choice(
            [birth_date] * 8 + _BIRTH_DATES + [date(2019, 3, 1), date(2030, 1, 1), None]
        ),
    )


def _adjacency_lines(rng: random.Random, links: list[tuple]) -> list[str]:
    adjacency_lists: dict[tuple, list[str]] = {}
    for user, friend in links:
        id_format = rng.choice(["{}"] * 6 + [" {} ", "+{}", "00{}"])
        adjacency_lists.setdefault((user, rng.random() < 0.2), []).append(
            id_format.format(friend)
        )
    suffixes = ["", "", ",", ",,\t\t"]
    lines = [
        f"{user}\t{','.join(ids)}{rng.choice(suffixes)}"
        for (user, _), ids in adjacency_lists.items()
    ]
    # Deliberately corrupted lines.
    lines += [
        "user\tfriends",
        "",
        " \t",
        "800",
        "801\t",
        "802\t,",
        "803\t1\t2",
        "\t1,2",
        "804\t,1",
        "x",
    ]
    lines += [
        "805\t1,NULL,12x,12.0,,99999999999999999999,１２,2",
        "806\t ",
        "0\t1",
        "1\t0",
        "0\t1",
    ]
    rng.shuffle(lines)
    return lines


def _profile_lines(rng: random.Random, profiles: list[tuple]) -> list[str]:
    duplicate_id_profiles = [(row[0], *_random_profile(rng)) for row in profiles[::4]]
    lines = []
    for user, *text_fields, birth_date in profiles + duplicate_id_profiles:
        formatted_date = (
            f"{birth_date.month}/{birth_date.day}/{birth_date.year}"
            if birth_date
            else ""
        )
        lines.append(
            ",".join(
                [str(user), *(field or "" for field in text_fields), formatted_date]
            )
        )
    # Deliberately corrupted lines.
    dates = [
        "2/30/1990",
        "1990-04-02",
        "4/2/90",
        " 4/2/1990",
        "02/05/1985,,",
        "13/1/1990",
        "1/1/1990,x",
    ]
    lines += [
        f" 0{user},Di,x,4 Fir St,Bay,South,1,x,x,{raw_date}"
        for user, raw_date in enumerate(dates, 30)
    ]
    return [
        "id,name,a,street,city,state,b,c,d,born",
        *lines,
        "",
        "40,Eli",
        '41,"A,B",x,s,c,t,1,x,x,1/1/1990',
    ]


def _add_ids_and_arrival_times(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Add an ID and arrival time to rows ending in an event time, and duplicate some to simulate redelivery."""
    day = timedelta(hours=24)
    delays = [timedelta(seconds=1)] * 8 + [
        day,
        -day,
        day + timedelta(microseconds=1),
        6 * day,
        -1.2 * day,
    ]
    rows_with_arrival = [
        (*row, (row[-1] or FEBRUARY) + rng.choice(delays)) for row in rows
    ]
    events = [
        (event_id, *row)
        for event_id, row in enumerate(
            sorted(rows_with_arrival, key=lambda row: row[-1])
        )
    ]
    return events + rng.sample(events, len(events) // 8)


def _random_timestamp(rng: random.Random) -> datetime:
    return FEBRUARY + timedelta(
        hours=6 * rng.randrange(24), microseconds=rng.choice([0, 0, 0, -1])
    )


def _random_events(
    rng: random.Random, users: list[int], links: list[tuple]
) -> list[tuple]:
    changed_links = rng.sample(links, 120) + [
        (rng.choice(users), rng.choice(users)) for _ in range(60)
    ]
    changed_links += [
        (user, 0) for user in rng.sample(users, 30)
    ] + bidirectional_links([(8, 9)] * 25 + [(1, 905)] * 3)
    event_types = ["add"] * 10 + ["remove"] * 8 + ["ADD", "add ", "block", None]
    rows = [
        (*link, rng.choice(event_types), _random_timestamp(rng))
        for link in changed_links
    ]
    rows += [
        (9, 9, "add", FEBRUARY),
        (9, 10, "add", None),
        (700, 700, "remove", FEBRUARY),
    ]
    rows += [(111, 110, "remove", FEBRUARY)]
    for spammer, gap_seconds in ((31, 300), (32, 301)):
        event_time = FEBRUARY + timedelta(days=2)
        for i in range(48):
            event_time += timedelta(
                seconds=gap_seconds if i == 24 else rng.choice([0, 100, 300])
            )
            rows.append((spammer, users[i % 44], "add", event_time))
    return _add_ids_and_arrival_times(rng, rows)


def _random_changes(rng: random.Random, users: list[int]) -> list[tuple]:
    rows = []
    for user in (
        [rng.choice([*users[:40], 910, 911, None]) for _ in range(110)]
        + [8] * 45
        + [0] * 4
    ):
        change_type = rng.choice(
            ["upsert"] * 8 + ["delete"] * 3 + ["DELETE", "verify", None]
        )
        fields = (
            (None,) * 9
            if change_type == "delete"
            else _random_profile(random.Random(rng.randrange(5)))
        )
        rows.append(
            (
                user,
                change_type,
                *fields,
                _random_timestamp(rng) if rng.random() < 0.97 else None,
            )
        )
    deleted_at = FEBRUARY + timedelta(days=9)
    rows += [(user, "delete", *(None,) * 9, deleted_at) for user in (1, 3, 9, 701, 999)]
    return _add_ids_and_arrival_times(rng, rows)
