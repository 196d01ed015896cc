"""Tests for queries on a six-user graph with hand-computed results. Names and places are fictitious.

Users 1, 2 and 3 form a triangle, and so do 2, 3 and 4. User 5 has a reciprocal link with 4 only. Users 5 and 6
have one-way links to 2.
"""

import math
from collections import Counter
from datetime import date, datetime
from hashlib import sha256

import pytest

from kithgraph.cli import main, discover_queries
from kithgraph.jobs.release import read_release, write_release
from kithgraph.sources.tables import table_path
from tests.networks import bidirectional_links, write_tables
from tests.support import (
    to_multiset,
    index_by_first_column,
    read_folder_lines,
    to_tuples,
)

QUERIES = discover_queries()
FRIENDSHIP_YEARS = {
    (1, 2): 2016,
    (1, 3): 2016,
    (2, 3): 2017,
    (2, 4): 2017,
    (3, 4): 2018,
    (4, 5): 2018,
}


def day(day_of_month: int) -> datetime:
    return datetime(2019, 2, day_of_month)


def profile(first_name: str, state: str, birth_year: int) -> tuple:
    return (
        first_name,
        "x",
        "1 Elm St",
        "Ash",
        state,
        "x",
        "x",
        "x",
        date(birth_year, 1, 1),
    )


def round_significant(value: float) -> float:
    return float(f"{value:.9g}")


LINKS = [
    (*link, datetime(year, 6, 1))
    for pair, year in FRIENDSHIP_YEARS.items()
    for link in bidirectional_links([pair])
]
EDITS = [
    (1, 2, "remove", 2),
    (1, 2, "add", 6),
    (6, 1, "add", 4),
    (1, 5, "add", 3),
    (2, 5, "add", 6),
]
TABLES = {
    "friend_links": [*LINKS, (5, 2, None), (6, 2, None)],
    "user_profiles": [
        (1, *profile("Ann", "North", 1990)),
        (2, *profile("Bo", "North", 1990)),
        (3, *profile("Cy\nril", "North", 1990)),
        (4, *profile("Di", "South", 1990)),
        (6, *profile(" ANN", "north", 1990)),
    ],
    "friend_events": [
        (event_id, *edit, day(event_day), day(9))
        for event_id, (*edit, event_day) in enumerate(EDITS)
    ],
    "profile_changes": [
        (1, 1, "upsert", *profile("Ann", "South", 1950), day(5), day(9)),
        (2, 1, "upsert", *profile("Anna", "South", 1950), day(7), day(9)),
        (3, 4, "delete", *[None] * 9, day(8), day(9)),
    ],
    "pair_requests": [(1, 4, 1), (2, 5, 2), (3, 1, 2), (4, 1, 99), (5, 3, 3)],
    "account_reviews": [(6, True), (2, False)],
    "known_groups": [(7, "club"), (8, None)],
    "group_members": [(7, user, None) for user in (1, 2, 3, 3, 5)],
}
EXPECTED_RESULTS = {
    "address_history": [
        (1, 1, "1 Elm St", "Ash", "North", None, day(5)),
        (1, 2, "1 Elm St", "Ash", "South", day(5), None),
        (2, 1, "1 Elm St", "Ash", "North", None, None),
        (3, 1, "1 Elm St", "Ash", "North", None, None),
        (4, 1, "1 Elm St", "Ash", "South", None, day(8)),
        (6, 1, "1 Elm St", "Ash", "north", None, None),
    ],
    "link_history": [
        *(
            (user, friend, 1, ts, day(2) if (user, friend) == (1, 2) else None)
            for user, friend, ts in LINKS
        ),
        (1, 2, 2, day(6), None),
        (1, 5, 1, day(3), None),
        (2, 5, 1, day(6), None),
        (5, 2, 1, None, None),
        (6, 1, 1, day(4), None),
        (6, 2, 1, None, None),
    ],
    "edits_by_state_as_of": [
        ("North", "North", 0, 1),
        ("South", "North", 1, 0),
        ("north", "North", 1, 0),
        ("North", None, 2, 0),
    ],
    "triadic_closure": [
        (2016, 0, 2, 1.0),
        (2017, 0, 1, 0.5),
        (2017, 1, 1, 0.5),
        (2018, 0, 1, 0.5),
        (2018, 1, 1, 0.5),
    ],
    "network_assortativity": [
        ("friend_count", 6, round_significant(-2 / 7)),
        ("age", 5, None),
        ("state", 5, -0.25),
    ],
    "pair_link_scores": [
        (1, 2, round_significant(2 / 3), round_significant(2 / math.log(3)), 6),
        (2, 1, round_significant(1 / 3), round_significant(1 / math.log(3)), 3),
        (3, 1, 0.25, round_significant(1 / math.log(3)), 6),
        (4, 0, 0.0, 0.0, 0),
    ],
    "duplicate_profiles": [(6, 1, 1, 1)],
    "pending_requests": [(2, 1, 5, 1), (2, 2, 6, 0)],
    "best_introducers": [(1, 2, 1), (2, 4, 0)],
    "friend_suggestions": [(1, 1, 4, 2), (4, 1, 1, 2)],
    "two_hop_reach": [(1, 2, 1), (2, 3, 1), (3, 3, 1), (4, 3, 1), (5, 1, 2)],
    "campaign_seeds": [(1, 2, 6, 6, 6, 1.0)],
    "exposure_trace": [(1, day(4), 6), (2, day(6), 1), (5, day(6), 2)],
}


@pytest.fixture(scope="module")
def small_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("small"), TABLES)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_matches_expected_result(spark, small_dir, name):
    assert to_multiset(QUERIES[name](spark, small_dir)) == Counter(
        EXPECTED_RESULTS[name]
    )


def test_triad_census(spark, small_dir):
    census = index_by_first_column(
        QUERIES["link_triad_census"](spark, small_dir).drop("triad_share")
    )
    assert len(census) == 13
    assert +Counter(census) == {"021U": 1, "111D": 5, "201": 3, "210": 1, "300": 2}


def test_rollup_returns_grand_total_for_empty_input(spark, tmp_path):
    assert to_tuples(QUERIES["place_rollup"](spark, write_tables(tmp_path, {}))) == [
        ("all", None, None, 0, 0, None, None, None)
    ]


def test_month_end_command_writes_reports_and_rejects_rerun(spark, small_dir, tmp_path):
    table_names = ("friend_links", "friend_events", "user_profiles", "profile_changes")
    output = tmp_path / "closed"
    command = [
        "month-end",
        *(table_path(small_dir, name) for name in table_names),
        "2",
        "1",
        str(output),
    ]
    assert main([*command, "--as-of", "2019-02-28"]) == 0
    adjacency_lists = index_by_first_column(spark.read.parquet(str(output / "lists")))
    assert adjacency_lists == {
        1: (2, 3, 5),
        2: (1, 3, 5),
        3: (1, 2),
        5: (2,),
        6: (1, 2),
    }
    assert read_folder_lines(output / "pair_friend_profiles_job") == [
        "1,2\t[Cy ril:North]"
    ]
    assert read_folder_lines(output / "top_mutual_pairs_job")[0] == "1,2\t2"
    assert (
        read_folder_lines(output / "top_youngest_friend_age_job")[0]
        == "\tAnna,1 Elm St,Ash,South,29.0"
    )
    assert main(command) == 1


def test_release_pseudonymizes_reversibly_and_suppresses_rare_profiles(
    spark, small_dir, tmp_path
):
    input_paths = table_path(small_dir, "friend_links"), table_path(
        small_dir, "user_profiles"
    )
    output = str(tmp_path / "release")
    key_output = str(tmp_path / "key")
    # Dummy secret, used only in this test.
    with pytest.raises(ValueError, match="outside"):
        write_release(spark, *input_paths, "made-up:", output, f"{output}/key")
    assert (
        write_release(spark, *input_paths, "made-up:", output, key_output, min_class=3)
        == 6
    )

    users = sorted(
        range(1, 7), key=lambda user: sha256(f"made-up:{user}".encode()).hexdigest()
    )
    assert index_by_first_column(spark.read.parquet(key_output)) == {
        user: alias for alias, user in enumerate(users)
    }
    assert {
        (users[src], users[dst], *attrs)
        for src, dst, *attrs in to_tuples(read_release(spark, output))
    } == {
        (user, friend, *(("North", 1990) if user <= 3 else (None, None)))
        for user, friend, _ in TABLES["friend_links"]
    }
    with pytest.raises(FileExistsError):
        write_release(spark, *input_paths, "made-up:", output, key_output)
