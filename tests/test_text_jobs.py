"""Tests for the text jobs on a small graph with hand-computed results. Names and addresses are fictitious."""

from datetime import date

import pytest

import kithgraph
from kithgraph.cli import main
from kithgraph.jobs import report_run, reports
from kithgraph.jobs.quality import quarantine_lines
from kithgraph.jobs.report_run import ReportRunError, read_reports, run_reports
from kithgraph.jobs.transfer import export_symmetric_lists
from kithgraph.sources.exports import read_lines
from tests.networks import make_df
from tests.support import (
    LINK_SCHEMA,
    index_by_first_column,
    configured,
    read_folder_lines,
    write_text_file,
    to_tuples,
)

AS_OF_DATE = date(2019, 2, 28)
ADJACENCY = ["1\t2,3,4,10", "2\t1,3,10", "3\t1,2", "4\t1,5", "5\t4", "6\t", "10\t1,2"]
PROFILES = [
    "1,Ada,x,1 Elm St,Austin,Texas,x,x,x,2/28/1990",
    "2,Ben,x,2 Oak St,Reno,Nevada,x,x,x,3/1/1990",
    "3,Cy,x,3 Ash St,Salem,Oregon,x,x,x,2/29/2000",
    "4,Di,x,4 Fir St,Tampa,Florida,x,x,x,12/31/1950",
    "5,Eli,x,5 Bay St,Akron,Ohio,x,x,x,1/1/1940",
    "6,Flo,x,6 Yew St,Provo,Utah,x,x,x,7/4/1976",
    "10,Gus,x,10 Gum St,Fargo,North Dakota,x,x,x,02/05/1985",
]
MUTUAL_FRIENDS = [
    "1,10\t2",
    "1,2\t3,10",
    "1,3\t2",
    "1,4\t",
    "2,10\t1",
    "2,3\t1",
    "4,5\t",
]
TOP_PAIRS = ["1,2\t2", "1,3\t1", "1,10\t1", "2,3\t1", "2,10\t1", "1,4\t0", "4,5\t0"]
PAIR_PROFILES = ["1,2\t[Cy:Oregon,Gus:North Dakota]"]
TOP_USERS = [
    "\tEli,5 Bay St,Akron,Ohio,68.0",
    "\tDi,4 Fir St,Tampa,Florida,29.0",
    "\tCy,3 Ash St,Salem,Oregon,28.0",
    "\tGus,10 Gum St,Fargo,North Dakota,28.0",
    "\tAda,1 Elm St,Austin,Texas,18.0",
    "\tBen,2 Oak St,Reno,Nevada,18.0",
]


@pytest.fixture
def adjacency(tmp_path):
    return write_text_file(tmp_path / "adjacency.txt", *ADJACENCY)


@pytest.fixture
def profiles(tmp_path):
    return write_text_file(tmp_path / "profiles.txt", *PROFILES)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def test_mutual_friends(spark, adjacency, output):
    assert reports.write_mutual_friends(spark, adjacency, output) == len(MUTUAL_FRIENDS)
    assert sorted(read_folder_lines(output)) == MUTUAL_FRIENDS


def test_top_pairs_truncates_ties_at_k_and_writes_all_counts(spark, adjacency, output):
    reports.write_top_pairs(spark, adjacency, f"{output}/counts", f"{output}/top", k=3)
    assert read_folder_lines(f"{output}/top") == TOP_PAIRS[:3]
    assert sorted(read_folder_lines(f"{output}/counts")) == sorted(TOP_PAIRS)


@pytest.mark.parametrize(
    ("pair", "lines"),
    [
        ((1, 2), PAIR_PROFILES),
        ((2, 1), PAIR_PROFILES),
        ((1, 4), []),
        ((3, 10), []),
        ((1, 1), []),
    ],
)
def test_pair_profiles(spark, adjacency, profiles, output, pair, lines):
    assert reports.write_pair_profiles(
        spark, *pair, adjacency, profiles, output
    ) == len(lines)
    assert read_folder_lines(output) == lines


def test_top_users(spark, adjacency, profiles, output):
    reports.write_top_users(
        spark, adjacency, profiles, f"{output}/ages", f"{output}/top", AS_OF_DATE
    )
    assert read_folder_lines(f"{output}/top") == TOP_USERS
    assert {"6\t", "5" + TOP_USERS[0]} <= set(read_folder_lines(f"{output}/ages"))


@pytest.mark.parametrize(
    ("lines", "expected"),
    [
        (["1\t2,3", "2\t3", "3\t1,2"], {(1, 2, ()), (1, 3, (2,)), (2, 3, ())}),
        (["1\t2,3,3", "2\t1"], {(1, 2, ()), (1, 3, ())}),
        (["1\t1,2", "2\t1"], {(1, 1, ()), (1, 2, (1,))}),
        (["7", "7\t", "7\t1\t2", "", "8\t,"], set()),
    ],
    ids=["one-way", "repeated entry", "self link", "skipped lines"],
)
def test_mutual_friends_edge_cases(spark, tmp_path, lines, expected):
    adjacency_df = kithgraph.read_adjacency(
        spark, write_text_file(tmp_path / "lists.txt", *lines)
    )
    assert (
        set(to_tuples(kithgraph.mutual_friends(kithgraph.friend_arcs(adjacency_df))))
        == expected
    )


def test_read_adjacency_merges_lines_per_user_and_drops_invalid_ids(spark, tmp_path):
    lines = ["1\t4,+2,", " 001 \t3, 2,7.0,x\t", "6\t,", "x\t1"]
    path = write_text_file(tmp_path / "lists.txt", *lines)
    assert index_by_first_column(kithgraph.read_adjacency(spark, path, "drop")) == {
        1: (2, 3, 4),
        6: (),
    }


def test_friends_of_unknown_age_are_ignored(spark, profiles):
    links = make_df(spark, LINK_SCHEMA, [(1, 99), (1, 4), (2, 99), (98, 5)])
    ranked = kithgraph.top_users_by_min_friend_age(
        links, kithgraph.read_profiles(spark, profiles), AS_OF_DATE
    )
    assert to_tuples(ranked) == [(1, 1, "Ada", "1 Elm St", "Austin", "Texas", 68)]


def test_read_profiles_keeps_last_record_across_files_and_splits(spark, tmp_path):
    for file_name, line_count in (("a", 50), ("b", 400), ("c", 90)):
        lines = (
            f"{n % 3},{file_name}{n},x,s,c,t,x,x,x,2/30/1990" for n in range(line_count)
        )
        write_text_file(tmp_path / "profiles" / file_name, *lines)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        profiles_df = kithgraph.read_profiles(spark, str(tmp_path / "profiles"))
        actual = index_by_first_column(
            profiles_df.select("user_id", "first_name", "birth_date")
        )
    assert actual == {0: ("c87", None), 1: ("c88", None), 2: ("c89", None)}


@pytest.mark.parametrize(
    "line", ["1\t2,x", "x\t2", "1\t2,,3", "1\t99999999999999999999"]
)
def test_strict_mode_fails_before_anything_is_written(spark, tmp_path, line):
    path = write_text_file(tmp_path / "lists.txt", *ADJACENCY, line)
    with pytest.raises(kithgraph.BadIdError):
        reports.write_top_pairs(
            spark, path, str(tmp_path / "counts"), str(tmp_path / "top")
        )
    assert [entry.name for entry in tmp_path.iterdir()] == ["lists.txt"]


def test_jobs_fail_if_output_exists(spark, adjacency, profiles, tmp_path, output):
    existing_dir = str(tmp_path)
    for job in (
        lambda: reports.write_mutual_friends(spark, adjacency, existing_dir),
        lambda: reports.write_top_pairs(spark, adjacency, output, existing_dir),
        lambda: reports.write_pair_profiles(
            spark, 1, 2, adjacency, profiles, existing_dir
        ),
        lambda: reports.write_top_users(
            spark, adjacency, profiles, output, existing_dir
        ),
        lambda: export_symmetric_lists(
            make_df(spark, LINK_SCHEMA, [(1, 2)]), existing_dir
        ),
    ):
        with pytest.raises(FileExistsError):
            job()


def test_ranking_rejects_partially_written_counts(spark, tmp_path):
    write_text_file(tmp_path / "counts" / "part-00000", "1,2\t5")
    with pytest.raises(FileNotFoundError):
        reports.rank_saved_pairs(spark, str(tmp_path / "counts"))


@pytest.mark.parametrize(
    ("layout", "lines"),
    [
        ("pair_list", MUTUAL_FRIENDS),
        ("pair_count", TOP_PAIRS),
        ("pair_labels", PAIR_PROFILES),
        ("user_min_age", ["6\t", "-7\t,Unit:4\tB,,,-1.0"]),
        ("ranked_user", TOP_USERS),
    ],
)
def test_result_layouts_round_trip(spark, tmp_path, output, layout, lines):
    parsed_df = kithgraph.read_result(
        spark, write_text_file(tmp_path / "saved.txt", *lines), layout
    )
    kithgraph.write_result(parsed_df, output, layout)
    assert read_folder_lines(output) == lines


def test_quarantine_counts_reconcile(spark, adjacency, tmp_path, output):
    profiles_path = write_text_file(tmp_path / "faulty.txt", *PROFILES, "", "1,Ada")
    invalid_df, counts = quarantine_lines(
        read_lines(spark, adjacency), read_lines(spark, profiles_path), output
    )
    assert counts == {"adjacency": (7, 6, 1), "profile": (9, 7, 2)}
    expected = {"6\t": "no_friends", "": "blank", "1,Ada": "field_count"}
    assert index_by_first_column(invalid_df.select("line", "fault")) == expected


def test_restart_skips_completed_reports_and_rewrites_partial_output(
    spark, adjacency, profiles, tmp_path
):
    root = tmp_path / "run"
    run_args = (spark, adjacency, profiles, 2, 1, str(root), AS_OF_DATE)
    assert run_reports(*run_args, max_reports=1)[report_run.TOP_PAIRS] == "postponed"
    original_mtimes = {
        path: path.stat().st_mtime_ns
        for path in (root / report_run.MUTUAL_FRIENDS).iterdir()
    }
    write_text_file(root / report_run.TOP_PAIRS / "part-00000", "8,9\t99")

    outcomes = run_reports(*run_args)
    assert [outcomes[report] for report in report_run.REPORTS] == [
        "kept",
        "written",
        "written",
        "written",
    ]
    assert {
        path: path.stat().st_mtime_ns for path in original_mtimes
    } == original_mtimes
    unranked = [(0, line) for line in MUTUAL_FRIENDS + PAIR_PROFILES]
    ranked = [*enumerate(TOP_PAIRS, 1), *enumerate(TOP_USERS, 1)]
    assert sorted(to_tuples(read_reports(spark, str(root)).drop("report"))) == sorted(
        unranked + ranked
    )
    with pytest.raises(ValueError, match="other parameters"):
        run_reports(spark, adjacency, profiles, 1, 3, str(root), AS_OF_DATE)


def test_failed_stage_blocks_only_downstream_reports(
    spark, adjacency, tmp_path, output
):
    profiles_path = write_text_file(
        tmp_path / "profiles.txt", *PROFILES, "x" + PROFILES[0]
    )
    with pytest.raises(ReportRunError) as exc_info:
        run_reports(spark, adjacency, profiles_path, 1, 2, output, AS_OF_DATE)
    outcomes = exc_info.value.outcomes
    assert outcomes[report_run.PROFILES] == "failed"
    assert [outcomes[report] for report in report_run.REPORTS] == [
        "written",
        "written",
        "blocked",
        "blocked",
    ]

    run_reports(spark, adjacency, profiles_path, 1, 2, output, on_bad_id="drop")
    assert read_folder_lines(f"{output}/{report_run.TOP_USERS}") == TOP_USERS


@pytest.mark.usefixtures("spark")
def test_cli_returns_success_and_failure_exit_codes(adjacency, profiles, output):
    output_dirs = [f"{output}/ages", f"{output}/top"]
    command = [
        "top-users",
        adjacency,
        profiles,
        *output_dirs,
        "--as-of",
        "2019-02-28",
        "--k",
        "2",
    ]
    assert main(command) == 0
    assert read_folder_lines(f"{output}/top") == TOP_USERS[:2]
    assert main(command) == 1


def test_reports_accept_adjacency_lists_directly(spark, adjacency, profiles):
    adjacency_df = kithgraph.read_adjacency(spark, adjacency)
    profiles_df = kithgraph.read_profiles(spark, profiles)
    assert (1, 2, (3, 10)) in to_tuples(kithgraph.mutual_friends(adjacency_df))
    assert to_tuples(kithgraph.top_mutual_pairs(adjacency_df, k=1)) == [(1, 1, 2, 2)]
    assert kithgraph.mutual_friend_profiles(
        adjacency_df, profiles_df, 2, 1
    ).first().friends[0] == (3, "Cy", "Oregon")
    assert (
        kithgraph.top_users_by_min_friend_age(adjacency_df, profiles_df, AS_OF_DATE)
        .first()
        .min_friend_age
        == 68
    )


def test_cli_runs_named_query_with_conf_overrides(spark, odd_dir, output):
    codec_key = "spark.sql.parquet.compression.codec"
    with configured(spark, {codec_key: "snappy"}):
        assert (
            main(
                [
                    "query",
                    "top_mutual_pairs",
                    odd_dir,
                    output,
                    "--conf",
                    f"{codec_key}=gzip",
                ]
            )
            == 0
        )
    output_df = spark.read.parquet(output)
    assert output_df.count() == 10 and all(
        file.endswith(".gz.parquet") for file in output_df.inputFiles()
    )
