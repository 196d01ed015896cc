import random
from collections import Counter

from kithgraph.operators import list_blocks
from kithgraph.operators.incremental import affected_pairs, recompute_mutual_counts
from kithgraph.sources.merge_table import DELETED, MergeTable
from tests.networks import make_df
from tests.support import LINK_SCHEMA, to_multiset, physical_plan, to_tuples


def test_affected_pairs_are_found_and_recomputed_without_a_join(
    spark, as_if_large, stored_plans, monkeypatch
):
    monkeypatch.setattr(list_blocks, "_PROBES_PER_BLOCK", 50)
    rng = random.Random(1)
    users = [rng.getrandbits(64) - 2**63 for _ in range(30)]
    links = [(rng.choice(users), rng.choice(users)) for _ in range(200)]
    links += [
        link
        for hub in users[:2]
        for user in users[:24]
        for link in ((hub, user), (user, hub))
    ]
    changes = [*set(links[::9]), (users[0], users[1]), (users[5], 7), (8, users[0])]
    lists = {
        user: {friend for source, friend in links if source == user}
        for user in [*users, 7, 8]
    }
    links_df = make_df(spark, LINK_SCHEMA, [*links, (None, 7), (7, None)])

    pairs = affected_pairs(make_df(spark, LINK_SCHEMA, changes), links_df, links_df)
    indirect_pairs = [
        (user, other)
        for user, friend in changes
        for other in lists[user]
        if (other, friend) in links + changes
    ]
    expected = {tuple(sorted(pair)) for pair in changes + indirect_pairs}
    assert to_multiset(pairs) == Counter(expected)

    linked_pairs = [(a, b) for a, b in expected if b in lists[a] or a in lists[b]]
    flagged_pairs = [
        (a, b, a != b and b in lists[a] and a in lists[b]) for a, b in linked_pairs
    ]
    assert to_multiset(recompute_mutual_counts(links_df, pairs)) == Counter(
        (a, b, is_reciprocal, is_reciprocal * len(lists[a] & lists[b]))
        for a, b, is_reciprocal in flagged_pairs
    )
    assert not any("Join" in plan for plan in stored_plans)


def test_written_keys_minus_deleted_keys_match_live_rows(spark, tmp_path, capsys):
    table = MergeTable(
        spark, str(tmp_path), "id BIGINT, version BIGINT", "id", ["version"]
    )
    change_schema = f"id BIGINT, version BIGINT, {DELETED} BOOLEAN"
    lookup_keys = spark.range(9)
    table.create(spark.range(5))
    table.merge(
        make_df(spark, change_schema, [(1, 5, True), (2, 5, False), (3, 5, True)]),
        "first",
    )
    table.compact()
    table.merge(
        make_df(
            spark,
            change_schema,
            [(1, 4, False), (2, 4, True), (3, 6, False), (4, 1, True)],
        ),
        "late",
    )

    assert "Exchange" not in physical_plan(
        table.written_keys(lookup_keys), capsys
    ).replace("BroadcastExchange", "")
    live_keys = set(to_tuples(table.written_keys(lookup_keys))) - set(
        to_tuples(table.deleted_keys(lookup_keys))
    )
    assert live_keys == {(0,), (2,), (3,)} == set(to_tuples(table.read().select("id")))
