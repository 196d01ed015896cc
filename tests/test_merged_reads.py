from datetime import datetime

from kithgraph.jobs.stores import LinkStore
from kithgraph.sources.tables import SCHEMAS
from tests.support import LINK_SCHEMA, to_multiset, physical_plan


def test_read_merged_skips_initial_snapshot_rows(spark, tmp_path, capsys):
    earlier = datetime(2019, 1, 1)
    later = datetime(2019, 1, 2)
    store = LinkStore(spark, str(tmp_path))
    store.open(
        spark.createDataFrame(
            [(1, 2, None), (1, 3, None), (1, 4, None)], SCHEMAS["friend_links"]
        )
    )
    store.merge(
        spark.createDataFrame(
            [(1, 1, 2, "remove", later, later)], SCHEMAS["friend_events"]
        ),
        "first",
    )
    store.table.compact()
    add_events = [(2, 1, 2, "add", earlier, later), (3, 1, 3, "add", earlier, later)]
    store.merge(spark.createDataFrame(add_events, SCHEMAS["friend_events"]), "second")

    changed_keys = spark.createDataFrame([(1, 2), (1, 3)], LINK_SCHEMA)
    actual = store.table.read_merged(changed_keys)
    assert "IsNotNull(event_at)" in physical_plan(actual, capsys)
    assert [row[:2] for row in actual.collect()] == [(1, 3)]
    assert to_multiset(actual) == to_multiset(store.table.read(changed_keys))
