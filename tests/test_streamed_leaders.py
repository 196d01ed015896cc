from kithgraph.streaming.lists import MutualCountStream
from tests.networks import make_df
from tests.support import to_multiset


def test_pairs_with_increased_counts_are_limited_to_top_k_before_reranking(
    spark, tmp_path, monkeypatch
):
    job = MutualCountStream(spark, str(tmp_path / "inbox"), str(tmp_path / "job"), k=2)
    plans = []
    original_merge = job.top_pairs.merge

    def merge_spy(df, batch_id):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_merge(df, batch_id)

    monkeypatch.setattr(job.top_pairs, "merge", merge_spy)
    job.apply(
        make_df(spark, "line STRING", [("1\t2,3",), ("2\t1,3",), ("3\t1,2",)]), "first"
    )
    job.apply(make_df(spark, "line STRING", [("2\t4",), ("3\t4",)]), "second")
    assert to_multiset(job.top_pairs.read()) == {(1, 2, 3, 2): 1, (2, 1, 2, 1): 1}
    assert "TakeOrderedAndProject" in plans[-1].partition("partial_max(")[2]
