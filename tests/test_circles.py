import random
from itertools import pairwise

from kithgraph.analytics.groups import find_ego_components
from kithgraph.operators.graph import FriendGraph
from tests.networks import bidirectional_links, make_df
from tests.support import LINK_SCHEMA, index_by_first_column


def test_ego_components_of_low_degree_users_need_no_iterations(spark, stored_plans):
    chain = random.Random(1).sample(range(1, 61), 60)
    edges = [*((0, user) for user in range(1, 62)), *pairwise(chain)]
    components = find_ego_components(
        FriendGraph.from_links(make_df(spark, LINK_SCHEMA, bidirectional_links(edges)))
    )
    assert index_by_first_column(
        components.where("user_id = 0").drop("user_id")
    ) == dict.fromkeys(chain, (1, 60)) | {61: (61, 1)}
    assert len(stored_plans) <= 4
