"""Connected triad census (Holland and Leinhardt, 1976), computed without enumerating open triads.

A wedge is two edges that share a vertex. Wedge counts are derived from each user's degrees, so a hub needs
only one row. Only triangles are enumerated, and their three wedges are subtracted from the open triad counts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, explode, expr, lit, try_divide

from kithgraph.operators.graph import FriendGraph, ListGraph
from kithgraph.operators.links import PAIR_COLUMNS
from kithgraph.operators.triangles import triangles

# Wedge count per open triad type, from a user's outgoing-only, incoming-only and reciprocal degrees.
_WEDGE_COUNT_EXPRS = {
    "021D": "leaving * (leaving - 1) DIV 2",
    "021U": "entering * (entering - 1) DIV 2",
    "021C": "leaving * entering",
    "111D": "returned * entering",
    "111U": "returned * leaving",
    "201": "returned * (returned - 1) DIV 2",
}
# Maps each closed triad type to the types of its three wedges.
_WEDGES_BY_TRIAD = {
    "030T": ("021D", "021U", "021C"),
    "030C": ("021C", "021C", "021C"),
    "120D": ("021D", "111D", "111D"),
    "120U": ("021U", "111U", "111U"),
    "120C": ("021C", "111D", "111U"),
    "210": ("201", "111D", "111U"),
    "300": ("201", "201", "201"),
}
# Edge directions around a triangle are encoded as 1 (forward), -1 (backward) or 0 (reciprocal).
_CLOSED_TRIAD_EXPR = """
    CASE abs(x) + abs(y) + abs(z)
        WHEN 0 THEN '300'
        WHEN 1 THEN '210'
        WHEN 3 THEN if(abs(x + y + z) = 3, '030C', '030T')
        ELSE CASE WHEN x + y + z <> 0 THEN '120C'
                  WHEN if(x = 0, y, if(y = 0, z, x)) = 1 THEN '120U'
                  ELSE '120D' END
    END
"""


def compute_triad_census(graph: ListGraph) -> DataFrame:
    """Return ``pattern, triads, triad_share`` for each of the 13 connected triad types."""
    degrees = graph.link_counts.selectExpr(
        "lists - friend_count AS leaving",
        "listed_by - friend_count AS entering",
        "friend_count AS returned",
    )
    sum_exprs = {
        name: f"zeroifnull(sum({count_expr}))"
        for name, count_expr in _WEDGE_COUNT_EXPRS.items()
    }
    entries = ", ".join(
        f"'{name}', {sum_exprs.get(name, '0L')}"
        for name in [*_WEDGE_COUNT_EXPRS, *_WEDGES_BY_TRIAD]
    )
    wedge_counts = degrees.agg(expr(f"map({entries}) AS counts")).select(
        explode("counts").alias("pattern", "triads")
    )

    edges = graph.pairs.where("user_a <> user_b").selectExpr(
        *PAIR_COLUMNS, "int(a_lists) - int(b_lists) AS ascent"
    )
    closed_counts = (
        triangles(FriendGraph(edges), carry="ascent")
        .selectExpr(
            "if(low < mid, low_mid, -low_mid) AS x",
            "if(mid < high, mid_high, -mid_high) AS y",
            "if(high < low, low_high, -low_high) AS z",
        )
        .groupBy(expr(_CLOSED_TRIAD_EXPR).alias("closed"))
        .count()
    )
    pattern_map = create_map(
        *(
            lit(item)
            for name, wedges in _WEDGES_BY_TRIAD.items()
            for item in (name, [name, *wedges])
        )
    )
    corrections = closed_counts.withColumn(
        "pattern", explode(pattern_map[col("closed")])
    ).selectExpr("pattern", "if(pattern = closed, count, -count) AS triads")
    census = (
        wedge_counts.unionByName(corrections)
        .groupBy("pattern")
        .agg(F.sum("triads").alias("triads"))
    )
    return census.withColumn(
        "triad_share", try_divide("triads", F.sum("triads").over(Window.partitionBy()))
    )
