"""Sample contingency tables with fixed margins, using a tree of hypergeometric splits in DataFrame functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    col,
    collect_list,
    explode_outer,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from kithgraph.llm.records import bind

# Beyond this many standard deviations from the mean, probabilities are below double precision.
_MAX_STD_DEVIATIONS = 9
_LEVELS_PER_STAGE = 6


def allocate_shard_quotas(quotas: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Split ``stream, blocks`` quotas into ``shard, stream, first, blocks`` rows. Streams are numbered from 0.

    Every stream's quota is met exactly, and shard totals differ by at most one block. Subject to these
    margins, the counts are distributed as in a random permutation of all blocks. ``first`` is the shard's
    starting offset into the stream's draws, so shards never overlap. Each tree node is a row with one
    count per stream, and bisects its shard range using one multivariate hypergeometric sample.
    """
    counts = sort_array(collect_list(struct("stream", "blocks")))["blocks"]
    nodes = quotas.agg(
        counts.alias("counts"), zeroifnull(F.sum("blocks")).alias("total")
    ).selectExpr(
        "total",
        "0 AS low",
        f"{num_shards} AS high",
        "counts",
        "transform(counts, _ -> 0L) AS firsts",
    )
    for level in range((num_shards - 1).bit_length()):
        if level and level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(2**level, "low")
        nodes = _bisect_shard_ranges(nodes, num_shards, seed)
    leaves = nodes.selectExpr(
        "low AS shard", "posexplode(arrays_zip(firsts, counts)) AS (stream, own)"
    )
    return leaves.selectExpr(
        "shard", "stream", "own.firsts AS first", "own.counts AS blocks"
    ).where("blocks > 0")


def _bisect_shard_ranges(nodes: DataFrame, num_shards: int, seed: int) -> DataFrame:
    def capacity(end: str) -> Column:
        return expr(f"total * {end} div {num_shards} - total * low div {num_shards}")

    node_seed = xxhash64(lit(seed), "low", "high")
    sample = sample_multivariate_hypergeometric(
        col("counts"), capacity("high"), capacity("middle"), node_seed
    )
    # Explode a one-element array so the optimizer does not recompute the sample for every reference.
    with_midpoint = nodes.withColumn("middle", expr("int((low + high) div 2)"))
    children = with_midpoint.withColumn(
        "drawn", explode_outer(array(sample))
    ).selectExpr(
        "total",
        """inline(array(
            struct(low, middle AS high, drawn AS counts, firsts),
            struct(
                middle AS low,
                high,
                zip_with(counts, drawn, (count, taken) -> count - taken) AS counts,
                zip_with(firsts, drawn, (first, taken) -> first + taken) AS firsts
            )
        ))""",
    )
    return children.where("low < high")


def sample_multivariate_hypergeometric(
    counts: Column, population: Column, draws: Column, seed: Column
) -> Column:
    """Sample per-category counts for ``draws`` items drawn without replacement from categories of size ``counts``."""

    def make_state(
        remaining_population: Column, remaining_draws: Column, sampled: Column
    ) -> Column:
        return struct(
            remaining_population.alias("left"),
            remaining_draws.alias("wanted"),
            sampled.alias("drawn"),
        )

    def sample_next(state: Column, count: Column) -> Column:
        category_seed = xxhash64(seed, size(state["drawn"]))
        return bind(
            sample_hypergeometric(state["left"], count, state["wanted"], category_seed),
            lambda k: make_state(
                state["left"] - count,
                state["wanted"] - k,
                array_append(state["drawn"], k),
            ),
        )

    return aggregate(
        counts,
        make_state(population, draws, array().cast("array<bigint>")),
        sample_next,
    )["drawn"]


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of a population's ``successes`` are among ``draws`` items drawn without replacement.

    Makes one pass over the outcomes, deriving each weight from the previous one, and selects an outcome by
    weighted reservoir sampling. The number of outcomes scanned grows with the square root of the counts.
    """
    mean = successes.cast("double") * draws / greatest(population, lit(1))
    excess_failures = population - successes - draws
    failure_fraction = 1 - successes / greatest(population, lit(1))
    variance = (
        mean
        * failure_fraction
        * (population - draws)
        / greatest(population - 1, lit(1))
    )
    max_deviation = _MAX_STD_DEVIATIONS * (sqrt(variance) + 1)
    min_k = greatest(lit(0), -excess_failures, floor(mean - max_deviation))
    max_k = least(successes, draws, ceil(mean + max_deviation))

    def make_state(weight: Column, total_weight: Column, selected: Column) -> Column:
        return struct(
            weight.alias("weight"), total_weight.alias("seen"), selected.alias("kept")
        )

    def update_reservoir(state: Column, k: Column) -> Column:
        total_weight = state["seen"] + state["weight"]
        uniform = shiftrightunsigned(xxhash64(seed, k), 11) / 2.0**53
        return make_state(
            state["weight"]
            * (successes - k)
            / (k + 1)
            * (draws - k)
            / (excess_failures + k + 1),
            total_weight,
            when(uniform * total_weight < state["weight"], k).otherwise(state["kept"]),
        )

    return aggregate(
        sequence(min_k, max_k), make_state(lit(1.0), lit(0.0), min_k), update_reservoir
    )["kept"]
