import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from kithgraph.llm.multi_index import unit_rows
from kithgraph.llm.vector_codes import quantize, may_reach_threshold


def encode_vectors(vectors) -> pa.Table:
    return pa.table(list(quantize(pa.array(list(vectors)))), ["code", "slack"])


def pairs_of_length(length: int):
    vector = st.lists(
        st.floats(allow_nan=False, allow_infinity=False),
        min_size=length,
        max_size=length,
    ).filter(any)
    return st.tuples(vector, vector)


@settings(deadline=None)
@given(st.integers(1, 9).flatmap(pairs_of_length))
def test_pair_is_not_pruned_when_threshold_equals_its_cosine(pair):
    left, right = unit_rows(np.array(pair))
    assert may_reach_threshold(
        encode_vectors(pair[:1]), encode_vectors(pair[1:]), np.clip(left @ right, -1, 1)
    ).all()


def test_codes_keep_pairs_at_threshold_and_prune_dissimilar_pairs():
    vectors, orthogonal = map(
        unit_rows, np.random.default_rng(0).normal(size=(2, 500, 64))
    )
    orthogonal = unit_rows(
        orthogonal - vectors * (orthogonal * vectors).sum(1, keepdims=True)
    )
    neighbors = 0.95 * vectors + np.sqrt(1 - 0.95**2) * orthogonal
    assert np.array_equal(
        may_reach_threshold(encode_vectors(vectors), encode_vectors(neighbors), 0.95),
        np.eye(500, dtype=bool),
    )


def test_codes_use_four_bits_per_dimension():
    codes = encode_vectors([[-1.0] * 64, [2.0], [1.0, 0.0, -3.0]])["code"].to_pylist()
    assert list(map(len, codes)) == [32, 1, 2]
