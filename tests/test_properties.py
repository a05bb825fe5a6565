"""Property tests: per-row failure capture keeps every row, and vertex
indexing is a lossless round trip."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from molarflow.functions.text import INFERENCE_FAILED
from molarflow.operators.stages import safe_map
from molarflow.sources import stl


def test_safe_map_keeps_one_row_per_input(spark):
    @settings(max_examples=15, deadline=None)
    @given(st.lists(st.one_of(st.none(), st.text(max_size=12)), max_size=30))
    def check(texts):
        df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)],
                                   "id long, p string")

        def model(p):
            # Raises on some inputs, returns a wrong type on others.
            if p is None or len(p) % 3 == 0:
                raise ValueError("no")
            return len(p) if len(p) % 3 == 1 else p.upper()

        rows = safe_map(df, model, ["p"], "out", INFERENCE_FAILED,
                        keep=["id"]).collect()
        assert sorted(r.id for r in rows) == list(range(len(texts)))
        for r in rows:
            p = texts[r.id]
            ok = p is not None and len(p) % 3 == 2
            assert (r.status == "SUCCESS") == ok
            assert (r.out == p.upper()) if ok else (r.out == INFERENCE_FAILED)
            assert (r.error_message is None) == ok
    check()


@settings(max_examples=50, deadline=None)
@given(st.lists(st.tuples(*[st.integers(-3, 3)] * 9), max_size=40))
def test_vertex_indexing_round_trip(triangles):
    corners = np.array(triangles, dtype=np.float32).reshape(-1, 3)
    verts, faces = stl.index_vertices(corners)
    if len(corners) == 0:
        assert len(verts) == 0 and len(faces) == 0
        return
    np.testing.assert_array_equal(verts[faces].reshape(-1, 3), corners + 0.0)
    assert len(np.unique(verts, axis=0)) == len(verts)
    first = [int(np.flatnonzero((corners == v).all(axis=1))[0]) for v in verts]
    assert first == sorted(first)
