import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lintel.features.terms import _compute_tfidf_matrix


def test_tfidf_is_computed_without_building_bigram_strings(monkeypatch):
    monkeypatch.delattr(pc, "binary_join_element_wise")
    idf = {"pool": 1.0, "heated pool": 2.0, "pool pool": 3.0, "café terrace": 4.0}
    texts = pa.array(
        [
            "heated, the pool! pool",
            "pool heated",
            "pool",
            "",
            "café a terrace",
            "heated salt pool café",
        ]
    )
    term_counts = np.array(
        [
            [2, 1, 1, 0],
            [1, 0, 0, 0],
            [1, 0, 0, 0],
            [0, 0, 0, 0],
            [0, 0, 0, 1],
            [1, 0, 0, 0],
        ]
    )
    weights = term_counts * list(idf.values())
    expected = weights / np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1)
    np.testing.assert_array_equal(_compute_tfidf_matrix(texts, ["the"], idf), expected)
    assert _compute_tfidf_matrix(texts, [], {}).shape == (6, 0)
    assert not _compute_tfidf_matrix(pa.array(["", "a"]), [], idf).any()
