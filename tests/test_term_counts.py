import pyarrow as pa
import pyarrow.compute as pc

from lintel.features.terms import _count_terms


def _collect_term_counts(texts: list[str]) -> dict[str, tuple[int, int]]:
    [counts_batch] = _count_terms(
        [pa.record_batch({"_text": pa.array(texts, pa.string())})], ["the"]
    )
    return {
        row["term"]: (row["term_count"], row["doc_count"])
        for row in counts_batch.to_pylist()
    }


def test_document_frequency_is_computed_without_hashing_occurrences(monkeypatch):
    monkeypatch.delattr(pc, "unique")
    # The remarks are synthetic test data.
    assert _collect_term_counts(
        ["pool, the pool pool", "", "café pool", "café", "café pool café"]
    ) == {
        "pool": (5, 3),
        "café": (4, 3),
        "pool pool": (2, 1),
        "café pool": (2, 2),
        "pool café": (1, 1),
        "the": (0, 0),
        "": (0, 0),
    }
    assert _collect_term_counts(["pool"]) == {"pool": (1, 1)}
    assert _collect_term_counts([]) == {}
