import pyarrow as pa

from touchline.llm.batches import text_slices


def test_slices_hold_all_texts_in_order():
    texts = [None, "", "ab", "c" * 30, "d", None, "é" * 8, "e"]
    for most in (1, 5, 16, 1000):
        slices = [part.to_pylist() for part in text_slices(pa.array(texts), most)]
        assert sum(slices, []) == texts and all(slices)
    assert list(text_slices(pa.array([], pa.string()))) == []
