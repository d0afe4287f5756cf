import pyarrow as pa

from sluice.llm.packing import slices_by_size


def test_slices_hold_every_row_once_and_follow_the_size():
    texts = ["ab", None, "", "é" * 3, "x" * 50, "ab", "abc", None]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts, pa.string())], ["id", "text"])
    for size in (1, 4, 10, 1000):
        parts = [p.column(1).to_pylist() for p in slices_by_size(batch, 1, size)]
        assert [t for p in parts for t in p] == texts and all(parts)
        # Without its first text, which may be of any length, a run stays below the size.
        assert all(sum(len((t or "").encode()) for t in p[1:]) < size for p in parts)
    assert len(list(slices_by_size(batch, 1, 1000))) == 1 and not list(slices_by_size(batch.slice(0, 0), 1))
