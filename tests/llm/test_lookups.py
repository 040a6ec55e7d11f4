import numpy as np
import pyarrow as pa

from ledgerloom.llm.arrays import distinct
from ledgerloom.llm.lookups import packed, unpacked


def test_packed_columns_come_back():
    for words in ([b"some", b"", b"words"], [b"a", b"b"], []):  # with two of one byte, all columns are equally long
        columns = {"word": pa.array(words, pa.binary()), "times": np.arange(len(words), dtype=np.uint32)}
        found = unpacked(packed(**columns))
        assert found["word"].to_pylist() == words and found["times"].to_pylist() == list(range(len(words)))
    assert unpacked(packed(odds=np.array([-1, 5], np.int8)))["odds"].to_pylist() == [-1, 5]


def test_a_short_column_is_packed_without_a_list_around_it():
    plain = pa.ipc.open_stream(packed(word=np.arange(3), times=np.arange(3))).read_all()
    assert plain.num_rows == 3 and not any(map(pa.types.is_list, plain.schema.types))


def test_distinct_numbers_ascend():
    for values in (np.array([7, 1 << 63, 7, 0], np.uint64), np.zeros(0, np.uint64), np.array([5, 5, 1], np.uint32)):
        found, place = distinct(values)
        expected, at = np.unique(values, return_inverse=True)
        assert found.dtype == values.dtype and found.tolist() == expected.tolist() and place.tolist() == at.tolist()
