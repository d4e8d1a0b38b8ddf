"""Anchors of repeated passages travel packed, and come back to the parts that share them."""

import numpy as np
import pyarrow as pa

from courtside.llm import suffix_dedup


def test_anchors_take_five_bytes_and_keep_their_parts():
    share = np.uint64(3) << np.uint64(32)
    rows = suffix_dedup.packed_anchors(
        share | np.array([5, 7, 9, 5, 8], np.uint64), np.array([0, 0, 0, 1, 1]), np.array([24, 24 + 128, 24, 40, 24]))
    assert rows.num_rows == 2
    assert sum(len(r["anchors"]) + len(r["marks"]) for r in rows.to_pylist()) == 25
    anchor, part, frequent = suffix_dedup.unpacked_anchors(suffix_dedup.met_anchors(rows, 1000))
    # 5 is in two parts and has 64 + 1024 bytes of text around it; 7 is in two documents of one part.
    assert sorted(zip(part.tolist(), (anchor - share).tolist(), frequent.tolist())) == [(0, 5, 1), (0, 7, 0), (1, 5, 1)]


def test_equal_fragments_travel_once_with_all_their_places():
    data = np.frombuffer(b"abcabcxabc", np.uint8)
    first, end = np.array([0, 3, 1, 7]), np.array([3, 6, 6, 10])
    found = pa.table({"bucket": pa.array([4, 4, 2, 4], pa.int32()), "key": [8, 8, 8, 9], "start": [0, 3, 1, 0],
                      "fragment": suffix_dedup.cut_out(data, first, end)})
    rows = suffix_dedup.merged_fragments(pa.concat_tables([found.slice(0, 2), found.slice(2)])).to_pylist()
    assert [(r["bucket"], r["fragment"], np.frombuffer(r["places"], np.int64).tolist()) for r in rows] == [
        (4, b"abc", [8, 0, 8, 3, 9, 0]), (2, b"bcabc", [8, 1])]
