"""Round trips of the token files."""

from __future__ import annotations

import zlib
from array import array

import numpy as np
import pytest
from tokenizers import Tokenizer

from recontab.llm.token_files import (decode_ranks, document_positions, encode_ranks, pack_file, read_token_files, unpack_file,
                                      write_token_files)
from recontab.llm.tokens import default_tokenizer


@pytest.mark.parametrize("n", [0, 1, 3, 4, 5, 1001])
def test_ranks_round_trip(n):
    rng = np.random.default_rng(n)
    ranks = (rng.integers(0, 1 << 32, n) >> rng.integers(0, 32, n)).astype("<u4")
    ranks[:4] = np.array([0, 255, 256, 2**32 - 1], "<u4")[:n]
    control, data = encode_ranks(ranks)
    assert len(control) == -(-n // 4)
    assert len(data) == sum(max(1, -(-int(r).bit_length() // 8)) for r in ranks)
    assert decode_ranks(control, data, n).tolist() == ranks.tolist()


def test_other_files_are_refused():
    content = pack_file([None, 3], [1, 2], np.array([0, 1, 70000], "<u4"))
    doc_ids, counts, ranks = unpack_file(content)
    assert (doc_ids, counts.tolist(), ranks.tolist()) == ([None, 3], [1, 2], [0, 1, 70000])
    with pytest.raises(ValueError):
        unpack_file(b"none" + content[4:])


def test_documents_round_trip(spark, scratch):
    texts = [(5, "Some text, some more."), (None, "no id"), (1, None), (2, ""), (5, "other"), (9, "très long\n" * 3000)]
    write_token_files(spark.createDataFrame(texts, "doc_id long, text string").repartition(3), scratch)
    got = read_token_files(spark, scratch).orderBy("file", "at").collect()
    tokenizer = Tokenizer.from_file(default_tokenizer())
    ids = [(d, array("I", [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]).tobytes()) for d, t in texts]
    assert [r["doc_id"] for r in got] == [None, 1, 2, 5, 5, 9]
    assert sorted((str(r["doc_id"]), bytes(r["ids"])) for r in got) == sorted((str(d), i) for d, i in ids)


def test_no_documents(spark, scratch):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), scratch)
    assert read_token_files(spark, scratch).count() == 0


def test_positions_in_the_whole_stream(spark, scratch):
    """Documents start where those with smaller ids end, over all files.  Other columns have the names of the result's."""
    texts = {7: "one two three", 1: None, 30: "", 12: "très long\n" * 500, 4: "one two three"}
    rows = [(k, t, "x", -1, [2]) for k, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, file string, start int, ids array<int>").repartition(3).write.parquet(
        f"{scratch}/documents.parquet")
    tokenizer, start, want = Tokenizer.from_file(default_tokenizer()), 0, []
    for doc_id in sorted(texts):
        ids = array("I", [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 1])
        want.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(tuple(r) for r in document_positions(spark, scratch).collect()) == want
