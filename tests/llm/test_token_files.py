"""Token files: an exact round trip through the written files."""

import os
import tempfile
import zlib

import numpy as np
import pyarrow as pa
import pytest
from linkgraph.llm import tokens
from linkgraph.llm.token_files import SequenceFile, read_token_files, write_token_files
from linkgraph.llm.workers import joined_batches

# Texts made up for the test: white space, marks and scripts that could trip up cutting at spaces.
ODD = [None, "", " ", "  ", "a  b", "a\n b", "a \nb", "x   y z ", "\n\n a", "foo<|endoftext|>bar <|endoftext|>", "a\x1cb \x1c c",
       "it's 'tis don 't", "é ́x a  b", "trail  ", "a\tb\r\nc", "ΑΣ ΟΔΟΣ.", "a  b", "a   b", "日本 語", "🙂 🙂🙂", "!!!! !", "End. Of, it's. A.. b,, .c x., É. ß, 'S. 'll, 7. 8, ., ."]
VOCABULARIES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


@pytest.mark.parametrize("name", VOCABULARIES)
def test_pieces_give_the_ids_of_whole_texts(name):
    encoder = tokens.TextEncoder(tokens.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name)))
    assert encoder.cut
    texts = [t or "" for t in ODD] + ["the quick " * 40 + t for t in ODD[2:]]
    assert encoder.encode(pa.array(texts)) == [encoder.whole(t) for t in texts]


def test_round_trip(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARIES[0])
    texts = ODD + [f"document number {i} " * (i % 90) for i in range(400)] + ["long " * 60_000]
    docs = spark.createDataFrame([((i * 37) % 1009, t, i) for i, t in enumerate(texts)], "doc_id long, text string, start int").repartition(4)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = write_token_files(docs, folder, path, end_id=0, length=64)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in read_token_files(files).collect()}
    whole, start, expected = Tokenizer.from_file(path), 0, {}
    for doc_id, text in sorted(((i * 37) % 1009, t or "") for i, t in enumerate(texts)):
        ids = whole.encode(text, add_special_tokens=False).ids + [0]
        expected[doc_id] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert got == expected
    first = SequenceFile(files.orderBy("part").first().path)
    ids, mask = first.sequence(3)
    assert len(ids) == 8 * len(mask) == 64 and not ids.flags.owndata and not mask.flags.owndata


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARIES[0])
    files = write_token_files(docs, tempfile.mkdtemp(prefix="run-", dir="/tmp"), path, end_id=0)
    assert files.count() == 0 and read_token_files(files).collect() == []


def test_small_batches_are_joined_by_size():
    rows = [f"text {i} " * (i % 7) for i in range(1000)]
    small = [pa.record_batch([pa.array(rows[i:i + 10])], ["text"]) for i in range(0, 1000, 10)]
    joined = list(joined_batches(iter(small), 8000))
    assert [t for b in joined for t in b.column(0).to_pylist()] == rows
    assert len(joined) < 10 and all(8000 <= b.nbytes < 9000 for b in joined[:-1])
    assert list(joined_batches(iter([]), 8000)) == []
