import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from riskspark.llm import bpe, packing

FOLDER = os.environ["TOKENIZER_DIR"]
# Made-up texts with odd spacing, special strings, combining characters and long runs.
TEXTS = ["", " ", "one", "It's  12 odd\n\nwords,\tünïts e\u0301 \u00a0 x", "a  <|endoftext|> b<|endoftext|>", "x" * 5000,
         "the same passage again and again. " * 200, "\u3000全角 空白\u2003end ", "tail  ", "<|startoftext|>", "🙂 🙂🙂\r\n ok"]


def test_encoding_equals_the_tokenizer(spark):
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        path = os.path.join(FOLDER, name)
        whole, encoder = Tokenizer.from_file(path), bpe.WordEncoder(path)
        expected = [whole.encode(t, add_special_tokens=False).ids for t in TEXTS]
        ids, bounds = encoder.encode(pa.array(TEXTS))
        assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == expected
        for size in (12, 1024):
            found = list(bpe.encode_decode(encoder, pa.array(TEXTS), size))
            assert [i.tolist() for i, _ in found] == expected
            assert [t for _, t in found] == [whole.decode(i, skip_special_tokens=False) for i in expected]


@pytest.mark.parametrize("capacity", [1024, 7])
def test_packing_places_every_id_once(spark, capacity):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    rows = [(i, t, "x") for i, t in enumerate([*TEXTS, None, "one", "one"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(3)
    pieces = packing.pack_documents(docs, path, capacity, end_id=0).toPandas()
    whole = Tokenizer.from_file(path)
    for i, text, _ in rows:
        own = pieces[pieces.doc_id == i].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == whole.encode(text or "", add_special_tokens=False).ids + [0]
        assert (own.start + own.length).tolist()[-1] == own.doc_tokens.iloc[0] == len(ids)
    ordered = pieces.sort_values(["sequence_id", "offset"])
    filled = ordered.groupby("sequence_id").length.cumsum()
    assert (filled - ordered.length == ordered.offset).all() and filled.max() <= capacity


def test_packing_wastes_little():
    random = np.random.default_rng(1)
    documents = [(i, np.zeros(n, np.uint32)) for i, n in enumerate(random.integers(1, 4000, 2000))]
    sizes = [sum(len(p[2]) for p in s) for s in packing.pack_pieces(documents, 1024)]
    padding = sum(1024 - n for n in sizes if n & (n - 1))
    assert sum(sizes) == sum(len(ids) for _, ids in documents) and padding < 0.01 * sum(sizes)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(empty, os.path.join(FOLDER, "byte_bpe_50k.json")).count() == 0
    assert bpe.encode_documents(empty, os.path.join(FOLDER, "word_bpe_49k.json")).count() == 0
