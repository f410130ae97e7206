"""Packing of texts that hold a vocabulary marker or very long runs of blanks, made up for the test."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest

from shoplytics.llm import packing


def test_markers_and_long_blanks_get_the_vocabularys_ids(spark):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    encoder = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    texts = ["one <|endoftext|> two", "a" + " " * 1_000_000 + "b", "plain words"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packing.pack(docs, packing.read_vocabulary(folder)).collect()
    ids = [np.array([*encoder.encode(t, add_special_tokens=False).ids, packing.END_TOKEN], "<u4") for t in texts]
    assert 50256 in ids[0]
    assert sum(r.length for r in rows) == sum(map(len, ids))
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
