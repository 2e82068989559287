"""Packing into sequences, and cutting into shards."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from sparkscrub.llm.packing import TextEncoder, pack_documents, plan_sequences, tokenizer_definition
from sparkscrub.llm.sharding import shard_rows

TEXTS = ["", None, "don't we'll 12,5 a b c\x85d \x1c e", "<|endoftext|> hi", "ÉtÉ!! 漢字 \U0001f600", "İ ΣΑΣ. x", "word " * 3000, "x" * 3000]


@pytest.fixture(scope="module")
def definition():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return tokenizer_definition(os.environ["TOKENIZER_DIR"])


def test_word_by_word_ids_equal_whole_text_ids(definition):
    tokenizer = Tokenizer.from_str(definition)
    want = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    assert [ids.tolist() for ids in TextEncoder(definition).encode(TEXTS)] == want


def test_plan_uses_up_the_histogram_and_fits():
    histogram = np.random.default_rng(1).integers(0, 9, 257)
    histogram[0] = 0
    used = np.zeros_like(histogram)
    for lengths, count in plan_sequences(histogram, 256):
        assert sum(lengths) <= 256
        for n in lengths:
            used[n] += count
    assert (used == histogram).all()


def test_each_id_lies_in_one_piece_without_gaps(spark, definition):
    rows = [(i % 40, TEXTS[i % len(TEXTS)], i) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int")
    pieces = pack_documents(docs, definition).toPandas().sort_values(["sequence_id", "offset"])
    before = pieces.groupby("sequence_id")["length"].cumsum() - pieces["length"]
    assert (before == pieces["offset"]).all()
    assert (pieces.groupby("sequence_id")["length"].sum() <= 2048).all()
    tokenizer = Tokenizer.from_str(definition)
    ids = np.array(tokenizer.encode(TEXTS[6], add_special_tokens=False).ids + [1], "<u4")
    long = pieces[pieces["doc_id"] == 6].sort_values("start")
    assert set(long["ids_crc32"]) == {zlib.crc32(ids[:2048]), zlib.crc32(ids[2048:])}
    assert pieces["length"].sum() == pieces[pieces["start"] == 0]["doc_tokens"].sum()
    assert pack_documents(docs.limit(0), definition).count() == 0


def test_shards_are_even_and_slots_have_no_gaps(spark):
    rows = [(i, "same text" if i % 3 == 0 else None if i % 50 == 1 else "word " * (i % 60), "x") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    got = shard_rows(docs, 7, task_bytes=20_000).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(got) == 3000 and len(sizes) == 7
    assert sizes.max() - sizes.min() <= 0.02 * sizes.mean() + 2 * got["size"].max()
    assert (got.sort_values(["shard", "slot"]).groupby("shard").cumcount() == got.sort_values(["shard", "slot"])["slot"]).all()
    assert shard_rows(docs.limit(0), 7).count() == 0
