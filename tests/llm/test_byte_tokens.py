"""Token ids and decoded texts against the tokenizers library. All texts are made up for the test."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from staffline.llm import byte_tokens, packing, queries

SCHEMA = "doc_id bigint, text string, ids int, chunk string, row int, kept string"
PIECES = ["a", "the", "Wörter", "don't", "we'll", "'", "<|endoftext|>", "<|endof", "text|>", " ", "  ", "\n", "\t ", "\x0b",
          " ", " ", "\x1c", "\x1f!", "\x85", "!!", "...", "12", "३४", "漢字かな", "🙂", "é", "�", "x" * 70, "\x00"]


def noise(rng: random.Random, n: int, pieces=PIECES) -> str:
    return "".join(rng.choice(pieces) for _ in range(n))


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(byte_tokens.byte_tokenizer_file())


def documents() -> list[tuple]:
    rng = random.Random(8)
    plain = [p for p in PIECES if "\x1c" not in p and "\x1f" not in p]
    shared = [noise(rng, 3000, plain), " ".join(noise(rng, 2, ["ab", "cde", "f"]) for _ in range(4000)), "漢字かな" * 3000, "y" * 30_000]
    texts = [None, "", " ", "one", *(noise(rng, rng.randrange(300)) for _ in range(150))]
    for passage in shared:
        for _ in range(6):
            cut = rng.randrange(len(passage) // 2)
            texts.append(noise(rng, rng.randrange(40), plain) + passage[cut:] + noise(rng, 30, plain))
        texts += [passage] * 2
    return [(i % 180, text, 1, "c", 2, "k") for i, text in enumerate(texts)]


def test_query_equals_the_library(spark, tmp_path, tokenizer):
    rows = documents()
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for doc_id, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append((doc_id, len(ids), sha256(np.array(ids, "<u4").tobytes()).hexdigest(), sha256(decoded.encode()).hexdigest()))
    assert sorted(map(tuple, queries.encoded_documents(spark, str(tmp_path)).collect())) == sorted(expected)


def test_common_chunks_are_picked_without_dealing_all(spark, monkeypatch):
    plans, saved = {}, byte_tokens.saved

    def noted(session, df, purpose):
        plans[purpose] = df._jdf.queryExecution().executedPlan().toString()
        return saved(session, df, purpose)

    monkeypatch.setattr(byte_tokens, "saved", noted)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        byte_tokens.encode(spark, spark.createDataFrame(documents(), SCHEMA), byte_tokens.byte_tokenizer_file())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" not in plans["common-chunks"]


def chunk(words, text):
    ids = np.frombuffer(words.of(text), "<u4").astype(words.id_type).tobytes()
    return ids, byte_tokens._first_word(text), byte_tokens._last_word(text)


def test_any_cuts_are_repaired(tokenizer):
    rng, words = random.Random(2), byte_tokens.WordIds(tokenizer.to_str())
    plain = [p for p in PIECES if "\x1c" not in p and "\x1f" not in p]
    for _ in range(300):
        chunks = [noise(rng, rng.randint(1, 6), plain) for _ in range(rng.randint(1, 6))]
        parts = [chunk(words, c) if rng.random() < 0.7 else c for c in chunks]
        expected = tokenizer.encode("".join(chunks), add_special_tokens=False).ids
        assert np.frombuffer(byte_tokens.join_chunks(words, parts), "<u4").tolist() == expected


def test_half_characters_decode_as_in_the_library(spark, tokenizer):
    rng = random.Random(1)
    rows = [(i, np.array([rng.randrange(50_257) for _ in range(40)], "<u4").tobytes()) for i in range(50)]
    found = byte_tokens.decode(spark, spark.createDataFrame(rows, "doc_id int, ids binary"), byte_tokens.byte_tokenizer_file())
    for row in found.collect():
        assert row.decoded == tokenizer.decode(np.frombuffer(row.ids, "<u4").tolist(), skip_special_tokens=False)


def test_empty_table_and_other_vocabularies(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert byte_tokens.encode(spark, empty, byte_tokens.byte_tokenizer_file()).collect() == []
    with pytest.raises(ValueError):
        byte_tokens.encode(spark, empty, packing.word_tokenizer_file())
