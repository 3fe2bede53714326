import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohort_stats.llm import sentencepiece_codec as codec
from cohort_stats.llm import token_files
from cohort_stats.llm.chunk_encoding import ChunkEncoder
from cohort_stats.session import fresh_path

PARTS = ["a", "Bé", " ", "  ", "\n", "\t", " ", "　", "é", "'s", "1", "12", ".", "!?", "日本", "\x85", "\r\n", "</s>", "<|endoftext|>", "😀", "\x1c", "\x00", "the"]


@pytest.fixture(scope="module")
def folder():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def strange_texts(n):
    rng = random.Random(5)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 14))) for _ in range(n)] + ["the same words again " * 3000]


def test_many_new_chunks_are_encoded_in_parts():
    seen = []
    encoder = ChunkEncoder(lambda chunks: seen.append(len(chunks)) or [[int(c)] * (int(c) % 3) for c in chunks])
    ids, firsts = encoder.ids_of(pa.array([" ".join(map(str, range(25_000))), "7 8"]))
    assert ids.tolist() == [i for i in [*range(25_000), 7, 8] for _ in range(i % 3)]
    assert firsts.tolist() == [0, len(ids) - 3, len(ids)]
    assert max(seen) <= 10_000


def test_packed_ids_come_back():
    rng = np.random.default_rng(1)
    for ids in (np.zeros(0, np.int32), np.array([2]), (rng.zipf(1.2, 100_001) % 70_000).astype(np.int32)):
        assert (token_files.unpack(*token_files.pack(ids), len(ids)) == ids).all()


@pytest.mark.parametrize("special", [True, False])
def test_token_files_equal_the_library(spark, folder, special):
    path = os.path.join(folder, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    if not special:
        tokenizer.encode_special_tokens = True
    texts = strange_texts(3000) + [None]
    docs = spark.createDataFrame([(7 * i % 10007, t, "clash") for i, t in enumerate(texts)], "doc_id int, text string, ids string")
    out = fresh_path(spark, "tokens")
    token_files.write_token_files(docs.repartition(5), path, out, end_id=2, special_tokens=special)
    found = token_files.read_token_files(spark, out).orderBy("key").collect()
    start = 0
    for row, (key, text) in zip(found, sorted((7 * i % 10007, t) for i, t in enumerate(texts)), strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.key, row.start, row.n_tokens) == (key, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


def test_null_keys_come_first(spark, folder):
    path = os.path.join(folder, "byte_bpe_50k.json")
    docs = spark.createDataFrame([(5, "five"), (None, "none"), (-3, "minus"), (None, None), (5, "five")], "doc_id int, text string")
    out = fresh_path(spark, "tokens")
    token_files.write_token_files(docs, path, out, end_id=2)
    found = token_files.read_token_files(spark, out).orderBy("start").collect()
    assert [row.key for row in found] == [None, None, -3, 5, 5]
    wanted = [[2], *([*Tokenizer.from_file(path).encode(t).ids, 2] for t in ("none", "minus", "five", "five"))]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in found] == wanted


def test_no_documents(spark, folder):
    docs = spark.createDataFrame([], "doc_id int, text string")
    out = fresh_path(spark, "tokens")
    token_files.write_token_files(docs, os.path.join(folder, "byte_bpe_50k.json"), out, end_id=2)
    assert token_files.read_token_files(spark, out).count() == 0


def test_pieces_equal_the_library_and_decode(spark, folder):
    path = os.path.join(folder, "piece_bpe_32k.model")
    reference = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [*strange_texts(3000), None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumn("token_ids", F.lit("clash"))
    encoded = codec.encode_pieces(docs, path)
    for row in codec.decode_pieces(encoded, path).collect():
        assert row.token_ids == reference.encode(row.text or "")
        assert row.decoded == (row.text or "") and row.round_trip


def test_tokenizer_alone_equals_the_library(folder):
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        one = codec.Codec(file.read())
    chunks = [" " + word for text in strange_texts(2000) for word in text.split(" ")]
    wanted = [ids[one.newline :] for ids in one.reference.encode(["\n" + c for c in chunks])]
    assert [e.ids for e in one.fast.encode_batch(chunks, add_special_tokens=False)] == wanted
    one.chunks = None
    whole = pa.array([" " + t for t in chunks])
    assert len(one.encode(whole)[1]) == len(chunks) + 1


def test_a_differing_tokenizer_is_reported(folder):
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        raw = file.read()
    text = "some words"
    for whole in (False, True):
        one = codec.Codec(raw)
        one.fast = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
        one.chunks = None if whole else one.chunks
        with pytest.warns(RuntimeWarning, match="other ids"):
            ids, _ = one.encode(pa.array([text]))
        assert ids.tolist() == one.fast.encode(" " + text, add_special_tokens=False).ids


def test_runs_of_spaces_equal_the_library(folder):
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        one = codec.Codec(file.read())
    texts = [before + " " * n + after for n in range(70) for before in ("", "a") for after in ("", "the", "\n", "-")]
    ids, firsts = one.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(firsts[:-1], firsts[1:], strict=True)] == one.reference.encode(texts)
