"""Token counts and stored ids against the tokenizers library itself."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clinlake.llm import token_counts, token_store
from clinlake.llm.tokens import PieceCodes, load_tokenizer, read_tokenizer

SAMPLES = [
    None, "", " ", "  two  spaces ", "a\n b \n\n c\t d", "Don't DON'T they'll", "Ünïcode ÉTÉ ßtraße", "x<|endoftext|>y", "1234 56.7%%% ###",
    "　wide spacé", "emoji 🙂 text", "“quoted” — dash…", "İstanbul ΣΑΣ", "a\x1cb \x85c", "end\n", "\nstart", "w" * 3000, "line\r\nbreak", "many words " * 500,
]
FILES = {"byte_bpe_50k.json": True, "word_bpe_49k.json": False}


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=FILES)
def codes(request):
    tokenizer = load_tokenizer(read_tokenizer(path(request.param)))
    return tokenizer, PieceCodes(tokenizer, FILES[request.param], value=list, join=lambda x: [i for ids in x for i in ids])


def test_samples_match_library(codes):
    tokenizer, pieces = codes
    texts = [t or "" for t in SAMPLES]
    assert pieces.of(texts) == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


@settings(max_examples=300, deadline=None)
@given(text=st.text(alphabet=st.sampled_from("aBcé É'st\n\t .,#1²ª 　́\x1c\x85🙂<|"), max_size=30))
def test_any_text_matches_library(codes, text):
    tokenizer, pieces = codes
    assert pieces.of([text]) == [tokenizer.encode(text, add_special_tokens=False).ids]


def test_counts(spark):
    docs = spark.createDataFrame([(i, t, "clash", 7) for i, t in enumerate(SAMPLES + SAMPLES)], "doc_id long, text string, n_tokens string, key int")
    tokenizer = load_tokenizer(read_tokenizer(path("byte_bpe_50k.json")))
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, path("byte_bpe_50k.json")).collect()}
    assert got == {i: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(SAMPLES + SAMPLES)}
    assert token_counts.count_tokens(docs.limit(0), path("byte_bpe_50k.json")).count() == 0


def test_first_tier_holds_the_frequent_pre_tokens(spark):
    # Made-up words, each as often as its number; the rare ones aren't asked for.
    rows = [(f"rare{i} " + " ".join(f"unsplittable{k}," for k in range(60) if k * 10 > i),) for i in range(600)] + [(None,), ("",), ("x" * 9000,)]
    docs = spark.createDataFrame(rows, "text string").repartition(7)
    words = token_counts.frequent_words(docs)
    assert {f"unsplittable{k}," for k in range(1, 60)} <= set(words) and max(map(len, words)) <= token_counts.LONGEST_WORD
    tokenizer = load_tokenizer(read_tokenizer(path("byte_bpe_50k.json")))
    lengths = token_counts.frequent_lengths(read_tokenizer(path("byte_bpe_50k.json")), ["unsplittable7,", "the"])
    assert lengths == {p: len(tokenizer.encode(p, add_special_tokens=False).ids) for p in (" unsplittable", "7", ",", " the")}
    assert token_counts.frequent_words(docs.limit(0)) == []


def test_addressable_codes_give_every_id():
    ids = np.array([0, 255, 256, 65535, 65536, 2**31, 7] * 300, np.uint32)
    codes = token_store.AddressableCodes(*token_store.AddressableCodes.encode(ids))
    assert codes.all().tolist() == ids.tolist()
    assert [codes[i] for i in range(len(ids))] == ids.tolist()
    assert len(token_store.AddressableCodes(*token_store.AddressableCodes.encode(ids[:0]))) == 0


def test_store_round_trip(spark, tmp_path, monkeypatch):
    docs = spark.createDataFrame([((i * 7) % 40, SAMPLES[i % len(SAMPLES)], "extra") for i in range(40)] + [(None, "no id", "x")], "doc_id long, text string, start string").repartition(5)
    monkeypatch.setattr(token_store, "SEGMENT_TOKENS", 50)
    token_store.write_tokens(docs, f"{tmp_path}/store", path("word_bpe_49k.json"), 2)
    tokenizer = load_tokenizer(read_tokenizer(path("word_bpe_49k.json")))
    want, start, stream = [], 0, []
    for r in sorted(docs.collect(), key=lambda r: -1 if r.doc_id is None else r.doc_id):
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2]
        want.append((r.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()), ids))
        start += len(ids)
        stream += ids
    got = sorted(map(tuple, token_store.read_documents(spark, f"{tmp_path}/store").collect()), key=lambda r: r[1])
    assert got == want
    assert [token_store.token_at(spark, f"{tmp_path}/store", i) for i in (0, 5, len(stream) - 1)] == [stream[0], stream[5], stream[-1]]


def test_empty_store(spark, tmp_path):
    token_store.write_tokens(spark.createDataFrame([], "doc_id long, text string"), f"{tmp_path}/store", path("word_bpe_49k.json"), 2)
    assert token_store.read_documents(spark, f"{tmp_path}/store").count() == 0
