"""Token counts and ids equal those of the tokenizers library."""

from __future__ import annotations

import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from basketry.llm.token_counts import Counter, read_model, token_counts
from basketry.llm.word_bpe import Codec, _token_table, decode, decode_ids, encode

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def byte_model():
    return Counter(read_model(path("byte_bpe_50k.json"))), Tokenizer.from_file(path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def word_model():
    return Codec(read_model(path("word_bpe_49k.json"))), Tokenizer.from_file(path("word_bpe_49k.json"))


# Invented texts: words, repeated letters, other scripts, white space and special tokens.
texts = st.lists(
    st.one_of(
        st.sampled_from(["the ", "It's", "we'LL", "aaaaaaa", "ababab", "  \n", "1234", "Straße", "ΣΟΦΟΣ", "日本語", "é", "🙂🙂", "<|endoftext|>", "!!!???", " "]),
        st.text("abcdeinorst", min_size=1, max_size=14), st.text(st.characters(codec="utf-8", max_codepoint=0x24F), max_size=8),
    ), max_size=12,
).map("".join)


@settings(max_examples=400, deadline=None)
@given(text=texts)
def test_library_agrees(byte_model, word_model, text):
    counter, library = byte_model
    assert counter.count([text]) == [len(library.encode(text, add_special_tokens=False).ids)]
    codec, library = word_model
    ids = library.encode(text, add_special_tokens=False).ids
    assert codec.encode(text).tolist() == ids
    table = _token_table(read_model(path("word_bpe_49k.json")))
    assert decode_ids(codec.encode(text), table).decode() == library.decode(ids, skip_special_tokens=False)


def test_jobs_cover_odd_rows_and_long_texts(spark):
    rng = random.Random(4)
    long = " ".join("".join(rng.choice("aeinorst") for _ in range(rng.randint(1, 12))) for _ in range(60_000)) + "x" * 5000
    rows = [(1, "Some text", 0), (2, None, 0), (3, "", 0), (None, "Some text", 0), (5, long, 0), (1, "Some text", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    library = Tokenizer.from_file(path("byte_bpe_50k.json"))
    got = sorted(map(tuple, token_counts(df, path("byte_bpe_50k.json")).collect()), key=repr)
    size = lambda t: len(library.encode(t or "", add_special_tokens=False).ids)
    assert got == sorted([(d, len((t or "").encode()), size(t)) for d, t, _ in rows], key=repr)
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    for r in decode(encode(df, path("word_bpe_49k.json")), path("word_bpe_49k.json")).collect():
        text = next(t for d, t, _ in rows if d == r.doc_id) or ""
        assert r.ids == library.encode(text, add_special_tokens=False).ids
        assert r.text == library.decode(r.ids, skip_special_tokens=False)
    assert token_counts(df.limit(0), path("byte_bpe_50k.json")).collect() == []
    assert encode(df.limit(0), path("word_bpe_49k.json")).collect() == []
