from __future__ import annotations

import hashlib
import os

import pytest
import regex
import tiktoken

from strata.llm.bpe import decode_tokens, encode_texts, read_ranks, split_pieces

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MORE = ["<|endoftext|> it's we'll", "a" * 700, "  \n\n  x   y\r\n", "ééé" * 50, "日本語のテキスト", "1234567 ½ ²",
        "---===---" * 40, "\ufeffx\u200b", "\u0085 \u2028x", "can't  'S"]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_ids_equal_a_reference_encoder_and_decode_to_the_text(spark, docs, texts, ranks):
    more = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(MORE)], "doc_id long, text string")
    rows = docs.select("doc_id", "text").union(more)
    plain = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = decode_tokens(encode_texts(rows, ranks, with_starts=True, with_digests=True), ranks).collect()
    assert len(found) == len(texts) + len(MORE)
    for r in found:
        text = r.text or ""
        assert r.token_ids == plain.encode_ordinary(text)
        assert bytes(r.decoded).decode() == text
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, r.token_ids)).encode()).hexdigest()
        assert len(r.token_starts) == len(r.token_ids)
        starts = plain.decode_with_offsets(r.token_ids)[1] if text else []
        assert r.token_starts == starts


@pytest.mark.parametrize("window", [1, 2, 3, 7, 50])
def test_pieces_do_not_depend_on_the_window(texts, window):
    for text in [*MORE, *(t[:3000] for t in texts.values() if t), "we'll 'll  'r 're x'  \n "]:
        assert [p for part in split_pieces(text, window) for p in part] == regex.findall(PATTERN, text)


def test_parts_of_characters_and_null_lists_decode_to_their_bytes(spark, ranks):
    ids = [ranks[bytes([b])] for b in "é🙂".encode()]
    rows = spark.createDataFrame([(1, ids), (2, ids[:1]), (3, None), (4, [])], "k int, token_ids array<int>")
    found = {r.k: bytes(r.decoded) for r in decode_tokens(rows, ranks).collect()}
    assert found == {1: "é🙂".encode(), 2: "é".encode()[:1], 3: b"", 4: b""}


def test_no_rows(docs, ranks):
    assert encode_texts(docs.limit(0), ranks, keep=["doc_id"]).columns == \
        ["doc_id", "token_ids"]
    assert decode_tokens(encode_texts(docs.limit(0), ranks), ranks).count() == 0
