"""Test the automaton against reference BPE merging and the encoder against `tokenizers`."""

import os
import random
import struct
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazeline.llm.automaton import START_STATE, Merge, compile_merges
from hazeline.llm.bpe import decode_documents, encode_documents
from hazeline.llm.tokenizer import load_tokenizer
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    get_executed_plan,
    collect_records,
)

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    " ",
    "'",
    "'ll",
    "s",
    "l",
    "the",
    "aaa",
    "1",
]
EDGE_CASE_FRAGMENTS += [
    "é",
    "漢",
    "👍",
    "=",
    ".",
    "<|endoftext|>",
    "<|end",
    "oftext|>",
    "꟎",
    "\U000323b0",
]
text_strategy = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=25
).map("".join)


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def reference_bpe_merge(word: bytes, merges: list[Merge]) -> list[int]:
    tokens = list(word)
    for left, right, merged in merges:
        i = 0
        while i < len(tokens):
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [merged]
            i += 1
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_automaton_accepts_exactly_reference_bpe_sequences(seed):
    rng = random.Random(seed)
    vocab = [bytes([byte]) for byte in range(256)]
    merges = []
    tokens = list(b"ab")
    while len(merges) < 9:
        left, right = rng.choices(
            tokens, [1 / len(vocab[token]) for token in tokens], k=2
        )
        if vocab[left] + vocab[right] not in vocab:
            merges.append(Merge(left, right, len(vocab)))
            tokens.append(len(vocab))
            vocab.append(vocab[left] + vocab[right])
    automaton = compile_merges(vocab, merges)

    sequences = np.array(list(product(tokens, repeat=3)))
    words = [b"".join(vocab[token] for token in seq) for seq in sequences]
    words.append(bytes(rng.choices(b"ab", k=2000)))
    utf8 = np.frombuffer(b"".join(words), np.uint8)
    ids, offsets = automaton.encode(utf8, np.cumsum([0, *map(len, words)]))
    encoded = [word_ids.tolist() for word_ids in np.split(ids, offsets[1:-1])]
    assert encoded == [reference_bpe_merge(word, merges) for word in words]

    is_accepted, states = True, START_STATE
    for tokens in sequences.T:
        is_accepted &= ~automaton.lacks(states, tokens) & (
            automaton.targets[tokens] >= 0
        )
        states = automaton.targets[tokens]
    assert is_accepted.tolist() == [
        word_ids == seq for word_ids, seq in zip(encoded, sequences.tolist())
    ]


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(st.lists(text_strategy, max_size=4))
def test_encoding_matches_library_and_round_trips(tokenizer, library, batch):
    ids = tokenizer.encode(pa.array(batch, pa.string()))
    expected = library.encode_batch(batch, add_special_tokens=False)
    assert ids.to_pylist() == [packed(encoding.ids) for encoding in expected]
    assert tokenizer.decode(ids).to_pylist() == batch


def test_pretokenization_does_not_cross_document_boundaries(
    tokenizer, library, monkeypatch
):
    monkeypatch.setattr("hazeline.llm.tokenizer.RUN_BYTES", 5000)
    characters = ["", "'", "l", "s", " ", "\n", "\u2028", "!"]
    batch = ["".join(parts) for parts in product(characters, repeat=4)]
    ids = tokenizer.encode(pa.array(batch))
    assert ids.to_pylist() == [
        packed(encoding.ids) for encoding in library.encode_batch(batch)
    ]
    assert tokenizer.decode(ids).to_pylist() == batch


def test_decoding_invalid_utf8_and_unknown_ids_matches_library(tokenizer, library):
    rng = random.Random(0)
    candidate_ids = [
        *range(256),
        *rng.sample(range(50_256), 200),
        *range(50_256, 50_300),
    ]
    sequences = [rng.choices(candidate_ids, k=8) for _ in range(200)]
    decoded = tokenizer.decode(pa.array(map(packed, sequences))).to_pylist()
    assert decoded == library.decode_batch(sequences, skip_special_tokens=False)


def test_edge_case_rows_round_trip_without_shuffle(spark, tokenizer, library):
    encoded_df = encode_documents(
        make_documents(spark, make_edge_case_rows()), tokenizer
    )
    decoded_df = decode_documents(encoded_df, tokenizer)
    actual = collect_records(decoded_df, "n_tokens")
    assert len(actual) == len(
        make_edge_case_rows()
    ) and "Exchange" not in get_executed_plan(decoded_df)
    for row in actual:
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert (row["token_ids"], row["n_tokens"]) == (packed(ids), len(ids))
        assert row["decoded"] == (row["text"] or "")


def test_rejects_unsupported_tokenizers_and_out_of_order_merges(spark):
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizer(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
    vocab = [*(bytes([byte]) for byte in range(256)), b"\0\0", b"\0\0\0"]
    with pytest.raises(ValueError, match="out of order"):
        compile_merges(vocab, [Merge(256, 0, 257), Merge(0, 0, 256)])
