"""A byte-level BPE tokenizer, compiled once and broadcast to the executors."""

import json
import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from hazeline.llm.automaton import Automaton, LabelMatcher, Merge, compile_merges
from hazeline.llm.pre_tokens import character_kinds, mark_starts

ID_BYTES = 4
# Texts are processed in chunks of about this size. Each distinct word is encoded once per chunk.
RUN_BYTES = 8 * 2**20
_DEFAULT_FILE = "byte_bpe_50k.json"


class Tokenizer:
    """Encodes and decodes Arrow arrays inside Spark tasks. The arrays must not contain nulls.

    Each text's token ids are packed as little-endian unsigned 32-bit integers.
    """

    def __init__(self, tables: Broadcast, added_tokens: dict[bytes, int]) -> None:
        self._tables, self._added = tables, added_tokens

    def encode(self, texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [self._encode_run(*chunk) for chunk in _iter_chunks(texts)]
        )

    def count(self, texts: list[str]) -> list[int]:
        encoded = (
            self._encode_run(*chunk)
            for chunk in _iter_chunks(pa.array(texts, pa.large_string()))
        )
        return [
            n
            for ids in encoded
            for n in (pc.binary_length(ids).to_numpy() // ID_BYTES).tolist()
        ]

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode token ids to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        texts = (
            text for chunk in _iter_chunks(ids) for text in self._decode_run(*chunk)
        )
        return pa.array(texts, pa.string())

    def _encode_run(self, utf8: np.ndarray, offsets: np.ndarray) -> pa.Array:
        tables = self._tables.value
        word_offsets = self._word_bounds(utf8, offsets)
        words = _from_buffers(utf8, word_offsets).dictionary_encode()
        automaton = Automaton(*tables["automaton"], LabelMatcher(*tables["matcher"]))
        bpe_ids = _pack_ids(*automaton.encode(*_to_buffers(words.dictionary)))

        added = _pack_ids(
            np.array([*self._added.values()]), np.arange(len(self._added) + 1)
        )
        added_ids = added.take(
            pc.index_in(words.dictionary, pa.array([*self._added], pa.binary()))
        )
        ids, id_offsets = _to_buffers(
            pc.coalesce(added_ids, bpe_ids).take(words.indices)
        )
        return _from_buffers(ids, id_offsets[np.searchsorted(word_offsets, offsets)])

    def _word_bounds(self, utf8: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return word offsets. An added token is a single word and acts as a text boundary."""
        longest_first = sorted(self._added, key=len, reverse=True)
        find = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)").finditer
        spans = [
            match.span()
            for bounds in pairwise(offsets)
            for match in find(utf8.data, *bounds)
        ]
        split_points = np.append(offsets, spans).astype(int)
        is_start = mark_starts(utf8, split_points, self._tables.value["kinds"])
        for start, end in spans:
            is_start[start + 1 : end] = False
        return np.flatnonzero(is_start)

    def _decode_run(self, ids: np.ndarray, offsets: np.ndarray) -> Iterator[str]:
        labels = self._tables.value["labels"]
        utf8, label_offsets = _to_buffers(
            labels.take(np.minimum(ids.view("<u4"), len(labels) - 1))
        )
        for text in _from_buffers(utf8, label_offsets[offsets // ID_BYTES]):
            yield text.as_py().decode(errors="replace")


def load_tokenizer(spark: SparkSession, path: str | None = None) -> Tokenizer:
    """Load and compile a ``tokenizers`` JSON file from the driver's local filesystem.

    Defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``. The size of the broadcast tables
    depends only on the vocabulary: about 20 MB for 50,000 tokens.
    """
    file = Path(path or os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_FILE))
    tables, added_tokens = _compile_tokenizer(file.read_text(encoding="utf-8"))
    return Tokenizer(spark.sparkContext.broadcast(tables), added_tokens)


def _to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their zero-based offsets."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[values.offset :][: len(values) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return _from_buffers(ids.astype("<u4"), offsets * ID_BYTES)


def _iter_chunks(values: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    data, offsets = _to_buffers(values)
    split_points = np.flatnonzero(np.diff(offsets[1:] // RUN_BYTES)) + 1
    for start, end in zip([0, *split_points], [*split_points, len(values)]):
        yield data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[
            start
        ]


@cache
def _compile_tokenizer(config_json: str) -> tuple[dict, dict[bytes, int]]:
    config = json.loads(config_json)
    _require_plain_byte_level(config)
    vocabulary = config["model"]["vocab"]
    char_to_byte = _byte_alphabet()
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    # The last label stays empty, and all unknown ids map to it.
    labels = [b""] * (max([*vocabulary.values(), *added_tokens.values()]) + 2)
    for token, token_id in vocabulary.items():
        if token not in added_tokens:
            labels[token_id] = bytes(char_to_byte[char] for char in token)

    pairs = (
        m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
    )
    merges = [Merge(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
    automaton = compile_merges(labels, merges)
    for content, token_id in added_tokens.items():
        labels[token_id] = content.encode()
    tables = {
        "automaton": automaton[:-1],
        "matcher": tuple(automaton.matcher),
        "labels": pa.array(labels, pa.binary()),
        "kinds": character_kinds(),
    }
    return tables, {
        content.encode(): token_id for content, token_id in added_tokens.items()
    }


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, unsupported))
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or " " in token["content"]
            for token in config["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError("only plain byte-level BPE without a normaliser is supported")


def _byte_alphabet() -> dict[str, int]:
    """Map the characters used in vocabulary files to byte values.

    Visible Latin-1 bytes represent themselves. The rest use code points starting at U+0100.
    """
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(256 + n): b for n, b in enumerate(remapped)
    }
