"""Pack documents into slabs: chunks of whole documents with dictionary-encoded tokens.

A token is either an ASCII-lowercased word or the boundary token, which ends a text and also serves
as the context of its first word. Each slab has its own vocabulary, so tokens are identified across
slabs by their 64-bit hash.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from xxhash import xxh64_intdigest

from hazeline.llm.packed import Arrays, Message, to_record_batch

SLAB_BYTES = 8 * 2**20
# Uppercase, so it cannot collide with a lowercased word.
_BOUNDARY_TOKEN = "END"
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE_MULTIPLIER = np.uint64(pow(int(_ODD_MULTIPLIER), -1, 2**64))


class Pairs(NamedTuple):
    """A slab's distinct (context, next token) bigrams, sorted by key.

    ``dishes`` holds the next tokens, and ``of_token`` maps each token position to its bigram.
    """

    keys: np.ndarray
    contexts: np.ndarray
    dishes: np.ndarray
    of_token: np.ndarray


def to_slabs(
    batches: Iterator[pa.RecordBatch], slab_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split (``doc_id``, ``text``, ``training``) rows into slabs, yielding one packed row each."""
    slab_id = TaskContext.get().partitionId() << 32
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy() + 1)
        starts = np.flatnonzero(np.diff(ends // slab_bytes, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            slab = _build_slab(batch.slice(start, end - start))
            sizes = {"tokens": len(slab["codes"]), "words": len(slab["words"])}
            yield to_record_batch([Message(slab_id, "slab", slab, sizes)], slab_id)
            slab_id += 1


def pair_keys(contexts: np.ndarray, dishes: np.ndarray) -> np.ndarray:
    """Combine word hashes into bigram keys that partition evenly, even when they share a word."""
    return contexts * _ODD_MULTIPLIER + dishes


def decode_pair_keys(
    keys: np.ndarray, named: np.ndarray, is_dish: np.ndarray
) -> np.ndarray:
    """Recover the context and next-token hashes from bigram keys and one known hash per key.

    `named` holds the next token's hash where `is_dish` is true, and the context's hash otherwise.
    """
    contexts = np.where(is_dish, (keys - named) * _INVERSE_MULTIPLIER, named)
    return np.stack([contexts, keys - contexts * _ODD_MULTIPLIER])


def extract_pairs(slab: Arrays) -> Pairs:
    # Every text ends with the boundary token, which doubles as the next text's initial context.
    targets = slab["codes"]
    contexts = np.roll(slab["codes"], 1)
    token_keys = pair_keys(slab["words"][contexts], slab["words"][targets])
    keys, pair_indices = np.unique(token_keys, return_inverse=True)
    token_indices = np.empty(len(keys), np.int32)
    token_indices[pair_indices] = np.arange(len(pair_indices), dtype=np.int32)
    return Pairs(keys, contexts[token_indices], targets[token_indices], pair_indices)


def training_token_mask(slab: Arrays) -> np.ndarray:
    return np.repeat(slab["training"], slab["lengths"])


def _build_slab(docs: pa.RecordBatch) -> Arrays:
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(docs["text"]), _BOUNDARY_TOKEN, " "
    )
    tokens = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
    encoded = tokens.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    # Give the most frequent words the lowest codes, which compress best.
    order = np.lexsort([word_hashes, -np.bincount(encoded.indices)])
    return {
        "doc_id": docs["doc_id"].fill_null(0).to_numpy(),
        "lacks_id": docs["doc_id"].is_null().to_numpy(zero_copy_only=False),
        "training": docs["training"].to_numpy(zero_copy_only=False),
        "lengths": tokens.value_lengths().to_numpy(),
        "codes": np.argsort(order).astype(np.int32)[encoded.indices],
        "words": word_hashes[order],
    }
