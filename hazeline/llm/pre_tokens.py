r"""Vectorised pre-tokenization of text batches for byte-level BPE, equivalent to matching

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Whether a match starts at a position depends only on a few surrounding characters, so all starts
can be found with array operations.
"""

from functools import cache

import numpy as np
from tokenizers import Regex, pre_tokenizers

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# Higher Unicode planes contain no letters, numbers or whitespace.
_CLASSIFIED_CODE_POINTS = 0x40000


@cache
def character_kinds() -> np.ndarray:
    """Return each code point's character class according to the ``tokenizers`` library.

    Regex engines follow different Unicode versions, so they disagree on recently added letters.
    """
    characters = "".join(
        chr(0 if 0xD800 <= n < 0xE000 else n) for n in range(_CLASSIFIED_CODE_POINTS)
    )
    kinds = np.full(_CLASSIFIED_CODE_POINTS, _OTHER, np.uint8)
    for kind, pattern in ((_LETTER, r"\p{L}"), (_NUMBER, r"\p{N}"), (_SPACE, r"\s")):
        runs = pre_tokenizers.Split(
            Regex(f"[^{pattern}]+"), "removed"
        ).pre_tokenize_str(characters)
        for _, (start, end) in runs:
            kinds[start:end] = kind
    return kinds


def mark_starts(
    utf8: np.ndarray, offsets: np.ndarray, kind_lookup: np.ndarray
) -> np.ndarray:
    """Return a mask of pre-token starts for each byte plus the end. `offsets` delimit the texts."""
    kinds = _byte_kinds(utf8, kind_lookup)
    is_boundary = np.zeros(len(utf8) + 3, bool)
    is_boundary[offsets] = True
    starts = is_boundary[:-2].copy()
    starts[1:-1] |= kinds[1:] != kinds[:-1]

    # Split off the last character of non-trailing whitespace. A space joins the next pre-token.
    after_space = (
        np.flatnonzero((kinds[:-1] == _SPACE) & starts[1:-1] & ~is_boundary[1:-3]) + 1
    )
    starts[after_space] = utf8[after_space - 1] != ord(" ")
    last_space = after_space - 1
    for _ in range(2):
        last_space -= utf8[last_space] >> 6 == 0b10
    starts[last_space] = True

    apostrophes = np.flatnonzero((utf8 == ord("'")) & starts[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for i, letter in enumerate(suffix, start=1):
            next_bytes = utf8.take(matches + i, mode="clip")
            matches = matches[~is_boundary[matches + i] & (next_bytes == letter)]
        starts[matches + 1] = False
        starts[matches + 1 + len(suffix)] = True
    return starts


def _byte_kinds(utf8: np.ndarray, kind_lookup: np.ndarray) -> np.ndarray:
    kinds = np.frombuffer(
        bytearray(utf8).translate(kind_lookup[:256].tobytes()), np.uint8
    )
    non_ascii = np.flatnonzero(utf8 >= 0x80)
    code_points = np.frombuffer(
        utf8[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    n_bytes = 2 + (code_points >= 0x800).astype(int) + (code_points >= 0x10000)
    kinds[non_ascii] = np.repeat(kind_lookup.take(code_points, mode="clip"), n_bytes)
    return kinds
