"""Tokenize texts into sequences of word hashes."""

import sys
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import regex
from xxhash import xxh3_64_digest

from searchtrail.llm.arrays import HashSequences, mix_hashes, lengths_to_offsets

# Scripts that are written without spaces; each of their letters counts as a word.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]+"
)
_SINGLE_CHAR_WORD_FLAG = 1 << 30
_HASH_BASE = 0xD1342543DE82EF95
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 2**64)
# Words are hashed in blocks of this size to limit memory use on very long texts.
_WORDS_PER_BLOCK = 8_192


@dataclass(frozen=True)
class HashedWords(HashSequences):
    """Word hashes, with each word's start and end offsets in its source text, measured in code points."""

    starts: np.ndarray
    ends: np.ndarray

    def span(self, text_index: int, first_word: int, last_word: int) -> dict[str, int]:
        offset = self.offsets[text_index]
        return {
            "start": int(self.starts[offset + first_word]),
            "end": int(self.ends[offset + last_word]),
        }


def hash_whitespace_tokens(texts: Iterable[bytes]) -> HashSequences:
    """Split on ASCII whitespace and hash each token, keeping punctuation and lowercasing only ASCII letters."""
    packed = [b"".join(map(xxh3_64_digest, text.lower().split())) for text in texts]
    return HashSequences(
        np.frombuffer(b"".join(packed), "<u8"),
        lengths_to_offsets([len(hashes) // 8 for hashes in packed]),
    )


def hash_normalized_words(
    texts: Sequence[str], stems: Sequence[int] = ()
) -> HashedWords:
    """Hash each run of letters and digits, ignoring case, punctuation and whitespace.

    With ``stems``, each word gets a row of hashes: one for the whole word, then one for its prefix of each length.
    """
    chars = _build_casefold_table().take(
        np.frombuffer(" ".join(["", *texts, ""]).encode("utf-32-le"), "<u4")
    )
    is_word_char = chars > 0
    is_single_char_word = chars >= _SINGLE_CHAR_WORD_FLAG
    is_boundary = (
        ~is_word_char[:-1]
        | ~is_word_char[1:]
        | is_single_char_word[:-1]
        | is_single_char_word[1:]
    )
    starts = np.flatnonzero(is_boundary & is_word_char[1:]) + 1
    ends = np.flatnonzero(is_boundary & is_word_char[:-1]) + 1
    hashes = np.empty((len(starts), 1 + len(stems)), np.uint64)
    for first_word in range(0, len(starts), _WORDS_PER_BLOCK):
        block, block_offset = (
            slice(first_word, first_word + _WORDS_PER_BLOCK),
            starts[first_word],
        )
        span_ends = np.column_stack(
            [
                ends[block],
                *(
                    np.minimum(ends[block], starts[block] + stem_length)
                    for stem_length in stems
                ),
            ]
        )
        hashes[block] = _polynomial_hashes(
            chars[block_offset : ends[block][-1]],
            starts[block, None] - block_offset,
            span_ends - block_offset,
        )
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
    offsets = np.searchsorted(starts, text_starts)
    base_offsets = np.repeat(text_starts[:-1], np.diff(offsets))
    return HashedWords(
        hashes if stems else hashes.ravel(),
        offsets,
        starts - base_offsets,
        ends - base_offsets,
    )


def _polynomial_hashes(
    chars: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute each span's polynomial hash from prefix sums. The inverse base makes it position-independent."""
    powers, inverse_powers = (
        np.full(len(chars), base, np.uint64).cumprod()
        for base in (_HASH_BASE, _INVERSE_HASH_BASE)
    )
    prefix_sums = np.zeros(len(chars) + 1, np.uint64)
    np.cumsum(powers * chars, out=prefix_sums[1:])
    return mix_hashes(
        (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
    )


@cache
def _build_casefold_table() -> np.ndarray:
    """Map each code point to its case-folded form, or to zero if it is not a letter, mark or digit."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    table = np.zeros_like(code_points)
    for match in regex.finditer(r"[\p{L}\p{M}\p{N}]+", all_chars):
        table[slice(*match.span())] = code_points[slice(*match.span())]
    for char in regex.findall(r"[\p{Lu}\p{Lt}\p{Ll}]", all_chars):
        table[ord(char)] = ord(
            char.casefold() if len(char.casefold()) == 1 else char.lower()[0]
        )
    for match in regex.finditer(_UNSPACED_SCRIPT_PATTERN, all_chars):
        unspaced = table[slice(*match.span())]
        unspaced[unspaced > 0] |= _SINGLE_CHAR_WORD_FLAG
    return table
