"""Word shingles of whole Arrow batches of texts, computed column-wise."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values scrambled so that every bit depends on all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in turn, and where each text's words start and end among them.

    Words are parted by white space and compared by their lower-case letters and digits;
    what holds neither is no word. Null texts have no words.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    for sign in "\n\r\t\v\f":
        texts = pc.replace_substring(texts, sign, " ")
    lists = pc.split_pattern(texts, " ")
    offsets = np.asarray(lists.offsets) - lists.offsets[0].as_py()
    coded = lists.flatten().dictionary_encode()
    words = pc.replace_substring_regex(pc.utf8_lower(coded.dictionary), r"[^\p{L}\p{N}]+", "")
    hashes = pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)
    word = np.asarray(coded.indices)
    full = np.asarray(pc.greater(pc.binary_length(words), 0))[word]
    before = np.concatenate([[0], np.cumsum(full)])
    return hashes[word[full]], before[offsets]


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on; shingles may cross texts."""
    count = max(0, len(words) - size + 1)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[i : i + count]
    return mixed(total)


def bits_of(hashes: np.ndarray) -> np.ndarray:
    """A row of 64 zeros and ones for each hash, lowest bit first."""
    return np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def from_bits(bits: np.ndarray) -> np.ndarray:
    """The inverse of :func:`bits_of`."""
    return np.packbits(bits, axis=1, bitorder="little").view("<u8").ravel()


#: Each byte of a UTF-8 text as part of a word, A to Z in lower case, or as a space.
_WORD_BYTES = bytes(
    b | 0x20 if 65 <= b <= 90 else b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)
)
#: Bytes of a text that are cut into words at a time.
_PIECE = 1 << 20


def coded_words(text: bytes, codes: dict[bytes, int]) -> np.ndarray:
    """The code of each word of a UTF-8 text, or -1.

    Words are stretches of ASCII letters and digits and of all characters beyond ASCII; only
    A to Z are taken in lower case.
    """
    text, found, start = text.translate(_WORD_BYTES), [], 0
    while start < len(text):
        end = text.find(b" ", start + _PIECE)
        end = len(text) if end < 0 else end
        words = text[start:end].split()
        found.append(np.fromiter(map(codes.get, words, repeat(-1)), np.int32, len(words)))
        start = end
    return np.concatenate(found) if found else np.zeros(0, np.int32)


def plain_words(text: str) -> list[bytes]:
    """The words that :func:`coded_words` codes."""
    return text.encode().translate(_WORD_BYTES).split()
