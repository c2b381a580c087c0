"""Work on many texts at once by their distinct words.

Texts repeat most of their words, so what depends on a word alone is worked out
once per distinct word of a batch and then added up per text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text is handled in portions of about so many bytes.
PORTION = 24_000_000
SPACE = 32


def portions(batch: pa.RecordBatch, column: str = "text", limit: int = PORTION):
    """Slices of a batch, each with about ``limit`` bytes in a text column (or one row)."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy().astype(np.int64)
    part = np.cumsum(lengths) // limit
    bounds = [0, *(np.flatnonzero(np.diff(part)) + 1), len(lengths)]
    for a, b in zip(bounds, bounds[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def split_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """Cut texts at ASCII white space: the distinct words, the place there of each
    word in turn, and where each text's words begin (one bound more than texts).
    White space at a text's edge gives an empty word; null is an empty text."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = split.flatten().dictionary_encode()
    offsets = split.offsets.to_numpy()
    return words.dictionary, words.indices.to_numpy(), (offsets - offsets[0]).astype(np.int64)


def sum_by_text(values: np.ndarray, index: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` (one a distinct word) over each text's words."""
    texts = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    return np.bincount(texts, weights=values[index], minlength=len(bounds) - 1)


def character_events(words: list[str], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Every character of the words, and the space behind each, with what precedes it.

    Returns ``(grams, owner)``: ``grams[k]`` has the code point ``order - 1 - k``
    places back, so ``grams[-1]`` is the character itself; places before the word's
    start are spaces.  ``owner`` is the word's place in ``words``.  Spaces inside a
    word part it in two; a word without characters has no event.
    """
    text = np.frombuffer((" " + "".join(w + " " for w in words)).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(words)), np.fromiter((len(w) + 1 for w in words), np.int64, len(words)))
    at = np.arange(1, len(text))
    last_space = np.maximum.accumulate(np.where(text == SPACE, np.arange(len(text)), 0))[:-1]
    events = ~((text[1:] == SPACE) & (text[:-1] == SPACE))
    at, back, owner = at[events], (at - last_space)[events], owner[events]
    return np.stack([np.where(k <= back, text[np.maximum(at - k, 0)], SPACE) if k else text[at]
                     for k in range(order - 1, -1, -1)]), owner


def text_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of texts in a row, and where each begins (one bound more than
    texts).  Null is not allowed."""
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    bounds = np.frombuffer(texts.buffers()[1], kind, len(texts) + 1, texts.offset * np.dtype(kind).itemsize)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    return data, (bounds - bounds[0]).astype(np.int64)
