"""Token ids of many texts at once with a vocabulary file of the ``tokenizers``
library, encoding each distinct word of a batch only once.

This is exact for vocabularies whose tokens never span white space and which drop
it, such as the lower-casing word BPE that :mod:`sequence_packing` uses.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from graphloom.llm.words import split_words

#: Plain words, with one mark at most behind them.  Their lower-cased stems are encoded
#: many at a time, and the tokens that end a word tell them apart again.
PLAIN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,;:!?]?$"
MARKS = ".,;:!?"
TOGETHER = 500


@lru_cache(maxsize=2)
def load_tokenizer(path: str):
    """The tokenizer and, by id, whether a token ends a word."""
    # Spark already runs a task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
    ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
    return tokenizer, ends


def _flat(encodings) -> tuple[np.ndarray, np.ndarray]:
    """All ids in a row, and how many each encoding has."""
    parts = [np.asarray(e.ids, dtype=np.uint32) for e in encodings]
    return (np.concatenate(parts) if parts else np.empty(0, np.uint32),
            np.fromiter((len(p) for p in parts), np.int64, len(parts)))


def encode_words(words: pa.StringArray, path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of each word: ``(ids, start, length)``, so that word i has
    ``ids[start[i]:start[i] + length[i]]``."""
    tokenizer, ends = load_tokenizer(path)
    encode = lambda texts: _flat(tokenizer.encode_batch_fast(texts, add_special_tokens=False))
    plain = pc.match_substring_regex(words, PLAIN).to_numpy(zero_copy_only=False)
    places = np.flatnonzero(plain)
    some = words.take(pa.array(places))
    trimmed = pc.utf8_rtrim(some, MARKS)
    marked = pc.not_equal(trimmed, some).to_numpy(zero_copy_only=False)
    coded = pc.utf8_lower(trimmed).dictionary_encode()
    stems, stem = coded.dictionary.to_pylist(), coded.indices.to_numpy()
    stem_ids, _ = encode([" ".join(stems[i:i + TOGETHER]) for i in range(0, len(stems), TOGETHER)])
    last = np.flatnonzero(ends[stem_ids]) + 1
    if len(last) != len(stems):
        raise ValueError("the vocabulary doesn't mark where words end")
    first, size = np.append(0, last)[:-1], np.diff(last, prepend=0)

    # Behind the stems' ids stand those of the marks, and then those of all other words.
    mark_ids, _ = encode(list(MARKS))
    mark = pc.index_in(pc.utf8_slice_codeunits(some, -1), pa.array(list(MARKS))).fill_null(0).to_numpy()
    sizes = size[stem] + marked
    stops = np.cumsum(sizes)
    take = np.repeat(first[stem] - (stops - sizes), sizes) + np.arange(stops[-1] if len(stops) else 0)
    take[stops[marked] - 1] = len(stem_ids) + mark[marked]
    ids = np.concatenate([stem_ids, mark_ids])[take]
    other_ids, other_sizes = encode(words.take(pa.array(np.flatnonzero(~plain))).to_pylist())
    start, length = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
    start[places], length[places] = stops - sizes, sizes
    start[~plain], length[~plain] = len(ids) + np.cumsum(other_sizes) - other_sizes, other_sizes
    return np.concatenate([ids, other_ids]), start, length


def encode_texts(texts: pa.StringArray, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row, and the number of ids of each text; null is empty."""
    words, index, bounds = split_words(texts)
    ids, start, length = encode_words(words, path)
    sizes = length[index]
    ends = np.cumsum(sizes)
    # The place in ids of each token: its word's start and its own position in the word.
    take = np.repeat(start[index] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)
    return ids[take], np.diff(np.append(0, ends)[bounds])
