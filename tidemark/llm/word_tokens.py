"""Word-level token ids with a bounded cache, for use inside Spark tasks.

Most words of a corpus repeat, and a tokenizer that drops white space encodes
each white-space-separated word on its own. So every distinct word is encoded
once and its ids are kept as bytes; a document's ids are those of its words,
joined. The result equals encoding the whole text.
"""

from __future__ import annotations

import functools
import re
from array import array

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

ID_TYPE = np.dtype("<u4")

# Words of Latin-1 letters, with punctuation behind them or not. They need no
# normalization but lower-casing, and the tokenizer cuts before the punctuation.
_LATIN = re.compile("^([A-Za-zÀ-ÖØ-öø-ÿ]+)([,.!:;?#$%&*]*)$")


class WordTokenizer:
    """Encodes texts with a lower-casing ``tokenizers`` file that drops white space.

    The cache is emptied when it would hold over ``cache_words`` words, so a
    worker's memory stays bounded whatever the corpus holds. Special tokens
    spelled out in a text are ordinary text.
    """

    def __init__(self, path: str, cache_words: int = 500_000):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        letters = [chr(code) for code in range(0xDF, 0x100)]
        self._spelled = {ord(x): spell.pre_tokenize_str(x)[0][0] for x in letters}
        self._limit = cache_words
        self._cache: dict[str, bytes] = {"": b""}

    def _learn(self, words: set[str]) -> None:
        cache, tokenize, others = self._cache, self._model.tokenize, []
        for word in words:
            match = _LATIN.match(word)
            if not match:
                others.append(word)
                continue
            head, tail = match.groups()
            head = head.lower()
            ids = cache.get(head)
            if ids is None:
                tokens = tokenize(head if head.isascii() else head.translate(self._spelled))
                ids = cache[head] = array("I", [token.id for token in tokens]).tobytes()
            if tail:
                if tail not in cache:
                    cache[tail] = self._encode_whole([tail])[0]
                ids += cache[tail]
            cache[word] = ids
        cache.update(zip(others, self._encode_whole(others)))

    def _encode_whole(self, words: list[str]) -> list[bytes]:
        encoded = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [np.array(one.ids, ID_TYPE).tobytes() for one in encoded]

    def encode_batch(self, texts: list[str | None]) -> list[bytes]:
        """Per text, the ids of the whole text as little-endian 32-bit integers; null is empty."""
        split = [(text or "").replace("\n", " ").split(" ") for text in texts]
        words = set().union(*split)
        if len(self._cache) + len(words) > self._limit:
            self._cache = {"": b""}
        self._learn(words.difference(self._cache))
        return [b"".join(map(self._cache.__getitem__, one)) for one in split]


@functools.lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this Python worker, kept across the tasks that it runs."""
    return WordTokenizer(path)
