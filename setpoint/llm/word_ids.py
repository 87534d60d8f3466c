"""Token ids of texts, looked up word by word, since most words of a corpus repeat.

A text is cut before the spaces that follow a word, and between a Latin letter and a
comma, full stop or line end. Neither byte-pair nor piece vocabularies have tokens
across such a place, so the ids of the parts, end to end, are those of the text.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from functools import cached_property
from itertools import islice

WORDS = re.compile(r" *[A-Za-zÀ-ÖØ-öø-ÿ]+(?=[,.\n])| +[^ ]*|[^ ]+")
#: Other white space and then spaces can share a token; texts with such a place stay whole.
MIXED_SPACE = re.compile(r"[^\S ] (?!\S)")
#: Bytes of remembered words; each takes so many beside its characters.
REMEMBERED, ENTRY = 200_000_000, 200


def cut_words(text: str) -> list[str]:
    return [text] if MIXED_SPACE.search(text) else WORDS.findall(text)


class WordIds:
    """Encodes words with ``encode``, which a subclass makes in each worker, and remembers recent ones."""

    def __init__(self, vocabulary: bytes):
        self.vocabulary, self.known, self.size = vocabulary, {}, 0

    @cached_property
    def encode(self) -> Callable[[list[str]], list[list[int]]]:
        raise NotImplementedError

    def look_up(self, words: list[str]) -> list[bytes]:
        """Ids of each word, as 32-bit integers end to end."""
        if self.size > REMEMBERED:  # the words met first are mostly the frequent ones
            self.known = dict(islice(self.known.items(), len(self.known) // 4))
            self.size = sum(map(len, self.known)) + ENTRY * len(self.known)
        new = [w for w in set(words) if w not in self.known]
        if new:
            self.known.update(zip(new, (array("i", ids).tobytes() for ids in self.encode(new))))
            self.size += sum(map(len, new)) + ENTRY * len(new)
        return list(map(self.known.__getitem__, words))


class BytePairIds(WordIds):
    """Ids of a byte-level vocabulary; its special strings are plain text unless ``special``."""

    def __init__(self, vocabulary: bytes, special: bool = False):
        super().__init__(vocabulary)
        self.special = special

    @cached_property
    def encode(self) -> Callable[[list[str]], list[list[int]]]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self.vocabulary.decode())
        tokenizer.encode_special_tokens = not self.special
        return lambda words: [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]


class PieceIds(WordIds):
    """Ids of a SentencePiece vocabulary, whose encoder puts a space before every word.

    That space is the word's own first one; a word without gets a line end first, which joins no piece.
    """

    @cached_property
    def encode(self) -> Callable[[list[str]], list[list[int]]]:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=self.vocabulary)
        space = [model.piece_to_id("▁")]

        def encode(words: list[str]) -> list[list[int]]:
            found = model.encode([w[1:] if w[0] == " " else f"\n{w}" for w in words], num_threads=1)
            return [(ids or space) if w[0] == " " else ids[2:] for w, ids in zip(words, found)]

        return encode
