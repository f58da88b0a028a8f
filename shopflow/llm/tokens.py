"""Token ids of whole texts, through a vocabulary's own library and a bounded memory of words."""

from __future__ import annotations

import base64
import os
import re
from array import array
from functools import lru_cache

#: Words remembered by one task; when full, the memory starts anew.
REMEMBERED = 400_000


def folder(given: str | None = None) -> str:
    """Where the vocabulary files lie: the argument, or the environment's ``TOKENIZER_DIR``."""
    return given or os.environ["TOKENIZER_DIR"]


class ByteLevelEncoder:
    """Ids of a byte-level BPE vocabulary (a ``tokenizers`` JSON file) as little-endian 16-bit numbers.

    Its split pattern never joins a space to what stands before it, unless there is white space on
    both sides.  So a text is cut before each space, and each piece is encoded once and remembered.
    New pieces go through the same vocabulary's rank file (``.tiktoken``, beside the JSON file), which
    is several times faster on short strings.  Texts with white space around a space, or with
    something like a special token, are encoded whole.
    """

    _whole = re.compile(r"\s \s|<\|")
    _pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, path: str) -> None:
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        if self._tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("ids do not fit 16 bits")
        with open(path.removesuffix(".json") + ".tiktoken", "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._pieces = Encoding("pieces", pat_str=self._pattern, mergeable_ranks=ranks, special_tokens={})
        self._known: dict[str, bytes] = {}

    def _encode(self, piece: str) -> bytes:
        return array("H", self._pieces.encode_ordinary(piece)).tobytes()

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if self._whole.search(text):
            return array("H", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        first, *rest = text.split(" ")
        known = self._known
        if new := list(set(rest).difference(known)):
            if len(known) + len(new) > REMEMBERED:
                known.clear()
                new = list(set(rest))
            known.update((piece, self._encode(" " + piece)) for piece in new)
        return b"".join([self._encode(first), *map(known.__getitem__, rest)])


@lru_cache(maxsize=1)
def byte_level_encoder(path: str) -> ByteLevelEncoder:
    """The encoder of this worker process; what it remembers serves its later tasks too."""
    return ByteLevelEncoder(path)


def whole_tokens(path: str) -> frozenset[str]:
    """Vocabulary strings that, as a word of their own, encode to exactly one token; found by encoding each.

    Also proves what lets a text be cut into words: no vocabulary string joins a space to what stands before it.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
        raise ValueError("this vocabulary has tokens that reach over a space")
    words = [piece[1:] for piece in pieces if piece.startswith(SPACE) and len(piece) > 1]
    return frozenset(word for word, ids in zip(words, model.encode(words)) if len(ids) == 1)


SPACE = "▁"  # stands for a space in vocabulary strings


class PieceCounter:
    """Token counts of a ``sentencepiece`` BPE model: known whole tokens count 1, only other words are merged."""

    _runs = re.compile(r" +[^ ]*")

    def __init__(self, path: str, whole: frozenset[str]) -> None:
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_file=path)
        self._whole = whole
        self._known: dict[str, int] = dict.fromkeys(whole, 1)

    def count(self, text: str | None) -> int:
        """Tokens of the whole text; a null or empty text has none."""
        if not text:
            return 0
        text = text.replace(SPACE, " ")
        extra = 0
        if "  " in text or text[0] == " " or text[-1] == " ":
            # runs of spaces have tokens of their own: keep each run with the word behind it
            words = [run[1:] for run in self._runs.findall(" " + text)]
            extra = words.count("")  # a single space at the end
            words = [word for word in words if word]
        else:
            words = text.split(" ")
        known = self._known
        if new := list(set(words).difference(known)):
            if len(known) + len(new) > REMEMBERED:
                known.clear()
                known.update(dict.fromkeys(self._whole, 1))
                new = list(set(words).difference(known))
            known.update(zip(new, map(len, self._model.encode(new, num_threads=1))))
        return extra + sum(map(known.__getitem__, words))
