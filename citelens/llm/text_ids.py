"""Token ids of whole texts, remembering the ids of words already seen.

Byte-level BPE vocabularies split a text by a pattern and encode every match
on its own.  A single space between two characters that are not white space
always starts a new match, so a text can be cut there and each chunk encoded
once: the result is exactly that of encoding the whole text.
"""

from __future__ import annotations

import base64
import functools
import json
import os
import re
from array import array
from collections.abc import Callable

# Split pattern of the rank files; every match is encoded on its own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Marks that often end a word.
END_MARKS = ".,;:!?"
# White space that holds a space and more: there, not every space is a cut.
SPACE_RUN = re.compile(r" \s|\s ")
LONE_SPACE = re.compile(r"(?<!\s) (?!\s)")
# Longer chunks are encoded each time instead of being remembered.
LONGEST_KEPT = 40


def chunks(text: str) -> list[str]:
    """``text`` cut at its lone spaces; every chunk but the first had a space before it."""
    return LONE_SPACE.split(text) if SPACE_RUN.search(text) else text.split(" ")


class WordMemory(dict):
    """Ids of the chunks met so far, as bytes; ``encode`` gives those of any text.

    About ``room`` chunks are remembered, which bounds the memory of a
    worker; chunks met later are encoded whenever they come up.
    """

    def __init__(self, encode: Callable[[str], bytes], room: int = 500_000):
        super().__init__()
        self.encode = encode
        self.room = room
        self.marks = {mark: encode(mark) for mark in END_MARKS}

    def __missing__(self, chunk: str) -> bytes:
        # A mark behind a letter is always a match of its own.
        if chunk[-1:] in self.marks and chunk[-2:-1].isalpha():
            ids = self[chunk[:-1]] + self.marks[chunk[-1]]
        else:
            ids = self.encode(f" {chunk}")
        if len(self) < self.room and len(chunk) <= LONGEST_KEPT:
            self[chunk] = ids
        return ids

    def ids(self, text: str) -> bytes:
        """Ids of a whole text."""
        if not text:
            return b""
        first, *rest = chunks(text)
        return self.encode(first) + b"".join(map(self.__getitem__, rest))


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ids of a rank file: a base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@functools.lru_cache(maxsize=2)
def text_encoder(path: str, pattern: str = SPLIT_PATTERN, special: tuple[tuple[str, int], ...] = ()) -> WordMemory:
    """Encoder of the rank file ``path``; ids are unsigned 32-bit numbers.

    Where a text holds one of the ``special`` tokens (text without white
    space, id), it gets that token's id; without any, such text is read like
    all other.  One encoder per worker process and file.
    """
    import tiktoken

    encoding = tiktoken.Encoding(path, pat_str=pattern, mergeable_ranks=read_ranks(path), special_tokens=dict(special))
    encode = functools.partial(encoding.encode, allowed_special="all") if special else encoding.encode_ordinary
    return WordMemory(lambda text: array("I", encode(text)).tobytes())


def special_tokens(path: str) -> tuple[tuple[str, int], ...]:
    """The special tokens (text, id) that a tokenizer's JSON file adds to its vocabulary."""
    with open(path, encoding="utf-8") as file:
        return tuple((token["content"], token["id"]) for token in json.load(file)["added_tokens"] if token["special"])


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder`` (default: the TOKENIZER_DIR environment variable)."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of the vocabulary files or set TOKENIZER_DIR")
    return os.path.join(folder, name)
