"""Fast token ids for the two kinds of byte-level BPE vocabularies that the corpus jobs use.

The ranks of a vocabulary file drive a faster encoder than the file's own library, with the same ids.
A vocabulary that keeps white space reads every character alike both ways (the tests go through all of
Unicode).  One that lowers case does not: its texts with control characters, letters outside the Latin
blocks or special strings go to the library itself.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import cache

import regex
import tiktoken

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already keeps every core busy

from tokenizers import Tokenizer

#: How vocabularies that keep white space split a text.
KEEPING_SPACE = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: How vocabularies that drop white space split a text.
DROPPING_SPACE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Stands for the end of a word in the second kind; texts that hold it go to the library.
WORD_END = "\x01"
#: Words remembered by a worker, about 200 bytes each, and the longest that are worth it.
REMEMBERED, LONGEST = 400_000, 40
#: Upper and lower case, splits and normal forms of other characters may differ between libraries.
PLAIN = re.compile(r"[\t-\r -~\xa1-ɏ]*")


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_of() -> dict[str, int]:
    """The byte for which each character of a vocabulary file stands: printable ones for themselves,
    the others for the characters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@cache
def library(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


@cache
def encoder(path: str) -> tiktoken.Encoding:
    """An encoder with the ranks of a vocabulary file."""
    with open(path, encoding="utf-8") as file:
        saved = json.load(file)
    special = {t["content"]: t["id"] for t in saved["added_tokens"]}
    suffix, to_byte = saved["model"]["end_of_word_suffix"], byte_of()
    ranks = {}
    for token, rank in saved["model"]["vocab"].items():
        if token not in special:
            ends = bool(suffix) and token.endswith(suffix)
            ranks[bytes(to_byte[c] for c in (token[:-len(suffix)] if ends else token)) + WORD_END.encode() * ends] = rank
    pattern = rf"[^{WORD_END}]+{WORD_END}" if suffix else KEEPING_SPACE
    return tiktoken.Encoding(os.path.basename(path), pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)


def id_bytes(ids) -> bytes:
    """Token ids as unsigned little-endian 32-bit numbers."""
    return array("I", ids).tobytes()


class WordIds(dict):
    """Token ids of the words met so far, for a vocabulary that lowers case and drops white space."""

    def __init__(self, path: str) -> None:
        super().__init__()
        self.encoder = encoder(path)

    def __missing__(self, word: str) -> bytes:
        parts = DROPPING_SPACE.findall(word.lower())
        ids = id_bytes(self.encoder.encode_ordinary(WORD_END.join([*parts, ""])))
        if len(word) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids


@cache
def words_of(path: str) -> WordIds:
    """A worker's memory for a vocabulary; it serves all tasks of the worker."""
    return WordIds(path)


def word_ids(path: str, text: str) -> bytes:
    """Token ids of a text, for a vocabulary that lowers case and drops white space."""
    if PLAIN.fullmatch(text) and "<|" not in text:
        return b"".join(map(words_of(path).__getitem__, text.split()))
    return id_bytes(library(path).encode(text, add_special_tokens=False).ids)


def text_ids(path: str, text: str) -> list[int]:
    """Token ids of a text, for a vocabulary that keeps white space; special strings become special tokens."""
    return encoder(path).encode(text, allowed_special="all")
