"""A byte-level BPE tokenizer loaded from a ``tokenizer.json`` file."""

import json
import os
import re
import string
from pathlib import Path
from typing import Self

from tokenizers import Tokenizer

_NEVER_MATCH_PATTERN = "(?!)"
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_MATCHING = ("single_word", "lstrip", "rstrip", "normalized")

# Normalizers and a split pattern that are known never to use context across a word boundary.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_LOCAL_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# ASCII and Latin-1 letters, which the steps above process independently of adjacent characters.
_PLAIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)


def _get_pipeline_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []


def _supports_chunking(normalizers: list[dict], pre_tokenizers: list[dict]) -> bool:
    *split_steps, byte_level = pre_tokenizers
    return (
        all(step in _LOCAL_NORMALIZERS for step in normalizers)
        and split_steps == ([] if byte_level.get("use_regex", True) else [_LOCAL_SPLIT])
        and not byte_level["add_prefix_space"]
    )


class Vocabulary:
    """A tokenizer's tokens and merge rules. Memory use depends on the file, not on the corpus.

    ``merges`` holds (left, right, merged) token ids in rank order. ``splits_locally`` is true if
    text can be split at the end of any word and each chunk encoded independently.
    """

    def __init__(self, description: str) -> None:
        """Parse tokenizer JSON; raise ``ValueError`` for unsupported features that affect ids."""
        config = json.loads(description)
        model = config["model"]
        added_tokens = config["added_tokens"]
        pre_tokenizers = _get_pipeline_steps(config["pre_tokenizer"], "pretokenizers")
        if (
            model["type"] != "BPE"
            or not pre_tokenizers
            or pre_tokenizers[-1]["type"] != "ByteLevel"
        ):
            raise ValueError("only byte-level BPE tokenizers are supported")
        unsupported = {name for name in _UNSUPPORTED_OPTIONS if model.get(name)}
        unsupported |= {
            name
            for name in _UNSUPPORTED_MATCHING
            for token in added_tokens
            if token[name]
        }
        if unsupported:
            raise ValueError(f"tokenizers with {sorted(unsupported)} are not supported")

        self._description = description
        self.ids: dict[str, int] = model["vocab"]
        self.special_ids: dict[str, int] = {
            token["content"]: token["id"] for token in added_tokens
        }
        self.size = 1 + max([*self.ids.values(), *self.special_ids.values()])
        self.word_end: str = model.get("end_of_word_suffix") or ""
        self.decoder: str | None = (config["decoder"] or {}).get("type")
        normalizers = _get_pipeline_steps(config["normalizer"], "normalizers")
        self.splits_locally = _supports_chunking(normalizers, pre_tokenizers)
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self.merges = [(self.ids[a], self.ids[b], self.ids[a + b]) for a, b in pairs]
        self._check_merge_order()

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> Self:
        """Load a tokenizer file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            )
        )

    def _check_merge_order(self) -> None:
        rank_by_id = {merged: rank for rank, (_, _, merged) in enumerate(self.merges)}
        for rank, (left, right, merged) in enumerate(self.merges):
            if (
                rank_by_id[merged] != rank
                or max(rank_by_id.get(left, -1), rank_by_id.get(right, -1)) > rank
            ):
                raise ValueError(
                    "each token must come from one merge, after those of its parts"
                )

    def library(self) -> Tokenizer:
        """Build the equivalent Hugging Face ``Tokenizer``."""
        return Tokenizer.from_str(self._description)

    def pre_tokenizer(self) -> "PreTokenizer":
        """Build the pre-tokenizer that runs before the BPE merges."""
        return PreTokenizer(self, self.library())

    def spellings(self) -> list[str | None]:
        """Return the token strings indexed by id, with None for unused ids."""
        token_by_id = {
            token_id: token for token, token_id in (self.ids | self.special_ids).items()
        }
        return [token_by_id.get(token_id) for token_id in range(self.size)]


class PreTokenizer:
    """Extracts special tokens, then normalizes and splits the text between them.

    Normalization and splitting are delegated to the tokenizers library, so rare characters are
    classified exactly as in model training. Call overhead dominates for short words, so a single
    word of ASCII or Latin-1 letters takes a fast path through a precomputed translation table.
    """

    def __init__(self, vocabulary: Vocabulary, tokenizer: Tokenizer) -> None:
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._special_ids = vocabulary.special_ids
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or _NEVER_MATCH_PATTERN})"
        )
        word_pattern = (
            f"([ \n]?)([{_PLAIN_LETTERS}]+)"
            if vocabulary.splits_locally
            else _NEVER_MATCH_PATTERN
        )
        self._plain_word = re.compile(word_pattern).fullmatch
        self._letters = {
            ord(char): "".join(self._words(char)) for char in _PLAIN_LETTERS
        }
        self._leads = {
            whitespace: self._lead(whitespace) for whitespace in ("", " ", "\n")
        }

    def __call__(self, text: str) -> list[str | int]:
        """Split text into byte-level words and special token ids, preserving their order."""
        if word_match := self._plain_word(text):
            leading_words, prefix = self._leads[word_match[1]]
            return [*leading_words, prefix + word_match[2].translate(self._letters)]
        pieces: list[str | int] = []
        for index, part in enumerate(self._special.split(text)):
            pieces += [self._special_ids[part]] if index % 2 else self._words(part)
        return pieces

    def _lead(self, whitespace: str) -> tuple[list[str], str]:
        """Pre-tokenize leading whitespace into standalone words and a prefix for the next word."""
        *leading_words, word = self._words(f"{whitespace}a")
        return leading_words, word[:-1]

    def _words(self, text: str) -> list[str]:
        return [word for word, _ in self._split(self._normalize(text))]
