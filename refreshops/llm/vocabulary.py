"""A trained byte-pair encoding (BPE) vocabulary, loaded from a ``tokenizers`` JSON file."""

import json
import re
import unicodedata
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import PreTokenizer

from refreshops.llm.batches import Texts

# Supported pre-tokenization patterns: one keeps each word's leading space, the other drops it.
LEADING_SPACE_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
NO_SPACE_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Vocabulary files store these bytes as-is and map the rest to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + i): byte for i, byte in enumerate(_UNPRINTABLE)
}
# This byte never occurs in UTF-8, so it distinguishes special tokens from words with the same text.
_SPECIAL_TOKEN_MARKER = b"\xff"
# Latin, Greek and Cyrillic precede this code point. From here on, letter classes and combining
# marks depend on the Unicode version, so the file's own normalizer and pre-tokenizer must be used.
_FIRST_UNSTABLE_CHAR = "\u0530"
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = "single_word", "lstrip", "rstrip", "normalized"


@dataclass(frozen=True)
class Vocabulary:
    """The pre-tokenization rules, byte-level token ids and merge table of a BPE tokenizer."""

    normalizers: tuple[Callable[[str], str], ...]
    word_pattern: regex.Pattern
    # The ``tokenizers`` implementations of the two steps above, which are several times slower.
    file_steps: tuple[Normalizer | None, PreTokenizer]
    special_ids: dict[str, int]
    # Token id of each byte, in non-final and word-final position.
    byte_ids: np.ndarray
    final_byte_ids: np.ndarray
    # Indexed by merge rank: the id pair, packed as ``left << 32 | right``, and the merged token id.
    pairs: np.ndarray
    merged: np.ndarray
    spellings: pa.Array
    joiner: bytes

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        """Load a byte-level BPE vocabulary, raising ``ValueError`` on unsupported features."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        decoder = spec["decoder"] and spec["decoder"]["type"]
        if (
            model["type"] != "BPE"
            or decoder not in (None, "ByteLevel")
            or any(map(model.get, _UNSUPPORTED_OPTIONS))
            or any(
                token[option]
                for token in added_tokens
                for option in _UNSUPPORTED_TOKEN_OPTIONS
            )
        ):
            raise ValueError(f"{path} is not a plain byte-pair vocabulary")

        ids = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        special_ids = {token["content"]: token["id"] for token in added_tokens}
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        alphabet = sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)
        to_bytes = (
            (lambda token: bytes(map(_CHAR_TO_BYTE.get, token)))
            if decoder
            else str.encode
        )
        id_to_bytes = {token_id: to_bytes(token) for token, token_id in ids.items()}
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in special_ids.items()
        }
        pattern = _get_pretokenizer_pattern(spec["pre_tokenizer"] or {})
        normalizers = tuple(_build_normalizers(spec["normalizer"], pattern))
        tokenizer = Tokenizer.from_file(str(path))
        return cls(
            normalizers=normalizers,
            word_pattern=regex.compile(pattern),
            file_steps=(tokenizer.normalizer, tokenizer.pre_tokenizer),
            special_ids=special_ids,
            byte_ids=np.array([ids[char] for char in alphabet], np.int32),
            final_byte_ids=np.array(
                [ids[char + suffix] for char in alphabet], np.int32
            ),
            pairs=np.array(
                [ids[left] << 32 | ids[right] for left, right in merges], np.int64
            ),
            merged=np.array([ids[left + right] for left, right in merges], np.int32),
            spellings=pa.array(
                [id_to_bytes[token_id] for token_id in range(len(id_to_bytes))]
            ),
            joiner=b"" if decoder else b" ",
        )

    @property
    def keeps_spaces(self) -> bool:
        """Whether whitespace is encoded rather than dropped."""
        return self.word_pattern.pattern == LEADING_SPACE_WORD_PATTERN

    @property
    def no_rank(self) -> int:
        """The sentinel rank for pairs with no merge rule, greater than any valid rank."""
        return len(self.pairs)

    @cached_property
    def rank_by_pair(self) -> dict[tuple[int, int], int]:
        """A mapping from each mergeable pair of token ids to its merge rank."""
        return {
            divmod(pair, 1 << 32): rank for rank, pair in enumerate(self.pairs.tolist())
        }

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each (left, right) pair, or ``no_rank`` if it has none."""
        indices = self._pair_index.get_indexer(
            (left.astype(np.int64) << 32 | right).ravel()
        )
        return np.where(indices < 0, self.no_rank, indices).reshape(left.shape)

    def words(self, chunks: Iterable[bytes]) -> pa.ListArray:
        """Pre-tokenize each text chunk into normalized words and special tokens."""
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        split_specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split
        words, offsets = [], [0]
        for chunk in chunks:
            for i, text in enumerate(split_specials(chunk.decode(errors="replace"))):
                if i % 2:
                    words.append(_SPECIAL_TOKEN_MARKER + text.encode())
                elif text.isascii() or max(text) < _FIRST_UNSTABLE_CHAR:
                    for normalize in self.normalizers:
                        text = normalize(text)
                    words += self.word_pattern.findall(text)
                else:
                    words += self._unsettled_words(text)
            offsets.append(len(words))
        return pa.ListArray.from_arrays(offsets, pa.array(words, pa.large_binary()))

    def first_parts(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of unmerged token ids, and each word's offset and length in it."""
        packed = Texts.of(words)
        starts = packed.bounds[:-1]
        sizes = np.diff(packed.bounds) - 1
        ids = self.byte_ids[packed.data]
        last_indices = starts + sizes - 1
        ids[last_indices] = self.final_byte_ids[packed.data[last_indices]]
        for i in np.flatnonzero(packed.data[starts] == ord(_SPECIAL_TOKEN_MARKER)):
            ids[starts[i]], sizes[i] = (
                self.special_ids[words[i].as_py()[1:].decode()],
                1,
            )
        return ids, starts, sizes

    def _unsettled_words(self, text: str) -> list[bytes]:
        normalizer, splitter = self.file_steps
        words = splitter.pre_tokenize_str(
            normalizer.normalize_str(text) if normalizer else text
        )
        return [bytes(map(_CHAR_TO_BYTE.get, word)) for word, _ in words]

    @cached_property
    def _pair_index(self) -> pd.Index:
        return pd.Index(self.pairs)


def _get_pretokenizer_pattern(spec: dict) -> str:
    match spec.get("pretokenizers", [spec]):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return LEADING_SPACE_WORD_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if (
            pattern == NO_SPACE_WORD_PATTERN
        ):
            return NO_SPACE_WORD_PATTERN
    raise ValueError(f"unsupported way of finding words: {spec}")


def _build_normalizers(
    spec: dict | None, word_pattern: str
) -> list[Callable[[str], str]]:
    match spec:
        case None:
            return []
        case {"type": "Sequence", "normalizers": steps}:
            return [
                func
                for step in steps
                for func in _build_normalizers(step, word_pattern)
            ]
        case {"type": "NFC" | "NFD" as form}:
            return [partial(unicodedata.normalize, form)]
        case {"type": "Lowercase"}:
            return [_lowercase_per_char]
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            if word_pattern == NO_SPACE_WORD_PATTERN:
                return []
    raise ValueError(f"unsupported normalizer: {spec}")


def _lowercase_per_char(text: str) -> str:
    """Lowercase each character independently, bypassing the Greek final-sigma rule."""
    return text.replace("Σ", "σ").lower()
