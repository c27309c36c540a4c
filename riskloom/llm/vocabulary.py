"""Byte-level BPE vocabularies, read from the JSON files of the ``tokenizers`` library."""

import json
import os
import re
from collections.abc import Sequence
from operator import itemgetter
from pathlib import Path

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import split
from tokenizers import Tokenizer

from riskloom.llm.ragged_merging import MergeTable, merge_by_rank

# Bytes that map to themselves in a byte-level vocabulary; the rest map to code points from U+0100.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_OTHER_BYTES = sorted(set(range(0x100)) - set(_VISIBLE_BYTES))
_CHAR_TO_BYTE = {chr(byte): byte for byte in _VISIBLE_BYTES} | {
    chr(0x100 + index): byte for index, byte in enumerate(_OTHER_BYTES)
}

# Words that encode differently together than separately if a tokenizer crosses word boundaries.
_PROBE_WORDS = ["It's", "  12345", " Cafés!", "\n\nEnd.", "\nof", " \t\n it", " "]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def split_words(text: Column) -> Column:
    """Split text before each space or line feed that follows non-whitespace, keeping all characters.

    No token spans these boundaries, so a text's token IDs are the concatenation of its words' IDs.
    """
    return split(text, r"(?=[ \n])(?<=\P{IsWhite_Space})")


class Vocabulary:
    """The merges and pieces of a byte-level BPE tokenizer, with an optional end-of-word suffix.

    Uses the file's own normalizer and pre-tokenizer, so Unicode handling matches the tokenizer
    exactly. Raises ``ValueError`` for any other type of tokenizer.
    """

    def __init__(self, path: str):
        content = Path(path).read_text(encoding="utf-8")
        spec = json.loads(content)
        tokenizer = Tokenizer.from_str(content)
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        if model["type"] != "BPE" or not _CHAR_TO_BYTE.keys() <= model["vocab"].keys():
            raise ValueError(f"{path} is not a byte-level BPE tokenizer")
        if any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ):
            raise ValueError(f"{path} does more than apply its merges by rank")
        for token in added_tokens:
            if any(
                map(token.get, ("single_word", "lstrip", "rstrip", "normalized"))
            ) or re.search(r"\s", token["content"]):
                raise ValueError(
                    f"{token['content']!r} of {path} depends on its surroundings"
                )

        self._ids = model["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        self._special_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._inner_ids, self._final_ids = self._byte_ids(""), self._byte_ids(
            self._word_end
        )
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = MergeTable(
            [itemgetter(a, b, a + b)(self._ids) for a, b in pairs]
        )
        self.size = 1 + max([*self._ids.values(), *self._special_ids.values()])

        expected_ids = tokenizer.encode(
            "".join(_PROBE_WORDS), add_special_tokens=False
        ).ids
        if self.encode(_PROBE_WORDS)[0].tolist() != expected_ids:
            raise ValueError(f"The tokens of {path} depend on neighbouring words")

    def _byte_ids(self, suffix: str) -> np.ndarray:
        ids = np.zeros(1 + ord(max(_CHAR_TO_BYTE)), np.int32)
        for char in _CHAR_TO_BYTE:
            ids[ord(char)] = self._ids[char + suffix]
        return ids

    def encode(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of ``words`` and the token count of each word."""
        normalize = (
            self._normalizer.normalize_str if self._normalizer is not None else str
        )
        pre_tokenize = self._pre_tokenizer.pre_tokenize_str
        split_specials = self._specials.split
        pre_tokens = []
        word_offsets = [0]
        special_ids = {}
        for word in words:
            for index, part in enumerate(split_specials(word)):
                if index % 2:
                    # A special token gets a single-symbol placeholder, whose ID is filled in below.
                    special_ids[len(pre_tokens)] = self._special_ids[part]
                    pre_tokens.append("?")
                else:
                    pre_tokens += [piece for piece, _ in pre_tokenize(normalize(part))]
            word_offsets.append(len(pre_tokens))

        lengths = np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-16-le"), "<u2")
        last_indices = np.cumsum(lengths) - 1
        symbols = self._inner_ids[code_points]
        symbols[last_indices] = self._final_ids[code_points[last_indices]]
        symbols[last_indices[list(special_ids)]] = list(special_ids.values())
        ids, token_counts = merge_by_rank(symbols, lengths, self._merges)
        return ids, np.diff(np.append(0, np.cumsum(token_counts))[word_offsets])

    def pieces(self) -> dict[int, bytes]:
        """Map each token ID to its bytes. An end-of-word suffix decodes to a space."""
        pieces = {}
        for token, token_id in self._ids.items():
            stem = token.removesuffix(self._word_end)
            pieces[token_id] = bytes(map(_CHAR_TO_BYTE.get, stem)) + b" " * (
                stem != token
            )
        return pieces | {
            token_id: token.encode() for token, token_id in self._special_ids.items()
        }
