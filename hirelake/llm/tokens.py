"""Encode text as token ids using a `tokenizers` definition file, without special tokens.

Plain byte-level BPE runs on `tiktoken`, which produces the same ids five times faster. Special-token
strings are encoded as ordinary text, which prevents documents from injecting special tokens.
"""

import json
import os
from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass
from functools import cache
from itertools import chain
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The byte-level BPE pre-tokenization regex. Grouping the alternatives that have no lookahead makes them much faster.
_PRETOKENIZER_PATTERN = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON `definition`, its `highest_id` and, for plain byte-level BPE, its merge `ranks`."""

    definition: str
    highest_id: int
    ranks: dict[bytes, int] | None

    def encoder(self) -> Callable[[str], np.ndarray]:
        """Build a function that encodes text as token ids. Call once per task to amortize the setup cost."""
        bpe = self.ranks and tiktoken.Encoding(
            "bpe",
            pat_str=_PRETOKENIZER_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

        @cache
        def get_fallback_tokenizer() -> Tokenizer:
            tokenizer = Tokenizer.from_str(self.definition)
            tokenizer.encode_special_tokens = True
            tokenizer.no_truncation()
            tokenizer.no_padding()
            return tokenizer

        def encode(text: str) -> np.ndarray:
            if bpe:
                # tiktoken's regex engine fails on a million consecutive whitespace characters.
                with suppress(ValueError):
                    return bpe.encode_to_numpy(text, disallowed_special=())
            return np.array(
                get_fallback_tokenizer().encode(text, add_special_tokens=False).ids,
                np.uint32,
            )

        return encode


def read_tokenizer(filename: str, directory: str | None = None) -> Vocabulary:
    """Read a tokenizer definition file. `directory` defaults to `$TOKENIZER_DIR`."""
    text = Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text(
        encoding="utf-8"
    )
    definition = json.loads(text)
    vocab = definition["model"]["vocab"]
    ids = vocab.values() if isinstance(vocab, dict) else range(len(vocab))
    highest_id = max(chain(ids, (token["id"] for token in definition["added_tokens"])))
    return Vocabulary(text, highest_id, _merge_ranks(definition))


def _merge_ranks(definition: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids if pre-tokenization uses only `_PRETOKENIZER_PATTERN` and ids follow merge order."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    if (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex")) != (
        "BPE",
        "ByteLevel",
        True,
    ):
        return None
    unsupported_options = [definition["normalizer"], pre_tokenizer["add_prefix_space"]]
    unsupported_options += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    if any(unsupported_options) or not all(
        token["special"] for token in definition["added_tokens"]
    ):
        return None

    # Printable bytes map to their own code points; the rest map, in order, to code points starting at U+0100.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unprintable = sorted(set(range(0x100)) - set(printable))
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(0x100 + i): byte for i, byte in enumerate(unprintable)
    }
    vocab = model["vocab"]
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    if (
        not char_to_byte.keys() <= vocab.keys()
        or (np.diff([vocab[token] for token in merged_tokens]) <= 0).any()
    ):
        return None
    return {
        bytes(map(char_to_byte.get, token)): vocab[token]
        for token in [*char_to_byte, *merged_tokens]
    }
