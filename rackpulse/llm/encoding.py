"""Batch-encode texts with a ``tokenizers`` BPE file, tokenizing each distinct word only once.

The tokenizer must pre-tokenize like the GPT-2 and CLIP patterns, where no token continues from a
visible character into whitespace, or from a letter into punctuation. Texts are split at these
boundaries and only the distinct pieces are tokenized, giving the same ids as the full text would.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from rackpulse.llm.arrays import sizes_to_offsets

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Bytes of text to encode per batch. Larger batches have fewer distinct words per byte.
ENCODE_BATCH_BYTES = 2 << 20

# A split between two bytes is safe if their split-after and split-before flags share a bit.
_SPACE_CUT, _PUNCTUATION_CUT = 1, 2
_SPLIT_AFTER_FLAGS = bytes(
    _SPACE_CUT * (32 < byte < 127) + _PUNCTUATION_CUT * bytes([byte]).isalpha()
    for byte in range(256)
)
_SPLIT_BEFORE_FLAGS = bytes(
    _SPACE_CUT * (byte in b" \n") + _PUNCTUATION_CUT * (byte in b'.,;:!?)"#$%&*')
    for byte in range(256)
)

# Exclusive upper bound of the Latin, Greek and Cyrillic code points.
_ALPHABETS_END = 0x500
_MAX_CACHED_WORDS = 250_000
_PROBE_TEXT = "It's  a probe,\n\nwith 12 words: ÉTÉ; Straße!! x  y \n z.\nEnd "


def _pack_token_ids(id_lists: Iterable[list[int]]) -> pa.Array:
    """Pack each list of token ids into a binary value of 32-bit integers."""
    return pa.array([array("I", ids).tobytes() for ids in id_lists], pa.large_binary())


class WordEncoder:
    """A tokenizer with a bounded cache of token ids per word."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if self.tokenizer.pre_tokenizer is None:
            raise ValueError("The tokenizer does not split texts into words")
        self._forget()
        self._spelling = self._learn_spelling()
        letters = "".join(chr(code) for code in self._spelling if code != ord(" "))
        self._plain_word = f"^ ?[{letters}]+$"

    def _forget(self) -> None:
        self._known_words, self._known_ids = pa.array([], pa.string()), _pack_token_ids(
            []
        )

    def _pre_tokens(self, text: str) -> list[str]:
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        normalized = text if normalizer is None else normalizer.normalize_str(text)
        return [word for word, _ in pre_tokenizer.pre_tokenize_str(normalized)]

    def _learn_spelling(self) -> dict[int, str]:
        """Map a leading space and each letter that does not split words to its pre-tokenized form."""
        translation_table = {ord(" "): self._pre_tokens("a a")[-1][:-1]}
        for letter in filter(str.isalpha, map(chr, range(_ALPHABETS_END))):
            if len(words := self._pre_tokens(f"a{letter}a")) == 1:
                translation_table[ord(letter)] = words[0][1:-1]
        return translation_table

    def _encode_plain(self, words: pa.Array) -> pa.Array:
        """Pre-tokenize alphabetic words in bulk and encode cache misses directly with the model."""
        if len(self._known_words) > _MAX_CACHED_WORDS:
            self._forget()
        lines = "\n".join([*words.to_numpy(False), ""]).translate(self._spelling)
        pre_tokens = pc.split_pattern(lines, "\n").values[:-1]
        num_cached = len(self._known_words)
        tokenize = self.tokenizer.model.tokenize
        dict_encoded = pa.concat_arrays(
            [self._known_words, pre_tokens]
        ).dictionary_encode()
        new_words = dict_encoded.dictionary[num_cached:].to_numpy(False)
        new_ids = _pack_token_ids(
            [token.id for token in tokenize(word)] for word in new_words
        )
        self._known_words = dict_encoded.dictionary
        self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return self._known_ids.take(dict_encoded.indices[num_cached:])

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        is_alpha = pc.match_substring_regex(pieces, self._plain_word).to_numpy(False)
        fallback_ids = _pack_token_ids(
            self.tokenizer.encode(piece, add_special_tokens=False).ids
            for piece in pieces.filter(~is_alpha).to_numpy(False)
        )
        ids = pa.concat_arrays(
            [fallback_ids, self._encode_plain(pieces.filter(is_alpha))]
        )
        positions = np.where(
            is_alpha, len(fallback_ids) + np.cumsum(is_alpha), np.cumsum(~is_alpha)
        )
        return ids.take(positions - 1)

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts into concatenated token ids and the offsets that delimit each text."""
        data = b"".join(texts)
        text_bounds = sizes_to_offsets([len(text) for text in texts])
        split_points = _find_safe_split_points(data, text_bounds)
        buffers = pa.py_buffer(split_points), pa.py_buffer(data)
        pieces = pa.LargeStringArray.from_buffers(
            len(split_points) - 1, *buffers
        ).dictionary_encode()
        _, offsets, ids = (
            self._encode_pieces(pieces.dictionary).take(pieces.indices).buffers()
        )
        bounds = (
            np.frombuffer(offsets, np.int64)[np.searchsorted(split_points, text_bounds)]
            // 4
        )
        return np.frombuffer(ids, np.uint32, bounds[-1]), bounds


def _find_safe_split_points(data: bytes, text_bounds: np.ndarray) -> np.ndarray:
    after_flags = np.frombuffer(data.translate(_SPLIT_AFTER_FLAGS), np.uint8).copy()
    before_flags = np.frombuffer(data.translate(_SPLIT_BEFORE_FLAGS), np.uint8)
    # Two-byte characters from U+00C0 onward are never whitespace.
    lead_bytes = np.frombuffer(data, np.uint8)[:-1]
    after_flags[1:] |= (lead_bytes >= 0xC3) & (lead_bytes <= 0xDF)
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[1:-1] = after_flags[:-1] & before_flags[1:]
    is_split_point[text_bounds] = True
    return np.flatnonzero(is_split_point)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name)


def make_encoder_loader(spark: SparkSession, path: str) -> Callable[[], WordEncoder]:
    """Broadcast a tokenizer file (a few megabytes) and return a function that loads it in a task.

    Raises ``ValueError`` if splitting changes the ids of a probe text that includes the tokenizer's
    added tokens.
    """
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    encoder = WordEncoder(tokenizer_json)
    added_tokens = encoder.tokenizer.get_added_tokens_decoder().values()
    probe = _PROBE_TEXT + "".join(f"a {token.content} b" for token in added_tokens)
    expected_ids = encoder.tokenizer.encode(probe, add_special_tokens=False).ids
    if encoder.encode([probe.encode()])[0].tolist() != expected_ids:
        raise ValueError(f"The tokens of {path} do not end where words do")
    broadcast_json = spark.sparkContext.broadcast(tokenizer_json)
    return lambda: WordEncoder(broadcast_json.value)
