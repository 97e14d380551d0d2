"""Pre-tokenization at boundaries where a byte-level BPE tokenizer is guaranteed to split.

The tokenizer's pattern always splits between a visible character and following whitespace, and
between a letter or digit and following punctuation. This module splits on the ASCII cases of both,
which needs no regular expressions or Unicode tables. Nearly every resulting piece is a single
pre-token. The tokenizer splits the rest further, so concatenating the token ids of the pieces
always gives the token ids of the full text.
"""

import string

import numpy as np
import pyarrow as pa

from tallywatch.llm.batches import (
    Ragged,
    to_binary_array,
    offsets_from_sizes,
    as_byte_view,
)
from tallywatch.llm.vocabularies import Encoder, Vocabulary

_PIECES_PER_TEXT = 64

# Each rule splits where a byte from its first group is followed by a byte from its second.
_SPLIT_RULES = (
    (bytes(range(0x21, 0x100)), b" \t\n\r"),
    ((string.ascii_letters + string.digits).encode(), b'.,;:!?)"'),
)
_ENDS, _STARTS = (
    bytes(
        sum(1 << bit for bit, rule in enumerate(_SPLIT_RULES) if byte in rule[side])
        for byte in range(256)
    )
    for side in (0, 1)
)

# UTF-8 encodings of non-ASCII whitespace as integers, plus U+180E, which used to be whitespace.
_MULTIBYTE_SPACES = [
    int.from_bytes(character.encode(), "big")
    for character in map(chr, range(0x80, 0x3001))
    if character.isspace() or character == "\N{MONGOLIAN VOWEL SEPARATOR}"
]


def split_pretokens(texts: pa.BinaryArray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into pieces, returning the pieces in order and each text's offsets into them."""
    text_bytes = as_byte_view(texts)
    split_mask = _safe_split_mask(text_bytes.values)
    split_mask[text_bytes.bounds] = True
    split_offsets = np.flatnonzero(split_mask)
    pieces = to_binary_array(Ragged(text_bytes.values, split_offsets))
    return pieces.dictionary_encode(), np.searchsorted(split_offsets, text_bytes.bounds)


def encode_together(encoder: Encoder, pieces: pa.BinaryArray) -> Ragged:
    """Return the token ids of each piece, amortising the tokenizer's per-text overhead.

    Adjacent pieces are concatenated where the tokenizer is guaranteed to split them again.
    Piece boundaries are then recovered from the token byte lengths.
    """
    piece_bytes = as_byte_view(pieces)
    merge_mask = _safe_split_mask(piece_bytes.values)[piece_bytes.bounds]
    merge_mask[::_PIECES_PER_TEXT] = merge_mask[-1] = False
    merged = to_binary_array(
        Ragged(piece_bytes.values, piece_bytes.bounds[~merge_mask])
    )
    token_ids = encoder.encode(merged.to_numpy(zero_copy_only=False)).values
    byte_offsets = offsets_from_sizes(encoder.token_bytes[token_ids])
    piece_offsets = np.searchsorted(byte_offsets, piece_bytes.bounds)
    if piece_offsets[-1] == len(token_ids) and np.array_equal(
        byte_offsets[piece_offsets], piece_bytes.bounds
    ):
        return Ragged(token_ids, piece_offsets)
    # The tokens do not align with the input bytes (e.g. invalid UTF-8), so encode piece by piece.
    return encoder.encode(pieces.to_pylist())


def require_byte_level(vocabulary: Vocabulary) -> None:
    """Raise ``ValueError`` if encoding pieces separately could change the tokenizer's output."""
    settings = vocabulary.settings()
    pre_tokenizer = settings["pre_tokenizer"] or {}
    added_tokens = settings["added_tokens"]
    pieces, _ = split_pretokens(
        pa.array([token["content"].encode() for token in added_tokens], pa.binary())
    )
    if (
        settings["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or len(pieces) != len(added_tokens)
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    ):
        raise ValueError(
            "this needs a plain byte-level tokenizer with the standard split pattern"
        )


def _safe_split_mask(text_bytes: np.ndarray) -> np.ndarray:
    """Return a mask of safe splits before each byte and after the last. Both ends are False."""
    raw = text_bytes.tobytes()
    end_flags, start_flags = (
        np.frombuffer(raw.translate(table), np.uint8) for table in (_ENDS, _STARTS)
    )
    split_mask = np.zeros(len(raw) + 1, bool)
    split_mask[1:-1] = end_flags[:-1] & start_flags[1:]

    multibyte_splits = np.flatnonzero(split_mask[1:] & (text_bytes >= 0x80)) + 1
    last, second_last, third_last = (
        text_bytes.take(multibyte_splits - lookback, mode="clip").astype(np.int32)
        for lookback in (1, 2, 3)
    )
    last_two = second_last << 8 | last
    follows_space = np.isin(last_two, _MULTIBYTE_SPACES) | np.isin(
        third_last << 16 | last_two, _MULTIBYTE_SPACES
    )
    split_mask[multibyte_splits[follows_space]] = False
    return split_mask
