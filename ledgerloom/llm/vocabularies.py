"""Tokenizers whose tokens map to byte sequences, loaded inside a task from serialized model files."""

import os
import re
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from ledgerloom.llm.words import sizes_to_offsets

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_WORDS_PER_RUN = 100
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


class Vocabulary(NamedTuple):
    """A loaded tokenizer.

    Attributes:
        encode_each: Encodes each text to token ids, with a leading space added. Empty texts produce no tokens.
        token_bytes: The byte sequence of each token, indexed by id.
        by_word: Whether a word is tokenized the same way regardless of context.
    """

    encode_each: Callable[[list[str]], pa.ListArray]
    token_bytes: pa.Array
    by_word: bool

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text with a leading space added. If ``by_word`` is set, each distinct word is encoded once."""
        ids = self._encode_distinct_words(texts) if self.by_word else None
        return self.encode_each(texts.to_pylist()) if ids is None else ids

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        return pc.binary_join(
            pa.ListArray.from_arrays(ids.offsets, self.token_bytes.take(ids.values)),
            b"",
        )

    def byte_bounds(self, ids: pa.ListArray) -> np.ndarray:
        """Return the starting byte offset of each token in the flattened lists, followed by the total length."""
        return sizes_to_offsets(
            pc.binary_length(self.token_bytes).take(ids.values).to_numpy()
        )

    def _encode_distinct_words(self, texts: pa.Array) -> pa.ListArray | None:
        """Encode each distinct word once, or return None if the encoding does not round-trip.

        To amortize per-call overhead, words are concatenated into runs and the tokens are split back by byte offset.
        """
        all_words, text_offsets = _pretokenize(texts)
        dict_encoded = all_words.dictionary_encode()
        words = dict_encoded.dictionary
        word_ids = dict_encoded.indices.to_numpy()
        # End a run after each text's last word: appending another word could change how trailing whitespace is encoded.
        run_offsets = np.union1d(
            [*range(0, len(words), _WORDS_PER_RUN), len(words)],
            word_ids[text_offsets[text_offsets > 0] - 1] + 1,
        )
        runs = pc.binary_join(
            pa.ListArray.from_arrays(run_offsets.astype(np.int32), words), ""
        )
        ids = self.encode_each([run[1:] for run in runs.to_pylist()])
        if not self.decode(ids).equals(runs.cast(pa.binary())):
            return None
        token_offsets = np.searchsorted(
            self.byte_bounds(ids), sizes_to_offsets(pc.binary_length(words).to_numpy())
        )
        tokens_per_word = pa.ListArray.from_arrays(
            token_offsets.astype(np.int32), ids.values
        ).take(word_ids)
        return pa.ListArray.from_arrays(
            tokens_per_word.offsets.take(text_offsets), tokens_per_word.values
        )


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Prefix each text with a space and split before each space that ends a word. Return the words and text offsets.

    Skipping a split is always safe, so none is made before the last byte of a text or after a character that might be
    whitespace. In UTF-8, such a character is at most 0x20, or starts with 0xC2 or with 0xE1 to 0xE3.
    """
    prefixed = [text and b" " + text for text in texts.cast(pa.binary()).to_pylist()]
    joined = b"".join(prefixed)
    data = np.frombuffer(joined, np.uint8)
    text_starts = sizes_to_offsets([len(text) for text in prefixed])
    lag3 = np.roll(data, 3)
    may_follow_space = (
        (np.roll(data, 1) <= 0x20)
        | (np.roll(data, 2) == 0xC2)
        | (0xE1 <= lag3) & (lag3 <= 0xE3)
    )
    is_boundary = np.append((data == 0x20) & ~may_follow_space, True)
    is_boundary[text_starts[1:] - 1], is_boundary[text_starts] = False, True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.string(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(joined)],
    )
    return words, np.searchsorted(offsets, text_starts)


def _load_byte_level(model: bytes) -> Vocabulary:
    # Spark allocates one core per task, but by default the library starts a thread for every core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True

    def encode(texts: list[str]) -> pa.ListArray:
        encodings = tokenizer.encode_batch_fast(
            [text and f" {text}" for text in texts], add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)

    # Byte-level tokens store visible bytes as Latin-1 characters and map all other bytes to code points from 256 up.
    byte_decoder = dict(
        enumerate(
            (
                byte
                for byte in range(256)
                if byte == ord(" ") or not chr(byte).isprintable()
            ),
            256,
        )
    )
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(max(tokenizer.get_vocab().values()) + 1)
    )
    token_bytes = pa.array(
        [token.translate(byte_decoder).encode("latin-1", "replace") for token in tokens]
    )
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    splits_at_words = (
        isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
    )
    no_extra_preprocessing = tokenizer.normalizer is None and all(
        token.special for token in added_tokens
    )
    return Vocabulary(encode, token_bytes, splits_at_words and no_extra_preprocessing)


def _load_sentencepiece(model: bytes) -> Vocabulary:
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)

    def id_to_bytes(token_id: int) -> bytes:
        piece = processor.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if processor.is_byte(token_id)
            else piece.replace(_SPACE_MARK, " ").encode()
        )

    def encode(texts: list[str]) -> pa.ListArray:
        return pa.array(processor.encode(texts, num_threads=1), _TOKEN_IDS_TYPE)

    pieces = list(map(id_to_bytes, range(processor.get_piece_size())))
    return Vocabulary(
        encode, pa.array(pieces), not any(map(re.compile(b"[^ ] ").search, pieces))
    )


# Keyed by file extension.
LOADERS = {".json": _load_byte_level, ".model": _load_sentencepiece}
