"""Exact tokenization with a ``tokenizers`` file, cached so that cost scales with the distinct chunks per task."""

import codecs
import json
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from tokenizers import Encoding, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from widescore.llm.texts import Ragged, between, from_binary, slice_text_batch
from widescore.llm.vocabularies import ChunkCache, Chunks, gather_sequences

BLOCK_BYTES = 5 * 1024 * 1024

# Byte-level vocabularies map printable bytes to themselves and all other bytes to characters starting at U+0100.
_PLACEHOLDER_CHARS = iter(
    sorted(char for char in ByteLevel.alphabet() if ord(char) > 0xFF)
)
_BYTE_TO_CHAR = "".join(
    chr(byte) if chr(byte) in ByteLevel.alphabet() else next(_PLACEHOLDER_CHARS)
    for byte in range(256)
)

# A chunk matching this pattern is a single pre-token.
_LATIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"

# UTF-8 lead bytes of all non-ASCII whitespace, and delimiters that end a pre-token after a letter.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_CLOSING_MARKS = b".,\n"


class Vocabulary:
    """A tokenizer wrapper that disables truncation and padding and finds safe chunk boundaries in text."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._added_tokens = list(self.tokenizer.get_added_tokens_decoder().values())
        pre_tokenizer_config = (
            json.loads(self.tokenizer.pre_tokenizer.__getstate__())
            if self.tokenizer.pre_tokenizer
            else {}
        )
        self._may_cut = (
            self.tokenizer.normalizer is None
            and (
                pre_tokenizer_config.get("type"),
                pre_tokenizer_config.get("use_regex"),
                pre_tokenizer_config.get("add_prefix_space"),
            )
            == ("ByteLevel", True, False)
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in self._added_tokens
            )
            and not any(
                set(token.content.encode()) & {*b" ", *_CLOSING_MARKS}
                for token in self._added_tokens
            )
        )

    def chunks(self, texts: pa.Array) -> Chunks:
        """Split texts at guaranteed byte-level pre-token boundaries. For other tokenizers, each text is one chunk."""
        text_bytes = from_binary(texts.fill_null(""))
        data = text_bytes.values
        split_before = np.zeros(len(data), bool)
        if self._may_cut:
            split_before[:-1] = (
                (data[:-1] == ord(" "))
                & (data[1:] > ord(" "))
                & ~_isin(data[1:], _UNICODE_SPACE_LEAD_BYTES)
            )
            split_before[1:] |= between(data[:-1], "a", "z") & _isin(
                data[1:], _CLOSING_MARKS
            )
            # Never split before a text's last byte, since its lookahead byte belongs to the next text.
            split_before[text_bytes.offsets[1:][text_bytes.lengths > 0] - 1] = False
        return Chunks.cut(text_bytes, split_before)

    def pre_tokens(self, chunks: pa.StringArray) -> Iterator[list[str] | Encoding]:
        """Yield each chunk's pre-tokens, the strings that BPE merges are applied to.

        Chunks containing an added token are fully encoded instead, since only the ``tokenizers`` pipeline extracts those.
        """
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        special_mask = np.full(len(chunks), pre_tokenizer is None)
        for token in self._added_tokens:
            special_mask |= pc.match_substring(
                chunks, token.content, ignore_case=token.normalized
            ).to_numpy(False)
        word_mask = (
            pc.match_substring_regex(chunks, _LATIN_WORD).to_numpy(False)
            & self._may_cut
        )
        for chunk, is_special, is_word in zip(
            chunks.to_numpy(False),
            special_mask.tolist(),
            word_mask.tolist(),
            strict=True,
        ):
            if is_special:
                yield self.tokenizer.encode(chunk, add_special_tokens=False)
            elif is_word:
                yield [
                    codecs.charmap_decode(chunk.encode(), "strict", _BYTE_TO_CHAR)[0]
                ]
            else:
                splits = pre_tokenizer.pre_tokenize_str(
                    normalizer.normalize_str(chunk) if normalizer else chunk
                )
                yield [pre_token for pre_token, _ in splits]

    def encoder(self) -> Callable[[pa.Array], Ragged]:
        """Return a batch encoder whose token IDs match ``Tokenizer.encode`` with ``add_special_tokens=False``."""
        encode_cached = ChunkCache(self._encode_chunks)

        def encode(texts: pa.Array) -> Ragged:
            chunks = self.chunks(texts)
            return gather_sequences(
                encode_cached(chunks.distinct), chunks.positions, np.int32
            )

        return encode

    def _encode_chunks(self, chunks: pa.StringArray) -> pa.BinaryArray:
        tokenize = self.tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for pre_tokens in self.pre_tokens(chunks):
            is_encoded = isinstance(pre_tokens, Encoding)
            ids += (
                pre_tokens.ids
                if is_encoded
                else [
                    token.id
                    for pre_token in pre_tokens
                    for token in tokenize(pre_token)
                ]
            )
            offsets.append(len(ids))
        return Ragged(np.array(ids, np.int32), np.array(offsets)).to_binary()


def token_ids(
    text: Column | str, tokenizer_path: str, eos_token_id: int | None = None
) -> Column:
    """Encode a text column as token IDs, appending ``eos_token_id`` if given. Null text is treated as empty."""
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder_cache = []

    @arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        if not encoder_cache:
            encoder_cache.append(Vocabulary(tokenizer_json).encoder())
        encoded_blocks = []
        for block_slice in slice_text_batch(texts, BLOCK_BYTES):
            ids, offsets = encoder_cache[0](texts[block_slice])
            if eos_token_id is not None:
                ids = np.insert(ids, offsets[1:], eos_token_id)
                offsets = offsets + np.arange(len(offsets))
            encoded_blocks.append(pa.ListArray.from_arrays(offsets, ids))
        return pa.concat_arrays(encoded_blocks)

    return encode(text)


def _isin(data: np.ndarray, values: bytes) -> np.ndarray:
    mask = np.zeros(len(data), bool)
    for value in values:
        mask |= data == value
    return mask
