"""Count tokens exactly, skipping BPE merges for pre-tokens known to encode to a single token.

Vocabulary membership does not guarantee this, because an entry may be unreachable through the merge rules. Every entry
is therefore tokenized once before the job starts, and those that produce a single token are then counted directly.
"""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from tokenizers import Encoding, Tokenizer

from widescore.llm.bpe import BLOCK_BYTES, Vocabulary
from widescore.llm.texts import slice_text_batch
from widescore.llm.vocabularies import ChunkCache, sum_by_text
from widescore.runtime import repartition_if_single_file


def find_single_token_strings(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary strings that encode to exactly one token as standalone pre-tokens."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    entries = (
        entry.removesuffix(suffix)
        for entry in tokenizer.get_vocab(with_added_tokens=False)
    )
    return frozenset(
        entry for entry in entries if len(tokenizer.model.tokenize(entry)) == 1
    )


def count_tokens(
    documents: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, each text's full token count using a ``tokenizers`` file, without adding special tokens.

    A special token within a text counts as one token, as in the library. Null and empty texts count as 0. All rows are
    kept, including duplicates, and an existing ``n_tokens`` column is replaced. Counting requires no shuffle.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    single_token_strings = find_single_token_strings(Tokenizer.from_str(tokenizer_json))

    @arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = Vocabulary(tokenizer_json)
        count_cache = ChunkCache(
            partial(_count_chunk_tokens, vocabulary, single_token_strings)
        )
        for texts in batches:
            counts = np.zeros(len(texts), np.int64)
            for row_slice in slice_text_batch(texts, BLOCK_BYTES):
                chunks = vocabulary.chunks(texts[row_slice])
                counts[row_slice] = sum_by_text(
                    count_cache(chunks.distinct).to_numpy(), chunks.positions
                )
            yield pa.array(counts)

    return repartition_if_single_file(documents).withColumn(
        "n_tokens", count(col(text_col).cast("string"))
    )


def _count_chunk_tokens(
    vocabulary: Vocabulary, proven: frozenset[str], chunks: pa.StringArray
) -> pa.Array:
    tokenize = vocabulary.tokenizer.model.tokenize

    def count(pre_tokens: list[str] | Encoding) -> int:
        if isinstance(pre_tokens, Encoding):
            return len(pre_tokens)
        return sum(
            [
                1 if pre_token in proven else len(tokenize(pre_token))
                for pre_token in pre_tokens
            ]
        )

    return pa.array(
        np.fromiter(map(count, vocabulary.pre_tokens(chunks)), np.int64, len(chunks))
    )
