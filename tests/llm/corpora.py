"""Synthetic test corpora and naive reference implementations for validating the operators."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa

# Synthetic texts that deliberately exercise edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "one two three four",
    "Émile émile ÉMILE",
    "trailing space ",
    "  two  spaces\n\n\nand lines \n x ",
    "it's they'll 'd I'M 1,234.5 a.b,c\n,.",
    "no\u00a0break \u00a0 \u2003 wide \u3000 spaces \u0085 end  \u00a0",
    "<|endoftext|> inside<|endoftext|>text <s> </s> <unk> <|startoftext|>",
    "marker ▁ in▁side ▁▁ twice▁ ",
    "日本語のテキスト 🙂 ﬁ \x00 \x1c nul \ufffd",
    "x" * 5000,
    "la " * 3000,
]


def generate_words(seed: int, n_words: int) -> list[str]:
    """Generate random synthetic words, so that different seeds share no word sequences."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefgh", k=rng.randint(2, 11))) for _ in range(n_words)
    ]


def replace_random_words(words: list[str], n_edits: int, seed: int) -> list[str]:
    """Return a copy of ``words`` with ``n_edits`` randomly chosen words replaced."""
    edit_positions = set(random.Random(seed).sample(range(len(words)), n_edits))
    return [
        f"edit{seed}x{pos}" if pos in edit_positions else word
        for pos, word in enumerate(words)
    ]


def make_documents_df(spark, texts, ids=None, partitions=3):
    """Build a ``(doc_id, text)`` DataFrame from strings or word lists."""
    texts = [" ".join(text) if isinstance(text, list) else text for text in texts]
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(partitions)


def split_words(text):
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase)),
    )


def get_ngrams(words, size):
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def shingle_set(text):
    words = split_words(text)
    return set(get_ngrams(words, min(5, len(words)))) if words else set()


def brute_force_components(nodes, edges):
    """Map each node to its connected component using iterative minimum-label propagation."""
    labels = {node: node for node in nodes}
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
