"""Fast token ids of whole texts under a byte-level vocabulary, for operators that store or pack them."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import tiktoken

from shoplane.llm.bpe import PieceTable, byte_symbols, load_vocabulary

#: Contractions, words and numbers with their leading blank, runs of symbols, white space.
PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: Longer texts are split with numpy: the pattern engine keeps a stack that grows with a run of white space.
LONG_TEXT = 200_000


class TokenIds:
    """Encodes texts into arrays of unsigned 32-bit ids; special strings in a text become their ids."""

    def __init__(self, tokenizer: str):
        vocabulary = load_vocabulary(tokenizer)
        if vocabulary.words_only:
            raise ValueError("packing needs a byte-level vocabulary that keeps blanks")
        merged = [symbol for _, symbol in sorted(vocabulary.merges.values())]
        if merged != sorted(merged):
            raise ValueError("ids must rise with the merge ranks: the encoder merges by id")
        back = {c: b for b, c in enumerate(byte_symbols())}
        ranks = {bytes(back[c] for c in token): i for token, i in vocabulary.ids.items() if token not in vocabulary.special}
        self.special = vocabulary.special
        self.encoding = tiktoken.Encoding(
            "corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=vocabulary.special
        )
        self.pieces = PieceTable(vocabulary, lambda pieces: [self.encoding._encode_single_piece(p) for p in pieces])

    def __call__(self, text: str | None) -> np.ndarray:
        if not text:
            return np.zeros(0, dtype=np.uint32)
        if len(text) > LONG_TEXT:
            return self.pieces.ids([text])[0]
        return self.encoding.encode_to_numpy(text, allowed_special="all")


@lru_cache(maxsize=2)
def load_token_ids(tokenizer: str) -> TokenIds:
    """The encoder for a ``tokenizers`` JSON file given as text, kept for the worker's next tasks."""
    return TokenIds(tokenizer)
