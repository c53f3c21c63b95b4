"""Streaming byte-pair encoding (BPE) and decoding, with memory use independent of text length.

A merge list has a bounded lookahead: input more than that many symbols ahead cannot change a token
(Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). The encoder merges a window a few
times that size, emits the tokens that are stable under the bound, and buffers the remainder.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np

_WINDOW_IN_LOOKAHEADS = 3
_TOKEN_BATCH_SIZE = 1 << 16

Merges = Sequence[tuple[str, str]]


def compute_lookahead_bound(merges: Merges) -> int:
    """Return an upper bound on how many trailing symbols appending text can retokenize.

    The unstable suffix starts out empty. A merge can extend it left by one token, covering its left
    token if its right token starts the suffix. Because merges apply in rank order, a single pass
    finds the maximum length of the unstable suffix that starts with each token.
    """
    max_suffix_len: dict[str, int] = {}
    used_tokens: set[str] = set()
    for left, right in merges:
        merged = left + right
        if merged in used_tokens:
            raise ValueError(
                f"{merged!r} is used before it is made, so no lookahead is known"
            )
        used_tokens.update((left, right))
        max_suffix_len[left] = max(
            max_suffix_len.get(left, 0), len(left) + max_suffix_len.get(right, 0)
        )
        max_suffix_len[merged] = max(
            max_suffix_len.get(merged, 0), max_suffix_len[left]
        )
    return max(max_suffix_len.values(), default=0)


class Transducer:
    """Incremental BPE encoder that converts one word at a time, in arbitrary chunks, to token ids."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Merges,
        end_of_word_suffix: str = "",
    ):
        # Add one symbol, because the last one seen may still receive the end-of-word suffix.
        self.lookahead = compute_lookahead_bound(merges) + 1
        self.window = _WINDOW_IN_LOOKAHEADS * self.lookahead
        self.pending = ""
        self._vocabulary = vocabulary
        self._word_end = end_of_word_suffix
        self._lengths = {token_id: len(token) for token, token_id in vocabulary.items()}
        self._ranks: list[dict[int, int]] = [{} for _ in range(max(self._lengths) + 1)]
        for rank, (left, right) in enumerate(merges):
            self._ranks[vocabulary[left]][vocabulary[right]] = rank
        self._products = [vocabulary[a + b] for a, b in merges]

    def feed(self, symbols: str) -> list[int]:
        """Consume a chunk of the current word and return the tokens later input cannot change."""
        stable_tokens: list[int] = []
        consumed = 0
        while len(symbols) - consumed > (capacity := self.window - len(self.pending)):
            window = self.pending + symbols[consumed : consumed + capacity]
            consumed += capacity
            emitted = 0
            for token in self._merge([self._vocabulary[symbol] for symbol in window]):
                if emitted + self._lengths[token] > self.window - self.lookahead:
                    break
                emitted += self._lengths[token]
                stable_tokens.append(token)
            self.pending = window[emitted:]
        self.pending += symbols[consumed:]
        return stable_tokens

    def finish(self) -> list[int]:
        """Flush the current word, if any, and return its remaining tokens."""
        if not self.pending:
            return []
        symbols, self.pending = list(self.pending), ""
        symbols[-1] += self._word_end
        return self._merge(list(map(self._vocabulary.__getitem__, symbols)))

    def _merge(self, tokens: list[int]) -> list[int]:
        """Repeatedly merge the pair with the lowest rank, leftmost first, until no merge applies."""
        pair_ranks = self._ranks
        no_merge = len(self._products)
        ranks = [
            pair_ranks[left].get(right, no_merge) for left, right in pairwise(tokens)
        ]
        ranks.append(no_merge)
        while (rank := min(ranks)) != no_merge:
            index = ranks.index(rank)
            tokens[index] = merged = self._products[rank]
            del tokens[index + 1], ranks[index]
            if index:
                ranks[index - 1] = pair_ranks[tokens[index - 1]].get(merged, no_merge)
            if index + 1 < len(tokens):
                ranks[index] = pair_ranks[merged].get(tokens[index + 1], no_merge)
        return tokens


def decode_stream(
    blocks: Iterable[np.ndarray], id_to_bytes: np.ndarray, separator: bytes
) -> Iterator[str]:
    """Decode blocks of token ids to text, joining the tokens' bytes with `separator`.

    A multibyte character may span tokens and blocks, so only its leading bytes are buffered.
    Invalid UTF-8 is replaced with U+FFFD.
    """
    decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")
    prefix = b""
    for block in blocks:
        for start in range(0, len(block), _TOKEN_BATCH_SIZE):
            token_bytes = id_to_bytes[block[start : start + _TOKEN_BATCH_SIZE]].tolist()
            yield decoder.decode(prefix + separator.join(token_bytes))
            prefix = separator
    yield decoder.decode(b"", final=True)
