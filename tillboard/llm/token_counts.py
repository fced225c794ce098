"""Linear-time token counting with greedy WordPiece matching.

Uses the automaton from Song et al., "Fast WordPiece Tokenization" (2021), with one change: each
state stores the number of failure pops instead of the tokens, so tokens are never materialized.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from tillboard.llm.frames import Batches, ColumnBatches, map_batches, select_texts
from tillboard.llm.texts import map_words, sum_segments

# Prefix of word-initial tokens. Tokens without it are continuations.
WORD_START = b" "

# Sentinel token count for a word that cannot be tokenized with the vocabulary.
UNKNOWN_TOKEN = -1

_ROOT_STATE = 0


def read_vocabulary(path: str) -> list[bytes]:
    """Read tokens from a SentencePiece ``.model`` or a WordPiece file with one token per line."""
    if not path.endswith(".model"):
        lines = Path(path).read_bytes().split()
        return [
            line[2:] if line.startswith(b"##") else WORD_START + line for line in lines
        ]
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    vocabulary = []
    for token_id in range(model.vocab_size()):
        token = model.id_to_piece(token_id)
        if model.is_byte(token_id):
            vocabulary.append(bytes([int(token.strip("<>"), 16)]))
        elif not (model.is_control(token_id) or model.is_unknown(token_id)):
            vocabulary.append(token.encode().replace("▁".encode(), WORD_START))
    return vocabulary


class LongestMatchTokenizer:
    """A greedy longest-match tokenizer backed by a trie with failure links.

    When a state has no transition for the next byte, greedy matching emits ``popped[state]`` tokens
    from the start of the bytes read so far. ``failure[state]`` is the state for the remaining
    suffix, or None if the bytes cannot be tokenized.
    """

    def __init__(self, vocabulary: Iterable[bytes]) -> None:
        self.edges: list[dict[int, int]] = [{}]
        terminal_states = {self._insert(token) for token in vocabulary}
        self.failure: list[int | None] = [None] * len(self.edges)
        self.popped = [0] * len(self.edges)

        queue = deque([_ROOT_STATE])
        while queue:
            parent = queue.popleft()
            for byte, state in self.edges[parent].items():
                link = (
                    (_ROOT_STATE, 1)
                    if state in terminal_states
                    else self._fail_over(parent, byte)
                )
                self.failure[state], self.popped[state] = link
                queue.append(state)

    def _insert(self, token: bytes) -> int:
        state = _ROOT_STATE
        for byte in token:
            state = self.edges[state].setdefault(byte, len(self.edges))
            if state == len(self.edges):
                self.edges.append({})
        return state

    def _fail_over(self, parent: int, byte: int) -> tuple[int | None, int]:
        state = self.failure[parent]
        popped = self.popped[parent]
        while state is not None and byte not in self.edges[state]:
            state, popped = self.failure[state], popped + self.popped[state]
        return (None if state is None else self.edges[state][byte]), popped

    def count(self, word: bytes) -> int:
        """Return a word's token count: 0 if empty, ``UNKNOWN_TOKEN`` if it cannot be tokenized."""
        edges = self.edges
        failure = self.failure
        popped = self.popped
        state, n_tokens = _ROOT_STATE, 0
        for byte in word and WORD_START + word:
            while byte not in edges[state]:
                state, n_tokens = failure[state], n_tokens + popped[state]
                if state is None:
                    return UNKNOWN_TOKEN
            state = edges[state][byte]
        while state:
            state, n_tokens = failure[state], n_tokens + popped[state]
        return UNKNOWN_TOKEN if state is None else n_tokens


def count_tokens(documents: DataFrame, vocabulary: Iterable[bytes]) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for each input row.

    Words are split on ASCII whitespace and have no length limit. Each is tokenized left to right by
    longest match. A word that cannot be tokenized counts as one token and as unknown. Null or empty
    texts get zero counts. No shuffle is needed, and only the vocabulary is shipped to tasks.
    """
    tokenizer = LongestMatchTokenizer(vocabulary)

    def count_word_tokens(words: pa.Array) -> pa.Array:
        encoded = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return pa.array(map(tokenizer.count, encoded), pa.int32())

    def count_document_tokens(batches: Batches) -> ColumnBatches:
        for chunk, offsets, counts in map_words(batches, count_word_tokens):
            counts = counts.to_numpy()
            yield {
                "doc_id": chunk["doc_id"],
                "n_words": sum_segments(counts != 0, offsets),
                "n_tokens": sum_segments(
                    np.where(counts == UNKNOWN_TOKEN, 1, counts), offsets
                ),
                "n_unknown": sum_segments(counts == UNKNOWN_TOKEN, offsets),
            }

    schema = "doc_id long, n_words long, n_tokens long, n_unknown long"
    return map_batches(select_texts(documents), count_document_tokens, schema)
