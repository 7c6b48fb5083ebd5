"""Token counts by greedy longest match, without building the tokens.

The vocabulary is a trie over UTF-8 bytes.  Where a word leaves the trie, the
longest match so far is final; each node knows beforehand how many tokens that
settles (``popped``) and at which node the rest of what was read stands
(``fail``).  A word therefore takes one step per byte, and no step back.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Stands before a word, and is part of the vocabulary entries that begin one.
WORD_START = "▁"
#: Counts of so many different words are kept by a worker; then it starts anew.
KEPT_WORDS = 300_000


class Automaton(NamedTuple):
    """``step`` maps node * 256 + byte to the next node; the root is 0."""

    step: dict[int, int]
    fail: list[int]
    popped: list[int]


def build_automaton(pieces: list[str]) -> Automaton:
    """The automaton of a vocabulary, to which every single byte is added."""
    step, ends, parent = {}, [False], [(0, 0)]
    for piece in [*(bytes([b]) for b in range(256)), *(p.encode() for p in pieces if p)]:
        node = 0
        for byte in piece:
            at = node * 256 + byte
            if at not in step:
                step[at] = len(ends)
                ends.append(False)
                parent.append((node, byte))
            node = step[at]
        ends[node] = True
    fail, popped = [0] * len(ends), [0] * len(ends)
    level = [node for node in range(1, len(ends)) if parent[node][0] == 0]
    below = {}
    for node in range(1, len(ends)):
        below.setdefault(parent[node][0], []).append(node)
    while level:
        for node in level:
            if ends[node]:
                popped[node] = 1
                continue
            above, byte = parent[node]
            count, rest = popped[above], fail[above]
            while (to := step.get(rest * 256 + byte)) is None:
                count, rest = count + popped[rest], fail[rest]
            fail[node], popped[node] = to, count
        level = [child for node in level for child in below.get(node, ())]
    return Automaton(step, fail, popped)


def count_pieces(word: bytes, automaton: Automaton) -> int:
    """Tokens of one word, its start mark included in ``word``."""
    step, fail, popped = automaton
    node = count = 0
    for byte in word:
        while (to := step.get(node * 256 + byte)) is None:
            count += popped[node]
            node = fail[node]
        node = to
    while node:
        count += popped[node]
        node = fail[node]
    return count


class _Counts(dict):
    def __init__(self, automaton: Automaton) -> None:
        self.automaton, self.start = automaton, WORD_START.encode()

    def __missing__(self, word: bytes) -> int:
        count = count_pieces(self.start + word, self.automaton)
        if len(word) <= 64:
            self[word] = count
        return count


def read_pieces(model_file: str) -> list[str]:
    """The pieces of a SentencePiece model, without its control and byte entries."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i)
    return [model.id_to_piece(i) for i in range(model.get_piece_size()) if not special(i)]


def token_counts(docs: DataFrame, pieces: list[str], key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_words, n_tokens`` for each document.

    Words are what ASCII white space separates.  Each is cut from the left into
    the longest vocabulary entries that fit; a character that none begins with
    counts as one token per UTF-8 byte.  A null text has no words.  Repeated
    rows are counted each; an empty input gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(build_automaton(pieces))  # as large as the vocabulary

    @F.pandas_udf("n_words long, n_tokens long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counts = _Counts(shared.value)
        for texts in batches:
            rows = []
            for text in texts:
                words = text.split()
                rows.append((len(words), sum(map(counts.__getitem__, words))))
                if len(counts) > KEPT_WORDS:
                    counts.clear()
            yield pd.DataFrame(rows, columns=["n_words", "n_tokens"])

    utf8 = F.coalesce(F.col(f"`{text}`"), F.lit("")).cast("binary")
    return docs.select(F.col(f"`{key}`").alias("doc_id"), counted(utf8).alias("n")).select("doc_id", "n.*")
