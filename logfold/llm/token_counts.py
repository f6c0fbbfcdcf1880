"""Count the pieces of a unigram tokenizer without building them.

An Aho-Corasick automaton over the vocabulary lists all pieces that end at each
character. A Viterbi pass keeps, for each character, the best score of the text
up to there and how many pieces it takes; the pieces themselves are never kept.

A piece never reaches over the blank that begins the next word, so each word is
counted on its own and its count remembered.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANK = "▁"
UNKNOWN_PENALTY = 10.0
KNOWN_WORDS = 1 << 20


class PieceCounter:
    """Counts pieces as a unigram tokenizer with byte fallback splits them.

    Ties go to the split whose last piece starts first. A character that no piece
    covers costs `UNKNOWN_PENALTY` more than the worst piece and counts one piece
    for each of its UTF-8 bytes.
    """

    def __init__(self, vocabulary: list[tuple[str, float]]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            if piece:
                self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        self.known: dict[str, int] = {}

    def count(self, text: str) -> int:
        """Pieces of a text; a blank is put before it unless it has one."""
        if not text:
            return 0
        words = text.replace(BLANK, " ").split(" ")
        if not words[0]:
            del words[0]
        known, total = self.known, 0
        for word in words:
            n = known.get(word)
            if n is None:
                if len(known) >= KNOWN_WORDS:
                    known.clear()
                n = known[word] = self._count_word(BLANK + word)
            total += n
        return total

    def _count_word(self, word: str) -> int:
        size = len(word)
        best, count = [0.0] * (size + 1), [0] * (size + 1)
        ending: list[list[tuple[int, float]]] = [[] for _ in word]
        for last, match in self.automaton.iter(word):
            ending[last].append(match)
        for end in range(1, size + 1):
            top, pieces, single = None, 0, False
            for length, score in sorted(ending[end - 1], reverse=True):
                single |= length == 1
                score += best[end - length]
                if top is None or score > top:
                    top, pieces = score, count[end - length] + 1
            if not single and (top is None or best[end - 1] + self.unknown > top):
                top, pieces = best[end - 1] + self.unknown, count[end - 1] + len(word[end - 1].encode())
            best[end], count[end] = top, pieces
        return count[size]


def read_vocabulary(path: str, ranked: bool = False) -> list[tuple[str, float]]:
    """Pieces and scores of a sentencepiece model file.

    ranked: the file's scores are negative ranks by frequency instead of log
    probabilities, which then follow from Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    scores = [model.get_score(i) for i in range(model.get_piece_size())]
    return [(model.id_to_piece(i), -math.log(2 - x) if ranked else x) for i, x in enumerate(scores)]


_counters: dict[tuple[str, bool], PieceCounter] = {}


def _count(path: str, ranked: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counters.get((path, ranked)) or _counters.setdefault((path, ranked), PieceCounter(read_vocabulary(path, ranked)))
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([counter.count(x.as_py() or "") for x in batch.column(1)], pa.int64())],
                names=["doc_id", "n_tokens"])
    return run


def count_tokens(docs: DataFrame, vocabulary: str, ranked: bool = False) -> DataFrame:
    """Per document its doc_id and n_tokens under the unigram vocabulary in file `vocabulary`.

    The file is a sentencepiece model, found under this path on every executor;
    for `ranked` see `read_vocabulary`.
    A null or empty text has no tokens. Rows are counted one by one, so null and
    repeated doc_ids stay as they are. Other columns are not read.
    """
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(_count(vocabulary, ranked), "doc_id bigint, n_tokens bigint")
