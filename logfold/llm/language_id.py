"""Name the language of every word, with a linear-chain conditional random field.

A word speaks for its language by its first and last letters, its letter
n-grams, and whether it is in a language's lexicon. Learned transitions say how
likely the next word changes the language. Forward-backward combines both into
each word's probability of each language, so a text may change between
languages. A document's language is the one that its words favour most.

Documents are labelled, words are not. Training texts are therefore spliced from
passages of different documents, which shows the model changes at known places.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logfold.llm import arrays

SAMPLE = 200  # documents of each language to learn from, about
PASSAGE = 600  # characters taken from each of them
FEATURES = 1 << 16
AFFIXES = (1, 2, 3, 4)  # bytes
GRAMS = (2, 3)
LEXICON_COUNT = 15
PIECE_WORDS = (3, 30)
PIECES = 4  # spliced into one text
ROUNDS = 40
RATE = 0.15
DECAY = 2e-6
UNKNOWN = "und"

_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x61, 0x7B), *range(0x80, 0x100)]] = True


@dataclass
class Model:
    labels: list[str]
    weights: np.ndarray  # by feature and label
    lexicon: np.ndarray  # hashes of known words, ascending
    member: np.ndarray  # by known word and label
    lexicon_weights: np.ndarray  # by lexicon and label
    change: np.ndarray  # scores by label and next label
    start: np.ndarray


@dataclass
class Words:
    """Distinct words of many texts with their features, and which of them stands where."""
    at: np.ndarray
    key: np.ndarray
    owner: np.ndarray
    feature: np.ndarray


def _lower(data: np.ndarray) -> np.ndarray:
    """Small letters for A-Z and the Latin capitals with accents; no letter changes its length."""
    out = arrays.LOWER[data]
    accented = np.flatnonzero((data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97) & (data[:-1] == 0xC3)) + 1
    out[accented] += 0x20
    return out


def _read_words(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> Words:
    hashes = arrays.range_hashes(data, start, end)
    key, first, at = np.unique(hashes, return_index=True, return_inverse=True)
    order = np.argsort(first)  # texts of the distinct words, one after another
    size = (end - start)[first[order]]
    data, off = data[arrays.spread(start[first[order]], size)], arrays.offsets(size)
    s, e = off[:-1], off[1:]
    owner, feature = [order], [arrays.mix(key[order])]

    def add(who: np.ndarray, a: np.ndarray, b: np.ndarray, kind: int) -> None:
        owner.append(order[who])
        feature.append(arrays.mix(arrays.range_hashes(data, a, b) + np.uint64(kind)))
    everyone = np.arange(len(size))
    for n in AFFIXES:
        long = everyone[size >= n]
        add(long, s[long], s[long] + n, 2 * n + 1)
        add(long, e[long] - n, e[long], 2 * n + 2)
    for n in GRAMS:
        count = np.maximum(size - n + 1, 0)
        a = arrays.spread(s, count)
        add(np.repeat(everyone, count), a, a + n, 0)
    return Words(at, key, np.concatenate(owner), (np.concatenate(feature) % np.uint64(FEATURES)).astype(np.int64))


def _sums(place: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sums of the rows of `values` that share a place."""
    return np.stack([np.bincount(place, values[:, k], n) for k in range(values.shape[1])], axis=1)


def _in_lexicon(model: Model, key: np.ndarray) -> np.ndarray:
    if not len(model.lexicon):
        return np.zeros((len(key), len(model.labels)))
    at = np.minimum(np.searchsorted(model.lexicon, key), len(model.lexicon) - 1)
    return model.member[at] * (model.lexicon[at] == key)[:, None]


def _scores(model: Model, words: Words) -> np.ndarray:
    known = _in_lexicon(model, words.key) @ model.lexicon_weights
    return (_sums(words.owner, model.weights[words.feature], len(words.key)) + known)[words.at]


def forward_backward(scores: np.ndarray, first: np.ndarray, change: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's probability of each label, and the expected number of each change of labels.

    scores: by word and label. first: whether a word begins a text. The words are
    cut into equal runs that go forward side by side. What a whole run does to any
    label before it is one small matrix; these lead from run to run.
    """
    n, k = scores.shape
    length = max(1, int(n ** 0.5))
    runs = -(-n // length)
    pad = runs * length - n
    by_step = lambda x: np.concatenate([x, np.ones((pad, *x.shape[1:]), x.dtype)]).reshape(runs, length, *x.shape[1:]).swapaxes(0, 1).copy()
    word = by_step(np.exp(scores - scores.max(axis=1, keepdims=True)))
    new = by_step(first)[:, :, None]
    a, s = np.exp(change), np.exp(start)

    def after(before: np.ndarray, t: int) -> np.ndarray:
        x = np.where(new[t], s, before @ a) * word[t]
        return x / x.sum(axis=-1, keepdims=True)

    whole = np.broadcast_to(np.eye(k), (runs, k, k))
    for t in range(length):
        whole = np.where(new[t][:, None], whole.sum(axis=2, keepdims=True) * s, whole @ a) * word[t][:, None]
        whole = whole / whole.max(axis=(1, 2), keepdims=True)
    ahead, behind = np.full((runs, k), 1 / k), np.ones((runs, k))
    for run in range(1, runs):
        x = ahead[run - 1] @ whole[run - 1]
        ahead[run] = x / x.sum()
        x = whole[runs - run] @ behind[runs - run]
        behind[runs - run - 1] = x / x.sum()

    forward, backward = np.empty((length, runs, k)), np.empty((length, runs, k))
    for t in range(length):
        forward[t] = ahead = after(ahead, t)
    for t in range(length - 1, -1, -1):
        backward[t] = behind
        x = word[t] * behind
        behind = np.where(new[t], (s * x).sum(axis=1, keepdims=True), x @ a.T)
        behind = behind / behind.sum(axis=1, keepdims=True)

    in_order = lambda x: x.swapaxes(0, 1).reshape(-1, k)[:n]
    forward, backward, word = in_order(forward), in_order(backward), in_order(word)
    likely = forward * backward
    inside = np.flatnonzero(~first)
    ending = word[inside] * backward[inside]
    each = 1 / np.einsum("ti,ij,tj->t", forward[inside - 1], a, ending)
    return likely / likely.sum(axis=1, keepdims=True), a * (forward[inside - 1].T @ (ending * each[:, None]))


def _spliced(passages: list[tuple[str, str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, word starts, word ends, labels' numbers and text starts of texts made of pieces of the passages."""
    r = np.random.default_rng(7)
    pieces = []
    numbers = {x: i for i, x in enumerate(sorted({label for label, _ in passages}))}
    for label, text in passages:
        data = _lower(np.frombuffer(text.encode(), np.uint8))
        s, e, _ = arrays.words(data, np.array([0, len(data)]), _LETTER)
        while len(s):
            n = int(r.integers(*PIECE_WORDS))
            pieces.append((numbers[label], data[s[0]:e[min(n, len(s)) - 1]], s[:n] - s[0], e[:n] - s[0]))
            s, e = s[n:], e[n:]
    pieces = [pieces[i] for i in r.permutation(len(pieces))]
    size = [len(p[2]) for p in pieces]
    off = np.repeat(arrays.offsets(np.array([len(p[1]) for p in pieces]))[:-1], size)
    first = np.zeros(sum(size), bool)
    first[arrays.offsets(np.array(size))[:-1:PIECES]] = True
    joined = lambda i: np.concatenate([p[i] for p in pieces])
    return joined(1), joined(2) + off, joined(3) + off, np.repeat([p[0] for p in pieces], size), first


def fit(passages: list[tuple[str, str]]) -> Model | None:
    """Learn from (language, text) pairs; None if no text has a word."""
    passages = [(label, text) for label, text in passages if _LETTER[_lower(np.frombuffer(text.encode(), np.uint8))].any()]
    if not passages:
        return None
    labels = sorted({label for label, _ in passages})
    data, s, e, label, first = _spliced(passages)
    words, k = _read_words(data, s, e), len(labels)
    truth = np.eye(k)[label]
    seen = _sums(words.at, truth, len(words.key))
    frequent = seen.sum(axis=1) >= LEXICON_COUNT
    model = Model(labels, np.zeros((FEATURES, k)), words.key[frequent], seen[frequent] > seen[frequent].sum(axis=1, keepdims=True) / 2,
                  np.zeros((k, k)), np.zeros((k, k)), np.zeros(k))
    inside = np.flatnonzero(~first)
    changes = _sums(label[inside - 1], truth[inside], k)
    known = _in_lexicon(model, words.key)
    parts = [model.weights, model.lexicon_weights, model.change, model.start]
    moments = [(np.zeros_like(x), np.zeros_like(x)) for x in parts]
    for step in range(1, ROUNDS + 1):
        likely, expected = forward_backward(_scores(model, words), first, model.change, model.start)
        missing = _sums(words.at, truth - likely, len(words.key))
        slopes = [_sums(words.feature, missing[words.owner], FEATURES), known.T @ missing, changes - expected, (truth - likely)[first].sum(axis=0)]
        for part, slope, (mean, square) in zip(parts, slopes, moments, strict=True):
            slope = slope / len(label) - DECAY * part
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope ** 2 - square)
            part += RATE / step ** 0.5 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    model.weights = model.weights.astype(np.float32)
    return model


def learn(docs: DataFrame) -> Model | None:
    """Fit a model on a sample of `docs`: about SAMPLE documents of each language, PASSAGE characters of each.

    Rows with a null lang or text are not used. All languages of the table are
    learned. None if there is nothing to learn from.
    """
    labelled = docs.select("doc_id", "lang", "text").where("lang is not null and text is not null")
    count = labelled.groupBy("lang").count().checkpoint()
    languages = count.count()
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40))
    start = F.pmod(draw, F.greatest(F.length("text") - PASSAGE, F.lit(0)) + 1).cast("int") + 1
    # the languages are sent to the texts: the model has a column for each of them too
    sample = (labelled.join(F.broadcast(count), "lang").where(draw * F.col("count") < SAMPLE * (1 << 40))
              .select("lang", F.substring("text", start, F.lit(PASSAGE)).alias("text"), draw.alias("draw"))
              .orderBy("draw", "lang", "text").limit(2 * SAMPLE * languages))  # holds even if one row is repeated without end
    return fit([(x.lang, x.text) for x in sample.collect()])


def _labelled_words(model: Model, data: np.ndarray, off: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word starts, ends, each text's first word, and each word's probabilities."""
    data = _lower(data)
    s, e, begin = arrays.words(data, off, _LETTER)
    if not len(s):
        return s, e, begin, np.zeros((0, len(model.labels)))
    first = np.zeros(len(s), bool)
    first[begin[:-1][begin[:-1] < begin[1:]]] = True
    return s, e, begin, forward_backward(_scores(model, _read_words(data, s, e)), first, model.change, model.start)[0]


def name_languages(docs: DataFrame, model: Model | None) -> DataFrame:
    """doc_id, lang_pred and score of each document, from its text alone.

    score is the mean probability that a word is of that language. A null text and
    one without a letter get the language `und` and score 0, and so do all texts if
    there is no model. Of languages with equal scores the first by code point is
    named. Rows with a null or shared doc_id are judged one by one. Other columns are
    not read. No rows give no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, off in arrays.text_slices(batches):
            name, score = [UNKNOWN] * len(rows), np.zeros(len(rows))
            lettered = pc.fill_null(pc.match_substring_regex(rows.column(1), r"\p{L}"), False).to_numpy(zero_copy_only=False)
            if model and lettered.any():
                *_, begin, likely = _labelled_words(model, data, off)
                total = np.concatenate([np.zeros((1, likely.shape[1])), np.cumsum(likely, axis=0)])
                mean = (total[begin[1:]] - total[begin[:-1]]) / np.maximum(np.diff(begin), 1)[:, None]
                best = mean.argmax(axis=1)
                name = [model.labels[b] if x else UNKNOWN for b, x in zip(best, lettered, strict=True)]
                score = np.where(lettered, np.clip(mean.max(axis=1), 0, 1), 0)
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(name, pa.string()), pa.array(score)],
                                             names=["doc_id", "lang_pred", "score"])
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, lang_pred string, score double")


def language_runs(docs: DataFrame, model: Model) -> DataFrame:
    """The stretches of one language in each text: doc_id, run (from 0), lang, n_words and text, from first to last word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, off in arrays.text_slices(batches):
            s, e, begin, likely = _labelled_words(model, data, off)
            best, doc = likely.argmax(axis=1), np.repeat(np.arange(len(rows)), np.diff(begin))
            new = np.flatnonzero(np.diff(best, prepend=-1).astype(bool) | np.diff(doc, prepend=-1).astype(bool))
            last = np.append(new[1:], len(s))[:len(new)] - 1
            place = np.arange(len(new)) - np.searchsorted(doc[new], doc[new])
            yield pa.RecordBatch.from_arrays(
                [rows.column(0).take(pa.array(doc[new])), pa.array(place), pa.array([model.labels[i] for i in best[new]], pa.string()),
                 pa.array(last - new + 1), arrays.binary_array(data, s[new], e[last]).cast(pa.string())],
                names=["doc_id", "run", "lang", "n_words", "text"])
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, run bigint, lang string, n_words bigint, text string")

