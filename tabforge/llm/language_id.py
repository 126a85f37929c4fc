"""Language of every word and text by a linear-chain conditional random field.

A word's features are its character n-grams, those at its ends (affixes) marked as such, and
what a lexicon says of the whole word. The field adds learned transitions between
neighbouring words' languages, and forward-backward gives each word the probability of each
language given the whole text, so text that switches language is labelled in parts.

Fitting uses a bounded sample of labelled texts. Scoring is one pass over the rows: a
broadcast of the weights, no shuffle, whole texts. Long texts are cut into blocks whose
transfer matrices are chained, which gives the exact result without a step for every word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.llm.quality import fold
from tabforge.llm.sampling import bounded_sample
from tabforge.llm.words import LOWER_ASCII, Texts, Words, chunks, find_words, map_texts, mix
from tabforge.sources.tables import load

#: Most labelled texts that a model is fitted on, and words of one passage taken from each.
LABELLED_ROWS = 2048
PASSAGE_WORDS = 48
#: Every so many passages, one switches to the language of another in the middle.
SWITCH_EVERY = 4
#: Most words of the lexicon for each language.
LEXICON_WORDS = 4096

PLACES_LOG2 = 17
GRAMS = (2, 3, 4)
BLOCK = 32
UNKNOWN = "und"

BETWEEN = np.ones(256, bool)  # what parts words: all but ASCII letters, apostrophes and bytes of other characters
BETWEEN[[39, *range(65, 91), *range(97, 123), *range(128, 256)]] = False

FOUND = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
RUNS = T.StructField("runs", T.ArrayType(T.StructType([T.StructField("lang", T.StringType()), T.StructField("words", T.IntegerType())])))


def lower(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with small letters for A-Z and the capitals of Latin-1."""
    out = LOWER_ASCII[data]
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)) + 1
    out[accented] += 32
    return out


def language_words(texts: Texts) -> tuple[Words, Texts]:
    small = Texts(texts.row, lower(texts.data), texts.offsets)
    return find_words(small, BETWEEN), small


def gram_places(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature places of the words' n-grams (one column for each size) and where each word's rows begin.

    Every word has a mark before and after it, so n-grams at its ends are features of their own.
    The last place of all is that of n-grams that a word is too short for.
    """
    sizes = ends - starts + 2
    first = np.cumsum(sizes) - sizes
    total = int(sizes.sum())
    marked = np.zeros(total + max(GRAMS), np.uint64)
    inside = np.ones(total, bool)
    inside[first] = inside[first + sizes - 1] = False
    at = np.arange(total) - np.repeat(first - starts + 1, sizes)
    marked[:total][inside] = texts.data[at[inside]]
    marked[first], marked[first + sizes - 1] = 1, 2
    left = np.repeat(first + sizes, sizes) - np.arange(total)
    places = np.empty((total, len(GRAMS)), np.int32)
    for column, size in enumerate(GRAMS):
        gram = np.full(total, size, np.uint64)
        for k in range(size):
            gram = gram << np.uint64(8) | marked[k : k + total]
        found = (mix(gram) >> np.uint64(64 - PLACES_LOG2)).astype(np.int32)
        places[:, column] = np.where(left >= size, found, 1 << PLACES_LOG2)
    return places, first


@dataclass
class LanguageModel:
    """Weights by place and language, the lexicon and the scores of transitions.

    A word of the lexicon has the weight of its entry; ``steps[a, b]`` is for b after a.
    """

    languages: list[str]
    grams: np.ndarray
    lexicon: np.ndarray
    entries: np.ndarray
    steps: np.ndarray

    def entry(self, hashes: np.ndarray) -> np.ndarray:
        """The words' numbers in the lexicon; its length for others."""
        at = np.searchsorted(self.lexicon, hashes)
        at[at == len(self.lexicon)] = 0
        return np.where(self.lexicon[at] == hashes, at, len(self.lexicon)) if len(self.lexicon) else at

    def emissions(self, texts: Texts, words: Words) -> np.ndarray:
        """Score of every word for every language; each distinct word is scored once."""
        if not len(words.hashes):
            return np.zeros((0, len(self.languages)))
        distinct, one, back = np.unique(words.hashes, return_index=True, return_inverse=True)
        places, first = gram_places(texts, words.starts[one], words.ends[one])
        scores = np.add.reduceat(sum(self.grams[places[:, k]] for k in range(len(GRAMS))), first, axis=0)
        return (scores + self.entries[self.entry(distinct)])[back].astype(float)

    def marginals(self, emissions: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability of every language for every word, given its whole text."""
        return chain_marginals(np.exp(emissions - emissions.max(axis=1, keepdims=True)), np.exp(self.steps), first)


def _scaled(x: np.ndarray, axes: int | tuple[int, ...]) -> np.ndarray:
    return x / x.sum(axis=axes, keepdims=True)


def chain_marginals(likely: np.ndarray, steps: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Forward-backward over many sequences at once; sequence i is rows first[i]:first[i + 1].

    Sequences are cut into blocks. The product of a block's matrices takes the forward message
    over it, and the backward one; with the messages at all borders known, blocks are independent.
    Arrays have the languages first and the blocks last, so each step is one small matrix product.
    """
    counts, size = np.diff(first), likely.shape[1]
    blocks = -(-counts // BLOCK)
    n = int(blocks.sum())
    if not n:
        return likely
    start = np.cumsum(blocks) - blocks
    within = np.arange(len(likely)) - np.repeat(first[:-1], counts)
    place, block = within % BLOCK, np.repeat(start, counts) + within // BLOCK
    word, real = np.ones((BLOCK, size, n)), np.zeros((BLOCK, n), bool)
    word[place, :, block], real[place, block] = np.maximum(likely, 1e-60), True

    ahead, behind = np.full((size, n), 1 / size), np.full((size, n), 1 / size)
    if blocks.max() > 1:
        whole = np.repeat(np.eye(size)[:, :, None], n, axis=2)  # from the second language to the first
        for i in range(BLOCK):
            moved = (steps.T @ whole.reshape(size, -1)).reshape(whole.shape) * word[i][:, None]
            whole = np.where(real[i], moved, whole)
            if i % 4 == 3:
                whole = _scaled(whole, (0, 1))
        for k in range(1, int(blocks.max())):
            at = start[blocks > k] + k
            ahead[:, at] = _scaled((whole[:, :, at - 1] * ahead[:, at - 1]).sum(axis=1), 0)
            at = (start + blocks - 1)[blocks > k] - k
            behind[:, at] = _scaled((whole[:, :, at + 1] * behind[:, None, at + 1]).sum(axis=0), 0)
    found = np.empty_like(word)
    for i in range(BLOCK):
        ahead = (steps.T @ ahead) * word[i]
        found[i] = ahead = _scaled(ahead, 0) if i % 4 == 3 else ahead
    for i in reversed(range(BLOCK)):
        found[i] *= behind
        behind = np.where(real[i], steps @ (word[i] * behind), behind)
        if i % 4 == 0:
            behind = _scaled(behind, 0)
    return _scaled(found[place, :, block], 1)


def train(passages: list[tuple[str, str]], rounds: int = 25, rate: float = 0.1, l2: float = 1e-4) -> LanguageModel:
    """Fit the field on (passage, language) pairs by gradient steps on its likelihood.

    The lexicon holds the commonest words of each language in every other passage, and the
    weights are learned on the rest, where it knows no more than it will of new texts. Some
    passages continue in another language, which is how transitions are learned.
    """
    languages = sorted({lang for _, lang in passages})
    size = len(languages)
    label = np.array([languages.index(lang) for _, lang in passages], dtype=int)
    texts = next(chunks(pa.array([p for p, _ in passages], pa.string()), 1 << 40), Texts(0, np.zeros(0, np.uint8), np.zeros(1, np.int64)))
    words, texts = language_words(texts)
    owner = words.text
    lexicon = [np.zeros(0, np.uint64)]
    for k in range(size):
        hashes, times = np.unique(words.hashes[(label[owner] == k) & (owner % 2 == 0)], return_counts=True)
        lexicon.append(hashes[np.lexsort((hashes, -times))[:LEXICON_WORDS]])
    known = np.unique(np.concatenate(lexicon))
    model = LanguageModel(languages, np.zeros(((1 << PLACES_LOG2) + 1, size), np.float32), known, np.zeros((len(known) + 1, size)), np.zeros((size, size)))
    if size < 2 or not len(known):
        return model

    # An entry's weight is how much likelier the word is in a language, times a learned factor.
    at = model.entry(words.hashes)
    times = np.stack([np.bincount(at[(label[owner] == k) & (owner % 2 == 0)], minlength=len(known) + 1) for k in range(size)], axis=1) + 0.5
    shares = np.log(times / times.sum(axis=0))
    shares -= shares.mean(axis=1, keepdims=True)
    shares[-1] = 0

    # Half passages are laid end to end: the second half of every few comes from the next passage.
    learn = np.flatnonzero((np.arange(len(passages)) % 2 == 1) & (words.counts > 1))
    half = words.first[:-1] + words.counts // 2
    after = np.where(np.arange(len(learn)) % SWITCH_EVERY == 0, np.roll(learn, -1), learn)
    spans = [(s, half[i], half[j], e, label[i], label[j]) for i, j, s, e in zip(learn, after, words.first[learn], words.first[after + 1])]
    rows = np.concatenate([np.r_[a:b, c:d] for a, b, c, d, *_ in spans]) if spans else np.zeros(0, int)
    truth = np.concatenate([np.r_[np.full(b - a, x), np.full(d - c, y)] for a, b, c, d, x, y in spans]) if spans else rows
    first = np.cumsum([0, *[b - a + d - c for a, b, c, d, *_ in spans]])
    if not len(rows):
        return model

    distinct, one, back = np.unique(words.hashes[rows], return_index=True, return_inverse=True)
    places, begin = gram_places(texts, words.starts[rows][one], words.ends[rows][one])
    word_of = np.repeat(np.arange(len(distinct)), np.diff(np.r_[begin, len(places)]))
    said = shares[model.entry(distinct)]
    follows = np.ones(len(rows), bool)
    follows[first[:-1]] = False
    follows = np.flatnonzero(follows)
    target = np.eye(size)[truth]
    weights = {"grams": np.zeros(((1 << PLACES_LOG2) + 1, size)), "factor": np.ones(1), "steps": np.log(0.1 + 0.9 * np.eye(size))}
    memory = {name: (np.zeros_like(w), np.zeros_like(w)) for name, w in weights.items()}
    for number in range(1, rounds + 1):
        scores = np.add.reduceat(sum(weights["grams"][places[:, k]] for k in range(len(GRAMS))), begin, axis=0) + weights["factor"] * said
        likely = np.exp(scores - scores.max(axis=1, keepdims=True))[back]
        steps = np.exp(weights["steps"])
        found = chain_marginals(likely, steps, first)
        miss = target - found
        by_word = np.stack([np.bincount(back, miss[:, k], len(distinct)) for k in range(size)], axis=1)
        grams = np.zeros_like(weights["grams"])
        for k in range(size):
            spread = by_word[word_of, k]
            for column in range(len(GRAMS)):
                grams[:, k] += np.bincount(places[:, column], spread, len(grams))
        # Neighbours' joint probability from their marginals' messages: p(a, b) ~ forward(a) step(a, b) likely(b) behind(b).
        joint = _neighbours(likely, steps, first, found)[follows]
        pairs = np.zeros((size, size))
        np.add.at(pairs, (truth[follows - 1], truth[follows]), 1.0)
        slopes = {"grams": grams, "factor": np.array([(by_word * said).sum()]), "steps": pairs - joint.sum(axis=0)}
        for name, slope in slopes.items():
            slope = slope / len(rows) - l2 * weights[name] * (name == "grams")
            mean, square = memory[name]
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            weights[name] += rate * (mean / (1 - 0.9**number)) / (np.sqrt(square / (1 - 0.99**number)) + 1e-7)
        weights["grams"][-1] = 0
    model.grams = weights["grams"].astype(np.float32)
    model.entries = shares * weights["factor"]
    model.steps = weights["steps"]
    return model


def _neighbours(likely: np.ndarray, steps: np.ndarray, first: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Probability of every pair of languages for each word and the one before it."""
    forward = _forward(likely, steps, first)
    before = np.roll(forward, 1, axis=0)
    reached = before @ steps * likely
    behind = found / np.maximum(reached, 1e-300)
    joint = before[:, :, None] * steps * (likely * behind)[:, None, :]
    return _scaled(joint, (1, 2))


def _forward(likely: np.ndarray, steps: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Forward messages of short sequences, one step at a time over all of them."""
    out, counts = np.array(likely), np.diff(first)
    out[first[:-1][counts > 0]] = _scaled((steps.sum(axis=0) * likely)[first[:-1][counts > 0]], 1)
    for i in range(1, int(counts.max(initial=0))):
        at = first[:-1][counts > i] + i
        out[at] = _scaled(out[at - 1] @ steps * likely[at], 1)
    return out


def fit_languages(df: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", rows: int = LABELLED_ROWS) -> LanguageModel:
    """A model of the languages in ``lang``, from one passage of each of at most ``rows`` labelled texts.

    A passage begins at a place that a hash of the key chooses. Rows without a text, a label or a key don't count.
    """
    labelled = df.select(key, text, lang).where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    # Keys are drawn first, so that only passages of the chosen texts are moved.
    chosen = labelled.join(F.broadcast(bounded_sample(labelled.select(key), key, rows).distinct()), key, "left_semi")
    start = F.pmod(F.xxhash64(F.lit("passage"), key), F.greatest(F.size("words") - PASSAGE_WORDS + 1, F.lit(1))).cast("int") + 1
    words = chosen.select(key, lang, F.split(F.trim(text), r"\s+").alias("words"))
    passages = words.select(key, lang, F.array_join(F.slice("words", start, PASSAGE_WORDS), " ").alias("passage")).limit(rows)
    found = passages.orderBy(F.xxhash64(F.lit("order"), key), "passage", lang).toArrow()
    return train(list(zip(found.column("passage").to_pylist(), map(str, found.column(lang).to_pylist()))))


def identify_languages(df: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None, runs: bool = False) -> DataFrame:
    """The columns ``keep`` (all but the text by default) with the language of most of the text.

    ``score`` is the mean probability of that language over the text's words. With ``runs``, a
    column of that name lists stretches of words in one language. Null texts and those without
    a letter are ``und`` with a score of 0, as is everything if the model knows no language.
    Columns named as a result give way to it.
    """
    sent = df.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([*FOUND, RUNS] if runs else [*FOUND])
    keep = [c for c in (keep if keep is not None else df.columns) if c not in schema.names and (c != text or keep is not None)]

    def work(column: pa.Array) -> dict:
        fitted, best, score, switches = sent.value, [], [], []
        names = np.array([*fitted.languages, UNKNOWN], dtype=object)
        for texts in chunks(column):
            words, small = language_words(texts)
            shares = fitted.marginals(fitted.emissions(small, words), words.first) if fitted.languages and len(words.hashes) else np.zeros((len(words.hashes), len(names) - 1))
            running = np.concatenate([np.zeros((1, shares.shape[1])), np.cumsum(shares, axis=0)])
            means = (running[words.first[1:]] - running[words.first[:-1]]) / np.maximum(words.counts, 1)[:, None]
            if not fitted.languages:
                means = np.zeros((len(texts), 1))
            top = means.argmax(axis=1)
            top[means.max(axis=1) <= 0] = -1
            best += names[top].tolist()
            score += np.where(top >= 0, means.max(axis=1), 0.0).clip(0, 1).tolist()
            if runs:
                each = shares.argmax(axis=1) if fitted.languages else np.full(len(shares), -1)
                for a, b in zip(words.first[:-1], words.first[1:]):
                    cuts = np.r_[a, np.flatnonzero(np.diff(each[a:b])) + a + 1, b] if b > a else np.array([a])
                    switches.append([{"lang": names[each[i]], "words": int(j - i)} for i, j in zip(cuts[:-1], cuts[1:])])
        made = {"lang_pred": pa.array(best, pa.string()), "score": pa.array(score, pa.float64())}
        return made | ({"runs": pa.array(switches, pa.list_(pa.struct([("lang", pa.string()), ("words", pa.int32())])))} if runs else {})

    # The words' test for letters takes every character outside ASCII for one.
    letters = F.when(F.col(text).rlike(r"\p{L}"), F.col(text))
    return map_texts(df.withColumn("_letters", letters), "_letters", keep, schema, work)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from documents outside the held-out fifth."""
    documents = load(spark, data_dir, "documents")
    model = fit_languages(documents.where(fold("doc_id", 5) != 0))
    found = identify_languages(documents, model, keep=["doc_id"])
    return found.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")
