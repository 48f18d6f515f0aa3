"""A log-bilinear language model, trained on the whole corpus and normalised over its classes.

The vectors of the two words before a token, each through a matrix of its place, add up to a
context vector; its product with a class's own vector, and a bias, score the class. Frequent words are
classes of their own, and the larger the corpus, the more there are. Other words, seen or not, belong to the class of their ending and have
a share of it by their count. Training tells true classes from noise (noise-contrastive estimation)
and so needs no normalisation. Tasks train side by side on their own documents; after each of a few
rounds, every round on other documents, their parameters are averaged. Scoring normalises exactly, by
matrix products over the distinct contexts.

A text is its words, with A-Z in lower case, and an end. Null texts have only the end. Documents
without an id are learned from. Rows with equal ids are scored one by one. If no document is left to
learn from, all counts are 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .scratch import small_batches, stored

#: Classes are the end, frequent words, and endings. Words that occur at least as often as the square root of
#: all tokens are classes of their own, and so many in any case: they grow with the corpus as its vocabulary does.
LEAST_WORD_CLASSES, ENDINGS = 255, 512
DIMENSIONS, NOISE, STEP_TOKENS, RATE, ROUNDS = 16, 64, 1024, 0.1, 3
#: Contexts whose sums a task remembers while it scores.
SUMS_HELD = 1 << 21
#: Words whose counts every task holds; the counts of all others come by a join.
COUNTS_HELD = 1 << 18
WORDS_HELD = 1_000_000


class WordCodes(dict):
    """Remembers words' codes: a hash whose last bits are the word's ending."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > WORDS_HELD:
            self.clear()
        ending = xxhash.xxh3_64_intdigest(word[-3:]) % ENDINGS
        value = self[word] = (xxhash.xxh3_64_intdigest(word) // ENDINGS * ENDINGS + ending) - (1 << 63)
        return value


#: No word holds a space.
END = WordCodes()[b" "]


def codes(texts: list[str | None], known: WordCodes) -> tuple[np.ndarray, np.ndarray]:
    """The codes of all tokens of these texts, and the number of each text's tokens."""
    words = [text.encode().lower().split() if text else [] for text in texts]
    sizes = np.array([len(w) + 1 for w in words], np.int64)
    out = np.full(sizes.sum(), END, np.int64)
    at = np.ones(len(out), bool)
    at[np.cumsum(sizes) - 1] = False
    out[at] = np.fromiter((known[w] for ws in words for w in ws), np.int64, len(out) - len(sizes))
    return out, sizes


class Vocabulary:
    """The counts of frequent words, and each class's share of the training tokens."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, word_classes: int, endings: np.ndarray, total: int, distinct: int) -> None:
        """words: codes by falling count; the first word_classes are classes. endings: for each ending, tokens and distinct words beyond the word classes."""
        order = np.argsort(words)
        self.words, self.counts = words[order], counts[order]
        self.total, self.distinct, self.word_classes = total, distinct, word_classes
        own = words[words != END][:word_classes]
        self.class_of = np.full(len(words), -1, np.int32)
        self.class_of[np.searchsorted(self.words, own)] = 1 + np.arange(len(own))
        size = np.zeros(1 + word_classes + ENDINGS)
        size[1 : 1 + word_classes] = counts[words != END][:word_classes]
        size[0] = counts[words == END].sum()
        size[1 + word_classes :] = endings[:, 0]
        self.share = (size + 0.5) / (size + 0.5).sum()
        self.ending_total = endings[:, 0] + 0.5 * (endings[:, 1] + 1)

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's class, and its count, or -1 where that isn't held."""
        place = np.minimum(np.searchsorted(self.words, tokens), max(len(self.words) - 1, 0))
        held = self.words[place] == tokens if len(self.words) else np.zeros(len(tokens), bool)
        classes = 1 + self.word_classes + tokens % ENDINGS
        classes[tokens == END] = 0
        if not len(self.words):
            return classes, np.full(len(tokens), -1)
        own = np.where(held, self.class_of[place], -1)
        return np.where(own > 0, own, classes), np.where(held, self.counts[place], -1)


def contexts(classes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The classes one and two before each token; before a text stand ends."""
    first = np.cumsum(sizes) - sizes
    one, two = np.roll(classes, 1), np.roll(classes, 2)
    one[first] = two[first] = 0
    two[(first + 1)[sizes > 1]] = 0
    return one, two


class ContextSums:
    """Logarithms of contexts' sums. Each context has one place, which it may lose to another."""

    def __init__(self) -> None:
        self.contexts, self.sums = np.full(SUMS_HELD, -1, np.int64), np.zeros(SUMS_HELD, np.float32)

    def keep(self, contexts: np.ndarray, sums: np.ndarray) -> None:
        """Remembers these; no two may have the same place."""
        self.contexts[contexts % SUMS_HELD], self.sums[contexts % SUMS_HELD] = contexts, sums


class Model:
    """Class vectors, one matrix for each place before a token, and biases; for each, the sum of squared changes."""

    PARTS = ("vectors", "places", "bias")

    def __init__(self, share: np.ndarray) -> None:
        rng = np.random.default_rng(1)
        self.vectors = rng.normal(0, 0.1, (len(share), DIMENSIONS)).astype(np.float32)
        self.places = np.stack([np.eye(DIMENSIONS, dtype=np.float32)] * 2)
        self.bias = np.log(share).astype(np.float32)
        for name in self.PARTS:
            setattr(self, f"{name}_squares", np.full_like(getattr(self, name), 1e-6))

    def _names(self) -> list[str]:
        return [*self.PARTS, *(f"{name}_squares" for name in self.PARTS)]

    def flat(self) -> np.ndarray:
        return np.concatenate([getattr(self, name).ravel() for name in self._names()])

    def load(self, values: np.ndarray) -> Model:
        values, at = values.astype(np.float32), 0
        for name in self._names():
            old = getattr(self, name)
            setattr(self, name, values[at : at + old.size].reshape(old.shape).copy())
            at += old.size
        return self

    def train(self, batches: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]], share: np.ndarray, seed: int) -> int:
        """One pass over batches of (class, class before, class before that); returns the number of tokens."""
        rng, seen = np.random.default_rng(seed), 0
        size = len(share)
        log_noise, steps = np.log(NOISE * share).astype(np.float32), np.cumsum(share)

        def gather(at: np.ndarray, values: np.ndarray) -> np.ndarray:
            return np.stack([np.bincount(at, v, size) for v in values.T], 1).astype(np.float32)

        def certainty(x: np.ndarray) -> np.ndarray:
            return 1 / (1 + np.exp(-np.clip(x, -30, 30)))

        for target, *before in batches:
            seen += len(target)
            moved = [self.vectors @ m for m in self.places]
            context = moved[0][before[0]] + moved[1][before[1]]
            noise = np.minimum(np.searchsorted(steps, rng.random(NOISE)), size - 1)
            own = self.vectors[target]
            true = 1 - certainty((context * own).sum(1) + self.bias[target] - log_noise[target])
            false = -certainty(context @ self.vectors[noise].T + self.bias[noise] - log_noise[noise])
            to_context = true[:, None] * own + false @ self.vectors[noise]
            vectors = gather(target, true[:, None] * context)
            np.add.at(vectors, noise, false.T @ context)
            bias = np.bincount(target, true, size)
            np.add.at(bias, noise, false.sum(0))
            places = []
            for matrix, classes in zip(self.places, before, strict=True):
                change = gather(classes, to_context)
                places.append(self.vectors.T @ change)
                vectors += change @ matrix.T
            for name, change in zip(self.PARTS, (vectors, np.stack(places), bias), strict=True):
                change = (change / len(target)).astype(np.float32)
                square = getattr(self, f"{name}_squares")
                square += change * change
                getattr(self, name).__iadd__(RATE * change / np.sqrt(square))
        return seen

    def log_probabilities(self, target: np.ndarray, one: np.ndarray, two: np.ndarray, known: ContextSums) -> np.ndarray:
        """The natural logarithm of each class's probability. known: remembered logarithms of contexts' sums."""
        moved = [self.vectors @ m for m in self.places]
        size = len(self.bias)
        context = one.astype(np.int64) * size + two
        slot = context % SUMS_HELD
        held = known.contexts[slot] == context
        totals = known.sums[slot]
        new = np.unique(context[~held])
        sums = np.empty(len(new), np.float32)
        for at in range(0, len(new), STEP_TOKENS):
            part = new[at : at + STEP_TOKENS]
            scores = (moved[0][part // size] + moved[1][part % size]) @ self.vectors.T + self.bias
            most = scores.max(1)
            sums[at : at + STEP_TOKENS] = most + np.log(np.exp(scores - most[:, None]).sum(1))
        totals[~held] = sums[np.searchsorted(new, context[~held])]
        last = np.unique((new % SUMS_HELD)[::-1], return_index=True)[1]
        known.keep(new[::-1][last], sums[::-1][last])
        return ((moved[0][one] + moved[1][two]) * self.vectors[target]).sum(1) + self.bias[target] - totals


def count_words(docs: DataFrame) -> DataFrame:
    """Rows (word, n) over the tokens of all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordCodes()
        for batch in small_batches(batches, 32_000_000):
            words, counts = np.unique(codes(batch.column("text").to_pylist(), known)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(counts)], ["word", "n"])

    return docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def make_vocabulary(counts: DataFrame) -> Vocabulary:
    """What tasks hold of the counts: the most frequent words, and sums over all."""
    found = counts.orderBy(F.desc("n"), "word").limit(COUNTS_HELD).toArrow()
    words, n = found.column("word").to_numpy(), found.column("n").to_numpy()
    endings = np.zeros((ENDINGS, 2))
    ending = F.pmod("word", F.lit(ENDINGS))
    for row in counts.groupBy(ending.alias("ending")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        endings[row.ending] = row.n, row.words
    total, distinct = (int(x) for x in endings.sum(0))
    own = words != END
    word_classes = min(int(own.sum()), max(LEAST_WORD_CLASSES, int((n[own] >= total**0.5).sum())))
    for word, size in [*zip(words[own][:word_classes].tolist(), n[own][:word_classes].tolist(), strict=True), *((END, x) for x in n[~own].tolist())]:
        endings[word % ENDINGS] -= size, 1
    return Vocabulary(words, n, word_classes, endings, total, distinct)


def train_model(docs: DataFrame, vocabulary: Vocabulary) -> Model:
    """The model after one pass over all texts in a few rounds."""
    model = Model(vocabulary.share)
    for number in range(ROUNDS):
        start = model.flat()

        def run(batches: Iterator[pa.RecordBatch], start: np.ndarray = start, number: int = number) -> Iterator[pa.RecordBatch]:
            own, known = Model(vocabulary.share).load(start), WordCodes()

            def steps() -> Iterator[tuple[np.ndarray, ...]]:
                for batch in small_batches(batches):
                    tokens, sizes = codes(batch.column("text").to_pylist(), known)
                    classes = vocabulary.look_up(tokens)[0]
                    rows = (classes, *contexts(classes, sizes))
                    for at in range(0, len(tokens), STEP_TOKENS):
                        yield tuple(r[at : at + STEP_TOKENS] for r in rows)

            seen = own.train(steps(), vocabulary.share, TaskContext.get().partitionId() + 1)
            if seen:
                values = own.flat().astype(np.float64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(values))), pa.array(values * seen), pa.array(np.full(len(values), seen))], ["at", "value", "seen"]
                )

        part = docs.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == number).select("text")
        mean = part.mapInArrow(run, "at long, value double, seen long").groupBy("at").agg((F.sum("value") / F.sum("seen")).alias("value"))
        rows = mean.toArrow()  # one row for each parameter
        if rows.num_rows:
            values = start.astype(np.float64)
            values[rows.column("at").to_numpy()] = rows.column("value").to_numpy()
            model.load(values)
    return model


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Rows (doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score), one for each document.

    The model and the counts come from the documents that aren't held out. Scores are decimal
    logarithms of a text's probability: base_score by words' counts alone, score by the model.
    """
    rows = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    learned = rows.where("NOT held_out")
    counts = stored(count_words(learned), "word-counts")
    vocabulary = make_vocabulary(counts)
    model = train_model(learned, vocabulary)
    whole = vocabulary.total + 0.5 * (vocabulary.distinct + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, sums = WordCodes(), ContextSums()
        row = TaskContext.get().partitionId() << 33
        for batch in small_batches(batches):
            tokens, sizes = codes(batch.column("text").to_pylist(), known)
            classes, n = vocabulary.look_up(tokens)
            score = model.log_probabilities(classes, *contexts(classes, sizes), sums).astype(np.float64) / np.log(10)
            held = n >= 0
            count = np.log10(np.where(held, n, 0) + 0.5) * held
            ending = classes > vocabulary.word_classes
            score[ending] += count[ending] - np.log10(vocabulary.ending_total[classes[ending] - 1 - vocabulary.word_classes])
            first = np.cumsum(sizes) - sizes
            missing = np.add.reduceat(~held, first)
            rest = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(missing)), pa.int32()), pa.array(tokens[~held]))
            values = [np.add.reduceat(x, first) for x in ((n > 0).astype(np.int64), count - np.log10(whole), score)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row + np.arange(len(sizes))), batch.column("doc_id"), batch.column("held_out"), pa.array(sizes), *map(pa.array, values), rest],
                ["row", "doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "rest"],
            )
            row += len(sizes)

    schema = "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double, rest array<long>"
    scored = stored(rows.mapInArrow(run, schema), "text-scores")
    n = F.coalesce("n", F.lit(0))
    rest = (
        scored.select("row", F.explode("rest").alias("word"))
        .join(counts, "word", "left")
        .groupBy("row")
        .agg(F.sum((n > 0).cast("long")).alias("more_known"), F.sum(F.log10(n + 0.5)).alias("more"))
    )
    more = F.coalesce("more", F.lit(0.0))
    return scored.drop("rest").join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.col("base_score") + more).alias("base_score"),
        (F.col("score") + more).alias("score"),
    )
