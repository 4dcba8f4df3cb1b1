"""Score texts with a gated recurrent language model trained on the same corpus.

The model reads a text word by word.  Its output softmax is factored: first the
class of the next word, then the word in its class.  The most frequent words have
a softmax of their own in their class; all other words are classed by their last
two bytes, which tell languages and word kinds apart, and share a class by their
counts over the whole corpus.  The state is carried from window to window, so the
score is the likelihood of the complete text.

Training runs in parallel and reads every document: in each round every trainer
starts from the same weights, learns from its own documents by truncated
backpropagation, and the weights are averaged.  The documents of a large corpus are
dealt over the rounds; those of a small one take part in several.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuslens.llm.text import Words, text_slices
from campuslens.session import checkpointed

HEADS, PER_CLASS, ENDINGS = 2048, 64, 96
END = HEADS + ENDINGS
CLASSES = HEADS // PER_CLASS + ENDINGS + 1
END_CLASS = CLASSES - 1
STATE = 32
LOCAL_WORDS = 1 << 18
SMOOTHING = 0.1
TRAINER_TOKENS = 1_000_000
# Tokens to learn from in all rounds, by reading a smaller corpus up to once a round.
LEAST_TOKENS = 3_000_000
ROUNDS, WINDOW, RATE = 3, 16, 0.01
# Documents read side by side: more of them where that leaves enough steps.
LANES, MOST_LANES, STEPS = 64, 256, 250
CHUNK_TOKENS = 4_000_000
SAFE_LOGIT = 60  # sums of exponentials up to here fit 32-bit floats
SHAPES = {"inputs": (END + 1, 2 * STATE), "recur": (STATE, 2 * STATE), "classes": (STATE, CLASSES),
          "class_bias": (CLASSES,), "words": (HEADS, STATE), "word_bias": (HEADS,)}


def word_ids(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit id for every word, whose low 7 bits hold its ending's class, and offsets."""
    words = Words(texts)
    words.lower()
    last = words.data[words.ends - 1].astype(np.uint64)
    before = words.data[np.maximum(words.ends - 2, words.starts)].astype(np.uint64)
    ending = (last * np.uint64(31) + before * np.uint64(977)) % np.uint64(ENDINGS)
    return (words.hashes() & ~np.uint64(127) | ending).view(np.int64), words.first


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word id occurs in the whole of ``docs``: id, n."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_slices(batches, max_bytes=16 << 20):
            parts = [word_ids(part)[0] for _, part in text_slices(
                iter([pa.record_batch([texts], names=["text"])]))]
            ids, n = np.unique(np.concatenate(parts), return_counts=True)
            yield pa.record_batch([pa.array(ids), pa.array(n)], names=["id", "n"])

    return docs.select("text").mapInArrow(count, "id long, n long").groupBy("id").agg(
        F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Counts of the most frequent words, and the mass of each class of other words."""

    ids: np.ndarray      # sorted
    counts: np.ndarray
    codes: np.ndarray    # model input of each id: its rank, or its ending's class
    class_logs: np.ndarray
    documents: int

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's model input and its count, -1 where only the corpus table has it."""
        at = np.minimum(np.searchsorted(self.ids, ids), max(0, len(self.ids) - 1))
        known = self.ids[at] == ids if len(self.ids) else np.zeros(len(ids), bool)
        codes, counts = HEADS + (ids & 127), np.full(len(ids), -1)
        codes[known], counts[known] = self.codes[at[known]], self.counts[at[known]]
        return codes.astype(np.int16), counts


def build_vocabulary(counts: DataFrame, documents: int) -> Vocabulary:
    """Take the ``LOCAL_WORDS`` most frequent words to the tasks, the first as own outputs."""
    top = counts.orderBy(F.desc("n"), "id").limit(LOCAL_WORDS).toPandas()
    mass = np.full(ENDINGS, SMOOTHING)
    for row in counts.groupBy(F.col("id").bitwiseAND(F.lit(127)).alias("ending")).agg(
            F.sum(F.col("n") + SMOOTHING).alias("mass")).collect():  # one row for each ending
        mass[row["ending"]] += row["mass"]
    ids, n = top["id"].to_numpy(np.int64), top["n"].to_numpy(np.int64)
    np.subtract.at(mass, ids[:HEADS] & 127, n[:HEADS] + SMOOTHING)
    codes = np.where(np.arange(len(ids)) < HEADS, np.arange(len(ids)), HEADS + (ids & 127))
    order = np.argsort(ids)
    return Vocabulary(ids[order], n[order], codes[order],
                      np.log10(np.maximum(mass, SMOOTHING)), documents)


def class_of(codes: np.ndarray) -> np.ndarray:
    """The output class of each model input."""
    return np.where(codes < HEADS, codes // PER_CLASS, codes - HEADS + HEADS // PER_CLASS)


def initial_weights(vocabulary: Vocabulary) -> np.ndarray:
    """Weights that predict every word by its frequency, whatever came before."""
    random = np.random.default_rng(1)
    weights = {name: random.normal(0, 0.1, shape) for name, shape in SHAPES.items()}
    heads = np.zeros(HEADS)
    own = vocabulary.codes < HEADS
    heads[vocabulary.codes[own]] = vocabulary.counts[own]
    sums = heads.reshape(-1, PER_CLASS).sum(1)
    weights["word_bias"] = np.log(heads + 1e-3)
    weights["class_bias"] = np.log(np.concatenate(
        [sums, 10 ** vocabulary.class_logs, [vocabulary.documents]]) + 0.1)
    return np.concatenate([weights[name].ravel() for name in SHAPES]).astype(np.float32)


def unpack(flat: np.ndarray) -> dict[str, np.ndarray]:
    """Views of one weight vector by name."""
    parts, at = {}, 0
    for name, shape in SHAPES.items():
        parts[name] = flat[at:at + math.prod(shape)].reshape(shape)
        at += math.prod(shape)
    return parts


def step(w: dict[str, np.ndarray], codes: np.ndarray, state: np.ndarray) -> tuple:
    """Read one word in each lane: the gate, the candidate and the new state."""
    both = w["inputs"][codes] + state @ w["recur"]
    gate = 1 / (1 + np.exp(-both[:, :STATE]))
    candidate = np.tanh(both[:, STATE:])
    return gate, candidate, state + gate * (candidate - state)


def log_likelihood(w: dict[str, np.ndarray], states: np.ndarray, codes: np.ndarray,
                   grads: dict[str, np.ndarray] | None = None) -> tuple:
    """Natural log of each word's class and word softmax after the given states.

    With ``grads`` the gradients of the negative sum are added there, and those
    of the states are returned as well.
    """
    def softmax(logits: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Scoring needs no maximum of each row while all exponentials and their sums fit.
        if grads is not None or max(logits.max(), -logits.min()) > SAFE_LOGIT:
            logits -= logits.max(1, keepdims=True)
        rows = np.arange(len(target))
        hit = logits[rows, target]
        np.exp(logits, out=logits)
        total = logits.sum(1) if grads is not None else logits @ np.ones(
            logits.shape[1], logits.dtype)
        if grads is not None:
            logits /= total[:, None]
            logits[rows, target] -= 1
        return hit - np.log(total), logits

    classes = class_of(codes)
    logs, error = softmax(states @ w["classes"] + w["class_bias"], classes)
    back = None
    if grads is not None:
        grads["classes"] += states.T @ error
        grads["class_bias"] += error.sum(0)
        back = error @ w["classes"].T
    order = np.argsort(classes, kind="stable")
    edges = np.searchsorted(classes[order], np.arange(HEADS // PER_CLASS + 1))
    for k in np.flatnonzero(np.diff(edges)):
        rows, words = order[edges[k]:edges[k + 1]], slice(k * PER_CLASS, (k + 1) * PER_CLASS)
        inner, error = softmax(states[rows] @ w["words"][words].T + w["word_bias"][words],
                               codes[rows] - k * PER_CLASS)
        logs[rows] += inner
        if grads is not None:
            grads["words"][words] += error.T @ states[rows]
            grads["word_bias"][words] += error.sum(0)
            back[rows] += error @ w["words"][words]
    return logs, back


def train(flat: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Learn from a run of documents, each closed by ``END``, in parallel lanes.

    Gradients flow back through one window; the state goes on to the next and
    starts anew after each document.
    """
    flat = flat.copy()
    w, slope = unpack(flat), np.zeros_like(flat)
    grads = unpack(slope)
    mean, square = np.zeros_like(flat), np.zeros_like(flat)
    lanes = min(max(LANES, len(codes) // (WINDOW * STEPS)), MOST_LANES,
                max(1, len(codes) // WINDOW))
    codes = np.append(codes, np.full(-len(codes) % lanes, END))
    codes = codes.reshape(lanes, -1).T.astype(np.int64)
    state = np.zeros((lanes, STATE), np.float32)
    for turn, start in enumerate(range(0, len(codes), WINDOW), 1):
        window, states, kept = codes[start:start + WINDOW], [state], []
        for read in window:
            gate, candidate, after = step(w, read, state)
            kept.append((gate, candidate))
            state = after * (read != END)[:, None]
            states.append(state)
        slope[:] = 0
        _, back = log_likelihood(w, np.concatenate(states[:-1]), window.ravel(), grads)
        back = back.reshape(len(window), lanes, STATE)
        later, slopes = np.zeros_like(state), np.empty((*window.shape, 2 * STATE), np.float32)
        for k in range(len(window) - 1, -1, -1):
            gate, candidate = kept[k]
            later = later * (window[k] != END)[:, None]
            slopes[k, :, :STATE] = later * (candidate - states[k]) * gate * (1 - gate)
            slopes[k, :, STATE:] = later * gate * (1 - candidate ** 2)
            later = later * (1 - gate) + slopes[k] @ w["recur"].T + back[k]
        slopes = slopes.reshape(-1, 2 * STATE)
        grads["recur"] += np.concatenate(states[:-1]).T @ slopes
        order = np.argsort(window, axis=None, kind="stable")
        read = window.ravel()[order]
        first = np.flatnonzero(np.diff(read, prepend=-1))
        grads["inputs"][read[first]] += np.add.reduceat(slopes[order], first)
        slope /= window.size
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope ** 2 - square)
        flat -= RATE * (mean / (1 - 0.9 ** turn)) / (
            np.sqrt(square / (1 - 0.99 ** turn)) + 1e-6)
    return flat


def fit_model(docs: DataFrame, vocabulary: Vocabulary, tokens: int) -> np.ndarray:
    """Weights learned from every document, each read whole in at least one round."""
    repeats = min(ROUNDS, max(1, LEAST_TOKENS // max(1, tokens)))
    trainers = max(1, round(tokens * repeats / ROUNDS / TRAINER_TOKENS))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            ids, first = word_ids(texts)
            codes = np.split(vocabulary.encode(ids)[0], first[1:-1])
            yield pa.record_batch([rows.column("key"), pa.array(
                [np.append(x, np.int16(END)).tobytes() for x in codes])], names=["key", "codes"])

    # Copies under different ids are dealt to different trainers.
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("key"), "text")
    encoded = checkpointed(keyed.mapInArrow(encode, "key long, codes binary").repartition(
        trainers, "key"))
    flat = initial_weights(vocabulary)
    for turn in range(ROUNDS):
        start = flat
        dealt = encoded.where(F.pmod(F.pmod("key", F.lit(ROUNDS)) + turn, F.lit(ROUNDS)) < repeats)

        def learn(batches: Iterator[pa.RecordBatch], start: np.ndarray = start
                  ) -> Iterator[pa.RecordBatch]:
            texts = sorted(row for batch in batches for row in zip(
                *(column.to_pylist() for column in batch.columns), strict=True))
            codes = np.frombuffer(b"".join(text for _, text in texts), np.int16)
            if len(codes):
                learned = train(start, codes) * np.float32(len(codes))
                yield pa.record_batch([pa.array([learned.tobytes()]), pa.array([len(codes)])],
                                      names=["weights", "tokens"])

        def add(rows: pd.DataFrame) -> pd.DataFrame:
            total = sum(np.frombuffer(x, np.float32).astype(float) for x in rows["weights"])
            return pd.DataFrame({"weights": [total.tobytes()], "tokens": [rows["tokens"].sum()]})

        # Trainers are summed in groups, so the driver gets few weight vectors.
        sums = dealt.mapInArrow(learn, "weights binary, tokens long").groupBy(F.pmod(
            F.spark_partition_id(), F.lit(math.isqrt(trainers)))).applyInPandas(
                add, "weights binary, tokens long").collect()
        if sums:
            flat = (sum(np.frombuffer(row["weights"]) for row in sums)
                    / sum(row["tokens"] for row in sums)).astype(np.float32)
    return flat


def text_likelihoods(w: dict[str, np.ndarray], codes: np.ndarray,
                     offsets: np.ndarray) -> np.ndarray:
    """Natural log-likelihood of each whole text under the model's softmaxes.

    All texts advance together, longest first, window by window.
    """
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = offsets[:-1][order], lengths[order]
    totals = np.zeros(len(order))
    state = np.zeros((len(order), STATE), np.float32)
    at = 0
    while len(lengths) and at < lengths[0]:
        active = int(np.searchsorted(-lengths, -at, "left"))
        size = int(min(lengths[0] - at, max(8, 16_384 // active)))
        states, reads, rows = [], [], []
        for k in range(at, at + size):
            active = int(np.searchsorted(-lengths, -k, "left"))
            state = state[:active]
            read = codes[starts[:active] + k].astype(np.int64)
            states.append(state)
            reads.append(read)
            rows.append(np.arange(active))
            state = step(w, read, state)[2]
        logs, _ = log_likelihood(w, np.concatenate(states), np.concatenate(reads))
        totals += np.bincount(np.concatenate(rows), logs, len(totals))
        at += size
    result = np.zeros(len(order))
    result[order] = totals
    return result


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 likelihood of every whole text, by word counts and by the model.

    Both tables have doc_id and text; words are lower-cased in A to Z, and each
    text ends with an end token.  Returns doc_id, n_tokens, n_known (tokens seen
    in training), train_tokens, base_score (smoothed word counts) and score (the
    model).  Null and empty texts hold the end token only; repeated rows score
    alike.  Words too rare to be sent to every task are looked up by a join.
    """
    counts = checkpointed(word_counts(training))
    documents = training.count()
    total = counts.agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).first()
    tokens = (total["n"] or 0) + documents
    normal = math.log10(tokens + SMOOTHING * (total["words"] + (documents > 0) + 1))
    vocabulary = build_vocabulary(counts, documents)
    flat = fit_model(training, vocabulary, tokens)
    end_log = math.log10(documents + SMOOTHING)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = unpack(flat)
        parts: list[tuple] = []

        def flush() -> pa.RecordBatch:
            doc_ids, n, known, logs, tails, codes, rare, rare_n = zip(*parts, strict=True)
            sizes, codes = np.concatenate(n), np.concatenate(codes)
            offsets = np.concatenate([[0], np.cumsum(sizes)])
            model = text_likelihoods(w, codes, offsets) / math.log(10) + np.concatenate(tails)
            rare_offsets = np.concatenate([[0], np.cumsum(np.concatenate(rare_n))])
            parts.clear()
            return pa.record_batch(
                [pa.concat_arrays(doc_ids), pa.array(sizes), pa.array(np.concatenate(known)),
                 pa.array(np.concatenate(logs)), pa.array(model),
                 pa.ListArray.from_arrays(pa.array(rare_offsets, pa.int32()),
                                          pa.array(np.concatenate(rare)))],
                names=["doc_id", "n_tokens", "known", "logs", "model", "rare"])

        held = 0
        for rows, texts in text_slices(batches):
            ids, first = word_ids(texts)
            codes, seen = vocabulary.encode(ids)
            text = np.repeat(np.arange(len(texts)), np.diff(first))

            def per_text(values: np.ndarray, text: np.ndarray = text,
                         count: int = len(texts)) -> np.ndarray:
                return np.bincount(text, values, count)

            local, tail = seen >= 0, codes >= HEADS
            logs = np.where(local, np.log10(np.maximum(seen, 0) + SMOOTHING), 0)
            shares = np.where(tail, logs - vocabulary.class_logs[np.where(
                tail, codes - HEADS, 0)], 0)
            parts.append((
                rows.column("doc_id"), np.diff(first) + 1,
                per_text(local).astype(np.int64) + (documents > 0), per_text(logs) + end_log,
                per_text(shares), np.insert(codes, first[1:], END), ids[~local],
                per_text(~local).astype(np.int64)))
            held += len(ids)
            if held > CHUNK_TOKENS:
                yield flush()
                held = 0
        if parts:
            yield flush()

    scored = checkpointed(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, n_tokens long, known long, logs double, model double, "
               "rare array<long>").withColumn("row", F.monotonically_increasing_id()))
    rare = (scored.select("row", F.explode("rare").alias("id")).join(counts, "id", "left")
            .groupBy("row").agg(F.count("n").alias("rare_known"), F.sum(F.log10(
                F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_logs")))
    extra = F.coalesce("rare_logs", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + extra - F.col("n_tokens") * normal).alias("base_score"),
        (F.col("model") + extra).alias("score"))
