"""Language-model scores: how likely each document's words are.

Two models learn from the training part of the corpus.  Word frequencies give
the base score.  A causal self-attention model over subword ids gives the main
score; it predicts a class of ids from the context, and the id within its class
from corpus counts.  It first learns on a small sample, then every Spark task
goes on with its own share of the documents and the weights are averaged, so
it learns from every training text.

Frequent words are looked up in a table of fixed size; all other words are
joined with the counts by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.bpe import ByteBpe, read_vocabulary
from tillbook.llm.common import in_fold, read_corpus, sample_limit, staged

#: Tokens seen by one window, and those at its start that only serve as context.
WINDOW, CONTEXT = 32, 8
SIZE, CLASSES, OWN_CLASS, ROWS = 16, 128, 96, 4096

#: A class is predicted in two steps, first its group and then the class within it.
GROUPS = 8
GROUP = CLASSES // GROUPS

#: Windows scored at once, few enough to stay in a processor's cache.
AT_ONCE = 32

#: Bytes of the longest subword looked for, and how many words are cut one by one rather than together.
LONGEST, FEW_WORDS = 10, 30

#: Words whose counts every task holds, and documents of the first training round, about.
FREQUENT_WORDS, FIRST_DOCUMENTS = 100_000, 300

_MASK = (np.arange(WINDOW) <= np.arange(CONTEXT, WINDOW)[:, None]).astype(np.float32)


def _times(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Matrix product over the last axis, as one product of two matrices."""
    return (x.reshape(-1, x.shape[-1]) @ w).reshape(*x.shape[:-1], -1)


def _exp(x: np.ndarray) -> np.ndarray:
    """Exponentials in place. Scores are held within 60, so every row's sum is above zero and finite without its maximum."""
    np.clip(x, -60, 60, out=x)
    return np.exp(x, out=x)


def _total(x: np.ndarray) -> np.ndarray:
    """Sums over the last axis, which stays; a product with ones is faster than ``sum``."""
    return _times(x, np.ones((x.shape[-1], 1), x.dtype))


def _sums(x: np.ndarray) -> np.ndarray:
    """Sums of the columns, as a product with ones too."""
    return np.ones(len(x), x.dtype) @ x


def _log_chosen(scores: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Log-probability of one choice in each row; the scores are used up."""
    own = np.clip(scores[np.arange(len(chosen)), chosen], -60, 60)
    return own - np.log(_total(_exp(scores))[:, 0])


def text_words(text: str | None) -> list[str]:
    """Words between ASCII white space, A-Z as a-z."""
    return [w.decode() for w in (text or "").encode("utf-8", "replace").lower().split()]


def coded_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Words of many texts, as ``text_words`` finds them.

    Returns the distinct words, the place of every word among them, and the number of words of each text.
    """
    found = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    coded, ends = found.flatten().dictionary_encode(), found.offsets.to_numpy()
    codes, words = coded.indices.to_numpy(), coded.dictionary
    # White space at either end of a text leaves an empty string there.
    empty = pc.index(words, "").as_py()
    if empty >= 0:
        real = codes != empty
        ends, codes = np.concatenate([[0], np.cumsum(real)])[ends], codes[real]
    return words, codes, np.diff(ends)


class Subwords:
    """Cuts words into the longest byte strings of a vocabulary, from left to right."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        # A tree of the entries. No word has a space after the one put before it, so such entries can't occur.
        usable = [p for p in ranks if len(p) <= LONGEST and b" " not in p[1:]]
        inner = {b"": 0}
        for p in usable:
            for n in range(1, len(p)):
                inner.setdefault(p[:n], len(inner))
        pieces = list({**dict.fromkeys(inner), **dict.fromkeys(usable)})
        #: For each inner node and next byte the piece that they make; 0, the empty piece, if there is none.
        self.next = np.zeros(len(inner) * 256, np.int32)
        for number, p in enumerate(pieces[1:], 1):
            self.next[inner[p[:-1]] * 256 + p[-1]] = number
        self.node = np.array([inner.get(p, 0) * 256 for p in pieces])
        self.rank = np.array([ranks.get(p, -1) for p in pieces])

    def __reduce__(self):
        return Subwords, (self.ranks,)

    def cut(self, word: str) -> list[int]:
        """Ids of one word."""
        return self._cut(b" " + word.encode("utf-8", "replace"))

    def _cut(self, data: bytes) -> list[int]:
        ranks, at, out = self.ranks, 0, []
        while at < len(data):
            for end in range(min(len(data), at + LONGEST), at, -1):
                if (rank := ranks.get(data[at:end])) is not None:
                    out.append(rank)
                    at = end
                    break
        return out

    def cut_all(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many words, one word after the other, and how many each has.

        Every round finds the next subword of all words that have one.
        """
        if not len(words):
            return np.empty(0, np.int32), np.empty(0, int)
        spaced = pc.binary_join_element_wise(pa.scalar("", words.type), words, pa.scalar(" ", words.type))
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(spaced).to_numpy().astype(int))])
        data = np.append(np.frombuffer(spaced.buffers()[2], np.uint8)[:ends[-1]], np.uint8(32))
        at, word, owners, found = ends[:-1].copy(), np.arange(len(words)), [], []
        while len(at) > FEW_WORDS:
            rank, size = np.zeros(len(at), np.int32), np.zeros(len(at), int)
            live, node = np.arange(len(at)), 0
            for length in range(1, LONGEST + 1):
                piece = self.next.take(node + data.take(at[live] + (length - 1)))
                some = np.flatnonzero(piece)
                live, piece = live.take(some), piece.take(some)
                known = self.rank.take(piece)
                whole = np.flatnonzero(known >= 0)
                rank[live[whole]], size[live[whole]] = known[whole], length
                node = self.node.take(piece)
                some = np.flatnonzero(node)
                live, node = live.take(some), node.take(some)
                if not len(live):
                    break
            owners.append(word)
            found.append(rank)
            at = at + size
            more = np.flatnonzero(data.take(at) != 32)
            at, word = at.take(more), word.take(more)
        for start, w in zip(at.tolist(), word.tolist()):
            found.append(np.array(self._cut(data[start:ends[w + 1]].tobytes()), np.int32))
            owners.append(np.full(len(found[-1]), w))
        owner = np.concatenate(owners)
        return np.concatenate(found)[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))


class AttentionModel:
    """One layer of causal self-attention over subword ids; the last id ends a text."""

    def __init__(self, subwords: Subwords, counts: np.ndarray):
        """``counts``: of each subword id in the training texts, that of the end last."""
        self.subwords, self.end = subwords, len(counts) - 1
        # The most frequent ids have a class each; the others share classes of about equal weight.
        order = np.argsort(-counts, kind="stable")
        rest = np.cumsum(counts[order[OWN_CLASS:]] + 0.5)
        self.kind = np.empty(len(counts), np.int64)
        self.kind[order[:OWN_CLASS]] = np.arange(OWN_CLASS)
        self.kind[order[OWN_CLASS:]] = OWN_CLASS + np.minimum(
            (rest / rest[-1] * (CLASSES - OWN_CLASS)).astype(int), CLASSES - OWN_CLASS - 1)
        weight = np.bincount(self.kind, counts + 0.5, CLASSES)
        self.log_within = np.log((counts + 0.5) / weight[self.kind])
        number = np.arange(len(counts))
        self.row = np.where(number < ROWS * 3 // 4, number, ROWS * 3 // 4 + number % (ROWS // 4))
        rng = np.random.default_rng(3)
        shapes = {"embed": (ROWS, SIZE), "place": (WINDOW, SIZE), "q": (SIZE, SIZE), "k": (SIZE, SIZE),
                  "v": (SIZE, SIZE), "o": (SIZE, SIZE), "group": (SIZE, GROUPS), "out": (GROUPS, SIZE, GROUP)}
        self.weights = {n: rng.normal(0, 0.3 if n == "embed" else 0.1, s).astype(np.float32) for n, s in shapes.items()}
        weight = weight.reshape(GROUPS, GROUP)
        self.weights["group_bias"] = np.log(weight.sum(1) / weight.sum()).astype(np.float32)
        self.weights["bias"] = np.log(weight / weight.sum(1, keepdims=True)).astype(np.float32)

    def ids(self, words: list[str]) -> np.ndarray:
        """Subword ids of a text, the end included."""
        return self.listed([words])[0]

    def listed(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """``batch_ids`` of texts given as lists of words."""
        coded = pa.array([w for words in texts for w in words], pa.string()).dictionary_encode()
        return self.batch_ids(coded.dictionary, coded.indices.to_numpy(), np.array([len(words) for words in texts]))

    def batch_ids(self, words: pa.Array, codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Subword ids of many texts given by ``coded_words``, ends included, and how many each text has."""
        ids, sizes = self.subwords.cut_all(words)
        ids, sizes = np.append(ids, np.int32(self.end)), np.append(sizes, 1)
        ends = np.cumsum(counts)
        codes = np.insert(codes, ends, len(words))
        length = sizes.take(codes)
        shift = (np.cumsum(sizes) - sizes).take(codes) - np.cumsum(length) + length
        return (ids.take(np.repeat(shift, length) + np.arange(length.sum())),
                np.add.reduceat(length, ends - counts + np.arange(len(counts))))

    def windows(self, ids: np.ndarray, lengths: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Overlapping inputs, and for each the ids that it predicts; -1 after the end.

        Every id is predicted once, with at least ``CONTEXT`` inputs before it.
        ``lengths`` says how many ids each text has; without it they are one text.
        """
        step = WINDOW - CONTEXT
        lengths = np.array([len(ids)]) if lengths is None else lengths
        windows = -(-lengths // step)
        first = np.cumsum(windows) - windows
        laid = np.full(CONTEXT + 1 + windows.sum() * step, -1, np.int32)
        wanted = laid[CONTEXT + 1:]
        wanted[np.arange(len(ids)) + np.repeat(first * step - np.cumsum(lengths) + lengths, lengths)] = ids
        inputs = np.lib.stride_tricks.sliding_window_view(laid[:-1], WINDOW)[::step].copy()
        inputs[first, :CONTEXT + 1] = self.end
        inputs[inputs < 0] = self.end
        return inputs, wanted.reshape(-1, step)

    def _products(self) -> tuple[np.ndarray, np.ndarray]:
        """Queries with keys, and values with the output: inputs meet only these two products of the four matrices."""
        w = self.weights
        return w["q"] @ w["k"].T * np.float32(SIZE ** -0.5), w["v"] @ w["o"]

    def _attend(self, inputs: np.ndarray, by_key: np.ndarray, by_value: np.ndarray) -> tuple[np.ndarray, ...]:
        """What attention makes of every place that predicts, last in the result, and the steps that lead there.

        Weights stay unscaled; their totals divide what they sum up.
        """
        rows = self.row.take(inputs)
        x = self.weights["embed"].take(rows, 0)
        x += self.weights["place"]
        own, turned = x[:, CONTEXT:].copy(), x.transpose(0, 2, 1).copy()
        q = _times(own, by_key)
        a = q @ turned
        _exp(a)
        a *= _MASK
        total = _total(a)
        z = a @ x
        z /= total
        h = _times(z, by_value)
        h += own
        return rows, x, turned, own, q, a, total, z, h

    def _by_group(self, h: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[tuple[int, slice]]]:
        """Places that predict, sorted by the group of what came: its classes, the order, and where each group is."""
        kinds = self.kind[ids]
        order = np.argsort((kinds // GROUP).astype(np.int8), kind="stable")
        kinds = kinds[order]
        ends = np.searchsorted(kinds, np.arange(GROUPS + 1) * GROUP)
        return h.take(order, 0), kinds, order, [(g, slice(ends[g], ends[g + 1])) for g in range(GROUPS) if ends[g] < ends[g + 1]]

    def log_probabilities(self, texts: list[list[str]]) -> np.ndarray:
        """Natural logarithm of the probability of each whole text."""
        return self.batch_log_probabilities(*self.listed(texts))

    def batch_log_probabilities(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The same for texts given by ``batch_ids``."""
        inputs, wanted = self.windows(ids, lengths)
        found, w, products = [], self.weights, self._products()
        for start in range(0, len(inputs), 16 * AT_ONCE):
            h = np.concatenate([self._attend(inputs[at:at + AT_ONCE], *products)[-1]
                                for at in range(start, min(start + 16 * AT_ONCE, len(inputs)), AT_ONCE)])
            came = wanted[start:start + 16 * AT_ONCE].reshape(-1)
            valid = np.flatnonzero(came >= 0)
            came = came.take(valid)
            h, kinds, order, groups = self._by_group(h.reshape(-1, SIZE).take(valid, 0), came)
            sorted_p = _log_chosen(h @ w["group"] + w["group_bias"], kinds // GROUP)
            for g, at in groups:
                sorted_p[at] += _log_chosen(h[at] @ w["out"][g] + w["bias"][g], kinds[at] - g * GROUP)
            log_p = self.log_within[came]
            log_p[order] += sorted_p
            found.append(log_p)
        return np.add.reduceat(np.concatenate(found), np.cumsum(lengths) - lengths)

    def slopes(self, inputs: np.ndarray, wanted: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss per predicted class, and its derivatives by the weights."""
        w, (by_key, by_value) = self.weights, self._products()
        steps = [self._attend(inputs[at:at + AT_ONCE], by_key, by_value) for at in range(0, len(inputs), AT_ONCE)]
        ids = wanted.reshape(-1)
        valid = np.flatnonzero(ids >= 0)
        n = np.float32(max(len(valid), 1))
        h = np.concatenate([s[-1] for s in steps]).reshape(-1, SIZE)
        h, kinds, order, groups = self._by_group(h.take(valid, 0), ids.take(valid))
        slopes = {name: np.zeros_like(w[name]) for name in ("embed", "place", "out", "bias")}
        lost = []

        def by_scores(scores: np.ndarray, chosen: np.ndarray) -> np.ndarray:
            """The loss's derivatives by the scores."""
            p, own = _exp(scores), (np.arange(len(chosen)), chosen)
            p /= _total(p)
            lost.append(-float(np.log(p[own]).sum()))
            p[own] -= 1
            p /= n
            return p

        p = by_scores(h @ w["group"] + w["group_bias"], kinds // GROUP)
        slopes |= {"group": h.T @ p, "group_bias": _sums(p)}
        dh = p @ w["group"].T
        for g, at in groups:
            p = by_scores(h[at] @ w["out"][g] + w["bias"][g], kinds[at] - g * GROUP)
            dh[at] += p @ w["out"][g].T
            slopes["out"][g], slopes["bias"][g] = h[at].T @ p, _sums(p)
        every = np.zeros((len(ids), SIZE), dh.dtype)
        every[valid[order]] = dh
        every = every.reshape(*wanted.shape, SIZE)

        def by(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return (left.transpose(0, 2, 1) @ right).sum(0)

        dx, d_key, d_value = np.empty((*inputs.shape, SIZE), dh.dtype), 0, 0
        for i, (_, x, turned, own, q, a, total, z, _) in enumerate(steps):
            at = slice(i * AT_ONCE, i * AT_ONCE + len(x))
            dh = every[at]
            dz = _times(dh, by_value.T)
            dz /= total
            ds = dz @ turned
            ds -= _total(dz * z)
            ds *= a
            dq = ds @ x
            part = np.matmul(a.transpose(0, 2, 1), dz, out=dx[at])
            part += ds.transpose(0, 2, 1) @ q
            part[:, CONTEXT:] += dh
            part[:, CONTEXT:] += _times(dq, by_key.T)
            d_key, d_value = d_key + by(own, dq), d_value + by(z, dh)
            slopes["place"] += _sums(part.reshape(len(x), -1)).reshape(WINDOW, SIZE)
        d_key = d_key * np.float32(SIZE ** -0.5)
        rows = np.concatenate([s[0] for s in steps]).reshape(-1, 1) * SIZE + np.arange(SIZE)
        np.add.at(slopes["embed"].reshape(-1), rows.reshape(-1), dx.reshape(-1))
        return sum(lost) / float(n), slopes | {"q": d_key @ w["k"], "k": d_key.T @ w["q"],
                                               "v": d_value @ w["o"].T, "o": w["v"].T @ d_value}

    def train(self, texts: list[list[str]], rounds: int, rate: float) -> None:
        """Learn from whole texts, see ``batch_train``."""
        if texts:
            self.batch_train(*self.listed(texts), rounds, rate)

    def batch_train(self, ids: np.ndarray, lengths: np.ndarray, rounds: int, rate: float) -> None:
        """Adam over batches of 256 windows of texts given by ``batch_ids``."""
        inputs, wanted = self.windows(ids, lengths)
        rng, step = np.random.default_rng(5), 0
        # All weights lie in one array, so that a step takes few operations.
        flat, at = np.concatenate([w.ravel() for w in self.weights.values()]), 0
        for name, w in self.weights.items():
            self.weights[name] = flat[at:at + w.size].reshape(w.shape)
            at += w.size
        first, second, change = np.zeros_like(flat), np.zeros_like(flat), np.empty_like(flat)
        for _ in range(rounds):
            order = rng.permutation(len(inputs))
            for at in range(0, len(order), 256):
                step += 1
                part = order[at:at + 256]
                found = self.slopes(inputs[part], wanted[part])[1]
                slope = np.concatenate([found[name].ravel() for name in self.weights])
                np.subtract(slope, first, out=change)
                change *= np.float32(0.1)
                first += change
                slope *= slope
                slope -= second
                slope *= np.float32(0.01)
                second += slope
                np.sqrt(second, out=change)
                change *= np.float32((1 - 0.99 ** step) ** -0.5)
                change += np.float32(1e-6)
                np.divide(first, change, out=change)
                change *= np.float32(rate / (1 - 0.9 ** step))
                flat -= change


def text_parts(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """Arrow batches in parts of so many rows."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``count`` over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_parts(batches, 2000):
            words, codes, _ = coded_words(part["text"])
            found = np.bincount(codes, minlength=len(words))
            used = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([words.take(pa.array(used)), pa.array(found[used], pa.int64())], ["word", "count"])

    return docs.select("text").mapInArrow(count, "word string, count long").groupBy("word").agg(F.sum("count").alias("count"))


def fit(docs: DataFrame, counts: DataFrame, vocabulary: ByteBpe) -> AttentionModel:
    """Attention model from every text of ``docs`` (``doc_id``, ``text``) and their word counts.

    The first round draws rows and not texts, so a large group of copies is neither taken whole nor left out.
    """
    context = docs.sparkSession.sparkContext
    subwords, size = Subwords(vocabulary.ranks), max(vocabulary.pieces) + 2
    cutter = context.broadcast(subwords)

    def count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            found, sizes = cutter.value.cut_all(batch["word"])
            total += np.bincount(found, np.repeat(batch["count"].to_numpy(), sizes), size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], ["id", "count"])

    seen = counts.select("word", "count").mapInArrow(count_ids, "id int, count double").groupBy("id").agg(F.sum("count").alias("count")).toPandas()
    ids = np.zeros(size)
    ids[seen["id"].to_numpy(int)] = seen["count"].to_numpy()
    ids[-1] = documents = docs.count()
    model = AttentionModel(subwords, ids)

    draw = F.xxhash64("doc_id", "text", F.lit("sample"))
    first = docs.filter(draw <= sample_limit(FIRST_DOCUMENTS, documents)).select("text")
    texts = [r["text"] for r in first.sort("text").collect()]
    if texts:
        model.batch_train(*model.batch_ids(*coded_words(pa.array(texts, pa.string()))), rounds=3, rate=0.01)

    shared = context.broadcast(model)

    def go_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, texts = shared.value, 0
        start = {n: w.copy() for n, w in own.weights.items()}
        for part in text_parts(batches, 200):
            own.batch_train(*own.batch_ids(*coded_words(part["text"])), rounds=1, rate=0.002)
            texts += part.num_rows
        flat = np.concatenate([w.ravel() for w in own.weights.values()]).astype(float)
        own.weights = start  # the worker may serve another task
        if texts:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat), dtype=np.int32)), pa.array(flat * texts),
                                              pa.array(np.full(len(flat), float(texts)))], ["place", "weight", "texts"])

    texts = docs.select("text").filter("text is not null")
    means = (texts.mapInArrow(go_on, "place int, weight double, texts double").groupBy("place")
                  .agg((F.sum("weight") / F.sum("texts")).alias("weight")).toPandas().sort_values("place"))
    if len(means):
        flat, at = means["weight"].to_numpy(np.float32), 0
        for name, w in model.weights.items():
            model.weights[name] = flat[at:at + w.size].reshape(w.shape)
            at += w.size
    return model


def score(docs: DataFrame, training: DataFrame, vocabulary: ByteBpe) -> DataFrame:
    """Scores of every row of ``docs`` by models of the texts of ``training``, both with ``doc_id`` and ``text``.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (of them seen in training),
    ``train_tokens``, ``base_score`` and ``score``, both log10 probabilities.  A null text is
    empty: its only token is the end.  Repeated rows stay; other columns are ignored.
    """
    training = training.select("doc_id", "text")
    counts = staged(word_counts(training), "word-counts")
    ends = training.count()
    totals = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("v")).first()
    tokens, kinds = totals["n"] + ends, totals["v"] + (ends > 0)
    frequent = counts.orderBy(F.desc("count"), "word").limit(FREQUENT_WORDS).toPandas()
    frequent = pa.array(frequent["word"], pa.string()), np.log10(frequent["count"].to_numpy(float) + 0.5)
    context = docs.sparkSession.sparkContext
    model, table = context.broadcast(fit(training, counts, vocabulary)), context.broadcast(frequent)

    def score_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, (known, logs) = model.value, table.value
        for part in text_parts(batches, 200):
            words, codes, lengths = coded_words(part["text"])
            place = pc.fill_null(pc.index_in(words, value_set=known), len(logs)).to_numpy().take(codes)
            rare = place == len(logs)
            ends = np.concatenate([[0], np.cumsum(lengths)])
            rare_ends = np.concatenate([[0], np.cumsum(rare)])[ends]
            text = np.repeat(np.arange(len(lengths)), lengths)
            base = np.bincount(text, np.append(logs, 0.0).take(place), len(lengths))
            yield pa.RecordBatch.from_arrays([
                part["doc_id"], pa.array(lengths + 1, pa.int64()), pa.array(lengths - np.diff(rare_ends), pa.int64()),
                pa.array(base.astype(float)),
                pa.ListArray.from_arrays(pa.array(rare_ends, pa.int32()), words.take(pa.array(codes[rare]))),
                pa.array(own.batch_log_probabilities(*own.batch_ids(words, codes, lengths)) / np.log(10)),
            ], ["doc_id", "n_tokens", "found", "base", "rare", "score"])

    scored = staged(docs.select("doc_id", "text").mapInArrow(
        score_batch, "doc_id long, n_tokens long, found long, base double, rare array<string>, score double")
                    .withColumn("row", F.monotonically_increasing_id()), "scored")
    count = F.coalesce("count", F.lit(0))
    rare = (scored.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count(F.lit(1)).alias("n"))
                  .join(counts, "word", "left").groupBy("row")
                  .agg(F.sum(F.col("n") * F.log10(count + 0.5)).alias("more"),
                       F.sum(F.when(count > 0, F.col("n")).otherwise(0)).alias("also")))
    base = (F.col("base") + F.coalesce("more", F.lit(0.0)) + float(np.log10(ends + 0.5))
            - F.col("n_tokens") * float(np.log10(tokens + 0.5 * (kinds + 1))))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("found") + F.coalesce("also", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"), "score")


def held_out() -> Column:
    """A fifth of the documents is kept from learning."""
    return in_fold(F.col("doc_id"), 5, 1)


def document_scores(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Score every document by models of the documents that are not held out."""
    docs = read_corpus(spark, data_dir)
    return score(docs, docs.filter(~held_out()), read_vocabulary(rank_file)).select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
