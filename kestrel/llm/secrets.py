"""Secrets in texts: three fixed patterns, and a character network for what they miss.

The patterns find assigned values, access keys and long hexadecimal strings. A small
convolutional network over characters then looks at every candidate, a long run
with a digit in it, together with the text around it. Its labels are the findings of the
patterns, so it learns what secrets look like here and marks further ones. Findings of
the patterns always stay. Every candidate takes part in the training: tasks train on parts
of them side by side, and after each pass the networks of all parts are averaged.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.storage import stored
from kestrel.llm.words import text_slices

#: Kinds of findings in the order in which findings at one place are listed.
KINDS = ("assign", "access", "hex", "network")
_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{12,}")
_DIGIT = re.compile(r"[0-9]")

#: A window holds so many characters of a candidate, with as many on either side as context.
INSIDE, CONTEXT = 48, 24
_WIDTH = INSIDE + 2 * CONTEXT
#: Windows that one task trains on, in bytes, and the most parts, since each part's network reaches the driver.
PART_BYTES, MOST_PARTS = 1 << 20, 256
#: Share of the known secrets held out of training that a threshold has to find.
LEAST_RECALL = 0.95
#: Fewer known secrets, or other candidates, train no network; then only the patterns count.
_LEAST_EXAMPLES = 20

_FOUND = (
    "doc_id long, base array<struct<start:int,kind:int,end:int>>, "
    "candidates array<struct<start:int,end:int,known:boolean,windows:binary>>"
)
_FINDINGS = "doc_id long, findings array<struct<start:int,kind:int,end:int,score:double>>"

#: Applies a function of candidates' windows and labels to every part of them and returns the results.
EachPart = Callable[[Callable[[list[bytes], np.ndarray], object]], list]


def pattern_findings(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every match of the patterns, by start, then kind; ends are exclusive."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def _windows(text: str, start: int, end: int) -> bytes:
    """The candidate with its context as windows of character codes: 0 padding, 1 other scripts, from 128 on inside."""
    lo = max(0, start - CONTEXT)
    raw = np.frombuffer(text[lo : end + CONTEXT].encode("latin-1", "replace"), np.uint8)
    codes = np.where(raw < 128, raw, 1)
    codes[start - lo : end - lo] |= 128
    count = -(-(end - start) // INSIDE)
    padded = np.zeros(count * INSIDE + 2 * CONTEXT, np.uint8)
    at = CONTEXT - (start - lo)
    padded[at : at + len(codes)] = codes
    return np.lib.stride_tricks.sliding_window_view(padded, _WIDTH)[::INSIDE].tobytes()


def candidates(text: str, base: list[tuple[int, int, int]]) -> list[dict]:
    """Every long run with a digit, whether it overlaps a finding in ``base``, and its windows."""
    found, at = [], 0
    reach = np.maximum.accumulate([b[2] for b in base]).tolist()  # findings of different kinds can overlap
    for m in _CANDIDATE.finditer(text):
        if _DIGIT.search(text, *m.span()):
            start, end = m.span()
            while at < len(base) and reach[at] <= start:
                at += 1
            found.append({"start": start, "end": end, "known": at < len(base) and base[at][0] < end, "windows": _windows(text, start, end)})
    return found


def _scan(batches):
    import pyarrow as pa

    spans = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
    options = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("known", pa.bool_()), ("windows", pa.binary())]))
    for batch in batches:
        for lo, hi, texts in text_slices(batch.column(1)):
            base = [pattern_findings(t or "") for t in texts]
            columns = [
                batch.column(0)[lo:hi],
                pa.array([[dict(zip(("start", "kind", "end"), f)) for f in found] for found in base], spans),
                pa.array([candidates(t or "", found) for t, found in zip(texts, base)], options),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "base", "candidates"])


@dataclass
class SecretNetwork:
    """Character embeddings, filters of several widths, the largest response of each, and a logistic output.

    ``scale`` and ``shift`` calibrate the output to a probability, and ``cuts`` holds the least
    score of a finding for digits alone, hexadecimal digits and all other candidates.
    """

    embedding: np.ndarray
    filters: dict[int, np.ndarray]
    weights: np.ndarray
    bias: float = 0.0
    scale: float = 1.0
    shift: float = 0.0
    cuts: tuple[float, ...] = (1.0, 1.0, 1.0)

    @classmethod
    def new(cls, seed: int, size: int = 10, count: int = 16, widths: tuple[int, ...] = (2, 4, 7)) -> SecretNetwork:
        rng = np.random.default_rng(seed)
        filters = {w: rng.normal(0, (w * size) ** -0.5, (w * size + 1, count)) for w in widths}
        return cls(rng.normal(0, 0.5, (256, size)), filters, rng.normal(0, 0.1, count * len(widths)))

    @property
    def values(self) -> list:
        """The embedding, the filters of each width, the weights and the bias."""
        return [self.embedding, *self.filters.values(), self.weights, self.bias]

    @classmethod
    def of(cls, values: list, widths) -> SecretNetwork:
        return cls(values[0], dict(zip(widths, values[1:-2])), *values[-2:])

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, dict]:
        """The largest response of each filter in each window, at least zero, and where it was."""
        best, places = [], {}
        letters = self.embedding[windows]
        for width, filters in self.filters.items():
            spans = np.concatenate([letters[:, i : _WIDTH - width + 1 + i] for i in range(width)], axis=2)
            reply = spans @ filters[:-1] + filters[-1]
            at = reply.argmax(axis=1)
            places[width] = at
            best.append(np.maximum(np.take_along_axis(reply, at[:, None], 1)[:, 0], 0))
        return np.concatenate(best, axis=1), places

    def logits(self, windows: np.ndarray) -> np.ndarray:
        parts = [self.responses(windows[i : i + 512])[0] @ self.weights + self.bias for i in range(0, len(windows), 512)]
        return np.concatenate(parts) if parts else np.zeros(0)

    def scores(self, windows: list[bytes]) -> np.ndarray:
        """Each candidate's probability of being a secret, that of its likeliest window."""
        if not windows:
            return np.zeros(0)
        sizes = np.array([len(w) // _WIDTH for w in windows])
        found = self.logits(np.frombuffer(b"".join(windows), np.uint8).reshape(-1, _WIDTH))
        return _sigmoid(self.scale * np.maximum.reduceat(found, np.cumsum(sizes) - sizes) + self.shift)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """The log loss's slope for each of ``values``."""
        reply, places = self.responses(windows)
        error = (_sigmoid(reply @ self.weights + self.bias) - labels) / len(labels)
        slopes = [np.zeros_like(self.embedding)]
        back = error[:, None] * self.weights * (reply > 0)
        lo, size = 0, self.embedding.shape[1]
        for width, filters in self.filters.items():
            part = back[:, lo : lo + filters.shape[1]]
            lo += filters.shape[1]
            codes = np.take_along_axis(windows[:, None], places[width][:, :, None] + np.arange(width), 2)
            spans = self.embedding[codes].reshape(*part.shape, width * size)
            slopes.append(np.vstack([np.einsum("bfk,bf->kf", spans, part), part.sum(axis=0)]))
            np.add.at(slopes[0], codes, (part[:, :, None] * filters[:-1].T).reshape(*codes.shape, size))
        return [*slopes, reply.T @ error, error.sum()]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _alphabet(windows: bytes) -> int:
    """0 for candidates of digits alone, 1 for hexadecimal digits, 2 for all others."""
    inside = bytes(c & 127 for c in set(windows) if c >= 128)
    return 0 if inside.isdigit() else 1 if set(inside) <= set(b"0123456789abcdef") else 2


def _held_out(labels: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """A third of the candidates of either label, kept from training for the calibration."""
    held_out = np.zeros(len(labels), bool)
    for value in (0, 1):
        same = np.flatnonzero(labels == value)
        held_out[rng.permutation(same)[: len(same) // 3]] = True
    return held_out


def _learn(widths, state: list[list], done: int, seed: int, step: float = 0.01):
    """One pass over a part's candidates, after ``done`` passes.

    ``state`` holds the network's values and the running means of their slopes
    and squared slopes. Every candidate is also shown without its context, so that
    a secret is known by its own look too.
    """

    def learn(examples: list[bytes], labels: np.ndarray) -> tuple[int, list[list]]:
        rng = np.random.default_rng(seed)
        shown = np.flatnonzero(~_held_out(labels, rng))
        if not len(shown):
            return 0, state
        windows = np.frombuffer(b"".join(examples[i] for i in shown), np.uint8).reshape(-1, _WIDTH)
        target = np.tile(np.repeat(labels[shown], [len(examples[i]) // _WIDTH for i in shown]), 2)
        windows = np.concatenate([windows, np.where(windows >= 128, windows, 0)])
        for _ in range(done + 1):
            order = rng.permutation(len(target))
        (values, mean, square), batches = state, np.array_split(order, max(1, len(order) // 64))
        for t, batch in enumerate(batches, done * len(batches) + 1):
            slopes = SecretNetwork.of(values, widths).gradients(windows[batch], target[batch])
            mean = [0.1 * g + 0.9 * m for g, m in zip(slopes, mean)]
            square = [0.01 * g * g + 0.99 * s for g, s in zip(slopes, square)]
            values = [v - step * m / (1 - 0.9**t) / (np.sqrt(s / (1 - 0.99**t)) + 1e-8) for v, m, s in zip(values, mean, square)]
        return len(target), [values, mean, square]

    return learn


def fit_parts(each: EachPart, seed: int = 1, rounds: int = 4) -> SecretNetwork | None:
    """Train on two thirds of the candidates of every part and calibrate on the rest; None with too few of either label."""
    counts = each(lambda _, labels: (labels.sum(), (1 - labels).sum()))
    if not counts or min(map(sum, zip(*counts))) < _LEAST_EXAMPLES:
        return None
    net = SecretNetwork.new(seed)
    state = [net.values, *([0.0] * len(net.values) for _ in range(2))]
    for done in range(rounds):
        sizes, states = zip(*each(_learn(tuple(net.filters), state, done, seed)))
        state = [[sum(n / sum(sizes) * v for n, v in zip(sizes, same)) for same in zip(*kind)] for kind in zip(*states)]
    net = SecretNetwork.of(state[0], net.filters)
    return _calibrate(net, each(_held_out_scores(net, seed)))


def fit(examples: list[bytes], labels: np.ndarray) -> SecretNetwork | None:
    """Train on candidates at hand, as one part."""
    return fit_parts(lambda task: [task(examples, np.asarray(labels, np.float64))])


def _held_out_scores(net: SecretNetwork, seed: int):
    """Counts of a part's held-out candidates by score before calibration (in thousandths), label and alphabet."""

    def count(examples: list[bytes], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.flatnonzero(_held_out(labels, np.random.default_rng(seed)))
        found = np.clip(net.scores([examples[i] for i in at]), 1e-12, 1 - 1e-12)
        raw = np.rint(1000 * np.log(found / (1 - found)))
        rows = np.stack([raw, labels[at], [_alphabet(examples[i]) for i in at]], 1).astype(np.int64)
        return np.unique(rows, axis=0, return_counts=True)

    return count


def _calibrate(net: SecretNetwork, counted: list[tuple[np.ndarray, np.ndarray]]) -> SecretNetwork:
    """Fit scale and shift and set the cuts.

    Of the cuts that keep ``LEAST_RECALL``, those with the fewest false alarms count, and of these the middle.
    """
    rows, at = np.unique(np.concatenate([c[0] for c in counted]), axis=0, return_inverse=True)
    times = np.bincount(at.ravel(), np.concatenate([c[1] for c in counted]), len(rows))
    raw, labels, kinds = rows[:, 0] / 1000, rows[:, 1], rows[:, 2]
    x, fitted = np.stack([raw, np.ones(len(raw))], 1), np.array([1.0, 0.0])
    secrets = times @ labels
    soft = np.where(labels == 1, 1 - 1 / (secrets + 2), 1 / (times.sum() - secrets + 2))  # keeps the fit finite
    bound = np.linalg.inv((x.T * times) @ x / 4 + 1e-6 * np.eye(2))  # the loss bends at most this much, so no step overshoots
    for _ in range(500):
        fitted += bound @ (x.T @ (times * (soft - _sigmoid(x @ fitted))))
    net.scale, net.shift = fitted.tolist()
    scores = _sigmoid(x @ fitted)

    def cut(chosen: np.ndarray) -> float:
        order = np.flatnonzero(chosen)[np.argsort(scores[chosen])]
        reached = np.cumsum(times[order])
        most = scores[order[np.searchsorted(reached, int(reached[-1] * (1 - LEAST_RECALL)), side="right")]]
        return float(most + scores[(labels == 0) & (scores < most)].max(initial=0)) / 2

    everywhere = cut(labels == 1)
    by_kind = [(labels == 1) & (kinds == k) for k in range(3)]
    net.cuts = tuple(cut(chosen) if times[chosen].sum() >= _LEAST_EXAMPLES else everywhere for chosen in by_kind)
    return net


def _where(each: EachPart, chosen: Callable[[list[bytes], np.ndarray], np.ndarray]) -> EachPart:
    """The same parts with only the ``chosen`` candidates."""

    def some(task):
        def on_chosen(examples, labels):
            kept = chosen(examples, labels)
            return task([examples[i] for i in np.flatnonzero(kept)], labels[kept])

        return each(on_chosen)

    return some


def fit_unsure(each: EachPart) -> SecretNetwork | None:
    """Fit where some candidates that are not known as secrets may be such.

    Two networks each judge the half that the other one learned from. What they
    take for a secret against its label is left out of the final training.
    """
    half = lambda k: lambda _, labels: np.arange(len(labels)) % 2 == k
    nets = [fit_parts(_where(each, half(k))) for k in (0, 1)]

    def trusted(examples: list[bytes], labels: np.ndarray) -> np.ndarray:
        kept = np.ones(len(labels), bool)
        for k, net in enumerate(nets):
            if net:
                others = np.flatnonzero(~half(k)(examples, labels) & (labels == 0))
                kept[others] = net.scores([examples[i] for i in others]) < min(net.cuts)
        return kept

    return fit_parts(_where(each, trusted))


def candidate_parts(found: DataFrame) -> EachPart:
    """All different candidates of ``found``, whole, in parts that one task each works on."""
    rows = found.select(F.explode("candidates").alias("c")).groupBy("c.windows").agg(F.max("c.known").alias("known"))
    rows = stored(rows.withColumn("place", F.xxhash64("windows")), "secret-examples")
    size = rows.agg(F.sum(F.length("windows").cast("long"))).first()[0] or 0
    parts = rows.withColumn("part", F.pmod("place", F.lit(min(MOST_PARTS, 1 + size // PART_BYTES)))).groupBy("part")

    def each(task):
        def run(table):
            import pyarrow as pa

            table = table.sort_by([("known", "descending"), ("place", "ascending"), ("windows", "ascending")])
            result = task(table["windows"].to_pylist(), np.array(table["known"].to_pylist(), np.float64))
            return pa.table({"part": table["part"][:1], "result": pa.array([pickle.dumps(result)], pa.binary())})

        done = parts.applyInArrow(run, "part long, result binary").collect()
        return [pickle.loads(r["result"]) for r in sorted(done, key=lambda r: r["part"])]

    return each


def train(found: DataFrame) -> SecretNetwork | None:
    """Fit a network on all candidates of ``found``."""
    return fit_unsure(candidate_parts(found))


def _judge(net: SecretNetwork | None):
    def judged(batches):
        import pyarrow as pa

        findings = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        for batch in batches:
            base, options = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            windows = [c["windows"] for cs in options for c in cs]
            scores = iter(net.scores(windows).tolist() if net else [0.0] * len(windows))
            out = []
            for found, cs in zip(base, options):
                rated = [(c, next(scores)) for c in cs]
                listed = [f | {"score": 1.0} for f in found]
                for c, score in rated:
                    if net and not c["known"] and score >= net.cuts[_alphabet(c["windows"])]:
                        listed.append({"start": c["start"], "kind": 3, "end": c["end"], "score": score})
                out.append(sorted(listed, key=lambda f: (f["start"], f["kind"])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, findings)], names=["doc_id", "findings"])

    return judged


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and findings of every whole text: start, kind (a place in ``KINDS``), end and score, in code points.

    Findings of the patterns have score 1. Null and empty texts have none, and repeated rows
    are judged alike. Where the patterns find fewer than some twenty different
    secrets there is nothing to learn from, and only their findings are returned.
    """
    found = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_scan, _FOUND), "secret-candidates")
    return found.mapInArrow(_judge(train(found)), _FINDINGS)
