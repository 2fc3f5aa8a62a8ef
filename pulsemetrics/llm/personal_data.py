"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Spans in strict formats always count. Spans in looser formats, such as a phone number without
its country code, are judged by a classifier that no one labelled data for: labelers vote on
every candidate, expectation-maximisation finds how far each can be trusted, and the
classifier learns the votes' verdict from the words and signs around a span.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsemetrics.llm.batches import stored, with_batch_columns

KINDS = ["email", "ip", "card", "phone"]
#: Candidates that the span classifier is fitted on, at most.
TRAINING_SPANS = 20_000
#: Probability from which a span in a loose format counts.
MIN_PROBABILITY = 0.9
FEATURE_VALUES = 4096

#: Possessive repeats and the looks behind leave the leftmost matches as they are, but keep
#: the search linear in runs of letters or digits.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Addresses spelled out, and phone numbers without a country code.
_LOOSE = {
    "email": re.compile(r"\b[A-Za-z0-9._-]{1,64} ?[\[(](?:at|AT)[\])] ?[A-Za-z0-9-]{1,63}(?: ?(?:[\[(](?:dot|DOT)[\])]|\.) ?[A-Za-z0-9-]{1,63})+"),
    "phone": re.compile(r"(?<![0-9+().-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9.-])"),
}
#: Words that announce each kind of data.
ANNOUNCING = {
    "email": {"mail", "email", "contact", "write", "correo", "courriel"},
    "ip": {"ip", "host", "server", "address", "client", "login"},
    "card": {"card", "visa", "mastercard", "credit", "debit", "karte", "carte", "tarjeta"},
    "phone": {"phone", "tel", "call", "mobile", "fax", "telefon", "telefono", "cell"},
}
LABELERS = ["format", "gazetteer", "context"]


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(map(int, reversed(digits))):
        total += digit if i % 2 == 0 else digit * 2 - 9 * (digit > 4)
    return total % 10 == 0


def _emails(text: str):
    end = 0
    while (at := text.find("@", end)) >= 0:
        start = at
        while start > end and _LOCAL_END.match(text[start - 1]):
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            yield start, match.end()
        end = match.end() if match else at + 1


def strict_matches(text: str) -> list[tuple[int, int, int, bool]]:
    """(start, end, kind number, valid) of all matches in strict formats, by kind."""
    found = [(a, b, 0, True) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        found.append((*m.span(), 1, all(int(p[-4:]) <= 255 and (len(p) < 5 or not p[:-4].strip("0")) for p in m[0].split("."))))
    for m in _CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 12 <= len(digits) <= 19:
            found.append((*m.span(), 2, passes_luhn(digits)))
    for m in _PHONE.finditer(text):
        found.append((*m.span(), 3, 9 <= sum(c.isdigit() for c in m[0]) <= 15))
    return found


def _candidates(text: str) -> list[dict]:
    """All strict matches, valid or not, and the loose ones that don't touch a valid one, with
    the labelers' votes (1 for, -1 against, 0 none) and the features of what is around."""
    strict = strict_matches(text)
    valid = [(a, b) for a, b, _, ok in strict if ok]
    loose = [
        (*m.span(), KINDS.index(kind), None)
        for kind, pattern in _LOOSE.items()
        for m in pattern.finditer(text)
        if not any(a < m.end() and m.start() < b for a, b in valid)
    ]
    out = []
    for start, end, kind, ok in strict + loose:
        before = re.findall(r"[^\W\d_]+", text[max(0, start - 40) : start].lower())[-3:]
        sides = (text[start - 1 : start] or " ") + (text[end : end + 1] or " ")
        votes = [
            0 if ok is None else 1 if ok else -1,
            int(bool(ANNOUNCING[KINDS[kind]].intersection(before))),
            -1 if re.search(r"[\w=/\"#]", sides) else int(sides[0] in " \n(<:" and sides[1] in " \n.,;)>"),
        ]
        shape = re.sub(r"[A-Za-z]+", "a", re.sub(r"[0-9]+", "0", text[start:end]))[:20]
        words = [f"w{w}" for w in before] + [f"s{sides}", f"f{shape}", f"n{sum(c.isdigit() for c in text[start:end][:40])}"]
        features = sorted({int.from_bytes(f"{kind}{w}".encode()[-16:], "big") % (FEATURE_VALUES - 3) for w in words})
        out.append({"start": start, "end": end, "kind": kind, "strict": bool(ok), "votes": votes, "features": features})
    return out


def vote_posteriors(counts: dict[tuple[int, tuple[int, ...]], int]) -> dict[tuple[int, tuple[int, ...]], float]:
    """Probability that a candidate is personal data, by kind and votes, from how often each
    combination occurs.

    Expectation-maximisation with a share of personal data for each kind, and for each labeler
    the odds of its votes on real and on false candidates. Labelers start as mostly right, and
    ten imagined votes keep one that hardly votes from being trusted or distrusted.
    """
    keys = [*counts]
    n = np.array([counts[k] for k in keys], float)
    kind = np.array([k for k, _ in keys], int)
    votes = np.array([v for _, v in keys], int).reshape(len(keys), -1) + 1
    prior = np.full(len(KINDS), 0.5)
    start = np.array([[0.6, 0.3, 0.1], [0.1, 0.3, 0.6]])  # against, none, for; false, then real
    odds = np.repeat(start[:, None], votes.shape[1], axis=1)
    real = np.zeros(len(keys))
    for _ in range(50):
        logs = [np.log(odds[c, np.arange(votes.shape[1]), votes]).sum(axis=1) for c in (0, 1)]
        real = 1 / (1 + np.exp(logs[0] - logs[1]) * (1 - prior[kind]) / prior[kind])
        for c, weight in ((0, n * (1 - real)), (1, n * real)):
            seen = np.stack([np.bincount(v, weight, 3) for v in votes.T]) + 10 * start[c]
            odds[c] = seen / seen.sum(axis=1, keepdims=True)
        prior = (np.bincount(kind, n * real, len(KINDS)) + 1) / (np.bincount(kind, n, len(KINDS)) + 2)
    return dict(zip(keys, real.tolist()))


@dataclass
class SpanClassifier:
    """Logistic regression on the features of a span; the last weight is the bias."""

    weights: np.ndarray

    def probability(self, features: list[int]) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.weights[features].sum() + self.weights[-1], -40, 40))))


def fit_classifier(spans: list[tuple[list[int], float]]) -> SpanClassifier:
    """Fits to (features, probability) by gradient steps with a small L2 penalty."""
    w = np.zeros(FEATURE_VALUES + 1)
    if spans:
        rows = np.repeat(np.arange(len(spans)), [len(f) for f, _ in spans])
        columns = np.array(list(itertools.chain.from_iterable(f for f, _ in spans)), int)
        truth = np.array([p for _, p in spans])
        squares = np.full_like(w, 1e-8)
        for _ in range(200):
            score = np.bincount(rows, w[columns], len(spans)) + w[-1]
            error = truth - 1 / (1 + np.exp(-np.clip(score, -40, 40)))
            slope = np.append(np.bincount(columns, error[rows], FEATURE_VALUES), error.sum()) / len(spans) - 1e-4 * w
            squares += slope**2
            w += 0.3 * slope / np.sqrt(squares)
    return SpanClassifier(w)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) per row of ``docs``; spans holds kind, start, end and strict of each
    find, by start and then kind.

    Positions count characters; end is exclusive. All valid matches in strict formats are
    there. Further ones are loose or failed candidates that the classifier accepts. A null
    text counts as empty. Candidates are few; they are written once, then counted and judged.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def scan(batch: pa.RecordBatch) -> list[pa.Array]:
        found = [_candidates(t) for t in batch.column("text").to_pylist()]
        kind = pa.struct(
            [("start", pa.int64()), ("end", pa.int64()), ("kind", pa.int32()), ("strict", pa.bool_()), ("votes", pa.list_(pa.int32())), ("features", pa.list_(pa.int32()))]
        )
        return [pa.array(found, pa.list_(kind))]

    candidate = T.StructType.fromDDL(
        "start long, end long, kind int, strict boolean, votes array<int>, features array<int>"
    )
    scanned = stored(with_batch_columns(texts, scan, [T.StructField("found", T.ArrayType(candidate))]).drop("text"), "personal_data")
    each = scanned.select(F.inline("found"))
    counts = Counter({(r["kind"], tuple(r["votes"])): r["count"] for r in each.groupBy("kind", "votes").count().collect()})
    verdicts = vote_posteriors(counts) if counts else {}
    share = 1.2 * TRAINING_SPANS / max(1, counts.total())
    sample = each.where(F.rand(seed=3) < share).select("kind", "votes", "features").limit(TRAINING_SPANS).collect()
    model = fit_classifier([(r["features"], verdicts[r["kind"], tuple(r["votes"])]) for r in sample])

    def judge(batch: pa.RecordBatch) -> list[pa.Array]:
        out = []
        for found in batch.column("found").to_pylist():
            strict = [c for c in found if c["strict"]]
            more = [c for c in found if not c["strict"] and model.probability(c["features"]) >= MIN_PROBABILITY]
            spans = sorted(strict + more, key=lambda c: (c["start"], c["kind"]))
            out.append([{"kind": KINDS[c["kind"]], "start": c["start"], "end": c["end"], "strict": c["strict"]} for c in spans])
        kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("strict", pa.bool_())])
        return [pa.array(out, pa.list_(kind))]

    span = T.StructType.fromDDL("kind string, start long, end long, strict boolean")
    return with_batch_columns(scanned, judge, [T.StructField("spans", T.ArrayType(span))]).drop("found")
