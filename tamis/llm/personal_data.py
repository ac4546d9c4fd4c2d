"""Find personal data: fixed patterns, and further spans by weak supervision.

Emails, IP addresses, payment cards and phone numbers follow fixed patterns. Everything else that
could be personal (credentials, identity numbers, local phone numbers, names) is a candidate on
which several labelers vote: shapes by regular expression, lists of names and key words, and the
words around it. No labeler is right every time and nobody has labelled the spans, so
expectation-maximisation estimates each labeler's reliability from how they agree over the whole
corpus. The resulting probabilities train a classifier that decides on every candidate.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamis.session import stage

KINDS = ("email", "ip", "card", "phone", "credential", "identity", "local_phone", "person")

DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")

# Given names that mark a following capitalised word as a surname.
GIVEN_NAMES = frozenset("""
Alice Amy Andrew Anna Anne Anthony Antonio Barbara Benjamin Brian Carlos Carmen Catherine Charles
Charlotte Christine Christopher Claire Daniel David Diana Edward Elena Elizabeth Emily Emma Eric
Francisco Frank George Grace Hannah Hans Helen Henry Isabel Jack Jacob James Jane Jason Jean
Jennifer Jessica Joan John Jonathan Jose Joseph Joshua Juan Julia Karen Katherine Kevin Klaus Laura
Lisa Louis Lucy Luis Manuel Margaret Maria Marie Mark Martin Mary Matthew Michael Michelle Monika
Nancy Nicole Olivia Patricia Patrick Paul Peter Philippe Pierre Rachel Rebecca Richard Robert Ruth
Samuel Sandra Sarah Sophie Stephen Steven Susan Thomas Timothy Ursula Victoria William Wolfgang
""".split())

CANDIDATES = {
    "credential": re.compile(r"(?<![\w/+-])(?=[A-Za-z_/+-]*[0-9])[\w/+-]{12,}", re.ASCII),
    "identity": re.compile(r"(?<![\w-])(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30})"
                           r"(?![\w-])", re.ASCII),
    "local_phone": re.compile(r"(?<![\w+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
                              r"(?![\w-])", re.ASCII),
    "person": re.compile(r"\b[A-Z][a-z]+ [A-Z][a-z]+\b"),
}
SHAPES = {
    "credential": re.compile(r"AKIA[A-Z0-9]{16}|gh[a-z]_\w{36}|sk-\w{20,}|"
                             r"(?=\d*[a-f])[0-9a-f]{16,}|(?=\d*[A-F])[0-9A-F]{16,}", re.ASCII),
    "identity": re.compile(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}|[A-Z]{2}.*"),
    "local_phone": re.compile(r"\(?[2-9].*"),
    "person": re.compile(r"[A-Z][a-z]{1,14} [A-Z][a-z]{2,19}"),
}
CUES = {
    "credential": re.compile(r"(?i)(?:pass(?:word|wd|phrase)|token|secret|credential|api.?key|auth|"
                             r"bearer)\W{0,5}$"),
    "identity": re.compile(r"(?i)(?:ssn|social security|iban|passport|account)\D{0,12}$"),
    "local_phone": re.compile(r"(?i)(?:phone|call|tel|mobile|cell|fax|contact)\D{0,12}$"),
    "person": re.compile(r"(?i)(?:my name is|name:|mr\.?|mrs\.?|ms\.?|dr\.?|contact|dear|signed)\s+$"),
}
# Words before a span that speak against personal data.
HARMLESS = re.compile(r"(?i)(?:version|page|chapter|isbn|issn|figure|commit|revision|checksum|"
                      r"https?://\S*|www\.\S*)\W{0,3}$")
AROUND = 32  # characters before a span that the context labelers see
LABELERS = 5
SPANS = "array<struct<kind: string, start: bigint, end: bigint>>"
FOUND = f"struct<base: {SPANS}, more: array<struct<kind: string, start: bigint, end: bigint, " \
        "votes: string, traits: string>>>"


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Email spans from left to right, without overlap, in time linear in the text."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        free = at + 1
        if domain:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", free)


def fixed_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the four fixed patterns, by kind and then by start."""
    spans = [("email", *s) for s in emails(text)]
    if not DIGIT.search(text):
        return spans
    spans += [("ip", *m.span()) for m in IP.finditer(text)
              if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split("."))]
    for kind, pattern, least, most in (("card", CARD, 16, 19), ("phone", PHONE, 8, 15)):
        for m in pattern.finditer(text):
            if m.end() - m.start() >= least:
                digits = re.sub("[^0-9]", "", m[0])
                if least <= len(digits) <= most and (kind == "phone" or luhn(digits)):
                    spans.append((kind, *m.span()))
    return spans


def votes(kind: str, span: str, before: str) -> str:
    """One sign for each labeler: + for personal data, - against it, 0 for no opinion."""
    first = span.split(" ")[0]
    letters, digits = sum(map(str.isalpha, span)), sum(map(str.isdigit, span))
    signs = [
        "-" if not SHAPES[kind].fullmatch(span) else "0" if kind == "person" else "+",
        ("+" if first in GIVEN_NAMES else "-") if kind == "person" else "0",
        "+" if CUES[kind].search(before) else "0",
        "-" if HARMLESS.search(before) else "0",
        ("+" if letters >= 3 and digits >= 3 and len(set(span)) >= 8 else "-")
        if kind == "credential" else "0",
    ]
    return "".join(signs)


def traits(kind: str, span: str, before: str) -> str:
    """What the classifier sees of a span, in a few classes each."""
    digits = sum(map(str.isdigit, span)) / len(span)
    return "|".join([
        kind, f"length{min(len(span) // 8, 5)}", f"digits{int(digits * 4)}",
        f"case{int(span.isupper())}{int(span.islower())}",
        f"listed{int(span.split(' ')[0] in GIVEN_NAMES)}",
        f"cue{int(bool(CUES[kind].search(before)))}",
        f"shape{int(bool(SHAPES[kind].fullmatch(span)))}",
        f"harmless{int(bool(HARMLESS.search(before)))}"])


def candidates(text: str, taken: list[tuple[str, int, int]]) -> list[tuple]:
    """Candidate spans that overlap no fixed one, each with its votes and traits."""
    numbers = DIGIT.search(text) is not None
    found: list[tuple] = []
    starts, ends = [], []  # of the fixed spans, overlapping ones as one
    for _, a, b in sorted(taken, key=lambda span: span[1]):
        if ends and a < ends[-1]:
            ends[-1] = max(ends[-1], b)
        else:
            starts.append(a)
            ends.append(b)
    for kind, pattern in CANDIDATES.items():
        if kind != "person" and not numbers:
            continue
        for m in pattern.finditer(text):
            i = bisect_left(starts, m.end())
            if i and ends[i - 1] > m.start():
                continue
            before = text[max(0, m.start() - AROUND):m.start()]
            found.append((kind, *m.span(), votes(kind, m[0], before), traits(kind, m[0], before)))
    return found


def scan_texts(texts: pd.Series) -> pd.DataFrame:
    """Fixed and candidate spans of each text, as ``FOUND``."""
    names = ("kind", "start", "end", "votes", "traits")
    rows = []
    for text in texts:
        base = fixed_spans(text or "")
        rows.append(([dict(zip(names, s)) for s in base],
                     [dict(zip(names, s)) for s in candidates(text or "", base)]))
    return pd.DataFrame(rows, columns=["base", "more"])


def estimate_truth(counts: dict[str, int], rounds: int = 50) -> dict[str, float]:
    """Probability of personal data for each pattern of votes, by expectation-maximisation.

    ``counts`` are those of one kind of span. A labeler that votes is right with a probability of
    its own, estimated together with the share of personal data among the candidates. The estimate
    starts from, and is smoothed towards, labelers that are mostly right.
    """
    signs = {p: np.array([{"+": 1, "-": -1}.get(s, 0) for s in p]) for p in counts}
    right, share = np.full(LABELERS, 0.8), 0.3
    truth: dict[str, float] = {}
    for _ in range(rounds):
        odds = np.log(right / (1 - right))
        truth = {p: 1 / (1 + math.exp(-(math.log(share / (1 - share)) + float(s @ odds))))
                 for p, s in signs.items()}
        agreed, voted = np.full(LABELERS, 8.0), np.full(LABELERS, 10.0)
        for p, s in signs.items():
            agreed += counts[p] * np.where(s > 0, truth[p], np.where(s < 0, 1 - truth[p], 0))
            voted += counts[p] * (s != 0)
        right = np.clip(agreed / voted, 0.55, 0.99)
        share = (sum(counts[p] * t for p, t in truth.items()) + 1) / (sum(counts.values()) + 2)
    return truth


def train_classifier(examples: dict[tuple[str, str], int], steps: int = 50) -> dict[str, float]:
    """Logistic regression on traits with the estimated truth of the votes as soft labels.

    ``examples`` counts pairs of votes and traits. Returns the probability for each combination of
    traits that occurs.
    """
    if not examples:
        return {}
    patterns: dict[str, dict[str, int]] = defaultdict(lambda: defaultdict(int))
    for (pattern, t), n in examples.items():
        patterns[t.split("|")[0]][pattern] += n
    truth = {kind: estimate_truth(counts) for kind, counts in patterns.items()}
    combos = sorted({t for _, t in examples})
    names = sorted({x for t in combos for x in t.split("|")})
    x = np.array([[n in t.split("|") for n in names] for t in combos], float)
    total, positive = defaultdict(float), defaultdict(float)
    for (pattern, t), n in examples.items():
        total[t] += n
        positive[t] += n * truth[t.split("|")[0]][pattern]
    n = np.array([total[t] for t in combos])
    y = np.array([positive[t] for t in combos]) / n
    weight, scale = np.zeros(len(names)), n / n.sum()
    ridge = 1e-4 * np.eye(len(names))
    for _ in range(steps):  # Newton steps; the ridge keeps them bounded
        p = 1 / (1 + np.exp(-np.clip(x @ weight, -30, 30)))
        slope = x.T @ (scale * (y - p)) - ridge @ weight
        weight += np.linalg.solve((x.T * (scale * p * (1 - p))) @ x + ridge, slope)
    return dict(zip(combos, 1 / (1 + np.exp(-np.clip(x @ weight, -30, 30)))))


def find_personal_data(documents: DataFrame, key: str = "doc_id", text: str = "text",
                       threshold: float = 0.5) -> DataFrame:
    """``key, base, spans`` per document: the fixed-pattern spans, and all spans.

    A span has a kind, a start and an exclusive end in code points; spans are sorted by kind, in
    the order of ``KINDS``, and start. NULL texts have none. Only counts of vote patterns and
    traits, which are few by construction, reach the caller.
    """
    scan = F.pandas_udf(scan_texts, FOUND)
    found = stage(documents.select(F.col(key), scan(F.col(text)).alias("found")), "span_votes")
    more = found.select(F.explode("found.more").alias("span")).select("span.*")
    examples = {(r.votes, r.traits): r.n for r in
                more.groupBy("votes", "traits").agg(F.count("*").alias("n")).collect()}
    scores = train_classifier(examples)
    accepted = F.array(*[F.lit(t) for t, p in sorted(scores.items()) if p >= threshold])
    added = F.filter("found.more", lambda s: F.array_contains(accepted.cast("array<string>"),
                                                              s["traits"]))
    plain = F.transform(added, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"),
                                                  s["end"].alias("end")))
    return found.select(key, F.col("found.base").alias("base"),
                        F.concat("found.base", plain).alias("spans"))


def span_text(spans: str) -> Column:
    """Spans as comma-joined ``kind:start:end``."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_kind(spans: str, kind: str) -> Column:
    """How many of the spans are of ``kind``."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")
