"""Personal data in texts: fixed patterns, and a conditional random field for looser forms.

Patterns find well-formed e-mail and IP addresses, card and phone numbers.  A linear-chain
conditional random field over word shapes, trained from the labelled lines below, adds forms that
the patterns miss, such as phone numbers without a country code.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, str]

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match always begins where a run of digits does, so no other start is tried: a long run costs linear time.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Sequences and words that are labelled together, and words of each that are scored at once.
ROWS, CELLS, STEP = 256, 1 << 20, 256

#: Lines made up for training; brackets mark personal data and name its kind.
LABELLED = """
call me at [phone (407) 555-0182] after lunch
my phone is [phone 407-555-0119] thanks
phone: [phone 555-0142] or come by
tel [phone 0171 555 0123] between nine and five
you can reach us on [phone (212) 555 0177] today
mobile [phone 917.555.0166] any time
fax [phone 030 5550 1234] office
ring [phone 555 010 7788] for details
the number is [phone (650) 555-0111] ask for her
call [phone 1-800-555-0199] now
write to [email jane @ mail.example] please
e-mail [email sam.lee @ post.example] for a copy
email: [email kim@localhost] on this machine
contact [email info@intranet] first
mail [email office @ shop.example] with questions
card [card 4000.0012.3456.7899] expires soon
paid by card [card 4000/0012/3456/7899] yesterday
visa [card 5100_0012_3456_7899] was declined
credit card number [card 4000.0098.7654.3210] on file
the server at [ip 10-0-0-7] is down
host [ip 192-168-1-20] did not answer
ip [ip 172-16-0-9] was blocked
in 2024 the firm had 350 people
it was founded in 1998 and sold in 2011
released under the GNU General Public License, version 3.
licensed under CC BY-NC 4.0.
under the Apache License, version 2.0
token = "0b96a8c8d79c4a5085c919698889f59b72ab7bb6"
the key was 9f8e7d6c5b4a39281706f5e4d3c2b1a0 until then
password=21df0bb2a77d9deb8d for the old test account
order 88213 shipped on 12 May 2023
see pages 12-15 and table 3
on 2023-05-12 at 14:30 the meeting began
from 12/05/2023 to 14/06/2023 it was closed
it costs 1,250.00 or 12.50 a piece
about 5,000 people and 300 dogs came
chapter 7 section 4.2.1 has more
the room is 12 m by 30 m
version 10.2.3 fixes bug 4471
they won 3-1 and lost 0-2
3 of 4 said yes
population 1204567 in 2019
@ the end of the day
follow @someone for news
he scored 100 points in 1962 against them
item 4400123 is out of stock
""".strip().splitlines()

WORD = re.compile(r"\S+")
EDGES = "\"'.,;:!?|<>[]{}*#$%&="
BRACKETED = re.compile(r"\[(\w+) ([^\]]+)\]")
SIGN = re.compile(r"[0-9@]")
#: Words on either side of one with a digit or an at sign that the field looks at.
AROUND = 3


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        last = found.end() if found else at + 1
        if found:
            yield start, last
        at = text.find("@", last)


def patterned(text: str) -> tuple[list[Span], list[Span]]:
    """Spans that match a pattern and pass its check, and those that fail the check."""
    good: list[Span] = [(a, b, "email") for a, b in _emails(text)]
    bad: list[Span] = []
    digits: Callable[[str], str] = lambda found: re.sub("[^0-9]", "", found)
    checks = {
        "ip": (IP, lambda x: all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in x.split("."))),
        "card": (CARD, lambda x: 12 <= len(digits(x)) <= 19 and _luhn(digits(x))),
        "phone": (PHONE, lambda x: 9 <= len(digits(x)) <= 15),
    }
    for kind, (pattern, check) in checks.items():
        for m in pattern.finditer(text):
            if kind != "card" or len(digits(m[0])) >= 12:  # fewer digits are a number of any kind
                (good if check(m[0]) else bad).append((m.start(), m.end(), kind))
    return good, bad


def shape(word: str) -> str:
    """A word with letters as ``a`` and runs of digits as 9 and their length."""
    word = re.sub(r"[^\W\d_]+", "a", word)
    return re.sub(r"\d+", lambda m: f"9{min(len(m[0]), 9)}", word)


def features(words: list[str]) -> list[list[str]]:
    """What the field sees of each word: its shape, its digits, and its neighbours' shapes and letters."""
    bare = [w.strip(EDGES) for w in words]
    shapes = ["^", *map(shape, bare), "$"]
    texts = ["^", *(w.lower() if w.isalpha() else "" for w in bare), "$"]
    return [
        ["bias", f"s{shapes[k]}", f"p{shapes[k - 1]}", f"n{shapes[k + 1]}", f"b{texts[k - 1]}", f"w{texts[k]}", f"d{min(sum(c.isdigit() for c in bare[k - 1]), 20)}", f"x{shapes[k - 1]} {shapes[k]}", f"y{shapes[k]} {shapes[k + 1]}"]
        for k in range(1, len(words) + 1)
    ]


class Field:
    """A linear-chain conditional random field: label 0 is other text, then the kinds in order."""

    def __init__(self, lines: list[str], rounds: int = 200, rate: float = 0.1, decay: float = 0.02) -> None:
        sequences, labels = zip(*map(_labelled, lines), strict=True)
        named = [features(words) for words in sequences]
        self.index = {name: k for k, name in enumerate(sorted({f for s in named for word in s for f in word}))}
        n = len(KINDS) + 1
        self.weights, self.moves = np.zeros((len(self.index) + 1, n)), np.zeros((n, n))
        ids, real = self._padded(named)
        truth = np.zeros(real.shape, int)
        for k, row in enumerate(labels):
            truth[k, : len(row)] = row
        steps = [np.zeros_like(self.weights), np.zeros_like(self.moves)]
        for _ in range(rounds):
            at, between = self._chances(ids, real)
            wrong = (np.eye(n)[truth] - at) * real[..., None]
            gradient = -decay * self.weights
            np.add.at(gradient, ids, wrong[:, :, None, :])
            both = np.zeros((n, n))
            np.add.at(both, (truth[:, :-1][real[:, 1:]], truth[:, 1:][real[:, 1:]]), 1)
            for total, slope, value in zip(steps, (gradient, both - between - decay * self.moves), (self.weights, self.moves), strict=True):
                total += slope**2
                value += rate * slope / np.sqrt(total + 1e-9)
            self.weights[-1] = 0

    def _padded(self, named: list[list[list[str]]]) -> tuple[np.ndarray, np.ndarray]:
        """Feature numbers by sequence and word, and which words are real; an unknown feature has no weight."""
        longest = max(map(len, named))
        ids = np.full((len(named), longest, 9), len(self.index))
        real = np.arange(longest) < np.array([len(s) for s in named])[:, None]
        ids[real] = [[self.index.get(f, len(self.index)) for f in word] for s in named for word in s]
        return ids, real

    def _chances(self, ids: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The chance of each label at each word, and the expected number of each pair of neighbours."""
        score, moves = np.exp(self.weights[ids].sum(2)), np.exp(self.moves)
        forward, backward = np.zeros_like(score), np.ones_like(score)
        forward[:, 0] = score[:, 0] / score[:, 0].sum(1, keepdims=True)
        for t in range(1, score.shape[1]):
            step = (forward[:, t - 1] @ moves) * score[:, t]
            forward[:, t] = step / step.sum(1, keepdims=True)
        for t in range(score.shape[1] - 2, -1, -1):
            step = (backward[:, t + 1] * score[:, t + 1]) @ moves.T
            backward[:, t] = np.where(real[:, t + 1, None], step / step.sum(1, keepdims=True), 1)
        at = forward * backward
        pairs = forward[:, :-1, :, None] * moves * (score * backward)[:, 1:, None, :]
        pairs /= pairs.sum((2, 3), keepdims=True)
        return at / at.sum(2, keepdims=True), (pairs * real[:, 1:, None, None]).sum((0, 1))

    def decode(self, sequences: list[list[str]]) -> list[np.ndarray]:
        """The most likely labels of each sequence of words, by Viterbi over batches of similar length.

        A batch holds at most ``ROWS`` sequences and ``CELLS`` words, padding included, unless one sequence is longer by itself.
        """
        found: list[np.ndarray] = [np.zeros(0, np.uint8)] * len(sequences)
        part: list[int] = []
        for k in sorted(range(len(sequences)), key=lambda k: len(sequences[k])):
            if part and (len(part) == ROWS or (len(part) + 1) * len(sequences[k]) > CELLS):
                found = self._decoded(sequences, part, found)
                part = []
            part.append(k)
        return self._decoded(sequences, part, found) if part else found

    def _decoded(self, sequences: list[list[str]], part: list[int], found: list[np.ndarray]) -> list[np.ndarray]:
        """Fill in the labels of one batch.  Scores exist for ``STEP`` words at a time; only the way back is kept, a byte a label."""
        length, labels = max(len(sequences[k]) for k in part), np.arange(len(self.moves), dtype=np.uint8)
        back, best = np.empty((len(part), length, len(labels)), np.uint8), np.zeros((len(part), len(labels)))
        for begin in range(0, length, STEP):
            before = min(begin, 1)  # neighbours on both sides are part of a word's features
            seen = [features(sequences[k][begin - before : begin + STEP + 1])[before : before + STEP] for k in part]
            ids, real = self._padded(seen)
            score = self.weights[ids].sum(2)
            for t in range(score.shape[1]):
                through = best[:, :, None] + self.moves * (begin + t > 0)
                back[:, begin + t] = np.where(real[:, t, None], through.argmax(1), labels)
                best = np.where(real[:, t, None], through.max(1) + score[:, t], best)
        path, rows = np.empty((len(part), length), np.uint8), np.arange(len(part))
        path[:, -1] = best.argmax(1)
        for t in range(length - 1, 0, -1):
            path[:, t - 1] = back[rows, t, path[:, t]]
        for row, k in enumerate(part):
            found[k] = path[row, : len(sequences[k])]
        return found


def _labelled(line: str) -> tuple[list[str], list[int]]:
    words, labels, last = [], [], 0
    for m in [*BRACKETED.finditer(line), None]:
        plain = line[last : m.start() if m else None].split()
        inside = m[2].split() if m else []
        words += plain + inside
        labels += [0] * len(plain) + [KINDS.index(m[1]) + 1 if m else 0] * len(inside)
        last = m.end() if m else 0
    return words, labels


@cache
def trained_field() -> Field:
    """The field fitted to the labelled lines, once in each process."""
    return Field(LABELLED)


def _surroundings(text: str) -> list[list[tuple[int, int]]]:
    """Runs of words around those with a digit or an at sign; all kinds of data have one."""
    runs: list[list[tuple[int, int]]] = []
    done = 0
    while found := SIGN.search(text, done):
        begin, end = text.rfind("\n", 0, found.start()) + 1, text.find("\n", found.start())
        done = end if end >= 0 else len(text)
        words = [m.span() for m in WORD.finditer(text, begin, done)]
        after = -1  # the first word behind the latest run of this line
        for k, (a, b) in enumerate(words):
            if SIGN.search(text, a, b):
                first = max(0, k - AROUND)
                if after < 0 or first > after:
                    runs.append([])
                    after = first
                runs[-1] += words[after : k + AROUND + 1]
                after = min(k + AROUND + 1, len(words))
    return runs


def personal_spans(texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
    """For each text the spans that patterns find, and those that the field adds.

    The field adds no span that touches one which a pattern has found or rejected.
    """
    found = [patterned(text) for text in texts]
    runs = [(k, run) for k, text in enumerate(texts) for run in _surroundings(text)]
    labels = trained_field().decode([[texts[k][a:b] for a, b in run] for k, run in runs]) if runs else []
    added: list[list[Span]] = [[] for _ in texts]
    for (k, run), row in zip(runs, labels, strict=True):
        cuts = np.flatnonzero(np.diff(row, prepend=-1, append=-1))
        for i, j in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            start, end = run[i][0], run[j - 1][1]
            inner = texts[k][start:end]
            start, end = start + len(inner) - len(inner.lstrip(EDGES)), end - len(inner) + len(inner.rstrip(EDGES))
            if row[i] and start < end and SIGN.search(texts[k], start, end) and not any(a < end and start < b for a, b, _ in found[k][0] + found[k][1]):
                added[k].append((start, end, KINDS[row[i] - 1]))
    return [(good, more) for (good, _), more in zip(found, added, strict=True)]


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for a, b, kind in sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]))))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, n_email, n_ip, n_card, n_phone, base, spans): one row for each document.

    The counts and ``base`` cover what patterns find, ``spans`` also what the field adds; both
    list kind:start:end in characters, by start.  Null texts count as empty and have no spans.  Null
    doc_ids and repeated rows come back as they are; other columns are ignored.
    """

    def find(texts: pa.Array) -> pa.Array:
        rows = []
        for k in range(0, len(texts), 500):
            for good, more in personal_spans([x.as_py() or "" for x in texts[k : k + 500]]):
                rows.append({f"n_{kind}": sum(s[2] == kind for s in good) for kind in KINDS} | {"base": _listed(good), "spans": _listed(good + more)})
        return pa.array(rows, pa.struct([*((f"n_{kind}", pa.int64()) for kind in KINDS), ("base", pa.string()), ("spans", pa.string())]))

    kind = "struct<n_email: long, n_ip: long, n_card: long, n_phone: long, base: string, spans: string>"
    return docs.select("doc_id", F.arrow_udf(find, kind)("text").alias("found")).select("doc_id", "found.*")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of all documents."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    counts = [f"n_{kind}" for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(F.col("base").cast("binary"), 256).alias("base_sha256"), "spans")
