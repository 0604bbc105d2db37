"""Personal data in texts: exact patterns, completed by a skip-chain conditional random field.

Patterns with checks find e-mail and IP addresses, card and phone numbers. They miss what is written
less strictly, such as a phone number repeated without its country code. So all tokens that hold a digit
or an @ are labelled jointly: neighbours share a potential, and so do repeats of the same token anywhere
in the document. Loopy message passing makes the labels of repeats consistent, with what the patterns
found or ruled out as evidence. The potentials are estimated from the patterns' own findings in all texts.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import text_slices

KINDS = ("email", "ip", "card", "phone")
OTHER = len(KINDS)
#: Shapes of tokens are counted in two tables of this many places; the smaller count holds.
PLACES = 1 << 16
SHAPE_CELLS = 2 * PLACES * (OTHER + 1)
BESIDE, REPEAT = 0, 1
ROUNDS = 10
SLICE_LINKS = 1 << 16

MARKED = re.compile("[0-9@]")
LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
LETTER, WORD, DIGIT = re.compile(r"[^\W\d_]"), re.compile(r"[^\W_]+"), re.compile(r"\d")
EDGE_SIGNS = ".,;:!?\"'<>[]{}"

Span = tuple[int, int, int]  # kind, start, end


def _emails(text: str) -> Iterator[Span]:
    """Each @ with the characters before and the domain after it; linear also in long runs of letters."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and LOCAL_PART.match(text, start - 1):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield 0, start, domain.end()
        done = domain.end() if domain else max(done, at + 1)
        at = text.find("@", at + 1 if not domain else domain.end())


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def pattern_spans(text: str) -> tuple[list[Span], list[Span]]:
    """What the patterns find, by kind and start, and what looks right but fails a check."""
    found, refused = [], []
    if "@" in text:
        found += _emails(text)
    for m in IP.finditer(text):
        (found if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")) else refused).append((1, *m.span()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19:
            (found if luhn(digits) else refused).append((2, *m.span()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((3, *m.span()))
    return found, refused


def token_shape(token: str) -> str:
    """How a token is written: its digits and signs, or with letters in it only its signs."""
    token = token.strip(EDGE_SIGNS)[:24]
    return WORD.sub("a", token) if LETTER.search(token) else DIGIT.sub("0", token)


def _described(text: str) -> Iterator[tuple[int, int, int, int]]:
    """Start and end of each token, a hash of its shape, and one that its repeats share."""
    for i, m in enumerate(TOKEN.finditer(text)):
        same = "".join(filter(str.isalnum, m[0].lower()))
        yield *m.span(), zlib.crc32(token_shape(m[0]).encode("utf-8", "replace")), hash(same) if len(same) > 2 else i


class Tokens:
    """Tokens with a digit or an @, the evidence on them, and the links between them, all as arrays."""

    def __init__(self, text: str, found: list[Span], refused: list[Span]):
        tokens = np.fromiter(_described(text), [("start", np.int32), ("end", np.int32), ("shape", np.uint32), ("same", np.int64)])
        starts, ends, self.shapes, self.same = (tokens[name].copy() for name in tokens.dtype.names)
        self.bounds, size = np.stack([starts, ends], axis=1), len(tokens)
        self.known = np.full(size, -1, np.int8)
        for spans in ([(OTHER, a, b) for _, a, b in refused], found):
            for kind, a, b in spans:
                self.known[np.searchsorted(ends, a, side="right") : np.searchsorted(starts, b)] = kind
        self.joined = np.append(False, starts[1:] - ends[:-1] <= 1)[:size]
        beside = np.flatnonzero(self.joined)
        order = np.argsort(self.same, kind="stable")
        again = np.flatnonzero(self.same[order[1:]] == self.same[order[:-1]])
        self.links = [np.stack([beside - 1, beside]), np.stack([order[again], order[again + 1]])]

    def observed(self) -> np.ndarray:
        """What the patterns say of shapes, neighbours and repeats, as the cells of the model's table to count.

        A token that they miss but that repeats one they found is unlabelled, not a counterexample.
        """
        label = np.where(self.known < 0, OTHER, self.known).astype(np.int64)
        label[(self.known < 0) & np.isin(self.same, self.same[label != OTHER])] = -1
        told = label >= 0
        cells = [_shape_rows(self.shapes[told])[k] * (OTHER + 1) + label[told] for k in (0, 1)]
        for name, (i, j) in enumerate(self.links):
            both = told[i] & told[j]
            cells.append(SHAPE_CELLS + (name * (OTHER + 1) + label[i[both]]) * (OTHER + 1) + label[j[both]])
        return np.concatenate(cells)


def _shape_rows(shapes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (shapes % PLACES).astype(np.int64), (shapes // PLACES).astype(np.int64) + PLACES


class Model:
    """Potentials: of a label given a token's shape, of neighbours, and of repeats.

    ``counts`` has a cell for each label in each place of the two shape tables, then one for each pair of
    labels of neighbours and of repeats. Its size is fixed, so it holds what any number of texts say.
    """

    CELLS = SHAPE_CELLS + 2 * (OTHER + 1) ** 2

    def __init__(self, counts: np.ndarray):
        self.shapes = counts[:SHAPE_CELLS].reshape(-1, OTHER + 1).astype(np.float32)
        self.prior = np.where(np.arange(OTHER + 1) == OTHER, 0.9, 0.1 / OTHER).astype(np.float32)
        self.pairs = []
        for name, seen in enumerate(counts[SHAPE_CELLS:].reshape(2, OTHER + 1, OTHER + 1)):
            joint = seen + seen.T + 1.0 + 20 * np.eye(OTHER + 1) * (name == REPEAT)
            joint /= joint.sum()
            self.pairs.append(np.clip(joint / np.outer(joint.sum(1), joint.sum(0)), np.exp(-3), np.exp(3)).astype(np.float32))

    def own_potentials(self, tokens: Tokens) -> np.ndarray:
        """Log potential of each label for each token by itself."""
        first, second = _shape_rows(tokens.shapes)
        seen = np.minimum(self.shapes[first], self.shapes[second]) + 2 * self.prior
        own = np.log(seen / seen.sum(axis=1, keepdims=True))
        sure = np.flatnonzero(tokens.known >= 0)
        own[sure] = -12
        own[sure, tokens.known[sure]] = 0
        return own

    def chances(self, tokens: Tokens, rounds: int = ROUNDS) -> np.ndarray:
        """Marginal chance of each label for each token by loopy sum-product message passing.

        All messages of a round come from the beliefs of the round before. They are computed for a slice of
        the links at a time, so a text needs little more memory than its messages.
        """
        own = self.own_potentials(tokens)
        messages = [np.zeros((2, links.shape[1], OTHER + 1), np.float32) for links in tokens.links]
        belief = own
        for _ in range(rounds if any(links.size for links in tokens.links) else 0):
            change = 0.0
            for links, sent, table in zip(tokens.links, messages, self.pairs):
                for start in range(0, links.shape[1], SLICE_LINKS):
                    part = slice(start, start + SLICE_LINKS)
                    rest = belief[links[:, part]] - sent[::-1, part]
                    new = np.exp(rest - rest.max(axis=2, keepdims=True)) @ table
                    new = np.log(new / new.sum(axis=2, keepdims=True))
                    change = max(change, float(np.abs(new - sent[:, part]).max()))
                    sent[:, part] = (sent[:, part] + new) / 2
            belief = own.copy()
            for links, sent in zip(tokens.links, messages):
                for way in (0, 1):  # what the first of a link sends arrives at the second, and back
                    for label in range(OTHER + 1):
                        belief[:, label] += np.bincount(links[1 - way], sent[way, :, label], len(own))
            if change < 1e-3:
                break
        chance = np.exp(belief - belief.max(axis=1, keepdims=True))
        return chance / chance.sum(axis=1, keepdims=True)

    def more_spans(self, text: str, found: list[Span], refused: list[Span]) -> list[Span]:
        """Runs of neighbouring tokens with one likely kind that no pattern covers."""
        tokens = Tokens(text, found, refused)
        if not (tokens.known < 0).any():
            return []
        chances = self.chances(tokens)
        label = np.where((tokens.known < 0) & (chances.max(axis=1) > 0.5), chances.argmax(axis=1), OTHER)
        chosen = np.flatnonzero(label != OTHER)
        first = np.flatnonzero(~(tokens.joined[chosen] & (label[chosen] == label[chosen - 1])))
        spans = []
        for i, j in zip(chosen[first], chosen[np.append(first[1:], len(chosen)) - 1] if len(chosen) else ()):
            a, b = int(tokens.bounds[i, 0]), int(tokens.bounds[j, 1])
            core = text[a:b].strip(EDGE_SIGNS)
            a += text[a:b].index(core)
            spans.append((int(label[i]), a, a + len(core)))
        return [s for s in spans if s[1] < s[2]]


def train_model(docs: DataFrame) -> Model:
    """Potentials from what the patterns find in all texts, counted in a table of fixed size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(Model.CELLS, np.int64)
        for batch in batches:
            for part in text_slices(batch, "text"):
                texts = (text for text in part.column("text").to_pylist() if text and MARKED.search(text))
                cells = [Tokens(text, *pattern_spans(text)).observed() for text in texts]
                if cells:
                    cell, n = np.unique(np.concatenate(cells), return_counts=True)
                    counts[cell] += n
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["cell", "n"])

    counted = docs.select(F.col("text").cast("string")).mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(Model.CELLS)
    counts[counted.column("cell").to_numpy()] = counted.column("n").to_numpy()
    return Model(counts)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the spans in every whole ``text``: ``found`` by patterns and ``added`` by the model.

    A span has ``kind``, its place in ``KINDS``, ``start`` and ``end`` in code points, ``end`` exclusive.
    Both lists are in order of kind and start. Null and empty texts have none.
    """
    model = train_model(docs)
    spans = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                found, added = [], []
                for text in part.column("text").to_pylist():
                    own, refused = pattern_spans(text) if text and MARKED.search(text) else ([], [])
                    more = model.more_spans(text, own, refused) if text and MARKED.search(text) else []
                    found.append([dict(zip(("kind", "start", "end"), s)) for s in own])
                    added.append([dict(zip(("kind", "start", "end"), s)) for s in sorted(more)])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, spans), pa.array(added, spans)], names=["doc_id", "found", "added"])

    kind = "array<struct<kind:int,start:int,end:int>>"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(find, f"doc_id long, found {kind}, added {kind}")


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def _amount(kind: int) -> Column:
    return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")


def personal_data_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of pattern findings by kind, a digest of them, and all spans."""
    every = F.array_sort(F.concat("found", "added"))
    return find_personal_data(docs).select("doc_id", *map(_amount, range(len(KINDS))), F.sha2(_listed(F.col("found")), 256).alias("base_sha256"), _listed(every).alias("spans"))


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every text of the table ``documents``."""
    return personal_data_digests(spark.read.parquet(f"{base}/documents.parquet"))
