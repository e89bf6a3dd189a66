"""Personal data in documents: patterns, extended by a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers. Mentions that no pattern
covers, such as a phone number repeated without its prefix, are found by a random field over the words that
hold a digit or an at sign. Its factors tie each word's label to the word's shape, to the label of the word
beside it, and to that of the next word with the same characters, however far away. Pattern matches are
fixed labels; loopy belief propagation carries them to the other words.

The field learns from pattern matches in a sample of documents, by maximum pseudo-likelihood.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketscope.llm.tables import read_documents
from bucketscope.llm.words import slices, text_bytes

KINDS = ("email", "ip", "card", "phone")
LABELS = len(KINDS) + 1  # 0: not personal
SAMPLE_DOCUMENTS = 20_000
CERTAIN = 0.9
ROUNDS = 8
Span = tuple[int, int, int]  # kind, start and end in code points

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
_PART = re.compile(r"[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"\S+")
_MARKED = re.compile(r"[0-9@]")
_EDGES = "()[]{}<>\"'.,;:!?"


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of ``[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\\.[A-Za-z0-9-]+)+``, in time linear in the text."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def addresses(text: str) -> Iterator[tuple[int, int]]:
    """Runs of four dotted numbers up to 255; longer runs are taken four numbers at a time."""
    for run in _DOTTED.finditer(text):
        if "." in run[0]:
            parts = list(_PART.finditer(text, run.start(), run.end()))
            for first in range(0, len(parts) - 3, 4):
                four = parts[first : first + 4]
                if all(len(part[0].lstrip("0")) <= 3 and int(part[0].lstrip("0") or "0") <= 255 for part in four):
                    yield four[0].start(), four[3].end()


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others, as on payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def cards(text: str) -> Iterator[tuple[int, int]]:
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            yield match.span()


def phones(text: str) -> Iterator[tuple[int, int]]:
    for match in _PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, match[0])) <= 15:
            yield match.span()


def pattern_spans(text: str) -> list[Span]:
    """All pattern matches, by kind and place."""
    finders = (emails, addresses, cards, phones)
    return [(kind, *span) for kind, find in enumerate(finders) for span in find(text)]


def shape(word: str) -> int:
    """The features of a word's form, as bits."""
    digits = sum(map(str.isdigit, word))
    bits = [True, "@" in word, word[0] == "+", word.count(".") == 3, "-" in word, "(" in word, "=" in word]
    bits += [any(map(str.isalpha, word))] + [low <= digits < high for low, high in ((0, 2), (2, 4), (4, 7), (7, 9), (9, 13), (13, 20), (20, 1 << 40))]
    return sum(1 << place for place, bit in enumerate(bits) if bit)


SHAPES = 15


@dataclass
class Graph:
    """The marked words of some texts: place, shape, known label (0: none) and links to later words."""

    owner: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    shapes: np.ndarray
    labels: np.ndarray
    beside: np.ndarray  # the marked word right after, or -1
    again: np.ndarray  # the next word with the same characters, or -1

    @classmethod
    def of(cls, texts: dict[int, str], spans: dict[int, list[Span]]) -> Graph:
        rows: list[tuple[int, ...]] = []
        beside: list[int] = []
        again: list[int] = []
        for owner, text in texts.items():
            seen: dict[str, int] = {}
            last = -2
            known = sorted((start, end, kind) for kind, start, end in spans[owner])
            at = reach = label = 0
            for number, match in enumerate(_WORD.finditer(text)):
                word = match[0]
                if not _MARKED.search(word):
                    continue
                begin = match.start() + len(word) - len(word.lstrip(_EDGES))
                end = match.end() - len(word) + len(word.rstrip(_EDGES))
                while at < len(known) and known[at][0] < match.end():
                    if known[at][1] > reach:
                        reach, label = known[at][1], known[at][2] + 1
                    at += 1
                node = len(rows)
                rows.append((owner, begin, max(begin, end), shape(word), label if reach > match.start() else 0))
                beside.append(-1)
                again.append(-1)
                if number == last + 1:
                    beside[node - 1] = node
                last = number
                same = "".join(filter(str.isalnum, word)).lower()
                if len(same) >= 4:
                    if same in seen:
                        again[seen[same]] = node
                    seen[same] = node
        columns = np.array(rows, dtype=np.int64).reshape(-1, 5).T
        return cls(*columns, np.array(beside, dtype=np.int64), np.array(again, dtype=np.int64))


@dataclass
class SkipChainField:
    """Weights of word shapes, of neighbouring labels and of the labels of equal words."""

    shapes: np.ndarray
    beside: np.ndarray
    again: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, steps: int = 400) -> SkipChainField:
        """Learn from rows of shape, label, labels before and after, labels of equal words, and a count.

        A neighbour that does not exist has label -1. Each label is predicted from its surroundings.
        """
        shapes, label, *around, count = rows.T
        seen = [(shapes[:, None] >> np.arange(SHAPES)) & 1]
        hot = [(other[:, None] == np.arange(LABELS)).astype(float) for other in around]
        inputs = np.concatenate([*seen, hot[0] + hot[1], hot[2] + hot[3]], axis=1).astype(float)
        target = np.eye(LABELS)[label]
        share = count / count.sum()
        weights, speed = np.zeros((inputs.shape[1], LABELS)), np.zeros((inputs.shape[1], LABELS))
        for _ in range(steps):
            odds = np.exp((logits := inputs @ weights) - logits.max(axis=1, keepdims=True))
            slope = inputs.T @ ((odds / odds.sum(axis=1, keepdims=True) - target) * share[:, None]) + 1e-4 * weights
            speed = 0.9 * speed - slope
            weights += speed
        shape_weights, beside, again = np.split(weights, [SHAPES, SHAPES + LABELS])
        return cls(shape_weights, (beside + beside.T) / 2, (again + again.T) / 2)

    def marginals(self, graph: Graph) -> np.ndarray:
        """Label probabilities of each word, by loopy belief propagation; known labels are certain."""
        own = ((graph.shapes[:, None] >> np.arange(SHAPES)) & 1) @ self.shapes
        known = graph.labels > 0
        own[known] = np.where(np.arange(LABELS) == graph.labels[known, None], 0.0, -50.0)
        near, far = np.flatnonzero(graph.beside >= 0), np.flatnonzero(graph.again >= 0)
        source = np.concatenate([near, far])
        target = np.concatenate([graph.beside[near], graph.again[far]])
        source, target = np.concatenate([source, target]), np.concatenate([target, source])
        ties = np.exp(np.repeat([0, 1, 0, 1], [len(near), len(far)] * 2)[:, None, None] * (self.again - self.beside) + self.beside)
        back = np.roll(np.arange(len(source)), len(source) // 2)
        messages = np.zeros((len(source), LABELS))
        belief = own
        for _ in range(ROUNDS if len(source) else 0):
            sent = belief[source] - messages[back]
            sent = np.exp(sent - sent.max(axis=1, keepdims=True))
            messages = np.log(np.einsum("ek,ekl->el", sent, ties))
            messages -= messages.max(axis=1, keepdims=True)
            belief = own.copy()
            np.add.at(belief, target, messages)
        odds = np.exp(belief - belief.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def marked_texts(texts: pa.Array) -> dict[int, str]:
    """The texts with a digit or an at sign, by row; no other text can hold personal data."""
    data, offsets = text_bytes(texts)
    marks = np.concatenate([[0], np.cumsum(((data >= 48) & (data <= 57)) | (data == 64))])[offsets]
    return {row: texts[row].as_py() for row in np.flatnonzero(np.diff(marks)).tolist()}


def train(docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> SkipChainField | None:
    """Learn the field from the pattern matches in about ``sample_documents`` whole documents, drawn at random.

    Returns None if they hold no word with a digit or an at sign.
    """
    share = sample_documents / max(docs.count(), 1)
    place = F.pmod(F.xxhash64("doc_id", F.lit("personal data")), F.lit(1 << 20)) / (1 << 20)
    names = ["shape", "label", "before", "after", "earlier", "later"]

    def describe(batches):
        for batch in (part for whole in batches for part in slices(whole)):
            texts = marked_texts(batch.column("text"))
            graph = Graph.of(texts, {row: pattern_spans(text) for row, text in texts.items()})
            around = []
            for link in (graph.beside, graph.again):
                linked = np.flatnonzero(link >= 0)
                before, after = np.full((2, len(link)), -1)
                before[link[linked]] = graph.labels[linked]
                after[linked] = graph.labels[link[linked]]
                around += [before, after]
            # patterns can't tell what a word is that equals one they found elsewhere
            sure = (graph.labels > 0) | (np.maximum(around[2], around[3]) <= 0)
            yield pa.RecordBatch.from_pydict({name: column[sure] for name, column in zip(names, [graph.shapes, graph.labels, *around])})

    rows = docs.where(place < share).select("text").mapInArrow(describe, ", ".join(f"{name} long" for name in names))
    table = rows.groupBy(*names).count().toArrow()  # bounded by the sample
    if not table.num_rows:
        return None
    return SkipChainField.fit(np.stack([column.to_numpy() for column in table.columns], axis=1))


def find_spans(texts: pa.Array, field: SkipChainField | None) -> dict[int, tuple[list[Span], list[Span]]]:
    """For each row with personal data, its pattern matches and all spans, both by kind and place."""
    marked = marked_texts(texts)
    base = {row: pattern_spans(text) for row, text in marked.items()}
    every = {row: list(spans) for row, spans in base.items()}
    if field and marked:
        graph = Graph.of(marked, base)
        chances = field.marginals(graph)
        label = np.where(graph.labels == 0, chances.argmax(axis=1), 0)
        label[chances.max(axis=1) < CERTAIN] = 0
        label[graph.end <= graph.begin] = 0
        last = -1
        for node in np.flatnonzero(label).tolist():
            spans, kind = every[int(graph.owner[node])], int(label[node]) - 1
            if last == node - 1 and last >= 0 and graph.beside[last] == node and label[last] == label[node]:
                spans[-1] = (kind, spans[-1][1], int(graph.end[node]))
            else:
                spans.append((kind, int(graph.begin[node]), int(graph.end[node])))
            last = node
    return {row: (base[row], sorted(spans)) for row, spans in every.items() if spans}


def listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def personal_data(docs: DataFrame, field: SkipChainField | None) -> DataFrame:
    """One row per document: the number of pattern matches of each kind, their digest, and all spans.

    A null text is empty and has no spans. A repeated row gets the same row again. Other columns of ``docs`` are ignored.
    """

    def find(batches):
        for batch in (part for whole in batches for part in slices(whole)):
            found = find_spans(batch.column("text"), field)
            rows = [found.get(row, ([], [])) for row in range(batch.num_rows)]
            columns = {f"n_{name}": [sum(span[0] == kind for span in base) for base, _ in rows] for kind, name in enumerate(KINDS)}
            digests = [hashlib.sha256(listed(base).encode()).hexdigest() for base, _ in rows]
            spans = [listed(every) for _, every in rows]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id")} | columns | {"base_sha256": digests, "spans": spans})

    schema = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, schema)


def redacted(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in square brackets; overlapping spans become one."""
    parts, done = [], 0
    for start, end, kind in sorted((start, -end, kind) for kind, start, end in spans):
        if start >= done:
            parts += [text[done:start], f"[{KINDS[kind]}]"]
        done = max(done, -end)
    return "".join(parts) + text[done:]


def redact(docs: DataFrame, field: SkipChainField | None) -> DataFrame:
    """The documents, with all their columns, without personal data in ``text``; nulls and repeated rows stay."""

    def replace(batches):
        for batch in (part for whole in batches for part in slices(whole)):
            texts = batch.column("text")
            found = find_spans(texts, field)
            if found:
                changed = [redacted(texts[row].as_py(), every) for row, (_, every) in found.items()]
                mask = np.zeros(len(texts), dtype=bool)
                mask[list(found)] = True
                texts = texts.cast(pa.large_string())
                texts = pc.replace_with_mask(texts, pa.array(mask), pa.array(changed, pa.large_string()))
                place = batch.schema.get_field_index("text")
                batch = batch.set_column(place, batch.schema.field(place), texts.cast(batch.schema.field(place).type))
            yield batch

    return docs.mapInArrow(replace, docs.schema)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    docs = read_documents(spark, data_dir)
    return personal_data(docs, train(docs))
