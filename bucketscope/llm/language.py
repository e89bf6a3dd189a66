"""Language identification with interpolated Kneser-Ney character models.

One model per language is learned from labelled documents. Texts are reduced to lower-case letters with one
blank for everything between them; a model gives each symbol a probability after the three before it. It
holds the packed character sequences of its language in sorted arrays, found by binary search. A
document goes to the language with the lowest cross-entropy per symbol, and is rejected if that is more than
``TOLERANCE`` times what a share of ``TYPICAL`` of the language's held-back labelled documents stay below. The
others may be odd or wrongly labelled, and have no say in it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketscope.llm.tables import read_documents
from bucketscope.llm.words import slices, text_bytes

ORDER = 4
DISCOUNT = 0.75
UNDETERMINED = "und"
SAMPLE_CHARS = 2_000_000
PASSAGES = 400  # at least, that a full sample is made of
FEW = 100
SHORT = 20
TYPICAL = 0.9
TOLERANCE = 1.3
WAVER = 3.0  # cross-entropies of short texts lie higher by up to this, divided by the root of their letters
_BITS = np.uint64(16)
_letters: list[np.ndarray] = []


def _letter_table() -> np.ndarray:
    """The symbol of every code point: itself for letters (one symbol for those past 65,535), 0 otherwise."""
    if not _letters:
        table = np.array([min(i, 0xFFFF) if chr(i).isalpha() else 0 for i in range(0x110000)], dtype=np.uint16)
        _letters.append(table)
    return _letters[0]


def sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each symbol packed with the three before it, for all texts in a row, and where each text starts."""
    data, offsets = text_bytes(pc.utf8_lower(texts.cast(pa.large_string())))
    symbols = _letter_table()[np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)]
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    keep = symbols != 0
    keep[1:] |= symbols[:-1] != 0
    first = chars[chars < len(symbols)]
    keep[first] = symbols[first] != 0  # no blank before a text's first letter, whatever text stands before it
    kept = np.concatenate([[0], np.cumsum(keep)])[chars]
    symbols = symbols[keep].astype(np.uint64)
    packed, since = symbols.copy(), np.arange(len(symbols)) - np.repeat(kept[:-1], np.diff(kept))
    for back in range(1, ORDER):
        packed[back:] |= np.where(since[back:] >= back, symbols[:-back], 0) << (_BITS * np.uint64(back))
    return packed, kept


def settled(entropies: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Cross-entropies less what the shortness of their texts may add."""
    return entropies - WAVER / np.sqrt(np.maximum(letters, 1))


@dataclass
class LanguageModel:
    """Log probabilities of packed symbol sequences in one language, by order, in sorted arrays.

    Only sequences that were learned take room. One without any gives every symbol the same chance.
    """

    keys: dict[int, np.ndarray] = field(default_factory=dict)
    logs: dict[int, np.ndarray] = field(default_factory=dict)
    contexts: dict[int, np.ndarray] = field(default_factory=dict)
    weights: dict[int, np.ndarray] = field(default_factory=dict)

    @classmethod
    def fit(cls, packed: np.ndarray, counts: np.ndarray) -> LanguageModel:
        """Learn from how often each packed sequence occurs; ``packed`` is sorted and holds each once."""
        model = cls()
        if not len(packed):
            return model
        tables = {ORDER: (packed, counts)}
        for order in range(ORDER - 1, 0, -1):  # lower orders count the distinct symbols before a sequence
            tables[order] = np.unique(tables[order + 1][0] & _last(order), return_counts=True)
        for order in range(1, ORDER + 1):
            keys, seen = tables[order]
            contexts, of, kinds = np.unique(keys >> _BITS, return_inverse=True, return_counts=True)
            totals = np.bincount(of, seen)
            weights = DISCOUNT * kinds / totals
            chance = (seen - DISCOUNT) / totals[of] + weights[of] * np.exp(model.score(order - 1, keys & _last(order - 1)))
            model.keys[order], model.logs[order] = keys, np.log(chance).astype(np.float32)
            model.contexts[order], model.weights[order] = contexts, np.log(weights).astype(np.float32)
        return model

    def score(self, order: int, codes: np.ndarray) -> np.ndarray:
        """Log probability of the last symbol of each code after the ``order - 1`` before it."""
        if order not in self.keys:
            return np.full(len(codes), -np.log(1 << 16), dtype=np.float32)
        at, known = _places(self.keys[order], codes)
        found = self.logs[order][at]
        missing = codes[~known]
        if len(missing):
            at, follows = _places(self.contexts[order], missing >> _BITS)
            found[~known] = self.score(order - 1, missing & _last(order - 1)) + np.where(follows, self.weights[order][at], 0)
        return found


def _last(order: int) -> np.uint64:
    """The bits of a packed sequence that hold its last ``order`` symbols."""
    return np.uint64((1 << 16 * order) - 1)


def _places(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted key would stand in the sorted ``keys``, and whether it is there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class LanguageModels:
    """One model per language, and the cross-entropy up to which each accepts a text."""

    languages: list[str]
    models: list[LanguageModel]
    limits: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per symbol of each text in each language, and each text's number of letters."""
        packed, kept = sequences(texts)
        sizes = np.diff(kept)
        filled = np.flatnonzero(sizes)
        sums = np.zeros((len(texts), len(self.languages)))
        if len(filled):
            distinct = pa.array(packed).dictionary_encode()  # each sequence is looked up once per language
            codes, at = distinct.dictionary.to_numpy(), distinct.indices.to_numpy()
            for number, model in enumerate(self.models):
                sums[filled, number] = np.add.reduceat(model.score(ORDER, codes)[at], kept[:-1][filled], dtype=np.float64)
        letters = np.concatenate([[0], np.cumsum((packed & np.uint64(0xFFFF)) != 0)])[kept]
        return -sums / np.maximum(sizes, 1)[:, None], np.diff(letters)

    def predict(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Language, probability, cross-entropy and acceptance of each text.

        Texts that are null or have no letter are ``und`` and rejected; equal languages go to the first by
        name. Texts under 20 letters say too little to be rejected.
        """
        entropies, letters = self.entropies(texts)
        best = entropies.argmin(axis=1)
        lowest = entropies[np.arange(len(best)), best]
        odds = np.exp((lowest[:, None] - entropies) * np.minimum(letters, 100)[:, None]).sum(axis=1)
        known = letters > 0
        return {
            "lang_pred": np.where(known, np.array(self.languages, dtype=object)[best], UNDETERMINED),
            "score": np.where(known, 1 / odds, 0.0),
            "cross_entropy": np.where(known, lowest, np.nan),
            "accepted": known & ((letters < SHORT) | (settled(lowest, letters) <= self.limits[best])),
        }


def train(labelled: DataFrame, sample_chars: int = SAMPLE_CHARS) -> LanguageModels | None:
    """Learn from documents with ``text`` and ``lang``; rows where either is null teach nothing.

    Each language contributes about ``sample_chars`` characters, or all it has if that is less, which bounds the
    models. They come from ``PASSAGES`` documents or more, drawn at random, or from all if there are fewer: long
    texts give a passage only, so that none takes the place of the others. A fifth of the sample is held back to
    set the rejection limits: whole documents, or the end of each where a language has fewer than ``FEW``. Returns
    None if no labelled text has a letter.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    length, passage = F.length("text"), max(sample_chars // PASSAGES, 1)
    totals = [F.count_if(length > 0).alias("docs"), F.sum(F.least(length, F.lit(passage))).alias("chars")]
    sizes = labelled.groupBy("lang").agg(*totals).orderBy("lang").collect()
    languages = [row.lang for row in sizes]
    if not languages:
        return None

    def by_language(values):
        return F.create_map(*[F.lit(x) for name, value in zip(languages, values) for x in (name, value)])[F.col("lang")]

    def draw(name, count):
        return F.pmod(F.xxhash64("doc_id", F.lit(name)), count)

    share = by_language([sample_chars / max(row.chars, 1) for row in sizes])
    most = by_language([max(passage, sample_chars // max(row.docs, 1)) for row in sizes])
    few = by_language([row.docs < FEW for row in sizes])
    sample = labelled.where(draw("language sample", F.lit(1 << 20)) / (1 << 20) < share).select(
        F.substr("text", (draw("passage", F.greatest(length - most, F.lit(0)) + 1) + 1).cast("int"), most.cast("int")).alias("text"),
        by_language(range(len(languages))).alias("owner"),
        few.alias("few"),
        (draw("held back", F.lit(5)) == 0).alias("held"),
    )
    taught = F.when(F.col("few"), F.ceil(F.length("text") * 0.8)).when(F.col("held"), 0).otherwise(F.length("text")).cast("int")
    learned = sample.select("owner", F.substr("text", F.lit(1), taught).alias("text")).where("text != ''")
    held = sample.select("owner", F.substr("text", taught + 1).alias("text")).where("text != ''")

    def count(batches):
        for batch in (part for whole in batches for part in slices(whole)):
            packed, kept = sequences(batch.column("text"))
            owner = np.repeat(batch.column("owner").to_numpy(), np.diff(kept))
            for number in np.unique(owner):
                codes, counts = np.unique(packed[owner == number], return_counts=True)
                yield pa.RecordBatch.from_pydict(
                    {"owner": np.full(len(codes), number, dtype=np.int32), "code": codes.view(np.int64), "n": counts}
                )

    grams = learned.mapInArrow(count, "owner int, code long, n long")
    table = grams.groupBy("owner", "code").agg(F.sum("n").alias("n")).toArrow()
    if not table.num_rows:
        return None
    owner, codes, counts = (table[name].to_numpy() for name in ("owner", "code", "n"))
    codes = codes.view(np.uint64)
    order = np.lexsort((codes, owner))
    cuts = np.searchsorted(owner[order], np.arange(len(languages) + 1))
    own = [order[start:stop] for start, stop in zip(cuts, cuts[1:])]
    models = LanguageModels(languages, [LanguageModel.fit(codes[rows], counts[rows]) for rows in own])

    def measure(batches):
        for batch in (part for whole in batches for part in slices(whole)):
            entropies, letters = models.entropies(batch.column("text"))
            own = entropies[np.arange(len(letters)), batch.column("owner").to_numpy()]
            long = letters >= SHORT
            yield pa.RecordBatch.from_pydict({"owner": batch.column("owner").to_numpy()[long], "entropy": own[long]})

    reached = held.mapInArrow(measure, "owner int, entropy double").toArrow()
    owner, entropy = (reached[name].to_numpy() for name in ("owner", "entropy"))
    models.limits = np.full(len(languages), np.inf)
    for number in np.unique(owner):
        models.limits[number] = TOLERANCE * np.quantile(entropy[owner == number], TYPICAL, method="lower")
    return models


def identify(docs: DataFrame, models: LanguageModels | None) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``lang_pred``, ``score``, ``cross_entropy`` and ``accepted``.

    Without models every document is ``und``. Only ``text`` decides; other columns are not looked at, and a
    repeated row gets the same answer again.
    """

    def label(batches):
        for batch in (part for whole in batches for part in slices(whole)):
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id")} | models.predict(batch.column("text")))

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    if models is None:
        return docs.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(None).cast("double").alias("cross_entropy"), F.lit(False).alias("accepted"))
    return docs.mapInArrow(label, "doc_id long, lang_pred string, score double, cross_entropy double, accepted boolean")


def keep_identified(docs: DataFrame, models: LanguageModels | None) -> DataFrame:
    """The documents, with all their columns, whose language was identified; repeated rows stay repeated."""

    def choose(batches):
        for batch in (part for whole in batches for part in slices(whole)):
            yield batch.filter(pa.array(models.predict(batch.column("text"))["accepted"]))

    return docs.limit(0) if models is None else docs.mapInArrow(choose, docs.schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from those outside a held-out quarter."""
    docs = read_documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify(docs, train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "cross_entropy", "accepted")
