"""Operators that learn or search: held-out accuracy, recall and consistency on made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from bucketscope.llm import language, neighbours, personal_data
from bucketscope.llm.words import slices


def speech(seed: int, sounds: list[str], words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(sounds, k=rng.randint(1, 3))) for _ in range(words))


SOUNDS = {"aa": ["the", "ing", "wh", "ou", "er"], "bb": ["sch", "ung", "ei", "er", "ü"], "cc": ["ción", "os", "que", "ar", "er"]}


def test_language_of_held_out_texts(spark, docs, no_docs):
    rows = [(n, speech(n, SOUNDS[name]), name) for n, name in enumerate(["aa", "bb", "cc"] * 60)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = language.train(labelled.where("doc_id < 120"))
    found = {row.doc_id: row for row in language.identify(labelled.where("doc_id >= 120"), models).collect()}
    assert all(found[n].lang_pred == name and found[n].accepted and found[n].score > 0.9 for n, _, name in rows[120:])
    odd = ["", None, "123 !", "ЖЩЪЫ ЭЮЯЖ ЩЪЫЭ ЮЯЖЩ ЪЫЭЮ ЯЖЩЪ", "ing"]  # the fourth is in a language without a model
    labels = models.predict(pa.array(odd))
    assert labels["lang_pred"][:3].tolist() == ["und"] * 3
    assert labels["accepted"].tolist() == [False, False, False, False, True]
    assert language.identify(docs, language.train(docs)).count() == docs.count()
    assert language.train(no_docs) is None
    assert {row.lang_pred for row in language.identify(docs, None).collect()} == {"und"}
    kept = language.keep_identified(docs, language.train(docs))
    assert kept.schema == docs.schema and kept.count() == docs.count() - 3


def test_a_wrong_label_does_not_open_a_language_to_others(spark):
    """Texts in a language without a model are rejected, though some texts in another script are labelled as "aa"."""
    rows = [(n, speech(n, SOUNDS[name]), name) for n, name in enumerate(["aa", "cc"] * 150)]
    wrong = [(1000 + n, chr(0x416 + n) * 30, "aa") for n in range(8)]  # made up, each of a letter of its own
    models = language.train(spark.createDataFrame(rows + wrong, "doc_id long, text string, lang string"))
    near = [speech(n, ["the", "ing", "sch", "ung", "ei"]) for n in range(500, 540)]
    assert not models.predict(pa.array(near))["accepted"].any()
    clean = [speech(n, SOUNDS[name]) for n, name in enumerate(["aa", "cc"] * 50, 600)]
    assert models.predict(pa.array(clean))["accepted"].all()


def test_every_labelled_language_is_learned_from_many_texts(spark):
    """Few long texts, or one among many short ones, neither miss the sample nor fill it."""
    rows = [(n, speech(n, SOUNDS["aa"], 4000), "aa") for n in range(3)]
    rows += [(n, speech(n, SOUNDS["bb"], 12), "bb") for n in range(10, 410)]
    rows += [(500, "жук " * 200_000, "bb")]  # made up: one text that outweighs all others of its language
    models = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample_chars=10_000)
    assert np.isfinite(models.limits).all()
    for name in ("aa", "bb"):
        found = models.predict(pa.array([speech(n, SOUNDS[name]) for n in range(600, 640)]))
        assert set(found["lang_pred"]) == {name} and found["accepted"].all()


def plain_entropy(taught: list[str], text: str) -> float:
    """Interpolated Kneser-Ney from its definition, with blanks before each text."""

    def grams(each):
        symbols = "   " + re.sub(" +", " ", "".join(x if x.isalpha() else " " for x in each.lower())).lstrip()
        return [symbols[end - 4 : end] for end in range(4, len(symbols) + 1)]

    counts = {4: Counter(gram for each in taught for gram in grams(each))}
    for order in (3, 2, 1):
        counts[order] = Counter(gram[1:] for gram in counts[order + 1])

    def chance(gram):
        if not gram:
            return 1 / 65536
        after = [count for other, count in counts[len(gram)].items() if other[:-1] == gram[:-1]]
        if not after:
            return chance(gram[1:])
        lower = language.DISCOUNT * len(after) * chance(gram[1:])
        return (max(counts[len(gram)][gram] - language.DISCOUNT, 0) + lower) / sum(after)

    return -sum(math.log(chance(gram)) for gram in grams(text)) / len(grams(text))


def test_cross_entropies_against_the_definition():
    taught = {name: [speech(seed, sounds, 25) for seed in range(3)] for name, sounds in SOUNDS.items()}
    fitted = []
    for texts in taught.values():
        codes, counts = np.unique(language.sequences(pa.array(texts))[0], return_counts=True)
        fitted.append(language.LanguageModel.fit(codes, counts))
    models = language.LanguageModels(list(taught), fitted)
    texts = [speech(9, SOUNDS["bb"], 20), " 12 then,  Über", "ing", speech(10, SOUNDS["cc"], 20) + " ж 1", "the"]
    found, letters = models.entropies(pa.array(texts))
    for row, text in zip(found, texts):
        assert row == pytest.approx([plain_entropy(each, text) for each in taught.values()], rel=1e-4)
    assert letters.tolist() == [sum(x.isalpha() for x in text) for text in texts]
    context = codes[5] >> np.uint64(16) << np.uint64(16)
    total = np.exp(fitted[2].score(language.ORDER, context + np.arange(1 << 16, dtype=np.uint64)).astype(float)).sum()
    assert total == pytest.approx(1, abs=1e-3)


def test_models_of_a_hundred_languages_hold_what_was_learned_only(spark):
    """Each made-up language has sounds of its own; models grow with the sequences, not with sequences times languages."""
    rng = random.Random(6)
    sounds = {f"l{number:02d}": ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=2)) for _ in range(5)] for number in range(100)}
    rows = [(5 * number + copy, speech(copy, own, 50), name) for number, (name, own) in enumerate(sounds.items()) for copy in range(5)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = language.train(labelled)
    learned = sum(len(set(language.sequences(pa.array([text]))[0].tolist())) for _, text, _ in rows)
    held = sum(len(keys) for model in models.models for keys in model.keys.values())
    assert held <= language.ORDER * learned
    found = models.predict(pa.array([speech(77, own, 50) for own in sounds.values()]))
    assert found["lang_pred"].tolist() == list(sounds)
    twice = language.identify(labelled.union(labelled), models).groupBy("doc_id", "lang_pred", "score").count()
    assert {row["count"] for row in twice.collect()} == {2} and twice.count() == len(rows)


# The addresses and numbers below are made up for the tests.
MENTIONS = "Mail jo.doe@mail.example.com or call +1 (555) 555-0100, card 4539 1488 0343 6467, host 10.0.0.1."


def test_patterns_find_each_kind():
    found = [(personal_data.KINDS[kind], MENTIONS[start:end]) for kind, start, end in personal_data.pattern_spans(MENTIONS)]
    expected = [("email", "jo.doe@mail.example.com"), ("ip", "10.0.0.1"), ("card", "4539 1488 0343 6467"), ("phone", "+1 (555) 555-0100")]
    assert found == expected
    for text in ("1" * 200_000, "a@" * 100_000, "1." * 100_000, "+" * 100_000):
        assert personal_data.pattern_spans(text) == [] or set(text) == {"1", "."}


def plain_spans(text: str) -> list[str]:
    """Matches of each kind's pattern from left to right, less those that fail its condition."""

    def luhn(digits):
        doubled = [2 * int(x) if place % 2 else int(x) for place, x in enumerate(reversed(digits))]
        return sum(x - 9 if x > 9 else x for x in doubled) % 10 == 0

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match, digits: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda match, digits: all(int(part) <= 255 for part in match.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda match, digits: 13 <= len(digits) <= 19 and luhn(digits)),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match, digits: 9 <= len(digits) <= 15),
    }
    found = []
    for kind, (pattern, fits) in kinds.items():
        matches = [match for match in re.finditer(pattern, text) if fits(match[0], re.sub("[^0-9]", "", match[0]))]
        found += [f"{kind}:{match.start()}:{match.end()}" for match in matches]
    return found


def test_counts_and_digests_against_plain_patterns(spark):
    """Made-up scraps, many of them nearly personal data, joined at random; every row is there twice."""
    rng = random.Random(12)
    scraps = ["a.b@c-d.org", "x@y", "@", "é", "\U0001f600", "10.0.0.1", "300.1.1.1", "1.2.3", "4539 1488 0343 6467", "4539-1488-0343-6468"]
    scraps += ["+1 (555) 555-0100", "+44", "7", "12 ", ".", "-", " ", " ", "word", "\n", "+", "0.0.0.0.0"]
    rows = [(number, "".join(rng.choices(scraps, k=rng.randint(0, 12)))) for number in range(1500)] + [(5000, None)]
    table = spark.createDataFrame(rows * 2, "doc_id long, text string")
    found = defaultdict(list)
    for row in personal_data.personal_data(table, None).collect():
        found[row.doc_id].append(tuple(row)[1:])
    for doc_id, text in rows:
        spans = plain_spans(text or "")
        counts = [sum(span.startswith(kind) for span in spans) for kind in ("email", "ip", "card", "phone")]
        joined = ",".join(spans)
        assert found[doc_id] == 2 * [(*counts, hashlib.sha256(joined.encode()).hexdigest(), joined)], text


def test_repeated_mentions_are_found_without_their_pattern(spark, docs, no_docs):
    rows = [(n, f"in {1900 + n} call +1 (555) 555-{n:04d} or write, then call +1 (555) 555-{n:04d} by {1900 + n} in room {n % 90}") for n in range(300)]
    field = personal_data.train(spark.createDataFrame(rows, "doc_id long, text string"))
    text = "reach +1 (555) 555-0100 at noon " + "or later " * 50 + "on 555-0100 again, room 12"
    base, every = personal_data.find_spans(pa.array([text]), field)[0]
    assert [text[start:end] for _, start, end in base] == ["+1 (555) 555-0100"]
    assert [text[start:end] for _, start, end in every] == ["+1 (555) 555-0100", "555-0100"]
    assert personal_data.redacted(text, every).count("[phone]") == 2
    assert personal_data.personal_data(docs, field).count() == docs.count()
    assert personal_data.redact(docs, field).exceptAll(docs).count() == 0
    assert personal_data.train(no_docs) is None and personal_data.redact(no_docs, None).count() == 0


def test_neighbours_against_all_products(spark):
    rng = np.random.default_rng(1)
    vectors = np.round(rng.standard_normal((600, 8)), 1) * rng.uniform(0.5, 2, (600, 1))
    vectors[100:160] = vectors[100]  # ties
    rows = [(n, vector.tolist()) for n, vector in enumerate(vectors)]
    odd = [(900, None), (901, []), (902, [0.0] * 8), (903, [float("nan")] * 8), (904, [None] + [1.0] * 7), (905, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"), count=10).collect()
    hits = 0
    for query in range(0, 600, 20):
        products = np.add.reduce(vectors * vectors[query], axis=1)
        products[query] = -np.inf
        best = np.lexsort((np.arange(600), -products))[:10].tolist()
        own = sorted((row.rank, row.vec_id, row.score) for row in found if row.query_id == query)
        assert [row[0] for row in own] == list(range(1, 11))
        assert all(score == products[other] for _, other, score in own)
        hits += len({row[1] for row in own} & set(best))
    assert hits >= 0.95 * 300 and len(found) == 300
    assert neighbours.nearest_neighbours(table.limit(0), table).count() == 0


def test_neighbours_of_a_table_loaded_twice(spark):
    rng = np.random.default_rng(4)
    rows = [(number, rng.standard_normal(6).tolist()) for number in range(150)]
    once = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    twice = once.union(once)
    found = [sorted(map(tuple, neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"), count=10).collect())) for table in (once, twice)]
    assert found[0] == found[1] and len(found[0]) == 80


def test_cells_are_copied_for_their_own_queries_only(spark):
    """A cell that few queries reach is sent once, however many queries there are."""
    wanted = spark.range(neighbours.QUERY_ROWS * 40).selectExpr("id", "if(id < 5, 1, 2) as cell")
    assert dict(map(tuple, neighbours.query_groups(wanted).collect())) == {1: 1, 2: 3}


def test_pipeline_stages_keep_the_columns(spark, docs, no_docs):
    columns = docs.select("doc_id", "text", "lang", "source")
    for table in (columns, no_docs.select(columns.columns)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            table = stage(spark, table, "")
            assert table.columns == columns.columns
        assert (corpus_pipeline.STAGES[-1][1](spark, table, "").count() > 0) == (table.count() > 0)


def test_language_arrays_stay_small_on_large_batches():
    # Made-up text, 8 MB in one batch.
    batch = pa.RecordBatch.from_pydict({"text": ["lorem ipsum dolor sit amet " * 75] * 4000})
    language.sequences(batch.column("text").slice(0, 1))
    tracemalloc.start()
    for part in slices(batch):
        language.sequences(part.column("text"))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100 << 20
