"""Each operator against a plain version of its definition, on small documents with odd rows."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bucketscope.llm import fingerprints, mixing, packing, repeats, scoring, similar, token_files
from bucketscope.llm.components import components
from bucketscope.llm.words import mix

from invented_text import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def token_ids(texts):
    tokenizer = Tokenizer.from_file(packing.vocabulary())
    return {7 * n: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1] for n, text in enumerate(texts)}


def checksum(ids) -> int:
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def test_packing_keeps_every_token_once(docs, no_docs, texts):
    pieces = packing.pack(docs, packing.vocabulary(), max_tokens=256).collect()
    own = defaultdict(list)
    for piece in pieces:
        assert piece.length == 1 << piece.bucket <= 256 and piece.offset == 0
        assert piece.ids_crc32 == checksum(piece.ids)
        own[piece.doc_id].append(piece)
    assert len({piece.sequence_id for piece in pieces}) == len(pieces)
    for doc_id, ids in token_ids(texts).items():
        joined = sorted(own[doc_id], key=lambda piece: piece.start)
        assert [i for piece in joined for i in piece.ids] == ids
        assert {piece.doc_tokens for piece in joined} == {len(ids)}
    assert packing.pack(no_docs, packing.vocabulary()).count() == 0
    with pytest.raises(ValueError):
        packing.pack(docs, packing.vocabulary(), max_tokens=1000)


def test_token_files_return_what_was_written(docs, no_docs, texts, workdir):
    files = token_files.write_token_files(docs, f"file://{workdir}", packing.vocabulary(), parts=3)
    found = token_files.read_token_files(files).orderBy("doc_id").collect()
    start = 0
    for row, (doc_id, ids) in zip(found, token_ids(texts).items(), strict=True):
        assert (row.doc_id, row.start, row.n_tokens, row.ids) == (doc_id, start, len(ids), ids)
        assert row.ids_crc32 == checksum(ids)
        start += len(ids)
    empty = token_files.write_token_files(no_docs, f"file://{workdir}", packing.vocabulary())
    assert token_files.read_token_files(empty).count() == 0


def test_token_file_reader_finds_one_document_and_damage(workdir):
    path = f"{workdir}/some.tok"
    with open(path, "wb") as stream:
        writer = token_files.TokenFileWriter(stream, frame_ids=10)
        for doc_id in range(20):
            writer.add(doc_id, np.arange(doc_id))
        writer.finish()
    data = open(path, "rb").read()
    with open(path, "rb") as stream:
        reader = token_files.TokenFileReader(stream, len(data))
        assert len(reader.frames) > 5 and reader.document(13).tolist() == list(range(13))
    with open(path, "wb") as stream:
        stream.write(data[:-20] + bytes([data[-20] ^ 1]) + data[-19:])
    with open(path, "rb") as stream, pytest.raises(ValueError):
        token_files.TokenFileReader(stream, len(data))


def test_repeated_passages_are_removed(docs, no_docs, texts):
    found = {row.doc_id: row for row in repeats.remove_repeats(docs).collect()}
    first: dict[str, int] = {}
    removed = 0
    for number, text in enumerate(texts):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for start in range(len(words) - 49):
            if first.setdefault(" ".join(words[start : start + 50]), number) < number:
                gone[start : start + 50] = [True] * 50
        row = found[7 * number]
        assert (row.n_words, row.n_removed) == (len(words), sum(gone))
        assert row.text == " ".join(word for word, out in zip(words, gone) if not out)
        removed += sum(gone)
    assert removed > 600 and len(found) == len(texts)
    assert repeats.remove_repeats(no_docs).count() == 0


def test_no_frequent_word_fills_a_bucket():
    """Every other word is one of ten; whichever has the lowest hash, few windows share a minimiser."""
    rng = np.random.default_rng(1)
    words = np.where(rng.random(50_000) < 0.5, mix(rng.integers(0, 10, 50_000)), mix(rng.integers(10, 10_000, 50_000)))
    counts = np.unique(repeats.minimisers(words, 50, np.zeros(0, dtype=np.uint64)), return_counts=True)[1]
    assert counts.sum() == len(words) - 49 and counts.max() < 0.01 * len(words)


def test_no_common_phrase_fills_a_bucket():
    """A phrase that stands in every text decides for no window that holds another one."""
    rng = np.random.default_rng(2)
    words = mix(rng.integers(0, 1 << 40, 50_000))
    words[np.arange(0, 50_000, 40)[:, None] + np.arange(5)] = mix(np.arange(5))
    common = repeats.phrase_hashes(mix(np.arange(5)), 50)
    counts = np.unique(repeats.minimisers(words, 50, common), return_counts=True)[1]
    assert counts.max() < 100


def test_repeats_of_a_table_loaded_twice_with_a_common_phrase(spark, texts):
    phrase = " one phrase that stands everywhere "
    rows = [(number, f"{prose(number, 60)}{phrase}{text}{phrase}{prose(-1 - number, 60)}") for number, text in enumerate(texts)]
    once = spark.createDataFrame(rows, "doc_id long, text string")
    found = [sorted(map(tuple, repeats.remove_repeats(docs, bucket_bytes=size).collect())) for docs, size in ((once, 1 << 20), (once.union(once), 500))]
    assert found[1] == sorted(found[0] * 2) and sum(row[3] for row in found[0]) > 600


def test_fingerprints_tell_edited_texts_from_others(docs, no_docs, texts):
    found = {row.doc_id: row for row in fingerprints.fingerprints(docs, parts=4).collect()}
    plain = [text or "" for text in texts]
    for number, text in enumerate(plain):
        half = len(text) // 2
        edited = text[: len(text) - half] + plain[(number + 1) % len(plain)][:half]
        row = found[7 * number]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert row.fingerprint == fingerprints.PrefixHashes(text).fingerprint()
        same = next((place for place, (a, b) in enumerate(zip(text, edited)) if a != b), min(len(text), len(edited)))
        assert row.edited_from == same
    assert len({row.fingerprint for row in found.values()}) == len(set(plain))
    assert 0.2 < found[7 * 9].near_edited < 0.8 and found[7 * 9].near_next < 0.1
    assert fingerprints.fingerprints(no_docs).count() == 0


def test_spans_are_equal_if_their_hashes_are():
    text = "abcabcabdabc"
    hashes = fingerprints.PrefixHashes(text)
    for one in range(len(text)):
        for two in range(len(text)):
            for length in range(1, len(text) - max(one, two) + 1):
                same = text[one : one + length] == text[two : two + length]
                assert (hashes.span(one, one + length) == hashes.span(two, two + length)) == same
    assert hashes.extension(0, hashes, 3) == 5


def test_similar_documents_match_all_pairs(docs, no_docs, texts):
    sets = {}
    for number, text in enumerate(texts):
        words = WORD.findall(text or "")
        if words:
            sets[7 * number] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
    links, classes = Counter(), {7 * number: 7 * number for number in range(len(texts))}
    for one in sorted(sets):
        for two in sorted(sets):
            if one < two and len(sets[one] & sets[two]) >= 0.8 * len(sets[one] | sets[two]):
                links.update((one, two))
                classes[two] = min(classes[two], classes[one])
    found = {row.doc_id: (row.class_id, row.links) for row in similar.similar_documents(docs).collect()}
    assert found == {doc_id: (classes[doc_id], links[doc_id]) for doc_id in classes}
    assert links[7 * 5] == 2
    assert similar.similar_documents(no_docs).count() == 0
    assert similar.keep_one_of_each(docs).count() == len(texts) - 2


def test_similar_documents_of_one_large_group(spark):
    """More near copies than one block holds: every link is counted, though no pair is written out."""
    words = [f"w{number}" for number in range(60)]
    rows = [(number, " ".join([*words, f"tail{number}"])) for number in range(700)]
    found = similar.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(row.class_id, row.links) for row in found} == {(0, 699)} and len(found) == 700


def test_similar_documents_of_a_corpus_loaded_twice(spark):
    rows = []
    for number in range(0, 40, 2):
        text = " ".join(f"w{number}x{place}" for place in range(80))
        rows += [(number, text), (number + 1, text + " end")]
    twice = spark.createDataFrame([*rows, *rows, (50, None), (50, None)], "doc_id long, text string")
    found = sorted(map(tuple, similar.similar_documents(twice).collect()))
    assert found == [*((number, number // 2 * 2, 1) for number in range(40)), (50, 50, 0)]
    assert sorted(row.doc_id for row in similar.keep_one_of_each(twice).collect()) == [*range(0, 40, 2), 50]


def test_components_of_chains_and_stars(spark):
    links = [(n, n + 1) for n in range(100, 160)] + [(1, n) for n in range(2, 50)] + [(70, 60)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    expected = {n: 100 for n in range(100, 161)} | {n: 1 for n in range(1, 50)} | {60: 60, 70: 60}
    assert found == expected


def test_scores_match_counts_over_all_documents(docs, no_docs, texts):
    words = [WORD.findall(text or "") for text in texts]
    counts = Counter(tuple(w[end - size : end]) for w in words for end in range(1, len(w) + 1) for size in range(4) if end >= size)
    found = {row.doc_id: row for row in scoring.score_documents(docs).collect()}
    for number, own in enumerate(words):
        total = 0.0
        for end in range(1, len(own) + 1):
            factor = 1.0
            for size in range(min(3, end), 0, -1):
                gram = tuple(own[end - size : end])
                if counts[gram] > 1:
                    total += math.log(factor * (counts[gram] - 1) / (counts[gram[:-1]] - 1))
                    break
                factor *= 0.4
            else:
                total += math.log(factor / counts[()])
        row = found[7 * number]
        assert row.n_words == len(own) and row.log_score == pytest.approx(total, abs=1e-6)
        assert (row.mean_log_score is None) == (not own)
    assert scoring.score_documents(no_docs).count() == 0


def test_mixing_repeats_small_sources_up_to_the_limit(spark, docs, no_docs):
    rows = [(n, "a b c", source) for source, first, count in (("large", 0, 3000), ("small", 3000, 600), (None, 4000, 900)) for n in range(first, first + count)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_repeats=2.5)
    counts = {row.source: (row.copies, row.docs) for row in mixed.selectExpr("source", "doc_id").groupBy("source").agg({"*": "count", "doc_id": "approx_count_distinct"}).toDF("source", "copies", "docs").collect()}
    exponent = 1 - math.log(2.5) / math.log(5)
    assert counts["large"][0] == 3000
    assert counts["small"][0] == pytest.approx(1500, abs=2)
    assert counts[None][0] == pytest.approx(900 * (900 / 3000) ** (exponent - 1), abs=2)
    assert mixed.select("doc_id").distinct().count() == 4500
    odd = mixing.mix_sources(docs)
    assert odd.select("doc_id").distinct().count() == docs.count() and set(docs.columns) < set(odd.columns)
    assert mixing.mix_sources(no_docs).count() == 0


def test_mixing_against_a_plain_permutation(spark):
    """Each source is passed over in one fixed order until its budget is used up; some rows are there twice."""
    rng = random.Random(21)
    sizes = {"a": 400, "b": 90, "c": 25, None: 160}
    rows = [(source, "w " * rng.randint(0, 60)) for source, count in sizes.items() for _ in range(count)]
    rows = [(number, text, source) for number, (source, text) in enumerate(rows)]
    rows += rows[::7]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    places = {row.doc_id: row.place % 2**64 for row in table.select("doc_id", F.xxhash64("doc_id", F.lit(3)).alias("place")).collect()}
    tokens = Counter()
    for _, text, source in rows:
        tokens[source] += len(text.split())
    largest, smallest = max(tokens.values()), min(tokens.values())
    exponent = max(0, 1 - math.log(2.5) / math.log(largest / smallest))
    want = Counter()
    for source, total in tokens.items():
        passes, part = divmod((total / largest) ** (exponent - 1) + 1e-7, 1)
        used, own = 0, sorted((row for row in rows if row[2] == source), key=lambda row: places[row[0]])
        for doc_id, same in itertools.groupby(own, key=lambda row: row[0]):
            same = list(same)
            used += sum(len(text.split()) for _, text, _ in same)
            want[doc_id] = len(same) * int(passes + (used <= part * total))
    found = Counter(row.doc_id for row in mixing.mix_sources(table, max_repeats=2.5, seed=3).collect())
    assert found == want


def test_mixing_exponent_meets_an_entropy(spark):
    sources = spark.createDataFrame([("a", 900), ("b", 90), ("c", 10)], "source string, tokens long")
    exponent = mixing.mixing_exponent(sources, entropy=1.0)
    weights = np.array([900, 90, 10.0]) ** exponent
    weights /= weights.sum()
    assert -(weights * np.log(weights)).sum() == pytest.approx(1.0, abs=1e-4)
