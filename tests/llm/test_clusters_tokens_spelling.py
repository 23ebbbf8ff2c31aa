"""Clustering, chunked encoding and spelling variants against plain versions.

All texts, vectors and deliberately broken values are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tamerlake.llm import centroids, chunk_encoding, jobs, spelling
from tamerlake.llm.token_files import PieceIds

SPACES = [*" " * 8, "\n", "\n", *"\t\r\x0b\x0c\x1c\x85\xa0  　​\0"]
PARTS = ["a", "word", " the", "'s", "12", "é", "ß", "語", "!", "...", "<|endoftext|>", "x" * 40]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts(count, length, seed):
    draw = random.Random(seed)
    return ["".join(draw.choices(SPACES + PARTS, k=draw.randint(0, length))) for _ in range(count)]


# ------------------------------------------------------------------ clustering
def plain_clusters(rows, count, rounds, scale=1024, seed=3):
    kept = [(i, [math.floor(scale * float(np.float32(x))) for x in v]) for i, v in rows]
    kept.sort(key=lambda row: hashlib.sha256(f"{seed}:{row[0]}".encode()).hexdigest())
    centres = [v for _, v in kept[:count]]
    distance = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min(range(len(centres)), key=lambda c: (distance(v, centres[c]), c))
    for _ in range(rounds):
        members = [[] for _ in centres]
        for _, v in kept:
            members[nearest(v)].append(v)
        centres = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centres)]
    return {i: (nearest(v), distance(v, centres[nearest(v)])) for i, v in kept}, centres


def test_clusters_match_the_plain_version_on_odd_vectors(spark):
    draw = np.random.default_rng(2)
    rows = [(i, (draw.normal(size=6) + 3 * (i % 4)).tolist()) for i in range(120)]
    rows += [(200 + i, rows[i][1]) for i in range(20)]  # the same vector under other ids
    rows += [(300 + i, [float(i % 2)] * 6) for i in range(9)]  # ties
    broken = [
        (900, None), (901, []), (902, [1.0] * 5), (903, [1.0] * 7), (904, [1.0] * 5 + [None]),
        (905, [1.0] * 5 + [float("nan")]), (906, [1.0] * 5 + [float("inf")]), (907, [1e30] * 6),
    ]
    vectors = spark.createDataFrame(
        [(i, v, "x", 1) for i, v in [*rows, *broken]], "vec_id long, embedding array<float>, cluster string, id int"
    ).repartition(5)
    fitted = centroids.fit_centroids(vectors, count=5, dimensions=6, rounds=4)
    want, centres = plain_clusters(rows, 5, 4)
    assert fitted.tolist() == centres
    got = centroids.cluster_vectors(vectors, fitted).collect()
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in got} == want
    assert {r["inertia"] for r in got} == {sum(d for _, d in want.values())}
    for r in got:
        assert r["cluster_inertia"] == sum(d for c, d in want.values() if c == r["cluster"])
        assert r["centroid"] == centres[r["cluster"]]


def test_no_usable_vectors_give_no_clusters(spark):
    none = spark.createDataFrame([(1, None), (2, [1.0])], "vec_id long, embedding array<float>")
    for vectors in (none, none.limit(0)):
        fitted = centroids.fit_centroids(vectors)
        assert len(fitted) == 0
        assert centroids.cluster_vectors(vectors, fitted).count() == 0


# -------------------------------------------------------------------- encoding
def test_pieces_give_the_ids_of_one_plain_call(tokenizer):
    plain, pieces = Tokenizer.from_file(tokenizer), PieceIds(tokenizer)
    for text in odd_texts(20_000, 12, seed=1):
        got = np.frombuffer(pieces.of_text(text), np.uint16).tolist()
        assert got == plain.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("cut_bits", [1, 3, 11])
def test_joined_chunks_give_the_ids_of_one_plain_call(tokenizer, monkeypatch, cut_bits):
    monkeypatch.setattr(chunk_encoding, "CUT_BITS", cut_bits)
    plain, chunks = Tokenizer.from_file(tokenizer), chunk_encoding.ChunkIds(PieceIds(tokenizer))
    for text in odd_texts(4_000, 60, seed=cut_bits):
        assert "".join(chunk_encoding.content_chunks(text)) == text
        got = np.frombuffer(chunks.of_text(text), np.uint16).tolist()
        assert got == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_shared_passages_are_cut_alike():
    passage = "".join(random.Random(3).choices("abcdefgh ", k=40_000))
    one, two = (set(chunk_encoding.content_chunks(start + passage)) for start in ("x", "something else "))
    assert len(one & two) >= len(one) - 2 > 5


def test_encoded_documents_decode_to_themselves(spark, tokenizer):
    texts = [None, "", " ", "é" * 5000, "word " * 9000, *odd_texts(30, 40, seed=9)]
    rows = [(None if i == 7 else i // 2, text, "x") for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    got = chunk_encoding.encode_and_decode(documents, tokenizer).collect()
    plain = Tokenizer.from_file(tokenizer)
    want = [(doc, plain.encode(text or "", add_special_tokens=False).ids, text or "") for doc, text, _ in rows]
    order = lambda row: (row[2], row[0] is None, row[0] or 0)
    assert sorted(map(tuple, got), key=order) == sorted(want, key=order)
    assert chunk_encoding.encode_and_decode(documents.limit(0), tokenizer).count() == 0


def test_digests_are_those_of_the_plain_tokenizer(spark, tokenizer, tmp_path):
    sha256 = lambda text: hashlib.sha256(text.encode()).hexdigest()
    texts = dict(enumerate([None, "", *odd_texts(20, 30, seed=4)]))
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    plain = Tokenizer.from_file(tokenizer)
    for r in jobs.encoded_texts(spark, str(tmp_path)).collect():
        text = texts[r["doc_id"]] or ""
        ids = plain.encode(text, add_special_tokens=False).ids
        assert tuple(r)[1:] == (len(ids), sha256(",".join(map(str, ids))), sha256(text))


# -------------------------------------------------------------------- spelling
def plain_variants(texts, min_length=5, min_count=3):
    counts = Counter()
    for text in texts:
        counts.update(re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    words = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    out, forms = {}, {}
    for word, n in words.items():
        around = sorted((-words[x], x) for x in words if near(word, x))
        if around and -around[0][0] >= 2 * n:
            forms[word] = around[0][1]
        out[word] = (forms.get(word), n, len(around), words.get(forms.get(word)))
    for word, (form, *others) in out.items():
        root = word
        while root in forms:
            root = forms[root]
        out[word] = (form, root, *others)
    return out


@pytest.mark.parametrize("tile_letters", [64, 1 << 15])
def test_spelling_variants_match_the_plain_version(spark, monkeypatch, tile_letters):
    monkeypatch.setattr(spelling, "TILE_LETTERS", tile_letters)
    draw = random.Random(5)
    words = ["".join(draw.choices("abé", k=draw.randint(4, 8))) for _ in range(150)] + ["ÿ" * 300, "ÿ" * 301, "ab" * 70]
    texts = [" ".join(draw.choices(words, weights=[1 + i % 40 for i in range(len(words))], k=200)) for _ in range(15)]
    texts += [None, "", "   ", "ABABA, ababa! 12ababa34 ÉÉÉÉÉ ééééé×÷"] * 3
    documents = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int").repartition(4)
    got = {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(documents).collect()}
    want = plain_variants(texts)
    assert sum(form is not None for form, *_ in want.values()) > 10
    assert got == want


def test_forms_are_followed_to_the_last(spark):
    chain = [(f"w{i:02}", f"w{i + 1:02}") for i in range(20)]
    got = dict(map(tuple, spelling.last_forms(spark.createDataFrame(chain, "word string, form string")).collect()))
    assert got == {word: "w20" for word, _ in chain}


def test_no_words_have_no_variants(spark):
    for texts in ([(None,), ("ab cd",)], []):
        assert spelling.spelling_variants(spark.createDataFrame(texts, "text string")).count() == 0
