"""Token counts, source divergence and centroid clusters against plain loops over small tables
made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerlens.llm import pivot_clusters, source_divergence, token_counts


def _path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


TEXTS = ["", " ", "one", "It's  two WORDS\n\nhere 1234 . ", "naïve Ωmega ΣΑΣ 東京 タワー é x", "a<|endoftext|>b <|startoftext|> c",
         "<|ENDOFTEXT|>", "word " * 5000, "x" * 30_000, "tab\tand blank \u0085 end", "don't stop 'll 12 3", "🙂🙂 fine 🙂"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_equal_the_tokenizers_library(name):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(_path(name))
    want = [len(plain.encode(text, add_special_tokens=False).ids) for text in TEXTS]
    assert token_counts.count_tokens(TEXTS, _path(name)).tolist() == want
    assert token_counts.count_tokens(TEXTS, _path(name), piece_chars=7, batch_bytes=40).tolist() == want


def test_counts_equal_the_sentencepiece_library():
    from sentencepiece import SentencePieceProcessor
    path = _path("piece_bpe_32k.model")
    plain = SentencePieceProcessor(model_file=path)
    want = [len(plain.encode(text)) for text in TEXTS]
    assert token_counts.count_tokens(TEXTS, path, piece_chars=7, batch_bytes=40).tolist() == want


def test_token_count_rows(spark):
    rows = [(1, "Hello World", 9), (1, "Hello World", 9), (2, None, 9), (3, "", 9), (4, "é " * 3000, 9)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    found = token_counts.with_token_counts(documents, _path("word_bpe_49k.json")).collect()
    assert sorted(map(tuple, found)) == [(1, 11, 2, False), (1, 11, 2, False), (2, 0, 0, False), (3, 0, 0, False),
                                         (4, 9000, 3000, True)]
    assert token_counts.with_token_counts(documents.limit(0), _path("word_bpe_49k.json")).count() == 0


def _divergence_by_loops(rows, min_documents, top_terms):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = set()
    for lang, found in documents.items():
        kept = [t for t, n in found.items() if n >= min_documents]
        own = {s: c for (at, s), c in counts.items() if at == lang}

        def shares(counter):
            total = sum(counter[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (counter[t] + 5) // total for t in kept}
        language = shares(sum(own.values(), Counter()))
        share = {s: shares(c) for s, c in own.items()}
        for source in own:
            pairs = [(-sum(abs(share[source][t] - share[s][t]) for t in kept), s.encode()) for s in own if s != source]
            terms = [(language[t] - share[source][t], t.encode()) for t in kept
                     if own[source][t] and share[source][t] > language[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top_terms)):
                out |= {(lang, source, part, item.decode(), -value, rank + 1)
                        for rank, (value, item) in enumerate(sorted(items)[:most])}
    return out


def test_divergence_equals_plain_loops(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "BLOCK_CELLS", 12)
    chooser = random.Random(4)
    words = ["the", "The", "café", "Éa", "x9y", "東京", "über-all", "rare", "b_c", "zebra"]
    rows = [(chooser.choice(["en", "de"]), chooser.choice(["a", "b", "b", "b", "ç", None]),
             " ".join(chooser.choices(words, k=chooser.randint(0, 9)))) for _ in range(120)]
    rows += [("en", "empty", None), ("en", "hot", "the " * 5000), (None, None, "alone"), ("few", "p", "one two"), ("few", "q", "two")]
    rows += rows[:7]
    documents = spark.createDataFrame([(*row, 1, "v") for row in rows], "lang string, source string, text string, count int, term string")
    found = source_divergence.source_divergence(documents.repartition(5), min_documents=9, top_terms=3).collect()
    want = _divergence_by_loops(rows, 9, 3)
    assert len(found) == len(want) and set(map(tuple, found)) == want
    assert source_divergence.source_divergence(documents.limit(0)).count() == 0


def test_shares_of_very_large_counts_are_exact(spark):
    count, total, terms = 8 * 10**11 + 7, 16 * 10**12 + 11, 3_000_001
    row = spark.createDataFrame([(count, total, terms)], "count long, total long, terms long")
    assert row.select(source_divergence._share("count", "total")).first()[0] == 1 + 10**9 * (count + 5) // (total + 5 * terms)


def _clusters_by_loops(vectors, clusters, rounds):
    order = sorted(vectors, key=lambda v: (hashlib.sha256(f"3:{v[0]}".encode()).hexdigest(), v[1]))
    centroids = [list(v) for _, v in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))
    for _ in range(rounds):
        own = defaultdict(list)
        for _, v in vectors:
            own[nearest(v)[1]].append(v)
        for i, members in own.items():
            centroids[i] = [sum(column) // len(members) for column in zip(*members)]
    found = [(vec_id, *reversed(nearest(v))) for vec_id, v in vectors]
    inertia = Counter()
    for _, cluster, distance in found:
        inertia[cluster] += distance
    return sorted((vec_id, cluster, distance, inertia[cluster], sum(inertia.values()),
                   hashlib.sha256(",".join(map(str, centroids[cluster])).encode()).hexdigest()) for vec_id, cluster, distance in found)


@pytest.mark.parametrize("number", [3, 150])
def test_clusters_equal_plain_loops(spark, number):
    source = np.random.default_rng(number)
    centres = source.normal(size=(5, 4))
    vectors = [(i, (centres[i % 5] + 0.3 * source.normal(size=4)).tolist()) for i in range(number)]
    vectors += [vectors[0], (900, [0.0] * 4), (901, [0.0] * 4), (902, [-0.0001, 0.5, 100000.0, 0.25])]
    odd = [(903, None), (904, [1.0] * 3), (905, [1.0, None, 1.0, 1.0]), (906, [float("nan"), 1.0, 1.0, 1.0]),
           (907, [float("inf"), 1.0, 1.0, 1.0]), (908, [1e30, 1.0, 1.0, 1.0]), (909, [])]
    table = spark.createDataFrame([(*v, 5) for v in vectors + odd], "vec_id long, embedding array<double>, cluster int")
    whole = [(i, tuple(int(np.floor(1024 * x)) for x in v)) for i, v in vectors]
    found = pivot_clusters.cluster_vectors(table.repartition(3), dimensions=4).collect()
    assert sorted(map(tuple, found)) == _clusters_by_loops(whole, 8, 10)


def test_clusters_of_nothing(spark):
    table = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert pivot_clusters.cluster_vectors(table).count() == 0
