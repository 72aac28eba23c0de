"""Corpus operators on small tables built here, against brute force, exact round trips or
held-out labels.  All texts are made up for the tests."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm import (decontaminate, host_reputation, packed_words, packing, page_text, quality_trees,
                            sentence_spans, shingle_join, token_files, toxicity, vector_links)
from ledgerlens.llm.components import connected_components
from ledgerlens.llm.tokens import vocabulary_path

DOCUMENTS = "doc_id long, text string, place int, spans string"


def _words(seed, number, letters="abcdefghij"):
    source = random.Random(seed)
    return ["".join(source.choices(letters, k=source.randint(2, 8))) for _ in range(number)]


def _prose(seed, number):
    words = _words(seed, number)
    return ". ".join(" ".join(words[i:i + 9]) for i in range(0, number, 9)) + "."


def _documents(spark, texts):
    """A table with two more columns, whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, 7, "x") for i, text in enumerate(texts)], DOCUMENTS)


def _sets(texts):
    found = []
    for text in texts:
        words = (text or "").lower().split()
        found.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    return found


def _smallest_reachable(number, links):
    label = list(range(number))
    for _ in range(number):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (3, 2), (300, 300)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {r["node"]: r["component"] for r in found} == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 120)}
    assert len(found) == 61


def test_similar_documents_equal_brute_force(spark):
    base, source = _words(1, 120), random.Random(2)
    texts = [None, "", " \n ", "one two", "One  TWO", " ".join(base)]
    for changes in (1, 1, 2, 2, 3, 4, 5, 6, 8, 12):
        copy = list(base)
        for place in source.sample(range(120), changes):
            copy[place] = f"new{source.random()}"
        texts += [" ".join(copy)] * (1 + changes % 2)
    texts += [" ".join(_words(s, 60)) for s in range(10, 16)]
    sets = _sets(texts)
    links = [(a, b) for a in range(len(texts)) for b in range(a) if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    found = {r["doc_id"]: r for r in shingle_join.similar_documents(_documents(spark, texts)).collect()}
    assert [found[i]["component_id"] for i in range(len(texts))] == _smallest_reachable(len(texts), links)
    assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert shingle_join.similar_documents(_documents(spark, [])).count() == 0


def test_decontamination_equals_brute_force(spark):
    items = [" ".join(_words(s, n)) for s, n in ((50, 12), (51, 40), (52, 5), (53, 3))] + [None, "", " "]
    long_text = " ".join(_words(60, 5000))
    altered = items[1].split()
    altered[-1] = "other"
    half = " ".join(items[1].split()[:20])
    texts = [long_text, f"{long_text} {items[0].upper()} {long_text}", " ".join(altered), f"a b {half} c", items[3],
             f"x {items[3]} y", None, "", f"{items[2]} {items[2]} {items[0]}"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    documents = _documents(spark, texts)
    want = {(d, i) for d, own in enumerate(_sets(texts)) for i, item in enumerate(_sets(items))
            if item and len(item & own) >= 0.8 * len(item)}
    found = decontaminate.contaminated_documents(documents, benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == sorted(want) and len(want) == 5
    clean = decontaminate.without_contaminated(documents, benchmark)
    assert clean.columns == documents.columns
    assert {r["doc_id"] for r in clean.collect()} == set(range(len(texts))) - {d for d, _ in want}
    assert decontaminate.contaminated_documents(documents, benchmark.limit(0)).count() == 0


def test_repeated_passages_stay_where_they_stand_first(spark):
    passage, first, second = _prose(70, 60), _prose(71, 40), _prose(72, 40)
    texts = [None, "", f"{first}\n{passage}\n{second}", f"{_prose(73, 30)}\n{passage}\nEnd.", first, "Short. Short. Short.",
             "no end " * 3000]
    documents = _documents(spark, texts)
    found = {r["doc_id"]: r for r in sentence_spans.without_repeats(documents).collect()}
    assert [found[i]["text"] for i in (0, 1, 2, 5)] == [texts[i] for i in (0, 1, 2, 5)]
    assert found[3]["text"] == f"{_prose(73, 30)}\nEnd." and found[4]["text"] == ""
    assert found[6]["removed_sentences"] > 0 and found[2]["place"] == 7 and found[2]["spans"] == "x"
    assert sentence_spans.without_repeats(_documents(spark, [])).count() == 0


def test_repeated_passages_equal_brute_force(spark):
    """Every run of at least two sentences and 15 words that stood earlier is looked up whole."""
    source = random.Random(5)
    pool = [" ".join(_words(seed, 3 + seed % 9)) + "." for seed in range(200, 230)]
    texts = [" ".join(source.choices(pool, k=source.randint(1, 12))) for _ in range(60)]
    seen, want = set(), []
    for text in texts:
        parts = sentence_spans.sentences(text)
        gone = set()
        for start in range(len(parts)):
            for end in range(start + 2, len(parts) + 1):
                run = tuple(" ".join(parts[start:end]).split())
                if len(run) >= 15 and (run, end - start) in seen:
                    gone |= set(range(start, end))
                seen.add((run, end - start))
        want.append("".join(part for i, part in enumerate(parts) if i not in gone))
    documents = _documents(spark, texts).withColumn("removed_sentences", F.lit("own"))
    repeated = documents.union(documents.where("doc_id < 5"))
    found = sentence_spans.without_repeats(repeated)
    assert found.columns == documents.columns
    rows = found.collect()
    assert len(rows) == 65 and all(r["text"] == want[r["doc_id"]] and r["removed_sentences"] == "own" for r in rows)
    assert 10 < sum(a != b for a, b in zip(want, texts)) < 60


def test_repeated_passages_without_sentence_ends(spark):
    passage = _words(74, 60)
    texts = [" ".join(_words(75 + before, before) + passage + _words(95, 30)) for before in (7, 20, 33)]
    for row in sentence_spans.without_repeats(_documents(spark, texts)).collect():
        left = [word for word in row["text"].split() if word in passage]
        assert left == passage if row["doc_id"] == 0 else len(left) < 20


@pytest.mark.parametrize("text", ["", "One.", "  a b.\n\n c! d", "x " * 75, "no space" * 50, "Ends?  \n"])
def test_sentences_join_to_the_text(text):
    assert "".join(sentence_spans.sentences(text)) == text


@pytest.mark.parametrize("largest", [1, 300, 50_000, 2 ** 61, 2 ** 64 - 1])
def test_packed_words_round_trip(largest):
    source = np.random.default_rng(3)
    for length in (0, 1, 61, 4095, 4097, 9000):
        values = source.integers(0, largest, length, dtype=np.uint64, endpoint=True)
        values[source.random(length) < 0.5] = 0
        assert (packed_words.unpack(*packed_words.pack(values), length) == values).all()


ODD_TEXTS = [None, "", "  two  spaces and\ttabs \n\n next ", "it's <|endoftext|> text", "<|endoftext|>",
             "a<|endoftext|><|endoftext|> b  <|endoftext|>\n", "<|endoftext", "é ü　x", _prose(80, 900), "a", "a"]


def _token_ids(text):
    return Tokenizer.from_file(vocabulary_path()).encode(text or "", add_special_tokens=False).ids + [0]


def test_token_files_round_trip(spark, scratch):
    token_files.write_token_files(_documents(spark, ODD_TEXTS).repartition(3), f"{scratch}/tokens", vocabulary_path())
    start = 0
    for text, row in zip(ODD_TEXTS, token_files.read_token_files(spark, f"{scratch}/tokens").orderBy("doc_id").collect()):
        ids = _token_ids(text)
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        start += len(ids)


def test_packing_keeps_every_token_once(spark):
    texts = ODD_TEXTS + [_prose(seed, 20 * seed) for seed in range(1, 40)]
    rows = packing.pack_documents(_documents(spark, texts), vocabulary_path(), capacity=256).collect()
    sequences = {}
    for row in rows:
        ids = np.array(_token_ids(texts[row["doc_id"]]), "<u4")[row["start"]:row["start"] + row["length"]]
        assert zlib.crc32(ids.tobytes()) == row["ids_crc32"] and (row["piece"] == 0 or row["length"] == 256)
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 256
    total = sum(len(_token_ids(text)) for text in texts)
    assert sum(row["length"] for row in rows) == total and len(sequences) <= -(-total // 256) + 2


def test_full_pieces_are_not_grouped(spark, monkeypatch):
    fit = packing.best_two_fit

    def fit_short_ones(lengths, capacity):
        assert len(lengths) <= 2 and lengths.max() < capacity
        return fit(lengths, capacity)

    monkeypatch.setattr(packing, "best_two_fit", fit_short_ones)
    rows = packing.pack_documents(_documents(spark, [_prose(81, 900), "a"]), vocabulary_path(), capacity=64).collect()
    full = [r["sequence_id"] for r in rows if r["length"] == 64]
    assert len(full) > 10 and len(set(full)) == len(full)
    assert not set(full) & {r["sequence_id"] for r in rows if r["length"] < 64}


def test_vector_links_equal_brute_force(spark):
    source = np.random.default_rng(4)
    centres = source.normal(size=(6, 16))
    vectors = [list(map(float, centres[i % 6] + source.normal(size=16) * 0.33)) for i in range(150)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0]]
    table = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r for r in vector_links.near_duplicate_vectors(table, tile_vectors=40).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    links = [*zip(*map(np.ndarray.tolist, np.nonzero(linked))), (155, 156)]
    assert [found[i]["n_links"] for i in range(157)] == [*linked.sum(axis=1), 0, 0, 0, 0, 0, 1, 1]
    assert [found[i]["component_id"] for i in range(157)] == _smallest_reachable(157, links)


def test_pairs_near_the_threshold_are_settled_exactly(spark):
    """Whole-number vectors with cosines of exactly 0.8 and a little beside it; rows that repeat."""
    near = [[4.0, 3.0, 0.0, k / 1000] for k in range(-30, 31)] + [[1.0, 0.0, 0.0, 0.0], [5.0, 0.0, 0.0, 0.0]]
    rows = [*enumerate(near), *enumerate(near), (0, None), (None, near[0]), (70, None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r for r in vector_links.near_duplicate_vectors(table, cosine=0.8, tile_vectors=30).collect()}
    assert len(found) == len(near) + 2
    # Only the vector without a fourth component is as near as that to the first axis.
    assert [found[i]["n_links"] for i in range(63)] == [60 + 2 * (i == 30) for i in range(61)] + [2, 2]
    assert {found[i]["component_id"] for i in range(63)} == {0}
    assert (found[None]["n_links"], found[70]["n_links"], found[70]["component_id"]) == (0, 0, 70)
    assert vector_links.near_duplicate_vectors(table.limit(0)).collect() == []


def test_main_text_of_marked_and_unmarked_pages(spark):
    article = ('<html><head><title>t</title></head><body><nav>Menu</nav><div class="ad">Buy</div><article><h1>Head</h1>'
               "<p>A &amp; <b>b</b>c<br>d<p>e<div class='comments'>no</div></article><footer>f</footer>")
    plain = "<body><div>Home About</div><p>Text {0} of its own</p><p>More {0}</p><div>Imprint of the site</div></body>"
    pages = [("http://a.b/1", article), ("http://a.b/2", article), ("http://c.d/1", plain.format("one")),
             ("http://c.d/2", plain.format("two")), (None, None), ("x", ""), ("http://e.f/", "<p>alone < 5")]
    table = spark.createDataFrame([(i, *page) for i, page in enumerate(pages)], "page_id long, url string, html string")
    rows = page_text.main_texts(table).orderBy("page_id").collect()
    assert [r["text"] for r in rows] == ["Head A & bc d e"] * 2 + ["Text one of its own More one",
                                                                   "Text two of its own More two", "", "", "alone < 5"]
    assert all(r["n_chars"] == len(r["text"]) for r in rows)


def test_urls_by_rule_and_reputation(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow"}
    urls = ["http://www.Example.com/en/1?x#y", "http://m.example.com/en/1", "http://notexample.com/en/1", "http://bad.org/a",
            "http://good.org/a", "http://new.org", None, "no scheme"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = [(f"http://bad.org/{i}", 1) for i in range(60)] + [(f"http://good.org/{i}", 0) for i in range(60)]
    rows = host_reputation.judge_urls(pages, spark.createDataFrame(outcomes + [("http://good.org/", None)], "url string, bad int"),
                                      rules).orderBy("page_id").collect()
    assert [r["rule"] for r in rows] == ["www.example.com/en/", "example.com/en/", "com/"] + [None] * 5
    assert [r["verdict"] for r in rows] == ["allow", "block", "allow", "block", "allow", "allow", "allow", "allow"]
    assert (rows[0]["host"], rows[0]["path"], rows[7]["host"]) == ("www.example.com", "/en/1", "")


def test_hosts_without_labels_are_judged_by_their_domain(spark):
    verdicts = {"new.bad.org": "block", "new.good.org": "allow", "a.bad.co.uk:80": "block", "other.co.uk": "allow",
                "new.net": "allow", "10.0.0.9": "allow", "localhost": "allow"}
    pages = spark.createDataFrame([(i, f"http://{host}/") for i, host in enumerate(verdicts)], "page_id long, url string")
    outcomes = [(f"http://{host}/{i}", bad) for i in range(60) for host, bad in
                (("www.bad.org", 1), ("www.good.org", 0), ("www.bad.co.uk", 1), ("www.good.co.uk", 0), ("fine.com", 0))]
    rows = host_reputation.judge_urls(pages, spark.createDataFrame(outcomes, "url string, bad int"), {}).collect()
    assert {r["host"]: r["verdict"] for r in rows} == verdicts
    assert all(0 < r["bad_share"] < 1 for r in rows)


def test_host_reputation_equals_a_plain_loop(spark):
    source, rows = random.Random(5), []
    for host, bad, pages in [(f"{h}.{d}.{s}", source.betavariate(1 + d % 3, 2), source.choice((0, 1, 4, 30)))
                             for s in ("org", "net", "com") for d in range(6) for h in "abc"]:
        rows += [(host, int(source.random() < bad)) for _ in range(pages)] + [(host, None)]
    own = {host: (sum(b or 0 for h, b in rows if h == host), sum(b is not None for h, b in rows if h == host)) for host, _ in rows}

    def total(end):
        return tuple(map(sum, zip(*(n for host, n in own.items() if host.endswith(end)))))

    def weight(members, group):
        members = [(total(m), group(m)) for m in members if total(m)[1]]
        groups = {g: [m for m, of in members if of == g] for _, g in members}
        between = sum(len(g) - 1 for g in groups.values())
        pages, share = sum(n for (_, n), _ in members), {g: sum(b for b, _ in m) / sum(n for _, n in m) for g, m in groups.items()}
        within = sum(b * (1 - b / n) for (b, n), _ in members) / (pages - len(members))
        excess = sum(n * (b / n - share[g]) ** 2 for (b, n), g in members) / between - within
        size = (pages - sum(sum(n * n for _, n in m) / sum(n for _, n in m) for m in groups.values())) / between
        return min(max(size * within / excess, 1), 1000) if excess > 0 else 1000

    def above(name):
        return name.partition(".")[2]

    hosts = list(own)
    domains = sorted({above(h) for h in hosts})
    levels = [weight(hosts, above), weight(["." + d for d in domains], lambda d: above(d[1:])), weight([".org", ".net", ".com"], len)]
    for row in host_reputation.host_reputation(spark.createDataFrame(rows, "host string, bad int")).collect():
        host, domain = own[row["host"]], total("." + above(row["host"]))
        suffix, share = total("." + row["host"].rpartition(".")[2]), total("")[0] / total("")[1]
        for (bad, pages), less, pages_above in ((suffix, domain, levels[2]), (domain, host, levels[1]), (host, (0, 0), levels[0])):
            share = (bad - less[0] + pages_above * share) / (pages - less[1] + pages_above)
        assert row["bad_share"] == pytest.approx(share)


def test_tree_scores_equal_a_walk_down_each_tree():
    source = np.random.default_rng(8)
    rows = source.normal(size=(300, 6))
    model = quality_trees.fit_trees(rows, (rows[:, 1] * rows[:, 2] > 0).astype(float))
    for row, score in zip(rows, model.scores(rows)):
        total = model.start
        for feature, threshold, leaf in zip(model.feature, model.threshold, model.leaf):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
            total += leaf[node - len(feature)]
        assert score == pytest.approx(1 / (1 + np.exp(-total)))
    assert np.mean((model.scores(rows) > 0.5) == (rows[:, 1] * rows[:, 2] > 0)) > 0.95


def test_classifiers_on_held_out_documents(spark):
    texts = [_prose(seed, 60) + (" $$$ ###" * 20 if seed % 2 else "") + (" zzvileness." if seed % 3 == 0 else "")
             for seed in range(400)] + [None, ""]
    documents = _documents(spark, texts)
    labels = spark.createDataFrame([(i, 1 - i % 2, int(i % 3 == 0)) for i in range(200)] + [(900, None, None)],
                                   "doc_id long, quality int, toxic int")
    trees, network = quality_trees.fit_quality(documents, labels), toxicity.fit_toxicity(documents, labels)
    rows = documents.select("doc_id", quality_trees.quality_score(F.col("text"), trees).alias("q"),
                            toxicity.toxicity_score(F.col("text"), network).alias("t")).orderBy("doc_id").collect()
    assert np.mean([(r["q"] >= 0.7) == (r["doc_id"] % 2 == 0) for r in rows[200:400]]) > 0.95
    assert np.mean([(r["t"] >= 0.7) == (r["doc_id"] % 3 == 0) for r in rows[200:400]]) > 0.95
    assert all(0 <= r["q"] <= 1 and 0 <= r["t"] <= 1 for r in rows)
    assert quality_trees.good_documents(documents, trees).columns == documents.columns
    unlabelled = toxicity.fit_toxicity(documents, labels.limit(0))
    assert documents.select(toxicity.toxicity_score(F.col("text"), unlabelled)).distinct().count() == 1
