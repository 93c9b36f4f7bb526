"""Each operator against a brute-force version or an exact round trip, on small rows with odd ones."""

import os
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from spokeline.llm import (
    language,
    nearest,
    packing,
    pairwise_quality,
    repeated_units,
    rule_ledger,
    segmentations,
    similar_documents,
    token_counts,
    toxicity,
)

DOCS = "doc_id long, text string, lang string, source string"
ODD = [(900, None, None, None), (901, "", "en", "s"), (902, " \n\t ", "en", "s"), (903, "one", "en", "s"), (903, "one", "en", "s"), (None, "no id here", "en", None)]


def _words(seed, n):
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefgh", k=pick.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: near copies of a few originals, repeats within a text, and odd rows."""
    rows = []
    for group in range(6):
        words = _words(group, 120)
        for copy in range(5):
            changed = list(words)
            changed[10 + copy] = f"x{copy}"
            rows.append((10 * group + copy, " ".join(changed[: 120 - 9 * copy]), "en", f"s{copy % 2}"))
    rows.append((100, "a b c d a b c d\na b c d a b c d\nz # | z", "en", "s"))
    return spark.createDataFrame(rows + ODD, DOCS).repartition(3).cache()


def _shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_similar_documents_match_all_pairs(docs):
    rows = [r for r in docs.collect() if r["doc_id"] is not None]
    sets = {r["doc_id"]: _shingles(r["text"]) for r in rows}
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = similar_documents.similar_documents(docs).where("doc_id is not null").collect()
    assert sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got) == sorted(
        (r["doc_id"], len(sets[r["doc_id"]]), group[r["doc_id"]]) for r in rows
    )
    assert similar_documents.similar_documents(docs.limit(0)).count() == 0


def test_dense_groups_in_small_blocks_match_all_pairs(spark, monkeypatch):
    # Made-up texts that drift word by word, so that few link to any one pivot, and a text that many resemble too little.
    monkeypatch.setattr(similar_documents, "BLOCK_ROWS", 12)
    rows = []
    for group in range(2):
        words = _words(500 + group, 160)
        for k in range(45):
            words = [*words[: 3 * k], f"new{k}", *words[3 * k + 1 :]]
            rows.append((100 * group + k, " ".join(words)))
    words = _words(510, 160)
    rows += [(300 + k, " ".join([*words[:100], *_words(600 + k, 40 if k % 3 else 12)])) for k in range(40)]
    sets = {k: _shingles(text) for k, text in rows}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    group = {k: k for k in sets}
    for _ in sets:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    got = similar_documents.similar_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == group
    assert 4 < len(set(group.values())) < len(rows) - 60


def test_similar_documents_link_beside_rows_without_id(spark):
    # Made-up near copies: in each group one of three has no id, and may be the one the others are compared with.
    rows = []
    for group in range(12):
        words = _words(300 + group, 150)
        for copy in range(3):
            rows.append((None if copy == 2 else 10 * group + copy, " ".join([*words[:-1], f"end{copy}"])))
    got = similar_documents.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == 36 and Counter(r["component_id"] for r in got) == {10 * group: 3 for group in range(12)}


def test_only_copies_go_whatever_their_ids(spark):
    # Made-up texts under missing, reused and plain ids.
    a, b, c, d, e = (" ".join(_words(400 + k, 60)) for k in range(5))
    rows = [(1, a), (2, a), (None, a), (None, b), (None, b), (None, c), (5, d), (5, e), (5, e), (None, None)]
    source = spark.createDataFrame([(k, text, "en", "s", 1) for k, text in rows], f"{DOCS}, n_chars long").repartition(3)
    got = corpus_pipeline.drop_similar(spark, source, "").collect()
    assert Counter((r["doc_id"], r["text"]) for r in got) == Counter([(1, a), (None, b), (None, c), (5, d), (5, e), (None, None)])


def test_rule_measures_match_plain_counts(docs):
    got = {r["doc_id"]: r for r in rule_ledger.rule_ledger(docs).collect()}
    assert len(got) == 36
    for r in docs.collect():
        words = (r["text"] or "").split()
        counts = Counter(zip(words, words[1:], words[2:]))
        covered = {k + j for k in range(len(words) - 2) if counts[tuple(words[k : k + 3])] > 1 for j in range(3)}
        assert (got[r["doc_id"]]["n_words"], got[r["doc_id"]]["n_repeat_words"]) == (len(words), len(covered))
    assert (got[100]["n_symbols"], got[100]["n_dup_lines"]) == (2, 1)
    costs = {r["rule"]: r["n_failed"] for r in rule_ledger.ablations(rule_ledger.rule_ledger(docs), rule_ledger.STANDARD).collect()}
    assert costs["few_words"] == 7


def test_passage_stays_only_in_the_first_document(spark):
    passage = ". ".join("Part " + " ".join(_words(50 + k, 11)) for k in range(5)) + "."
    own = [" ".join(_words(70 + k, 30)) for k in range(3)]
    rows = [(k, f"{own[k]} {passage} {own[k]}", "en", "s") for k in range(3)] + [(9, own[0], "en", "s"), *ODD]
    source = spark.createDataFrame(rows, DOCS)
    got = repeated_units.remove_repeats(source).collect()
    assert len(got) == len(rows)
    texts = {r["doc_id"]: r for r in got}
    assert passage in texts[0]["text"] and not texts[0]["removed"]
    for k in (1, 2):
        assert texts[k]["text"].split() == (own[k] + " " + own[k]).split()
        (span,) = texts[k]["removed"]
        assert rows[k][1][span["start"] : span["end"]] == passage
    assert texts[9]["text"] == own[0] and texts[900]["text"] is None


def test_every_long_run_of_an_earlier_document_goes(spark):
    """Made-up texts share runs that start and end anywhere, also inside sentences; compared with a search of all windows."""
    pick, size = random.Random(11), 40
    texts = []
    for k in range(40):
        words = [w.capitalize() + "." * (pick.random() < 0.5) if pick.random() < 0.1 else w for w in _words(1000 + k, 150)]
        for _ in range(3 if texts else 0):
            source, n = pick.choice(texts), pick.choice([25, 39, 40, 41, 55, 90])
            start, at = pick.randrange(len(source) - n), pick.randrange(len(words))
            words[at:at] = source[start : start + n]
        texts.append(words)
    texts.append(["la"] * 100)
    seen, want = set(), {}
    for k, words in enumerate(texts):
        lower = [w.lower() for w in words]
        windows = [tuple(lower[i : i + size]) for i in range(len(words) - size + 1)]
        gone = {i + j for i, w in enumerate(windows) if w in seen or w in windows[: max(0, i - size + 1)] for j in range(size)}
        want[k] = [w for i, w in enumerate(words) if i not in gone]
        seen.update(windows)
    source = spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate(texts)], "doc_id long, text string").repartition(5)
    got = {r["doc_id"]: r["text"].split() for r in repeated_units.remove_repeats(source, size).collect()}
    assert got == want
    assert len(want[40]) == 40 and sum(map(len, want.values())) < sum(map(len, texts)) - 1000


def test_sequences_hold_every_word_without_conflicts(docs):
    rows = packing.pack_documents(docs, capacity=50).collect()
    sizes = Counter()
    for r in docs.collect():
        sizes[r["doc_id"]] += len((r["text"] or "").split())
    held = Counter()
    for r in rows:
        held[r["doc_id"]] += r["n_words"]
    assert held == +sizes
    source = {r["doc_id"]: r["source"] for r in docs.collect()}
    for sequence in {r["sequence"] for r in rows}:
        inside = [r for r in rows if r["sequence"] == sequence]
        named = [source[r["doc_id"]] for r in inside if source[r["doc_id"]]]
        assert sum(r["n_words"] for r in inside) <= 50 and len(named) == len(set(named))


def test_packed_pieces_carry_their_text(spark):
    # Made-up texts, one longer than a sequence, under missing and reused ids.
    rows = [(1, " ".join(_words(1, 2500))), (None, "no id  here"), (None, "nor\there"), (2, " one "), (2, "two words")]
    got = corpus_pipeline.pack(spark, spark.createDataFrame([(*x, "en", None) for x in rows], DOCS), "").collect()
    held = Counter((r["doc_id"], w) for r in got for w in r["text"].split())
    assert held == Counter((k, w) for k, text in rows for w in text.split())
    assert len(got) == 7 and all(len(r["text"].split()) == r["n_words"] for r in got)


def test_neighbours_match_brute_force(spark):
    pick = random.Random(3)
    rows = [(k, [pick.gauss(0, 1) for _ in range(16)]) for k in range(300)]
    odd = [(400, None), (401, [0.0] * 16), (402, [float("nan")] * 16), (403, [None] * 16), (404, [1.0]), rows[7]]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    norm = lambda x: sum(v * v for v in x) ** 0.5
    hits = 0
    for k in range(0, 300, 20):
        near = sorted((-sum(a * b for a, b in zip(rows[k][1], x)) / norm(x), i) for i, x in rows if i != k)[:5]
        hits += len({i for _, i in near} & set(got[k]))
    assert hits >= 0.9 * 5 * 15 and not {400, 401, 402, 403} & got.keys()


def _tokenizer_file(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return Path(folder, name).read_bytes()


def test_edited_counts_equal_whole_counts():
    encode = token_counts.encoding(_tokenizer_file(token_counts.RANKS_FILE)).encode_ordinary
    pick = random.Random(5)
    for trial in range(60):
        text = "".join(pick.choice([" ", "  ", "\n", " "]) + w for w in _words(trial, 400))
        cuts = sorted(pick.sample(range(len(text)), 6))
        edits = [(a, b, pick.choice(["", " ", "new text", "\n\n"])) for a, b in zip(cuts[::2], cuts[1::2])]
        tree = token_counts.TokenTree(text, lambda x: len(encode(x)))
        assert tree.total == len(encode(text))
        tree.edit(edits)
        for a, b, new in reversed(edits):
            text = text[:a] + new + text[b:]
        assert tree.total == len(encode(text))


def test_segmentations_come_in_order_and_decode(docs):
    model = _tokenizer_file(segmentations.MODEL_FILE)
    got = segmentations.segment_texts(docs, model).collect()
    assert len(got) == 37 and all(r["round_trip"] for r in got)
    for r in got:
        scores = [x["score"] for x in r["segmentations"]]
        assert scores == sorted(scores, reverse=True)
    pieces = segmentations.Pieces(model)
    every = {0: {(0.0, ())}}
    word = "▁hello"
    for end in range(1, len(word) + 1):
        every[end] = {(s + pieces.scored[word[k:end]][1], p + (pieces.scored[word[k:end]][0],)) for k in range(end) if word[k:end] in pieces.scored for s, p in every[k]}
    assert [p for _, p in pieces.ways(word, 3)] == [p for _, p in sorted(every[len(word)], reverse=True)[:3]]


def test_words_of_texts_start_with_their_blank():
    texts = ["two  words\n\nand\n more ", None, "", "\n", " ", "a\u2581b \u00e9t\u00e9\tx", "two words"]
    distinct, places, ends = segmentations.split_words(texts)
    got = [[distinct[k] for k in places[a:b]] for a, b in zip([0, *ends], ends, strict=False)]
    assert got == [re.findall("\u2581?[^\u2581\n]+|[\u2581\n]", "\u2581" + x.replace(" ", "\u2581")) if x else [] for x in texts]
    assert len(set(distinct)) == len(distinct)


def test_ways_of_a_word_are_searched_once():
    pieces, searched = segmentations.Pieces(_tokenizer_file(segmentations.MODEL_FILE)), []
    search = pieces._lattice
    pieces._lattice = lambda word: searched.append(word) or search(word)
    pieces.texts(["several words of one text"] * 50, 3)
    assert searched and len(searched) == len(set(searched))


def test_text_segmentations_equal_a_search_of_every_way():
    pieces = segmentations.Pieces(_tokenizer_file(segmentations.MODEL_FILE))

    def every(text):
        """All segmentations (score, ids) of a text with its blanks marked, by plain recursion."""
        if not text:
            return [(0.0, ())]
        starts = [(n, *pieces.scored[text[:n]]) for n in range(1, len(text) + 1) if text[:n] in pieces.scored]
        found = [(score + rest, (k, *ids)) for n, k, score in starts for rest, ids in every(text[n:])]
        if text[0] not in pieces.scored:
            spelled = tuple(pieces.bytes[b] for b in text[0].encode())
            found += [(pieces.byte_score * len(spelled) + rest, spelled + ids) for rest, ids in every(text[1:])]
        return found

    long_word = "z" * (segmentations.MAX_ARRAY_WORD + 5)
    texts = ["the cat", "a\n\nb c", "né \U0001f600x", "日本 ab\0", " x", "the the", "", None]
    for text, got in zip(texts, pieces.texts(texts, 4), strict=True):
        want = every("▁" + text.replace(" ", "▁")) if text else [(0.0, ())]
        assert [score for score, _ in got] == pytest.approx(sorted((score for score, _ in want), reverse=True)[:4])
        ways = [tuple(ids.tolist()) for _, ids in got]
        assert len(set(ways)) == len(ways) and set(ways) <= {ids for _, ids in want}
        assert pieces.decode(ways[0]) == (text or "")
    # A long text without blanks is one word, searched singly.
    for text in (long_word, "then日" * 20_000):
        assert [pieces.decode(ids.tolist()) for _, ids in pieces.texts([text], 3)[0]] == [text] * 3


def test_marking_terms_do_not_depend_on_the_split(spark):
    # Made-up labelled texts: "scum" marks toxic ones, "table" stands in all of them.
    rows = [(f"table {'scum' if k % 10 == 0 else 'fine'}", int(k % 10 == 0)) for k in range(200)]
    sample = spark.createDataFrame(rows, "text string, label int")
    whole, split = (toxicity.marking_terms(sample.repartition(n)) for n in (1, 50))
    assert whole == split == ["scum "]


def test_labelled_texts_without_letters(spark):
    # Made-up rows, each in a task of its own: empty, null and plain labelled texts.
    rows = [(1, ""), (2, None), (3, "12 ."), (4, "a fine day"), (5, "you idiot")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5, "doc_id")
    labels = spark.createDataFrame([(k, int(k == 5)) for k, _ in rows], "doc_id long, toxic int")
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).count() == 5
    none = docs.limit(0)
    assert toxicity.score_toxicity(none, toxicity.fit_toxicity(none, labels)).count() == 0


def test_rare_languages_are_learned_from_large_corpora(spark):
    # Made-up texts: one language in a hundred documents.
    rows = [(k, " ".join(_words(k, 20)), "fr" if k % 100 == 0 else "en") for k in range(1000)]
    model = language.fit_language(spark.createDataFrame(rows, "doc_id long, text string, lang string"), max_rows=20)
    assert sorted(sum(model.families.values(), [])) == ["en", "fr"]


def test_classifiers_on_held_out_rows(spark):
    # Made-up texts in two alphabets' worth of languages, with made-up insults and junk.
    rows, labels = [], []
    for k in range(240):
        lang = ("en", "de", "fr")[k % 3]
        words = [{"en": "the ", "de": "sch", "fr": "eau"}[lang] + w for w in _words(k, 60)]
        toxic, bad = k % 5 == 0, k % 7 == 0
        text = " ".join(words + ["idiot scum moron"] * toxic)
        rows.append((k, text.replace(" ", " ### ") if bad else text, lang, "s"))
        labels.append((k, int(not bad), int(toxic)))
    docs = spark.createDataFrame(rows + ODD, DOCS)
    labels = spark.createDataFrame(labels + [(None, 1, 1), (5, None, None)], "doc_id long, quality int, toxic int")
    right = lambda got, column, truth: sum(r[column] == truth(r["doc_id"]) for r in got if r["doc_id"] is not None and r["doc_id"] < 900)
    found = language.predict_language(docs, language.fit_language(docs)).collect()
    assert right(found, "lang_pred", lambda k: rows[k][2]) >= 230
    assert next(r for r in found if r["doc_id"] == 900)["lang_pred"] == "und"
    scored = pairwise_quality.score_quality(docs, pairwise_quality.fit_quality(docs, labels)).selectExpr("doc_id", "quality_score >= 0.3 as good").collect()
    assert len(scored) == 246 and right(scored, "good", lambda k: k % 7 != 0) >= 230
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).selectExpr("doc_id", "toxicity >= 0.3 as toxic").collect()
    assert right(scored, "toxic", lambda k: k % 5 == 0) >= 230


def test_search_verifies_few_vectors_and_finds_most_neighbours():
    """On made-up clusters: at least 0.9 of the true neighbours, from less than half of the vectors."""
    rng = np.random.default_rng(3)
    vectors = np.repeat(rng.standard_normal((300, 48)), 8, axis=0) + 1.2 * rng.standard_normal((2400, 48))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = nearest.SortedLines(vectors, rng.standard_normal((48, nearest.LINES)))
    found = verified = 0
    for k in range(0, 2400, 40):
        near = index.near(vectors[k], 6)
        true = np.argsort(-(vectors @ vectors[k]))[:6]
        found += np.isin(true, near).sum()
        verified += len(near)
    assert found >= 0.9 * 6 * 60
    assert verified < 0.5 * 2400 * 60


def test_equal_vectors_come_in_order_of_their_ids(spark):
    rows = [(k, [0.1 * (k % 3) + 0.3, 0.7, -0.2]) for k in range(60)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for exact in (False, True):
        found = nearest.nearest_vectors(vectors, vectors.where("vec_id = 0"), exact=exact).orderBy("rank").collect()
        assert [r["vec_id"] for r in found] == [3, 6, 9, 12, 15]


def test_columns_of_the_same_names_are_replaced(spark):
    docs = spark.createDataFrame(
        [(1, "good morning to all of you", "en", "x", "x", "x", "x", [(None, 3, "y"), (0, 4, "fine")]), (2, "² ½ 3", "en", "x", "x", "x", "x", None)],
        "doc_id long, text string, lang string, lang_pred string, later string, removed string, n_tokens string, edits array<struct<start:int,end:int,text:string>>",
    )
    named = language.predict_language(docs, language.fit_language(docs))
    assert {r["doc_id"]: r["lang_pred"] for r in named.collect()} == {1: "en", 2: "und"}
    cut = repeated_units.remove_repeats(docs)
    assert [(r["later"], r["removed"]) for r in cut.collect()] == [("x", []), ("x", [])]
    ranks = _tokenizer_file(token_counts.RANKS_FILE)
    assert [r["n_tokens"] > 0 for r in token_counts.edited_counts(docs, "edits", ranks).collect()] == [True, True]
