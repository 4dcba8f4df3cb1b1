"""The text and vector operators on small rows, odd ones included, against plain Python."""

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from campuslens.llm import (
    jaccard, language, mixing, neighbours, packing, pages, scoring, secrets, topk, toxicity)

DOC = "doc_id long, text string, source string, extra int"
# Invented texts: copies, near copies, blanks, nulls and one very long text.
BASE = " ".join(f"word{k}" for k in range(60))
TEXTS = [BASE, BASE, BASE + " more", BASE.upper(), "short text", None, "", " \t\n", "é ü 漢字",
         "a " * 30_000, "one two three four five six", "one two three four five seven"]


def words(text):
    return [x for x in re.split("[\x20\x09-\x0d]+", re.sub(
        "[A-Z]", lambda m: m.group().lower(), text or "")) if x]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, None if k % 4 == 3 else f"s{k % 4}", k) for k, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, DOC).repartition(3)


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_similar_documents_match_brute_force(docs):
    def tokens(text):
        own = words(text)
        return {tuple(own[k:k + 3]) for k in range(max(1, len(own) - 2))} if own else set()

    sets = [tokens(text) for text in TEXTS]
    group = list(range(len(TEXTS)))
    for _ in group:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 90 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"])
           for r in jaccard.similar_documents(docs, 3, 90).collect()}
    assert got == {k: (len(s), group[k]) for k, s in enumerate(sets)}


def test_packing_round_trip(docs, tokenizer_file):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokenizer_file)
    rows = packing.pack_documents(docs, tokenizer_file).collect()
    by_piece = {(r["doc_id"], r["piece"]): r for r in rows}
    assert len(by_piece) == len(rows)
    for doc_id, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for piece, start in enumerate(range(0, len(ids), 2048)):
            part, row = ids[start:start + 2048], by_piece.pop((doc_id, piece))
            assert (row["start"], row["length"]) == (start, len(part))
            assert row["ids_crc32"] == zlib.crc32(part.tobytes())
    assert not by_piece
    filled = defaultdict(int)
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == filled[row["sequence_id"]]
        filled[row["sequence_id"]] += row["length"]
    assert max(filled.values()) <= 2048


def test_words_are_tokenized_once_for_all_tasks_of_a_worker(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = file.read()
    texts = pa.array(["new words, new ids", ""], pa.large_string())
    ids, offsets = packing.kept_token_ids(vocabulary).of(texts)
    kept = packing.kept_token_ids(vocabulary)
    kept.tokenizer = None  # not asked again for words that an earlier task had
    again, ends = kept.of(texts.take(pa.array([1, 0])))
    packing.kept_token_ids.cache_clear()
    assert again.tolist() == [0, *ids[:-1]] and ends.tolist() == [0, 1, len(ids)]
    assert offsets.tolist() == [0, len(ids) - 1, len(ids)]


def test_only_words_that_come_again_stay_when_there_are_too_many(tokenizer_file, monkeypatch):
    monkeypatch.setattr(packing, "KEPT_WORDS", 60)
    with open(tokenizer_file, encoding="utf-8") as file:
        tokens = packing.TokenIds(file.read())
    for k in range(30):
        text = "common words, everywhere " + " ".join(f"rare{k}x{n}" for n in range(12))
        ids, _ = tokens.of(pa.array([text], pa.large_string()))
        assert ids.tolist() == [*tokens.tokenizer.encode(text, add_special_tokens=False).ids, 0]
        assert len(tokens.hashes) <= 60 + 16
    tokens._forget_rare()
    assert len(tokens.hashes) == 4  # the three words and a comma


def test_plan_places_every_piece():
    histogram = np.random.default_rng(3).poisson(4, 101)
    histogram[0] = 0
    placed = np.zeros(101, int)
    plan = packing.plan_sequences(histogram, 100)
    for lengths, count in plan:
        assert sum(lengths) <= 100
        np.add.at(placed, list(lengths), count)
    assert (placed == histogram).all()
    needed = -(-int(histogram @ np.arange(101)) // 100)
    assert sum(count for _, count in plan) <= needed + 2


def test_mix_meets_targets(docs):
    rows = mixing.mix_sources(docs).collect()
    assert {r["doc_id"]: r["size"] for r in rows} == {
        k: len(words(text)) for k, text in enumerate(TEXTS)}
    assert all(r["taken"] == r["repeats"] * r["size"] and 0 <= r["repeats"] <= 3 for r in rows)
    assert all(r["target"] <= 3 * r["source_size"] + 1e-6 for r in rows)
    again = mixing.mix_sources(docs).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))
    clashing = docs.withColumn("id", F.lit(1)).withColumn("row", F.lit(2)).withColumn(
        "repeats", F.lit(3)).withColumn("_id", F.lit(4))
    mixed = mixing.mixed_documents(clashing)
    assert mixed.columns == clashing.columns
    assert mixed.count() == sum(r["repeats"] for r in rows)


@pytest.mark.parametrize("budget", [0, 1, 17, 499, 1000])
def test_budget_is_met_exactly(budget):
    lengths = {1: 3, 7: 40, 13: 25, 50: 20}
    taken = mixing.fit_budget(lengths, budget)
    assert sum(k * n for k, n in taken.items()) == budget
    assert all(0 <= taken[k] <= lengths[k] for k in taken)


def test_top_k_breaks_ties_and_skips_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (3, [1.0, 0.5]), (1, [1.0, 0.5]), (2, [-1.0, 0.0]), (4, None),
            (5, [float("nan"), 1.0]), (6, [1.0, None]), (None, [9.0, 9.0]), (7, [1.0])]
    vectors = spark.createDataFrame(rows, "id long, v array<double>")
    found = topk.exact_top_k(vectors.where("id = 0"), vectors, 2).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 1024 ** 2), (0, 2, 3, 1024 ** 2)]
    assert topk.exact_top_k(vectors.where("id = 9"), vectors).count() == 0


def test_top_k_counts_repeated_rows_once(spark):
    rows = [(0, [1.0, 0.0])] + [(1, [3.0, 0.0])] * 12 + [(2, [2.0, 0.0]), (3, [1.0, 0.0])]
    vectors = spark.createDataFrame(rows, "id long, v array<double>").coalesce(1)
    found = topk.exact_top_k(vectors.where("id = 0"), vectors, 3).orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"]) for r in found] == [(1, 1), (2, 2), (3, 3)]


def test_near_copies_of_a_rare_length_link(spark):
    pair = [(1, [1.0, 0.0, 0.5], 0), (2, [1.0, 0.01, 0.5], 0)]
    others = [(k, row.tolist(), 0) for k, row in enumerate(
        np.random.default_rng(4).normal(size=(200, 8)), 10)]
    for rows in (pair, pair + others):
        got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in neighbours.near_duplicates(
            spark.createDataFrame(rows, "id long, v array<double>, c int")).collect()}
        assert got[1] == got[2] == (1, 1)


def test_near_duplicates_find_links(spark):
    random = np.random.default_rng(5)
    base = random.normal(size=(40, 16))
    near = base[:20] + random.normal(scale=0.01, size=(20, 16))
    matrix = np.concatenate([base, near, base[:2]])
    rows = [(k, row.tolist(), k % 20 % 2) for k, row in enumerate(matrix)]
    rows += [(90, None, 1), (91, [0.0] * 16, 1), (92, matrix[0].tolist(), None)]
    got = {r["vec_id"]: r for r in neighbours.near_duplicates(
        spark.createDataFrame(rows, "id long, v array<double>, c int")).collect()}
    unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    labels = np.arange(len(matrix)) % 20 % 2
    links = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    expected = links.sum(1) - 1
    found = np.array([got[k]["n_links"] for k in range(len(matrix))])
    assert (found <= expected).all() and found.sum() >= 0.9 * expected.sum()
    assert all(got[k]["n_links"] == 0 and got[k]["kept"] for k in (90, 91, 92))


def test_secrets_have_code_point_positions(spark):
    # Invented credentials.
    text = "é 漢 Password = 'abcdef12' x AKIA" + "Q7" * 9 + " secret: ab " + "0123abcd" * 4
    rows = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    model = secrets.train_markov(secrets.labelled_strings(rows))
    got = {r["doc_id"]: r for r in secrets.find_secrets(rows, model).select(
        "doc_id", *secrets.span_digest("secrets"),
        secrets.masked(F.col("text"), F.col("secrets")).alias("masked")).collect()}
    assert got[1]["masked"] == "é 漢 [secret]' x [secret] secret: ab [secret]"
    spans = [(m.start(), m.end()) for p in ("Password = 'abcdef12", "AKIA[A-Z0-9]+", "[0-9a-f]{24,}")
             for m in re.finditer(p, text)]
    assert got[1]["spans"] == ",".join(f"{kind}:{a}:{b}" for kind, (a, b) in zip(
        ("assign", "access", "hex"), spans, strict=True))
    assert got[2]["spans"] == got[3]["spans"] == ""


def test_language_of_held_out_and_odd_texts(spark):
    rows = [("the cat and the dog with this", "en"), ("le chat et les chiens avec des", "fr")] * 3
    profiles = language.language_profiles(spark.createDataFrame(
        [*rows, (None, "en"), ("x", None)], "text string, lang string"))
    asked = spark.createDataFrame([(1, "this and that"), (2, "avec les autres"), (3, None),
                                   (4, "12 !?")], "doc_id long, text string")
    got = {r["doc_id"]: r["lang_pred"] for r in language.identify_languages(
        asked, profiles).collect()}
    assert got == {1: "en", 2: "fr", 3: "und", 4: "und"}


def test_language_profiles_count_copies_once(spark):
    texts = [f"les chiens {word} avec des amis" for word in "un deux trois quatre cinq".split()]
    schema = "text string, lang string"
    once = language.language_profiles(spark.createDataFrame([(x, "fr") for x in texts], schema))
    copied = language.language_profiles(spark.createDataFrame(
        [(x, "fr") for x in texts + texts[:1] * 2000], schema), training_docs=10)
    assert copied["fr"].tolist() == once["fr"].tolist()


def test_toxicity_separates_labels(spark):
    rows = [(k, f"plain {k} words here" + (" grumbag" if k % 2 else ""), k % 2)
            for k in range(60)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, label int")
    examples = toxicity.fit_examples(labelled.select("doc_id", "text"), labelled)
    asked = spark.createDataFrame([(1, "you grumbag!"), (2, "plain words"), (3, None)],
                                  "doc_id long, text string")
    got = {r["doc_id"]: r for r in toxicity.score_documents(asked, examples).collect()}
    assert got[1]["score"] > 0.9 and got[1]["evidence"]
    assert got[2]["score"] < 0.3 and got[3]["score"] < 0.3


def test_toxicity_by_rare_terms(spark):
    # Invented insults, each in one toxic text only.
    rows = [(k, f"{k}grumbag {k}muffle" if k < 50 else f"{k}garden {k}flower", int(k < 50))
            for k in range(10, 90)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, label int")
    examples = toxicity.fit_examples(labelled.select("doc_id", "text"), labelled)
    got = toxicity.score_documents(labelled, examples).collect()
    assert all(r["evidence"][0] == r["doc_id"] for r in got)
    assert all((r["score"] > 0.5) == (r["doc_id"] < 50) for r in got)


def test_word_counts_give_the_base_score(spark, docs):
    got = {r["doc_id"]: r for r in scoring.score_texts(docs, docs.where("doc_id < 8")).collect()}
    own = [words(text) + [None] for text in TEXTS]
    counts = Counter(x for text in own[:8] for x in text)
    total = sum(counts.values())
    for k, text in enumerate(own):
        expected = sum(np.log10((counts[x] + 0.1) / (total + 0.1 * (len(counts) + 1)))
                       for x in text)
        assert got[k]["base_score"] == pytest.approx(expected)
        assert (got[k]["n_tokens"], got[k]["train_tokens"]) == (len(text), total)
        assert got[k]["n_known"] == sum(counts[x] > 0 for x in text)
        assert got[k]["score"] < 0


def test_backpropagation_matches_differences():
    random = np.random.default_rng(2)
    size = sum(int(np.prod(shape)) for shape in scoring.SHAPES.values())
    flat = random.normal(0, 0.1, size)
    states, codes = random.normal(size=(5, scoring.STATE)), np.array([3, 70, 2050, scoring.END, 3])
    slope = np.zeros(size)
    scoring.log_likelihood(scoring.unpack(flat), states, codes, scoring.unpack(slope))
    for at in np.argsort(-np.abs(slope))[:5]:
        moved = flat.copy()
        moved[at] += 1e-5
        change = (scoring.log_likelihood(scoring.unpack(moved), states, codes)[0].sum()
                  - scoring.log_likelihood(scoring.unpack(flat), states, codes)[0].sum())
        assert -change / 1e-5 == pytest.approx(slope[at], rel=1e-3)


def test_pages_keep_layout():
    html = ("<title>no</title><h1>Head</h1><p>one<p>two<ul><li>x<li>y</ul><script>1</script>"
            "<table><tr><th>A<th>B<tr><td>long<td>c</table><p hidden>gone</p>tail &amp; end")
    assert pages.visible_text(html) == (
        "Head\n\none\n\ntwo\n\n- x\n- y\n\nA     B\nlong  c\n\ntail & end")
    assert pages.visible_text(None) == pages.visible_text("") == ""


def test_pages_keep_text_after_an_open_head():
    assert pages.visible_text("<html><head><title>T</title><p>Text") == "Text"
    assert pages.visible_text("<head><meta name=a><style>b</style>\n Text <b>more</b>") == "Text more"
    assert pages.visible_text("<head><script>1</script><noscript><p>no</p></noscript></head>x") == "x"


def test_pages_keep_cells_without_a_table():
    assert pages.visible_text("a<td>cell</td>b") == "a\ncell\nb"
    assert pages.visible_text("<ul><li>x<tr><th>head<td>cell</ul>") == "- x\n  head\n  cell"


def test_empty_tables(spark, docs, tokenizer_file):
    none = docs.where("doc_id < 0")
    assert jaccard.similar_documents(none).count() == 0
    assert packing.pack_documents(none, tokenizer_file).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert scoring.score_texts(none, none).count() == 0


def test_language_model_learns_from_every_document_of_a_large_corpus(spark):
    docs = spark.range(60).selectExpr("id AS doc_id", "repeat(concat('w', id, ' '), 20) AS text")
    vocabulary = scoring.build_vocabulary(scoring.word_counts(docs), 60)
    before = scoring.unpack(scoring.initial_weights(vocabulary))["inputs"]
    after = scoring.unpack(scoring.fit_model(docs, vocabulary, 20_000_000))["inputs"]
    assert (before[:60] != after[:60]).any(1).all()


def test_scoring_and_training_agree_on_likelihoods_of_any_size():
    random = np.random.default_rng(4)
    size = sum(int(np.prod(shape)) for shape in scoring.SHAPES.values())
    states, codes = random.normal(size=(5, scoring.STATE)), np.array([3, 70, 2050, scoring.END, 3])
    for spread in (0.1, 200):  # of the second, the exponentials overflow
        w = scoring.unpack(random.normal(0, spread, size))
        trained, _ = scoring.log_likelihood(w, states, codes, scoring.unpack(np.zeros(size)))
        assert np.allclose(scoring.log_likelihood(w, states, codes)[0], trained, rtol=1e-9)
