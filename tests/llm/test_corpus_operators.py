"""Corpus operators against brute force, exact round trips and held-out accuracy. All texts are made up for the tests."""

import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spillway.llm import (
    language_model, mixing, near_duplicates, page_text, personal_data, quality, secret_scan, sentencepieces, top_vectors, toxicity,
)
from spillway.llm.tables import share_code

DOCS = "doc_id long, text string, lang string, source string, score string, spans int"
WORDS = "river bank water level rain storm drain pipe outlet flow gauge north south bridge town field sample report value".split()


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ed", "ing"]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    base = [prose(rng, n) for n in (80, 90, 120, 200)]
    texts = [None, "", " \n\t ", "one", "one two three", *base, *base]
    for text in base:
        words = text.split()
        words[10] = "changed"
        texts += [" ".join(words), " ".join(words[:40])]
    texts += [prose(rng, 60) for _ in range(20)] + ["wörter ß 日本 😀 " * 30, "x" * 50_000, "a b c d " * 5_000]
    out = [(i, t, ["en", None][i % 5 == 0], ["s1", "s2", None][i % 3], "clash", i) for i, t in enumerate(texts)]
    return [*out, out[6], (None, base[0], None, None, None, None), (None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    share_code(spark)
    return spark.createDataFrame(rows, DOCS).cache()


@pytest.fixture(scope="module")
def nothing(spark, docs):
    return spark.createDataFrame([], DOCS)


def test_near_duplicates_equal_brute_force(docs, nothing, rows):
    sets = {}
    for i, t, *_ in rows:
        words = (t or "").lower().split()
        if i is not None:
            sets[i] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[a]] == group[a] for a in group):
            break
    found = near_duplicates.near_duplicate_groups(docs, 0.8, 4).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.component_id, r.n_shingles) for r in found if r.doc_id is not None} == {i: (group[i], len(sets[i])) for i in sets}
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0


@pytest.mark.parametrize("part", [8, 1024])
def test_large_near_copy_group_in_parts(spark, monkeypatch, part):
    """Copies of one text with up to five changed words: some link only through others, some with none."""
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", part)
    rng = random.Random(8)
    base, texts = [f"{w}{i}" for i, w in enumerate(prose(rng, 120).split())], []
    for i in range(60):
        words = list(base)
        for k in rng.sample(range(120), rng.randint(1, 5)):
            words[k] = f"new{i}"
        texts.append(words)
    sets = [{tuple(w[k : k + 4]) for k in range(117)} for w in texts]
    group = list(range(60))
    for a in range(60):
        for b in range(a):
            if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert 1 < len(set(group)) < 60
    docs = share_code(spark).createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(docs, 0.8, 4).collect()}
    assert found == dict(enumerate(group))


def test_pieces_equal_the_library_and_decode(spark, docs, nothing, rows):
    import sentencepiece

    path = sentencepieces.default_model_path()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    coded = sentencepieces.encode(docs)
    got = coded.collect()
    assert sorted(r.piece_ids for r in got) == sorted(library.encode([t or "" for _, t, *_ in rows]))
    assert all(r.restored for r in got)
    assert sorted(r.text for r in sentencepieces.decode(coded).collect()) == sorted(t or "" for _, t, *_ in rows)
    assert sentencepieces.encode(nothing).count() == 0


def test_neighbours_are_judged_once(monkeypatch):
    """Also after the encoder has forgotten its units."""
    asked = []
    judge = sentencepieces.PieceModel.may_follow
    monkeypatch.setattr(sentencepieces.PieceModel, "may_follow", lambda *a: asked.append(a[1:]) or judge(*a))
    encoder = sentencepieces.Encoder(sentencepieces.PieceModel(sentencepieces.default_model_path()))
    first = encoder.encode(["overflow monitors upstream"])[0].tolist()
    count = len(asked)
    encoder.forget()
    assert count and encoder.encode(["overflow monitors upstream"])[0].tolist() == first and len(asked) == count


def test_pieces_of_texts_with_nul_characters(spark):
    """Made-up texts that hold U+0000 at the start, inside a word, alone and in runs."""
    import sentencepiece

    texts = ["river\0bank", "\0", "\0\0 level", "water \0 gauge\n\0", "plain text", "ends\0"]
    library = sentencepiece.SentencePieceProcessor(model_file=sentencepieces.default_model_path())
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    coded = sentencepieces.encode(docs)
    got = {r.doc_id: r for r in coded.collect()}
    assert [got[i].piece_ids for i in range(len(texts))] == library.encode(texts) and all(r.restored for r in got.values())
    assert {r.doc_id: r.text for r in sentencepieces.decode(coded).collect()} == dict(enumerate(texts))


def test_personal_data_patterns_and_redaction(spark):
    texts = ["mail a.b@x.example.com, 1.2.3.400 or 10.0.0.1", "card 4111 1111 1111 1111 x", "+1 (555) 555-0100 é +12", None, "", "@" * 3000 + "a" * 3000]
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    spans = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.spans if s.pattern] for r in personal_data.find_spans(docs).collect()}
    assert spans == {0: [("email", "a.b@x.example.com"), ("ip", "10.0.0.1")], 1: [("card", "4111 1111 1111 1111")], 2: [("phone", "+1 (555) 555-0100")], 3: [], 4: [], 5: []}
    clean = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert clean[0] == "mail <email>, 1.2.3.400 or <ip>" and clean[2] == "<phone> é +12" and clean[3] is None and clean[5] == texts[5]


def test_work_follows_the_number_of_spans(spark):
    """Made-up lists of numbers and checksums: every one is found and replaced where it stands, twice as many in about twice the time."""
    field, seconds = personal_data.train(), []
    for n in (8_000, 16_000):
        text = "é " + " ".join(f"call 555-{i % 1000:03}-{i % 10000:04} please" for i in range(n))
        begin = time.perf_counter()
        (_, spans), = personal_data.text_spans(pa.array([text]), field)
        seconds.append(time.perf_counter() - begin)
        assert [text[a:b] for a, _, k, b, _ in spans if k == "phone"] == re.findall(r"555-\S+", text)
    assert seconds[1] < 4 * seconds[0]
    sums = ["é" * (i % 3) + f" {i:032x}" for i in range(8_000)]
    text = "".join(sums)
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    spans = secret_scan.find_secrets(docs).first().spans
    assert [(s.start, s.end) for s in spans] == [m.span() for m in re.finditer("[0-9a-f]{32,}", text)]


def test_random_field_finds_other_spellings():
    field = personal_data.train()
    lines = personal_data.labelled_lines(2, seed=99)
    labels = field.decode(personal_data._rows([t for t, _ in lines]))
    gold = np.array([("", *personal_data.KINDS).index(x) for _, row in lines for x in row])
    assert (labels == gold).mean() > 0.9


def test_toxicity_on_held_out_rows(spark, nothing):
    rng = random.Random(1)
    rows, labels = [], []
    for i in range(400):
        words = prose(rng, rng.randint(20, 200)).split()
        toxic = int(i % 4 == 0)
        for _ in range(4 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(["grubface", "mudbrain", "slimehead"]))
        rows.append((i, " ".join(words)))
        labels.append((i, toxic))
    docs = spark.createDataFrame([*rows, (None, None), (400, "")], "doc_id long, text string")
    marks = spark.createDataFrame([*labels, (None, 1), (7, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, marks.where("doc_id % 3 <> 1"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    held = [i for i in range(400) if i % 3 == 1]
    assert np.mean([(scores[i] >= 0.7) == (i % 4 == 0) for i in held]) > 0.97 and scores[400] < 0.7 and len(scores) == 402
    empty = toxicity.fit(nothing, marks)
    assert [r.score for r in toxicity.score_toxicity(docs.limit(2), empty).collect()] == [0.0, 0.0]
    # blank texts and texts without a term, in one task: each scored as if alone, whichever comes first
    few = [(1, ""), (2, "xylophone quartz"), (3, None), (4, "zebra")]
    alone = {i: toxicity.score_toxicity(spark.createDataFrame([(i, t)], "doc_id long, text string"), model).first() for i, t in few}
    assert alone[1].cosines != alone[2].cosines
    for order in (few, few[::-1]):
        together = toxicity.score_toxicity(spark.createDataFrame(order, "doc_id long, text string").coalesce(1), model).collect()
        assert {r.doc_id: r for r in together} == alone


def test_source_mix_reaches_targets(spark, nothing):
    rng = random.Random(2)
    rows = [(i, prose(rng, 30), rng.choice(["en", "en", "en", "de"]), rng.choice(["big", "big", "big", "small"])) for i in range(3000)]
    docs = spark.createDataFrame([*rows, (None, None, None, None)], "doc_id long, text string, lang string, source string")
    goal = {"source": {"big": 0.5, "small": 0.5}, "lang": {"en": 0.6, "de": 0.4}}
    got = mixing.mix_sources(docs, keep_share=0.3, targets=goal).where("mix.sampled").select("source", "lang", "mix.n_words").toPandas()
    total = got.n_words.sum()
    assert abs(got[got.source == "big"].n_words.sum() / total - 0.5) < 0.05 and abs(got[got.lang == "en"].n_words.sum() / total - 0.6) < 0.05
    assert abs(total / 90_000 - 0.3) < 0.03
    assert mixing.mix_sources(nothing).count() == 0


def test_source_mix_reaches_targets_when_cells_run_out(spark):
    """Half of all words are wanted in equal parts, which takes every word of one cell and leaves others to fill up."""
    sizes = {("a", "en"): 1600, ("a", "de"): 400, ("b", "en"): 200, ("b", "de"): 1000, ("c", "en"): 100, ("c", "de"): 100}
    rng = random.Random(6)
    cells = [cell for cell, n in sizes.items() for _ in range(n)]
    docs = spark.createDataFrame([(i, prose(rng, 30), lang, source) for i, (source, lang) in enumerate(cells)], "doc_id long, text string, lang string, source string")
    goal = {"source": {"a": 0.45, "b": 0.45, "c": 0.1}, "lang": {"en": 0.6, "de": 0.4}}
    got = mixing.mix_sources(docs, keep_share=0.5, targets=goal).select("source", "lang", "mix.*").toPandas()
    expected = got.n_words * got.probability
    assert expected.sum() / got.n_words.sum() == pytest.approx(0.5, abs=1e-3)
    for margin, wanted in goal.items():
        for value, share in wanted.items():
            rows = got[got[margin] == value]
            assert expected[rows.index].sum() / expected.sum() == pytest.approx(share, abs=3e-3)
            assert rows.target_shares.iloc[0][margin] == pytest.approx(share) and rows.reached_shares.iloc[0][margin] == pytest.approx(share, abs=3e-3)
    # more of c than there is: all of it is drawn, a and b share the rest as wanted, and the miss is reported
    got = mixing.mix_sources(docs, keep_share=0.5, targets={"source": {"a": 0.4, "b": 0.2, "c": 0.4}, "lang": {"en": 0.6, "de": 0.4}}).select("source", "mix.*").toPandas()
    shares = {s: r["source"] for s, r in zip(got.source, got.reached_shares)}
    left = 1 - 200 / 1700
    assert shares == pytest.approx({"a": left * 2 / 3, "b": left / 3, "c": 200 / 1700}, abs=3e-3)


def test_statistics_equal_brute_force_and_outliers_go(spark, docs, nothing, rows):
    def expected(text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        counts = {w: 0 for w in windows}
        for w in windows:
            counts[w] += 1
        lines = [x for x in text.split("\n") if x.split()]
        return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len({i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)})

    got = quality.judge_quality(docs).select("spans", "stats.*").collect()
    assert sorted(tuple(r)[1:] for r in got) == sorted(expected(t) for _, t, *_ in rows)
    assert quality.judge_quality(nothing).count() == 0
    rng = random.Random(3)
    plain = [(i, prose(rng, rng.randint(60, 300)), "en", "s") for i in range(300)]
    junk = [(1000 + i, " ".join(w + "***$$$" for w in prose(rng, 100).split()), "en", "s") for i in range(10)]
    kept = {r.doc_id: r.kept for r in quality.judge_quality(spark.createDataFrame(plain + junk, "doc_id long, text string, lang string, source string")).collect()}
    assert sum(kept[i] for i in range(300)) >= 297 and not any(kept[1000 + i] for i in range(10))


def test_outliers_of_rare_sources_are_judged_with_their_language(spark):
    """A made-up language with one large source and one document each way from two rare ones."""
    rng = random.Random(4)
    plain = [(i, prose(rng, rng.randint(60, 300)), "en", "large") for i in range(300)]
    odd = " ".join(w + "***$$$" for w in prose(rng, 100).split())
    rare = [(1000, odd, "en", "rare"), (1001, prose(rng, 100), "en", "*")]
    got = {r.doc_id: r for r in quality.judge_quality(spark.createDataFrame(plain + rare, "doc_id long, text string, lang string, source string")).collect()}
    assert len(got) == 302 and not got[1000].kept and got[1001].kept and got[1000].distance > 100
    assert sum(got[i].kept for i in range(300)) >= 297


def test_secrets_with_and_without_trigrams(spark):
    key = "0123456789abcdef" * 2
    texts = [f'é api_key = "{key}" end', "PassWord: short", "AKIA" + "Z9" * 8, "secret=abc token: longenough1", None, "", "ghp_" + "z1" * 20]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.spans] for r in secret_scan.find_secrets(docs).collect()}
    assert got == {
        0: [("assign", f'api_key = "{key}'), ("hex", key)], 1: [], 2: [("access", texts[2])], 3: [("assign", "token: longenough1")], 4: [], 5: [], 6: [("forge_token", texts[6])],
    }
    assert secret_scan.trigram_query("ab(cd|ef)+x?") == [frozenset({"abc", "bcd"}), frozenset({"abe", "bef"})]
    assert secret_scan.trigram_query("[0-9]+") == []


def test_top_matches_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = [list(map(float, v)) for v in rng.normal(size=(300, 8))]
    vectors[5] = vectors[6] = vectors[7]
    rows = list(enumerate(vectors)) + [(300, None), (301, [float("nan")] * 8), (302, [1.0] * 7 + [None]), (None, vectors[0])]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = np.floor(64 * np.array(vectors)).astype(int)
    got = top_vectors.top_matches(docs, F.col("vec_id") % 20 == 0, k=5).collect()
    expected = set()
    for q in range(0, 300, 20):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(300) if i != q)[:5]
        expected |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    assert {tuple(r) for r in got} == expected
    assert top_vectors.top_matches(docs.where("false"), F.lit(True)).count() == 0


@pytest.mark.parametrize("n, width, k, size", [(300, 8, 5, 64), (2_000, 3, 20, 3), (1, 4, 5, 64), (700, 16, 20, 2**28), (50, 5, 60, 2**29), (900, 1, 20, 64)])
def test_lists_of_one_block_give_the_best_vectors(n, width, k, size):
    """Few distinct components make many ties; large ones exceed what floating point holds exactly."""
    rng = np.random.default_rng(n)
    vectors, ids = np.floor(rng.normal(size=(n, width)) * size).astype(np.int64), rng.permutation(n)
    asked = np.arange(0, n, 7)
    got = {q: (near.tolist(), [int(s) for s in scores]) for q, near, scores in top_vectors.search_block(vectors, ids, vectors[asked], ids[asked], k)}
    assert sorted(got) == list(range(len(asked)))
    for q, row in enumerate(asked):
        best = sorted((-int(vectors[i] @ vectors[row]), int(ids[i])) for i in range(n) if i != row)[:k]
        assert got[q] == ([i for _, i in best], [-s for s, _ in best])


def test_language_model_counts_equal_brute_force(docs, nothing, rows):
    got = language_model.score_texts(docs, F.col("doc_id") % 2 == 0).collect()
    assert len(got) == len(rows)
    counts, total = {}, 0
    for i, t, *_ in rows:
        if i is not None and i % 2 == 0:
            for w in [*(t or "").lower().split(), None]:
                counts[w] = counts.get(w, 0) + 1
                total += 1
    texts = {i: t for i, t, *_ in rows}
    for r in got:
        if r.doc_id is not None:
            words = [*(texts[r.doc_id] or "").lower().split(), None]
            base = sum(np.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in words)
            assert r.base_score == pytest.approx(base) and r.n_known == sum(w in counts for w in words) and r.train_tokens == total
            assert r.score < 0
    assert language_model.score_texts(nothing, F.lit(True)).count() == 0


def test_language_model_learns_word_order_however_texts_are_split(spark):
    """In this made-up language two words may follow each word, so order tells much that counts don't."""
    rng = random.Random(6)
    follow = {w: rng.sample(WORDS, 2) for w in WORDS}

    def text():
        words = [rng.choice(WORDS)]
        while len(words) < 100:
            words.append(rng.choice(follow[words[-1]]))
        return " ".join(words)

    docs = spark.createDataFrame([(i, text()) for i in range(600)], "doc_id long, text string")
    means = []
    for parts in (1, 64):
        got = language_model.score_texts(docs.repartition(parts), F.col("doc_id") % 5 != 0).where("doc_id % 5 = 0")
        score, base = got.agg(F.sum("score") / F.sum("n_tokens"), F.sum("base_score") / F.sum("n_tokens")).first()
        assert score > base + 0.2
        means.append(score)
    assert means[0] == pytest.approx(means[1], abs=0.001)


@pytest.mark.parametrize("html, text", [
    ("<head><title>T</title><body><article><h1>Tide</h1><p>The river rose by two metres in the night.</p></article>", "Tide\nThe river rose by two metres in the night."),
    ("<head><title>T</title><article><p>The river rose, and the gate was shut.</p></article>", "The river rose, and the gate was shut."),
    ('<body><article><svg class="i"/><p>The river rose, and the gate was shut.</p></article>', "The river rose, and the gate was shut."),
    ('<article><p><svg><path d="M0"/><g/></svg>The river rose, and the gate was shut.</p></article>', "The river rose, and the gate was shut."),
    ("<article><p>The river rose in the night.<p>It fell again by noon.<ul><li>First the gate<li>then the weir</ul></article>", "The river rose in the night.\nIt fell again by noon.\nFirst the gate\nthen the weir"),
    ("<article><p>Levels of the river, in metres.<table><tr><td>north gate<td>two<tr><td>south gate<td>three</table></article>", "Levels of the river, in metres.\nnorth gate\ntwo\nsouth gate\nthree"),
])
def test_main_text_with_omitted_end_tags(html, text):
    assert page_text.trained().texts([html]) == [text]


def test_main_text_of_pages(spark):
    pages = [
        '<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><ul><li><a href=/>Home</a></li></ul></nav><article><h1>Tide &amp; flow</h1><p>First  line\nhere.<p>Second <b>line</b>.</article><footer>&copy; x</footer></body></html>',
        '<body><div class="menu"><a href=/>A</a> <a href=/b>B</a></div><div id="content"><p>The river rose by two metres in the night, and the gate was shut.</p><p>It fell again by noon.</p></div><div class="comments"><p>Nice post, thanks for it.</p></div></body>',
        None, "", "<div " * 2000,
    ]
    got = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame([(i, "u", h) for i, h in enumerate(pages)], "page_id long, url string, html string")).collect()}
    assert got[0] == "Tide & flow\nFirst line here.\nSecond line."
    assert got[1] == "The river rose by two metres in the night, and the gate was shut.\nIt fell again by noon."
    assert got[2] == got[3] == ""
    assert page_text.decode_tree([-1, 0, 1, 0], [0.0, -1.0, 3.0, -2.0]) == [True, True, True, False]
