"""Operators on text against brute force, round trips and held-out accuracy, on small rows made up for the tests."""

import hashlib
import math
import os
import random
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rivulet.llm import contamination, html_text, language_id, language_model, ngram_join, packing, quality, top_k, urls, warc

DOCS = "doc_id long, text string"


def words(seed: int, count: int, letters: str = "abcdefghij") -> list[str]:
    made = random.Random(seed)
    return ["".join(made.choices(letters, k=made.randint(2, 7))) for _ in range(count)]


def shingles(text: str | None) -> set[tuple]:
    found = (text or "").encode().lower().split()
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


@pytest.fixture(scope="module")
def near_copies() -> list[tuple]:
    """Groups of edited copies, exact copies, a passage that many texts share, and odd rows."""
    made, rows = random.Random(1), []
    passage = words(99, 60)
    for group in range(6):
        base = words(group, 80)
        for _ in range(12):
            text = list(base)
            for _ in range(made.randint(0, 4)):
                text[made.randrange(80)] = made.choice("pqrst") * 4
            rows.append(" ".join(text))
    rows += [" ".join(words(100 + i, 30) + passage + words(200 + i, 30)) for i in range(40)]
    rows += [" ".join(passage + words(300 + i, made.randint(1, 12))) for i in range(30)]
    rows += [None, "", "  \t ", "one", "ONE", "one two three", "É one", "é one", "x" * 5000, rows[3], rows[3].upper(), " ".join(words(7, 3000))]
    made.shuffle(rows)
    return list(enumerate(rows, 10))


def test_ngram_components_equal_brute_force(spark, near_copies):
    sets = {i: shingles(text) for i, text in near_copies}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    docs = spark.createDataFrame(near_copies, DOCS).withColumns({"component": F.lit("x"), "size": F.lit(1)})
    found = {row[0]: (row[1], row[2]) for row in ngram_join.ngram_components(docs).collect()}
    assert found == {i: (len(sets[i]), find(i)) for i in sets}


def test_copies_in_other_tasks_are_found_behind_a_shared_passage(spark):
    """All rare n-grams of the copies are those of a passage that other texts beside the first copy hold too."""
    here, there, expected = [], [], {}
    for group in range(8):
        at, passage = 100 * group, words(2000 + group, 60)
        common = [words(2100 + at + i, 100) for i in range(5)]  # frequent, as ten long texts hold them all
        here += [(at + i, " ".join([*passage, f"first{i}", *common[i]])) for i in range(5)]
        here += [(at + i, " ".join(sum(common, []) + words(3000 + at + i, 1500))) for i in range(10, 20)]
        there.append((at + 6, " ".join([*passage, "second", *common[4]])))
        expected[at + 6] = at + 4
    docs = spark.createDataFrame(here, DOCS).coalesce(1).union(spark.createDataFrame(there, DOCS).repartition(2))
    found = {row["doc_id"]: row["component_id"] for row in ngram_join.ngram_components(docs).collect()}
    assert found == {i: expected.get(i, i) for i, _ in here + there}


def test_tree_overlaps_equal_set_intersections():
    made = random.Random(3)
    sets = [np.array(sorted(made.sample(range(60), made.randint(1, 50))), np.uint64) for _ in range(50)]
    for probe in sets:
        expected = {i: len({*probe} & {*x}) for i, x in enumerate(sets) if 100 * len({*probe} & {*x}) >= 75 * len({*probe} | {*x})}
        assert ngram_join.tree_overlaps(probe, sets, 75) == expected


def test_large_groups_of_nearly_similar_texts_give_no_table_of_pairs(spark, monkeypatch):
    """Copies of one text made up for this test, each with six other words; most pairs are just not similar enough."""
    random = np.random.default_rng(3)
    copies = [[f"word{i}" for i in range(300)] for _ in range(400)]
    for number, copy in enumerate(copies):
        for at in random.choice(300, 6, replace=False):
            copy[at] = f"other{number}"
    texts = [" ".join(copy) for copy in copies] + [" ".join(copy[:-2]) for copy in copies[::10]]
    sets, component = [shingles(text) for text in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if component[i] != component[j] and 100 * (shared := len(a & sets[j])) >= 75 * (len(a) + len(sets[j]) - shared):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    rows, save = {}, ngram_join.saved

    def watched(df, name):
        table = save(df, name)
        rows[name] = max(rows.get(name, 0), table.count())
        return table

    monkeypatch.setattr(ngram_join, "saved", watched)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row["doc_id"]: row["component_id"] for row in ngram_join.ngram_components(docs).collect()}
    assert found == dict(enumerate(component)) and 1 < len(set(component)) < len(texts)
    assert max(rows.values()) < 80 * len(texts), rows


def test_bitmaps_never_hide_a_shared_ngram():
    made = np.random.default_rng(5)
    pool = made.integers(0, 2**63, 3000, dtype=np.uint64)
    for size in (1, 32, 33, 400, 2000):
        for other in (1, 40, 500, 2900):
            a, b = made.choice(pool, size, replace=False), made.choice(pool, other, replace=False)
            most = ngram_join.most_shared(ngram_join.bitmap_of(a), size, ngram_join.bitmap_of(b), other)
            assert len(np.intersect1d(a, b)) <= most <= min(size, other)
    apart = [ngram_join.bitmap_of(x) for x in (pool[:400], pool[400:800])]
    assert ngram_join.most_shared(apart[0], 400, apart[1], 400) < 300


def test_contained_items_equal_brute_force(spark):
    items = [(i, " ".join(words(1000 + i, 12 + 3 * i))) for i in range(12)] + [(50, None), (51, "too short"), (None, "a b c d e f")]
    docs = [(i, " ".join(words(i, 700) + (items[i % 12][1].upper().split() if i % 3 else items[i % 12][1].split()[:8]) + words(i + 500, 700))) for i in range(40)]
    docs += [(90, None), (91, ""), (92, items[4][1]), (92, items[4][1]), (93, items[5][1].replace("a", "z", 1))]
    expected = set()
    for i, text in docs:
        for item, wanted in items[:12]:
            if len(shingles(text) & shingles(wanted)) >= 0.75 * len(shingles(wanted)):
                expected.add((i, item))
    found = contamination.contained_items(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"))
    rows = [(row["doc_id"], row["item_id"]) for row in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected


def test_items_that_share_an_id_are_all_searched(spark):
    texts = [" ".join(words(i, 30)) for i in (1, 2)]
    items = spark.createDataFrame([(5, texts[0]), (5, texts[1]), (5, texts[1])], "item_id long, text string").selectExpr("*", "1 as doc_id", "2 as shingles")
    docs = spark.createDataFrame([(1, texts[0]), (2, texts[1]), (3, " ".join(texts)), (4, "x " * 500_000 + texts[0])], DOCS).selectExpr("*", "3 as item")
    assert sorted(tuple(row)[:2] for row in contamination.contained_items(docs, items).collect()) == [(1, 5), (2, 5), (3, 5), (4, 5)]


def test_scores_follow_the_smoothed_counts(spark):
    texts = [(i, " ".join(random.Random(i).choices(words(5, 8), k=30))) for i in range(40)] + [(70, None), (71, ""), (72, "never seen")]
    docs = spark.createDataFrame(texts, DOCS).withColumn("train", F.col("doc_id") % 4 != 0)
    marks = {i: [0, *(text or "").encode().lower().split(), 1] for i, text in texts}
    ones, twos = Counter(), Counter()
    for i, found in marks.items():
        if i % 4:
            ones.update(found)
            twos.update(zip(found, found[1:]))
    total = sum(n for mark, n in ones.items() if mark != 0)
    floor = total + 0.1 * (len(ones) - 1 + 1)
    for row in language_model.score_texts(docs).collect():
        base = score = 0
        for before, mark in zip(marks[row["doc_id"]], marks[row["doc_id"]][1:]):
            chance = (ones[mark] + 0.1) / floor
            base += math.log10(chance)
            if ones[before]:
                chance = 0.4 * twos[before, mark] / ones[before] + 0.6 * chance
            score += math.log10(chance)
        assert row["train_tokens"] == total and row["n_tokens"] == len(marks[row["doc_id"]]) - 1
        assert row["base_score"] == pytest.approx(base) and row["score"] == pytest.approx(score)


def test_packing_places_every_token_once(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [" ".join(words(i, random.Random(i).randint(1, 900))) for i in range(80)] + [None, "", "\n\n  it's 42 \u00e9\u4e2d !!  ", "one <|endoftext|> two<|endoftext|><|endoftext|>\n", " " * 1_000_000 + "end", "word"]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(85, "word")], DOCS)
    rows = packing.pack_documents(docs, size=256, with_ids=True).collect()
    by_doc, by_sequence = {}, {}
    for row in rows:
        assert zlib.crc32(np.array(row["ids"], "<u4")) == row["ids_crc32"] and len(row["ids"]) == row["length"]
        by_doc.setdefault(row["doc_id"], []).append((row["piece"], row["start"], row["ids"]))
        by_sequence.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for i, text in enumerate(texts[:-1]):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [x for *_, piece in sorted(by_doc[i]) for x in piece] == ids
    for places in by_sequence.values():
        ends = [0]
        for offset, length in sorted(places):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 256
    assert len(by_sequence) <= 1.03 * sum(row["length"] for row in rows) / 256 + 1


def test_top_k_equals_brute_force_with_ties(spark, monkeypatch):
    monkeypatch.setattr(top_k, "VECTORS_PER_CELL", 60)
    made = np.random.default_rng(2)
    vectors = [(i, [float(x) for x in v]) for i, v in enumerate(np.round(made.normal(size=(200, 4)), 1))]
    odd = [(500, None), (501, []), (502, [1.0, None, 1.0, 1.0]), (503, [float("nan")] * 4), (504, [float("inf")] * 4), (None, [1.0] * 4), vectors[7]]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    whole = np.floor(np.array([v for _, v in vectors]) * 64).astype(int)
    expected = {}
    for query in range(0, 200, 20):
        scores = whole @ whole[query]
        best = sorted((i for i in range(200) if i != query), key=lambda i: (-scores[i], i))[:20]
        expected |= {(query, rank): (i, scores[i]) for rank, i in enumerate(best, 1)}
    found = top_k.nearest_vectors(table, F.col("vec_id") % 20 == 0).collect()
    assert {(row["query_id"], row["rank"]): (row["vec_id"], row["score"]) for row in found} == expected and len(found) == len(expected)


def test_longest_rule_and_model_judge_urls(spark):
    # URLs made up for the test.
    given = {"http://WWW.Example.com/en/1": ("www.example.com/en/", "allow"), "https://m.example.com/en/?a": ("example.com/en/", "block"), "x://a.net/es/": ("net/es/", "block"), "x://b.com?q=/": (None, None), "no scheme": (None, None), None: (None, None), "x://notexample.com/en/": ("com/", "allow")}
    rows = urls.judge_urls(spark.createDataFrame(list(enumerate(given)), "page_id long, url string")).collect()
    assert len(rows) == len(given)
    for row, (rule, verdict) in zip(sorted(rows), given.values()):
        assert row["rule"] == rule and row["verdict"] in ((verdict,) if verdict else ("allow", "block"))
    many = [(i, f"http://a{i}.com/news/{i}") for i in range(300)] + [(1000 + i, f"http://b{i}.net/es/casino{i}") for i in range(300)]
    many += [(5000, "http://q.org/news/5"), (5001, "http://q.org/es/casino7")]
    verdicts = {row["page_id"]: row["verdict"] for row in urls.judge_urls(spark.createDataFrame(many, "page_id long, url string")).collect()}
    assert (verdicts[5000], verdicts[5001]) == ("allow", "block")


def test_page_text_without_template(spark):
    # Pages made up for the test.
    menu = "<div><div>Home</div><div>Shop &amp; more</div></div>"
    page = lambda i: f"<html><head><title>T</title></head><body>{menu}<div><p>Text <b>no</b>{i} &lt;&eacute;\n x<p>more{i}<br>lines</div><aside>x</aside><script>if(a<b)'</p>'</script></body>"
    rows = [(i, f"http://a.org/{i}", page(i)) for i in range(12)] + [(50, "http://b.org/", menu), (51, None, None), (52, "x", "a < b <!-- c"), (53, "y", '<article><header>Head</header>Body<div class="comments">No</div></article><p class="ad-top">Buy')]
    found = {row["page_id"]: row["text"] for row in html_text.extract_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i] == f"Text no{i} <é x more{i} lines" for i in range(12))
    assert [found[i] for i in (50, 51, 52, 53)] == ["Home Shop & more", "", "a < b", "Head Body"]


def test_template_needs_different_pages_and_a_share_of_them(spark):
    # Pages made up for the test.
    page = "<html><body><div>Menu</div><p>{}</p><p>{}</p></body></html>"
    copies = [(i, f"http://a.org/{i}", page.format("One page", "under many addresses")) for i in range(12)]
    site = [(i, f"http://b.org/{i}", page.format(f"Text {i}", "Shared words" if i < 112 else f"End {i}")) for i in range(100, 300)]
    found = {row["page_id"]: row["text"] for row in html_text.extract_texts(spark.createDataFrame(copies + site, "page_id long, url string, html string")).collect()}
    assert found[0] == found[11] == "Menu One page under many addresses"
    assert found[100] == "Text 100 Shared words" and found[299] == "Text 299 End 299"


def test_wrappers_of_an_article_keep_it():
    # Pages made up for the test.
    article = "<nav>Menu</nav><article>Text<div class='comments'><article>Comment</article></div></article><aside>Other</aside>"
    for wrapped in ("<form>{}</form>", "<body class='nav-open'>{}</body>", "<div class='sidebar-layout'>{}</div>", "<main><div class='menu-left'>{}</div></main>"):
        assert html_text.main_text(wrapped.format(article), set()) == "Text"
    assert html_text.main_text("<html class='nav-open'><body id='menu-page'><p>Text</p><nav>Menu</nav>", set()) == "Text"


def test_only_the_article_stays_where_a_page_has_one():
    # Pages made up for the test.
    beside = "<div class='crumbs'>Home</div>{}<div class='more'>More</div>"
    assert html_text.main_text(beside.format("<article>Text</article>"), set()) == "Text"
    assert html_text.main_text(beside.format("<main>Text<form>Send</form></main>"), set()) == "Text"
    assert html_text.main_text(beside.format("<article>One</article><article>Two</article><div class='related'><article>Other</article></div>"), set()) == "One Two"


def test_wrappers_of_a_page_without_an_article_keep_it():
    text = "Words of the page that are not in any article"
    for wrapped in ("<form>{}<nav>Menu</nav></form>", "<div class='sidebar-layout'>{}<div class='sidebar'>Side</div></div>"):
        assert html_text.main_text(wrapped.format(text), set()) == text
    assert html_text.main_text(f"<form>Search</form>{text}<footer>{text} {text}</footer>", set()) == text


def test_page_parsing_takes_time_in_proportion():
    for part in ('<a "', "<a '>", "<div>x ", "<b>", "<", "<!", "<p>x</b>", "<div class='menu'><p>x"):
        html = part * (1_000_000 // len(part))
        start = time.process_time()
        html_text.main_text(html, {1})
        html_text.subtrees(*html_text.parse_page(html))
        assert time.process_time() - start < 15, part


def test_archives_give_every_page_back(spark, tmp_path):
    made = random.Random(4)
    shared = "<p>" + "é" * 600
    pages = [(i, f"http://a/{i}\n", "".join(made.choices("ab\x1f\x8b\x08c", k=made.randint(0, 4000)))) for i in range(60)]
    pages += [(100, None, None), (101, "u", ""), (102, "u", shared), (103, "u", shared), (104, "u", shared), (105, "u", "short"), (106, "u", "short")]
    files = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"file://{tmp_path}")
    files = spark.createDataFrame([tuple(x) for x in files.collect()], "file string, size long")
    rows = warc.read_archives(files, range_bytes=700).collect()
    found = {row["page_id"]: (row["payload_bytes"], row["payload_digest"], row["record_type"], row["refers_to"]) for row in rows}
    assert len(rows) == len(pages)
    for i, _, html in pages:
        payload = (html or "").encode()
        refers = 104 if i in (102, 103) else None
        assert found[i] == (len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if refers else "response", refers)


def test_classifiers_on_held_out_rows(spark, sf_mid):
    docs, labels = (spark.read.parquet(f"{sf_mid}/{name}.parquet") for name in ("documents", "labels"))
    found = language_id.document_languages(spark, sf_mid).where("held_out").join(docs, "doc_id")
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.98
    found = quality.document_quality(spark, sf_mid).where("held_out").join(labels, "doc_id")
    assert found.agg(F.avg((F.col("quality") == F.col("predicted")).cast("double"))).first()[0] > 0.95


def test_quality_tells_ordinary_words_apart(spark):
    # Made-up texts that differ in nothing but which lower-case words they use.
    names = ["".join(random.Random(i).choices("abcdefghijklmnopqrstuvwxyz", k=6)) for i in range(400)]
    texts = [(i, " ".join(random.Random(i).choices(names[i % 2 :: 2], k=40))) for i in range(600)]
    labels = spark.createDataFrame([(i, i % 2) for i, _ in texts], "doc_id long, quality int")
    found = quality.score_quality(spark.createDataFrame(texts, DOCS), labels, F.col("doc_id") < 400).where("held_out").collect()
    assert sum((row["score"] > 0.5) == row["doc_id"] % 2 for row in found) > 0.95 * len(found) == 190


def test_contexts_of_rare_words_are_small_and_sums_exact(spark):
    # Made-up texts: one word stands beside every other, and those beside it are rare.
    texts = [" ".join(f"the w{i}x{k}" for k in range(20)) for i in range(50)]
    tables = quality.learn_contexts(spark.createDataFrame(list(enumerate(texts)), DOCS).repartition(3))
    wanted = {}
    for text in texts:
        hashes = quality.word_hashes([text])[0]
        vectors = np.hstack([quality.index_vectors(hashes), np.ones((len(hashes), 1))]).astype(int)
        for k, word in enumerate(hashes.tolist()):
            around = vectors[max(0, k - quality.AROUND) : k + quality.AROUND + 1].sum(axis=0) - vectors[k]
            wanted[word] = wanted.get(word, 0) + around
    found = {word: row for words, sums in tables for word, row in zip(words.tolist(), sums.tolist())}
    assert found == {word: row.tolist() for word, row in wanted.items()} and len(found) == 1001
    assert sum(part.nbytes for table in tables for part in table) < 50 * len(found)


def test_codewords_stay_apart():
    for count in (2, 3, 4, 5, 12, 40):
        codes = language_id.codewords(count)
        apart = [(a != b).sum() for i, a in enumerate(codes) for b in codes[:i]]
        assert min(apart) >= 1 and (count < 4 or min(apart) >= 3)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, train boolean")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    every = F.lit(True)
    results = [
        ngram_join.ngram_components(docs), language_model.score_texts(docs), packing.pack_documents(docs), html_text.extract_texts(pages), urls.judge_urls(pages),
        contamination.contained_items(docs, docs.withColumnRenamed("doc_id", "item_id")), language_id.identify_languages(docs, every), quality.score_quality(docs, labels, every),
        warc.archive_pages(pages), top_k.nearest_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>"), every),
    ]
    assert [result.count() for result in results] == [0] * len(results)


def test_odd_rows_of_classifiers(spark):
    docs = spark.createDataFrame([(1, None, "en"), (2, "", None), (3, "12 !", "en"), (None, "the cat", "en"), (4, "le chat noir", "fr"), (4, "le chat noir", "fr")], "doc_id long, text string, lang string")
    found = sorted(language_id.identify_languages(docs.withColumn("score", F.lit("x")), F.lit(True)).collect(), key=str)
    assert len(found) == 6 and sum(row["lang_pred"] == "und" for row in found) == 3
    one = spark.createDataFrame([(4, 1)], "doc_id long, quality int")
    assert quality.score_quality(docs, one, F.lit(True)).where("score between 0 and 1 and predicted = 1").count() == 6


def test_pipeline_keeps_columns_and_clean_documents(spark, odd_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.saved(stage(spark, docs, odd_dir), "test")
        assert kept.columns == docs.columns and 0.7 * docs.count() < kept.count() <= docs.count(), name
        docs = kept
    assert corpus_pipeline.pack(spark, docs, odd_dir).select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
