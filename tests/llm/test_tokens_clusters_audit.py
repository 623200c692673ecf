"""Token files, clustering and the filter audit against brute force, on small rows made up for the tests."""

import hashlib
import io
import os
import random
import zlib
from itertools import permutations

import numpy as np
import pytest

from rivulet.llm import clusters, filter_audit, token_files


def prose(seed: int, count: int) -> str:
    made = random.Random(seed)
    return " ".join("".join(made.choices("abcdefghij", k=made.randint(1, 3))) for _ in range(count))


def test_any_token_of_a_file_is_found():
    made = np.random.default_rng(1)
    documents = [made.integers(0, 1 << bits, size, dtype=np.uint32) for bits, size in ((8, 700), (16, 1), (31, 3000), (9, 0), (32, 513))]
    file = token_files.TokenFile(io.BytesIO(token_files.pack_tokens([5, None, 7, 8, -1], documents)))
    every = np.concatenate(documents)
    assert [int(file.tokens(i, i + 1)[0]) for i in range(len(every))] == every.tolist()
    for start, end in made.integers(0, len(every) + 1, (300, 2)):
        assert file.tokens(start, end).tolist() == every[start:end].tolist()
    assert [file.document(i).tolist() for i in range(5)] == [x.tolist() for x in documents]
    assert file.doc_ids[file.known].tolist() == [5, 7, 8, -1] and file.known.tolist() == [True, False, True, True, True]
    assert token_files.TokenFile(io.BytesIO(token_files.pack_tokens([], []))).tokens(0, 0).tolist() == []


def test_stored_tokens_equal_the_tokenizer(spark, monkeypatch):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    odd = [None, "", " \n\t ", "it's 'sa 42　é é İ ΟΔΟΣ x\x1cy 中文<|endoftext|>b", "a\0b \0 c", " " * 300_000 + "end", "word " * 50_000]
    texts = [prose(i, i * 7 % 300) for i in range(90)] + odd
    ids = random.Random(2).sample(range(-100, 1000), len(texts))
    rows = list(zip(ids, texts)) + [(None, "no id"), (ids[0], texts[0])]
    found = token_files.store_tokens(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as start", "1 as row")).collect()
    start, expected = 0, []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0)):
        tokens = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        expected.append((doc_id, start, len(tokens), zlib.crc32(np.array(tokens, "<u4"))))
        start += len(tokens)
    assert sorted(map(tuple, found), key=lambda row: row[1]) == expected


def test_files_of_a_few_tokens_give_the_same(spark, monkeypatch):
    docs = spark.createDataFrame([(i, prose(i, 20)) for i in range(60)], "doc_id long, text string")
    whole = sorted(map(tuple, token_files.store_tokens(docs).collect()))
    write = token_files._write

    def small_files(*args):
        def run(batches):
            token_files.FILE_TOKENS = 50
            yield from write(*args)(batches)

        return run

    monkeypatch.setattr(token_files, "_write", small_files)
    assert sorted(map(tuple, token_files.store_tokens(docs.repartition(5)).collect())) == whole


def test_orchard_search_finds_the_nearest_and_first_of_ties():
    made = np.random.default_rng(3)
    for spread in (2, 5, 400):
        vectors, centroids = made.integers(-spread, spread, (500, 3)), made.integers(-spread, spread, (25, 3))
        every = ((vectors[:, None] - centroids[None]) ** 2).sum(2)
        found, apart = clusters.nearest(vectors, centroids)
        assert found.tolist() == every.argmin(1).tolist() and apart.tolist() == every.min(1).tolist()


def test_clusters_equal_brute_force(spark):
    made = np.random.default_rng(4)
    given = [(i, [float(x) for x in made.normal(size=4) * 0.2 + i % 5]) for i in range(300)]
    given += [(300 + i, [0.5] * 4) for i in range(20)] + [(7, given[7][1])]
    odd = [(900, None), (901, []), (902, [1.0] * 3), (903, [1.0, None, 1.0, 1.0]), (904, [float("nan")] * 4), (905, [float("-inf")] * 4)]
    table = spark.createDataFrame(given + odd, "vec_id long, embedding array<double>").selectExpr("*", "'x' as cluster")
    rows = clusters.cluster_vectors(table, 12, 3, 4).collect()
    points = np.floor(np.array([v for _, v in given]) * 256).astype(int)
    first = sorted(range(len(given)), key=lambda i: hashlib.sha256(f"2:{given[i][0]}".encode()).hexdigest())[:12]
    centroids = points[first]
    for step in range(4):
        apart = ((points[:, None] - centroids[None]) ** 2).sum(2)
        own = apart.argmin(1)
        if step < 3:
            centroids = np.array([points[own == c].sum(0) // (own == c).sum() if (own == c).any() else centroids[c] for c in range(12)])
    least = apart.min(1)
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    expected = [(i, own[n], least[n], least[own == own[n]].sum(), least.sum(), names[own[n]]) for n, (i, _) in enumerate(given)]
    assert sorted(map(tuple, rows)) == sorted(expected)


def test_components_too_large_to_be_exact_are_refused(spark):
    with pytest.raises(Exception, match="clustered exactly"):
        clusters.cluster_vectors(spark.createDataFrame([(1, [1e9])], "vec_id long, embedding array<double>"), components=1).count()


def fails(text: str) -> set[str]:
    words = text.encode().split()
    capitals = sum("A" <= c <= "Z" for c in text)
    found = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * capitals > 5 * len(text), "D": any(c in "#$%&*|" for c in text)}
    return {name for name, failed in found.items() if failed}


def test_audit_equals_filters_applied_one_by_one(spark):
    made = random.Random(6)
    texts = [prose(i % 37, made.choice([10, 60, 300])) + made.choice(["", "", " $", " ABCDEFGHIJKLMNOP"]) for i in range(150)] + [None, "", "\x1c" * 60, "word\n" * 300_000]
    docs = [(i, text, made.choice(["web", "web", "book", None, ""])) for i, text in enumerate(texts)] + [(None, texts[0], "web"), (3, texts[3], "web")]
    labels = [(i, made.choice([0, 1, None]), made.choice([0, 1])) for i in range(0, 150, 2)] + [(4, 1, 1), (4, 0, None), (None, 1, 1)]
    good, toxic = ({row[0] for row in labels if row[at] == 1 and row[0] is not None} for at in (1, 2))
    rows = []
    for doc_id, text, source in docs:
        failed = fails(text or "")
        if doc_id is not None and any(other is not None and other < doc_id and (x or "") == (text or "") for other, x, _ in docs):
            failed.add("E")
        rows.append((source or "", doc_id, failed))
    expected = {}
    for part in {row[0] for row in rows}:
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = [row for row in rows if row[0] == part]
            every = left
            for step, name in enumerate(order, 1):
                gone = [row for row in left if name in row[2]]
                left = [row for row in left if name not in row[2]]
                removed_by[name] += len(gone)
                redundant = sum(name in row[2] for row in every) - len(gone)
                unique = sum(row[2] == {name} for row in every)
                expected[part, "".join(order), step] = [len(left), len(gone), redundant, unique, sum(r[1] in good for r in gone), sum(r[1] in toxic for r in gone)]
        for (own, order, step), values in expected.items():
            if own == part:
                values.append(removed_by[order[step - 1]])
    table = spark.createDataFrame(docs, "doc_id long, text string, source string").selectExpr("*", "0 as mask", "'x' as part", "1 as quality")
    found = filter_audit.audit_filters(table, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert {tuple(row)[:3]: list(row)[3:] for row in found} == expected and len(found) == len(expected)


def test_words_are_counted_across_pieces(monkeypatch):
    monkeypatch.setattr(filter_audit, "PIECE", 10)
    for text in (b"", b"   ", b"one two three one " * 9, b"x" * 50 + b" y", b"a\tb\nc " * 20):
        assert filter_audit.count_words(text) == (len(text.split()), len(set(text.split())))


def test_empty_tables(spark):
    docs, labels = spark.createDataFrame([], "doc_id long, text string, source string"), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert [x.count() for x in (token_files.store_tokens(docs), filter_audit.audit_filters(docs, labels), clusters.cluster_vectors(vectors))] == [0, 0, 0]
