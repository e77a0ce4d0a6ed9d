"""Vector codes, importance resampling and quality scores against brute force and held-out texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from usagelens.llm import importance, quality, queries, vector_codes

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SMALL = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_codes(vectors: dict[int, list[float]], parts: int, entries: int) -> tuple[dict[int, tuple[str, int]], list]:
    """Codes and codebooks by comparing every part with every entry."""
    numbers = {k: [math.floor(256 * x) for x in v] for k, v in sorted(vectors.items())}
    width = len(next(iter(numbers.values()))) // parts
    cut = lambda v, p: v[p * width : (p + 1) * width]
    books = [[cut(v, p) for v in list(numbers.values())[:entries]] for p in range(parts)]

    def nearest(p, point):
        return min((sum((a - b) ** 2 for a, b in zip(point, e, strict=True)), k) for k, e in enumerate(books[p]))

    for _ in range(2):
        for p in range(parts):
            groups = {}
            for v in numbers.values():
                groups.setdefault(nearest(p, cut(v, p))[1], []).append(cut(v, p))
            for k, points in groups.items():
                books[p][k] = [sum(c) // len(points) for c in zip(*points, strict=True)]
    found = {k: [nearest(p, cut(v, p)) for p in range(parts)] for k, v in numbers.items()}
    return {k: ("".join(f"{e:02x}" for _, e in f), sum(d for d, _ in f)) for k, f in found.items()}, books


def test_codes_equal_the_full_comparison(spark):
    draw = random.Random(3)
    centres = [[draw.gauss(0, 1) for _ in range(8)] for _ in range(12)]
    vectors = {i: [c + draw.gauss(0, 0.05) for c in draw.choice(centres)] for i in range(-5, 700)}
    vectors |= {i: vectors[1] for i in range(800, 850)}
    odd = [(900, None), (901, [1.0] * 7 + [None]), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (904, [1.0] * 7), (None, [0.0] * 8)]
    rows = [(i, v, "own", "old") for i, v in [*vectors.items(), *odd]]
    df = spark.createDataFrame(rows, "id long, vector array<double>, _order string, code string").repartition(3)
    coded, books = vector_codes.compress(df.withColumnRenamed("_order", "label"), dimensions=8, parts=4, entries=16)
    expected, plain = plain_codes(vectors, 4, 16)
    assert {r["id"]: (r["code"], r["error"]) for r in coded.collect()} == expected
    assert books.entries.tolist() == plain
    assert books.digest() == hashlib.sha256(",".join(str(x) for p in plain for e in p for x in e).encode()).hexdigest()
    assert set(coded.columns) == {"id", "label", "code", "error"}


def test_codes_of_few_and_no_vectors(spark):
    schema = "id long, vector array<double>"
    coded, books = vector_codes.compress(spark.createDataFrame([(1, [0.5] * 4), (2, [-0.5] * 4)], schema), dimensions=4, parts=2)
    assert sorted(tuple(r) for r in coded.collect()) == [(1, "0000", 0), (2, "0101", 0)]
    coded, books = vector_codes.compress(spark.createDataFrame([], schema), dimensions=4, parts=2)
    assert coded.count() == 0 and books.entries.size == 0


def test_the_curve_visits_neighbours_in_turn():
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = vector_codes.hilbert_keys(points, 3)
    assert sorted(keys.tolist()) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").translate(SMALL))


def runs(text: str | None) -> list[str]:
    words = words_of(text)
    return [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain_sample(docs: dict[int, str | None], target: list[str | None]) -> dict[int, tuple]:
    """Features, weight, score and rank of every document, with each run of words built as text."""
    bucket = lambda run: zlib.crc32(run.encode()) % 10000
    s, t = (Counter(bucket(r) for text in texts for r in runs(text)) for texts in (docs.values(), target))
    all_s, all_t = sum(s.values()) + 10000, sum(t.values()) + 10000
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t)))
    rows = {}
    for i, text in docs.items():
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(bucket(r)) for r in runs(text))
        rows[i] = (len(runs(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    able = sorted((-rows[i][2], i) for i in docs if len(words_of(docs[i])) >= 20)
    rank = {i: n for n, (_, i) in enumerate(able[: 5 * len(able) // 100], 1)}
    return {i: (*row, rank.get(i)) for i, row in rows.items()}


def test_sample_equals_counting_every_run_of_words(spark):
    draw = random.Random(5)
    words = "the of Maß ÉTÉ x9 and, (stone) river7 été! don't A b 数据".split(" ")
    docs = {i: " ".join(draw.choices(words, k=draw.randrange(60))) for i in range(400)}
    docs |= {500: None, 501: "", 502: "!!", 503: "x" * 70_000 + " y " + "z" * 130, 504: "the river " * 30_000, 505: "\n\0 the\tof"}
    docs |= {i: docs[7] for i in range(600, 700)}
    target = [" ".join(draw.choices(words[:5], k=30)) for _ in range(20)] + [None, ""]
    df = spark.createDataFrame([(i, t, 1, "old") for i, t in docs.items()], "doc_id long, text string, _range int, score string")
    found = importance.resample(df.drop("_range"), spark.createDataFrame([(t,) for t in target], "text string"))
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == plain_sample(docs, target)


def test_sample_of_no_documents_and_for_no_target(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert importance.resample(none, none).count() == 0
    one = spark.createDataFrame([(1, "a b " * 20)], "doc_id long, text string")
    assert [r["rank"] for r in importance.resample(one, none, percent=100).collect()] == [1]


def test_quality_of_held_out_texts(spark):
    draw = random.Random(9)
    prose = lambda: " ".join("".join(draw.choices("aeinrst", k=draw.randrange(2, 9))) for _ in range(draw.randrange(5, 300))) + "."
    junk = lambda: " ".join(w + draw.choice(["$$", "##", "&&"]) for w in prose().split())
    texts = {i: prose() if i % 3 else junk() for i in range(600)} | {1000: None, 1001: "", 1002: prose() * 300}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, _good string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(401, None), (1000, 1)], "doc_id long, quality int")
    rated = {r["doc_id"]: r for r in quality.rate(docs, quality.fit(docs.drop("_good"), labels)).collect()}
    assert len(rated) == len(texts) and all(0 <= r["score"] <= 1 for r in rated.values())
    assert all(r["predicted"] == (r["score"] >= 0.5) for r in rated.values())
    assert np.mean([rated[i]["predicted"] == (i % 3 > 0) for i in range(400, 600)]) > 0.97
    assert rated[1000]["score"] == rated[1001]["score"] and rated[1002]["predicted"] == 1


def test_quality_covers_the_end_of_a_text():
    model = quality.QualityModel.constant(0.5)
    model.filters[:, ord("#")] = 1
    model.weights[0] = -1
    clean = b"a" * (quality.CHUNK * 4 + 3)
    scores = model.score([clean, clean + b"######", b"######" + clean, b""])
    assert scores[0] == scores[3] == 0.5 and max(scores[1:3]) < 0.5


def test_quality_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.rate(docs, quality.fit(docs, labels)).first()["score"] == 0.5
    assert quality.rate(docs.limit(0), quality.fit(docs, labels)).count() == 0


def test_jobs_on_the_tables(spark, data_dir):
    root = f"{data_dir}/odd"
    table = lambda name: spark.read.parquet(f"{root}/{name}.parquet").collect()
    sound = {r["vec_id"]: r for r in table("embeddings") if r["embedding"] and all(x is not None and math.isfinite(x) for x in r["embedding"])}
    expected, _ = plain_codes({i: r["embedding"] for i, r in sound.items()}, 16, 64)
    sums = Counter()
    for i, r in sound.items():
        sums[r["label"]] += expected[i][1]
    found = {r["vec_id"]: (r["code"], r["error"], r["label_error"]) for r in queries.compressed_vectors(spark, root).collect()}
    assert found == {i: (*expected[i], sums[r["label"]]) for i, r in sound.items()}

    docs = {r["doc_id"]: r["text"] for r in table("documents")}
    expected = plain_sample(docs, [r["text"] for r in table("benchmark")])
    assert {r[0]: tuple(r[1:]) for r in queries.target_like_documents(spark, root).collect()} == expected

    rated = {r["doc_id"]: r for r in queries.document_quality(spark, root).collect()}
    known = [(r["quality"], rated[r["doc_id"]]) for r in table("labels") if r["doc_id"] in rated and r["quality"] is not None]
    assert rated.keys() == docs.keys()
    assert np.mean([r["predicted"] == good for good, r in known if r["held_out"]]) > 0.95
