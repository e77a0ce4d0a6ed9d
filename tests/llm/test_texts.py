"""Operations on document texts against libraries, brute force and built odd rows."""

from __future__ import annotations

import os
import random
import time
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from usagelens.llm import bpe, language_id, mixing, neighbours, spot_signatures, token_counts
from usagelens.llm.components import Tables, components, written
from usagelens.llm.near_duplicates import near_duplicates
from usagelens.llm.shingles import parity_sketch

#: Made-up texts: nothing, white space, control strings, scripts, a text without spaces.
ODD = [
    None, "", " ", "a", "  two  spaces ", "\n\n a\n \nb", "x<|endoftext|> y<s> </s>", "日本語 テスト 😀😀",
    "it's we'LL don't", "aaaa aaaaaaaaaaa", "x" * 5000, "tab\tx\x1c\x85 q\x00", "a　 b 　 c", "2024 ▁ 0123",
]


@pytest.fixture(scope="module")
def tokenizers() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, text, "clash") for n, text in enumerate([*ODD, ODD[7]])]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")


def test_bpe_equals_the_library_and_round_trips(docs, tokenizers):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = bpe.decode(bpe.encode(docs, path), path).collect()
    assert len(rows) == len(ODD) + 1
    for row in rows:
        assert row["token_ids"] == library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["decoded"] == (row["text"] or "")
    assert bpe.encode(docs.limit(0), path).count() == 0


def test_token_counts_equal_the_library(docs, tokenizers):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    for row in token_counts.count_tokens(docs, path, limit=100).collect():
        text = ([*ODD, ODD[7]])[row["doc_id"]] or ""
        assert row["n_tokens"] == len(library.encode(text))
        assert (row["n_bytes"], row["over_limit"]) == (len(text.encode()), row["n_tokens"] > 100)


def test_long_texts_without_spaces_are_counted_in_chunks(tokenizers):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    with open(path, "rb") as file:
        counter = token_counts.transducer(file.read())
    pick = random.Random(2)
    words = ["inter", "nation", "al", "ization", "der", "über", "the", "1", "x", "日本", "==", "ing"]
    texts = ["".join(pick.choices(words, k=350_000)), "a b", "a" * 30_001, "ab" * 20_000 + " c", "=" * 40_000]
    assert len(texts[0]) > 1_000_000
    runs = []
    run = counter._run
    counter._run = lambda codes, starts, *more: runs.append(len(starts)) or run(codes, starts, *more)
    try:
        assert counter.count(texts).tolist() == [len(library.encode(t)) for t in texts]
    finally:
        del counter._run
    assert runs[0] > 500


def _sets(rows):
    for key, text in rows:
        words = (text or "").lower().split()
        yield key, {tuple(words[k : k + 2]) for k in range(len(words) - 1)} or ({tuple(words)} if words else set())


def test_near_duplicates_equal_brute_force(spark):
    pick = random.Random(3)
    rows = [(100, None), (101, ""), (102, "one"), (103, "ONE"), (104, "one"), (105, "a b"), (106, " \n")]
    for group in range(6):
        words = [f"w{pick.randrange(4000)}" for _ in range(80)]
        for copy in range(8):
            changed = [pick.choice(["x", "y", "z"]) if pick.random() < 0.012 * copy else w for w in words]
            rows.append((group * 10 + copy, " ".join(changed)))
    sets = dict(_sets(rows))
    root = {key: key for key in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = sorted((root[a], root[b]), reverse=True)
            root = {k: new if r == old else r for k, r in root.items()}
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("digest", F.lit("clash"))
    for thorough in (False, True):
        found = near_duplicates(docs, words=2, thorough=thorough).collect()
        got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found}
        assert got == {key: (len(sets[key]), root[key], root[key] == key) for key in sets}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_a_passage_that_many_documents_share_is_searched_in_parts(spark, monkeypatch):
    monkeypatch.setattr("usagelens.llm.near_duplicates.LIST_PART", 5)
    pick = random.Random(8)
    passage = [f"p{n}" for n in range(40)]  # three quarters of each text, so nearly alike enough
    own = [[f"w{pick.randrange(10**6)}" for _ in range(14)] for _ in range(60)]
    rows = [(n, " ".join(passage + words)) for n, words in enumerate(own)]
    rows += [(100 + n, " ".join([*passage, *words[:-1], "end"])) for n, words in enumerate(own)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=2, thorough=True).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {n: n % 100 for n, _ in rows}


def test_parity_sketches_differ_in_at_most_as_many_bits_as_the_sets():
    pick = np.random.default_rng(5)
    for size in (0, 1, 150, 3000):
        kept = pick.integers(0, 2**64, size, np.uint64)
        for more in (0, 1, 40, 2000):
            other = np.concatenate([kept, pick.integers(0, 2**64, more, np.uint64)])
            differing = sum(int(x).bit_count() for x in (parity_sketch(kept) ^ parity_sketch(other)).view(np.uint64))
            assert differing <= more and (differing - more) % 2 == 0
            assert more > 40 or differing >= 0.8 * more


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(30)] + [(100, k) for k in range(101, 120)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    roots = {r["node"]: r["root"] for r in found}
    assert len({roots[k] for k in range(31)}) == len({roots[k] for k in range(100, 120)}) == 1
    assert len(set(roots.values())) == 2


def test_language_id_on_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet")).select("doc_id", "text", "lang")
    model = language_id.fit(docs.where(~language_id.held_out()))
    tested = language_id.identify(docs.where(language_id.held_out()).where("lang IS NOT NULL"), model)
    assert tested.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    odd = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string")
    assert {tuple(r) for r in language_id.identify(odd, model).collect()} == {(t, "und", 0.0) for t in (None, "", "12 !")}
    assert language_id.fit(docs.limit(0)) is None


def test_fingerprints_and_neighbours(spark, docs):
    texts = ["the cat sat on the warm mat and slept well", "the cat sat on the warm mat and ran away", "1 2 3", "x", None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = rows.withColumn("found", spot_signatures.signatures(F.col("text")))
    got = neighbours.with_next(found, "doc_id", ["text", "found"], 3).orderBy("doc_id")
    got = got.withColumn("near", spot_signatures.likeness(F.col("found"), F.col("next_found"))).collect()
    assert [r["next_text"] for r in got] == [*texts[1:], texts[0]]
    assert 0.3 < got[0]["near"] < 1 and got[1]["near"] == 0 and got[4]["near"] == 1


def test_fingerprints_cover_text_without_common_words(spark):
    numbers = [f"n{k}" for k in range(40)]
    table, prose = " ".join(numbers), "the cat sat on the mat "
    texts = [table, " ".join([*numbers[:20], *reversed(numbers[20:])]), prose + table, prose + table[::-1], "\n".join(numbers)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r["found"] for r in rows.orderBy("doc_id").select(spot_signatures.signatures(F.col("text")).alias("found")).collect()]
    assert len(found[0]) == 39 and found[4] == found[0]
    assert len(set(found[0]) & set(found[1])) == 19
    assert len(found[2]) > 30 and len(set(found[2]) & set(found[3])) < 5


def test_similar_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spot_signatures, "LIST_PART", 7)
    monkeypatch.setattr(spot_signatures, "LONG_LIST", 5)
    draw = random.Random(5)
    sets = [set(), {1}, {1}]
    for size in (1, 2, 4, 5, 6, 10, 30, 80):
        for _ in range(4):
            base = {draw.randrange(-500, 500) for _ in range(size)} | {7}
            for _ in range(12):
                kept = {s for s in base if draw.random() > 0.12}
                sets.append(kept | {draw.randrange(-500, 500) for _ in range(draw.randrange(1 + size // 8))})
    draw.shuffle(sets)
    docs = spark.createDataFrame([(n, sorted(s)) for n, s in enumerate(sets)], "doc_id long, found array<int>")
    for percent in (60, 80):
        group = list(range(len(sets)))
        for a, b in combinations(range(len(sets)), 2):
            alike = sets[a] == sets[b] or 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
            if alike and group[a] != group[b]:
                least, most = sorted((group[a], group[b]))
                group = [least if g == most else g for g in group]
        want = {(n, g) for n, g in enumerate(group) if group.count(g) > 1}
        assert {tuple(r) for r in spot_signatures.similar_groups(docs, percent).collect()} == want
    assert spot_signatures.similar_groups(docs.limit(0)).count() == 0


def test_budget_goes_to_siblings_first():
    supply = {("a", "x"): 10, ("a", "y"): 100, ("b", "z"): 1000}
    assert mixing.leaf_budgets(supply, {}, 100, 1) == {("a", "x"): 10, ("a", "y"): 40, ("b", "z"): 50}
    assert mixing.leaf_budgets(supply, {}, 600, 1) == {("a", "x"): 10, ("a", "y"): 100, ("b", "z"): 490}
    assert mixing.leaf_budgets(supply, {("a",): 0}, 600, 1)[("b", "z")] == 600


def test_mix_meets_budgets_and_repeats_small_sources(spark):
    rows = [(n, "x" * 40, "big" if n % 10 else None) for n in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    drawn = mixing.mix(docs, {"source": F.col("source")}, {}, share=0.4, epochs=3)
    counts = {tuple(r)[:2]: r["count"] for r in drawn.groupBy("source", "epoch").count().collect()}
    assert counts == {("big", 1): 400, (None, 1): 200, (None, 2): 200}
    assert mixing.mix(docs.limit(0), {"source": F.col("source")}, {}, share=0.4).count() == 0


def test_mix_keeps_columns_that_are_named_like_its_own(spark):
    docs = spark.createDataFrame([(1, "some text", "a", 7, 8, 9)], "doc_id long, text string, source string, _times int, _row int, _source int")
    assert [tuple(r) for r in mixing.mix(docs, {"source": F.col("source")}, {}, share=1.0).collect()] == [(1, "some text", "a", 7, 8, 9, 1)]


def test_pipeline_meets_the_target_weights(spark):
    sources = ["src1"] * 600 + ["src15"] * 150 + ["src18"] * 50
    docs = spark.createDataFrame([(n, "x" * 40, "en", s) for n, s in enumerate(sources)], "doc_id long, text string, lang string, source string")
    drawn = corpus_pipeline.weighted_sources(spark, docs, "")
    assert {r["source"]: r["count"] for r in drawn.groupBy("source").count().collect()} == {"src1": 480, "src15": 240, "src18": 80}


@pytest.mark.parametrize("write", [written, lambda df, name: Tables(df.sparkSession, name).write(df, name)], ids=["written", "Tables"])
def test_written_tables_leave_no_shuffle_files(spark, write):
    """Texts that were shuffled into a table would otherwise fill the disk until the job's end."""
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled() -> set[str]:
        files = disk.getAllFiles()
        names = (files.apply(k).getName() for k in range(files.size()))
        return {n for n in names if n.startswith("shuffle_") and n.endswith(".data")}

    before = shuffled()
    write(spark.range(1000).repartition(3, "id"), "numbers")
    until = time.time() + 10  # files are removed in the background
    while shuffled() - before and time.time() < until:
        time.sleep(0.1)
    assert not shuffled() - before
