"""Runnable jobs over a folder of corpus tables: each takes (spark, root) and returns a DataFrame.

``root`` holds documents, labels, benchmark, pages, embeddings and conversations as Parquet tables.
Tokenizer files are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm import bpe, importance, language_id, mixing, near_duplicates, nearest, neighbours, quality, spot_signatures, token_counts
from usagelens.llm import url_filters, vector_codes
from usagelens.llm.components import written


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    file = _tokenizer("byte_bpe_50k.json")
    docs = _table(spark, root, "documents").select("doc_id", "text")
    encoded = bpe.encode(docs, file).select("doc_id", "token_ids")
    return bpe.decode(encoded, file).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 4,096-token context."""
    return token_counts.count_tokens(_table(spark, root, "documents"), _tokenizer("piece_bpe_32k.model"))


#: Web rules of the corpus: which parts of a domain are taken.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's address."""
    pages = _table(spark, root, "pages").select("page_id", "url")
    return url_filters.judge_urls(pages, URL_RULES).drop("url")


#: Documents with a near-duplicate up to which their groups are broadcast to the fingerprints.
BROADCAST_GROUPED = 2_000_000


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of a half-replaced edit, their likeness, and near-duplicates.

    The edit swaps the last half of the text for the start of the next document. Near-duplicates
    among all documents have the same ``group_id``, the least id of their group.
    """
    docs = _table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # More ranges than tasks, so that ranges which share a task even out.
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = neighbours.with_next(docs, "doc_id", ["text"], ranges, {"found": spot_signatures.signatures(F.col("text"))})
    half = F.floor(F.length("text") / 2).cast("int")
    edits = pairs.withColumn("edited", F.concat(F.left("text", F.length("text") - half), F.left("next_text", half)))
    edits = edits.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        "found",
        spot_signatures.signatures(F.col("edited")).alias("edited_found"),
        spot_signatures.likeness(F.col("found"), F.col("next_found")).alias("near_next"),
    )
    edits = written(edits, "fingerprints")
    groups = spot_signatures.similar_groups(edits)
    if groups.count() <= BROADCAST_GROUPED:
        groups = F.broadcast(groups)
    return edits.join(groups, "doc_id", "left").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        spot_signatures.fingerprint(F.col("found")).alias("fingerprint"),
        spot_signatures.fingerprint(F.col("edited_found")).alias("edited_fingerprint"),
        spot_signatures.likeness(F.col("found"), F.col("edited_found")).alias("near_edited"),
        "near_next",
        F.coalesce("group_id", "doc_id").alias("group_id"),
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their two-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, root, "documents"), words=2)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang")
    model = language_id.fit(docs.where(~language_id.held_out()))
    found = language_id.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", language_id.held_out().alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = _table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest.top_k(nearest.quantized(vectors, dimensions=64), F.col("id") % 50 == 0, k=5, dimensions=64)


#: Sources by domain; all others are web text.
DOMAINS = {"books": ("src15", "src16", "src17"), "reference": ("src18", "src19")}
#: Target weights among siblings: domains, and languages within the web.
MIX_WEIGHTS = {("web",): 6, ("books",): 3, ("reference",): 1, ("web", "en"): 4}


def mix_levels() -> dict[str, Column]:
    """The tree of the mix: domain, language, source."""
    domain = F.lit("web")
    for name, sources in DOMAINS.items():
        domain = F.when(F.col("source").isin(*sources), name).otherwise(domain)
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}


def weighted_mix(spark: SparkSession, root: str) -> DataFrame:
    """A training mix of as many tokens as the corpus has, small domains repeated up to four times."""
    return mixing.mix(_table(spark, root, "documents"), mix_levels(), MIX_WEIGHTS, share=1.0, epochs=4)


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 16-part code of every vector, its squared error, and the error summed over its label."""
    vectors = _table(spark, root, "embeddings").select("vec_id", "label", "embedding")
    coded, codebooks = vector_codes.compress(vectors, dimensions=64, key="vec_id", vector="embedding")
    coded = written(coded, "vector-codes")
    sums = coded.groupBy(F.col("label").alias("known")).agg(F.sum("error").alias("label_error"))
    return coded.join(sums, F.col("label").eqNullSafe(F.col("known"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks.digest()).alias("codebooks_sha256")
    )


def target_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the rank of the five percent drawn by it."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return importance.resample(docs, _table(spark, root, "benchmark"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = quality.fit(docs, _table(spark, root, "labels").where(~held_out))
    rated = quality.rate(docs, model)
    return rated.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")
