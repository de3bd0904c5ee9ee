"""Ready-to-run jobs over a folder holding ``documents``, ``embeddings`` and ``benchmark`` as Parquet.

Each function takes a ``SparkSession`` and the folder, applies one operator to
the whole of its table and returns one row per document, vector or piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm import contamination, embedding_groups, language, licenses, ngram_scores, packing, pieces, repeated_strings, repeated_windows, simhash, token_counts
from eventlake.llm.tables import table


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, folder, "documents")
    samples = language.language_samples(docs.where(language.fold("doc_id", 4) != 2))
    found = language.identify(docs, samples, keep=["doc_id"])
    return found.select(
        "doc_id", (language.fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "margin", "rejected"
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group: 3-word shingles, 2 bits apart at most."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces and their places in sequences of 4096 tokens."""
    tokenizer = packing.default_tokenizer("word_bpe_49k.json")
    return packing.pack(packing.token_pieces(table(spark, folder, "documents"), tokenizer, capacity=4096, end_id=1), capacity=4096)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words that lie in passages of ten words shared with benchmark items."""
    found = contamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"), window=10, keep=["doc_id"])
    items = F.array_join(F.array_sort("items"), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(items.cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it has more than 512 tokens."""
    found = token_counts.count_tokens(table(spark, folder, "documents"), packing.default_tokenizer("byte_bpe_50k.json"), keep=["doc_id"])
    return found.withColumn("over_limit", F.col("n_tokens") > 512)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's licence notices."""
    return licenses.scan_licenses(table(spark, folder, "documents"), keep=["doc_id"])


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's number of near-duplicates (cosine 0.9 or more) and its group."""
    found = embedding_groups.link_embeddings(table(spark, folder, "embeddings"), min_cosine=0.9)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 20 words that occur earlier."""
    found = repeated_windows.drop_repeated_passages(table(spark, folder, "documents"), window=20)
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def repeated_strings_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the strings of 200 bytes that occur more than once."""
    found = repeated_strings.drop_repeated_strings(table(spark, folder, "documents"), length=200)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("data", 256).alias("kept_sha256"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log-probability under a model of four fifths of them."""
    docs = table(spark, folder, "documents")
    held_out = language.fold("doc_id", 5) == 1
    found = ngram_scores.score_texts(docs.withColumn("learned", ~held_out), "learned")
    columns = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return found.select("doc_id", held_out.alias("held_out"), *columns)


def encoded_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of sentencepiece ids, and digests of the ids and of the text they decode to."""
    model = packing.default_tokenizer("piece_bpe_32k.model")
    found = pieces.encode_texts(table(spark, folder, "documents"), model, keep=["doc_id"], decode=True)
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(listed.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
