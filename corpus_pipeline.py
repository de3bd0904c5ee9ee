"""From raw documents to packed training sequences.

Each stage takes the documents its predecessor kept and returns those it
keeps, in the same columns; the last one returns the packed token pieces.
Between stages the documents are stored, so a lost executor never costs more
than the stage at work.

Further columns of the documents pass through unchanged, whatever their names.
Repeated rows are documents of their own, and an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm import contamination, language, packing, repeated_strings, simhash
from eventlake.llm.tables import table
from eventlake.session import stored

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
READ = ("doc_id", "text", "lang")


def keeps_columns(stage: Stage) -> Stage:
    """``stage`` with the columns it doesn't read set aside under names that its own can't take."""

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        aside = {c: f"column {i}" for i, c in enumerate(docs.columns) if c not in READ}
        found = stage(spark, docs.withColumnsRenamed(aside), sf_dir)
        found = found.select(*[F.col(aside.get(c, c)).alias(c) for c in docs.columns])
        if "n_chars" in docs.columns:
            found = found.withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))
        return found

    return run


@keeps_columns
def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose language can't be told, null and empty texts among them."""
    samples = language.language_samples(docs)
    return language.identify(docs, samples).where("not rejected")


@keeps_columns
def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document of smallest id of each group of near-duplicates; texts without words are one group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


@keeps_columns
def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts strings of 200 bytes that occurred earlier out of the texts; the first copy stays.

    Null and short texts stay as they are; of a text that is all repeats
    nothing may be left but its row.
    """
    return repeated_strings.cut_repeated_strings(docs, length=200, keep_first=True)


@keeps_columns
def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages of ten words shared with benchmark items out of the texts; a null text becomes an empty one."""
    return contamination.find_leaks(docs, table(spark, sf_dir, "benchmark"), window=10, clean=True)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents' tokens into sequences of 4096; a null or empty text is its end token alone."""
    pieces = packing.token_pieces(docs, packing.default_tokenizer("word_bpe_49k.json"), capacity=4096)
    return packing.pack(pieces, capacity=4096)


STAGES = [
    ("language identification", keep_identified),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("repeated text removal", cut_repeated_text),
    ("benchmark decontamination", cut_benchmark_passages),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed pieces of all documents in ``sf_dir`` that the stages keep."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
