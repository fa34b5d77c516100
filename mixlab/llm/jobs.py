"""Jobs of (spark, data_dir): each operator over the whole of its corpus table."""

from __future__ import annotations

import os
from collections.abc import Callable
from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mixlab.llm import partial_matching, toxicity
from mixlab.llm.clustering import cluster_vectors
from mixlab.llm.exact_dedup import exact_duplicates
from mixlab.llm.language import identify
from mixlab.llm.near_dedup import near_duplicates
from mixlab.llm.packing import pack_sequences
from mixlab.llm.pieces import encode_documents
from mixlab.llm.pseudonyms import pseudonymize
from mixlab.llm.secret_scan import find_secrets, listed
from mixlab.llm.spelling import count_words, spelling_variants
from mixlab.llm.tables import read
from mixlab.llm.warc import archive_pages


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of each piece's ids."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_sequences(read(spark, data_dir, "documents"), tokenizer_file, end_id=1)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents equal but for white space, and the one of each group that stays."""
    return exact_duplicates(read(spark, data_dir, "documents"))


def hashed_share(parts: int) -> Column:
    """A number below ``parts`` that depends on the document's id alone."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % parts


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance of every document to be toxic; a fifth of the labels is held out to measure it."""
    docs = read(spark, data_dir, "documents")
    held_out = hashed_share(5) == 0
    model = toxicity.fit(docs, read(spark, data_dir, "labels").filter(~held_out))
    scored = toxicity.score_documents(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds secrets, and how many look live or like published examples."""
    found = find_secrets(read(spark, data_dir, "documents"))
    certain = F.filter("spans", lambda s: s["kind"] < 3)

    def number(chosen: Callable[[Column], Column]) -> Column:
        return F.size(F.filter("spans", chosen)).cast("long")

    return found.select(
        "doc_id",
        number(lambda s: s["kind"] == 0).alias("n_assign"),
        number(lambda s: s["kind"] == 1).alias("n_access"),
        number(lambda s: s["kind"] == 2).alias("n_hex"),
        F.sha2(listed(certain), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        number(lambda s: s["live"]).alias("n_live"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their pairs of words, and the one of each that stays."""
    return near_duplicates(read(spark, data_dir, "documents"), words_in_run=2)


def corpus_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document's text is by a model of the corpus; a seventh of the documents is held out."""
    return partial_matching.score_documents(read(spark, data_dir, "documents"), hashed_share(7) != 2)


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as SentencePiece ids, each decoded again and compared."""
    return encode_documents(read(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def disguised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their personal data replaced.

    The key comes from ``spark.mixlab.pseudonyms.key``; without it a new one is drawn,
    and surrogates then differ from run to run.
    """
    key = spark.conf.get("spark.mixlab.pseudonyms.key", None) or token_hex(32)
    return pseudonymize(read(spark, data_dir, "documents").select("doc_id", "text"), key)


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every page, learned from the documents whose language is known."""
    return identify(read(spark, data_dir, "pages"), read(spark, data_dir, "documents").select("lang", "text"))


def word_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of all documents with the forms they are misspellings of; one in 97 loses a letter to have some to find."""
    return spelling_variants(count_words(read(spark, data_dir, "documents"), least_length=5, least_count=3, misspelt=97))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All vectors of 64 finite components in 16 clusters."""
    return cluster_vectors(read(spark, data_dir, "embeddings"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages from WARC archives with an index, equal payloads stored once."""
    return archive_pages(read(spark, data_dir, "pages"))
