"""The operators of this package over whole tables: one function of ``(spark, folder)`` each.

``folder`` holds ``documents.parquet``, ``pages.parquet``, ``embeddings.parquet`` and
``labels.parquet``; the tokenizer's folder comes from ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..sources.tables import read_table
from . import (exact_copies, language, lexicon, line_copies, near_copies, near_vectors, packing,
               page_text, page_urls, personal_data, secrets)


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose texts are equal but for white space."""
    copies = exact_copies.exact_copies(spark, f"{root.rstrip('/')}/documents.parquet")
    return copies.withColumnRenamed("digest", "text_sha256")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Passwords, keys and tokens in all documents, with those that one source alone holds."""
    return secrets.secret_spans(read_table(spark, root, "documents"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their pairs of neighbouring words."""
    return near_copies.near_copy_groups(read_table(spark, root, "documents"), words=2)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents as tokens in training sequences without padding."""
    return packing.piece_checksums(read_table(spark, root, "documents"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the decoded text."""
    return lexicon.token_digests(read_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a model trained on four fifths of the labelled ones."""
    return language.identify_languages(read_table(spark, root, "documents"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every page allowed or blocked by URL rules or its host's share of bad or toxic documents."""
    bad = F.greatest(F.lit(1) - F.col("quality"), F.col("toxic"))
    outcomes = read_table(spark, root, "labels").select("doc_id", bad.alias("bad"))
    return page_urls.judge_pages(read_table(spark, root, "pages"), outcomes)


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extract_text(read_table(spark, root, "pages"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings of one label that point almost the same way."""
    return near_vectors.near_vectors(read_table(spark, root, "embeddings"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that an earlier line already says, word for word or nearly."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return line_copies.remove_repeated_lines(docs, least=1)


def personal_data_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Addresses, card and account numbers, phones and logins in all documents."""
    return personal_data.personal_data_spans(read_table(spark, root, "documents"))
