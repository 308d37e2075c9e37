"""Corpus jobs: each applies one operator, with production settings, to a whole stored table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from conversio.llm import bins, bpe, clusters, jaccard, licences, lines, packing, quality, repeats, sharding, spelling, urls, vectors
from conversio.sources.tables import read_table

#: Sites and paths with a fixed decision.
URL_RULES = [
    urls.UrlRule("com", "/", "allow"),
    urls.UrlRule("example.com", "/en/", "block"),
    urls.UrlRule("www.example.com", "/en/", "allow"),
    urls.UrlRule("net", "/es/", "block"),
    urls.UrlRule("net", "/fr/", "block"),
]


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer file; the folder defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_text("word_bpe_49k.json"))


def link_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of embeddings with equal labels and a cosine of at least 0.98."""
    return vectors.link_vectors(read_table(spark, folder, "embeddings"))


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Block or allow every page by its URL."""
    return urls.judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def link_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of every document, by its five-word sequences."""
    return jaccard.near_copies(read_table(spark, folder, "documents"))


def encode_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; return digests of the ids and of the decoded text."""
    return bpe.round_trip_digests(read_table(spark, folder, "documents"), tokenizer_text("byte_bpe_50k.json"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    model = quality.fit_line_model(documents, read_table(spark, folder, "labels"))
    return quality.judge_documents(documents, model).drop("text")


def shard_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents to 24 even shards."""
    return sharding.place_documents(read_table(spark, folder, "documents"))


def scan_corpus_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence sentences and licences of every document."""
    return licences.scan_licences(read_table(spark, folder, "documents"))


def find_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once."""
    return repeats.repeat_digests(read_table(spark, folder, "documents"))


def drop_like_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without lines that an earlier line of the corpus is like, and the numbers of those lines."""
    return lines.drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster and distance of every usable embedding after three rounds with 16 centroids."""
    return clusters.cluster_vectors(read_table(spark, folder, "embeddings"))


def pack_whole_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents, whole where they fit, into as few sequences of 2048 tokens as can be found."""
    return bins.pack_whole_documents(read_table(spark, folder, "documents"), tokenizer_text("byte_bpe_50k.json"))


def group_corpus_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent words of all documents with the more frequent word that each is a variant of."""
    return spelling.group_variants(read_table(spark, folder, "documents"))
