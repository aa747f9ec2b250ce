"""The text operators over a folder of tables: documents, embeddings, pages and labels.

Each function takes a session and the folder and returns a table. Here the
operators' results are cut down to numbers and digests; the operators
themselves return texts, ids and files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeweave.llm.alignment import align
from edgeweave.llm.common import table
from edgeweave.llm.jaccard import near_duplicates
from edgeweave.llm.licenses import find_licenses
from edgeweave.llm.line_chunks import drop_repeated_chunks
from edgeweave.llm.mixing import mix
from edgeweave.llm.neighbours import nearest_neighbours
from edgeweave.llm.quality_rules import judge
from edgeweave.llm.repeats import remove_repeats
from edgeweave.llm.token_chunks import encode
from edgeweave.llm.url_rules import judge_urls
from edgeweave.llm.weak_labels import classify

TOKENIZER = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"


def tokenizer_file(name: str = TOKENIZER) -> str:
    """A tokenizer, by default the byte-level BPE, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_digests(encoded: DataFrame, *more: str) -> DataFrame:
    """Token count and digests of ids (little-endian, 32 bits) and of the text they give back."""
    n = (F.octet_length("ids") / 4).cast("bigint")
    return encoded.select("doc_id", n.alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"), *more)


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Label the licenses that documents name or quote."""
    return find_licenses(table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by plain counts and by its likeness to documents labelled good and not toxic."""
    trusted = table(spark, folder, "labels").where("quality = 1 and toxic = 0")
    return judge(table(spark, folder, "documents"), trusted)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL. The number in a page's path names the document whose label it takes; poor and toxic ones are bad."""
    pages = table(spark, folder, "pages")
    named = pages.select("page_id", F.expr(r"try_cast(regexp_extract(url, '/([0-9]+)', 1) as bigint)").alias("doc_id"))
    labels = table(spark, folder, "labels").select("doc_id", F.expr("quality = 0 or toxic = 1").alias("bad"))
    return judge_urls(pages, named.join(labels, "doc_id").select("page_id", "bad"))


def unrepeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that earlier ones have."""
    kept = F.sha2("kept", 256).alias("kept_sha256")
    return remove_repeats(table(spark, folder, "documents")).select("doc_id", "n_bytes", "n_removed", "n_spans", kept)


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document to token ids and back."""
    return token_digests(encode(table(spark, folder, "documents").select("doc_id", "text"), tokenizer_file()))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by a scorer that learnt from overlapping rules of thumb."""
    return classify(table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word shingles."""
    return near_duplicates(table(spark, folder, "documents"), words=3, percent=90)


def unrepeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of several lines that an earlier place already has."""
    return drop_repeated_chunks(table(spark, folder, "documents")).select("doc_id", "text", "n_removed")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document is taken so that sources come out at their weights."""
    return mix(table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers lie over one another in every document."""
    return align(table(spark, folder, "documents"), tokenizer_file(), tokenizer_file(PIECES))
