"""From raw documents to token ids, in five stages.

Each stage takes (spark, docs, folder) and returns a table; the next one reads
it back from storage. All but the last keep the columns of documents.

1. quality classifier: documents that the scorer rejects go.
2. line dedup: long paragraphs and passages of several lines stay only where
   they come first. A document of which nothing is left goes.
3. near duplicates: one document of each group stays.
4. mixing: documents are repeated or left out so that sources reach their weights.
5. encoding: token ids of every document that the mix holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeweave.llm.common import stored, table
from edgeweave.llm.jaccard import one_of_each
from edgeweave.llm.line_chunks import drop_repeated_chunks
from edgeweave.llm.mixing import mixed_documents
from edgeweave.llm.queries import token_digests, tokenizer_file
from edgeweave.llm.token_chunks import encode
from edgeweave.llm.weak_labels import good_documents


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return good_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    cut = drop_repeated_chunks(docs)
    left = (F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return cut.where(left).withColumn("n_chars", F.char_length("text").cast("bigint")).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return one_of_each(docs, words=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixed_documents(docs)


def to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, token count and digests, and the ids as little-endian 32-bit integers."""
    encoded = encode(docs.select("doc_id", "text"), tokenizer_file())
    return token_digests(encoded, "ids")


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each),
    ("mixing", mix_sources),
    ("encoding", to_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
