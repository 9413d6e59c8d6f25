"""From crawled documents to training tokens, stage by stage.

Each stage takes the documents that its predecessor kept. Its result is
written as Parquet before the next one reads it, so a lost executor never
sets the pipeline back by more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm import bytebpe, contamination, minhash, personal, queries, toxicity
from tiffin.operators.lineage import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that score as toxic."""
    model = queries.toxicity_model(docs, queries.read(spark, folder, "labels"))
    return toxicity.score(docs, model).where(F.col("score") < queries.TOXIC_FROM).drop("score")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return docs.join(minhash.near_duplicates(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold a benchmark passage."""
    found = contamination.find_contamination(docs, queries.read(spark, folder, "benchmark"))
    return docs.join(found.where("n_hit > 0").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the kind of datum in place of each e-mail address, IP address, card and phone number."""
    found = personal.find_personal_data(docs, personal.train(docs), columns=[c for c in docs.columns if c != "text"], masked=True)
    return found.withColumns({"text": F.col("masked"), "n_chars": F.char_length("masked").cast("long")}).select(docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document (``token_ids``, little-endian unsigned 32-bit integers) and the text they decode to."""
    ranks = bytebpe.read_ranks(queries.tokenizer_file("byte_bpe_50k.tiktoken"))
    decoded = bytebpe.encode(docs, ranks, decoded=True)
    return decoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("personal data", mask_personal_data),
    ("byte-level BPE", to_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``; returns the last one's result."""
    docs = queries.read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
