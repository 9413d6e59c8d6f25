"""Each operator over a whole table folder, as a scheduled run would apply it.

Functions take a session and the folder with the tables, and return one row
per document, page or vector with counts and digests that a later run, or
another system, can be compared with.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm import bytebpe, collocations, contamination, languages, mainhtml, minhash, personal, resampling, substrings, tokenfiles, toxicity, urls, vectors
from tiffin.operators.lineage import checkpoint_folder, materialize

# Hosts and paths to leave out of a crawl, and exceptions to them.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
TOXIC_FROM = 0.3
END_OF_DOCUMENT = 1


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages may be crawled, and the rule that says so."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(read(spark, folder, "pages").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and of how many items."""
    found = contamination.find_contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of nearly equal embeddings."""
    return vectors.near_duplicate_vectors(read(spark, folder, "embeddings"))


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document an earlier one already has, and what is left."""
    cut = substrings.remove_repeats(read(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE ids of each document and the text decoded from them, as digests."""
    return bytebpe.round_trip_digests(read(spark, folder, "documents"), bytebpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    return toxicity.train(docs, labels.where(~held_out(F.col("doc_id"))))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, toxicity_model(docs, read(spark, folder, "labels")), columns=["doc_id"])
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def toxicity_report(docs: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """Per language, how well toxicity scores agree with labels (0 or 1) that they were not learned from.

    Labelled texts are dealt into ``folds`` by a hash of the text, so equal
    texts are held out together. Each fold is scored by a model of the others.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic").join(docs.where("text is not null").select("doc_id", "text", "lang"), "doc_id")
    known = materialize(known.withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(folds))), "labelled-texts")
    scored = []
    for fold in range(folds):
        learned = known.where(F.col("fold") != fold)
        scored.append(toxicity.score(known.where(F.col("fold") == fold), toxicity.train(learned, learned.select("doc_id", "toxic")), columns=["lang", "toxic"]))
    marked, toxic = F.col("score") >= TOXIC_FROM, F.col("toxic") == 1
    counts = reduce(DataFrame.union, scored).groupBy("lang").agg(
        F.count("*").alias("labelled"), F.count_if(toxic).alias("toxic"), F.count_if(toxic & marked).alias("caught"), F.count_if(~toxic & marked).alias("false_alarms")
    )
    return counts.withColumn("accuracy", F.expr("(caught + labelled - toxic - false_alarms) / labelled"))


def held_out_toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    return toxicity_report(read(spark, folder, "documents"), read(spark, folder, "labels"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nearly all pairs of neighbouring words."""
    return minhash.near_duplicates(read(spark, folder, "documents"), width=2)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as binary token files under the checkpoint folder, and read them back."""
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    target = f"{checkpoint_folder(spark)}/token-files-{uuid.uuid4().hex}"
    return tokenfiles.read_token_files(tokenfiles.write_token_files(read(spark, folder, "documents"), definition, target, END_OF_DOCUMENT, fold_case=True))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    return mainhtml.extract_pages(read(spark, folder, "pages")).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = personal.find_personal_data(docs, personal.train(docs), columns=["doc_id"])
    base = F.filter("spans", lambda s: s["base"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal.KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from the labels of four fifths of them."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang")
    unseen = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = languages.identify(docs, languages.train(docs.where(~unseen)), columns=["doc_id"])
    return found.select("doc_id", unseen.alias("held_out"), "lang_pred", "score")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(read(spark, folder, "documents"), least=100, top=2_000)


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A draw of one in twenty documents, weighted by their likeness to the benchmark texts."""
    return resampling.resample(read(spark, folder, "documents"), read(spark, folder, "benchmark"), percent=5, seed=42)
