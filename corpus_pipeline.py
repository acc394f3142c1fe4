"""From raw documents to a clean, tokenized training corpus.

Each stage is a function of (spark, docs, tables folder). What it returns is
written as Parquet and read again as the documents of the next stage. All
stages but the last return the columns of the documents they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmeter.llm import bpe, decontaminate, simhash, toxicity
from logmeter.llm.columns import unused_name
from logmeter.llm.queries import TOXIC_SCORE, contaminated, held_out, table, tokenizer_file
from logmeter.session import fresh_folder, shared_root


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that score below the toxicity threshold."""
    labels = table(spark, tables_dir, "labels").where(~held_out())
    index = toxicity.fit(docs, labels, "toxic")
    return docs.where(toxicity.score(docs, index)["score"] < TOXIC_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep of each SimHash class the document with the smallest id.

    Rows without an id stay. Rows that share an id stay if one of them
    stands for its class, and of those with equal texts only one does.
    """
    ids = (simhash.near_duplicates(docs).where(F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").alias("id"))
           .agg(F.bool_or(F.col("doc_id") == F.col("component_id")).alias("stays"), F.count(F.lit(1)).alias("rows"))
           .where(~F.col("stays") | (F.col("rows") > 1)).checkpoint())
    repeated = docs.join(ids.where("stays"), docs["doc_id"] == ids["id"], "left_semi")
    return docs.join(ids, docs["doc_id"] == ids["id"], "left_anti").union(repeated.dropDuplicates(["doc_id", "text"]))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that are not made of benchmark passages."""
    matches = unused_name(docs, "matches")
    found = decontaminate.match_items(docs, table(spark, tables_dir, "benchmark"), output=matches)
    return found.where(~contaminated(F.col(matches))).drop(matches)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode each document; its ids decode to the digest of its text."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    return (docs.select("doc_id", "lang", "source", bpe.encode("text", ranks).alias("token_ids"))
            .withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))
            .withColumn("decoded_sha256", F.sha2(bpe.decode("token_ids", ranks), 256)))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    shared_root(spark)
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = fresh_folder(spark, f"corpus-{name}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
