"""Named jobs over the training-data tables, each a function of (spark, tables folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logmeter.llm import (
    bpe,
    decontaminate,
    extract,
    licenses,
    phrases,
    quality,
    simhash,
    tokencount,
    tokenstore,
    topk,
    toxicity,
    urlfilter,
)
from logmeter.session import fresh_folder, shared_root

END_ID = 2  # closes every document in a token store
TOXIC_SCORE = 0.5
URL_RULES = [
    urlfilter.Rule("block", "net"),
    urlfilter.Rule("allow", "example.net", "/en/"),
    urlfilter.Rule("block", "example.com", "/de/"),
    urlfilter.Rule("allow", "org", "/fr/"),
]
TOP_PHRASES = 2000  # per language
TOKEN_LIMIT = 2048  # context length that a document should fit


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the tokenizer folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document by byte-level BPE, decode the ids, and return digests of both."""
    return bpe_digests(table(spark, tables_dir, "documents"))


def bpe_digests(docs: DataFrame) -> DataFrame:
    """Token count and digests of the ids and of the text decoded from them, per document."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    return (docs.select("doc_id", bpe.encode("text", ranks).alias("token_ids"))
            .select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                    F.sha2("token_ids", 256).alias("ids_sha256"),
                    F.sha2(bpe.decode("token_ids", ranks), 256).alias("decoded_sha256")))


def token_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's ids as a packed token store and return what reads back from it."""
    path = fresh_folder(spark, "token-store")
    tokenstore.write_token_store(table(spark, tables_dir, "documents"), path,
                                 tokenizer_file("byte_bpe_50k.json"), END_ID)
    return tokenstore.read_token_store(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    tokens = tokencount.count_tokens("text", tokenizer_file("word_bpe_49k.json"))
    return (table(spark, tables_dir, "documents")
            .select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
                    tokens.alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT))


def contaminated(matches: Column) -> Column:
    """Whether at least 5 percent of a document's words, and any, stand in benchmark passages."""
    n_hit = F.size(matches["hits"])
    return (n_hit > 0) & (20 * n_hit >= matches["n_words"])


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how much of each document they are."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return contamination(docs, table(spark, tables_dir, "benchmark"))


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Words, hit words, items found and the verdict for every document."""
    matches = F.col("matches")
    return decontaminate.match_items(docs, items, output="matches").select(
        "doc_id", matches["n_words"].alias("n_words"), F.size(matches["hits"]).cast("long").alias("n_hit"),
        F.size(matches["items"]).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", matches["items"]), 256).alias("items_sha256"),
        contaminated(matches).alias("contaminated"))


def simhash_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document by SimHash, with the fingerprint in hex."""
    shared_root(spark)
    found = simhash.near_duplicates(table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def held_out() -> Column:
    """One fifth of all documents, by their ids, whose labels are for tests only."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity by its nearest labelled examples."""
    shared_root(spark)
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    index = toxicity.fit(docs, table(spark, tables_dir, "labels").where(~held_out()), "toxic")
    return docs.select("doc_id", held_out().alias("held_out"), toxicity.score(docs, index)["score"].alias("score")) \
        .withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Block or allow every page by its URL: by rule where one fits, else by the trees learnt from them."""
    shared_root(spark)
    return urlfilter.judge(table(spark, tables_dir, "pages"), URL_RULES)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page, without what surrounds the article."""
    return extract.extract(table(spark, tables_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors of highest inner product for every fiftieth embedding, in fixed point."""
    rows = table(spark, tables_dir, "embeddings").select(
        F.col("vec_id").cast("long").alias("id"), topk.scaled(F.col("embedding"), 256).alias("vector"))
    found = topk.highest_products(rows.where(F.col("id") % 50 == 0), rows, 5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that each document names or quotes, and how fully its best notice is there."""
    found = F.col("found")
    return (table(spark, tables_dir, "documents").select("doc_id", licenses.scan_licenses("text").alias("found"))
            .select("doc_id", F.size(found).alias("n_notices"),
                    F.array_sort(F.array_distinct(found["license"])).alias("licenses"),
                    F.coalesce(F.array_max(found["coverage"]), F.lit(0.0)).alias("coverage"), found.alias("notices")))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure every document, and keep those that break none of the quality rules."""
    judged = quality.judge(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return judged.withColumn("base_failed", ~quality.passes(quality.BASE_RULES)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words keep company most."""
    return phrases.collocations(table(spark, tables_dir, "documents"), TOP_PHRASES)
