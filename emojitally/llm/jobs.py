"""Text-corpus jobs, each ``(spark, tables_folder) -> DataFrame`` over a whole table.

The folder holds one Parquet table per name: ``documents`` (doc_id, text, lang,
source), ``labels`` (doc_id, toxic), ``benchmark`` (item_id, text), ``pages``
(page_id, url) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emojitally.llm import contamination, fingerprints, inner_products, languages, licenses, lines, mixing, \
    substrings, toxicity, urls, whitening
from emojitally.llm.holdout import held_out


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def texts_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of every text after removing passages of 35 words that stand elsewhere too."""
    documents = read_table(spark, folder, "documents")
    return substrings.digest_of_kept_text(substrings.remove_repeated_passages(documents))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the smallest id among the documents linked to it."""
    groups = fingerprints.near_duplicate_groups(read_table(spark, folder, "documents"), shingle=3, distance=3)
    return groups.select("doc_id", fingerprints.unsigned_hex("bits").alias("fingerprint"), "component_id")


def texts_without_site_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that its source repeats on many documents."""
    documents = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return lines.remove_boilerplate(documents)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix takes that weighs the sources 5, 2, 1 in turn."""
    documents = read_table(spark, folder, "documents").select("doc_id", "source", mixing.word_count().alias("size"))
    mix = mixing.mix_sources(documents, F.col("size"))
    return mix.select("row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                      "copies")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the rows that are not held out."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang",
                                                              held_out("doc_id").alias("held_out"))
    model = languages.learn_languages(documents.filter("not held_out"))
    return languages.identify_languages(documents.drop("lang"), model).select("doc_id", "held_out", "lang_pred",
                                                                              "score", "rejected")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, and its offending sentences, learned from labels that are not held out."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", held_out("doc_id").alias("held_out"))
    labels = read_table(spark, folder, "labels").filter(~held_out("doc_id"))
    model = toxicity.learn_toxicity(documents.filter("not held_out"), labels)
    return (toxicity.score_toxicity(documents, model)
            .select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"),
                    "offending"))


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the items and the words concerned."""
    return contamination.benchmark_passages(read_table(spark, folder, "documents"),
                                            read_table(spark, folder, "benchmark"))


#: Hosts and paths with a fixed verdict; the longest entry that covers an address decides.
ADDRESS_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: An example of a block list, used where none is given.
BLOCKED_HOSTS = tuple(f"{name}.example.{domain}/" for name in ("ads-track", "adult-x", "casino-win", "cheap-pills",
                                                                "free-bets", "spam-farm")
                      for domain in ("com", "net", "org"))
LICENSE_PHRASES = (licenses.phrase("mit", "under the mit license"),
                   licenses.phrase("apache-2", "apache license version 2"), licenses.phrase("cc-by-nc", "cc by nc"))


def url_verdicts(spark: SparkSession, folder: str, block_list: str | None = None) -> DataFrame:
    """Whether each page's address is allowed or blocked, and the rule that says so.

    ``block_list`` is the path of a stored list, as `urls.read_block_list` reads it.
    """
    blocked = BLOCKED_HOSTS if block_list is None else urls.read_block_list(spark, block_list)
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return urls.judge_addresses(pages, ADDRESS_RULES, blocked).drop("url")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document's text names, and where."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return licenses.scan_licenses(documents, LICENSE_PHRASES).drop("text")


def largest_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the largest inner products for every fiftieth vector."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", inner_products.whole_numbers(F.col("embedding")).alias("vector"))
    return inner_products.largest_inner_products(vectors, F.col("vec_id") % 50 == 0)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first eight components of every embedding, each brought to variance 1."""
    return whitening.whiten(read_table(spark, folder, "embeddings"))
