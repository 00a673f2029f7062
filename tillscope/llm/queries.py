"""Queries that run the corpus operators over full tables with production settings."""

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tillscope.llm.corpus import Corpus
from tillscope.llm.decontamination import contamination_report
from tillscope.llm.licenses import load_known_licenses, scan_licenses
from tillscope.llm.mixing import (
    SourceMix,
    assign_cyclic_weights,
    compute_source_targets,
)
from tillscope.llm.near_duplicates import cluster_near_duplicates
from tillscope.llm.quality_classifier import score_quality, train_quality_model
from tillscope.llm.quality_rules import evaluate_quality, build_language_references
from tillscope.llm.token_counts import count_tokens
from tillscope.llm.url_filter import classify_urls, label_by_content, mine_block_rules
from tillscope.llm.urls import ALLOW, BLOCK
from tillscope.llm.warc.archives import build_page_records, read_pages, write_warc
from tillscope.sources.scratch import new_scratch_path
from tillscope.sources.tables import create_local_dataframe

URL_LIST = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}
MIX_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5
MIX_MAX_EPOCHS = 2.0
FOLDS = 5
GOOD_SCORE = 0.3
TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the known licences that each document matches or declares."""
    return scan_licenses(Corpus(spark, folder).documents, load_known_licenses(spark))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts, its distances from the language references, and whether it passes the rules."""
    docs = Corpus(spark, folder).documents
    return evaluate_quality(docs, build_language_references(docs))


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page's URL using the allow/block list, falling back to rules mined from spam pages."""
    pages = Corpus(spark, folder).pages
    explicit_rules = create_local_dataframe(
        spark, URL_LIST.items(), "rule string, verdict string"
    )
    return classify_urls(
        pages, explicit_rules, mine_block_rules(label_by_content(pages))
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps it."""
    return cluster_near_duplicates(Corpus(spark, folder).documents)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words that each document contributes to the weighted source mix."""
    mix = SourceMix(Corpus(spark, folder).documents)
    return mix.plan(
        compute_source_targets(
            assign_cyclic_weights(mix.sources(), MIX_WEIGHTS),
            MIX_VOLUME,
            MIX_MAX_EPOCHS,
        )
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files and read back each page's record metadata."""
    archive_path = new_scratch_path(spark, "archives")
    write_warc(
        build_page_records(Corpus(spark, folder).pages, crawl=uuid.uuid4().hex),
        archive_path,
    )
    return read_pages(spark, archive_path).drop("url", "html")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a quality classifier trained with one of five folds held out."""
    corpus = Corpus(spark, folder)
    held_out = crc32(col("doc_id").cast("string")) % FOLDS == 0
    model = train_quality_model(corpus.documents, corpus.labels.filter(~held_out))
    predicted = (col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    return score_quality(corpus.documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document overlaps with a benchmark item, and with which one."""
    corpus = Corpus(spark, folder)
    return contamination_report(corpus.documents, corpus.benchmark)


def token_counts(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Count tokens and flag documents over the context length. ``tokenizer_folder`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    counts = count_tokens(Corpus(spark, folder).documents, tokenizer_path)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)
