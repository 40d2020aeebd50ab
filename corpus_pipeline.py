"""From raw documents to token files: the stages of a training corpus, in order.

Each stage takes the documents that the one before it kept, as written to the shared folder,
and returns documents with the same columns; the last returns what its token files hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotestream.llm.decontamination import benchmark_overlap
from quotestream.llm.language_id import judge_languages, learn_models
from quotestream.llm.mixing import mixture
from quotestream.llm.near_dedup import without_near_duplicates
from quotestream.llm.pieces import default_tokenizer_file
from quotestream.llm.storage import read_table, saved
from quotestream.llm.token_files import read_token_files, write_token_files
from quotestream.session import run_folder


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like one of the languages labelled in them.

    Texts that are null or have no letters go, and so do noise and other languages. Repeated rows
    are judged alike. Without any labelled text there is nothing to compare with, and all stay.
    """
    models = learn_models(docs)
    if not models.models:
        return docs
    return judge_languages(docs, models, docs.columns).where("accepted").select("document.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies (five-word shingles, similarity of 0.8 or more)."""
    return without_near_duplicates(docs)


def uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    found = benchmark_overlap(docs, read_table(spark, sf_dir, "benchmark"), docs.columns)
    return found.where(F.size("runs") == 0).select("document.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their sources' target weights ask for, interleaved."""
    return mixture(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files in the order of the mix; returns each document's place, token count and checksum."""
    path = run_folder(spark, "tokens")
    write_token_files(docs, path, default_tokenizer_file(), keep_order=True)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


STAGES = [
    ("languages", known_languages),
    ("near duplicates", distinct_documents),
    ("decontamination", uncontaminated),
    ("mixing", mixed_sources),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
