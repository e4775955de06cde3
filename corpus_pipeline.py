"""Preparation of a text corpus for training, as stages that each read what the last one wrote."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from adoptlens.llm import mixing, near_duplicates, piece_text, quality_rules, repeats
from adoptlens.session import job_dir, run_id
from adoptlens.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without boilerplate lines."""
    return quality_rules.quality_rules(docs).where("quality.kept").select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.near_duplicates(docs).where("kept").select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without long passages of earlier ones; those with nothing left go."""
    return repeats.remove_repeats(docs).where(r"text rlike '[^\\x20\\x09-\\x0D]'")


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample with the target shares of sources, languages and topics."""
    return mixing.mix_sources(docs).where("mix.kept").select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the checksum of the text that they decode to."""
    return piece_text.code_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], piece_text.MODEL))


STAGES = [("quality rules", good_quality), ("near duplicates", one_of_each), ("repeated passages", without_repeats),
          ("source mix", mixed), ("token ids", encoded)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    target = f"{job_dir(spark, 'corpus')}/{run_id()}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{target}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
