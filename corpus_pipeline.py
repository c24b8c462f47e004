"""Turn a raw corpus into the token ids of a training mixture.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <data> <output>

Each stage reads the previous stage's output and writes a Parquet table to the output folder.
Rerunning with the same folder resumes after the last completed stage.

In every stage, null text is treated as empty, a null language or source is a regular value, null
ids are preserved and sort last in tie-breaks, and text is never truncated. Extra columns pass
through unchanged, regardless of name, until the last stage. Empty input produces empty output.
"""

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession

from fitloom.llm.dedup.exact import drop_exact_duplicates
from fitloom.llm.dedup.near import drop_near_duplicates
from fitloom.llm.filters.quality import drop_low_quality
from fitloom.llm.mixing import mix_sources
from fitloom.llm.queries import MIXTURE, read_documents, tokenize_documents
from fitloom.runtime.files import exists, publish
from fitloom.runtime.workspace import make_unique_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language and source.

    Null and empty texts count as too short. Duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace.

    Keeps the longest text, breaking ties by smallest id. Duplicate rows collapse to one, and all
    empty texts form a single group.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, linked by word 5-gram Jaccard similarity >= 0.8.

    Keeps the smallest id, and duplicate rows collapse to one. Texts without words never match and
    are always kept.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source meets its target.

    Upsampled copies keep their id. Duplicate input rows each count, and empty texts are only
    included in full passes over their source.
    """
    return mix_sources(docs, **MIXTURE)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every row of the mixture, then decode it so that the token ids can be verified.

    Returns one row per input row, including duplicates. Empty text produces no token ids.
    """
    return tokenize_documents(docs).drop("starts", "ends")


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_duplicates", remove_near_copies),
    ("source_mixture", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final table."""
    output = output or make_unique_path(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, apply_stage in STAGES:
        table_path = f"{output}/{name}"
        if not exists(spark, table_path):
            staging_path = f"{output}/_draft-{uuid.uuid4().hex}"
            apply_stage(spark, docs, sf_dir).write.parquet(staging_path)
            publish(spark, staging_path, table_path)
        docs = spark.read.parquet(table_path)
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(SparkSession.builder.appName("corpus-pipeline").getOrCreate(), *sys.argv[1:])
