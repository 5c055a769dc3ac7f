"""Build a training stream from raw documents: filter, deduplicate, decontaminate and mix.

Every stage takes (spark, docs, sf_dir), where ``sf_dir`` is the data directory, and processes the full
output of the previous stage. All stages except the last preserve the input columns. See each stage's
underlying operator for how it handles nulls, empty texts and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from tripmosaic.llm import decontamination, line_dedup, mixing, quality, simhash
from tripmosaic.llm.corpus import WORD_COUNT
from tripmosaic.llm.queries import SOURCE_WEIGHTS, read_table
from tripmosaic.sources.scratch import release_materialised, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no words or with high perplexity under a model trained on trusted documents."""
    return quality.drop_low_quality(
        docs, quality.get_trusted_ids(read_table(spark, sf_dir, "labels"))
    )


def dedupe_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines from each text. All rows are kept, even if their text becomes empty."""
    return line_dedup.drop_repeated_lines(docs)


def dedupe_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID per SimHash group (3-word shingles, Hamming distance <= 2)."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per copy sampled by the curriculum, with ``epoch`` and ``position``, in training order.

    Documents with no words are never sampled.
    """
    schedule = mixing.Schedule.sharpening(docs, SOURCE_WEIGHTS)
    return mixing.to_training_order(mixing.plan_mix(docs, schedule, size=WORD_COUNT))


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", dedupe_lines),
    ("near_dedup", dedupe_near_copies),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each output as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    previous_output = None
    for _, stage in STAGES:
        with scratch_scope(spark) as materialise_output:
            docs = materialise_output(stage(spark, docs, sf_dir))
        if previous_output is not None:
            release_materialised(previous_output)
        previous_output = docs
    return docs
