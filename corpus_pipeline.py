"""The corpus pipeline: filter, deduplicate, decontaminate, redact and tokenize documents.

Run it as `spark-submit corpus_pipeline.py <data folder> <new output folder>`.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from tickmark.llm import stages
from tickmark.session import build_session

STAGES = [
    ("quality_rules", stages.keep_good_quality),
    ("simhash_near_dedup", stages.keep_one_of_near_duplicates),
    ("benchmark_decontamination", stages.keep_uncontaminated),
    ("secret_scan", stages.mask_secrets),
    ("sentencepiece_encoding", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the token IDs."""
    return stages.run_stages(spark, (stage for _, stage in STAGES), sf_dir)


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session(), sys.argv[1]).write.parquet(sys.argv[2])
