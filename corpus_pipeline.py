"""Turn raw documents into token ids for training, stage by stage.

Bad documents go, then near copies, then those that hold benchmark items.  What
is left has personal data replaced and is tokenised.  Every stage is written as
Parquet in the shared checkpoint folder and read again by the next, so a lost
executor repeats part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.llm.bpe import tokenize_documents
from starloom.llm.decontamination import drop_contaminated
from starloom.llm.pii import replace_personal_data
from starloom.llm.quality import drop_low_quality
from starloom.llm.simhash import drop_near_duplicates
from starloom.session import scratch_path

STAGES = [
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", replace_personal_data),
    ("tokens", tokenize_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token ids of all documents in ``sf_dir`` that pass every stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        path = scratch_path(spark, "stage")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
