"""From raw documents to packed training sequences, one written table after another.

Each stage takes (spark, docs, data_dir), works on everything that the stage before kept, and returns
the documents that stay; the last one returns packed pieces of token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.llm.common import Stage, table
from riskframe.llm.language import keep_known_languages
from riskframe.llm.packing import pack_texts
from riskframe.llm.similarity import keep_one_of_each
from riskframe.llm.tokens import tokenizer_file
from riskframe.llm.toxicity import keep_civil


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of at most 4096 tokens; each piece holds its token ids."""
    return pack_texts(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", keep_civil),
    ("language", keep_known_languages),
    ("near_copies", keep_one_of_each),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written to the shared folder and read again."""
    stage, docs = Stage(spark, "corpus"), table(spark, data_dir, "documents")
    for _, work in STAGES:
        docs = stage.write(work(spark, docs, data_dir), keep=True)
    return docs
