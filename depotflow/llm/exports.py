"""Export jobs that read a folder's ``documents`` table and write training inputs to ``output``."""

from pyspark.sql import SparkSession

from depotflow.llm import packing, quality, spelling
from depotflow.llm.language_model import train_language_model
from depotflow.llm.queries import read_table
from depotflow.llm.token_files import write_token_files


def token_files(spark: SparkSession, folder: str, output: str) -> None:
    """Write the corpus as seekable files of token ids, for ``read_token_files``."""
    write_token_files(read_table(spark, folder, "documents"), output)


def training_sequences(spark: SparkSession, folder: str, output: str) -> None:
    """Write the corpus as padded 1,024-token sequences with their document boundaries."""
    packed_chunks = packing.pack_documents(read_table(spark, folder, "documents"))
    packing.assemble_sequences(packed_chunks).write.parquet(output)


def language_model(spark: SparkSession, folder: str, output: str) -> None:
    """Train a trigram model on the whole corpus, for ``LanguageModel.load``."""
    train_language_model(read_table(spark, folder, "documents"), output)


def respelled_documents(spark: SparkSession, folder: str, output: str) -> None:
    """Write the corpus with each rare spelling variant replaced by its canonical form."""
    docs = read_table(spark, folder, "documents")
    variants = spelling.spelling_variants(spelling.letter_runs(docs))
    spelling.respell(docs, variants).write.parquet(output)


def quality_documents(spark: SparkSession, folder: str, output: str) -> None:
    """Write the documents that pass the quality rules for their language and source."""
    quality.drop_low_quality(read_table(spark, folder, "documents")).write.parquet(
        output
    )
