"""Build packed training sequences from raw documents: quality filtering, deduplication, source mixing and packing.

Every stage accepts null and duplicate ids, and returns an empty result for empty input. All stages except the last
preserve the input columns, whatever their names. When duplicates tie on the id, deduplication keeps exactly one.
"""

import argparse
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from matchloom.llm.exact_dedup import drop_exact_duplicates
from matchloom.llm.jaccard_join import drop_near_duplicates
from matchloom.llm.mixing import mix_documents
from matchloom.llm.packing import pack_documents
from matchloom.llm.quality import drop_low_quality
from matchloom.llm.queries import DEFAULT_MIX_CONFIG, resolve_tokenizer_path
from matchloom.session import build_session
from matchloom.sources import files
from matchloom.workspace import Scratch, get_result_scratch, spread, temporary_results


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that pass the current quality policy, evaluated per row. Null and empty texts are dropped."""
    return drop_low_quality(spread(docs, "doc_id"))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case and keeping the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words never match."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times to match the source weights.

    A null source counts as a source. Texts without words are dropped.
    """
    return mix_documents(docs, DEFAULT_MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, and return each chunk with its token ids and sequence position.

    Null text is treated as empty.
    """
    return pack_documents(docs, resolve_tokenizer_path()).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with Scratch(spark) as scratch:
        for stage_number, (_, stage) in enumerate(STAGES, start=1):
            output_scratch = (
                get_result_scratch(spark) if stage_number == len(STAGES) else scratch
            )
            with temporary_results(spark):
                docs = output_scratch.table(stage(spark, docs, sf_dir))
    return docs


def run_resumably(spark: SparkSession, sf_dir: str, work_dir: str) -> dict[str, str]:
    """Like ``run``, but checkpoint each stage under ``work_dir`` and return the output paths by stage name.

    A rerun resumes after the last completed stage, unless the input documents have changed.
    Use a new ``work_dir`` after modifying a stage.
    """
    input_path = files.qualify_path(spark, f"{sf_dir}/documents.parquet")
    output_paths = {}
    for name, stage in STAGES:
        revision = hashlib.sha256(
            f"{input_path}:{files.fingerprint(spark, input_path)}".encode()
        ).hexdigest()[:16]
        if success_marker := files.find_last_path(
            spark, f"{work_dir}/{name}-{revision}-*/_SUCCESS"
        ):
            output_paths[name] = success_marker.removesuffix("/_SUCCESS")
        else:
            output_paths[name] = files.qualify_path(
                spark, files.ManagedFolder(spark, work_dir, f"{name}-{revision}").path
            )
            with temporary_results(spark):
                stage(spark, spark.read.parquet(input_path), sf_dir).write.parquet(
                    output_paths[name]
                )
        input_path = output_paths[name]
    return output_paths


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus", help="folder that holds documents.parquet")
    parser.add_argument(
        "work_dir", help="folder for the stages' outputs; a stopped run resumes from it"
    )
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    for name, path in run_resumably(spark, args.corpus, args.work_dir).items():
        print(f"{name}: {spark.read.parquet(path).count()} rows in {path}")


if __name__ == "__main__":
    main()
