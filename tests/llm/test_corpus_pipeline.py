from pyspark.sql.functions import col, size

import corpus_pipeline
from gridmart.llm.corpus import read_documents
from gridmart.llm.secret_scan import REDACTION_PLACEHOLDER, scan_documents
from tests.llm.samples import documents, make_edge_case_rows


def run_pipeline_on_docs(spark, docs, sample_dir, work_dir):
    docs.write.parquet(f"{work_dir}/documents.parquet")
    (work_dir / "labels.parquet").symlink_to(f"{sample_dir}/labels.parquet")
    corpus_pipeline.run(spark, str(work_dir), f"{work_dir}/out")
    return [
        spark.read.parquet(f"{work_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]


def test_applies_every_stage_to_corpus_with_edge_case_rows(spark, sample_dir, tmp_path):
    docs = read_documents(spark, sample_dir)
    edge_case_docs = documents(spark, make_edge_case_rows() * 2).withColumn(
        "doc_id", col("doc_id") + 10**12
    )
    docs = docs.unionByName(edge_case_docs, allowMissingColumns=True)
    *document_stages, chunks = run_pipeline_on_docs(spark, docs, sample_dir, tmp_path)
    classified, rule_filtered, deduplicated, redacted = document_stages
    assert all(stage.columns == docs.columns for stage in document_stages)
    assert (
        docs.count()
        > classified.count()
        > rule_filtered.count()
        > deduplicated.count()
        == redacted.count()
    )

    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    counts_before = dict(labels.groupBy("quality").count().collect())
    counts_after = dict(
        classified.join(labels, "doc_id").groupBy("quality").count().collect()
    )
    assert (
        counts_after[1] > 0.98 * counts_before[1]
        and counts_after.get(0, 0) < 0.05 * counts_before[0]
    )
    assert deduplicated.select("text").distinct().count() == deduplicated.count()
    assert not redacted.filter(col("text").contains(REDACTION_PLACEHOLDER)).isEmpty()
    assert scan_documents(redacted).filter(size("spans") > 0).isEmpty()
    assert chunks.filter("piece = 0").count() == redacted.count()


def test_empty_input_produces_empty_outputs(spark, sample_dir, tmp_path):
    stages = run_pipeline_on_docs(
        spark, read_documents(spark, sample_dir).limit(0), sample_dir, tmp_path
    )
    assert all(stage.isEmpty() for stage in stages)
