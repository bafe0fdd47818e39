import pytest

from corpus_pipeline import STAGES, run


def test_stages_keep_the_columns_of_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    made = run(spark, sf001)
    assert 4 <= len(STAGES) <= 5
    assert made.columns == [c for c in docs.columns if c != "text"] + ["token_ids"]
    assert 0.7 * docs.count() < made.count() < docs.count()


@pytest.fixture
def folder(spark, sf001, docs, tmp_path):
    """Labels and benchmark as they are; the documents hold nulls, blanks, repeated rows and a very long text."""
    for name in ("labels", "benchmark"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sf001}/{name}.parquet")
    real = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang", "source")
    odd = docs.selectExpr("-1 - doc_id as doc_id", "text", "lang", "source")
    return tmp_path, real, odd


def test_odd_and_repeated_rows_pass_through_all_stages(spark, folder):
    path, real, odd = folder
    real.union(odd).write.parquet(str(path / "documents.parquet"))
    made = run(spark, str(path)).where("doc_id < 0 or doc_id is null").collect()
    ids = [r["doc_id"] for r in made if r["doc_id"] is not None]
    assert len(ids) == len(set(ids)) and len([r for r in made if r["doc_id"] is None]) == 2
    # of the 41 equal texts the one with the smallest id stays, here the largest number
    assert -240 in ids and not {-4, -201, -239} & set(ids)


def test_no_documents(spark, folder):
    path, real, odd = folder
    # the toxicity model learns from labelled documents, so without any nothing can be judged
    real.limit(0).write.parquet(str(path / "documents.parquet"))
    assert run(spark, str(path)).count() == 0
