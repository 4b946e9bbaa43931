"""Every job over tables with nulls and repeated rows returns a row per input row."""

import pytest

from lakezones.llm import decontaminate, fingerprints, languages, lattice, lexicon, licenses, mixing, pages, shards


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (fingerprints.document_near_duplicates, "documents"),
        (mixing.document_mix, "documents"),
        (lattice.embedding_near_duplicates, "embeddings"),
        (licenses.document_licences, "documents"),
        (shards.document_shards, "documents"),
        (languages.document_languages, "documents"),
        (lexicon.document_tokens, "documents"),
        (pages.page_main_text, "pages"),
    ],
)
def test_rows_stay_whole(spark, odd, job, table):
    assert job(spark, odd).count() == spark.read.parquet(f"{odd}/{table}.parquet").count()


def test_leaks_are_of_known_documents(spark, odd):
    found = decontaminate.benchmark_leaks(spark, odd).select("doc_id").distinct()
    known = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id")
    assert 0 < found.count() == found.join(known, "doc_id", "left_semi").count()
