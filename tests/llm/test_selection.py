import pytest

from tastebridge.llm import bloom
from tastebridge.llm.selection import DocumentKey, sample_training_rows
from tests.llm.corpora import sorted_rows, documents
from tests.support import counting_rows

ROWS = [(doc_id, f"text {doc_id}", None) for doc_id in range(2000)]


@pytest.mark.parametrize(
    "address_bits, most_shuffled", [(16, 500), (1, 2500)], ids=["roomy", "saturated"]
)
def test_drop_is_exact_and_shuffles_only_bloom_filter_hits(
    spark, many_partitions, monkeypatch, address_bits, most_shuffled
):
    monkeypatch.setattr(bloom, "_ADDRESS_BITS", [address_bits])
    key, docs_df = DocumentKey(), documents(ROWS)
    with counting_rows(spark) as metrics:
        assert sorted_rows(
            key.drop(docs_df, key.as_id(documents(ROWS[:100])))
        ) == sorted_rows(ROWS[100:])
    assert 0 < metrics["shuffled"] <= most_shuffled


def test_training_sample_is_bounded_and_independent_of_row_order():
    sample = sorted_rows(sample_training_rows(documents(ROWS), 50))
    assert len(sample) == 50 and sample == sorted_rows(
        sample_training_rows(documents(ROWS[::-1]).repartition(5), 50)
    )
