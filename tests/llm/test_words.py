import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aneroid.llm import words
from aneroid.llm.ordering import with_exclusive_cumsum
from aneroid.llm.tasks import text_slices
from tests.llm.corpus import EDGE_CASE_TEXTS, table, split_words
from tests.support import sorted_rows

REFERENCE_PATTERNS = {
    words.WHITESPACE_SEPARATED: r"[^\x20\x09-\x0D]+",
    words.ALPHANUMERIC: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}


@given(
    st.lists(st.none() | st.text("aAb1 \n\x00é_", max_size=90)),
    st.sampled_from(list(REFERENCE_PATTERNS)),
)
def test_words_map_one_to_one_to_hashes(texts, rule):
    texts = texts + EDGE_CASE_TEXTS
    word_hashes = words.hash_words(pa.array(texts), rule)
    expected = [split_words(text, REFERENCE_PATTERNS[rule]) for text in texts]
    assert word_hashes.sizes.tolist() == [len(text_words) for text_words in expected]
    pairs = set(zip(sum(expected, []), word_hashes.values.tolist(), strict=True))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_text_slices_preserve_all_rows_in_order():
    slices = list(text_slices([pa.record_batch({"text": EDGE_CASE_TEXTS})], size=100))
    assert len(slices) > 1
    assert [
        text for batch in slices for text in batch["text"].to_pylist()
    ] == EDGE_CASE_TEXTS


def test_exclusive_cumsum_accumulates_across_buckets(spark):
    df = table(
        spark, "g string, n long", [(g, n) for g in ("a", None) for n in range(20)]
    )
    totals = with_exclusive_cumsum(
        df, "before", F.col("n"), ["g"], F.expr("n DIV 3"), ["n"]
    )
    assert sorted_rows(totals) == [
        (g, n, sum(range(n))) for g in (None, "a") for n in range(20)
    ]
