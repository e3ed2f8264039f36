import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from doorward.llm.documents import extract_id_from_key, row_key
from doorward.llm.words import Words
from tests.llm.corpora import table, split_words

TEXTS = st.lists(
    st.text("ab é\0\t\n\x0b\x0c\r\x1c\u00a0😀", max_size=60)
    | st.text("ab", max_size=40),
    max_size=6,
)


@settings(deadline=None)
@given(TEXTS)
def test_word_and_window_hashes_match_iff_values_are_equal(texts):
    words = Words(pa.array(["skipped", *texts])[1:])
    expected = [split_words(text) for text in texts]
    all_words = [word for doc_words in expected for word in doc_words]
    assert [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ] == all_words
    assert words.counts.tolist() == list(map(len, expected))
    bigrams = [
        bigram for doc_words in expected for bigram in zip(doc_words, doc_words[1:])
    ]
    for items, hashes in ((all_words, words.hashes), (bigrams, words.window_hashes(2))):
        assert (
            len(set(items))
            == len(set(hashes))
            == len(set(zip(items, hashes, strict=True)))
        )


def test_normalized_words_ignore_case_and_punctuation():
    words = Words.folded(pa.array(["“Über—ALL”, it's 4.", "über all it s 4"]))
    assert words.hashes[:5].tolist() == words.hashes[5:].tolist()


def test_row_keys_preserve_id_order_and_round_trip(spark):
    ids = [-(2**63), -1, 0, 1, 255, 256, 2**63 - 1, None]
    sorted_df = table(spark, [(doc_id, "text") for doc_id in ids]).orderBy(row_key())
    assert [
        row[0] for row in sorted_df.select(extract_id_from_key(row_key())).collect()
    ] == ids
