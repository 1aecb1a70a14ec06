import re

from hypothesis import given
from hypothesis import strategies as st

from wayline.llm.words import Words

TEXTS = st.lists(st.text("abAÉé1😀 .!\n,。", max_size=40), max_size=4)


@given(TEXTS)
def test_tokens_match_regex_and_hash_case_insensitively_without_collisions(texts):
    words = Words(texts)
    tokens = [
        texts[text_index][start:end].lower()
        for text_index, start, end in zip(words.owner, words.start, words.end)
    ]
    assert tokens == [
        word.lower() for text in texts for word in re.findall(r"\w+", text)
    ]
    assert words.hashes.tolist() == [Words([word]).hashes[0] for word in tokens]
    assert len(set(words.hashes)) == len(set(tokens))


@given(TEXTS)
def test_sentences_split_on_terminal_punctuation_and_newlines(texts):
    word_offsets, text_indices, starts, ends = Words(texts).sentences()
    parts = (
        part for text in texts for part in re.split(r"(?<=[.!]\s)|(?<=[\n。])", text)
    )
    expected = [part for part in parts if re.search(r"\w", part)]
    assert [
        texts[text_index][start:end]
        for text_index, start, end in zip(text_indices, starts, ends)
    ] == expected
    assert (word_offsets[1:] - word_offsets[:-1]).tolist() == [
        len(re.findall(r"\w+", part)) for part in expected
    ]


def test_chinese_and_japanese_characters_are_separate_tokens():
    text = "東京でSpark2を使う。한국어 text"
    words = Words([text])
    tokens = [text[start:end] for start, end in zip(words.start, words.end)]
    assert tokens == ["東", "京", "で", "Spark2", "を", "使", "う", "한국어", "text"]
    assert Words(["京でspark2"]).grams(3)[1][0] in words.grams(3)[1]


def test_ngrams_respect_text_boundaries_and_word_order():
    start_indices, hashes = Words(["a b c", "d", "B c b a"]).grams(2)
    assert start_indices.tolist() == [0, 1, 4, 5, 6]
    assert hashes[1] == hashes[2] and len(set(hashes)) == 4
