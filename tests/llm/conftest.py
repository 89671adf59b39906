import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, slot string, words string, fingerprint string, gram string, `row` string"


@pytest.fixture(scope="session")
def table(spark):
    """Documents from {doc_id: text} or [(doc_id, text)], with columns whose names operators use themselves."""

    def build(texts, lang=None):
        rows = list(texts.items()) if isinstance(texts, dict) else texts
        return spark.createDataFrame([(i, t, lang, None, None, "a", "b", "c", "d", "e", "f") for i, t in rows], SCHEMA)

    return build


#: Made up for the tests: empty, blank and null texts, control characters, several scripts, copies.
ODD = {
    1: None, 2: "", 3: " \t\n ", 4: "one", 5: "one two", 6: "One TWO three", 7: "one two three", 8: "one two three",
    9: "a\x00b\x1cc\x85d e", 10: "Ünïcödé ÉTÉ straße 你好 \U0001f600 İı", 11: "'s don't we'll 12345 !!! ...", 12: "x" * 3000,
    13: "the cat sat on the mat " * 900, 14: "the cat sat on the mat " * 900, 15: "the cat sat on the mat " * 900 + "today",
    16: "<|endoftext|> and <|startoftext|>again<|endoftext|>", 17: "퟿￿", 18: "é ΣΣ ΑΣ",
}


@pytest.fixture(scope="session")
def odd():
    return dict(ODD)
