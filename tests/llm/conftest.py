import pytest

#: Invented texts with odd features: no text, no words, copies, foreign scripts, long words.
ODD_TEXTS = [None, "", " ", "\n\n", "a", "A", "The cat sat.\nThe cat sat.", "  two  spaces   here \n\t x ", "!!! ... ???",
             "l'été s'achève, don't we'll they're", "日本語の文 テキスト", "é café ÉCOLE İstanbul ΣΑΣ", "x" * 5000,
             "word, word. Word,́ end.", "a b\x1cc\x85d", "<|endoftext|> and <|ENDOFTEXT|> <|startoftext|>",
             "Hello <|endoftext|> World",
             "long text " * 30000, "tab\tand\r\nline", "emoji 👩‍👩‍👧 ok", "same text", "same text", " \n b", "trailing  "]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """The odd texts with ids from 0, an extra column, a repeated row and a row without id."""
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", i) for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[6], (None, "no id here", "s1", -1)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, keys long").repartition(3)
