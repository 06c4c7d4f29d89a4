"""Made-up documents that every operator must take: NULL, empty, long, repeated, and clashing column names."""

PROSE = "The old harbour lights were out, and nobody on the quay could say when the ferry would come back. "
LONG = " ".join(f"word{i % 977}" for i in range(60_000))

TEXTS = [None, "", " \n\t ", "one", PROSE * 6, PROSE * 6, LONG, "x" * 100_000, "1 " * 20_000, "!!! ??? ###",
         "É un caffè 中文 🙂 <|endoftext|> </turn> \\ \x1c end", "a b\x85c"]


def documents(spark, texts=TEXTS):
    """The texts with ids from 0, and columns that operators might want to use themselves."""
    rows = [(i, t, "en", "s", len(t or ""), 7, "mine") for i, t in enumerate(texts)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, key long, spans string")
