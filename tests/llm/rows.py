"""Small tables that the corpus tests build."""

SCHEMA = "doc_id bigint, text string, source string, size string, key int"

ODD_TEXTS = [
    None, "", " ", "\n\n", "one", "one two three four", "É ünder 中文 text", "a" * 5000, "word " * 3000,
    "Released under the MIT License.", "tab\tand\x0bbreak\r\nline", "emoji 😀 end", "nul\x00byte",
]


def odd_docs(spark):
    """Nulls in every column, repeated rows, empty and long texts, clashing names."""
    rows = [(k, t, ("a", "b", None)[k % 3], "x", 1) for k, t in enumerate(ODD_TEXTS)]
    rows += [rows[4], rows[4], (None, None, None, None, None), (None, "no id", "a", None, 2)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
