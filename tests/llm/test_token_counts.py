import os

from tokenizers import Tokenizer

from pitwall.llm.token_counts import count_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = ["", " ", "one two three", "  two  spaces   three ", "line\n next\n\n  indented 's it's", "a<|endoftext|>b  c",
         "　wide  space \x85", "é 😀", "word " * 600, "x" * 2000, " 'tis 12 %% ,,"]


def test_counts_match_the_tokenizer(spark):
    tokenizer = Tokenizer.from_file(PATH)
    rows = [(i, text, 7) for i, text in enumerate([*TEXTS, None, TEXTS[2]])]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    for table_size in (50_000, 2):
        found = count_tokens(documents, PATH, table_size=table_size).orderBy("doc_id").collect()
        for (_, text, _), r in zip(rows, found, strict=True):
            want = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
            assert (r["n_tokens"], r["n_bytes"], r["over_limit"]) == (want, len((text or "").encode()), want > 512)
    assert count_tokens(documents.where("false"), PATH).count() == 0
