import itertools
import os

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece as library

from pitwall.llm.sentencepiece import MARK, Transducer, compile_model, decode_texts, encode_texts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = ["", " ", "   ", "Hello  World!!", "a   b ", " lead", "tab\tand\nline\r\n", "é 😀 ☃ 中文\x00", "x" * 3000,
         "end. Mid,dle;3.14 12345", "no break 　 wide", "<s> a</s><unk>", "thinghaous eranly. " * 300]


def test_same_ids_as_the_library():
    ours, theirs = compile_model(MODEL), library.SentencePieceProcessor(model_file=MODEL)
    for text in [*TEXTS, MARK + "x" + MARK]:
        ids = np.frombuffer(ours.encode(text), np.int32).tolist()
        assert ids == theirs.encode(text), text
        assert ours.decode(pa.array([ids], pa.list_(pa.int32()))) == [text.replace(MARK, " ")]


def test_decoding_lists():
    ours = compile_model(MODEL)
    hello = np.frombuffer(ours.encode("Hello you"), np.int32).tolist()
    lists = pa.array([[1], hello, None, [], [ours.bytes[0xE2]], hello + [None]], pa.list_(pa.int32()))
    assert ours.decode(lists[1:]) == ["Hello you", "", "", "�", "Hello you"]
    assert ours.decode(lists[:0]) == []


def test_unigram_path_is_the_cheapest():
    pieces = [("<unk>", 0.0, 2)] + [(t, s, 1) for t, s in {
        MARK: -2.0, "a": -1.5, "b": -1.7, "ab": -2.1, "ba": -2.6, MARK + "a": -2.2, "bab": -4.0}.items()]
    transducer = Transducer(pieces, unigram=True)
    score = {text: s for text, s, kind in pieces if kind == 1}
    for letters in itertools.product("ab", repeat=5):
        text = MARK + "".join(letters)
        best = max(sum(score.get(text[i:j], -99) for i, j in itertools.pairwise((0, *cuts, len(text))))
                   for n in range(len(text)) for cuts in itertools.combinations(range(1, len(text)), n))
        assert sum(score[p] for p in transducer.shortest_path(text)) == pytest.approx(best)


def test_tables(spark):
    rows = [(i, text, "kept", 1) for i, text in enumerate([*TEXTS, None, TEXTS[3]])]
    documents = spark.createDataFrame(rows, "doc_id long, text string, decoded string, token_ids int")
    tokens = encode_texts(documents, MODEL)
    assert tokens.columns == documents.columns
    found = decode_texts(tokens, MODEL).orderBy("doc_id").collect()
    assert [r["decoded"] for r in found] == [text or "" for _, text, *_ in rows]
    assert encode_texts(documents.where("false"), MODEL).count() == 0
