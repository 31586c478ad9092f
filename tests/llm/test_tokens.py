"""Encoders against the libraries they stand in for, and token files by round trip. All texts are made up."""
import os
import random

import numpy as np
import pytest
import tiktoken
from pyarrow.fs import FileSelector
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from backcast.llm import byte_bpe, token_files
from backcast.llm.encoding import TextEncoder
from backcast.llm.storage import open_store, shared_folder

ODD_TEXTS = [None, "", " ", "a", "\n \n x", "It's  THE end. ", "ΑΣ Σ", "é é", "<|endoftext|> x", "\x1c\x1f", "€" * 300,
             "ab" * 20_000, "word, " * 30_000, "It's  THE end. "]


def random_texts(count):
    rng = random.Random(7)
    pieces = list("abcdeéßΣ.,'!?0123\n\t") + [" "] * 12 + ["  ", "\n \n", " \n", "'s", "'LL", "THE", "中文", "😀"]
    return ["".join(rng.choices(pieces, k=rng.choice([2, 20, 90]))) for _ in range(count)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_gives_the_ids_of_the_library(tokenizers, name):
    path = os.path.join(tokenizers, name)
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    encoder = TextEncoder(path)
    for text in ODD_TEXTS + random_texts(800):
        want = plain.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == want


def test_encoder_remembers_only_words_that_come_again(tokenizers):
    encoder = TextEncoder(os.path.join(tokenizers, "word_bpe_49k.json"))
    encoder.encode("zyqqa vlorp")
    assert not encoder.words
    encoder.encode("zyqqa")
    assert set(encoder.words) == {"zyqqa"}


def test_byte_bpe_gives_the_ids_of_the_library_and_decodes_them(spark, docs_of, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.tiktoken")
    plain = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.byte_vocabulary(path).ranks, special_tokens={})
    texts = ODD_TEXTS + random_texts(800)
    coded = docs_of(texts).select("doc_id", byte_bpe.encode_text(F.col("text"), path).alias("ids"))
    for row in coded.withColumn("bytes", byte_bpe.decode_ids(F.col("ids"), path)).collect():
        text = texts[row.doc_id] or ""
        assert row.ids == plain.encode_ordinary(text)
        assert bytes(row.bytes).decode() == text


def test_merging_takes_the_lowest_rank_and_of_equals_the_leftmost():
    ranks = {bytes([b]): b for b in range(256)} | {b"aa": 256, b"ab": 257, b"aab": 258}
    assert byte_bpe.merge(b"aaa", ranks) == [256, 97]
    assert byte_bpe.merge(b"aab", ranks | {b"aab": 258}) == [258]
    assert byte_bpe.merge(b"xaab", ranks) == [120, 258]
    assert byte_bpe.merge(b"a" * 401, ranks) == [256] * 200 + [97]


def test_token_files_return_every_document_in_order(spark, docs_of, tokenizers):
    texts = ODD_TEXTS + random_texts(300)
    docs = docs_of(texts).union(spark.createDataFrame([(None, "no id", ""), (3, "again", "")], docs_of([]).schema))
    path, vocabulary = shared_folder(spark, "test-tokens"), os.path.join(tokenizers, "word_bpe_49k.json")
    token_files.write_tokens(docs, path, vocabulary, end_id=2)
    rows = sorted(token_files.read_tokens(spark, path).collect(), key=lambda r: r.start)
    encoder = TextEncoder(vocabulary)
    want = [(None, "no id"), *sorted([*enumerate(texts), (3, "again")], key=lambda x: x[0])]
    assert [r.doc_id for r in rows] == [doc_id for doc_id, _ in want]
    assert sum(len(r.ids) for r in rows) == sum(len(encoder.encode(t)) + 4 for _, t in want)
    start = 0
    for row in rows:
        assert row.start == start
        start += len(row.ids) // 4
        if row.doc_id not in (None, 3):
            assert bytes(row.ids) == encoder.encode(texts[row.doc_id]) + b"\2\0\0\0"


def test_asking_for_documents_decompresses_only_their_frames(spark, docs_of, tokenizers):
    path = shared_folder(spark, "test-tokens")
    token_files.write_tokens(docs_of(["many words " * 150_000, "a", "b"]), path, os.path.join(tokenizers, "word_bpe_49k.json"), end_id=2)
    store, folder = open_store(path)
    name = next(f.path for f in store.get_file_info(FileSelector(folder)) if f.path.endswith(".zst"))
    with store.open_input_file(name) as file:
        data = bytearray(file.read())
    data[30] ^= 255  # damage the first frame
    with store.open_output_stream(name, compression=None) as out:
        out.write(bytes(data))
    assert [r.doc_id for r in token_files.read_tokens(spark, path, [1, 2, 99]).collect()] == [1, 2]
    with pytest.raises(Exception, match="(?i)checksum|corrupt|decompress"):
        token_files.read_tokens(spark, path).collect()


def test_an_empty_table_has_no_tokens(spark, docs_of, tokenizers):
    path = shared_folder(spark, "test-tokens")
    token_files.write_tokens(docs_of([]), path, os.path.join(tokenizers, "word_bpe_49k.json"), end_id=2)
    assert token_files.read_tokens(spark, path).count() == 0
