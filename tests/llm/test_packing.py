"""Packed pieces give back every document's tokens."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from stratasnap.llm import packing


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_restore_all_tokens(spark, odd_docs, tokenizer):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer)
    found = packing.pack(odd_docs, tokenizer).toPandas().sort_values(["sequence_id", "offset"])
    lengths = found.groupby("sequence_id").length
    assert lengths.sum().max() <= 2048
    assert (found.offset == lengths.cumsum() - found.length).all()
    expected = []
    for key, text, _ in odd_docs.collect():
        expected.append((key, len(plain.encode(text or "", add_special_tokens=False).ids) + 1))
    ends = found[found.start + found.length == found.doc_tokens]
    assert sorted(map(str, expected)) == sorted(
        str((None if k != k else int(k), n)) for k, n in zip(ends.doc_id, ends.doc_tokens,
                                                             strict=True))
    ids = np.array(plain.encode(odd_docs.filter("doc_id = 9").first().text,
                                add_special_tokens=False).ids + [1], "<u4")
    own = found[found.doc_id == 9].sort_values("start")
    assert [zlib.crc32(ids[a:a + n].tobytes()) for a, n in zip(own.start, own.length,
                                                               strict=True)] == own.ids_crc32.tolist()


def test_padding_is_small_and_empty_tables_work(spark, tokenizer):
    docs = spark.range(400).selectExpr("id AS doc_id", "repeat('one two ', int(id * 3)) AS text")
    found = packing.pack(docs, tokenizer).toPandas()
    assert found.length.sum() / 2048 / found.sequence_id.nunique() > 0.98
    assert packing.pack(docs.limit(0), tokenizer).count() == 0


def test_remainders_are_cut_to_nearly_fill_their_class():
    for rest in range(2048):
        pieces = packing.piece_lengths(rest, 2048, 8)
        assert sum(pieces) == rest
        assert all(2048 / (2048 // n) - n <= 8 for n in pieces)


def test_cached_words_match_whole_texts(tokenizer):
    words = packing.WordTokenizer(tokenizer)
    values = ["It's the.end, e.g. 12.5% <b>x</b>", "CAFÉ! naïve;don't", None, "a.\u0301 !?x", "İI ß"]
    ids, first = words.encode(pa.array(values))
    whole = [words.tokenizer.encode(v or "", add_special_tokens=False).ids for v in values]
    assert [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:], strict=True)] == whole
