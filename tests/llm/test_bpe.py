import hashlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from clickflow.llm import bpe, jobs, lexicon
from clickflow.llm import token_files as tokens
from tests.conftest import tables_dir
from tests.llm.corpus import frame, odd_rows, ranked


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(jobs.tokenizer_file())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def test_ids_and_text_equal_the_librarys(spark, library):
    docs = frame(spark, odd_rows()).repartition(4)
    expected = []
    for i, text in docs.select("doc_id", "text").collect():
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append((i, len(ids), packed(ids), library.decode(ids, skip_special_tokens=False)))
    for words in (0, 50, 1 << 16):
        got = [(r[0], r[1], bytes(r[2]), r[3]) for r in bpe.encode_and_decode(docs, jobs.tokenizer_file(), lexicon_words=words).collect()]
        assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_stored_documents(spark, library):
    expected = []
    for i, text in jobs.documents(spark, tables_dir("sf0.001")).select("doc_id", "text").collect():
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        expected.append((i, len(ids), hashlib.sha256(packed(ids)).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
    assert sorted(map(tuple, jobs.bpe_round_trip(spark, tables_dir("sf0.001")).collect()), key=repr) == sorted(expected, key=repr)


def test_lexicon_numbers_words_in_order_and_shares_endings():
    words = sorted({f"{a}{b}ing".encode() for a in "abcdef" for b in "xyz"} | {b"", b"a", "é".encode()})
    tables = lexicon.compile_lexicon(words)
    asked = [*words, b"axin", b"zz", b"axings"]
    data = np.frombuffer(b"".join(asked), np.uint8)
    bounds = np.append(0, np.cumsum([len(w) for w in asked]))
    assert lexicon.look_up(tables, data, bounds).tolist() == [*range(len(words)), -1, -1, -1]
    assert len(tables["final"]) < 12


def test_codes_give_any_id():
    ids = np.random.default_rng(3).choice([0, 2, 255, 256, 50256, 70000, 2**24, 2**32 - 1], 3000).astype(np.uint32)
    for some in (ids, ids[:1], ids[:512], np.zeros(600, np.uint32), ids[:0]):
        codes = tokens.Codes(tokens.write_codes(some))
        assert codes.read().tolist() == some.tolist()
        assert [codes[i] for i in range(len(some))] == some.tolist()


def test_token_files_hold_all_ids_in_order(spark, library, tmp_path):
    docs = frame(spark, odd_rows()).repartition(4)
    tokens.write_tokens(docs, str(tmp_path / "files"), jobs.tokenizer_file(), end_id=2)
    ids = [[*library.encode(text, add_special_tokens=False).ids, 2] for _, _, text in ranked(docs)]
    got = tokens.read_documents(spark, str(tmp_path / "files")).orderBy("start").collect()
    assert [bytes(r["ids"]) for r in got] == [packed(i) for i in ids]
    assert [r["start"] for r in got] == [0, *np.cumsum([len(i) for i in ids])[:-1].tolist()]
    assert [r["n_tokens"] for r in got] == [len(i) for i in ids]
    every = [i for x in ids for i in x]
    places = [0, 5, 700, len(every) - 1, 5]
    read = tokens.read_tokens(spark, str(tmp_path / "files"), [*places, len(every), -1]).collect()
    assert sorted(map(tuple, read)) == sorted((p, every[p]) for p in places)


def test_empty_tables(spark, tmp_path):
    assert bpe.encode_and_decode(frame(spark, []), jobs.tokenizer_file()).count() == 0
    tokens.write_tokens(frame(spark, []), str(tmp_path / "files"), jobs.tokenizer_file(), end_id=2)
    assert tokens.read_documents(spark, str(tmp_path / "files")).count() == 0


def test_no_file_stays_on_executors(spark):
    before = spark.sparkContext.listArchives
    assert bpe.encode_and_decode(frame(spark, odd_rows()), jobs.tokenizer_file()).count()
    assert spark.sparkContext.listArchives == before


def test_known_chunks_are_not_tokenized_again():
    encoder = tokens.LibraryEncoder(jobs.tokenizer_file())
    chunks = pa.array([f" w{i}" for i in range(200_000)], pa.large_string())
    first = encoder.chunk_tokens(chunks)
    encoder.tokenizer = None
    again = encoder.chunk_tokens(chunks)
    assert np.array_equal(first.values, again.values) and np.array_equal(first.bounds, again.bounds)
