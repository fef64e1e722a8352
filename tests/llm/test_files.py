"""Archives and token files: what is written reads back exactly. All contents are made up for the tests."""

from __future__ import annotations

import gzip
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import AddedToken, Tokenizer

from staylake.llm.archives import archive_files, convert_archives, read_warc, resolved
from staylake.llm.token_files import Encoder, TokenFile, read_token_files, write_token_files
from staylake.llm.words import text_bytes

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def arc(version: int, records: list[tuple[str, str, bytes]]) -> bytes:
    more = b"200 - - 0 x.arc " if version == 2 else b""
    about = f"{version} 0 test\nURL IP-address Archive-date Content-type Archive-length\n".encode()
    out = b"filedesc://x.arc 0.0.0.0 19990101000000 text/plain " + more + str(len(about)).encode() + b"\n" + about + b"\n"
    for url, date, content in records:
        out += f"{url} 10.0.0.1 {date} text/html ".encode() + more + str(len(content)).encode() + b"\n" + content + b"\n"
    return out


def test_archives_of_both_versions(spark, tmp_path):
    http = lambda body: b"HTTP/1.0 200 OK\r\nServer: a\r\n\r\n" + body
    binary = bytes(range(256)) * 40
    first = [("http://a/1", "20000101000000", http(b"same")), ("http://a/with space", "19990101000000", http(binary))]
    second = [("http://b/1", "19980101000000", http(b"same")), ("dns:b", "20010101000000", b"1.2.3.4\n"), ("http://b/2", "2002", http(b""))]
    os.makedirs(tmp_path / "arc")
    (tmp_path / "arc" / "one.arc").write_bytes(arc(1, first))
    (tmp_path / "arc" / "two.arc.gz").write_bytes(gzip.compress(arc(2, second)))
    convert_archives(archive_files(spark, str(tmp_path / "arc")), str(tmp_path / "warc"))
    rows = {r.target_uri: r for r in resolved(read_warc(spark, str(tmp_path / "warc")), "target_uri", "payload_bytes").collect()}
    assert len(rows) == 5 and rows["http://a/with space"].payload == binary
    again = rows["http://a/1"]  # the older record of the same payload is the original
    assert (again.record_type, again.original_target_uri, again.original_payload_bytes) == ("revisit", "http://b/1", 4)
    assert again.payload_digest == rows["http://b/1"].payload_digest and again.headers == {"server": "a"}
    assert (rows["dns:b"].record_type, rows["dns:b"].payload) == ("resource", b"1.2.3.4\n")
    assert (rows["http://b/2"].date, rows["http://b/2"].payload) == ("2002-01-01T00:00:00Z", b"")


def test_truncated_archive_is_reported(spark, tmp_path):
    (tmp_path / "cut.arc").write_bytes(arc(1, [("http://a/1", "20000101000000", b"x" * 100)])[:-50])
    with pytest.raises(Exception, match="ends within the record"):
        convert_archives(archive_files(spark, str(tmp_path)), str(tmp_path / "warc"))


@pytest.mark.parametrize("added", [[], [AddedToken("bc", single_word=True), AddedToken("12", lstrip=True), AddedToken("!")]])
def test_pieces_give_the_ids_of_whole_texts(added):
    rng = random.Random(5)
    signs = ["a", "bc", " ", " ", "  ", "\n", "\t", "é", " ", "　", "'s", "12", "!", ",", "漢", "\x1c", "<|endoftext|>"]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 25))) for _ in range(20_000)] + [None, ""]
    plain = Tokenizer.from_file(TOKENIZER)
    plain.add_tokens(added)
    ids, counts = Encoder(plain.to_str()).encode(*text_bytes(pa.array(texts)))
    expected = [e.ids for e in plain.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert counts.tolist() == [len(e) for e in expected]
    assert ids.tolist() == [i for e in expected for i in e]


def test_token_files_round_trip(spark, tmp_path):
    texts = [(7, "one two"), (-3, None), (2, ""), (5, "long text " * 60_000), (9, "é !")]
    path = str(tmp_path / "tokens")
    write_token_files(spark.createDataFrame(texts, "doc_id long, text string"), path, TOKENIZER, sequence=16)
    tokenizer, start = Tokenizer.from_file(TOKENIZER), 0
    rows = {r.doc_id: r for r in read_token_files(spark, path).collect()}
    for doc_id, text in sorted(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert (rows[doc_id].start, rows[doc_id].n_tokens) == (start, len(ids))
        assert np.frombuffer(rows[doc_id].ids, "<u4").tolist() == ids
        start += len(ids)
    for r in spark.read.parquet(f"{path}/files").collect():
        file = TokenFile(r.file)
        assert file.sequence_at(0).tolist() == np.pad(file.ids(0, min(16, r.tokens)), (0, max(0, 16 - r.tokens))).tolist()


def test_empty_table(spark, tmp_path):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "t"), TOKENIZER)
    assert read_token_files(spark, str(tmp_path / "t")).count() == 0
