"""The corpus pipeline on a few documents, and every operator on empty tables.

Texts and the key in them are random words and characters made up for the test.
"""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerlens.llm import (
    decontaminate, ngram_model, packing, personal_data, quality, repeats, secret_scan, sharding, warc)
from tests.llm.corpus import SCHEMA


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(4)

    def prose(n: int) -> str:
        return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(n))

    item, key = prose(30), "password = abcDEF123456ghi"
    texts = {1: prose(60), 2: "too short", 3: prose(40) + " " + item + " " + prose(40), 4: prose(50) + f" {key} " + prose(20), 5: prose(3000)}
    texts |= {6: texts[1] + " end", 7: texts[1], 8: None}
    root = str(tmp_path)
    spark.createDataFrame([(i, t, "a") for i, t in texts.items()], SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    pieces = sorted(corpus_pipeline.run(spark, root).collect(), key=lambda r: (r.doc_id, r.start))
    assert {r.doc_id for r in pieces} == {1, 4, 5}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    clean = {1: texts[1], 4: texts[4].replace(key, "[secret]"), 5: texts[5]}
    for i, text in clean.items():
        own = [r for r in pieces if r.doc_id == i]
        tokens = len(tokenizer.encode(text, add_special_tokens=False).ids) + 1
        assert [r.doc_tokens for r in own] == [tokens] * len(own) and sum(r.length for r in own) == tokens


@pytest.mark.parametrize("apply", [
    lambda d, p: sharding.place_documents(d, sharding.region_tree(2, 2, 4), sharding.with_new_region(sharding.region_tree(2, 2, 4))),
    lambda d, p: quality.document_verdicts(d),
    lambda d, p: secret_scan.scan_documents(d),
    lambda d, p: warc.derivatives(p, date="2025-01-01T00:00:00Z"),
    lambda d, p: personal_data.find_personal_data(d),
    lambda d, p: decontaminate.find_leaks(d, d.selectExpr("doc_id AS item_id", "text")),
    lambda d, p: packing.pack_documents(d),
    lambda d, p: ngram_model.score_documents(d.selectExpr("doc_id", "text", "false AS held_out")),
    lambda d, p: repeats.remove_repeats(d),
])
def test_empty_tables(spark, apply):
    documents = spark.createDataFrame([], SCHEMA)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert apply(documents, pages).collect() == []


def test_records_hold_what_their_headers_say(spark):
    """Every record is read back byte by byte, as its lengths and digests tell."""
    rows = [(i, f"http://host.test/{i}", f"<h1>é {i}</h1><p>{'x ' * i}</p>") for i in range(20)] + [(30, None, None)]
    records = warc.derivatives(spark.createDataFrame(rows, "page_id long, url string, html string"), date="2025-01-01T00:00:00Z").collect()
    assert len(records) == 2 * len(rows)
    for r in records:
        head, _, rest = bytes(r.record).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        body = rest[: int(fields["Content-Length"])]
        assert rest[len(body):] == b"\r\n\r\n" and body.decode() == r.content
        assert fields["WARC-Block-Digest"] == warc.digest(body) == r.block_digest
        assert fields["WARC-Refers-To"] == r.refers_to and fields["WARC-Type"] == r.record_type
        if r.record_type == "conversion":
            i = r.page_id
            assert r.content.split("\n") == ([f"é {i}", *([" ".join("x" * i)] if i else [])] if i < 30 else [""])
